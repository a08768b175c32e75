"""Exact order statistics computed without collecting a group's values in memory."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rillwatch.functions.times import floor_div
from rillwatch.operators.ordering import partition_ordered_rows


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rank_funcs: dict[str, Callable[[Column], Column]],
    row_id: str = "seq",
) -> DataFrame:
    """Return each group's ``size`` and its values at the given 1-based ranks in ascending order.

    ``rank_funcs`` maps each output column to a function that computes its rank from the size.
    ``row_id`` breaks ties within a group, so long runs of equal values can still be partitioned.
    """
    ranked = (
        partition_ordered_rows(df.select(*keys, value, row_id), keys, [value, row_id])
        .numbered()
        .rows
    )
    aggregates = [
        F.max(when(col("position") == rank_func(col("size")), col(value))).alias(name)
        for name, rank_func in rank_funcs.items()
    ]
    return ranked.groupBy(*keys).agg(count("*").alias("size"), *aggregates)


def lower_median(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str, row_id: str = "seq"
) -> DataFrame:
    """Return each group's ``size`` and median, using the lower middle value for even sizes."""
    return get_values_at_ranks(
        df, keys, value, {output_col: lambda size: floor_div(size + 1, 2)}, row_id
    )
