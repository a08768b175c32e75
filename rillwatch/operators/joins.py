"""Skew-tolerant joins between rows and their per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, allowing Spark to split skewed keys.

    Adaptive query execution broadcasts the summary if it is small, and otherwise splits skewed
    partitions. However, it skips the split if an upstream or downstream aggregate shares the join's
    partitioning. Adding a hash of the keys to the join keys gives the join a distinct partitioning.
    """
    left, right = (side.withColumn("_hash", xxhash64(*keys)) for side in (df, summary))
    return left.join(right, ["_hash", *keys], how).drop("_hash")
