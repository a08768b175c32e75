"""Deduplication by key with first-write-wins or last-write-wins semantics.

Both strategies are aggregations, so hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def has_non_null_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``key`` columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in key])


def first_write_wins(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``."""
    return _deduplicate_by_key(rows, key, order, min_by)


def last_write_wins(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row according to ``order``."""
    return _deduplicate_by_key(rows, key, order, max_by)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    non_key_struct = struct(*[name for name in rows.columns if name not in key])
    deduplicated = rows.groupBy(*key).agg(
        agg_func(non_key_struct, struct(*order)).alias("_chosen")
    )
    return deduplicated.select(*key, "_chosen.*").select(rows.columns)
