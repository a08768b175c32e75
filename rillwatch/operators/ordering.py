"""Ordered per-key window operations that stay parallel under key skew.

A window partitioned by sensor sends a high-frequency logger's entire history to one task. This
module detects such skewed keys from a small sample and splits each into contiguous *slices* of
similar size. Windows then run per key and slice, and state from preceding slices is carried over
from a table with one row per slice. If the sample shows no skewed key, a plain window is used.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StructType,
    TimestampType,
)

from rillwatch.functions.binding import with_pushdown_barrier
from rillwatch.sources.caching import cached

# A key is split if it would fill more than one shuffle partition. Slices are a quarter of a
# partition, but no smaller than the minimum. This config overrides both threshold and slice size.
SLICE_ROWS_CONFIG_KEY = "spark.rillwatch.sliceRows"
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 50_000
# Slices grow if the input would need more boundaries than this, which bounds every broadcast below.
MAX_CUTS = 50_000
SAMPLES_PER_SLICE = 32

# Slice ID: null for non-skewed keys, otherwise unique per slice and increasing within each key.
SLICE_COLUMN = "_slice"
# Constant partition key used when no keys are given.
_GLOBAL_KEY_COLUMN = "_whole"

_known_key_bound: ContextVar[int | None] = ContextVar("known_key_bound", default=None)


class Accumulator(NamedTuple):
    """A running aggregate: its window function, per-slice aggregate and partial-result merge."""

    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = Accumulator(
    F.sum,
    lambda value, order: F.sum(value),
    lambda earlier, later: coalesce(earlier + later, later, earlier),
)
MAX = Accumulator(F.max, lambda value, order: F.max(value), greatest)
LATEST = Accumulator(
    lambda value: last(value, ignorenulls=True),
    lambda value, order: max_by(value, when(value.isNotNull(), order)),
    lambda earlier, later: coalesce(later, earlier),
)


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys``, in ascending ``order``; see :func:`partition_ordered_rows`."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_slices: bool

    @property
    def rows(self) -> DataFrame:
        """The input rows with all added columns, excluding internal partitioning columns."""
        return self.sliced.drop(SLICE_COLUMN, _GLOBAL_KEY_COLUMN)

    @property
    def rows_in_slices(self) -> DataFrame:
        """The rows of skewed keys that were split into slices."""
        return self.sliced.filter(col(SLICE_COLUMN).isNotNull())

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedRows":
        """Apply a function that filters rows or adds columns, preserving slice assignments."""
        return replace(self, sliced=func(self.sliced))

    def running(
        self,
        accumulator: Accumulator,
        values: dict[str, Column],
        inclusive: bool = True,
        direction: Callable = asc,
    ) -> "OrderedRows":
        """Add a per-key running aggregate of each value, ignoring nulls.

        With ``inclusive=False`` the frame excludes the current row. Sums and maxima can also be
        computed in reverse order with ``direction=F.desc``.
        """
        frame_end = 0 if inclusive else -1
        frame = self._window(direction).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        local_cols = {
            name: accumulator.over_window(value).over(frame)
            for name, value in values.items()
        }
        rows = self.sliced.withColumns(local_cols)
        if self.has_slices:
            order = struct(*self.order)
            slice_totals = self.rows_in_slices.groupBy(*self.keys, SLICE_COLUMN).agg(
                *[
                    accumulator.over_slice(value, order).alias(n)
                    for n, value in values.items()
                ]
            )
            preceding = self._across_slices(direction).rowsBetween(
                Window.unboundedPreceding, -1
            )
            carry_cols = [
                accumulator.over_window(col(n)).over(preceding).alias(n) for n in values
            ]
            merged_cols = {
                n: accumulator.merge(col("_carried")[n], col(n)) for n in values
            }
            rows = self._carry_in(
                local_cols, slice_totals, struct(*carry_cols), merged_cols, direction
            )
        return replace(self, sliced=rows)

    def others(self, value: Column, count: str, total: str) -> "OrderedRows":
        """Add the leave-one-out count and sum per key; the sum is null for single-row keys.

        The result is an exclusive prefix sum plus an exclusive suffix sum. Subtracting the row's
        value from the key's total would risk catastrophic cancellation when one value is huge.
        """
        one, zero = lit(1), lit(0)
        temp_cols = ("_sum_before", "_rows_before", "_sum_after", "_rows_after")
        with_prefix = self.running(
            SUM, {"_sum_before": value, "_rows_before": one}, False
        )
        with_suffix = with_prefix.running(
            SUM, {"_sum_after": value, "_rows_after": one}, False, desc
        )
        merged_cols = {
            count: coalesce("_rows_before", zero) + coalesce("_rows_after", zero),
            total: SUM.merge(col("_sum_before"), col("_sum_after")),
        }
        return with_suffix.transform(
            lambda rows: rows.withColumns(merged_cols).drop(*temp_cols)
        )

    def numbered(self, position: str = "position", size: str = "size") -> "OrderedRows":
        """Add the 1-based row number within each key and the key's row count."""
        unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
        local_cols = {
            position: F.row_number().over(self._window()).cast("long"),
            size: F.count("*").over(self._window().rowsBetween(*unbounded)),
        }
        rows = self.sliced.withColumns(local_cols)
        if self.has_slices:
            slice_counts = self.rows_in_slices.groupBy(*self.keys, SLICE_COLUMN).count()
            across_slices = self._across_slices()
            carry_col = struct(
                (F.sum("count").over(across_slices) - col("count")).alias("before"),
                F.sum("count")
                .over(across_slices.rowsBetween(*unbounded))
                .alias("size"),
            )
            merged_cols = {
                position: col(position) + coalesce("_carried.before", lit(0)),
                size: coalesce("_carried.size", size),
            }
            rows = self._carry_in(local_cols, slice_counts, carry_col, merged_cols)
        return replace(self, sliced=rows)

    def lagged(self, value: Column, *names: str) -> "OrderedRows":
        """Add one lag of ``value`` per name, at offsets 1, 2 and so on."""
        return self._shifted(value, names, asc)

    def led(self, value: Column, *names: str) -> "OrderedRows":
        """Add one lead of ``value`` per name, at offsets 1, 2 and so on."""
        return self._shifted(value, names, desc)

    def _shifted(
        self, value: Column, names: Sequence[str], direction: Callable
    ) -> "OrderedRows":
        window = self._window(direction)
        names_by_offset = dict(enumerate(names, start=1))
        local_cols = {
            name: lag(value, offset).over(window)
            for offset, name in names_by_offset.items()
        }
        if not self.has_slices:
            return replace(self, sliced=self.sliced.withColumns(local_cols))

        # A lag that crosses a slice boundary only needs the last rows of the preceding slices.
        reverse = desc if direction is asc else asc
        tails = self.rows_in_slices.withColumn(
            "_place", F.row_number().over(self._window(reverse))
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))
        lag_values = collect_list(struct(value.alias("value")))
        tails = tails.filter(col("_place") <= len(names)).withColumn(
            "_reach", lag_values.over(key_window.rowsBetween(-len(names), -1))
        )
        slice_lags = tails.groupBy(*self.keys, SLICE_COLUMN).agg(
            max_by("_reach", "_place").alias("_reach")
        )

        row_number = col("_place")
        merged_cols = {
            name: when(row_number > offset, col(name)).otherwise(
                try_element_at("_carried", row_number - offset - 1)["value"]
            )
            for offset, name in names_by_offset.items()
        }
        local_cols["_place"] = F.row_number().over(window)
        rows = self._carry_in(
            local_cols, slice_lags, col("_reach"), merged_cols, direction
        )
        return replace(self, sliced=rows.drop("_place"))

    def _carry_in(
        self,
        local_cols: dict[str, Column],
        slice_summaries: DataFrame,
        carry_col: Column,
        merged_cols: dict[str, Column],
        direction: Callable = asc,
    ) -> DataFrame:
        """Compute ``local_cols`` per slice and merge in ``carry_col`` using ``merged_cols``."""
        carry_df = slice_summaries.select(
            *self.keys, SLICE_COLUMN, carry_col.alias("_carried")
        )
        if _has_fixed_width(carry_df.schema["_carried"].dataType):
            broadcast_df = broadcast(carry_df.drop(*self.keys))
            rows = self.sliced.withColumns(local_cols).join(
                broadcast_df, SLICE_COLUMN, "left"
            )
        else:
            # The row count is bounded, but strings and arrays may be too large to broadcast. A
            # shuffle join would send all non-skewed keys to one task, so union the carry-over
            # state into each slice as an extra row instead.
            unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
            slice_frame = self._window(direction).rowsBetween(*unbounded)
            rows = (
                self.sliced.withColumn("_is_row", lit(True))
                .unionByName(carry_df, allowMissingColumns=True)
                .withColumn(
                    "_carried", first("_carried", ignorenulls=True).over(slice_frame)
                )
                .filter("_is_row")
                .withColumns(local_cols)
            )
        return rows.withColumns(merged_cols).drop("_carried", "_is_row")

    def _window(self, direction: Callable = asc) -> WindowSpec:
        partition_cols = (*self.keys, SLICE_COLUMN) if self.has_slices else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, self.order))

    def _across_slices(self, direction: Callable = asc) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(SLICE_COLUMN))


def partition_ordered_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    min_slice_rows: int = 1,
) -> OrderedRows:
    """Prepare ``rows`` for ordered per-key operations. Null keys are grouped like any other value.

    Without keys the whole table is one sequence, which is split like any skewed key. ``order`` must
    have no ties that affect the result.

    This call eagerly samples the key and order columns. Cache or materialize an expensive input,
    or pass as ``like`` a cheaper DataFrame with a similar distribution of key and order values.
    """
    like = rows if like is None else like
    if not keys:
        # A plain literal would be constant-folded, leaving the joins below without a join key.
        rows, like = (
            df.withColumn(_GLOBAL_KEY_COLUMN, with_pushdown_barrier(lit(0)))
            for df in (rows, like)
        )
    keys = tuple(keys) or (_GLOBAL_KEY_COLUMN,)
    order = tuple(order)
    smallest = max(slice_rows(rows.sparkSession), min_slice_rows)
    max_key_rows = _known_key_bound.get()
    may_be_skewed = max_key_rows is None or max_key_rows > smallest
    boundaries = (
        _sample_slice_boundaries(like, keys, order, smallest) if may_be_skewed else None
    )
    if boundaries is None:
        return OrderedRows(
            rows.withColumn(SLICE_COLUMN, lit(None).cast("long")), keys, order, False
        )
    return OrderedRows(_assign_slices(rows, keys, order, boundaries), keys, order, True)


@contextmanager
def keys_of_at_most(rows: int) -> Iterator[None]:
    """Bound the rows per key so :func:`partition_ordered_rows` can skip sampling small inputs.

    An incorrect bound can reduce parallelism but does not affect results.
    """
    token = _known_key_bound.set(rows)
    try:
        yield
    finally:
        _known_key_bound.reset(token)


def slice_rows(spark: SparkSession) -> int:
    """Return the minimum slice size, a row count that a single task can always handle."""
    return int(spark.conf.get(SLICE_ROWS_CONFIG_KEY, str(MIN_SLICE_ROWS)))


def _has_fixed_width(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_has_fixed_width(field.dataType) for field in kind)
    return isinstance(kind, NumericType | BooleanType | TimestampType)


def _compute_slice_limits(
    spark: SparkSession, total_rows: float, smallest: int
) -> tuple[float, float]:
    """Return the row count at which a key is split and the target number of rows per slice."""
    if spark.conf.get(SLICE_ROWS_CONFIG_KEY, None):
        rows_per_partition = 0.0
    else:
        rows_per_partition = total_rows / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
    slice_size = max(
        smallest, rows_per_partition / SLICES_PER_PARTITION, total_rows / MAX_CUTS
    )
    return max(slice_size, rows_per_partition), slice_size


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], smallest: int
) -> pa.Table | None:
    """Return one row per skewed key with its sorted slice boundaries, or None if there are none."""
    stride = min(SAMPLES_PER_SLICE, smallest)
    fraction = stride / smallest
    with cached(rows.select(*keys, *order).sample(fraction, seed=0)) as sample:
        key_sizes = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_rows"))
        total_rows, max_key_rows = (
            key_sizes.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
        )
        skew_threshold, slice_size = _compute_slice_limits(
            rows.sparkSession, total_rows, smallest
        )
        if max_key_rows < skew_threshold:
            return None

        # Each skewed key fills at least one slice, so there are at most MAX_CUTS of them.
        skewed_keys = key_sizes.filter(col("_rows") >= skew_threshold).select(
            struct(*keys).alias("_key")
        )
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        boundaries = (
            sample.sample(smallest / slice_size, seed=1)
            .join(broadcast(skewed_keys), struct(*keys) == col("_key"), "left_semi")
            .withColumn("_place", row_number)
            .filter(col("_place") % stride == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
            .toArrow()
        )
    return boundaries if boundaries.num_rows else None


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: pa.Table
) -> DataFrame:
    """Add ``SLICE_COLUMN``: the key's base ID plus the count of boundaries at or before the row."""
    max_boundaries = max(len(points) for points in boundaries["_cuts"])
    base_ids = pa.array(
        range(0, boundaries.num_rows * (max_boundaries + 1), max_boundaries + 1),
        pa.int64(),
    )
    lookup_keys = [f"_key_{key}" for key in keys]
    lookup = rows.sparkSession.createDataFrame(
        boundaries.append_column("_first", base_ids)
    )
    lookup = lookup.toDF(*lookup_keys, "_cuts", "_first")
    join_condition = [
        col(key).eqNullSafe(col(name)) for key, name in zip(keys, lookup_keys)
    ]
    joined = rows.join(broadcast(lookup), join_condition, "left")

    # A binary search with one projection per step stays in codegen and never copies the boundaries.
    # A filter pushed down through the steps would double in size at each, hence the barrier.
    joined = joined.withColumn("_passed", lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        index, step = col("_passed"), 1 << power
        reached_boundary = get("_cuts", index + step - 1) <= struct(*order)
        joined = joined.withColumn(
            "_passed", index + when(reached_boundary, step).otherwise(0)
        )
    slice_id = with_pushdown_barrier(col("_first") + col("_passed"))
    return joined.select(*rows.columns, slice_id.alias(SLICE_COLUMN))
