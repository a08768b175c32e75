"""Per-sensor time series operations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    timestamp_micros,
    when,
)

from rillwatch.functions.times import (
    HOUR,
    elapsed_micros,
    grid_points,
    to_micros,
    shift_time,
)
from rillwatch.operators.neighborhood import is_usable
from rillwatch.operators.ordering import MAX, OrderedRows, partition_ordered_rows


def get_sensor_points(measurements: DataFrame) -> OrderedRows:
    """Return each sensor's finite raw values in time order, keeping the first arrival per ``ts``."""
    usable = measurements.filter(is_usable())
    points = usable.groupBy("sensor_id", "ts").agg(
        min_by("raw_value", "seq").alias("raw_value")
    )
    return partition_ordered_rows(points, ["sensor_id"], ["ts"], like=usable)


def resample(
    measurements: DataFrame,
    step: timedelta = timedelta(minutes=5),
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Resample each sensor's series to multiples of ``step`` using linear interpolation.

    Values are not extrapolated beyond the first or last point, and gaps longer than ``max_gap``
    are not filled.
    """
    points = (
        get_sensor_points(measurements).lagged(struct("ts", "raw_value"), "before").rows
    )
    gap = elapsed_micros("before.ts", "ts")
    after_prev_ts = shift_time("before.ts", timedelta.resolution)
    range_start = when(gap <= to_micros(max_gap), after_prev_ts).otherwise(col("ts"))
    grid = points.withColumn("grid", explode(grid_points(range_start, "ts", step)))

    grid_ts = timestamp_micros("grid")
    start = col("before.raw_value")
    end = col("raw_value")
    interpolated_value = start + (end - start) * (
        elapsed_micros("before.ts", grid_ts) / gap
    )
    is_interpolated = grid_ts != col("ts")
    return grid.select(
        "sensor_id",
        grid_ts.alias("grid_ts"),
        when(is_interpolated, interpolated_value).otherwise(end).alias("value"),
        is_interpolated.alias("interpolated"),
    )


def find_stuck_intervals(
    measurements: DataFrame, min_points: int = 6, min_duration: timedelta = HOUR
) -> DataFrame:
    """Find the intervals in which a sensor reported a constant value."""
    value_changed = ~col("raw_value").eqNullSafe(col("before"))
    run_value = when(value_changed, col("raw_value")).otherwise(col("before"))
    runs = (
        get_sensor_points(measurements)
        .lagged(col("raw_value"), "before")
        .running(MAX, {"first_ts": when(value_changed, col("ts"))})
        # Most runs are a single point. Aggregating only repeated values avoids a group for each.
        .rows.filter(~value_changed | lit(min_points <= 1))
        .groupBy("sensor_id", "first_ts")
        .agg(
            F.max("ts").alias("last_ts"),
            (count_if(~value_changed) + 1).alias("points"),
            min_by(run_value, "ts").alias("raw_value"),
        )
    )
    meets_min_duration = elapsed_micros("first_ts", "last_ts") >= to_micros(
        min_duration
    )
    return runs.filter((col("points") >= min_points) & meets_min_duration)
