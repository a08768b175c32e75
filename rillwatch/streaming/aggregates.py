"""Streaming operators built on Spark's native stateful aggregations and windows.

Partial aggregation runs before the shuffle, so hot sensors or grid cells need no skew handling.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    percentile_approx,
    struct,
    window,
)

from rillwatch.functions.times import (
    ALLOWED_LATENESS,
    DAY,
    HOUR,
    MILLISECOND,
    elapsed_micros,
    floor_div,
    to_interval_string,
)
from rillwatch.operators.writes import has_non_null_key
from rillwatch.streaming.clocks import with_arrival_watermark

# Spark's watermark follows the fastest partition. Running aggregates are emitted without waiting
# for it, so the watermark delay can be as long as the topic's retention period.
PARTITION_LAG = 7 * DAY


def current_values(measurements: DataFrame) -> DataFrame:
    """Return each sensor's latest measurement by event time and its measurement count.

    Intended for update output mode.
    """
    measurement = struct("seq", "ts", "raw_value", "con_value", "unit", "grid_cell")
    latest = max_by(measurement, struct("ts", "seq")).alias("newest")
    per_sensor_df = measurements.groupBy("sensor_id").agg(
        latest, count("*").alias("received")
    )
    return per_sensor_df.select("sensor_id", "newest.*", "received")


def arrival_delays(
    measurements: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    lag: timedelta = PARTITION_LAG,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute arrival delay quantiles per hour of arrival. Intended for update output mode.

    Each hour's state is one quantile sketch with a relative rank error of at most ``1 / accuracy``.
    """
    delay_ms = floor_div(elapsed_micros("ts", "arrived_at"), 1000)
    quantile_levels = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = percentile_approx(delay_ms, list(quantile_levels.values()), accuracy)
    return (
        with_arrival_watermark(
            measurements, "measurements", has_non_null_key(["ts"]), lateness + lag
        )
        .groupBy(window("arrived_at", to_interval_string(HOUR)))
        .agg(
            count("*").alias("points"),
            count_if(delay_ms > lateness // MILLISECOND).alias("late"),
            *[quantiles[i].alias(name) for i, name in enumerate(quantile_levels)],
        )
        .select(
            col("window.start").alias("hour_start"), "points", "late", *quantile_levels
        )
    )
