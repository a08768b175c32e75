"""Streaming operators that buffer rows and emit final results once the horizon passes them.

Each function takes a batch's on-time rows and returns the results finalized by its horizon.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, window

from rillwatch.functions.times import to_interval_string, shift_time
from rillwatch.operators.followups import follow_up
from rillwatch.operators.neighborhood import NEIGHBORHOOD_KEY, is_usable
from rillwatch.operators.writes import first_write_wins, has_non_null_key
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import EventTimeHorizon
from rillwatch.streaming.state import buffer_until_due, release_due_rows


def deduplicate(
    batch: MicroBatch, measurements: DataFrame, horizon: EventTimeHorizon
) -> DataFrame:
    """Return the first arrival per sensor and timestamp, once no on-time duplicate can follow."""
    key_columns = ["sensor_id", "ts"]
    due_measurements = release_due_rows(
        batch, measurements.filter(has_non_null_key(key_columns)), horizon
    )
    return first_write_wins(due_measurements, key_columns, ["arrived_at", "seq"])


def cell_windows(
    batch: MicroBatch,
    measurements: DataFrame,
    horizon: EventTimeHorizon,
    window_duration: timedelta,
    slide_duration: timedelta,
) -> DataFrame:
    """Compute sliding-window statistics per neighborhood, buffering only per-sensor aggregates."""
    sensor_stats = batch.cache(
        measurements.filter(is_usable() & col("type").isNotNull())
        .groupBy(
            *NEIGHBORHOOD_KEY,
            window(
                "ts",
                to_interval_string(window_duration),
                to_interval_string(slide_duration),
            ),
            "sensor_id"
        )
        .agg(
            count("*").alias("points"),
            F.min("raw_value").alias("min_raw"),
            F.max("raw_value").alias("max_raw"),
            F.sum("raw_value").alias("total"),
        )
    )
    return (
        release_due_rows(
            batch,
            sensor_stats,
            horizon,
            shift_time("window.end", -timedelta.resolution),
        )
        .groupBy(*NEIGHBORHOOD_KEY, col("window.start").alias("window_start"))
        .agg(
            F.sum("points").alias("points"),
            count_distinct("sensor_id").alias("sensors"),
            F.min("min_raw").alias("min_raw"),
            F.max("max_raw").alias("max_raw"),
            (F.sum("total") / F.sum("points")).alias("mean_raw"),
        )
    )


def collect_alert_followups(
    batch: MicroBatch,
    alerts: DataFrame,
    measurements: DataFrame,
    horizon: EventTimeHorizon,
    within: timedelta,
) -> DataFrame:
    """Join each alert whose follow-up window has closed to its sensor's measurements in it."""
    window_end = shift_time("ts", within)
    usable_measurements = measurements.filter(is_usable()).select(
        "sensor_id", "ts", "raw_value"
    )
    due_alerts = batch.cache(release_due_rows(batch, alerts, horizon, window_end))
    recent_measurements = buffer_until_due(
        batch, "measurements", usable_measurements, window_end, horizon
    )
    return follow_up(due_alerts, recent_measurements, within, batch.cache)
