"""Sessionization of streaming alerts into episodes.

Alerts are pre-aggregated per sensor and time bucket before sorting, so a sensor that alerts
constantly adds only a few rows to its window partition. State holds the open episodes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, min_by

from rillwatch.functions.alerts import severity
from rillwatch.functions.times import elapsed_micros, to_micros, shift_time, to_epoch
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import EventTimeHorizon
from rillwatch.streaming.state import (
    read_buffered_rows,
    buffer_until_due,
    release_due_rows,
)


def sessionize_alerts(
    batch: MicroBatch, alerts: DataFrame, horizon: EventTimeHorizon, gap: timedelta
) -> DataFrame:
    """Group each sensor's alerts less than ``gap`` apart into episodes and return the closed ones.

    An episode closes once no on-time alert can extend it. Alerts are deduplicated by sensor and
    timestamp, keeping the lowest ``seq``.
    """
    severity_col = severity(col("value"), col("lower"), col("upper")).alias("severity")
    buckets = (
        release_due_rows(
            batch, alerts.select("sensor_id", "ts", "seq", severity_col), horizon
        )
        .groupBy("sensor_id", "ts")
        .agg(min_by("severity", "seq").alias("severity"))
        .groupBy("sensor_id", to_epoch("ts", gap).alias("block"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("alerts"),
            F.max("severity").alias("max_severity"),
        )
        .drop("block")
    )
    # An episode is stored again each time it is extended, so keep its longest version.
    open_episodes = (
        read_buffered_rows(batch, "episodes", buckets.schema, horizon)
        .groupBy("sensor_id", "first_ts")
        .agg(
            *(F.max(name).alias(name) for name in ("last_ts", "alerts", "max_severity"))
        )
    )
    episodes = batch.cache(_merge_episodes(open_episodes.unionByName(buckets), gap))
    deadline = shift_time("last_ts", gap - timedelta.resolution)
    buffer_until_due(
        batch,
        "episodes",
        episodes.filter(~horizon.had_passed("last_ts")),
        deadline,
        horizon,
    )
    return episodes.filter(horizon.has_passed(deadline))


def _merge_episodes(partial_episodes: DataFrame, gap: timedelta) -> DataFrame:
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_ts")
    gap_micros = elapsed_micros(lag("last_ts").over(sensor_window), "first_ts")
    return (
        partial_episodes.withColumn("after_break", gap_micros >= to_micros(gap))
        .withColumn("breaks", count_if("after_break").over(sensor_window))
        .groupBy("sensor_id", "breaks")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("alerts").alias("alerts"),
            F.max("max_severity").alias("max_severity"),
        )
        .drop("breaks")
    )
