"""Summarize each sensor's measurements in the period following each of its alerts.

Joining alerts directly to measurements would be quadratic for a high-frequency sensor. Instead,
alerts are joined to per-minute aggregates. Only minutes that straddle a period boundary or may hold
the first in-band value are expanded into seconds, and only such seconds into individual values.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from rillwatch.functions.times import MINUTE, QUARTER_HOUR, SECOND, shift_time, to_epoch
from rillwatch.operators.joins import join_summary

_ALERT_COLUMNS = ("seq", "sensor_id", "ts")


def follow_up(
    alerts: DataFrame,
    measurements: DataFrame,
    within: timedelta = QUARTER_HOUR,
    cache: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each alert's follow-up measurement count and the time of its first in-band value.

    Reused DataFrames are passed through ``cache``, so the caller controls how long they persist.
    """
    quarter_hours = sequence(
        *[to_epoch(bound, QUARTER_HOUR) for bound in ("ts", shift_time("ts", within))]
    )
    open_blocks = alerts.select(
        *_ALERT_COLUMNS, "lower", "upper", explode(quarter_hours).alias("block")
    )
    candidates = cache(_filter_to_open_blocks(measurements, open_blocks, QUARTER_HOUR))
    partial_results = [
        alerts.select(
            *_ALERT_COLUMNS, lit(0).alias("points"), lit(None).alias("recovered")
        )
    ]
    levels = [
        (QUARTER_HOUR, to_epoch("ts", MINUTE)),
        (MINUTE, to_epoch("ts", SECOND)),
        (SECOND, struct("ts", "raw_value")),
    ]
    for block, part in levels:
        joined = _join_overlapping_blocks(
            open_blocks, _summaries(candidates, block, part), within
        )
        if block > SECOND:
            # Cache the join because both the result and the next level read it.
            joined = cache(joined)
        partial_results.append(
            joined.filter("settled").select(partial_results[0].columns)
        )
        unresolved = joined.filter(~col("settled"))
        open_blocks = unresolved.select(
            *_ALERT_COLUMNS, "lower", "upper", col("part").alias("block")
        )
    return (
        reduce(DataFrame.unionByName, partial_results)
        .groupBy(*_ALERT_COLUMNS)
        .agg(
            F.sum("points").alias("followups"), F.min("recovered").alias("recovered_at")
        )
    )


def _filter_to_open_blocks(
    measurements: DataFrame, open_blocks: DataFrame, block: timedelta
) -> DataFrame:
    block_keys = open_blocks.select(
        col("sensor_id").alias("_sensor"), col("block").alias("_block")
    )
    join_condition = [
        col("sensor_id") == col("_sensor"),
        to_epoch("ts", block) == col("_block"),
    ]
    return measurements.join(block_keys, join_condition, "left_semi")


def _summaries(measurements: DataFrame, block: timedelta, part: Column) -> DataFrame:
    group_keys = ["sensor_id", to_epoch("ts", block).alias("block"), part.alias("part")]
    return measurements.groupBy(group_keys).agg(
        count("*").alias("points"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.min("raw_value").alias("low"),
        F.max("raw_value").alias("high"),
    )


def _join_overlapping_blocks(
    open_blocks: DataFrame, summaries: DataFrame, within: timedelta
) -> DataFrame:
    """Return sub-blocks overlapping each alert's period. ``settled`` ones need no drill-down."""
    first, last, low, high = map(col, ("first", "last", "low", "high"))
    start = col("ts")
    end = shift_time("ts", within)
    band = (col("lower"), col("upper"))
    within_period = (first > start) & (last <= end)
    all_in_band = low.between(*band) & high.between(*band)
    some_in_band = low.between(*band) | high.between(*band)
    none_in_band = (high < band[0]) | (low > band[1]) | (band[0] > band[1])
    recovered_by = F.min(when(within_period & some_in_band, last)).over(
        Window.partitionBy(*_ALERT_COLUMNS)
    )
    after_recovery = coalesce(first > recovered_by, lit(False))
    return (
        join_summary(open_blocks, summaries, ["sensor_id", "block"])
        .filter((last > start) & (first <= end))
        .withColumn(
            "settled", within_period & (all_in_band | none_in_band | after_recovery)
        )
        .withColumn("recovered", when(all_in_band, first))
        .select(
            *_ALERT_COLUMNS, "lower", "upper", "part", "points", "settled", "recovered"
        )
    )
