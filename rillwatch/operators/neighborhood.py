"""The neighbourhood alert rule, which detects sensors that drift from nearby sensors.

A neighbourhood is all sensors of one type in one grid cell. A measurement far from the moving
average of the neighbourhood's raw values is an outlier. Two consecutive outliers from one sensor
within the time limit raise an alert if the second has a larger deviation than the first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    isnan,
    lit,
    row_number,
    struct,
    when,
)

from rillwatch.functions.numbers import is_finite
from rillwatch.functions.times import (
    MINUTE,
    QUARTER_HOUR,
    elapsed_micros,
    floor_time,
    to_micros,
)
from rillwatch.operators.moving_average import with_moving_averages
from rillwatch.operators.ordering import partition_ordered_rows
from rillwatch.operators.writes import has_non_null_key
from rillwatch.schemas import NO_CELL
from rillwatch.sources.files import materialize

NEIGHBORHOOD_KEY = ("grid_cell", "type")
EVENT_ORDER = ("ts", "seq")
# The measurement columns that the rule requires.
CORE_COLUMNS = ("seq", "sensor_id", "ts", *NEIGHBORHOOD_KEY, "raw_value")


@dataclass(frozen=True)
class AlertRule:
    """Rule settings: the smoothing factor, outlier threshold and time limit for an outlier pair.

    Sensors without a cell form one extra neighbourhood per type, unless ``skip_unlocated`` is set.
    """

    weight: float = 0.1
    threshold: float = 10.0
    within: timedelta = timedelta(minutes=15)
    skip_unlocated: bool = False


DEFAULT_RULE = AlertRule()


def is_usable() -> Column:
    """Check whether a measurement has a sensor ID, a timestamp and a finite raw value."""
    return has_non_null_key(["sensor_id", "ts"]) & is_finite("raw_value")


def filter_valid_neighborhoods(measurements: DataFrame) -> DataFrame:
    """Keep usable measurements that belong to a neighbourhood, i.e. have a type and a grid cell."""
    has_neighborhood = col("type").isNotNull() & (col("grid_cell") != NO_CELL)
    return measurements.filter(is_usable() & has_neighborhood)


def with_deviation(
    measurements: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Add the neighbourhood's ``average`` after each row, plus ``deviation`` and ``is_outlier``.

    Raw values must be finite. Every input column is serialized to Python, so prune columns first.
    """
    if rule.skip_unlocated:
        measurements = measurements.filter(col("grid_cell") != NO_CELL)
    weights = {"average": rule.weight}
    averaged = with_moving_averages(
        measurements, NEIGHBORHOOD_KEY, order, "raw_value", weights
    )
    deviation = F.abs(col("raw_value") - col("average"))
    return averaged.withColumns(
        {
            "deviation": deviation,
            "is_outlier": _exceeds_threshold(deviation, rule.threshold),
        }
    )


def compute_deviations(
    measurements: DataFrame, rule: AlertRule = DEFAULT_RULE, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`with_deviation` to the core and ``keep`` columns of the usable measurements."""
    return with_deviation(
        measurements.filter(is_usable()).select(*CORE_COLUMNS, *keep), rule
    )


def outliers(
    measurements: DataFrame, rule: AlertRule = DEFAULT_RULE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the outliers from :func:`compute_deviations`, materialized as all callers reread them."""
    return materialize(
        compute_deviations(measurements, rule, keep)
        .filter("is_outlier")
        .drop("is_outlier")
    )


def find_outlier_pairs(
    outliers_df: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Pair a sensor's consecutive outliers within the time limit as ``first`` and ``second`` structs.

    Neither normal measurements between the two nor a change of grid cell breaks a pair.
    """
    outlier = struct(*outliers_df.columns)
    paired = (
        partition_ordered_rows(outliers_df, ["sensor_id"], order)
        .lagged(outlier, "first")
        .rows
    )
    return paired.filter(
        elapsed_micros("first.ts", "ts") < to_micros(rule.within)
    ).select(
        "sensor_id",
        "first",
        outlier.alias("second"),
        (col("deviation") > col("first.deviation")).alias("escalates"),
    )


def build_escalation_alerts(
    pairs: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Build one alert per escalating pair from its first outlier and the band that it violated."""
    alert_columns = {
        "value": col("raw_value"),
        "lower": col("average") - rule.threshold,
        "upper": col("average") + rule.threshold,
    }
    alerts = pairs.filter("escalates").select("first.*").withColumns(alert_columns)
    return alerts.drop(*NEIGHBORHOOD_KEY, "raw_value", "average", "deviation")


def find_alerts(measurements: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Apply the full alert rule to stored measurements in event-time order."""
    return build_escalation_alerts(
        find_outlier_pairs(outliers(measurements, rule), rule), rule
    )


def top_deviating_sensors(
    measurements: DataFrame, count: int = 20, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the top ``count`` sensors per type by outlier rate, as candidates for maintenance."""
    sensor_stats = (
        compute_deviations(filter_valid_neighborhoods(measurements), rule)
        .groupBy("type", "sensor_id")
        .agg(
            F.count("*").alias("points"),
            count_if("is_outlier").alias("outliers"),
            (count_if("is_outlier") / F.count("*")).alias("outlier_share"),
            F.max("deviation").alias("max_deviation"),
        )
        .filter(col("outliers") > 0)
    )
    rank_window = Window.partitionBy("type").orderBy(
        desc("outlier_share"), desc("outliers"), "sensor_id"
    )
    ranked = sensor_stats.withColumn("place", row_number().over(rank_window))
    top_sensors = ranked.filter(col("place") <= count)
    return top_sensors.select(
        "type", col("place").cast("long"), *sensor_stats.columns[1:]
    )


def find_area_wide_events(
    measurements: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Find the 15-minute windows in which a neighbourhood had outliers and classify their extent.

    ``extent`` is ``area`` if at least two sensors, and more than half, had outliers; else ``local``.
    """
    window_keys = [*NEIGHBORHOOD_KEY, "window_start"]
    affected_count = col("outlier_sensors")
    is_area_wide = (affected_count >= 2) & (2 * affected_count > col("sensors"))
    return (
        compute_deviations(filter_valid_neighborhoods(measurements), rule)
        .withColumn("window_start", floor_time("ts", QUARTER_HOUR))
        .groupBy(*window_keys, "sensor_id")
        .agg(
            F.max("is_outlier").alias("is_outlier"),
            F.max("deviation").alias("deviation"),
        )
        .groupBy(*window_keys)
        .agg(
            F.count("*").alias("sensors"),
            count_if("is_outlier").alias("outlier_sensors"),
            F.max("deviation").alias("max_deviation"),
        )
        .filter(affected_count > 0)
        .withColumn("extent", when(is_area_wide, "area").otherwise("local"))
    )


def sweep_thresholds(
    measurements: DataFrame,
    weights: Sequence[float] = (0.05, 0.1, 0.2),
    thresholds: Sequence[int] = (5, 10, 20),
    minutes: Sequence[int] = (5, 15, 30),
) -> DataFrame:
    """Count the outliers, pairs and alerts produced by every combination of rule settings.

    One sorted pass computes the averages for all weights. To limit fan-out, only outliers are
    replicated for each threshold they exceed, and only per-sensor counts for each time limit.
    """
    weights_by_column = {
        f"average_{index}": weight for index, weight in enumerate(weights)
    }
    usable = measurements.filter(is_usable()).select(*CORE_COLUMNS)
    averaged = with_moving_averages(
        usable, NEIGHBORHOOD_KEY, EVENT_ORDER, "raw_value", weights_by_column
    )
    deviation_structs = [
        struct(
            lit(float(weight)).alias("weight"),
            lit(threshold).cast("long").alias("threshold"),
            F.abs(col("raw_value") - col(name)).alias("deviation"),
        )
        for (name, weight), threshold in product(weights_by_column.items(), thresholds)
    ]
    exploded = averaged.select(
        "sensor_id", *EVENT_ORDER, inline(array(*deviation_structs))
    )
    outliers_df = materialize(
        exploded.filter(_exceeds_threshold(col("deviation"), col("threshold")))
    )

    series_keys = ["weight", "threshold", "sensor_id"]
    paired = (
        partition_ordered_rows(outliers_df, series_keys, EVENT_ORDER)
        .lagged(struct("ts", "deviation"), "first")
        .rows
    )
    escalates = col("deviation") > col("first.deviation")

    def build_counts(limit_minutes: int) -> Column:
        within_limit = elapsed_micros("first.ts", "ts") < to_micros(
            limit_minutes * MINUTE
        )
        return struct(
            lit(limit_minutes).cast("long").alias("within_minutes"),
            F.count("*").alias("outliers"),
            count_if(within_limit).alias("pairs"),
            count_if(within_limit & escalates).alias("alerts"),
        )

    combinations = [
        {
            "weight": float(weight),
            "threshold": threshold,
            "within_minutes": limit_minutes,
        }
        for weight, threshold, limit_minutes in product(weights, thresholds, minutes)
    ]
    settings = measurements.sparkSession.createDataFrame(
        pa.Table.from_pylist(combinations)
    )
    totals = (
        paired.groupBy(series_keys)
        .agg(array(*map(build_counts, minutes)).alias("counts"))
        .select(*series_keys, inline("counts"))
        .groupBy(settings.columns)
        .agg(
            *[F.sum(name).alias(name) for name in ("outliers", "pairs", "alerts")],
            count_if(col("alerts") > 0).alias("alerted_sensors"),
        )
    )
    return settings.join(totals, settings.columns, "left").fillna(0)


def _exceeds_threshold(deviation: Column, threshold: Column | float) -> Column:
    return (deviation > threshold) & ~isnan(deviation)
