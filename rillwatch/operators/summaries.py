"""Summaries of the measurement log: rollups, sketches, quantiles and samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from rillwatch.functions.numbers import is_finite
from rillwatch.functions.times import DAY, HOUR, floor_time, is_late
from rillwatch.operators.neighborhood import NEIGHBORHOOD_KEY, is_usable
from rillwatch.operators.writes import first_write_wins, has_non_null_key
from rillwatch.schemas import NO_CELL, UNCONVERTED, UNKNOWN

# HLL sketches with 2^14 registers take about 8 KB and have a standard error below one percent.
SKETCH_BITS = 14


def quality_counters() -> dict[str, Column]:
    """Return aggregates that count data quality issues. A row may count towards several."""
    return {
        "total_rows": F.count("*"),
        "missing_key": count_if(~has_non_null_key(["sensor_id", "ts"])),
        "non_finite": count_if(~is_finite("raw_value")),
        "unlocated": count_if(col("grid_cell") == NO_CELL),
        "unconverted": count_if(col("con_value") == UNCONVERTED),
        "late": count_if(is_late()),
    }


def rollup(measurements: DataFrame) -> DataFrame:
    """Aggregate deduplicated measurements by type, cell and hour, with cell and type subtotals."""
    usable = _fill_missing_type(measurements.filter(is_usable()))
    columns = ["seq", "sensor_id", "ts", *NEIGHBORHOOD_KEY, "raw_value", "con_value"]
    is_converted = is_finite("con_value") & (col("con_value") != UNCONVERTED)
    grain = ["type", "grid_cell", "hour_start"]
    per_sensor = (
        first_write_wins(usable.select(columns), ["sensor_id", "ts"])
        .withColumn("hour_start", floor_time("ts", HOUR))
        .groupBy(*grain, "sensor_id")
        .agg(
            F.count("*").alias("points"),
            count_if(is_converted).alias("converted"),
            F.min("raw_value").alias("min_raw"),
            F.max("raw_value").alias("max_raw"),
            F.sum("raw_value").alias("total"),
        )
    )
    level = when(grouping("grid_cell") == 1, "type").when(
        grouping("hour_start") == 1, "cell"
    )
    summary = per_sensor.groupingSets([grain, grain[:2], grain[:1]], *grain).agg(
        level.otherwise("cell_hour").alias("grain"),
        F.sum("points").alias("points"),
        count_distinct("sensor_id").alias("sensors"),
        F.sum("converted").alias("converted"),
        F.min("min_raw").alias("min_raw"),
        F.max("max_raw").alias("max_raw"),
        (F.sum("total") / F.sum("points")).alias("mean_raw"),
    )
    return summary.select("grain", *summary.drop("grain").columns)


def hourly_sensor_sketches(measurements: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HLL sketch of sensor IDs per type and hour."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), SKETCH_BITS)
    return (
        _fill_missing_type(measurements.filter(has_non_null_key(["sensor_id", "ts"])))
        .groupBy("type", floor_time("ts", HOUR).alias("period_start"))
        .agg(F.count("*").alias("points"), sketch.alias("sketch"))
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and daily distinct sensor counts per type from the hourly sketches."""
    daily_sketches = sketches.groupBy(
        "type", floor_time("period_start", DAY).alias("period_start")
    ).agg(F.sum("points").alias("points"), hll_union_agg("sketch").alias("sketch"))
    all_sketches = sketches.select(lit("hour").alias("grain"), "*").unionByName(
        daily_sketches.select(lit("day").alias("grain"), "*")
    )
    return all_sketches.withColumn("sensors", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_value_quantiles(
    measurements: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p05, p50 and p95 of raw values per neighborhood.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx("raw_value", list(probabilities.values()), accuracy)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(probabilities)
    ]
    finite = _fill_missing_type(measurements.filter(is_finite("raw_value")))
    return finite.groupBy(*NEIGHBORHOOD_KEY).agg(
        F.count("*").alias("points"), *quantile_cols
    )


def find_top_senders(measurements: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` sensors with the most rows.

    The ``estimate`` column is exact: partial aggregation before the shuffle makes exact counts
    about as cheap as merging frequency sketches.
    """
    order = [desc("estimate"), asc("sensor_id")]
    by_sensor = measurements.filter(has_non_null_key(["sensor_id"])).groupBy(
        "sensor_id"
    )
    top = by_sensor.agg(F.count("*").alias("estimate")).orderBy(*order).limit(count)
    # The unpartitioned window is safe because it runs after the limit.
    return top.select(
        row_number().over(Window.orderBy(*order)).cast("long").alias("place"), "*"
    )


def sample_per_type(
    measurements: DataFrame, count: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``count`` rows per type, numbered by ``draw`` in arrival order.

    Rows are selected by a hash of ``seq``, so the sample does not depend on the file layout.
    """
    filled = _fill_missing_type(measurements)
    type_window = Window.partitionBy("type")
    sampling_window = type_window.orderBy(xxhash64("seq", lit(seed)), "seq")
    return (
        filled.withColumn("draw", row_number().over(sampling_window))
        .filter(col("draw") <= count)
        .withColumn("draw", row_number().over(type_window.orderBy("seq")).cast("long"))
        .join(filled.groupBy("type").agg(F.count("*").alias("population")), "type")
    )


def _fill_missing_type(measurements: DataFrame) -> DataFrame:
    return measurements.fillna({"type": UNKNOWN})
