"""Compare each sensor with its peers: the other sensors of the same type in the same grid cell.

Measurements are first aggregated to one mean per sensor and 15-minute window, so high-frequency
sensors neither bias the result nor skew the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from rillwatch.functions.slopes import median_slope
from rillwatch.functions.times import DAY, HOUR, QUARTER_HOUR, floor_time, to_epoch
from rillwatch.operators.joins import join_summary
from rillwatch.operators.neighborhood import (
    NEIGHBORHOOD_KEY,
    filter_valid_neighborhoods,
)
from rillwatch.operators.ordering import partition_ordered_rows, slice_rows
from rillwatch.operators.ranks import lower_median
from rillwatch.sources.files import materialize

WINDOW_KEY = (*NEIGHBORHOOD_KEY, "window_start")
SENSOR_KEY = (*NEIGHBORHOOD_KEY, "sensor_id")
# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-6


def varies(value: str) -> Column:
    """Return an aggregate that checks whether a group's value range is at least ``EPSILON``."""
    return F.max(value) - F.min(value) >= EPSILON


def compute_window_means(measurements: DataFrame) -> DataFrame:
    """Compute each sensor's ``own_mean`` per neighbourhood and 15-minute window."""
    return (
        filter_valid_neighborhoods(measurements)
        .withColumn("window_start", floor_time("ts", QUARTER_HOUR))
        .groupBy(*WINDOW_KEY, "sensor_id")
        .agg(avg("raw_value").alias("own_mean"))
    )


def with_peer_mean(means: DataFrame) -> DataFrame:
    """Add the ``peers`` count and ``peer_mean`` to window means; the mean is null without peers."""
    ordered = partition_ordered_rows(means, WINDOW_KEY, ["sensor_id"])
    peer_totals = ordered.others(col("own_mean"), "peers", "total").rows
    return peer_totals.select(
        *means.columns, "peers", try_divide("total", "peers").alias("peer_mean")
    )


def compare_with_peers(measurements: DataFrame) -> DataFrame:
    """Return the output of :func:`compute_window_means` with each sensor's peer mean added."""
    return with_peer_mean(materialize(compute_window_means(measurements)))


def compute_peer_correlation(
    measurements: DataFrame, min_windows: int = 12
) -> DataFrame:
    """Compute the Pearson correlation between each sensor and its peer mean.

    It is null if either series is constant. Neighbourhood alerts are unreliable where it is low.
    """
    with_peers = compare_with_peers(measurements).filter(col("peers") > 0)
    stddev_product = stddev_pop("own_mean") * stddev_pop("peer_mean")
    correlation = try_divide(covar_pop("own_mean", "peer_mean"), stddev_product)
    per_sensor = with_peers.groupBy(*SENSOR_KEY).agg(
        count("*").alias("windows"),
        when(varies("own_mean") & varies("peer_mean"), correlation).alias(
            "correlation"
        ),
    )
    return per_sensor.filter(col("windows") >= min_windows)


def estimate_drift_trend(measurements: DataFrame, min_windows: int = 24) -> DataFrame:
    """Estimate each sensor's daily drift from its peers using an outlier-robust Theil-Sen slope.

    Each sensor's series is collected into a single row, with at most 96 values per day.
    """
    with_peers = compare_with_peers(measurements).filter(col("peers") > 0)
    point = struct(
        to_epoch("window_start", QUARTER_HOUR).alias("quarter"),
        (col("own_mean") - col("peer_mean")).alias("gap"),
    )
    daily_drift = col("slope") * (DAY / QUARTER_HOUR)
    return (
        with_peers.groupBy(*SENSOR_KEY)
        .agg(
            count("*").alias("windows"), sort_array(collect_list(point)).alias("points")
        )
        .filter(col("windows") >= min_windows)
        .withColumn("slope", median_slope(col("points.quarter"), col("points.gap")))
        .withColumn(
            "drift_per_day",
            when(F.abs(daily_drift) < EPSILON, 0.0).otherwise(daily_drift),
        )
        .drop("points", "slope")
    )


def find_clogged_inlets(
    measurements: DataFrame,
    min_rise: float = 10.0,
    min_excess: float = 10.0,
    min_sensors: int = 3,
) -> DataFrame:
    """Find level sensors that rise much more than their grid cell during cell-wide rainfall.

    A sensor's rise is its hourly median minus its overall median. The cell's rise is the median
    of its sensors' rises.
    """
    levels = filter_valid_neighborhoods(measurements).filter(col("type") == "level")
    levels = levels.withColumn("hour_start", floor_time("ts", HOUR))
    inlet_key = ["grid_cell", "sensor_id"]
    cell_hour_key = ["grid_cell", "hour_start"]
    baselines = lower_median(levels, inlet_key, "raw_value", "baseline")
    hourly_medians = lower_median(
        levels, [*inlet_key, "hour_start"], "raw_value", "level"
    )
    rise = (col("level") - col("baseline")).alias("rise")
    rises = materialize(
        hourly_medians.join(baselines, inlet_key).select(
            *cell_hour_key, "sensor_id", rise
        )
    )

    rain_hours = lower_median(
        rises, cell_hour_key, "rise", "cell_rise", row_id="sensor_id"
    ).filter((col("size") >= min_sensors) & (col("cell_rise") > min_rise))
    return (
        join_summary(rises, rain_hours, cell_hour_key)
        .filter(col("rise") - col("cell_rise") > min_excess)
        .select(*rises.columns, "cell_rise", col("size").alias("sensors"))
    )


def estimate_sensor_offsets(measurements: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each sensor's constant offset from its neighbourhood's common signal.

    Window levels and sensor offsets are fitted by alternating least squares, starting from zero
    offsets. A neighbourhood no larger than a slice is fitted in one task; larger ones use joins.
    """
    with_peers = compare_with_peers(measurements).filter(col("peers") > 0)
    means = materialize(with_peers.select(*WINDOW_KEY, "sensor_id", "own_mean"))
    group_sizes = means.groupBy(*NEIGHBORHOOD_KEY).count()
    large_groups = group_sizes.filter(col("count") > slice_rows(means.sparkSession))
    if large_groups.isEmpty():
        return _fit_offsets_per_group(means, iterations)
    small_group_rows, large_group_rows = (
        join_summary(means, large_groups, NEIGHBORHOOD_KEY, how)
        for how in ("anti", "semi")
    )
    large_group_offsets = _fit_offsets_with_joins(
        materialize(large_group_rows), iterations
    )
    return _fit_offsets_per_group(small_group_rows, iterations).unionByName(
        large_group_offsets
    )


def _fit_offsets_per_group(means: DataFrame, iterations: int) -> DataFrame:
    def fit(group: pa.Table) -> pa.Table:
        sensor_idx, window_idx = (
            pc.dictionary_encode(group[name].combine_chunks()).indices.to_numpy()
            for name in ("sensor_id", "window_start")
        )
        own_means, windows_per_sensor, sensors_per_window = group[
            "own_mean"
        ].to_numpy(), *map(np.bincount, (sensor_idx, window_idx))
        offsets = np.zeros(len(windows_per_sensor))
        for _ in range(iterations):
            levels = (
                np.bincount(window_idx, own_means - offsets[sensor_idx])
                / sensors_per_window
            )
            offsets = (
                np.bincount(sensor_idx, own_means - levels[window_idx])
                / windows_per_sensor
            )
        unique_sensors = group.take(np.unique(sensor_idx, return_index=True)[1])
        key_cols = {name: unique_sensors[name] for name in SENSOR_KEY}
        return pa.table(
            {**key_cols, "windows": windows_per_sensor, "sensor_offset": offsets}
        )

    schema = "grid_cell long, type string, sensor_id string, windows long, sensor_offset double"
    return means.groupBy(*NEIGHBORHOOD_KEY).applyInArrow(fit, schema)


def _fit_offsets_with_joins(means: DataFrame, iterations: int) -> DataFrame:
    own_mean = col("own_mean")
    window_count = count("*").alias("windows")
    level = avg(own_mean - col("sensor_offset")).alias("level")
    offset = avg(own_mean - col("level")).alias("sensor_offset")
    offsets = means.groupBy(*SENSOR_KEY).agg(
        window_count, lit(0.0).alias("sensor_offset")
    )
    for _ in range(iterations):
        levels = means.join(offsets, list(SENSOR_KEY)).groupBy(*WINDOW_KEY).agg(level)
        offsets = materialize(
            join_summary(means, levels, WINDOW_KEY)
            .groupBy(*SENSOR_KEY)
            .agg(window_count, offset)
        )
    return offsets
