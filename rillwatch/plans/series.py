"""Queries that aggregate the measurement log or analyse per-sensor time series."""

from pyspark.sql import DataFrame, SparkSession

from rillwatch.jobs.monitoring import build_rollup, sketch_sensors
from rillwatch.operators import audits, series, summaries
from rillwatch.plans.workspace import MEASUREMENT_LOG, Workspace
from rillwatch.sources.datasets import load


def measurement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up measurements by type, grid cell and hour, with subtotals."""
    workspace = Workspace(spark, data_dir).run(
        build_rollup, MEASUREMENT_LOG, ["summary"]
    )
    return workspace.read("summary")


def resample_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's measurements to 5-minute intervals."""
    return series.resample(load(spark, data_dir, "measurements"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where a sensor is stuck at one value, which the neighbourhood rule misses."""
    return series.find_stuck_intervals(load(spark, data_dir, "measurements"))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that arrive behind a 60-second event-time watermark."""
    measurements_df = load(spark, data_dir, "measurements")
    return audits.find_late_rows(measurements_df.select("seq", "sensor_id", "ts"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily distinct sensor counts per type from stored sketches."""
    workspace = Workspace(spark, data_dir).run(
        sketch_sensors, MEASUREMENT_LOG, ["sketches"]
    )
    return summaries.estimate_active_sensors(workspace.read("sketches"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the raw values in each neighbourhood."""
    return summaries.estimate_value_quantiles(load(spark, data_dir, "measurements"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sensors by measurement count."""
    return summaries.find_top_senders(load(spark, data_dir, "measurements"))


def tap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 measurements per type, for inspection."""
    sample_df = summaries.sample_per_type(load(spark, data_dir, "measurements"))
    return sample_df.select(
        "type", "draw", "population", "seq", "sensor_id", "ts", "raw_value"
    )
