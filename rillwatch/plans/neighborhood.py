"""Queries that compare sensors with their neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwatch.jobs.alerting import backfill_alerts
from rillwatch.operators import neighborhood, peers, proximity
from rillwatch.plans.workspace import MEASUREMENT_LOG, Workspace
from rillwatch.sources.datasets import load


def neighborhood_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return alerts for sensors that drifted away from their neighbours."""
    workspace = Workspace(spark, data_dir).run(
        backfill_alerts, MEASUREMENT_LOG, ["alerts"]
    )
    return workspace.read("alerts/rows")


def neighborhood_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement with its neighbourhood's EWMA and an outlier flag."""
    return neighborhood.compute_deviations(load(spark, data_dir, "measurements")).drop(
        "deviation"
    )


def outlier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each outlier with the sensor's next outlier within 15 minutes and flag escalation."""
    pairs_df = neighborhood.find_outlier_pairs(
        neighborhood.outliers(load(spark, data_dir, "measurements"))
    )
    flattened_columns = [
        col(side)[column].alias(f"{side}_{column}")
        for side in ("first", "second")
        for column in ("seq", "ts", "deviation")
    ]
    return pairs_df.select("sensor_id", *flattened_columns, "escalates")


def top_deviating_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sensors of each type by neighbourhood outlier rate."""
    return neighborhood.top_deviating_sensors(load(spark, data_dir, "measurements"))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the neighbourhood rule would raise for each of 27 parameter combinations."""
    return neighborhood.sweep_thresholds(load(spark, data_dir, "measurements"))


def area_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify windows with outliers as neighbourhood-wide events or local sensor faults."""
    return neighborhood.find_area_wide_events(load(spark, data_dir, "measurements"))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's 15-minute means with the mean of its peers."""
    return peers.compare_with_peers(load(spark, data_dir, "measurements"))


def peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's correlation with its peers to check that comparing them is valid."""
    return peers.compute_peer_correlation(load(spark, data_dir, "measurements"))


def clogged_inlet_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street inlets whose level rises far more than their neighbours' during rain."""
    return peers.find_clogged_inlets(load(spark, data_dir, "measurements"))


def sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant offset from its neighbourhood, for recalibration."""
    return peers.estimate_sensor_offsets(load(spark, data_dir, "measurements"))


def sensor_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's drift rate against its peers, to catch drift before alerts fire."""
    return peers.estimate_drift_trend(load(spark, data_dir, "measurements"))


def surrounding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's hourly means with those of same-type sensors within 500 metres."""
    return proximity.compute_surrounding_means(load(spark, data_dir, "measurements"))


def outlier_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outliers across grid cells and hours into events such as storms and bursts."""
    return proximity.find_outlier_regions(load(spark, data_dir, "measurements"))
