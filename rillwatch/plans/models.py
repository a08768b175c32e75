"""Queries that fit a model to the measurement log, save it, and apply the saved model."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillwatch.jobs import modeling
from rillwatch.plans.workspace import MEASUREMENT_LOG, Workspace


def arima_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest per-sensor ARIMA forecasts, training on earlier data and testing on later data."""
    return _run_model_job(modeling.backtest_forecasts, spark, data_dir)


def learned_alert_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an outlier band for each neighbourhood and compare it with the fixed band."""
    workspace = Workspace(spark, data_dir)
    return workspace.run(modeling.learn_alert_bands, MEASUREMENT_LOG, ["bands"]).read(
        "bands"
    )


def impute_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each sensor's missing 15-minute windows from its peers."""
    return _run_model_job(modeling.impute_gaps, spark, data_dir)


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors by their daily profile."""
    return _run_model_job(modeling.cluster_profiles, spark, data_dir).drop("profile")


def escalation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score later outliers for escalation with a classifier trained on earlier outliers."""
    return _run_model_job(modeling.predict_escalation, spark, data_dir)


def _run_model_job(
    job: Callable[..., dict], spark: SparkSession, data_dir: str
) -> DataFrame:
    return (
        Workspace(spark, data_dir)
        .run(job, MEASUREMENT_LOG, ["model", "output"])
        .read("output")
    )
