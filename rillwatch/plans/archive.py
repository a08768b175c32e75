"""Queries that read or validate the archive, or modify a copy of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwatch.functions.alerts import parse_alarm_message
from rillwatch.jobs import archiving
from rillwatch.operators import archive
from rillwatch.plans.workspace import MEASUREMENT_LOG, Workspace
from rillwatch.sources.archive import copy_archive
from rillwatch.sources.datasets import load


def archive_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rebuild a copy of the archive from the retained logs, and return its contents."""
    inputs = {
        "measurements": "measurements",
        "updates": "attribute_updates",
        "alerts": "alert_messages",
    }
    workspace = Workspace(spark, data_dir)
    archive_copy = copy_archive(spark, data_dir, workspace.path("archive"))
    workspace.run(
        archiving.rebuild_archive, inputs, ["archive", "quarantine"], fresh=True
    )
    return archive_copy.read_all()


def upsert_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a copy of the archived measurements (last write wins) and return it."""
    workspace = Workspace(spark, data_dir)
    archive_copy = copy_archive(
        spark, data_dir, workspace.path("archive"), ["measurements"]
    )
    workspace.run(
        archiving.upsert_measurements, MEASUREMENT_LOG, ["archive", "quarantine"]
    )
    return archive_copy["measurements"].read()


def recalibrate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the archived measurements, recalibrated with the archived curves."""
    workspace = Workspace(spark, data_dir)
    archive_copy = copy_archive(
        spark, data_dir, workspace.path("archive"), ["measurements", "parameters"]
    )
    workspace.run(archiving.recalibrate_archive, {}, ["archive"])
    return archive_copy["measurements"].read()


def archive_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate measurement keys, with the first and last value written for each."""
    return archive.find_key_conflicts(load(spark, data_dir, "measurements"))


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the measurement log per sensor and day."""
    measurement_log = load(spark, data_dir, "measurements")
    return archive.reconcile(
        measurement_log, load(spark, data_dir, "archived_measurements")
    )


def latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest archived measurements for each sensor."""
    return archive.latest_per_sensor(load(spark, data_dir, "archived_measurements"), 10)


def latest_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's three latest alarms, with value and severity parsed from the message."""
    latest = archive.latest_per_sensor(load(spark, data_dir, "archived_alarms"), 3)
    alarms = latest.select("sensor_id", "ts", "recency", "message")
    return alarms.withColumns(parse_alarm_message(col("message")))


def parameter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived version of each sensor attribute with its validity period."""
    return archive.build_parameter_history(load(spark, data_dir, "archived_parameters"))


def alarm_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich archived alarms with the as-of sensor location and surrounding measurement stats."""
    return archive.build_alarm_context(**_load_archived_tables(spark, data_dir))


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one status row for each sensor in the archive."""
    return archive.fleet_status(**_load_archived_tables(spark, data_dir))


def _load_archived_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    table_names = ("measurements", "parameters", "alarms")
    return {name: load(spark, data_dir, f"archived_{name}") for name in table_names}
