"""Queries for sensor attributes and reading enrichment."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwatch.functions.grid import cell_index_to_hex
from rillwatch.jobs.enrichment import backfill_measurements, refresh_snapshot
from rillwatch.operators import attributes, audits, enrichment
from rillwatch.plans.workspace import Workspace
from rillwatch.sources.datasets import load

log = logging.getLogger(__name__)

READING_COLUMNS = ("seq", "sensor_id", "ts")


def enrichment_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill measurements from the stored packets, using attributes as of each event time."""
    inputs = {"packets": "raw_packets", "updates": "update_messages"}
    workspace = Workspace(spark, data_dir)
    workspace.run(backfill_measurements, inputs, ["measurements", "quarantine"])
    return workspace.read("measurements").drop("arrived_at")


def enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its sensor's attribute values as of the reading's event time."""
    readings, updates = _load_readings_and_updates(spark, data_dir)
    return enrichment.enrich_asof(readings.select(*READING_COLUMNS), updates)


def enrich_two_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading from state that retains only the last two versions of each attribute."""
    readings, updates = _load_readings_and_updates(spark, data_dir)
    return enrichment.enrich_two_version(readings.select(*READING_COLUMNS), updates)


def enrich_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's location and calibrated value, falling back to factory defaults."""
    readings, updates = _load_readings_and_updates(spark, data_dir)
    return enrichment.enrich_with_defaults(readings, updates).drop(
        "arrived_at", "ts", "raw_value"
    )


def enrich_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with attributes from the stored snapshot and the update log."""
    readings, updates = _load_readings_and_updates(spark, data_dir)
    snapshot = load(spark, data_dir, "attribute_snapshot")
    invalid_count = snapshot.filter(~attributes.is_valid_snapshot_entry()).count()
    log.info("%d snapshot entries are unreadable", invalid_count)
    return enrichment.enrich_from_snapshot(
        readings.select(*READING_COLUMNS), snapshot, updates
    )


def calibrate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading to a physical value using the calibration curve as of its event time."""
    calibrated = enrichment.calibrate(*_load_readings_and_updates(spark, data_dir))
    return calibrated.select(*READING_COLUMNS, "status", "con_value")


def stale_enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose live enrichment is stale because of a late-arriving update."""
    return audits.find_stale_enrichment(*_load_readings_and_updates(spark, data_dir))


def attribute_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous value of each sensor attribute."""
    return attributes.build_attribute_state(load(spark, data_dir, "attribute_updates"))


def refresh_attribute_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update log into a copy of the attribute snapshot and return it."""
    inputs = {"updates": "attribute_updates", "initial": "attribute_snapshot"}
    return (
        Workspace(spark, data_dir)
        .run(refresh_snapshot, inputs, ["snapshot"])
        .read("snapshot")
    )


def parse_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each calibration curve into its knots and a validity flag."""
    curves = attributes.parse_curve_updates(load(spark, data_dir, "attribute_updates"))
    return curves.select("seq", "sensor_id", "xs", "ys", "valid")


def assign_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location update with its coordinates and hexagonal grid cell."""
    locations = attributes.parse_location_updates(
        load(spark, data_dir, "attribute_updates")
    )
    return locations.select("seq", "sensor_id", "lat", "lon", "grid_cell")


def h3_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid location's H3 index at resolution 8, as an integer and a hex string."""
    valid = assign_grid_cells(spark, data_dir).filter(col("lat").isNotNull())
    indexed = valid.withColumnRenamed("grid_cell", "h3_index")
    return indexed.withColumn("h3_address", cell_index_to_hex(col("h3_index")))


def sensor_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor relocations of more than 100 metres, with their timestamp and distance."""
    return attributes.find_relocations(load(spark, data_dir, "attribute_updates"))


def _load_readings_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "readings"), load(spark, data_dir, "attribute_updates")
