"""Jobs that load and maintain the archive."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillwatch import schemas
from rillwatch.operators.archive import (
    to_archive_rows,
    recalibrate_measurements,
    with_severity,
)
from rillwatch.operators.enrichment import enrich_constant
from rillwatch.operators.messages import (
    ALERT,
    DEVICE_MEASUREMENT,
    MEASUREMENT,
    UPDATE,
    accepted,
    rejected,
    validation_counters,
)
from rillwatch.operators.writes import has_non_null_key
from rillwatch.sources.archive import ARCHIVE_TABLE_SPECS, Archive, copy_archive
from rillwatch.sources.concurrency import map_concurrently
from rillwatch.sources.datasets import read_messages, read_parquet
from rillwatch.sources.tables import Table
from rillwatch.sources.topics import LATEST, get_arrival_order_columns
from rillwatch.streaming.runs import MicroBatch, StreamRun

# Source message format for each archive table.
FORMATS = {"measurements": MEASUREMENT, "parameters": UPDATE, "alarms": ALERT}


def start_archiving(
    run: StreamRun,
    *,
    measurements: str,
    updates: str,
    alerts: str,
    archive: str,
    fresh: bool = False,
    order_by_arrival_time: bool = False,
) -> list[StreamingQuery]:
    """Stream the measurement, update and alert topics to the archive, inserting only new keys.

    Records are deduplicated against the archive itself, so there is no lateness limit and replays
    are idempotent. With ``fresh``, the three tables are dropped first, but only on a checkpoint's
    first start: a restart with the same options must not delete data that it will not reprocess.
    """
    tables = Archive(run.spark, archive)
    tables.create(fresh and run.is_first_start())

    def write_batch(table: str, batch: MicroBatch) -> None:
        inspected = batch.cache(FORMATS[table].inspect(batch.rows).drop("payload"))
        batch.report(inspected, validation_counters())
        records = (
            with_severity(accepted(inspected))
            if table == "alarms"
            else accepted(inspected)
        )
        order_by = get_arrival_order_columns(order_by_arrival_time)
        tables[table].insert_absent(to_archive_rows(records, table, order_by))

    topics = {"measurements": measurements, "parameters": updates, "alarms": alerts}
    return [
        run.each_batch(
            table, run.subscribe(table, address), partial(write_batch, table)
        )
        for table, address in topics.items()
    ]


def start_passthrough(
    run: StreamRun,
    *,
    packets: str,
    updates: str,
    measurements: str,
    archive: str,
    create: bool = False,
    fresh: bool = False,
) -> list[StreamingQuery]:
    """Smoke-test a deployment end to end, from the device topics to the archive.

    Packets are enriched with constant attributes, published, and upserted (last write wins).
    Updates are only counted. By default, the job starts from the latest offsets. The archive is
    created only with ``create``, or with ``fresh``, which also drops it on the first start.
    """
    run = replace(run, start=run.start or LATEST)
    tables = Archive(run.spark, archive)
    if create or fresh:
        tables.create(fresh and run.is_first_start())
    if not tables["measurements"].exists():
        raise FileNotFoundError(
            f"there is no archive in {archive}; ask for it to be created"
        )

    def process_packets(batch: MicroBatch) -> None:
        inspected = batch.cache(DEVICE_MEASUREMENT.inspect(batch.rows).drop("payload"))
        batch.report(inspected, validation_counters())
        enriched = enrich_constant(accepted(inspected))
        batch.publish(MEASUREMENT.encode(enriched), measurements)
        tables["measurements"].upsert(
            to_archive_rows(enriched, "measurements", last_wins=True)
        )

    def count_updates(batch: MicroBatch) -> None:
        batch.report(UPDATE.inspect(batch.rows), validation_counters())

    return [
        run.each_batch(
            "measurements", run.subscribe("packets", packets), process_packets
        ),
        run.each_batch("updates", run.subscribe("updates", updates), count_updates),
    ]


def import_archive(
    spark: SparkSession, *, data_dir: str, archive: str
) -> dict[str, int]:
    """Create a new archive from the three archived tables in a dataset folder."""
    if any(Archive(spark, archive)[table].exists() for table in ARCHIVE_TABLE_SPECS):
        raise FileExistsError(f"there already is an archive in {archive}")
    tables = copy_archive(spark, data_dir, archive)
    return {table: tables[table].read().count() for table in ARCHIVE_TABLE_SPECS}


def rebuild_archive(
    spark: SparkSession,
    *,
    measurements: str,
    updates: str,
    alerts: str,
    archive: str,
    quarantine: str,
    fresh: bool = False,
) -> dict[str, int]:
    """Load the archive from stored measurement and update logs and alert messages.

    The first write per key wins. With ``fresh``, the tables are dropped first; otherwise existing
    rows are kept and only new keys are inserted. Invalid records are written to one quarantine
    table per archive table, and their counts are returned.
    """
    logs = {
        "measurements": read_parquet(spark, measurements, schemas.MEASUREMENTS),
        "parameters": read_parquet(spark, updates, schemas.UPDATES),
    }
    inspected = ALERT.inspect(read_messages(spark, alerts))
    inputs = {
        table: (df, _filter_missing_keys(df, table)) for table, df in logs.items()
    }
    inputs["alarms"] = (with_severity(accepted(inspected)), rejected(inspected))

    tables = Archive(spark, archive)
    tables.create(fresh)

    def load_table(table: str) -> int:
        records, rejected_df = inputs[table]
        tables[table].insert_absent(to_archive_rows(records, table))
        return Table(spark, f"{quarantine}/{table}").replace(rejected_df).count()

    return {
        f"rejected_{table}": count
        for table, count in map_concurrently(spark, inputs, load_table).items()
    }


def upsert_measurements(
    spark: SparkSession, *, measurements: str, archive: str, quarantine: str
) -> dict[str, int]:
    """Upsert a stored measurement log into the archive. The last write per key wins."""
    measurements_df = read_parquet(spark, measurements, schemas.MEASUREMENTS)
    quarantined = Table(spark, quarantine).replace(
        _filter_missing_keys(measurements_df, "measurements")
    )
    rows = to_archive_rows(measurements_df, "measurements", last_wins=True)
    Archive(spark, archive)["measurements"].upsert(rows)
    return {"rejected": quarantined.count()}


def recalibrate_archive(spark: SparkSession, *, archive: str) -> dict[str, int]:
    """Recompute the archive's converted values from its calibration history."""
    tables = Archive(spark, archive)
    corrections = recalibrate_measurements(
        tables["measurements"].read(), tables["parameters"].read()
    )
    return {"changed": tables["measurements"].upsert(corrections)}


def compact_archive(spark: SparkSession, *, archive: str) -> dict[str, int]:
    """Compact the small folders written by the streaming archive job. Stop that job first."""
    tables = Archive(spark, archive)
    return {
        f"merged_{table}_folders": tables[table].compact()
        for table in ARCHIVE_TABLE_SPECS
    }


def _filter_missing_keys(df: DataFrame, table: str) -> DataFrame:
    return df.filter(~has_non_null_key(ARCHIVE_TABLE_SPECS[table].key))
