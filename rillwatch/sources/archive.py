"""Archive tables for long-term storage of measurements, attribute updates and alarms."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rillwatch import schemas
from rillwatch.functions.times import DAY
from rillwatch.sources.concurrency import map_concurrently
from rillwatch.sources.datasets import load
from rillwatch.sources.tables import PrimaryKeyTable


class ArchiveTableSpec(NamedTuple):
    """The schema, primary key and date partition period of an archive table."""

    schema: StructType
    key: tuple[str, ...]
    period: timedelta


# Updates and alarms are much rarer than measurements, so their partitions cover longer periods.
ARCHIVE_TABLE_SPECS = {
    "measurements": ArchiveTableSpec(
        schemas.ARCHIVED_MEASUREMENTS, ("sensor_id", "ts"), DAY
    ),
    "parameters": ArchiveTableSpec(
        schemas.ARCHIVED_PARAMETERS, ("sensor_id", "parameter", "ts"), 28 * DAY
    ),
    "alarms": ArchiveTableSpec(schemas.ARCHIVED_ALARMS, ("sensor_id", "ts"), 7 * DAY),
}


class Archive:
    """The archive stored at ``path``. Access tables by name, e.g. ``archive["measurements"]``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._tables = {
            name: PrimaryKeyTable(spark, f"{path}/{name}", spec.key, spec.period)
            for name, spec in ARCHIVE_TABLE_SPECS.items()
        }

    def __getitem__(self, name: str) -> PrimaryKeyTable:
        return self._tables[name]

    def create(self, fresh: bool = False) -> None:
        """Create any missing tables. If ``fresh`` is set, drop all three first."""
        for name, spec in ARCHIVE_TABLE_SPECS.items():
            self[name].create(spec.schema, fresh)

    def read_all(self) -> DataFrame:
        """Return the union of all tables, with the source table name in the ``archive`` column."""
        table_dfs = [
            self[name].read().withColumn("archive", lit(name))
            for name in ARCHIVE_TABLE_SPECS
        ]
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), table_dfs
        )
        return union_df.fillna({"parameter": ""}).select(
            "archive",
            "sensor_id",
            "ts",
            "parameter",
            "value",
            "type",
            "unit",
            "location",
            "raw_value",
            "con_value",
            "message",
        )


def copy_archive(
    spark: SparkSession,
    data_dir: str,
    path: str,
    tables: Sequence[str] = tuple(ARCHIVE_TABLE_SPECS),
) -> Archive:
    """Copy the dataset's archived tables into an archive at ``path`` and return it."""
    archive = Archive(spark, path)
    map_concurrently(
        spark,
        tables,
        lambda n: archive[n].replace(load(spark, data_dir, f"archived_{n}")),
    )
    return archive
