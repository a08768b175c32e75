"""Dataset readers. A dataset has one ``<name>.parquet`` file or directory per log or table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillwatch import schemas
from rillwatch.sources.tables import Table

TABLES = {
    "raw_packets": schemas.MESSAGES,
    "update_messages": schemas.MESSAGES,
    "measurement_messages": schemas.MESSAGES,
    "alert_messages": schemas.MESSAGES,
    "readings": schemas.READINGS,
    "attribute_updates": schemas.UPDATES,
    "measurements": schemas.MEASUREMENTS,
    "attribute_snapshot": schemas.ATTRIBUTE_SNAPSHOT,
    "archived_measurements": schemas.ARCHIVED_MEASUREMENTS,
    "archived_parameters": schemas.ARCHIVED_PARAMETERS,
    "archived_alarms": schemas.ARCHIVED_ALARMS,
    "metric_samples": schemas.METRIC_SAMPLES,
}
MIN_MESSAGES_PER_TASK = 8_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` within a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, a directory tree or a table's current version using ``schema``."""
    table = Table(spark, path)
    if table.exists():
        return table.read(schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump, repartitioning it if it has too few input splits.

    JSON compresses so well that a file too small to split can take minutes to parse. Such a dump
    is repartitioned to use the idle cores; one with enough splits is returned unchanged.
    """
    messages = read_parquet(spark, path, schemas.MESSAGES)
    num_splits = messages.rdd.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * num_splits > num_cores:
        return messages
    num_tasks = min(num_cores, messages.count() // MIN_MESSAGES_PER_TASK)
    return (
        messages.repartition(num_tasks, "seq") if num_tasks > num_splits else messages
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from a dataset."""
    if TABLES[name] is schemas.MESSAGES:
        return read_messages(spark, table_path(data_dir, name))
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])
