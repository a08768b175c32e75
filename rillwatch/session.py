"""SparkSession setup shared by the CLI and the tests."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "rillwatch", local_cores: int | None = None
) -> SparkSession:
    """Get or create a SparkSession with its time zone set to UTC.

    If ``local_cores`` is set, Spark runs in local mode with one shuffle partition per core.
    Otherwise the master and all resource settings come from ``spark-submit``.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The default INT96 encoding has no statistics, which prevents data skipping on timestamps.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Each micro-batch runs several plans. Keep their generated code cached across batches.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Allow adaptive query execution to coalesce and split the partitions of cached plans too.
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", str(local_cores))
    return builder.getOrCreate()
