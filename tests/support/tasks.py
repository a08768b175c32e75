"""Helpers for inspecting how Spark distributes rows across tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support.data import setting


@contextmanager
def as_if_large(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def get_max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition when all columns are computed."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, adding their count to ``accumulator`` each time Spark computes them."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)
