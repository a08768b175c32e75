"""Replay of stored logs through a streaming job, for backtests and deployment dry runs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rillwatch.sources.concurrency import map_concurrently
from rillwatch.sources.files import create_scratch_dir
from rillwatch.sources.topics import EARLIEST, FolderTopic
from rillwatch.streaming.runs import StreamRun, await_all

NUM_CHUNKS_CONF_KEY = "spark.rillwatch.replayInstalments"
DEFAULT_NUM_CHUNKS = 2


class Replay:
    """Temporary topics, outputs and a checkpoint for replaying one job.

    Logs are published in chunks. The job is started and stopped once per chunk, so a replay also
    exercises recovery from the checkpoint.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = create_scratch_dir(spark, "replay")
        # Stateful queries cannot coalesce shuffle partitions, so avoid the default of 200.
        conf_key = "spark.sql.shuffle.partitions"
        num_partitions = spark.conf.get(conf_key, None) or str(
            spark.sparkContext.defaultParallelism
        )
        self.run = StreamRun(
            spark, self.path("checkpoint"), EARLIEST, None, {conf_key: num_partitions}
        )

    def path(self, name: str) -> str:
        """Return the path of the job's input or output ``name``."""
        return f"{self._root}/{name}"

    def play(
        self,
        job: Callable[..., list[StreamingQuery]],
        inputs: dict[str, DataFrame],
        outputs: Sequence[str],
        by: str = "arrived_at",
        **options,
    ) -> "Replay":
        """Run ``job`` over all ``inputs``, passing input and output paths as keyword arguments.

        When ``by`` is ``arrived_at``, all logs share the same chunk boundaries, and the first log,
        which drives the job's clock, is closed with the last chunk. With any other column, for jobs
        that never buffer rows, each log is split independently.
        """
        spark = self.spark
        num_chunks = int(spark.conf.get(NUM_CHUNKS_CONF_KEY, str(DEFAULT_NUM_CHUNKS)))
        by_arrival = by == "arrived_at"
        clock_input = next(iter(inputs))
        if by_arrival:
            shared_index = _assign_chunk_index(
                inputs[clock_input], unix_micros(by), num_chunks
            )
            chunk_indices = dict.fromkeys(inputs, shared_index)
        else:
            sort_key = col(by).cast("long")
            chunk_indices = map_concurrently(
                spark,
                inputs,
                lambda n: _assign_chunk_index(inputs[n], sort_key, num_chunks),
            )

        paths = {name: self.path(name) for name in (*inputs, *outputs)}

        def publish_chunk(chunk_index: int, name: str) -> None:
            chunk = inputs[name].filter(chunk_indices[name] == chunk_index)
            FolderTopic(paths[name]).publish(chunk, f"instalment-{chunk_index}")

        for chunk_index in range(num_chunks):
            map_concurrently(spark, inputs, partial(publish_chunk, chunk_index))
            if by_arrival and chunk_index == num_chunks - 1:
                FolderTopic(paths[clock_input]).close(spark)
            await_all(job(self.run, **paths, **options))
        return self

    def read(self, name: str) -> DataFrame:
        """Read all rows that the job appended to its output ``name``."""
        return self.spark.read.option("recursiveFileLookup", "true").parquet(
            self.path(name)
        )


def _assign_chunk_index(df: DataFrame, sort_key: Column, num_chunks: int) -> Column:
    """Return a zero-based chunk index that splits ``df`` by ``sort_key`` into near-equal chunks."""
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        quantiles and df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0]
    )
    return sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries or []), lit(0)
    )
