"""Starting, resuming and awaiting a job's streaming queries."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rillwatch import schemas
from rillwatch.functions.times import to_interval_string
from rillwatch.sources.files import Folder
from rillwatch.sources.topics import EARLIEST, SOURCE_FILE_COLUMN, LATEST, open_topic
from rillwatch.streaming.batches import MicroBatch, get_compacted_parts
from rillwatch.streaming.inputs import StreamInput

MAX_BATCH_BYTES = 4 << 30
MAX_LAG = timedelta(minutes=10)


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    A job restarted with the same ``checkpoint`` folder resumes where it stopped. ``start``
    (``earliest`` or ``latest``) applies only to the first run. With a ``trigger`` the job runs
    until stopped; without one it processes the available data and exits. ``settings`` are Spark
    configuration overrides that apply only to the job's queries.

    ``max_batch_bytes`` splits a backlog into batches of about that size, each checkpointed
    separately. The job waits for a partition unless it has been idle for longer than ``max_lag``.
    """

    spark: SparkSession
    checkpoint: str
    start: str | None = None
    trigger: timedelta | None = None
    settings: dict[str, str] = field(default_factory=dict)
    max_batch_bytes: int | None = None
    max_lag: timedelta = MAX_LAG

    def __post_init__(self):
        if self.start not in (None, EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r} or {LATEST!r}, not {self.start!r}"
            )

    def is_first_start(self) -> bool:
        """Return whether this checkpoint has no input subscriptions yet."""
        return not Folder(self.spark, self.checkpoint).has("inputs")

    def child(self, name: str) -> "StreamRun":
        """Return a copy of this configuration that checkpoints to the subfolder ``name``."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def subscribe(
        self,
        name: str,
        address: str,
        schema: StructType = schemas.MESSAGES,
        with_partition: bool = False,
    ) -> DataFrame:
        """Return input ``name`` as a stream of messages, or of typed rows given a ``schema``."""
        source = StreamInput(address, schema)
        stream = source.as_stream(
            self._deliveries(name, source, self.max_batch_bytes), name
        )
        return stream if with_partition else stream.drop("source_partition")

    def consume(
        self,
        name: str,
        inputs: dict[str, StreamInput],
        handler: Callable[[MicroBatch], None],
    ) -> StreamingQuery:
        """Start query ``name``, calling ``handler`` on each micro-batch of the unioned ``inputs``.

        Rows include ``input`` and ``source_partition`` columns. The byte limit applies only to the
        first input: the others are reference or companion data and must not lag behind it.
        """
        union_all = partial(
            reduce, lambda a, b: a.unionByName(b, allowMissingColumns=True)
        )
        byte_limits = {next(iter(inputs)): self.max_batch_bytes}
        stream = union_all(
            self._deliveries(key, source, byte_limits.get(key)).withColumn(
                "input", lit(key)
            )
            for key, source in inputs.items()
        )
        is_passthrough = not self.max_batch_bytes and all(
            source.is_plain for source in inputs.values()
        )

        def prepare_and_handle(batch: MicroBatch) -> None:
            records = union_all(
                source.in_batch(
                    batch, key, bool(byte_limits.get(key)), self._progress_dir(key)
                )
                for key, source in inputs.items()
            )
            # Each branch of a union scans the whole batch, so avoid splitting pass-through inputs.
            batch.rows = (
                batch.rows.select(records.columns)
                if is_passthrough and len(inputs) > 1
                else records
            )
            handler(batch)

        return self.each_batch(name, stream, prepare_and_handle)

    def publish(self, name: str, stream: DataFrame, address: str) -> StreamingQuery:
        """Start query ``name``, appending ``stream`` to a topic or folder."""
        return self._launch(name, open_topic(address).writer(stream))

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start query ``name``, calling ``handler`` on each micro-batch."""
        folder = Folder(self.spark, f"{self.checkpoint}/{name}")
        folder.write_text_once("producer", uuid.uuid4().hex)
        producer_id = folder.read_text("producer")
        written_parts: list[str] = []

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with MicroBatch(df, batch_id, folder, producer_id) as batch:
                handler(batch)
                batch.finish()
            written_parts.extend(batch.written_parts)
            for part in get_compacted_parts(written_parts, batch_id):
                folder.discard(f"state/{part}")
                written_parts.remove(part)

        return self._launch(
            name, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def counters(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the counters reported by query ``name``, one row per micro-batch."""
        folder = Folder(self.spark, f"{self.checkpoint}/{name}/counters")
        folder.create()
        return self.spark.read.schema(schema).json(folder.path)

    def _progress_dir(self, name: str) -> str:
        return f"{self.checkpoint}/inputs/{name}"

    def _deliveries(
        self, name: str, source: StreamInput, max_bytes: int | None
    ) -> DataFrame:
        progress_dir = self._progress_dir(name)
        stream = source.topic.subscribe(
            self.spark, self.start or EARLIEST, progress_dir, max_bytes
        )
        # Spark does not prune micro-batch columns; only byte-limited inputs need the source file.
        return stream if max_bytes else stream.drop(SOURCE_FILE_COLUMN)

    def _launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        if self.trigger is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self.trigger))
        # A query copies the session config on start, so the overrides can be reverted immediately.
        conf = self.spark.conf
        with ExitStack() as stack:
            for key, value in self.settings.items():
                if (previous_value := conf.get(key, None)) is None:
                    stack.callback(conf.unset, key)
                else:
                    stack.callback(conf.set, key, previous_value)
                conf.set(key, value)
            return writer.option(
                "checkpointLocation", f"{self.checkpoint}/{name}/spark"
            ).start()


def list_superseded_state_dirs(spark: SparkSession, query_dir: str) -> list[str]:
    """List the state directories that a query has compacted and will never read again.

    A run deletes only the ones it wrote. Those from earlier runs must be removed manually.
    """
    folder = Folder(spark, query_dir)
    last_committed_id = max(
        map(int, filter(str.isdigit, folder.names("spark/commits"))), default=0
    )
    return [
        f"{folder.path}/state/{p}"
        for p in get_compacted_parts(folder.names("state"), last_committed_id)
    ]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
