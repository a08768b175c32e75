"""Job inputs: topics read in whole segments, deduplicated, and decoded into logs if needed."""

import hashlib
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from rillwatch import schemas
from rillwatch.functions.times import DAY, to_micros
from rillwatch.operators.messages import MEASUREMENT, UPDATE, accepted, is_rejected
from rillwatch.operators.packets import inspect_packets, packet_readings
from rillwatch.sources.files import Folder
from rillwatch.sources.topics import (
    END_OF_TIME_MICROS,
    SOURCE_FILE_COLUMN,
    FolderTopic,
    KafkaExport,
    KafkaTopic,
    Topic,
    is_heartbeat,
    open_topic,
    record_key,
    list_subscribed_files,
)
from rillwatch.streaming.batches import MicroBatch

# Log schema -> (function that inspects messages, function that extracts records from the result).
_DECODERS = {
    schemas.MEASUREMENTS: (MEASUREMENT.inspect, accepted),
    schemas.UPDATES: (UPDATE.inspect, accepted),
    schemas.READINGS: (inspect_packets, packet_readings),
}
_DEDUP_KEY_COLUMNS = ["seq", "record_key"]


@dataclass(frozen=True)
class StreamInput:
    """A source of records at ``address``. Message topics are decoded to match ``schema``.

    For topics that redeliver records, deduplication keys are retained for ``memory``, or
    indefinitely if it is ``None``. Duplicates are counted, and listed in the ``repeats`` folder if
    one is given. Folder topics are deduplicated only when ``repeats`` is set.
    """

    address: str
    schema: StructType = schemas.MESSAGES
    memory: timedelta | None = DAY
    repeats: str | None = None

    @property
    def topic(self) -> Topic:
        """The topic at ``address``."""
        return open_topic(self.address, self.schema)

    @property
    def is_plain(self) -> bool:
        """Whether records pass through unchanged, with no decoding or deduplication."""
        return isinstance(self.topic, FolderTopic) and not (
            self.repeats or self._needs_decoding()
        )

    def as_stream(self, stream: DataFrame, name: str) -> DataFrame:
        """Return a subscription's records, counting undecodable ones in the query progress."""
        if self._needs_decoding():
            inspected = _DECODERS[self.schema][0](stream)
            undecodable_count = count_if(is_rejected()).alias("undecodable")
            stream = self._decoded(
                inspected.observe(f"{name}_decoding", undecodable_count), stream
            )
        return stream.select(*self.schema.names, "source_partition")

    def in_batch(
        self, batch: MicroBatch, name: str, has_byte_limit: bool, progress_dir: str
    ) -> DataFrame:
        """Return the batch's records for input ``name``, with ``input`` and ``source_partition``.

        An input with a byte limit also records the start of its unread backlog on the batch.
        """
        topic = self.topic
        records = batch.rows.filter(col("input") == name)
        if has_byte_limit:
            records = _apply_byte_limit(batch, name, topic, records, progress_dir)
        if not isinstance(topic, FolderTopic):
            records = self._first_deliveries(batch, name, records)
        elif self.repeats:
            keyed = records.withColumn(
                "record_key", record_key(col("seq"), col("payload"))
            )
            records = self._first_deliveries(batch, name, keyed)
        if self._needs_decoding():
            messages = records.select(*schemas.MESSAGES.names, "source_partition")
            inspected = batch.cache(_DECODERS[self.schema][0](messages))
            batch.report(inspected, {f"undecodable_{name}": count_if(is_rejected())})
            records = self._decoded(inspected, inspected)
        return records.select(
            *self.schema.names, lit(name).alias("input"), "source_partition"
        )

    def _needs_decoding(self) -> bool:
        topic = self.topic
        return self.schema != (
            topic.schema if isinstance(topic, FolderTopic) else schemas.MESSAGES
        )

    def _decoded(self, inspected: DataFrame, messages: DataFrame) -> DataFrame:
        heartbeats = messages.filter(is_heartbeat()).select(
            "arrived_at", "source_partition"
        )
        return _DECODERS[self.schema][1](inspected).unionByName(
            heartbeats, allowMissingColumns=True
        )

    def _first_deliveries(
        self, batch: MicroBatch, name: str, messages: DataFrame
    ) -> DataFrame:
        columns = [*schemas.MESSAGES.names, "source_partition"]
        messages = batch.cache(messages.select(*columns, "record_key"))
        keyed = messages.filter(col("record_key").isNotNull())
        arrival = unix_micros("arrived_at").alias("arrival")
        deduplicated = keyed.groupBy(*_DEDUP_KEY_COLUMNS, arrival).agg(
            F.min(struct(*columns)).alias("record"), count("*").alias("deliveries")
        )
        dedup_keys = deduplicated.select(*_DEDUP_KEY_COLUMNS, "arrival")

        # A duplicate keeps its original arrival time, so older state need not be read.
        min_arrival = keyed.agg(F.min(unix_micros("arrived_at"))).first()[0]
        recent_keys = batch.carried(f"seen_{name}", dedup_keys.schema).filter(
            col("arrival") >= min_arrival
        )
        seen_keys = recent_keys.join(
            dedup_keys, _DEDUP_KEY_COLUMNS, "left_semi"
        ).select(*_DEDUP_KEY_COLUMNS, lit(True))
        flagged = batch.cache(
            deduplicated.join(
                seen_keys.toDF(*_DEDUP_KEY_COLUMNS, "seen"), _DEDUP_KEY_COLUMNS, "left"
            )
        )
        new_records = flagged.filter(col("seen").isNull())
        batch.carry(
            f"seen_{name}",
            new_records.select(dedup_keys.columns),
            self._still_remembered,
        )

        duplicate_count = (col("deliveries") - col("seen").isNull().cast("long")).alias(
            "repeats"
        )
        duplicates = flagged.select("seq", duplicate_count).filter("repeats > 0")
        batch.report(
            duplicates, {f"repeated_{name}": coalesce(F.sum("repeats"), lit(0))}
        )
        if self.repeats:
            batch.publish(duplicates, self.repeats)
        unkeyed = messages.filter(col("record_key").isNull())
        return new_records.select("record.*").unionByName(unkeyed.select(columns))

    def _still_remembered(self, dedup_keys: DataFrame) -> DataFrame:
        if self.memory is None:
            return dedup_keys
        max_arrival = dedup_keys.agg(F.max("arrival")).scalar()
        return dedup_keys.filter(col("arrival") >= max_arrival - to_micros(self.memory))


def select_input_records(
    df: DataFrame, name: str, schema: StructType = schemas.MESSAGES
) -> DataFrame:
    """Select one input's records from a batch's rows, dropping the metadata columns."""
    return df.filter(col("input") == name).select(schema.names)


def _apply_byte_limit(
    batch: MicroBatch, name: str, topic: Topic, records: DataFrame, progress_dir: str
) -> DataFrame:
    """Return the records for a byte-limited batch and record where its backlog starts."""
    if isinstance(topic, KafkaTopic):
        # Kafka splits the limit across all partitions with a backlog, so each is in the batch.
        partition_progress = records.groupBy("source_partition").agg(
            F.max(unix_micros("arrived_at"))
        )
        arrivals = [arrival for _, arrival in partition_progress.collect()]
    else:
        files = {
            unquote(file)
            for (file,) in records.select(SOURCE_FILE_COLUMN).distinct().collect()
        }
        has_segments = isinstance(topic, FolderTopic)
        candidate_files = (
            _claim_whole_segments(batch, topic, files) if has_segments else files
        )
        claimed_files = [
            file for file in sorted(candidate_files) if batch.claim(_get_claim_id(file))
        ]
        if has_segments:
            records = (
                topic.read_files(records.sparkSession, claimed_files)
                if claimed_files
                else records.limit(0)
            )
        arrivals = _get_pending_file_arrivals(
            batch, name, topic, files, progress_dir
        ).values()
    backlog_start = min(
        (time for time in arrivals if time is not None), default=END_OF_TIME_MICROS
    )
    batch.backlog_micros = min(batch.backlog_micros, backlog_start)
    return records


def _get_pending_file_arrivals(
    batch: MicroBatch,
    name: str,
    topic: FolderTopic | KafkaExport,
    delivered_files: set[str],
    progress_dir: str,
) -> dict[str, int | None]:
    """Return the earliest arrival time in each file left for a later batch, scanning each once.

    Spark delivers files in modification-time order, so older files need not be checked again.
    """
    spark = batch.rows.sparkSession

    def scan_pending_files(previous_scan: tuple[int, dict]) -> tuple[int, dict]:
        since, cached_arrivals = previous_scan
        mtimes = list_subscribed_files(spark, topic.path, progress_dir, since)
        since = max(
            (mtimes.get(file, since) for file in delivered_files), default=since
        )
        recent_files = (file for file, mtime in mtimes.items() if mtime >= since)
        pending = {
            file: cached_arrivals.get(file)
            for file in recent_files
            if not batch.is_claimed(_get_claim_id(file))
        }
        if new_files := sorted(pending.keys() - cached_arrivals.keys()):
            by_file = topic.read_files(spark, new_files).groupBy(SOURCE_FILE_COLUMN)
            min_arrivals = by_file.agg(F.min(unix_micros("arrived_at"))).collect()
            pending |= {unquote(file): arrival for file, arrival in min_arrivals}
        return since, pending

    return batch.observe(f"unread_{name}", scan_pending_files, (0, {}))[1]


def _claim_whole_segments(
    batch: MicroBatch, topic: FolderTopic, delivered_files: set[str]
) -> set[str]:
    """Expand ``delivered_files`` to include every file in their segments.

    A byte limit can end a batch partway through a segment, whose files are unordered. The first
    batch to reach a segment therefore reads all of it, and later batches skip its files.
    """
    spark = batch.rows.sparkSession
    files = set(delivered_files)
    root = Folder(spark, topic.path).qualified_path()
    for segment in {file.rpartition("/")[0] for file in files}:
        if (folder := Folder(spark, segment)).qualified_path() != root:
            files.update(f"{segment}/{name}" for name in folder.names())
    return files


def _get_claim_id(file: str) -> str:
    return hashlib.sha256(file.encode()).hexdigest()
