"""Durable topics that connect jobs, backed by Kafka or by a directory of Parquet segments.

Every record has ``seq`` and ``arrived_at`` columns, which are preserved across jobs. A record with
a null ``seq`` is a *heartbeat*: it carries no data and only signals that everything which arrived
before its ``arrived_at`` has been published to its partition.

Each record also has *envelope* columns. ``source_partition`` identifies the partition or producer
that delivered it; arrival order is only required within a source partition. ``record_key`` is a
deduplication key, set when a topic may redeliver a record and identical across deliveries.
"""

import json
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rillwatch import schemas
from rillwatch.functions.times import MAX_EPOCH_OFFSET, DAY, to_micros
from rillwatch.sources.datasets import read_parquet
from rillwatch.sources.files import Folder

EARLIEST, LATEST = "earliest", "latest"
# Arrival time of the end-of-stream heartbeat, later than any event time or timeout.
END_OF_TIME_MICROS = to_micros(MAX_EPOCH_OFFSET + 366 * DAY)

ENVELOPE_SCHEMA = schemas.record(source_partition=schemas.LONG, record_key=schemas.LONG)
# Column holding each record's source file path in file-based streams.
SOURCE_FILE_COLUMN = "_file"
KAFKA_RECORD_SCHEMA = (
    "value binary, headers array<struct<key: string, value: binary>>,"
    " partition int, offset long, timestamp timestamp"
)
# Kafka limits batches by record count, so byte limits are divided by this estimate.
TYPICAL_RECORD_BYTES = 200
# JSON compresses so well that one row group, which cannot be split across tasks, would hold millions
# of messages. Spark distributes small files evenly, at most 32 per task by default.
MESSAGES_PER_FILE = 25_000


def is_heartbeat() -> Column:
    """Return a predicate that matches heartbeat records."""
    return col("seq").isNull()


def get_arrival_order_columns(by_time: bool) -> list[str]:
    """Return the columns that sort records in arrival order.

    ``seq`` is sufficient within a single log. Across topic partitions, sort by time first.
    """
    return ["arrived_at", "seq"] if by_time else ["seq"]


def record_key(seq: Column, payload: Column) -> Column:
    """Build a deduplication key. It includes the payload, as a packet's readings share ``seq``."""
    return when(seq.isNotNull(), xxhash64(seq, payload))


def create_heartbeats(
    spark: SparkSession, time_micros: int, partitions: int = 1
) -> DataFrame:
    """Create one publishable heartbeat for each partition ID in ``range(partitions)``."""
    return spark.range(partitions, numPartitions=1).select(
        lit(None).cast("long").alias("seq"),
        timestamp_micros(lit(time_micros)).alias("arrived_at"),
        lit(None).cast("string").alias("payload"),
        col("id").alias("source_partition"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A directory of atomically appended segments. Publishing is exactly-once per segment name."""

    path: str
    schema: StructType = schemas.MESSAGES

    def subscribe(
        self,
        spark: SparkSession,
        start: str,
        progress_dir: str,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. ``latest`` skips the files that exist at the first start."""
        Folder(spark, self.path).create()
        progress_folder = Folder(spark, progress_dir)
        if not progress_folder.has("start"):
            skipped_keys = self._file_keys(spark) if start == LATEST else []
            progress_folder.write_text_once("start", json.dumps(skipped_keys))
        reader = spark.readStream.schema(self._stored).option(
            "recursiveFileLookup", "true"
        )
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return _exclude_skipped_files(reader.parquet(self.path), progress_folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far, excluding heartbeats."""
        return read_parquet(spark, self.path, self.schema).filter(~is_heartbeat())

    def read_files(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """Read the records in ``files``, including the envelope and source file columns."""
        records = spark.read.schema(self._stored).parquet(*files)
        return records.withColumn(SOURCE_FILE_COLUMN, col("_metadata.file_path"))

    def publish(self, records: DataFrame, segment: str) -> None:
        """Append ``records`` as one segment, unless a segment with that name already exists."""
        options = (
            {"maxRecordsPerFile": MESSAGES_PER_FILE}
            if "payload" in records.columns
            else {}
        )
        Folder(records.sparkSession, self.path, **options).write_rows_once(
            segment, records
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the topic. It must be the topic's only producer."""
        return records.writeStream.format("parquet").option("path", self.path)

    def close(self, spark: SparkSession) -> None:
        """Close the topic permanently so that consumers flush all buffered records.

        A topic produced by :meth:`writer` cannot be closed, as only that writer can append to it.
        """
        self.publish(
            create_heartbeats(spark, END_OF_TIME_MICROS).select("arrived_at"), "end"
        )

    @property
    def _stored(self) -> StructType:
        return StructType([*self.schema, *ENVELOPE_SCHEMA])

    def _file_keys(self, spark: SparkSession) -> list[int]:
        """Return a hash of each file's path, without opening any file."""
        files = spark.read.load(self.path, "binaryFile", recursiveFileLookup="true")
        return [
            key for (key,) in files.select(xxhash64("_metadata.file_path")).collect()
        ]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of JSON messages, accessed through Spark's Kafka connector.

    Publishing is at-least-once. Consumers can use the record headers to deduplicate.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def subscribe(
        self,
        spark: SparkSession,
        start: str,
        progress_dir: str,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. The connector checkpoints the starting offsets."""
        Folder(spark, progress_dir).create()
        options = {
            "subscribe": self.name,
            "startingOffsets": start,
            "includeHeaders": True,
        }
        if max_bytes:
            options["maxOffsetsPerTrigger"] = max(1, max_bytes // TYPICAL_RECORD_BYTES)
        reader = spark.readStream.format("kafka").options(
            **options | self._connection()
        )
        return from_kafka_records(reader.load())

    def publish(self, records: DataFrame, segment: str) -> None:
        """Write a batch of ``records`` to the topic."""
        writer = to_kafka_records(records).write.format("kafka")
        writer.options(topic=self.name, **self._connection()).save()

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the topic."""
        writer = to_kafka_records(records).writeStream.format("kafka")
        return writer.options(topic=self.name, **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class KafkaExport:
    """A read-only Parquet mirror of a Kafka topic, with the Kafka connector's columns."""

    path: str

    def subscribe(
        self,
        spark: SparkSession,
        start: str,
        progress_dir: str,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Read the mirrored topic as a stream."""
        return from_kafka_records(
            self._records.subscribe(spark, start, progress_dir, max_bytes),
            SOURCE_FILE_COLUMN,
        )

    def read_files(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """Read the messages in ``files``, including the envelope and source file columns."""
        return from_kafka_records(
            self._records.read_files(spark, files), SOURCE_FILE_COLUMN
        )

    @property
    def _records(self) -> FolderTopic:
        return FolderTopic(self.path, StructType.fromDDL(KAFKA_RECORD_SCHEMA))


Topic = FolderTopic | KafkaTopic | KafkaExport


def list_subscribed_files(
    spark: SparkSession, path: str, progress_dir: str, since_micros: int
) -> dict[str, int]:
    """Map each subscribed file modified at or after ``since_micros`` to its modification time.

    No files are opened.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup="true")
    modified_micros = unix_micros("modificationTime")
    recent_files = _exclude_skipped_files(files, Folder(spark, progress_dir)).filter(
        modified_micros >= since_micros
    )
    return {
        unquote(file): mtime
        for file, mtime in recent_files.select(
            SOURCE_FILE_COLUMN, modified_micros
        ).collect()
    }


def _exclude_skipped_files(df: DataFrame, progress_folder: Folder) -> DataFrame:
    """Filter out rows from files the subscription skipped, and add the source file column."""
    if skipped_keys := ", ".join(
        f"{key}L" for key in json.loads(progress_folder.read_text("start"))
    ):
        df = df.filter(f"xxhash64(_metadata.file_path) NOT IN ({skipped_keys})")
    return df.withColumn(SOURCE_FILE_COLUMN, col("_metadata.file_path"))


def from_kafka_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert Kafka records to messages with envelope columns, followed by ``passthrough_cols``.

    Records produced by our jobs have ``seq`` and ``arrived_at`` restored from their headers. Others
    get the broker timestamp and a ``seq`` that is unique and increases within their partition.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda entry: entry["key"] == name)
        return try_element_at(matches, lit(-1))["value"].cast("string").try_cast("long")

    seq = get_header("seq")
    arrival_micros = get_header("arrived_at")
    offset_seq = shiftleft("offset", 16) + col("partition")
    return records.select(
        when(arrival_micros.isNull(), offset_seq).otherwise(seq).alias("seq"),
        coalesce(timestamp_micros(arrival_micros), "timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
        coalesce(get_header("source"), "partition").alias("source_partition"),
        record_key(seq, col("value")).alias("record_key"),
        *passthrough_cols,
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by ``source_partition`` to preserve its order."""

    def encode(value: Column) -> Column:
        return value.cast("string").cast("binary")

    source = (
        col("source_partition") if "source_partition" in messages.columns else lit(None)
    )
    header_values = {
        "seq": col("seq"),
        "arrived_at": unix_micros("arrived_at"),
        "source": source,
    }
    headers = [
        struct(lit(name).alias("key"), encode(value).alias("value"))
        for name, value in header_values.items()
    ]
    return messages.select(
        encode(source).alias("key"),
        encode(col("payload")).alias("value"),
        array(*headers).alias("headers"),
    )


def open_topic(address: str, schema: StructType = schemas.MESSAGES) -> Topic:
    """Return the topic at ``address``.

    Supported forms are ``kafka://host:port/name?option=value``, ``kafka-export:<folder>`` and
    ``messages:<folder>``. Anything else is treated as a directory of records with ``schema``.
    """
    scheme, _, folder = address.partition(":")
    if scheme == "kafka":
        url = urlsplit(address)
        return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
    if scheme == "kafka-export":
        return KafkaExport(folder)
    return FolderTopic(folder) if scheme == "messages" else FolderTopic(address, schema)
