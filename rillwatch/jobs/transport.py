"""Jobs that move records between topics, logs and files without interpreting their values."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from rillwatch import schemas
from rillwatch.functions.times import ALLOWED_LATENESS
from rillwatch.operators import messages as formats
from rillwatch.operators.packets import (
    inspect_packets,
    packet_readings,
    find_rejected_packets,
)
from rillwatch.operators.summaries import quality_counters
from rillwatch.sources.caching import cached
from rillwatch.sources.datasets import read_messages, read_parquet
from rillwatch.sources.tables import Table
from rillwatch.sources.topics import is_heartbeat, open_topic
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import ArrivalClock
from rillwatch.streaming.inputs import StreamInput
from rillwatch.streaming.runs import MAX_BATCH_BYTES, StreamRun
from rillwatch.streaming.settling import deduplicate
from rillwatch.streaming.state import release_due_rows
from rillwatch.streaming.watermarks import with_partition_watermark

MESSAGE_FORMATS = {
    "packet": formats.PACKET,
    "update": formats.UPDATE,
    "measurement": formats.MEASUREMENT,
    "alert": formats.ALERT,
}


def start_copy(run: StreamRun, *, source: str, copy: str) -> list[StreamingQuery]:
    """Copy a topic's raw messages, starting from the earliest or the latest offset."""
    return [
        run.publish("copy", run.subscribe("source", source, with_partition=True), copy)
    ]


def start_decoding(
    run: StreamRun, *, kind: str, messages: str, log: str, quarantine: str
) -> list[StreamingQuery]:
    """Decode a stream of packet, update, measurement or alert messages into a typed log.

    Invalid messages are quarantined with a rejection reason.
    """
    inspect_messages, extract_records = _get_decoder(kind)

    def process_batch(batch: MicroBatch) -> None:
        inspected = batch.cache(inspect_messages(batch.rows.drop("input")))
        heartbeats = inspected.filter(is_heartbeat()).select(
            "arrived_at", "source_partition"
        )
        batch.publish(formats.rejected(inspected), quarantine)
        batch.publish(
            extract_records(inspected).unionByName(
                heartbeats, allowMissingColumns=True
            ),
            log,
        )

    return [run.consume("decoding", {"messages": StreamInput(messages)}, process_batch)]


def start_partitioned_intake(
    run: StreamRun,
    *,
    messages: str,
    released: str,
    late: str,
    quarantine: str,
    partitions: int = 8,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Ingest a measurement topic with uneven partition lag, using the slowest partition's watermark.

    A measurement is buffered until the watermark passes its event time, and is late if it arrives
    behind the watermark. Undecodable messages are quarantined. Every message therefore reaches
    exactly one output, tagged with the watermark it was checked against. A backlog is always
    processed in bounded batches.
    """
    run = replace(run, max_batch_bytes=run.max_batch_bytes or MAX_BATCH_BYTES)

    def process_batch(batch: MicroBatch) -> None:
        inspected = formats.MEASUREMENT.inspect(batch.rows.drop("input"))
        inspected = batch.cache(formats.clear_valid_payloads(inspected))
        watermarked, watermark = with_partition_watermark(
            batch, inspected, partitions, lateness
        )
        watermarked = batch.cache(watermarked)
        is_valid = col("reason").isNull()
        is_late = is_valid & (col("ts") < col("watermark")).eqNullSafe(True)
        batch.report(
            watermarked, {"late": count_if(is_late), **formats.validation_counters()}
        )
        batch.publish(
            watermarked.filter(~is_valid).drop(*formats.MEASUREMENT.columns), quarantine
        )
        batch.publish(formats.accepted(watermarked.filter(is_late)), late)
        batch.publish(
            release_due_rows(
                batch, formats.accepted(watermarked.filter(~is_late)), watermark
            ),
            released,
        )

    return [run.consume("intake", {"messages": StreamInput(messages)}, process_batch)]


def start_relay(
    run: StreamRun, *, source: str, target: str, quarantine: str
) -> list[StreamingQuery]:
    """Republish valid measurements to another topic in canonical form, preserving ``seq``."""

    def process_batch(batch: MicroBatch) -> None:
        inspected = batch.cache(formats.MEASUREMENT.inspect(batch.rows))
        envelope_columns = ("seq", "arrived_at", "source_partition")
        valid_df = inspected.filter(~formats.is_rejected())
        batch.publish(formats.rejected(inspected), quarantine)
        batch.publish(
            valid_df.select(*envelope_columns, formats.MEASUREMENT.payload), target
        )

    return [run.consume("relay", {"source": StreamInput(source)}, process_batch)]


def start_logging_once(
    run: StreamRun, *, measurements: str, log: str, repeats: str
) -> list[StreamingQuery]:
    """Write each record of a topic to a typed log exactly once, however late it is redelivered.

    ``repeats`` receives the ``seq`` of each duplicated record and its duplicate count per batch.
    """
    source = StreamInput(measurements, memory=None, repeats=repeats)

    def process_batch(batch: MicroBatch) -> None:
        inspected = batch.cache(
            formats.MEASUREMENT.inspect(batch.rows).drop("input", "payload")
        )
        batch.report(inspected, formats.validation_counters())
        heartbeats = inspected.filter(is_heartbeat()).select(
            "arrived_at", "source_partition"
        )
        batch.publish(
            formats.accepted(inspected).unionByName(
                heartbeats, allowMissingColumns=True
            ),
            log,
        )

    return [run.consume("logging", {"measurements": source}, process_batch)]


def decode_dump(
    spark: SparkSession, *, kind: str, messages: str, log: str, quarantine: str
) -> dict[str, int]:
    """Decode stored packet, update, measurement or alert messages into a typed table.

    Invalid messages go to the quarantine table with a reason. A rerun overwrites both tables.
    """
    inspect_messages, extract_records = _get_decoder(kind)
    with cached(
        formats.clear_valid_payloads(inspect_messages(read_messages(spark, messages)))
    ) as parsed:
        Table(spark, log).replace(extract_records(parsed))
        return {
            "rejected": Table(spark, quarantine)
            .replace(formats.rejected(parsed))
            .count()
        }


def quarantine_packets(
    spark: SparkSession, *, packets: str, quarantine: str
) -> dict[str, int]:
    """Write stored packets that cannot be fully parsed to a table, to help trace device faults."""
    rejected_df = find_rejected_packets(inspect_packets(read_messages(spark, packets)))
    return {"rejected": Table(spark, quarantine).replace(rejected_df).count()}


def start_update_sql(
    run: StreamRun,
    *,
    updates: str,
    result: str,
    view: str = "update_stream",
    statement: str | None = None,
) -> list[StreamingQuery]:
    """Run a SQL statement over the update stream, or copy the whole stream if none is given.

    The topic is registered as the temp view ``view`` with columns ``seq, arrived_at, n, t, p, v``.
    Every JSON object becomes a row, with null for missing or invalid fields. The result directory
    can itself be read as a stream.
    """
    inspected = formats.PLAIN_UPDATE.inspect(run.subscribe("updates", updates))
    valid_json_df = inspected.filter(~col("reason").eqNullSafe("bad_json"))
    valid_json_df.drop("payload", "reason").createOrReplaceTempView(view)
    stream = run.spark.sql(statement) if statement else run.spark.table(view)
    return [run.publish("sql", stream, result)]


def start_deduplication(
    run: StreamRun,
    *,
    measurements: str,
    unique: str,
    late: str,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Deduplicate a streaming measurement log. Late rows go to a side output."""

    def process_batch(batch: MicroBatch) -> None:
        df = batch.cache(batch.rows)
        clock = ArrivalClock(batch, ["measurements"], lateness, run.max_lag)
        watermark = clock.advance(df, {"late": clock.is_late()})
        records = df.select(schemas.MEASUREMENTS.names)
        batch.publish(records.filter(clock.is_late()), late)
        batch.publish(
            deduplicate(batch, records.filter(~clock.is_late()), watermark), unique
        )

    source = StreamInput(measurements, schemas.MEASUREMENTS)
    return [run.consume("unique", {"measurements": source}, process_batch)]


def start_tap(run: StreamRun, *, measurements: str, copy: str) -> list[StreamingQuery]:
    """Forward a streaming measurement log unchanged and report data quality metrics per batch."""

    def process_batch(batch: MicroBatch) -> None:
        df = batch.cache(batch.rows.select(schemas.MEASUREMENTS.names))
        ts_micros = unix_micros("ts")
        counters = {
            **quality_counters(),
            "min_ts": F.min(ts_micros),
            "max_ts": F.max(ts_micros),
        }
        batch.report(df.filter(~is_heartbeat()), counters)
        batch.publish(df, copy)

    return [
        run.consume(
            "tap",
            {"measurements": StreamInput(measurements, schemas.MEASUREMENTS)},
            process_batch,
        )
    ]


def read_tap_totals(run: StreamRun) -> DataFrame:
    """Aggregate the metrics reported by :func:`start_tap` under this checkpoint into one row."""
    counter_names = list(quality_counters())
    schema = schemas.record(
        **dict.fromkeys([*counter_names, "min_ts", "max_ts"], schemas.LONG)
    )
    return run.counters("tap", schema).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in counter_names],
        timestamp_micros(F.min("min_ts")).alias("min_ts"),
        timestamp_micros(F.max("max_ts")).alias("max_ts"),
    )


def export_messages(
    spark: SparkSession,
    *,
    measurements: str,
    updates: str,
    readings: str,
    alerts: str,
    output: str,
) -> dict:
    """Export stored logs and alert messages as JSON that the platform's own readers accept.

    Writes two tables per message kind under ``output``: ``json/<kind>`` with one message per line,
    and ``messages/<kind>``, which preserves arrival order for replay. Records that cannot be
    serialised as JSON are skipped and counted. External tools should read the directories listed
    in the returned report.
    """
    records_by_kind = {
        "measurement": read_parquet(spark, measurements, schemas.MEASUREMENTS),
        "update": read_parquet(spark, updates, schemas.UPDATES),
        "packet": read_parquet(spark, readings, schemas.READINGS),
        "alert": formats.ALERT.inspect(read_messages(spark, alerts)),
    }
    report = {}
    for kind, df in records_by_kind.items():
        skipped = Observation()
        is_unencodable = col("payload").isNull()
        encoded = (
            MESSAGE_FORMATS[kind]
            .encode(df)
            .observe(skipped, count_if(is_unencodable).alias("rows"))
        )
        stored = Table(spark, f"{output}/messages/{kind}").replace(
            encoded.filter(~is_unencodable)
        )
        json_table = Table(spark, f"{output}/json/{kind}", file_format="text")
        json_table.replace(stored.select("payload"))
        report[f"{kind}_json_folders"] = json_table.folders()
        report[f"{kind}s_not_exported"] = skipped.get["rows"]
    return report


def republish_legacy_alerts(
    spark: SparkSession, *, messages: str, alerts: str, segment: str = "recovered"
) -> dict[str, int]:
    """Republish alerts stored in the legacy non-JSON format as valid JSON.

    A file-based topic accepts each ``segment`` name only once, so reruns against it are idempotent.
    """
    recovered = formats.recover_legacy_alerts(read_messages(spark, messages))
    open_topic(alerts).publish(formats.ALERT.encode(recovered), segment)
    return {"recovered": recovered.count()}


def _get_decoder(kind: str) -> tuple[Callable, Callable]:
    """Return the functions that inspect messages of this kind and extract their valid records."""
    if kind not in MESSAGE_FORMATS:
        raise ValueError(f"kind must be one of {sorted(MESSAGE_FORMATS)}, not {kind!r}")
    if kind == "packet":
        return inspect_packets, packet_readings
    return MESSAGE_FORMATS[kind].inspect, formats.accepted
