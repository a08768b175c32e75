"""Queries that replay a dataset through a streaming job and return the job's output."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rillwatch.functions.times import HOUR, floor_time
from rillwatch.jobs import alerting, archiving, enrichment, monitoring, transport
from rillwatch.jobs.platform import start_platform
from rillwatch.operators.messages import ALERT, MEASUREMENT
from rillwatch.operators.neighborhood import CORE_COLUMNS
from rillwatch.sources.archive import Archive, copy_archive
from rillwatch.sources.datasets import load, read_messages, table_path
from rillwatch.sources.tables import Table
from rillwatch.sources.topics import EARLIEST, LATEST, FolderTopic
from rillwatch.streaming.replay import Replay
from rillwatch.streaming.runs import await_all

CONSUMER_START_TIME = datetime(2024, 5, 16, tzinfo=UTC)


def enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements that streaming enrichment publishes for the raw packets."""
    inputs = _load_logs(
        spark, data_dir, packets="raw_packets", updates="update_messages"
    )
    replay = Replay(spark).play(
        enrichment.start_enrichment, inputs, ["measurements", "quarantine"]
    )
    return MEASUREMENT.decode(read_messages(spark, replay.path("measurements"))).drop(
        "arrived_at"
    )


def warm_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements from streaming enrichment, warm-started from the snapshot."""
    inputs = _load_logs(
        spark, data_dir, packets="raw_packets", updates="update_messages"
    )
    outputs = ["measurements", "quarantine"]
    snapshot = table_path(data_dir, "attribute_snapshot")
    replay = Replay(spark).play(
        enrichment.start_enrichment, inputs, outputs, snapshot=snapshot
    )
    return MEASUREMENT.decode(read_messages(spark, replay.path("measurements"))).drop(
        "arrived_at"
    )


def stream_parse_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed log of readings written by a consumer of the packet topic."""
    inputs = _load_logs(spark, data_dir, messages="raw_packets")
    outputs = ["log", "quarantine"]
    replay = Replay(spark).play(
        transport.start_decoding, inputs, outputs, by="seq", kind="packet"
    )
    return replay.read("log").drop("arrived_at", "source_partition")


def neighborhood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published by the streaming neighbourhood rule."""
    inputs = _load_logs(spark, data_dir, measurements="measurement_messages")
    replay = Replay(spark).play(alerting.start_neighborhood_alerts, inputs, ["alerts"])
    return ALERT.decode(replay.read("alerts")).drop("arrived_at")


def arima_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published for streamed measurements outside their ARIMA forecast band."""
    inputs = _load_logs(spark, data_dir, measurements="measurement_messages")
    replay = Replay(spark).play(alerting.start_forecast_alerts, inputs, ["alerts"])
    return ALERT.decode(replay.read("alerts")).drop("arrived_at")


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three topics into a copy of the archive and return its contents."""
    inputs = _load_logs(
        spark,
        data_dir,
        measurements="measurement_messages",
        updates="update_messages",
        alerts="alert_messages",
    )
    replay = Replay(spark)
    archive = copy_archive(spark, data_dir, replay.path("archive"))
    replay.play(archiving.start_archiving, inputs, ["archive"], by="seq")
    return archive.read_all()


def passthrough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements that the deployment smoke test writes to an empty archive."""
    inputs = _load_logs(
        spark, data_dir, packets="raw_packets", updates="update_messages"
    )
    outputs = ["measurements", "archive"]
    replay = Replay(spark).play(
        archiving.start_passthrough, inputs, outputs, by="seq", create=True
    )
    return Archive(spark, replay.path("archive"))["measurements"].read()


def packets_to_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the platform end to end and return archived measurements left-joined to their alarms."""
    inputs = _load_logs(
        spark, data_dir, packets="raw_packets", updates="update_messages"
    )
    outputs = ["measurements", "alerts", "archive", "quarantine"]
    archive = Archive(
        spark, Replay(spark).play(start_platform, inputs, outputs).path("archive")
    )
    alarms_df = archive["alarms"].read()
    return archive["measurements"].read().join(alarms_df, ["sensor_id", "ts"], "left")


def update_stream_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed copy of the update topic persisted by the streaming SQL job."""
    inputs = _load_logs(spark, data_dir, updates="update_messages")
    replay = Replay(spark).play(
        transport.start_update_sql, inputs, ["result"], by="seq"
    )
    return replay.read("result").drop("arrived_at")


def stream_enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time readings, enriched by a streaming as-of join on event time."""
    inputs = _load_logs(
        spark, data_dir, readings="readings", updates="attribute_updates"
    )
    replay = Replay(spark).play(
        enrichment.start_settled_enrichment, inputs, ["enriched", "late"]
    )
    return replay.read("enriched").drop("arrived_at", "raw_value")


def stream_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time measurements with the EWMA computed by the streaming job."""
    inputs = _load_logs(spark, data_dir, measurements="measurements")
    replay = Replay(spark).play(alerting.start_moving_averages, inputs, ["averages"])
    return replay.read("averages").select(*CORE_COLUMNS, "average")


def stream_tap_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement stream's data quality counters, summed over all micro-batches."""
    inputs = _load_logs(spark, data_dir, measurements="measurements")
    replay = Replay(spark).play(transport.start_tap, inputs, ["copy"], by="seq")
    return transport.read_tap_totals(replay.run)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time measurements, deduplicated by sensor and event time."""
    inputs = _load_logs(spark, data_dir, measurements="measurements")
    replay = Replay(spark).play(
        transport.start_deduplication, inputs, ["unique", "late"]
    )
    return replay.read("unique").select(
        "sensor_id", "ts", "seq", "raw_value", "con_value"
    )


def stream_cell_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-neighbourhood statistics over 15-minute windows that slide every 5 minutes."""
    inputs = _load_logs(spark, data_dir, measurements="measurements")
    return (
        Replay(spark)
        .play(monitoring.start_cell_windows, inputs, ["windows"])
        .read("windows")
    )


def stream_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measurement for each sensor once the topic is fully consumed."""
    inputs = _load_logs(spark, data_dir, measurements="measurement_messages")
    replay = Replay(spark).play(
        monitoring.start_current_values, inputs, ["values"], by="seq"
    )
    return Table(spark, replay.path("values")).read()


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a sensor sent no data for more than 90 minutes."""
    inputs = _load_logs(spark, data_dir, measurements="measurements")
    replay = Replay(spark).play(monitoring.start_silence_watch, inputs, ["silences"])
    return Table(spark, replay.path("silences")).read()


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes."""
    inputs = _load_logs(spark, data_dir, alerts="alert_messages")
    return (
        Replay(spark)
        .play(alerting.start_alert_episodes, inputs, ["episodes"])
        .read("episodes")
    )


def stream_alert_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each alert, whether the sensor returned to its band within 15 minutes."""
    inputs = _load_logs(
        spark, data_dir, measurements="measurements", alerts="alert_messages"
    )
    replay = Replay(spark).play(alerting.start_alert_followups, inputs, ["followups"])
    return replay.read("followups")


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly statistics on measurement arrival delay."""
    inputs = _load_logs(spark, data_dir, measurements="measurements")
    replay = Replay(spark).play(monitoring.start_arrival_delays, inputs, ["delays"])
    return Table(spark, replay.path("delays")).read()


def stream_replay_modes(
    spark: SparkSession, data_dir: str, first_start: datetime = CONSUMER_START_TIME
) -> DataFrame:
    """Count the packets copied per hour by two consumers that subscribe at ``first_start``.

    One starts from the earliest offset and the other from the latest. Both are stopped while the
    remaining packets are published, and then resume.
    """
    replay = Replay(spark)
    packets_df = load(spark, data_dir, "raw_packets")
    topic = FolderTopic(replay.path("packets"))
    runs = {
        mode: replace(replay.run.child(mode), start=mode) for mode in (EARLIEST, LATEST)
    }
    is_backlog = col("arrived_at") < lit(first_start)
    for segment, predicate in {"backlog": is_backlog, "new": ~is_backlog}.items():
        topic.publish(packets_df.filter(predicate), segment)
        queries = []
        for mode, run in runs.items():
            queries += transport.start_copy(
                run, source=topic.path, copy=replay.path(mode)
            )
        await_all(queries)

    copied_dfs = [
        FolderTopic(replay.path(mode)).read(spark).withColumn("start_mode", lit(mode))
        for mode in runs
    ]
    return (
        reduce(DataFrame.unionByName, copied_dfs)
        .groupBy("start_mode", floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("packets"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def _load_logs(
    spark: SparkSession, data_dir: str, **tables: str
) -> dict[str, DataFrame]:
    return {
        input_name: load(spark, data_dir, table) for input_name, table in tables.items()
    }
