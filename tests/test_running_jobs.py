"""Tests for streaming job start positions, progress reporting and crash recovery."""

import os
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rillwatch import schemas
from rillwatch.jobs import alerting, archiving, enrichment, monitoring, transport
from rillwatch.jobs.platform import start_platform
from rillwatch.operators.messages import ALERT, MEASUREMENT
from rillwatch.sources.archive import Archive
from rillwatch.sources.files import Folder
from rillwatch.sources.topics import (
    KAFKA_RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    open_topic,
)
from rillwatch.streaming import batches
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.runs import StreamRun
from tests.support.data import at
from tests.support.deployments import measurement, packet, update


def crash_after(monkeypatch, method_name):
    """Patch a MicroBatch method to fail after its side effect, before Spark commits the batch."""
    original = getattr(MicroBatch, method_name)

    def call_then_fail(*args):
        original(*args)
        raise RuntimeError("power cut")

    monkeypatch.setattr(MicroBatch, method_name, call_then_fail)
    return pytest.raises(StreamingQueryException, match="power cut")


@pytest.mark.parametrize("effect", ["carry", "publish"])
def test_alerts_are_published_exactly_once_after_crash(site, monkeypatch, effect):
    job = (alerting.start_neighborhood_alerts, "measurements", "alerts")
    site.send(
        "measurements", measurement(0, 100), measurement(30, 150), measurement(200, 105)
    )
    site.process(*job)
    late_and_malformed = [measurement(250, 111.5, late_by=100), (400, "broken")]
    site.send("measurements", measurement(230, 170), *late_and_malformed)
    with monkeypatch.context() as patch, crash_after(patch, effect):
        site.process(*job)
    site.process(*job)

    alerts_df = ALERT.decode(site.read("alerts")).select("value", "lower", "upper")
    assert alerts_df.collect() == [(150, 95, 115)]
    assert (site.total("alerts", "late"), site.total("alerts", "undecodable")) == (1, 1)


@pytest.mark.parametrize("failing", ["state/", "/alerts"])
def test_write_failure_fails_batch_and_retry_is_idempotent(site, monkeypatch, failing):
    job = (alerting.start_neighborhood_alerts, "measurements")
    original = Folder.write_rows_once

    def failing_write(folder, name, rows):
        if name.startswith(failing) or folder.path == f"{site.folder}{failing}":
            raise OSError("disk full")
        original(folder, name, rows)

    site.send(
        "measurements", measurement(0, 100), measurement(30, 150), measurement(200, 105)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Folder, "write_rows_once", failing_write)
        site.process(*job, "alerts")
    site.send("measurements", measurement(230, 170), (400, "marker"))
    site.process(*job, "alerts")
    alerts_df = ALERT.decode(site.read("alerts")).select("value", "lower", "upper")
    assert alerts_df.collect() == [(150, 95, 115)]


def test_tap_counts_retried_batch_once_and_leaves_rows_unchanged(site, monkeypatch):
    job = (transport.start_tap, "measurements", "copy")
    site.measure((0, "a", 0), (100, None, 0))
    with monkeypatch.context() as patch, crash_after(patch, "publish"):
        site.process(*job)
    site.process(*job)

    totals = transport.read_tap_totals(site.run).first()
    assert (totals.total_rows, totals.missing_key, totals.late) == (2, 1, 1)
    assert set(site.read("copy").collect()) == set(site.read("measurements").collect())


def test_updates_read_before_packets_apply_only_from_their_arrival_time(site):
    job = (
        enrichment.start_enrichment,
        "packets",
        "updates",
        "measurements",
        "quarantine",
    )
    site.send(
        "updates", update(10, "A"), update(20, "B"), update(30, "C"), update(40, "D")
    )
    site.process(*job)
    site.send(
        "packets", packet(5, 1), packet(15, 1), packet(35, 1), (36, {"uptime": 1})
    )
    site.process(*job)

    published = MEASUREMENT.decode(site.read("measurements")).sort("seq").collect()
    assert [row.unit for row in published] == ["UNKNOWN", "A", "C"]
    rejected_df = site.read("quarantine").select("source", "reason")
    assert rejected_df.collect() == [("packets", "unknown_format")]


def test_idle_update_log_does_not_block_readings(site):
    site.log("updates", schemas.UPDATES, (20, "a", at(0), "unit", "cm"))
    readings = [
        (10, "a", at(10), 1.0),
        (100, "a", at(20), 2.0),
        (100, "a", at(100), 3.0),
    ]
    site.log("readings", schemas.READINGS, *readings)
    site.process(
        enrichment.start_settled_enrichment, "readings", "updates", "enriched", "late"
    )
    assert site.read("enriched").select("raw_value", "unit").collect() == [(1.0, "cm")]
    assert site.read("late").select("raw_value").collect() == [(2.0,)]


def test_silence_is_reported_while_open_and_closed_when_sensor_resumes(site):
    def detect_silences():
        site.process(monitoring.start_silence_watch, "measurements", "silences")
        return [
            tuple(row.values()) for row in site.table("silences").toArrow().to_pylist()
        ]

    site.measure((0, "quiet", 0), (3000, "busy", 3000), (6000, "busy", 6000))
    assert detect_silences() == [("quiet", at(0), None)]
    site.measure((7000, "quiet", 7000), (7100, "busy", 7100))
    assert detect_silences() == [("quiet", at(0), at(7000))]


def test_deduplication_evicts_old_keys_and_routes_late_rows_to_side_output(site):
    site.measure((0, "a", 0), (1, "a", 0), (500, "a", 0), (500, "b", 500))
    site.process(transport.start_deduplication, "measurements", "unique", "late")
    assert site.read("unique").select("seq").collect() == [(0,)]
    assert site.read("unique").columns == schemas.MEASUREMENTS.names
    assert site.read("late").select("seq").collect() == [(2,)]
    assert site.read("checkpoint/unique/state").count() == 1


def test_followups_complete_and_evict_state_while_alert_topic_is_idle(site):
    site.send("alerts", (0, {**measurement(0, 9)[1], "min": 0, "max": 2}))
    site.measure((60, "a", 60), (120, "a", 120), (20_000, "a", 20_000))
    site.process(alerting.start_alert_followups, "alerts", "measurements", "followups")
    assert site.read("followups").select("followups").collect() == [(2,)]
    assert site.read("checkpoint/followups/state").count() == 1


def test_late_sample_retracts_outage(spark, site):
    def detect_outages(segment, *samples):
        rows = [
            ("worker_cpu_time", {"pod": pod}, at(seconds), 1.0)
            for pod, seconds in samples
        ]
        df = spark.createDataFrame(rows, schemas.METRIC_SAMPLES)
        FolderTopic(site.paths("samples")["samples"]).publish(df, segment)
        site.process(monitoring.start_worker_watch, "samples", "outages")
        return [
            tuple(row.values()) for row in site.table("outages").toArrow().to_pylist()
        ]

    initial_outages = detect_outages(
        "first", ("1", 0), ("2", 0), ("1", 200), ("1", 400)
    )
    assert initial_outages == [("", at(300), at(360), at(400), 1)]
    assert detect_outages("late", ("2", 150)) == []


def test_passthrough_requires_archive_and_starts_from_latest(site):
    job = (archiving.start_passthrough, "packets", "updates", "measurements", "archive")
    site.send("packets", packet(0, 1))
    with pytest.raises(FileNotFoundError):
        site.process(*job)
    site.process(*job, create=True)
    site.send("packets", packet(5, 2), packet(5, 3))
    site.send("updates", update(6, "cm"))
    site.process(*job)

    assert site.table("archive/measurements").select("con_value").collect() == [(3.0,)]
    assert (
        site.read("measurements").count() == site.total("measurements", "passed") == 2
    )
    assert site.total("updates", "passed") == 1


def test_archiving_truncates_only_on_first_start_and_replay_is_idempotent(site):
    def run_archiving(checkpoint, start, fresh, value):
        site.send("measurements", measurement(value, value))
        site.run = StreamRun(site.spark, f"{site.folder}/{checkpoint}", start)
        folders = ("measurements", "updates", "alerts", "archive")
        site.process(archiving.start_archiving, *folders, fresh=fresh)
        return sorted(
            row.raw_value for row in site.table("archive/measurements").collect()
        )

    assert run_archiving("first", "earliest", True, 1) == [1]
    assert run_archiving("first", "earliest", True, 2) == [1, 2]
    assert run_archiving("second", "earliest", False, 3) == [1, 2, 3]
    assert run_archiving("third", "latest", True, 4) == []


def test_restart_resumes_from_checkpoint_regardless_of_start_position(site):
    for start, seconds in (("latest", 0), ("earliest", 1), ("latest", 2)):
        site.send("source", packet(seconds, 0))
        site.run = replace(site.run, start=start)
        site.process(transport.start_copy, "source", "copy")
    assert sorted(row.seq for row in site.read("copy").collect()) == [1, 2]


def test_start_from_latest_reads_new_files_with_identical_mtimes(site):
    site.run = replace(site.run, start="latest")
    for seconds in (0, 1):
        site.send("source", packet(seconds, 0))
        for file in (site.folder / "source").rglob("*.parquet"):
            os.utime(file, (1_700_000_000, 1_700_000_000))
        site.process(transport.start_copy, "source", "copy")
    assert site.read("copy").select("seq").collect() == [(1,)]


def test_custom_sql_runs_on_update_stream(site):
    site.send("updates", update(0, "cm"), update(1, "mm"))
    statement = "SELECT upper(v) AS unit FROM update_stream WHERE v <> 'mm'"
    site.process(transport.start_update_sql, "updates", "result", statement=statement)
    assert site.read("result").collect() == [("CM",)]


@pytest.mark.parametrize(
    ("kind", "message"), [("packet", packet), ("measurement", measurement)]
)
def test_decoding_writes_typed_log_and_propagates_end_of_stream(
    spark, site, kind, message
):
    site.send("messages", message(0, 7), (1, []))
    FolderTopic(site.paths("messages")["messages"]).close(spark)
    site.process(transport.start_decoding, "messages", "log", "quarantine", kind=kind)
    assert set(site.read("log").select("seq", "raw_value").collect()) == {
        (0, 7),
        (None, None),
    }
    assert site.read("quarantine").select("seq", "reason").collect() == [
        (1, "bad_json")
    ]


def test_platform_runs_continuously_and_retains_only_recent_state(
    spark, site, monkeypatch
):
    monkeypatch.setattr(batches, "MERGE_FACTOR", 2)
    paths = site.paths(
        "packets", "updates", "measurements", "alerts", "archive", "quarantine"
    )
    queries = start_platform(replace(site.run, trigger=timedelta(seconds=0.2)), **paths)
    try:
        for packets in (
            [packet(0, 100), packet(30, 150)],
            [packet(60, 170)],
            [packet(200, 112)],
        ):
            site.send("packets", *packets)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    archive = Archive(spark, paths["archive"])
    assert archive["measurements"].read().count() == 4
    (alarm,) = archive["alarms"].read().collect()
    assert alarm.message == "Value 150.0 outside of confidence interval by 1.75"
    state_paths = (site.folder / "checkpoint/alerting/alerts/state").glob("averages-*")
    assert sorted(path.name for path in state_paths) == ["averages-0-1", "averages-2-2"]


def test_kafka_url_parsing_and_record_conversion(spark):
    topic = open_topic("kafka://one:9092,two:9092/raw?maxOffsetsPerTrigger=9")
    assert topic == KafkaTopic(
        "one:9092,two:9092", "raw", {"maxOffsetsPerTrigger": "9"}
    )
    rows = [(b"first", 1, 0, at(0)), (b"second", 0, 1, at(1)), (b"third", 1, 1, at(2))]
    records_df = spark.createDataFrame(
        [(body, None, *rest) for body, *rest in rows], KAFKA_RECORD_SCHEMA
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes[:3] == spark.createDataFrame([], schemas.MESSAGES).dtypes
    output_df = to_kafka_records(messages_df.sort("seq"))
    assert [row.value for row in output_df.collect()] == [b"first", b"second", b"third"]
