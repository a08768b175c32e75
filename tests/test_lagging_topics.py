"""Tests that no rows are lost with lagging partitions, racing producers, batched backlogs or duplicates."""

import os
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import current_timestamp, lit, monotonically_increasing_id

from rillwatch import cli, schemas
from rillwatch.jobs import alerting, enrichment, monitoring, transport
from rillwatch.operators import outages
from rillwatch.operators.messages import MEASUREMENT
from rillwatch.sources.files import materialize
from rillwatch.sources.topics import (
    FolderTopic,
    create_heartbeats,
    from_kafka_records,
    to_kafka_records,
)
from rillwatch.streaming import batches
from rillwatch.streaming.state import KeyedState
from tests.support.data import at, to_epoch_millis, collect_rows
from tests.support.deployments import JobHarness, measurement, packet, update

DEDUPLICATION_JOB = (transport.start_deduplication, "measurements", "unique", "late")
CELL_WINDOWS_JOB = (monitoring.start_cell_windows, "measurements", "windows", "late")


def simulate_kafka_broker(messages_df):
    broker_columns = {
        "offset": monotonically_increasing_id(),
        "timestamp": current_timestamp(),
    }
    return to_kafka_records(messages_df).withColumns(
        {"partition": lit(3), **broker_columns}
    )


def test_new_segment_with_old_mtime_is_not_skipped(site):
    site.run = replace(site.run, start="latest")
    site.send("source", packet(0, 0))
    site.process(transport.start_copy, "source", "copy")
    site.send("source", packet(1, 0))
    for file in (site.folder / "source/segment-2").glob("*.parquet"):
        os.utime(file, (file.stat().st_mtime - 3600,) * 2)
    site.process(transport.start_copy, "source", "copy")
    assert site.read("copy").select("seq").collect() == [(1,)]


def test_watermark_tracks_slowest_partition_and_advances_on_heartbeats(spark, site):
    site.measure((0, "slow", 0), partition=0)
    site.measure((0, "fast", 0), (400, "fast", 400), partition=1)
    site.process(*DEDUPLICATION_JOB)
    site.measure((100, "slow", 41), partition=0)
    heartbeats_df = create_heartbeats(spark, 1000 * to_epoch_millis(at(400)))
    FolderTopic(f"{site.folder}/measurements").publish(heartbeats_df, "beat")
    site.process(*DEDUPLICATION_JOB)
    assert sorted(row.seq for row in site.read("unique").collect()) == [0, 1, 3]
    assert site.total("unique", "late") == 0


@pytest.mark.parametrize(
    "job", [DEDUPLICATION_JOB, CELL_WINDOWS_JOB], ids=["unique", "windows"]
)
def test_on_time_row_behind_watermark_is_routed_to_late_output_and_counted(site, job):
    for row in [(103, "a", 103), (100, "b", 41)]:
        site.measure(row)
        site.process(*job)
    assert site.read("late").select("sensor_id").collect() == [("b",)]
    assert site.total(job[2], "late") == 1


def test_watermark_waits_for_active_partition_regardless_of_lag(spark, site):
    job = (alerting.start_moving_averages, "measurements", "averages")
    for t in (0, 1000, 2000):
        site.measure((t, "slow", t), partition=1)
        site.measure((t + 7200, "fast", t + 7200), partition=2)
        if t == 2000:
            FolderTopic(f"{site.folder}/measurements").close(spark)
        site.process(*job)
    assert sorted(row.seq for row in site.read("averages").collect()) == list(range(6))
    assert site.total("averages", "late") == 0


@pytest.mark.parametrize(
    "job, output",
    [
        (alerting.start_moving_averages, "averages"),
        (alerting.start_forecast_alerts, "alerts"),
        (alerting.start_neighborhood_alerts, "alerts"),
    ],
)
def test_average_and_alert_jobs_route_late_measurements_to_late_output(
    site, job, output
):
    site.send("topic", measurement(100, 1), measurement(0, 7, late_by=200))
    site.process(job, output, measurements=f"messages:{site.folder}/topic")
    assert site.read("checkpoint/late").select("seq", "raw_value").collect() == [(1, 7)]
    assert site.total(output, "late") == 1


def test_native_spark_watermark_tolerates_lagging_partition(site):
    for row in [(3680, "fast", 3680), (3681, "fast", 3681), (3599, "slow", 3599)]:
        site.measure(row)
        site.process(monitoring.start_arrival_delays, "measurements", "delays")
    assert site.table("delays").sort("hour_start").select("points").collect() == [
        (1,),
        (2,),
    ]


def test_arrival_delays_include_partition_lagging_by_one_day(site):
    for row in [(90_000, "fast", 90_000), (90_001, "fast", 90_001), (10, "slow", 10)]:
        site.measure(row)
        site.process(monitoring.start_arrival_delays, "measurements", "delays")
    assert site.table("delays").sort("hour_start").select("points").collect() == [
        (1,),
        (2,),
    ]


def test_alert_episode_waits_for_slowest_partition_and_spans_batches(site):
    def make_alert(seconds, value=9, late_by=0):
        return seconds + late_by, {**measurement(seconds, value)[1], "min": 0, "max": 2}

    def send_and_process(*messages):
        site.send("alerts", *messages, partition=0)
        job = (alerting.start_alert_episodes, "alerts", "episodes", "late")
        site.process(*job, lateness=timedelta(seconds=60))

    site.send("alerts", make_alert(0), (1300, "marker"), partition=1)
    send_and_process(make_alert(100), (800, "marker"))
    send_and_process(
        make_alert(999), make_alert(999, value=99), make_alert(500, late_by=600)
    )
    send_and_process(make_alert(1899), (5000, "marker"))
    episodes = site.read("episodes").sort("first_ts").toArrow().to_pydict()
    assert episodes["last_ts"] == [at(999), at(1899)] and episodes["alerts"] == [3, 1]
    assert len(set(episodes["max_severity"])) == 1
    assert site.read("late").count() == site.total("episodes", "late") == 1


def test_sensor_on_lagging_partition_is_not_flagged_as_silent(site):
    job = (monitoring.start_silence_watch, "measurements", "silences", "late")
    site.measure((0, "slow", 0), (0, "gone", 0), (5200, "other", 5200), partition=0)
    site.measure((5700, "fast", 5700), partition=1)
    site.process(*job)
    site.measure(
        (5300, "slow", 5300), (5400, "gone", 5000), (5700, "other", 5700), partition=0
    )
    site.process(*job)
    silent_sensors = collect_rows(site.table("silences"))
    assert silent_sensors == [
        {"sensor_id": "gone", "last_seen": at(0), "resumed_at": None}
    ]
    assert site.read("late").select("sensor_id").collect() == [("gone",)]


def test_followups_include_alert_lagging_measurements_by_two_hours(spark, site):
    job = (alerting.start_alert_followups, "alerts", "measurements", "followups")
    site.measure((60, "a", 60), (120, "a", 120), (7300, "a", 7300))
    site.process(*job)
    site.send(
        "alerts", (0, {**measurement(0, 9)[1], "min": 0, "max": 2}), (7300, "marker")
    )
    site.process(*job)
    followups = collect_rows(site.read("followups").select("followups", "recovered_at"))
    assert followups == [{"followups": 2, "recovered_at": at(60)}]


def test_backlog_moving_averages_are_independent_of_batch_size(spark, tmp_path):
    results = []
    for max_bytes in (None, 1):
        harness = JobHarness(spark, tmp_path / str(max_bytes))
        harness.run = replace(harness.run, max_batch_bytes=max_bytes)
        for segment in range(2):
            times = range(segment * 1000, segment * 1000 + 1000, 10)
            rows = [
                (t, at(t), "a", at(t), t % 70.0, "1,2", "level", "cm", 0.0, 1)
                for t in times
            ]
            shuffled_df = spark.createDataFrame(rows, schemas.MEASUREMENTS).repartition(
                2
            )
            FolderTopic(f"{harness.folder}/measurements").publish(
                shuffled_df, f"segment-{segment}"
            )
        harness.process(alerting.start_moving_averages, "measurements", "averages")
        results.append(harness.read("averages").sort("seq").collect())
        assert harness.run.counters("averages", "late long").count() == (
            4 if max_bytes else 1
        )
    assert results[0] == results[1] and len(results[0]) > 190


def test_one_day_backlog_followups_are_independent_of_batch_size(spark, tmp_path):
    job = (alerting.start_alert_followups, "alerts", "measurements", "followups")
    times = (0, 43_200, 86_400)
    for max_bytes in (None, 1):
        harness = JobHarness(spark, tmp_path / str(max_bytes))
        harness.run = replace(harness.run, max_batch_bytes=max_bytes)
        harness.send(
            "alerts",
            *[(t, {**measurement(t, 9)[1], "min": 0, "max": 2}) for t in times],
        )
        for t in times:
            harness.measure((t + 60, "a", t + 60), (t + 120, "a", t + 120))
        FolderTopic(f"{harness.folder}/measurements").close(spark)
        harness.process(*job)
        followups = collect_rows(
            harness.read("followups").sort("seq").select("followups", "recovered_at")
        )
        assert followups == [
            {"followups": 2, "recovered_at": at(t + 60)} for t in times
        ]
        assert harness.total("followups", "late") == 0


@pytest.mark.parametrize("kind", ["messages", "kafka-export"])
def test_watermark_waits_for_unread_partition_in_backlog(spark, site, kind):
    site.run = replace(site.run, max_batch_bytes=1)
    topic = FolderTopic(f"{site.folder}/the topic")
    for partition, times in enumerate([(5000, 9000), (0, 9000)]):
        site.send(
            f"sent-{partition}",
            *[measurement(t, 1) for t in times],
            partition=partition,
        )
        sent_df = site.read(f"sent-{partition}")
        topic.publish(
            sent_df if kind == "messages" else simulate_kafka_broker(sent_df),
            str(partition),
        )
    source_uri = f"{kind}:{topic.path}"
    site.process(
        transport.start_deduplication, "unique", "late", measurements=source_uri
    )
    assert sorted(row.seq for row in site.read("unique").collect()) == [0, 2]
    assert site.total("unique", "late") == 0


def test_kafka_round_trip_preserves_message_identity_and_heartbeats(spark):
    rows = [(7, at(1.5), '{"n": "ü"}', 5), (None, at(9), None, 2)]
    messages_df = spark.createDataFrame(
        rows, [*schemas.MESSAGES.names, "source_partition"]
    )
    received_df = from_kafka_records(simulate_kafka_broker(messages_df))
    assert received_df.drop("record_key").collect() == messages_df.collect()


def test_duplicate_record_updates_moving_average_once(site):
    site.send(
        "sent",
        measurement(0, 100),
        measurement(30, 200),
        measurement(500, 0),
        (501, "bad"),
    )
    source_uri = f"kafka-export:{site.folder}/broker"
    for segment in ("first", "again"):
        FolderTopic(f"{site.folder}/broker").publish(
            simulate_kafka_broker(site.read("sent")), segment
        )
        site.process(
            alerting.start_moving_averages, "averages", measurements=source_uri
        )
    assert site.read("averages").sort("seq").select("average").collect() == [
        (100,),
        (110,),
    ]
    counters = ("repeated_measurements", "undecodable_measurements", "late")
    assert [site.total("averages", name) for name in counters] == [4, 1, 0]


def test_relayed_record_is_logged_exactly_once_despite_late_duplicates(site):
    site.send(
        "source",
        measurement(0, 1),
        measurement(0, 1),
        (1, "bad"),
        measurement(10**7, 2),
    )
    topic = FolderTopic(f"{site.folder}/measurements")
    site.process(transport.start_relay, "source", "quarantine", target=topic.path)
    consumer_job = (transport.start_logging_once, "measurements", "log", "repeats")
    site.process(*consumer_job)
    first_record_df = site.read("measurements").filter("seq = 0")
    topic.publish(first_record_df.union(first_record_df), "again")
    site.process(*consumer_job)
    assert sorted(row.seq for row in site.read("log").collect()) == [0, 1, 3]
    assert site.read("repeats").collect() == [(0, 2)]


def test_partitioned_ingestion_derives_watermark_from_slowest_partition(site):
    job = (
        transport.start_partitioned_intake,
        "messages",
        "released",
        "late",
        "quarantine",
    )
    site.send("messages", measurement(0, 1), measurement(500, 1), partition=0)
    site.send("messages", measurement(200, 1, late_by=400), partition=1)
    site.process(*job, partitions=2)
    delayed_messages = [
        measurement(139, 1, late_by=500),
        measurement(140, 1, late_by=500),
    ]
    site.send(
        "messages",
        *delayed_messages,
        (700, "bad"),
        measurement(201, 1, late_by=500),
        partition=1,
    )
    site.process(*job, partitions=2)
    seqs_per_output = [
        sorted(row.seq for row in site.read(name).collect()) for name in job[2:]
    ]
    assert seqs_per_output == [[0, 4], [3], [5]]
    assert collect_rows(site.read("late").select("watermark")) == [
        {"watermark": at(140)}
    ]


def test_native_stateful_job_accepts_message_topic(site):
    site.send("topic", measurement(0, 1, late_by=2), (5, "broken"))
    source_uri = f"messages:{site.folder}/topic"
    site.process(monitoring.start_arrival_delays, "delays", measurements=source_uri)
    assert site.table("delays").select("points", "p50_ms").collect() == [(1, 2000)]


def test_batch_reads_and_writes_state_only_for_its_own_sensors(
    spark, site, monkeypatch
):
    job = (
        enrichment.start_enrichment,
        "packets",
        "updates",
        "measurements",
        "quarantine",
    )
    snapshot_df = spark.range(100_000).selectExpr(
        "if(id = 0, 'a', string(id)) sensor_id",
        "'unit' parameter",
        "if(id = 9, '?', 'cm@1') entry",
    )
    snapshot_df.write.parquet(snapshot_path := f"{site.folder}/snapshot")
    site.send("packets", packet(0, 1))
    site.process(*job, snapshot=snapshot_path)

    state_reads, original_read = [], KeyedState.read

    def spy_read(*args):
        state_df = original_read(*args)
        state_reads.append(
            (state_df.count(), state_df._jdf.queryExecution().executedPlan().toString())
        )
        return state_df

    monkeypatch.setattr(KeyedState, "read", spy_read)
    site.send("packets", packet(10, 1))
    site.send("updates", update(20, "mm"))
    site.process(*job, snapshot=snapshot_path)

    [(row_count, plan)] = state_reads
    assert (
        row_count == 1 and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    )
    assert site.read("checkpoint/enrichment/state/updates-1-1").count() == 2
    assert (
        MEASUREMENT.decode(site.read("measurements")).select("unit").collect()
        == [("cm",)] * 2
    )
    assert site.total("enrichment", "unreadable_entries") == 1


def test_recomputes_only_recent_outages_of_affected_deployments(spark):
    def make_spans(namespace, *seconds):
        pod_labels = [{"namespace": namespace, "pod": pod} for pod in "12"]
        rows = [
            ("worker_cpu_time", labels, at(t), 1.0)
            for t in seconds
            for labels in pod_labels
        ]
        return outages.build_presence_spans(
            spark.createDataFrame(rows, schemas.METRIC_SAMPLES)
        )

    prior_spans_df = materialize(
        make_spans("a", 0, 1000, 2000).union(make_spans("b", 0, 1000))
    )
    prior_outages_df = materialize(
        outages.find_outages(outages.merge_spans(prior_spans_df))
    )
    revised_df, replaced_df = outages.recompute_outages(
        prior_outages_df, prior_spans_df, materialize(make_spans("a", 1800))
    )
    intervals = [
        collect_rows(df.select("pending_at", "last_at"))
        for df in (revised_df, replaced_df)
    ]
    assert intervals == [
        [{"pending_at": at(1300), "last_at": at(last)}] for last in (1799, 1999)
    ]


def test_state_parts_cover_each_batch_once_with_bounded_part_count():
    for batch_id in (0, 1, 8, 63, 64, 4095, 100_000):
        batch_ranges = [
            tuple(map(int, p.split("-")[1:]))
            for p in batches.get_state_parts_before("x", batch_id)
        ]
        assert [
            n for first, last in batch_ranges for n in range(first, last + 1)
        ] == list(range(batch_id))
        assert len(batch_ranges) <= 42


def test_state_compacted_after_restart_is_listed_as_superseded(
    spark, site, monkeypatch
):
    monkeypatch.setattr(batches, "MERGE_FACTOR", 2)
    for seconds in (0, 30, 500):
        site.measure((seconds, "a", seconds))
        site.process(*DEDUPLICATION_JOB)
    superseded = cli.list_superseded(spark, folder=site.run.checkpoint)["folders"]
    assert [path.rpartition("/")[2] for path in superseded] == ["waiting-0-0"]
    assert sorted(row.seq for row in site.read("unique").collect()) == [0, 1]
