"""Streaming jobs read each micro-batch once and avoid recomputation. All test records are synthetic."""

from itertools import accumulate

from rillwatch import schemas
from rillwatch.jobs import alerting, enrichment
from rillwatch.operators import followups
from rillwatch.operators.messages import MEASUREMENT
from rillwatch.operators.moving_average import with_moving_averages
from rillwatch.streaming.state import KeyedState
from tests.support.data import assert_same_rows, at, to_epoch_millis, collect_rows
from tests.support.deployments import packet, update
from tests.support.tasks import with_row_counter


def alert(seconds, lower, upper):
    return seconds, {
        "n": "a",
        "t": to_epoch_millis(at(seconds)),
        "v": 99,
        "min": lower,
        "max": upper,
    }


def make_measurement_row(seconds, value, late_by=0):
    return seconds + late_by, "a", at(seconds), value, "1,2", "level", "cm", 1.0, 1


def count_input_rows(queries):
    """Sum the input rows of all queries. Spark counts a streaming row each time it is read."""
    return sum(
        progress.numInputRows for query in queries for progress in query.recentProgress
    )


def test_followups_aggregate_only_nearby_measurements_once_per_level(site, monkeypatch):
    row_counter = site.spark.sparkContext.accumulator(0)
    original_summaries = followups._summaries
    monkeypatch.setattr(
        followups,
        "_summaries",
        lambda df, *args: original_summaries(with_row_counter(df, row_counter), *args),
    )
    nearby_rows = [
        make_measurement_row(60, 50.0),
        make_measurement_row(60.25, 1.0),
        make_measurement_row(60.5, 50.0),
    ]
    distant_rows = [make_measurement_row(3600 * hour, 1.0) for hour in range(1, 9)]
    site.log("measurements", schemas.MEASUREMENTS, *nearby_rows, *distant_rows)
    site.send("alerts", alert(0, 0, 2))
    site.process(alerting.start_alert_followups, "alerts", "measurements", "followups")

    actual = collect_rows(site.read("followups").select("followups", "recovered_at"))
    assert actual == [{"followups": 3, "recovered_at": at(60.25)}]
    assert row_counter.value == 3 * len(nearby_rows)


def test_followups_handle_null_keys_duplicates_and_window_boundaries(spark):
    alert_keys = [
        (1, "a", at(0)),
        (2, "a", at(899)),
        (3, None, at(0)),
        (4, "a", None),
        (5, "", at(0)),
    ]
    alerts_df = spark.createDataFrame(
        [(*key, 0.0, 2.0) for key in [*alert_keys, alert_keys[-1]]],
        "seq long, sensor_id string, ts timestamp, lower double, upper double",
    )
    points = [(0, 1.0), (1, 5.0), (1, 5.0), (900, 1.0), (1799, 1.0), (1799.5, 1.0)]
    rows = [("a", at(seconds), value) for seconds, value in points]
    rows += [(None, at(1), 1.0), ("a", None, 1.0), ("", at(1), 5.0)]
    measurements_df = spark.createDataFrame(
        rows, "sensor_id string, ts timestamp, raw_value double"
    )

    expected_results = [(3, at(900)), (2, at(900)), (0, None), (0, None), (2, None)]
    columns = ("seq", "sensor_id", "ts", "followups", "recovered_at")
    expected = [
        dict(zip(columns, key + result))
        for key, result in zip(alert_keys, expected_results)
    ]
    assert_same_rows(followups.follow_up(alerts_df, measurements_df), expected)
    expected_unmatched = [
        row | {"followups": 0, "recovered_at": None} for row in expected
    ]
    assert_same_rows(
        followups.follow_up(alerts_df, measurements_df.limit(0)), expected_unmatched
    )


def test_followups_read_measurements_and_alerts_once(site):
    null_sensor_row = (70, None, *make_measurement_row(70, 1.0)[2:])
    rows = [
        make_measurement_row(60, 1.0),
        make_measurement_row(60, 1.0),
        null_sensor_row,
        make_measurement_row(90, 1.0, late_by=30_000),
    ]
    site.log("measurements", schemas.MEASUREMENTS, *rows)
    site.send("alerts", alert(0, 0, 2), (4000, alert(1, 0, 2)[1]))
    site.log("alerts", schemas.MESSAGES, (4001, None), (4002, ""))
    queries = site.process(
        alerting.start_alert_followups, "alerts", "measurements", "followups"
    )

    assert site.read("followups").select("followups").collect() == [(2,)]
    assert site.total("followups", "undecodable") == 2
    late_df = (
        site.read("checkpoint/late").select("input", "location", "upper").sort("input")
    )
    assert late_df.collect() == [("alerts", None, 2.0), ("measurements", "1,2", None)]
    assert count_input_rows(queries) == site.sent


def test_enrichment_reads_packets_and_updates_once(site):
    site.send("updates", update(0, "cm"), update(0, "cm"))
    site.send("packets", packet(10, 1.0), packet(10, 1.0))
    for topic in ("packets", "updates"):
        site.log(topic, schemas.MESSAGES, (11, None), (12, ""), (13, f"broken {topic}"))
    job = (
        enrichment.start_enrichment,
        "packets",
        "updates",
        "measurements",
        "quarantine",
    )
    queries = site.process(*job)

    published_df = MEASUREMENT.decode(site.read("measurements")).select(
        "raw_value", "unit"
    )
    assert published_df.collect() == [(1.0, "cm")] * 2
    assert site.read("quarantine").sort("seq").select(
        "source", "payload", "reason"
    ).collect() == [
        (topic, payload, "bad_json")
        for topic in ("packets", "updates")
        for payload in (None, "", f"broken {topic}")
    ]
    assert [site.total("enrichment", metric) for metric in ("passed", "rejected")] == [
        2,
        3,
    ]
    assert count_input_rows(queries) == site.sent


def test_moving_average_state_is_read_once_per_batch(site, monkeypatch):
    def make_untyped_row(seconds, value, sensor_id="a"):
        return seconds, sensor_id, at(seconds), value, None, None, None, 1.0, 1

    job = (alerting.start_moving_averages, "measurements", "averages")
    site.log(
        "measurements",
        schemas.MEASUREMENTS,
        make_measurement_row(0, 10.0),
        make_untyped_row(0, 50.0),
    )
    site.log("measurements", schemas.MEASUREMENTS, make_untyped_row(100, 60.0))
    site.process(*job)

    row_counter = site.spark.sparkContext.accumulator(0)
    original_read = KeyedState.read
    monkeypatch.setattr(
        KeyedState,
        "read",
        lambda *args: with_row_counter(original_read(*args), row_counter),
    )
    duplicate_row = make_measurement_row(110, 20.0)
    null_sensor_row = make_untyped_row(300, 0.0, sensor_id=None)
    site.log(
        "measurements",
        schemas.MEASUREMENTS,
        duplicate_row,
        duplicate_row,
        null_sensor_row,
    )
    site.process(*job)

    averages = site.read("averages").sort("seq").collect()
    assert [row.average for row in averages] == [10.0, 50.0, 51.0, 11.0, 11.9]
    assert row_counter.value == 2


def test_moving_average_trials_for_skewed_null_key_share_one_input_scan(
    spark, small_slices
):
    row_counter = spark.sparkContext.accumulator(0)
    df = spark.range(4_000).selectExpr("id", "string(null) key", "double(id % 7) x")
    averaged_df = with_moving_averages(
        with_row_counter(df, row_counter), ["key"], ["id"], "x", {"average": 0.1}
    )

    table = averaged_df.toArrow().sort_by("id")
    expected = accumulate(
        table["x"].to_pylist(), lambda mean, x: mean + (x - mean) * 0.1
    )
    assert table["average"].to_pylist() == list(expected)
    # Three scans: one to detect the skewed key, one shared by its trials, and one to compute the averages.
    assert row_counter.value == 3 * len(table)
