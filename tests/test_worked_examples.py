"""Tests for the business rules, using examples small enough to verify by hand."""

import math

import pytest

from rillwatch import schemas
from rillwatch.jobs import alerting, monitoring
from rillwatch.jobs.enrichment import ParsingConfig
from rillwatch.models import escalation
from rillwatch.operators import enrichment, neighborhood
from rillwatch.operators.archive import with_severity
from rillwatch.operators.messages import ALERT
from rillwatch.operators.phases import build_phase_report
from rillwatch.plans import archive
from rillwatch.sources.topics import FolderTopic
from tests.support.data import at, to_epoch_millis, collect_rows, write_dataset

CALIBRATION_CURVE = "[(0, 0), (10, 100), (20, 150)]"


def readings(spark, *points):
    rows = [(seq, at(t), "a", at(t), float(raw)) for seq, (t, raw) in enumerate(points)]
    return spark.createDataFrame(rows, schemas.READINGS)


def updates(spark, *changes, sensor="a"):
    rows = [
        (seq, at(t), sensor, at(t), *change) for seq, (t, *change) in enumerate(changes)
    ]
    return spark.createDataFrame(rows, schemas.UPDATES)


def measurements(spark, values, times=(0, 30, 60, 90)):
    rows = [
        (seq, at(t), "a", at(t), float(raw), "1,2", "level", "cm", 0.0, 1)
        for seq, (t, raw) in enumerate(zip(times, values))
    ]
    return spark.createDataFrame(rows, schemas.MEASUREMENTS)


def column(df, name):
    return [row[name] for row in df.orderBy("seq").collect()]


@pytest.mark.parametrize(
    ("enrich", "units"),
    [
        (enrichment.enrich_asof, [None, "A", "B", "C"]),
        (enrichment.enrich_two_version, ["C", "C", "B", "C"]),
        (enrichment.enrich_on_arrival, [None, "A", "B", "C"]),
    ],
)
def test_enrichment_selects_expected_attribute_version(spark, enrich, units):
    readings_df = readings(spark, (5, 0), (15, 0), (30, 0), (31, 0))
    updates_df = updates(spark, (10, "unit", "A"), (20, "unit", "B"), (30, "unit", "C"))
    other_sensor_df = updates(spark, (1, "unit", "X"), sensor="b")
    assert (
        column(enrich(readings_df, updates_df.union(other_sensor_df)), "unit") == units
    )


def test_calibration_includes_endpoints_and_does_not_extrapolate(spark):
    readings_df = readings(spark, *[(10, raw) for raw in (-1, 0, 5, 15, 20, 21)])
    calibrated_df = enrichment.calibrate(
        readings_df, updates(spark, (0, "conversion", CALIBRATION_CURVE))
    )
    assert column(calibrated_df, "con_value") == [-99, 0, 50, 125, 150, -99]


def test_valid_location_sets_grid_cell_and_invalid_location_is_preserved(spark):
    changes = [
        (0, "geolocation", "nowhere"),
        (10, "cell", "42"),
        (20, "geolocation", "0,0"),
    ]
    parsed_df = enrichment.parse_update_values(updates(spark, *changes))
    joined_df = enrichment.enrich_asof(
        readings(spark, (5, 0), (15, 0), (25, 0)), parsed_df
    )
    enriched_df = enrichment.apply_attributes(joined_df)
    assert column(enriched_df, "location") == ["nowhere", "nowhere", "0,0"]
    assert column(enriched_df, "grid_cell") == [999, 42, 0x88754E6499FFFFF]


def test_parsing_config_supports_longitude_first_and_id_normalization(spark):
    ids = {"AX01-Level": "ax01-Level", "Inlet-7": "inlet-7", "NODE:1": "node:1"}
    rows = [
        (0, at(0), name, at(0), "geolocation", "-122.0553238,37.3615593")
        for name in ids
    ]
    config = ParsingConfig(resolution=5, longitude_first=True, normalize_ids=True)
    parsed_df = config.compile(spark.createDataFrame(rows, schemas.UPDATES))
    cells = dict(parsed_df.select("sensor_id", "value.cell").collect())
    assert cells == dict.fromkeys(ids.values(), 0x85283473FFFFFFF)


def test_enrichment_applies_custom_defaults(spark):
    readings_df = readings(spark, (5, 15))
    empty_updates_df = updates(spark)
    row = enrichment.enrich_with_defaults(
        readings_df, empty_updates_df, location="1,2", curve=CALIBRATION_CURVE
    ).first()
    assert (row.location, row.con_value) == ("1,2", 125)
    assert row.default_location and row.default_curve


def test_moving_average_includes_current_row(spark):
    deviations_df = neighborhood.compute_deviations(
        measurements(spark, [100, 100, 150, 170])
    )
    assert column(deviations_df, "average") == [100, 100, 105, 111.5]


@pytest.mark.parametrize(
    ("values", "times", "alerted"),
    [
        ([100, 100, 150, 170], (0, 30, 60, 90), True),
        ([100, 150, 105, 170], (0, 30, 60, 90), True),
        ([100, 170, 150], (0, 30, 60), False),
        ([100, 111, 150], (0, 30, 60), False),
        ([100, 150, 170], (0, 1, 900.999), True),
        ([100, 150, 170], (0, 1, 901), False),
    ],
)
def test_two_increasing_outliers_within_window_raise_one_alert(
    spark, values, times, alerted
):
    alerts_df = with_severity(
        neighborhood.find_alerts(measurements(spark, values, times))
    )
    expected = (150, 95, 115, "Value 150.0 outside of confidence interval by 1.75")
    assert (
        alerts_df.select("value", "lower", "upper", "message").collect()
        == [expected] * alerted
    )


@pytest.mark.parametrize(("skip", "alerts"), [(False, 1), (True, 0)])
def test_skip_unlocated_excludes_sensors_without_location(spark, skip, alerts):
    unlocated_df = measurements(spark, [100, 150, 170]).replace(1, 999, "grid_cell")
    rule = neighborhood.AlertRule(skip_unlocated=skip)
    assert neighborhood.find_alerts(unlocated_df, rule).count() == alerts


def samples(spark, *points):
    rows = [
        (metric, labels, at(t), float(value)) for metric, labels, t, value in points
    ]
    return spark.createDataFrame(rows, schemas.METRIC_SAMPLES)


def test_dashboard_counts_ignored_samples(spark, tmp_path):
    points = [("coordinator_jobs", {}, 0, value) for value in (1, math.nan, math.inf)]
    paths = {name: f"{tmp_path}/{name}" for name in ("samples", "points", "views")}
    samples(spark, *points).write.parquet(paths["samples"])
    assert monitoring.build_dashboard(spark, **paths) == {
        "points": 5,
        "ignored_samples": 2,
    }


def test_phase_ends_when_worker_count_changes_or_is_missing(spark):
    points = [
        ("coordinator_workers", {}, t, n) for t, n in [(0, 3), (120, 2), (600, 2)]
    ]
    points += [
        ("worker_cpu_load", {"pod": "1"}, 0, 0.25),
        ("worker_cpu_load", {}, 60, 0.75),
    ]
    phases_df = build_phase_report(samples(spark, *points)).sort("phase_start")
    actual = phases_df.select("minutes", "workers", "cpu_load", "input_rate").collect()
    assert actual == [
        (2, 3, 0.375, None),
        (5, 2, (3 * 0.5 + 0.75) / 4, None),
        (5, 2, None, None),
    ]


def test_archive_queries_handle_boundary_values(spark, tmp_path):
    def make_row(seconds, **values):
        return {"sensor_id": "a", "ts": at(seconds), **values}

    raw_values = {-900.001: 1.0, -900: 10.0, 0: math.nan, 900: 20.0, 900.001: None}
    parameters = [
        (-1, "geolocation", "1,2"),
        (0, "geolocation", "91,0"),
        (0, "conversion", CALIBRATION_CURVE),
    ]
    data_dir = write_dataset(
        tmp_path,
        archived_measurements=[
            make_row(t, raw_value=v, con_value=v and -99.0)
            for t, v in raw_values.items()
        ],
        archived_parameters=[
            make_row(t, parameter=name, value=value) for t, name, value in parameters
        ],
        archived_alarms=[make_row(0), make_row(5, sensor_id="A")],
    )
    context_df = archive.alarm_context(spark, data_dir).sort("ts").drop("ts")
    assert context_df.collect() == [
        ("a", "1,2", 2, 10, 20, 15),
        ("A", "UNKNOWN", 0, None, None, None),
    ]
    columns = (
        "measurements",
        "unconverted",
        "last_raw_value",
        "alarms",
        "located",
        "calibrated",
    )
    status_df = archive.fleet_status(spark, data_dir).sort("sensor_id").select(*columns)
    assert status_df.collect() == [
        (0, 0, None, 1, False, False),
        (5, 5, None, 1, False, True),
    ]


def test_classifier_quality_reports_class_counts_and_auc(spark):
    scores = [(0.9, True), (0.6, False), (0.4, True), (0.1, False)]
    scored_df = spark.createDataFrame(scores, ["score", "escalated"])
    expected = {"escalated": 2, "not_escalated": 2, "area_under_roc": 0.75}
    assert escalation.quality(scored_df) == expected
    assert escalation.quality(scored_df.filter("escalated"))["area_under_roc"] is None


def test_alerts_for_single_sensor_whole_cell_and_partial_cell_spikes(spark, site):
    # Grid cell -> (sensor IDs, baseline value, {step: (number of spiking sensors, spike size)}).
    cells = {
        1: (range(0, 10), 20, {}),
        2: (range(10, 13), 345, {}),
        3: (range(13, 23), 472, {3: (1, 50), 4: (1, 60), 5: (1, 70)}),
        4: (range(23, 29), 900, {8: (6, 80), 9: (6, 90), 10: (6, 100)}),
        5: (range(29, 79), 436, {14: (4, 90), 15: (4, 80), 16: (5, 100)}),
        6: (range(79, 80), 354, {}),
    }
    messages = []
    for step in range(20):
        for cell, (sensors, baseline, spikes) in cells.items():
            spike_count, spike_size = spikes.get(step, (0, 0))
            for index, sensor in enumerate(sensors):
                body = {"n": sensor, "t": to_epoch_millis(at(30 * step)), "r": cell}
                messages.append(
                    (
                        30 * step,
                        {**body, "v": baseline + spike_size * (index < spike_count)},
                    )
                )
    site.send("measurements", *messages)
    FolderTopic(f"{site.folder}/measurements").close(spark)
    site.process(alerting.start_neighborhood_alerts, "measurements", "alerts")

    averages, last_outliers, expected = {}, {}, set()
    for seconds, body in messages:
        average = averages.get(body["r"], body["v"])
        averages[body["r"]] = average = average + (body["v"] - average) * 0.1
        if (deviation := abs(body["v"] - average)) > 10:
            previous_ts, previous_deviation = last_outliers.get(
                body["n"], (None, math.inf)
            )
            if deviation > previous_deviation:
                expected.add((str(body["n"]), previous_ts))
            last_outliers[body["n"]] = at(seconds), deviation
    alerts = {
        (row["sensor_id"], row["ts"])
        for row in collect_rows(ALERT.decode(site.read("alerts")))
    }
    assert alerts == expected
    assert {("13", at(90)), ("13", at(120)), ("29", at(450))} <= alerts
    assert not {int(sensor) for sensor, _ in alerts} & {*range(13), 79}
