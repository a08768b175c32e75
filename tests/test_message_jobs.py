"""Jobs that consume JSON topics match record-at-a-time Python reference implementations."""

import math
import re
from datetime import timedelta

import pytest

from rillwatch import schemas
from rillwatch.plans import archive, enrichment, live
from rillwatch.streaming.replay import NUM_CHUNKS_CONF_KEY
from tests.support import plain_jobs as jobs
from tests.support import plain_json as plain
from tests.support.data import EPOCH, assert_same_rows, setting, read_table_rows
from tests.support.plain_jobs import (
    group_by_key,
    filter_on_time,
    select_columns,
    drop_columns,
)

QUARTER_HOUR = timedelta(minutes=15)


@pytest.fixture(autouse=True)
def instalments(spark, data_dir, awkward):
    """Replay the realistic dataset in one chunk and the edge-case dataset in three (two restarts)."""
    with setting(spark, NUM_CHUNKS_CONF_KEY, 3 if data_dir == awkward else 1):
        yield


def enriched(spark, data_dir, lookup_fn):
    return jobs.enrich(
        spark, plain.readings(data_dir), plain.updates(data_dir), lookup_fn
    )


def test_backfill_uses_attributes_as_of_event_time(spark, data_dir):
    expected = drop_columns(enriched(spark, data_dir, jobs.as_of), "arrived_at")
    assert_same_rows(enrichment.enrichment_backfill_job(spark, data_dir), expected)


def test_live_enrichment_uses_last_two_received_updates(spark, data_dir):
    expected = drop_columns(enriched(spark, data_dir, jobs.on_arrival), "arrived_at")
    assert_same_rows(live.enrichment_job(spark, data_dir), expected)


def test_warm_start_loads_snapshot_before_updates(spark, data_dir):
    updates = plain.updates(data_dir)
    for row in read_table_rows(data_dir, "attribute_snapshot"):
        if match := re.fullmatch("(?s)(.*)@([0-9]{1,14})", row["entry"]):
            ts = plain.epoch_to_datetime(int(match[2]), 1000)
            updates.append(
                {**row, "seq": -1, "arrived_at": EPOCH, "value": match[1], "ts": ts}
            )
    expected = jobs.enrich(spark, plain.readings(data_dir), updates, jobs.on_arrival)
    assert_same_rows(
        live.warm_enrichment_job(spark, data_dir), drop_columns(expected, "arrived_at")
    )


def test_subscriber_logs_every_reading(spark, data_dir):
    expected = drop_columns(plain.readings(data_dir), "arrived_at")
    assert_same_rows(live.stream_parse_packets(spark, data_dir), expected)


def test_live_alerts_follow_arrival_order(spark, data_dir):
    expected = jobs.reference_live_alerts(plain.measurements(data_dir))
    assert expected
    assert_same_rows(live.neighborhood_job(spark, data_dir), expected)


def test_packets_are_archived_with_their_alarms(spark, data_dir):
    published = enriched(spark, data_dir, jobs.on_arrival)
    published.sort(key=lambda row: (row["arrived_at"], row["seq"], row["sensor_id"]))
    measurements = [{**row, "seq": seq} for seq, row in enumerate(published)]
    alerts = [
        plain.score_alert(alert) for alert in jobs.reference_live_alerts(measurements)
    ]
    alarms = {
        key: rows[0]["message"]
        for key, rows in group_by_key(alerts, "sensor_id", "ts").items()
    }
    archived = jobs.reference_archive_rows("measurements", [], measurements)
    expected = [
        {**row, "message": alarms.get((row["sensor_id"], row["ts"]))}
        for row in select_columns(archived, *schemas.ARCHIVED_MEASUREMENTS.names)
    ]
    assert alarms
    assert_same_rows(live.packets_to_archive_job(spark, data_dir), expected)


def test_live_archiving_inserts_only_new_keys(spark, data_dir):
    records_by_table = {
        "measurements": plain.measurements(data_dir),
        "parameters": plain.updates(data_dir),
        "alarms": [plain.score_alert(alert) for alert in plain.alerts(data_dir)],
    }
    expected = [
        row
        for table, records in records_by_table.items()
        for row in jobs.reference_archive_rows(
            table, read_table_rows(data_dir, f"archived_{table}"), records
        )
    ]
    assert_same_rows(live.archive_job(spark, data_dir), expected)


def test_rebuild_overwrites_existing_rows(spark, data_dir):
    records_by_table = {
        "measurements": read_table_rows(data_dir, "measurements"),
        "parameters": read_table_rows(data_dir, "attribute_updates"),
        "alarms": [plain.score_alert(alert) for alert in plain.alerts(data_dir)],
    }
    expected = [
        row
        for table, records in records_by_table.items()
        for row in jobs.reference_archive_rows(table, [], records)
    ]
    assert_same_rows(archive.archive_rebuild_job(spark, data_dir), expected)


def test_passthrough_adds_constant_attributes_and_keeps_last_write(spark, data_dir):
    writes_by_key = group_by_key(
        plain.measurements(data_dir, "raw_packets", per_second=1), "sensor_id", "ts"
    )
    enriched_rows = [
        {
            **rows[-1],
            "location": "HERE",
            "type": "DEV",
            "con_value": rows[-1]["raw_value"],
        }
        for rows in writes_by_key.values()
    ]
    expected = select_columns(enriched_rows, *schemas.ARCHIVED_MEASUREMENTS.names)
    assert_same_rows(live.passthrough_job(spark, data_dir), expected)


def test_sql_copy_keeps_every_json_object(spark, data_dir):
    assert_same_rows(
        live.update_stream_copy_job(spark, data_dir),
        plain.read_update_objects(data_dir),
    )


def test_current_value_is_latest_by_event_time(spark, data_dir):
    rows_by_sensor = group_by_key(
        plain.measurements(data_dir), "sensor_id", order=("ts", "seq")
    )
    latest_rows = [
        {**rows[-1], "received": len(rows)} for rows in rows_by_sensor.values()
    ]
    expected = drop_columns(latest_rows, "arrived_at", "location", "type")
    assert_same_rows(live.stream_current_values(spark, data_dir), expected)


def test_alerts_are_sessionized_into_episodes(spark, data_dir):
    alerts_by_key = group_by_key(
        filter_on_time(plain.alerts(data_dir), 3600), "sensor_id", "ts"
    )
    alerts = [plain.score_alert(rows[0]) for rows in alerts_by_key.values()]
    episodes = []
    for rows in group_by_key(alerts, "sensor_id", order=("ts",)).values():
        for previous, row in zip([None, *rows], rows):
            if previous is None or row["ts"] - previous["ts"] >= QUARTER_HOUR:
                episodes.append([])
            episodes[-1].append(row)
    expected = [
        {
            "sensor_id": rows[0]["sensor_id"],
            "first_ts": rows[0]["ts"],
            "last_ts": rows[-1]["ts"],
            "alerts": len(rows),
            "max_severity": max(
                {row["severity"] for row in rows} - {None}, default=None
            ),
        }
        for rows in episodes
    ]
    assert_same_rows(live.stream_alert_episodes(spark, data_dir), expected)


def test_alert_followup_reports_measurement_count_and_recovery_time(spark, data_dir):
    measurements = read_table_rows(data_dir, "measurements")
    valid_rows = [
        row for row in measurements if row["ts"] and math.isfinite(row["raw_value"])
    ]
    rows_by_sensor = group_by_key(
        filter_on_time(valid_rows, 3600), "sensor_id", order=("ts",)
    )
    alerts = filter_on_time(plain.alerts(data_dir), 3600)
    for alert in alerts:
        rows = rows_by_sensor[alert["sensor_id"]]
        followups = [
            row
            for row in rows
            if timedelta(0) < row["ts"] - alert["ts"] <= QUARTER_HOUR
        ]
        in_range_times = [
            row["ts"]
            for row in followups
            if alert["lower"] <= row["raw_value"] <= alert["upper"]
        ]
        alert |= {
            "followups": len(followups),
            "recovered_at": min(in_range_times, default=None),
        }
    expected = select_columns(
        alerts, "seq", "sensor_id", "ts", "followups", "recovered_at"
    )
    assert_same_rows(live.stream_alert_followup(spark, data_dir), expected)


def test_consumer_starts_from_earliest_or_latest_offset(spark, data_dir):
    consumed_rows = [
        {
            **row,
            "mode": mode,
            "hour": row["arrived_at"].replace(minute=0, second=0, microsecond=0),
        }
        for row in read_table_rows(data_dir, "raw_packets")
        for mode in ("earliest", "latest")
        if mode == "earliest" or row["arrived_at"] >= live.CONSUMER_START_TIME
    ]
    expected = [
        {
            "start_mode": mode,
            "hour_start": hour,
            "packets": len(rows),
            "first_seq": rows[0]["seq"],
            "last_seq": rows[-1]["seq"],
        }
        for (mode, hour), rows in group_by_key(consumed_rows, "mode", "hour").items()
    ]
    assert_same_rows(live.stream_replay_modes(spark, data_dir), expected)
