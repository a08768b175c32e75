"""Tests for JSON message decoding and encoding against a row-by-row reference parser."""

import json
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from rillwatch import schemas
from rillwatch.jobs import transport
from rillwatch.operators.messages import MEASUREMENT, UPDATE, rejected
from rillwatch.operators.packets import inspect_packets
from rillwatch.plans import ingest
from rillwatch.sources.datasets import load
from rillwatch.sources.tables import Table
from tests.support import plain_json as plain
from tests.support.data import (
    assert_same_rows,
    at,
    to_epoch_millis,
    collect_rows,
    read_table_rows,
    write_dataset,
)
from tests.support.plain_jobs import group_by_key, select_columns, drop_columns


def messages(spark, *payloads):
    rows = [(seq, at(0), payload) for seq, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def read_parsed_packets(data_dir):
    return [
        {
            **row,
            **dict(
                zip(
                    ("format", "readings", "reason"), plain.parse_packet(row["payload"])
                )
            ),
        }
        for row in read_table_rows(data_dir, "raw_packets")
    ]


def test_parses_packets_into_readings(spark, data_dir):
    expected = drop_columns(plain.readings(data_dir), "arrived_at")
    assert_same_rows(ingest.parse_packets(spark, data_dir), expected)


def test_invalid_packets_are_quarantined_with_reason(spark, data_dir):
    invalid_packets = [row for row in read_parsed_packets(data_dir) if row["reason"]]
    with_counts = [
        {**row, "readings_kept": len(row["readings"])} for row in invalid_packets
    ]
    expected = select_columns(with_counts, "seq", "payload", "reason", "readings_kept")
    assert_same_rows(ingest.rejected_packets(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("policy", "kept"), [("stop", ["a-z"]), ("skip", ["a-z", "a-b"])]
)
def test_bad_field_policy_stops_parsing_or_skips_field(spark, policy, kept):
    fields = {"z": 1, "m": "x", "b": 2}
    packet = {"hardware_serial": "A", "timestamp": "2024-01-01T00:00:00.250Z"}
    payload = json.dumps({**packet, "payload_fields": fields})
    result = inspect_packets(messages(spark, payload), policy).first()
    assert [reading.sensor_id for reading in result.readings] == kept
    assert result.reason == "bad_field"


def test_fuzzed_payloads_match_strict_reference_parser(spark, awkward, tmp_path):
    # The corruption is synthetic: JSON syntax fragments spliced in at random offsets.
    fragments = [
        *'{}[]",:\\ \n=-+.0e',
        "",
        "null",
        "true",
        '"n"',
        "1",
        "\\u0041",
        '"v":2,',
    ]
    rng = random.Random(0)
    seed_payloads = [
        row["payload"]
        for row in read_table_rows(awkward, "raw_packets")
        if row["payload"]
    ]
    fuzzed_rows = []
    for seq in range(30_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(fragments)
                + payload[offset + rng.randrange(3) :]
            )
        fuzzed_rows.append({"seq": seq, "arrived_at": at(0), "payload": payload})
    data_dir = write_dataset(
        tmp_path, raw_packets=fuzzed_rows, measurement_messages=fuzzed_rows
    )

    expected_readings = drop_columns(plain.readings(data_dir), "arrived_at")
    assert_same_rows(ingest.parse_packets(spark, data_dir), expected_readings)
    expected_reasons = [
        row
        for row in select_columns(read_parsed_packets(data_dir), "seq", "reason")
        if row["reason"]
    ]
    assert_same_rows(
        ingest.rejected_packets(spark, data_dir).select("seq", "reason"),
        expected_reasons,
    )
    expected_measurements = drop_columns(plain.measurements(data_dir), "arrived_at")
    assert_same_rows(ingest.decode_measurements(spark, data_dir), expected_measurements)


def test_ingest_health_counts_every_packet(spark, data_dir):
    packets = read_parsed_packets(data_dir)
    first_seq = {
        payload: rows[0]["seq"]
        for payload, rows in group_by_key(packets, "payload").items()
    }
    for row in packets:
        row["hour"] = row["arrived_at"].replace(minute=0, second=0, microsecond=0)
        row["resent"] = (
            row["payload"] is not None and row["seq"] > first_seq[row["payload"]]
        )
    expected = [
        {
            "hour_start": hour,
            "format": packet_format,
            "packets": len(rows),
            "rejected": sum(row["reason"] is not None for row in rows),
            "resent": sum(row["resent"] for row in rows),
            "readings": sum(len(row["readings"]) for row in rows),
            "sensors": len(
                {reading["sensor_id"] for row in rows for reading in row["readings"]}
            ),
        }
        for (hour, packet_format), rows in group_by_key(
            packets, "hour", "format"
        ).items()
    ]
    assert_same_rows(ingest.ingest_health(spark, data_dir), expected)


def test_key_profile_reports_original_json_types(spark, data_dir):
    json_types = {
        plain.RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    key_occurrences = [
        {
            **row,
            "key": (
                plain.detect_packet_format(packet),
                key,
                json_types.get(type(value), "null"),
            ),
        }
        for row in read_table_rows(data_dir, "raw_packets")
        if (packet := plain.parse_object(row["payload"]))
        for key, value in packet.items()
    ]
    expected = [
        {
            **dict(zip(("format", "key_name", "json_kind"), key)),
            "packets": len(rows),
            "first_seen": rows[0]["arrived_at"],
            "last_seen": rows[-1]["arrived_at"],
        }
        for key, rows in group_by_key(
            key_occurrences, "key", order=("arrived_at",)
        ).items()
    ]
    assert_same_rows(ingest.packet_key_census(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "decode"),
    [
        (ingest.decode_updates, plain.updates),
        (ingest.decode_measurements, plain.measurements),
        (ingest.decode_alerts, plain.alerts),
    ],
)
def test_decodes_messages_into_typed_rows(spark, data_dir, query, decode):
    assert_same_rows(
        query(spark, data_dir), drop_columns(decode(data_dir), "arrived_at")
    )


def test_every_message_is_decoded_or_rejected(spark, awkward):
    decoders = {
        "update": plain.updates,
        "measurement": plain.measurements,
        "alert": plain.alerts,
    }
    expected = []
    for kind, decode in decoders.items():
        decoded_seqs = {row["seq"] for row in decode(awkward)}
        input_rows = drop_columns(
            read_table_rows(awkward, f"{kind}_messages"), "arrived_at"
        )
        expected += [
            {**row, "kind": kind}
            for row in input_rows
            if row["seq"] not in decoded_seqs
        ]
    assert_same_rows(ingest.rejected_messages(spark, awkward).drop("reason"), expected)


def test_rejected_messages_include_reason(spark):
    # These payloads are deliberately malformed.
    expected_reasons = {
        '{"n": "a", "t": 1': "bad_json",
        '{"n": "a", "t": 1, "p": "unit", "v": null}': "missing_field",
        '{"n": "a", "t": "soon", "p": "unit", "v": "cm"}': "bad_field",
    }
    valid_payload = '{"n":"a","t":1,"p":"unit","v":"cm"}'
    rejected_df = rejected(
        UPDATE.inspect(messages(spark, valid_payload, *expected_reasons))
    )
    assert dict(rejected_df.select("payload", "reason").collect()) == expected_reasons


def test_normalizes_update_timestamp_units(spark, data_dir):
    expected = []
    for row in plain.read_update_objects(data_dir):
        if None not in row.values():
            from_seconds = plain.epoch_to_datetime(row["t"], 1)
            from_millis = plain.epoch_to_datetime(row["t"], 1000)
            unit = (
                "seconds"
                if from_seconds
                else "milliseconds" if from_millis else "invalid"
            )
            update = {"sensor_id": row["n"], "parameter": row["p"], "value": row["v"]}
            time_fields = {"time_unit": unit, "ts": from_seconds or from_millis}
            expected.append({"seq": row["seq"], **update, **time_fields})
    assert_same_rows(ingest.normalize_update_times(spark, data_dir), expected)


def test_computes_alert_severity_and_message(spark, data_dir):
    scored_alerts = [plain.score_alert(alert) for alert in plain.alerts(data_dir)]
    expected = select_columns(
        scored_alerts, "seq", "sensor_id", "ts", "severity", "message"
    )
    assert_same_rows(ingest.alert_severity(spark, data_dir), expected)


def test_recovers_legacy_format_alerts(spark, data_dir):
    legacy_pattern = (
        rf'{{ *"n": *([^,"\s]+), *"t": *([0-9]+), *"v": *({plain.JSON_NUMBER_PATTERN}),'
        rf' *"min": *"({plain.JSON_NUMBER_PATTERN})", *"max": *"({plain.JSON_NUMBER_PATTERN})", *}}'
    )
    expected = []
    for row in read_table_rows(data_dir, "alert_messages"):
        if match := re.fullmatch(legacy_pattern, row["payload"] or ""):
            values = [match[1], plain.epoch_to_datetime(int(match[2]), 1000)]
            values += map(plain.number, match.groups()[2:])
            if None not in values:
                columns = ("seq", "sensor_id", "ts", "value", "lower", "upper")
                expected.append(dict(zip(columns, [row["seq"], *values])))
    assert expected
    assert_same_rows(ingest.recover_legacy_alerts(spark, data_dir), expected)


def test_exported_payloads_match_source_records(spark, data_dir):
    attributes = {
        "g": "location",
        "ty": "type",
        "u": "unit",
        "c": "con_value",
        "r": "grid_cell",
    }
    sources = {
        "measurement": (
            read_table_rows(data_dir, "measurements"),
            1,
            {"v": "raw_value", **attributes},
        ),
        "update": (
            read_table_rows(data_dir, "attribute_updates"),
            1000,
            {"p": "parameter"},
        ),
        "packet": (read_table_rows(data_dir, "readings"), 1000, {"v": "raw_value"}),
        "alert": (plain.alerts(data_dir), 1, {"min": "lower", "max": "upper"}),
    }
    expected = {}
    for kind, (rows, millis_per_unit, key_to_column) in sources.items():
        for row in rows:
            message = {
                key: row[column]
                for key, column in {"v": "value", **key_to_column}.items()
            }
            message |= {
                "n": row["sensor_id"],
                "t": row["ts"] and to_epoch_millis(row["ts"]) // millis_per_unit,
            }
            message |= {
                key: "UNKNOWN"
                for key in ("g", "ty", "u")
                if message.get(key, "") is None
            }
            float_values = [
                value for value in message.values() if isinstance(value, float)
            ]
            if None not in message.values() and all(map(math.isfinite, float_values)):
                expected[kind, row["seq"]] = message

    exported = collect_rows(ingest.export_wire_records(spark, data_dir))
    assert len(exported) == len(expected)
    for row in exported:
        message = expected[row["kind"], row["seq"]]
        assert "\n" not in row["payload"] and json.loads(row["payload"]) == message
        assert (row["n"], row["t"]) == (message["n"], message["t"])
        assert row["v_number"] == (None if row["kind"] == "update" else message["v"])


def test_export_writes_json_lines_and_counts_skipped_records(spark, awkward, tmp_path):
    tables = {"measurements": "measurements", "readings": "readings"}
    tables |= {"updates": "attribute_updates", "alerts": "alert_messages"}
    sources = {name: f"{awkward}/{table}.parquet" for name, table in tables.items()}
    report = transport.export_messages(spark, **sources, output=str(tmp_path))

    values = [row["raw_value"] for row in read_table_rows(awkward, "readings")]
    lines_df = spark.read.text(Table(spark, f"{tmp_path}/json/packet").folders())
    assert lines_df.count() == sum(map(math.isfinite, values))
    assert report["packets_not_exported"] == len(values) - lines_df.count() > 0


def test_measurement_encode_decode_round_trip(spark, awkward):
    valid_df = (
        load(spark, awkward, "measurements")
        .dropna()
        .filter(F.abs("raw_value") < math.inf)
    )
    assert_same_rows(
        MEASUREMENT.decode(MEASUREMENT.encode(valid_df)), collect_rows(valid_df)
    )
