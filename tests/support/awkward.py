"""Generate an edge-case dataset. All data, including the corrupted payloads, is synthetic.

Timestamps are aligned to coarse intervals to produce ties and exact boundary values.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.support.data import EPOCH, at, to_epoch_millis

HOT_SENSOR_ID = "busy"
SENSORS = ["s1", "s2", "s3", "s4", "S1", "ü-5", "7", "", "dev-a", "dev-B", "😀", "￮"]
FAR_FUTURE = datetime(9999, 12, 31, 12, tzinfo=UTC)

LOCATIONS = [
    *[f"{52.5 + step * 0.0013:.4f},{13.4 + step % 3 * 0.002:.3f}" for step in range(9)],
    *[
        "10,179.999",
        "10,-179.999",
        "89.999,0",
        "89.999,170",
        "0,0",
        " 1.5 , -.5 ,12",
        "1e1,+2.",
    ],
    *[
        "91,0",
        "0,181",
        "NaN,NaN",
        "1;2",
        "1,",
        "1d,2f",
        "1,2\n",
        "1e999,0",
        "UNKNOWN",
        "",
        None,
    ],
]
CURVES = [
    *[
        "[(0, 0), (100, 10), (150, 40)]",
        "0,5;120,-7.5",
        "[(1.e2, 1E+1), (1.3e2,\n2e-1)]",
    ],
    *[
        "[(0, 1)]",
        "[(5, 1), (5, 2)]",
        "(9, 1) (3, 2)",
        "0,1 1e999,2",
        "1,2,300,4,5",
        "",
        None,
    ],
]
PARAMETER_VALUES = {
    "geolocation": LOCATIONS,
    "conversion": CURVES,
    "cell": ["42", "-7", "12.5", "9223372036854775808", " 3", "", None],
    "type": ["level", "flow", None],
    "unit": ["cm", "µS", 'a "quoted"\nline\\', "a@1"],
    "Unit": ["ignored"],
}

TIMESTAMP_JSON_FIELD = '"timestamp": "2024-05-15T21:00:00.250Z"'
EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "42",
        '"ping"',
        "[1]",
        "{}",
        "link down",
        '{"x": 1}',
        '{"end": ""}',
    ],
    '{"n": 1.50, "t": 1715803200, "v": 1e2, "p": "unit", "min": "1", "max": -0}',
    '{"n": "İSTANBUL ΑΣ", "t": "1715803200.9", "v": "2.5"}',
    '{"n": "x", "t": 1, "v": 1, "n": "\\u00dc\\"", "p": -1E+2, "min": 1, "max": 1}',
    '\n{"\\u006e": "a",\n"t": 253402300799, "v": 2e23, "p": "", "min": 0, "max": 1e-5}\t',
    '{"n": "a", "t": 253402300800, "v": 5, "p": "unit", "min": 2, "max": 2}',
    '{"n": "a", "t": 253402300800000, "v": 1, "p": "unit", "min": 0, "max": 1}',
    '{"n": "a", "t": -1, "v": 1, "p": "unit", "min": 0, "max": 1}',
    '{"n": "a", "t": 9223372036854775808, "v": 1, "p": "unit", "min": 0, "max": 1}',
    '{"n": "a", "t": 1e3, "v": 1, "p": "unit", "min": 0, "max": 1}',
    '{"n": "null", "t": 5, "v": 0.00025, "p": "true", "g": "{}", "r": "-5", "min": 9, "max": 3}',
    '{"n": "null=", "t": 6, "v": 1, "p": "=", "ty": null, "origin": {"n": [1, {"t": true}]}}',
    *[
        f'{{"n": "a", "t": 7, "v": {value}, "p": "unit", "min": 0, "max": 1}}'
        for value in [
            *[
                "true",
                '"NaN"',
                "NaN",
                "1e999",
                '" 1"',
                '"+1"',
                "01",
                "1.",
                ".5",
                "[1]",
                "{}",
            ],
            *['"1\\n"', "'1'", '"a\tb"', '"\\x"', "-", "1 2", '"1=", "x": null', "nul"],
        ]
    ],
    *[
        f'{{"n": "a", "t": 8, "v": 1}}{suffix}'
        for suffix in [" x", "]", ",{}", "{}", ',{"end":""}]']
    ],
    *[
        '{"n": "a", "t": 9, "v": 1,}',
        '{"n": "a", "t": 9, "v": 1, 2: 3}',
        '{"n": "a", "t": 9, "v',
    ],
    *['{"n": true, "t": 9, "v": 1}', '{"n": {"a": 1}, "t": 9, "v": 1}'],
    '{"n": 1, "t ": 5, "v": 2}',
    f'{{"n": null, "hardware_serial": "A", {TIMESTAMP_JSON_FIELD}, "payload_fields": {{"x": 1}}}}',
    f'{{"hardware_serial": "A", {TIMESTAMP_JSON_FIELD}, "payload_fields": {{"z": 1, "m": "x", "a": 2}}}}',
    f'{{"hardware_serial": 1E2, {TIMESTAMP_JSON_FIELD}, "payload_fields": {{"a": "x", "b": 2, "a": "3", "": 4}}}}',
    f'{{"hardware_serial": "A", {TIMESTAMP_JSON_FIELD}, "payload_fields": {{"a": 1, "b": 2, "a": null}}}}',
    f'{{"hardware_serial": "A", {TIMESTAMP_JSON_FIELD}, "payload_fields": {{"Interrupt_status": 1}}}}',
    f'{{"hardware_serial": "A", {TIMESTAMP_JSON_FIELD}, "payload_fields": "{{\\"a\\": 1}}"}}',
    f'{{"hardware_serial": "A", {TIMESTAMP_JSON_FIELD}, "payload_fields": {{}}, "decoded": {{"a": 1}}}}',
    f'{{"externalDeviceId": "B", {TIMESTAMP_JSON_FIELD}, "decoded": {{"Interrupt_status": "on", "Level": 3.5}}}}',
    f'{{"externalDeviceId": "B", {TIMESTAMP_JSON_FIELD}, "decoded": [1]}}',
    *[
        f'{{"externalDeviceId": "B", "timestamp": "{timestamp}", "decoded": {{"a": 1}}}}'
        for timestamp in [
            *[
                "2023-02-29T00:00:00.000Z",
                "2024-02-29T23:59:59.999Z",
                "2024-01-01T24:00:00.000Z",
            ],
            *[
                "1969-12-31T23:59:59.999Z",
                "1970-01-01T00:00:00.000Z",
                "2024-01-01T00:00:00Z",
            ],
        ]
    ],
    '{ "n":  s1, "t": 1715803200000, "v": 1.5e1, "min": "1", "max": "-2.5",  }',
    '{"n":ü}x,"t":007,"v":0,"min":"1","max":"2",}',
    '{ "n": s 1, "t": 1, "v": 1, "min": "1", "max": "2", }',
    '{ "n": s1, "t": 253402300800000, "v": 1, "min": "1", "max": "2", }',
    '{ "n": s1, "t": 1, "v": 1e999, "min": "1", "max": "2", }',
    '{ "n": s1, "t": 1, "v": 1, "min": "1", "max": "2", }\n',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    measurements = _simulate_arrivals(rng, _generate_measurements(rng))
    updates = _simulate_arrivals(rng, [_generate_update(rng) for _ in range(500)])
    archived = [*rng.sample(measurements, 500), *_generate_measurements(rng)[:300]]
    archived += [{**row, "raw_value": None, "con_value": None} for row in archived[:20]]
    alarm_messages = [
        "Value 1.5 outside of confidence interval by -2.5E-4",
        "valve open",
        None,
    ]
    alarm_messages += [
        "Value 1e999 outside of confidence interval by 3",
        f"{alarm_messages[0]}\n",
    ]
    alarms = [
        {**_generate_event(rng), "message": rng.choice(alarm_messages)}
        for _ in range(150)
    ]
    readings = [
        {**_generate_event(rng), "raw_value": _generate_value(rng)} for _ in range(600)
    ]
    return {
        "measurements": _inject_nulls(
            rng, measurements, ["sensor_id", "ts", "type", "unit"]
        ),
        "attribute_updates": _inject_nulls(
            rng, updates, ["sensor_id", "ts", "parameter"]
        ),
        "readings": _simulate_arrivals(rng, readings),
        "raw_packets": _generate_topic_messages(rng, 500, _generate_packet),
        "update_messages": _generate_topic_messages(rng, 200, _generate_update_message),
        "measurement_messages": _generate_topic_messages(
            rng, 700, _generate_measurement_message
        ),
        "alert_messages": _generate_topic_messages(rng, 200, _generate_alert_message),
        "attribute_snapshot": _deduplicate(
            [_generate_snapshot_entry(rng) for _ in range(60)], "sensor_id", "parameter"
        ),
        "archived_measurements": _deduplicate(archived, "sensor_id", "ts"),
        "archived_parameters": _deduplicate(
            updates[:300], "sensor_id", "parameter", "ts"
        ),
        "archived_alarms": _deduplicate(alarms, "sensor_id", "ts"),
        "metric_samples": _generate_metric_samples(rng),
    }


def _generate_event(chance: random.Random) -> dict:
    sensor_id = HOT_SENSOR_ID if chance.random() < 0.35 else chance.choice(SENSORS)
    interval = chance.choice([30, 300])
    return {
        "sensor_id": sensor_id,
        "ts": at(interval * chance.randrange(8 * 3600 // interval)),
    }


def _generate_value(chance: random.Random) -> float:
    if chance.random() < 0.03:
        return chance.choice([math.nan, math.inf, -math.inf])
    return 100 + chance.choice([0, 0, 0, 1.5, -2.25, 4, 20, 30, 50, -35])


def _simulate_arrivals(chance: random.Random, events: list[dict]) -> list[dict]:
    """Duplicate some events, assign arrival times, and inject a few extreme event timestamps.

    ``seq`` order only approximately matches ``arrived_at`` order.
    """
    rows = []
    for event in [*events, *chance.sample(events, len(events) // 15)]:
        delay = chance.choice(
            [-20, 0, 0, 0, 5, 30, 60, 60, 60.001, 90, 900, 3600, 3600.001]
        )
        rows.append({**event, "arrived_at": event["ts"] + timedelta(seconds=delay)})
    for row, ts in zip(chance.sample(rows, 3), [EPOCH, FAR_FUTURE, at(9 * 3600)]):
        row["ts"] = ts
    rows.sort(
        key=lambda row: row["arrived_at"]
        + timedelta(seconds=chance.choice([0, 0, 0, 45]))
    )
    sequenced_rows = [{**row, "seq": 3 * index} for index, row in enumerate(rows)]
    return chance.sample(sequenced_rows, len(sequenced_rows))


def _inject_nulls(
    chance: random.Random, rows: list[dict], columns: list[str]
) -> list[dict]:
    return [
        {**r, chance.choice(columns): None} if chance.random() < 0.05 else r
        for r in rows
    ]


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _generate_measurements(chance: random.Random) -> list[dict]:
    rows = []
    for _ in range(1800):
        row = _generate_event(chance)
        is_raining = at(7200) <= row["ts"] < at(10800)
        rain_offset = is_raining * (60 if row["sensor_id"] == "s2" else 25)
        row |= {
            "raw_value": _generate_value(chance) + rain_offset,
            "location": chance.choice(chance.choice([LOCATIONS, LOCATIONS[:9]])),
            "type": chance.choice(["level"] * 8 + ["Level", "UNKNOWN"]),
            "unit": "cm",
            "con_value": chance.choice([-99.0, 1.5, 2.5, 3.5, math.nan]),
            "grid_cell": chance.choice([1] * 8 + [2, 999]),
        }
        if row["sensor_id"] == "s3" and at(3600) <= row["ts"] <= at(14400):
            row["raw_value"] = 77.0
        if row["sensor_id"] != "s4" or not at(3000) < row["ts"] < at(12000):
            rows.append(row)
    sparse_timestamps = [at(0), at(5400), at(10800.001), at(20000)]
    return rows + [
        {**rows[0], "sensor_id": "rare", "ts": ts}
        for ts in sparse_timestamps
        for _ in range(4)
    ]


def _generate_update(chance: random.Random) -> dict:
    parameter = chance.choice(list(PARAMETER_VALUES))
    return {
        **_generate_event(chance),
        "parameter": parameter,
        "value": chance.choice(PARAMETER_VALUES[parameter]),
    }


def _generate_snapshot_entry(chance: random.Random) -> dict:
    update = _generate_update(chance)
    edge_case_suffixes = ["@0", "", "@", "@-1", "@" + "9" * 15]
    suffix = chance.choice(
        [f"@{to_epoch_millis(update['ts'])}"] * 6 + edge_case_suffixes
    )
    return {**update, "entry": (update["value"] or "") + suffix}


def _generate_topic_messages(
    chance: random.Random, count: int, generate_message
) -> list[dict]:
    events = [_generate_event(chance) for _ in range(count)]
    regular_messages = [
        {**event, "payload": json.dumps(generate_message(chance, **event))}
        for event in events
    ]
    edge_case_messages = [
        {**_generate_event(chance), "payload": payload}
        for payload in EDGE_CASE_PAYLOADS
    ]
    return _simulate_arrivals(chance, regular_messages + edge_case_messages)


def _generate_packet(chance: random.Random, sensor_id: str, ts: datetime) -> dict:
    if not sensor_id.startswith("dev"):
        return {
            "n": sensor_id,
            "t": to_epoch_millis(ts) // 1000,
            "v": _generate_value(chance),
        }
    id_key, fields_key = chance.choice(
        [("externalDeviceId", "decoded"), ("hardware_serial", "payload_fields")]
    )
    fields = {"a": _generate_value(chance), "B": _generate_value(chance)}
    return {
        id_key: "DEV",
        "timestamp": f"{ts:%Y-%m-%dT%H:%M:%S}.000Z",
        fields_key: fields,
    }


def _generate_update_message(
    chance: random.Random, sensor_id: str, ts: datetime
) -> dict:
    update = _generate_update(chance)
    return {
        "n": sensor_id,
        "t": to_epoch_millis(ts) // 1000,
        "p": update["parameter"],
        "v": update["value"],
    }


def _generate_measurement_message(
    chance: random.Random, sensor_id: str, ts: datetime
) -> dict:
    epoch_millis = to_epoch_millis(FAR_FUTURE if chance.random() < 0.005 else ts)
    optional_fields = chance.choice(
        [{}, {"r": "1", "ty": "level", "c": 2}, {"r": 2, "g": "1,2", "u": 5}]
    )
    spike = 400 * (ts.minute == 55 and ts.hour % 3 == 0)
    return {
        "n": sensor_id,
        "t": epoch_millis,
        "v": _generate_value(chance) + spike,
        **optional_fields,
    }


def _generate_alert_message(
    chance: random.Random, sensor_id: str, ts: datetime
) -> dict:
    lower, upper = chance.choice([(95, 104), ("100", "100"), (130, 120), (120.5, 150)])
    return {
        "n": sensor_id,
        "t": to_epoch_millis(ts),
        "v": _generate_value(chance),
        "min": lower,
        "max": upper,
    }


def _generate_metric_samples(chance: random.Random) -> list[dict]:
    extra_labels = {
        "worker_cpu_load": [{}, {"Zone": "a", "z": "", "a-b": "1", "a": None}],
        "coordinator_jobs": [{}],
        "worker_heap_used": [{}, {"task_name": "alone"}],
        "worker_heap_committed": [{}],
        "worker_cpu_time": [{}],
        "broker_messages_in": [{}, {"topic": "raw"}],
        "operator_records_out": [{"operator_name": "map"}],
        "task_backpressured": [{}, {"task_name": "read"}],
        "operator_latency": [
            {"operator_id": name, "quantile": quantile}
            for name in ("sink", "map")
            for quantile in ("0.95", "0.950")
        ],
    }
    pods = [
        {"namespace": "a", "pod": "1"},
        {"namespace": "a", "pod": "2"},
        {},
        {"pod": "3"},
    ]
    rows = [
        {
            "metric": "other",
            "labels": [("namespace", "brief")],
            "ts": at(0.5),
            "value": 1.0,
        }
    ]
    for metric, variants in extra_labels.items():
        for labels in [
            list((pod | variant).items()) for pod in pods for variant in variants
        ]:
            elapsed_seconds = 0.0
            value = chance.choice([-5.0, 0.0, 50.0])
            while elapsed_seconds < 2400:
                elapsed_seconds += chance.choice(
                    [0, 10, 10, 20.5, 30, 30, 30, 60, 60, 60, 300, 450]
                )
                value = chance.choice([0.0, 1.0] + [value + 7, value + 1, value] * 5)
                sample = math.nan if chance.random() < 0.05 else value
                shuffled_labels = chance.sample(labels, len(labels))
                series = {"metric": metric, "labels": shuffled_labels}
                rows.append({**series, "ts": at(elapsed_seconds), "value": sample})
    return rows
