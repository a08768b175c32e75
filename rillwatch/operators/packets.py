"""Parse device packets in three JSON formats and normalise them into readings.

* ``senml``: ``{"n": id, "t": epoch seconds, "v": value}``, one reading.
* ``atlas``: ``{"externalDeviceId": id, "timestamp": time, "decoded": {field: value, ...}}``.
* ``ttn``: ``{"hardware_serial": id, "timestamp": time, "payload_fields": {field: value, ...}}``.

Each field of a multi-field device becomes a sensor named ``<device in lower case>-<field>``.
Parsing requires no shuffle and works on both batch and streaming DataFrames.
"""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline_outer,
    lit,
    lower,
    min_by,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from rillwatch.functions import json_values as json
from rillwatch.functions.binding import with_pushdown_barrier
from rillwatch.functions.times import HOUR, SECOND, floor_time, from_epoch, from_iso
from rillwatch.operators.messages import is_rejected
from rillwatch.operators.writes import has_non_null_key

# JSON key of the device ID in each format. The first one present determines the format.
ID_KEYS = {"senml": "n", "atlas": "externalDeviceId", "ttn": "hardware_serial"}
# JSON key of the nested object that contains the measurement fields.
FIELDS_KEYS = {"atlas": "decoded", "ttn": "payload_fields"}
# A status flag that atlas devices send alongside their measurements.
ATLAS_STATUS_FIELD = "Interrupt_status"


def inspect_packets(packets: DataFrame, on_bad_field: str = "stop") -> DataFrame:
    """Add each packet's ``format``, its array of ``readings``, and a ``reason`` if it is invalid.

    On a non-numeric field, ``stop`` keeps only the preceding fields and ``skip`` drops just that
    field. The reason is ``bad_json``, ``unknown_format`` or ``bad_field``.
    """
    if on_bad_field not in ("stop", "skip"):
        raise ValueError(f"on_bad_field must be 'stop' or 'skip', not {on_bad_field!r}")
    steps = (
        *_header_parsing_steps(),
        _candidate_readings(),
        *_validation_steps(on_bad_field),
    )
    inspected = reduce(lambda df, columns: df.withColumns(columns), steps, packets)
    return inspected.select(*packets.columns, "format", "readings", "reason")


def packet_readings(inspected: DataFrame) -> DataFrame:
    """Explode inspected packets into one row per reading, keeping arrival metadata and format."""
    arrival_cols = [
        n for n in ("seq", "arrived_at", "source_partition") if n in inspected.columns
    ]
    readings = inspected.select(*arrival_cols, "format", inline_outer("readings"))
    return readings.filter(col("sensor_id").isNotNull())


def find_rejected_packets(inspected: DataFrame) -> DataFrame:
    """Return fully or partially rejected packets, with the number of readings kept from each."""
    readings_kept = size("readings").cast("long").alias("readings_kept")
    return inspected.filter(is_rejected()).select(
        "seq", "arrived_at", "payload", "reason", readings_kept
    )


def summarize_ingest_health(packets: DataFrame) -> DataFrame:
    """Count received, rejected and resent packets and their readings per arrival hour and format.

    A single pass groups both by sensor, to count distinct sensors, and by payload digest, to find
    the hour in which each payload was first seen. The payloads themselves are never shuffled.
    """
    per_reading = (
        inspect_packets(packets)
        .withColumn("hour", floor_time("arrived_at", HOUR))
        .withColumn("digest", unhex(sha2("payload", 256)))
        .select("*", posexplode_outer("readings.sensor_id").alias("place", "sensor_id"))
    )
    is_first_row = coalesce("place", lit(0)) == 0
    by_sensor = ["format", "hour", "sensor_id"]
    by_payload = ["format", "digest"]
    group_counts = per_reading.groupingSets(
        [by_sensor, by_payload], *by_sensor, "digest"
    ).agg(
        min_by("hour", "seq").alias("hour_start"),
        count_if(is_first_row).alias("packets"),
        count_if(is_first_row & is_rejected()).alias("rejected"),
        count_if(is_first_row & col("digest").isNotNull()).alias("with_payload"),
        count("place").alias("readings"),
    )

    def sum_sensor_groups(name: str) -> Column:
        return F.sum(when(col("hour").isNotNull(), col(name)))

    return group_counts.groupBy("hour_start", "format").agg(
        sum_sensor_groups("packets").alias("packets"),
        sum_sensor_groups("rejected").alias("rejected"),
        (sum_sensor_groups("with_payload") - count("digest")).alias("resent"),
        sum_sensor_groups("readings").alias("readings"),
        count("sensor_id").alias("sensors"),
    )


def profile_payload_keys(packets: DataFrame) -> DataFrame:
    """Count top-level payload keys by format and JSON type, with first and last seen times."""
    parsed = packets.select(
        "arrived_at", json.parse_all_members(col("payload")).alias("parsed")
    )
    with_entries = parsed.select(
        "arrived_at", json.entries(col("parsed")).alias("entries")
    )
    packet_format = _detect_format(
        col("entries"), lambda key: array_contains("entries.key", key)
    )
    return (
        with_entries.withColumn("format", packet_format)
        .select("arrived_at", "format", inline_outer("entries"))
        .filter(col("key").isNotNull())
        .withColumns({"key_name": col("key"), "json_kind": json.kind(col("value"))})
        .groupBy("format", "key_name", "json_kind")
        .agg(
            count("*").alias("packets"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


# These expressions are cached: they take many JVM calls to build and every micro-batch needs them.


@cache
def _header_parsing_steps() -> tuple[dict[str, Column], ...]:
    """Build steps to parse the payload, detect its format, and extract device, time and fields."""

    def get_member_by_format(keys: dict[str, str]) -> Column:
        return coalesce(
            *[
                when(col("format") == f, _get_json_member(key))
                for f, key in keys.items()
            ]
        )

    keys = [*ID_KEYS.values(), *FIELDS_KEYS.values(), "t", "v", "timestamp"]
    senml_time = from_epoch(
        json.as_number(_get_json_member("t")).try_cast("long"), SECOND
    )
    iso_time = from_iso(json.as_text(_get_json_member("timestamp")))
    return (
        {"_json": json.members(col("payload"), keys)},
        {
            "format": _detect_format(
                col("_json"), lambda key: _get_json_member(key).isNotNull()
            )
        },
        {
            "_device": lower(json.as_text(get_member_by_format(ID_KEYS))),
            "_ts": when(col("format") == "senml", senml_time).otherwise(iso_time),
            "_fields": json.as_object(get_member_by_format(FIELDS_KEYS)),
        },
    )


@cache
def _candidate_readings() -> dict[str, Column]:
    """Build the candidate readings array: null if the header is invalid, with bad values nulled."""

    def build_reading(sensor_id: Column, value: Column) -> Column:
        raw_value = json.as_number(value).alias("raw_value")
        return struct(sensor_id.alias("sensor_id"), col("_ts").alias("ts"), raw_value)

    fields = F.filter(
        json.entries(col("_fields")),
        lambda field: (col("format") != "atlas") | (field["key"] != ATLAS_STATUS_FIELD),
    )
    field_readings = transform(
        fields,
        lambda field: build_reading(
            concat("_device", lit("-"), field["key"]), field["value"]
        ),
    )
    senml_readings = array(build_reading(col("_device"), _get_json_member("v")))
    candidates = when(col("format") == "senml", senml_readings).otherwise(
        field_readings
    )
    return {
        "_offered": with_pushdown_barrier(
            when(has_non_null_key(["_device", "_ts"]), candidates)
        )
    }


@cache
def _validation_steps(on_bad_field: str) -> tuple[dict[str, Column], ...]:
    """Build steps to locate the first invalid reading, then derive ``readings`` and ``reason``."""
    invalid_flags = transform("_offered", lambda reading: reading["raw_value"].isNull())
    first_invalid_pos = col("_first_fault")
    if on_bad_field == "stop":
        valid_readings = F.slice("_offered", 1, first_invalid_pos.cast("int") - 1)
    else:
        valid_readings = F.filter(
            "_offered", lambda reading: reading["raw_value"].isNotNull()
        )
    readings = when(first_invalid_pos > 0, valid_readings).otherwise(
        coalesce("_offered", array())
    )
    reason = (
        when(col("format") == "none", "bad_json")
        .when(col("format") == "unknown", "unknown_format")
        .when(first_invalid_pos.isNull() | (first_invalid_pos > 0), "bad_field")
    )
    result_cols = {"readings": readings, "reason": reason}
    return {"_first_fault": array_position(invalid_flags, True)}, result_cols


def _get_json_member(key: str) -> Column:
    return json.get_member(col("_json"), key)


def _detect_format(parsed: Column, has_key: Callable[[str], Column]) -> Column:
    format_expr = when(parsed.isNull(), "none")
    for name, key in ID_KEYS.items():
        format_expr = format_expr.when(has_key(key), name)
    return format_expr.otherwise("unknown")
