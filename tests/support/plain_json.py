"""Reference message parsers that decode one payload at a time with Python's ``json`` module."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support.data import EPOCH, read_table_rows

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
FORMAT_BY_ID_KEY = {"n": "senml", "externalDeviceId": "atlas", "hardware_serial": "ttn"}


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_object(payload: str | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def text(value) -> str | None:
    """Return a JSON string or number as text. Lone surrogates have no UTF-8 form and become ``?``."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def number(value) -> float | None:
    is_valid = (
        isinstance(value, str)
        and re.fullmatch(JSON_NUMBER_PATTERN, value)
        and math.isfinite(float(value))
    )
    return float(value) if is_valid else None


def integer(value) -> int | None:
    is_integer = isinstance(value, str) and re.fullmatch("-?(0|[1-9][0-9]*)", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def epoch_to_datetime(epoch_time: int | None, per_second: int) -> datetime | None:
    if epoch_time is None or not 0 <= epoch_time < 253402300800 * per_second:
        return None
    return EPOCH + timedelta(milliseconds=epoch_time * 1000 // per_second)


def detect_packet_format(packet: dict | None) -> str:
    if packet is None:
        return "none"
    return next(
        (name for key, name in FORMAT_BY_ID_KEY.items() if key in packet), "unknown"
    )


def parse_packet(payload: str | None) -> tuple[str, list[dict], str | None]:
    """Return a packet's format, readings and error reason (``None`` if the packet is valid)."""
    packet = parse_object(payload)
    packet_format = detect_packet_format(packet)
    if packet_format in ("none", "unknown"):
        return packet_format, [], "bad_json" if packet is None else "unknown_format"
    device_id = text(next(packet[key] for key in FORMAT_BY_ID_KEY if key in packet))
    if packet_format == "senml":
        seconds = number(packet.get("t"))
        ts = epoch_to_datetime(None if seconds is None else int(seconds), 1)
        fields = {None: packet.get("v")}
    else:
        ts = _parse_iso_timestamp(packet.get("timestamp"))
        fields = packet.get("decoded" if packet_format == "atlas" else "payload_fields")
    if device_id is None or ts is None or not isinstance(fields, dict):
        return packet_format, [], "bad_field"
    parsed_readings = []
    for key, value in fields.items():
        if (packet_format, key) == ("atlas", "Interrupt_status"):
            continue
        if number(value) is None:
            return packet_format, parsed_readings, "bad_field"
        sensor_id = device_id.lower() + ("" if key is None else f"-{key}")
        parsed_readings.append(
            {"sensor_id": sensor_id, "ts": ts, "raw_value": number(value)}
        )
    return packet_format, parsed_readings, None


def readings(data_dir: str) -> list[dict]:
    rows = []
    for message in read_table_rows(data_dir, "raw_packets"):
        packet_format, parsed_readings, _ = parse_packet(message.pop("payload"))
        rows += [
            {**message, "format": packet_format, **reading}
            for reading in parsed_readings
        ]
    return rows


def updates(data_dir: str) -> list[dict]:
    def decode(message: dict) -> dict:
        return {
            "sensor_id": text(message.get("n")),
            "ts": epoch_to_datetime(integer(message.get("t")), 1),
            "parameter": text(message.get("p")),
            "value": text(message.get("v")),
        }

    return _decoded(data_dir, "update_messages", decode)


def measurements(
    data_dir: str, table: str = "measurement_messages", per_second: int = 1000
):
    def decode(message: dict) -> dict:
        def parse_optional(key, parse, default):
            return default if message.get(key) is None else parse(message[key])

        return {
            "sensor_id": text(message.get("n")),
            "ts": epoch_to_datetime(integer(message.get("t")), per_second),
            "raw_value": parse_optional("v", number, 0.0),
            "location": parse_optional("g", text, "UNKNOWN"),
            "type": parse_optional("ty", text, "UNKNOWN"),
            "unit": parse_optional("u", text, "UNKNOWN"),
            "con_value": parse_optional("c", number, -99.0),
            "grid_cell": parse_optional("r", integer, 999),
        }

    return _decoded(data_dir, table, decode)


def alerts(data_dir: str) -> list[dict]:
    def decode(message: dict) -> dict:
        return {
            "sensor_id": text(message.get("n")),
            "ts": epoch_to_datetime(integer(message.get("t")), 1000),
            "value": number(message.get("v")),
            "lower": number(message.get("min")),
            "upper": number(message.get("max")),
        }

    return _decoded(data_dir, "alert_messages", decode)


def read_update_objects(data_dir: str) -> list[dict]:
    """Return every update whose payload is a JSON object, keeping the original field names."""
    parsers = {"n": text, "t": integer, "p": text, "v": text}
    return [
        {
            "seq": row["seq"],
            **{key: parse(message.get(key)) for key, parse in parsers.items()},
        }
        for row in read_table_rows(data_dir, "update_messages")
        if (message := parse_object(row["payload"])) is not None
    ]


def score_alert(alert: dict) -> dict:
    """Return the alert with its severity and message added."""
    value = alert["value"]
    lower = alert["lower"]
    upper = alert["upper"]
    distance = lower - value if value < lower else value - upper
    severity = None if upper == lower else distance / (upper - lower)
    severity_text = (
        _format_double(severity)
        if severity is not None
        else "Infinity" if distance else "NaN"
    )
    message = f"Value {_format_double(value)} outside of confidence interval by {severity_text}"
    return {**alert, "severity": severity, "message": message}


def _format_double(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def _parse_iso_timestamp(value) -> datetime | None:
    try:
        ts = datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%fZ")
    except (TypeError, ValueError):
        return None
    is_canonical = ts.isoformat(timespec="milliseconds") + "Z" == value
    return ts.replace(tzinfo=UTC) if is_canonical and ts.year >= 1970 else None


def _decoded(data_dir: str, table: str, decode) -> list[dict]:
    rows = read_table_rows(data_dir, table)
    for row in rows:
        row.update(decode(parse_object(row.pop("payload")) or {}))
    return [row for row in rows if None not in row.values()]
