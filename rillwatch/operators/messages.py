"""JSON message formats exchanged between jobs. Each definition drives both decoding and encoding."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from rillwatch.functions import json_values as json
from rillwatch.functions.binding import with_pushdown_barrier
from rillwatch.functions.numbers import JSON_INTEGER, JSON_NUMBER, finite_or_null
from rillwatch.functions.times import MILLISECOND, SECOND, from_epoch, to_epoch
from rillwatch.schemas import NO_CELL, UNCONVERTED, UNKNOWN
from rillwatch.sources.topics import is_heartbeat


class ValueType(NamedTuple):
    """Reader and writer for a JSON member's value. Both return null for invalid values.

    ``spelling`` is a regex for the serialized value, and ``convert`` parses the matched text.
    """

    read: Callable[[Column], Column]
    spelling: str
    convert: Callable[[Column], Column] = lambda text: text
    write: Callable[[Column], Column] = lambda value: value


def epoch_time_type(unit: timedelta) -> ValueType:
    """Return the type of a timestamp serialized as an integer count of ``unit`` since the epoch."""
    return ValueType(
        lambda member: from_epoch(json.as_integer(member), unit),
        JSON_INTEGER,
        lambda text: from_epoch(text.try_cast("long"), unit),
        lambda ts: to_epoch(ts, unit),
    )


TEXT = ValueType(json.as_text, json.PLAIN_STRING_PATTERN)
INTEGER = ValueType(json.as_integer, JSON_INTEGER, lambda text: text.try_cast("long"))
NUMBER = ValueType(
    json.as_number,
    JSON_NUMBER,
    lambda text: finite_or_null(text.try_cast("double")),
    finite_or_null,
)


class Field(NamedTuple):
    """A mapping from a JSON key to a column. A field without a default is required."""

    key: str
    column: str
    type: ValueType
    default: str | float | int | None = None


@dataclass(frozen=True)
class MessageFormat:
    """The schema of a message type. Keys must match exactly, and unknown keys are ignored."""

    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The names of the decoded columns."""
        return [field.column for field in self.fields]

    def inspect(self, messages: DataFrame) -> DataFrame:
        """Add the decoded columns and, for invalid messages, a rejection ``reason``.

        The reason is ``bad_json``, ``missing_field`` or ``bad_field``. Invalid values become null.
        Messages in the layout written by :attr:`payload` take a fast path that skips the JSON parser.
        """
        steps, reason = self._decoding
        decoded = reduce(lambda df, step: df.withColumn(*step), steps.items(), messages)
        return decoded.select(*messages.columns, "_values.*", reason)

    def decode(self, messages: DataFrame) -> DataFrame:
        """Return the valid messages as typed rows, keeping their arrival columns."""
        return accepted(self.inspect(messages))

    @cached_property
    def payload(self) -> Column:
        """A row serialized as single-line JSON that round-trips through :meth:`decode`.

        It is null if the row cannot be serialized: it has a non-finite number, or a null in any
        column other than optional text.
        """
        values = {}
        for field in self.fields:
            values[field.key] = field.type.write(col(field.column))
            if isinstance(field.default, str):
                values[field.key] = coalesce(values[field.key], lit(field.default))
        is_complete = reduce(and_, [value.isNotNull() for value in values.values()])
        json_line = to_json(
            struct(*[value.alias(key) for key, value in values.items()])
        )
        return when(is_complete, json_line).alias("payload")

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize rows as topic records, preserving ``seq`` and ``arrived_at``."""
        return df.select("seq", "arrived_at", self.payload)

    @cached_property
    def _decoding(self) -> tuple[dict[str, Column], Column]:
        """The expressions for :meth:`inspect`, cached to avoid rebuilding them per micro-batch."""
        layout = {field.key: field.type.spelling for field in self.fields}
        raw_values = json.extract_plain_values(col("_pieces"), layout)
        fast_path_values = [
            field.type.convert(raw_values[field.key]).alias(field.column)
            for field in self.fields
        ]
        needs_parser = col("_plain").isNull()
        parsed_values, missing_checks = [], [lit(False)]
        for field in self.fields:
            member = json.get_member(col("_json"), field.key)
            value = field.type.read(member)
            if field.default is None:
                missing_checks.append(json.is_missing(member))
            else:
                value = when(json.is_missing(member), field.default).otherwise(value)
            parsed_values.append(value.alias(field.column))
        reason = (
            when(needs_parser & col("_json").isNull(), "bad_json")
            .when(needs_parser & reduce(or_, missing_checks), "missing_field")
            .when(
                reduce(or_, [col("_values")[c].isNull() for c in self.columns]),
                "bad_field",
            )
        )
        steps = {
            "_pieces": json.split_plain_json(col("payload"), layout),
            "_plain": when(col("_pieces").isNotNull(), struct(*fast_path_values)),
            "_json": json.members(when(needs_parser, col("payload")), list(layout)),
            "_values": with_pushdown_barrier(
                coalesce("_plain", struct(*parsed_values))
            ),
        }
        return steps, reason.alias("reason")


def measurement_format(time_unit: timedelta) -> MessageFormat:
    """Return the measurement message format with ``t`` expressed in ``time_unit``."""
    return MessageFormat(
        (
            Field("n", "sensor_id", TEXT),
            Field("t", "ts", epoch_time_type(time_unit)),
            Field("v", "raw_value", NUMBER, 0.0),
            Field("g", "location", TEXT, UNKNOWN),
            Field("ty", "type", TEXT, UNKNOWN),
            Field("u", "unit", TEXT, UNKNOWN),
            Field("c", "con_value", NUMBER, UNCONVERTED),
            Field("r", "grid_cell", INTEGER, NO_CELL),
        )
    )


# Devices and operators send epoch seconds. The platform's internal jobs exchange milliseconds.
MEASUREMENT = measurement_format(MILLISECOND)
DEVICE_MEASUREMENT = measurement_format(SECOND)
PACKET = MessageFormat(
    (
        Field("n", "sensor_id", TEXT),
        Field("t", "ts", epoch_time_type(SECOND)),
        Field("v", "raw_value", NUMBER),
    )
)
UPDATE = MessageFormat(
    (
        Field("n", "sensor_id", TEXT),
        Field("t", "ts", epoch_time_type(SECOND)),
        Field("p", "parameter", TEXT),
        Field("v", "value", TEXT),
    )
)
ALERT = MessageFormat(
    (
        Field("n", "sensor_id", TEXT),
        Field("t", "ts", epoch_time_type(MILLISECOND)),
        Field("v", "value", NUMBER),
        Field("min", "lower", NUMBER),
        Field("max", "upper", NUMBER),
    )
)
# An update with its JSON keys as column names and its timestamp left as a raw integer.
PLAIN_UPDATE = MessageFormat(
    (
        Field("n", "n", TEXT),
        Field("t", "t", INTEGER),
        Field("p", "p", TEXT),
        Field("v", "v", TEXT),
    )
)

# Layout used by legacy alert producers. Not valid JSON: it has an unquoted id and a trailing comma.
LEGACY_ALERT_LAYOUT = '[{] "n": %s, "t": %s, "v": %s, "min": "%s", "max": "%s", [}]'


def is_rejected() -> Column:
    """Check if an inspected message or packet is invalid. Heartbeats are neither valid nor invalid."""
    return col("reason").isNotNull() & ~is_heartbeat()


def validation_counters() -> dict[str, Column]:
    """Return aggregate expressions that count ``passed`` and ``rejected`` inspected messages."""
    return {
        "passed": count_if(col("reason").isNull()),
        "rejected": count_if(is_rejected()),
    }


def clear_valid_payloads(inspected: DataFrame) -> DataFrame:
    """Null out payloads that will not be quarantined, making the rows much cheaper to cache."""
    return inspected.withColumn("payload", when(is_rejected(), col("payload")))


def accepted(inspected: DataFrame) -> DataFrame:
    """Return the inspected messages that passed validation."""
    return inspected.filter(col("reason").isNull()).drop("payload", "reason")


def rejected(inspected: DataFrame) -> DataFrame:
    """Return the invalid messages or packets with their original payload and rejection reason."""
    return inspected.filter(is_rejected()).select(
        "seq", "arrived_at", "payload", "reason"
    )


def normalize_update_times(messages: DataFrame) -> DataFrame:
    """Decode updates whose producers may have sent milliseconds where seconds are expected.

    A timestamp too large for seconds is parsed as milliseconds. ``time_unit`` records the unit used;
    it is ``invalid``, with a null ``ts``, if neither unit gives a year from 1970 to 9999.
    """
    as_seconds, as_millis = (
        from_epoch(col("t"), unit) for unit in (SECOND, MILLISECOND)
    )
    unit = when(as_seconds.isNotNull(), "seconds").when(
        as_millis.isNotNull(), "milliseconds"
    )
    return PLAIN_UPDATE.decode(messages).select(
        "seq",
        col("n").alias("sensor_id"),
        col("p").alias("parameter"),
        col("v").alias("value"),
        unit.otherwise("invalid").alias("time_unit"),
        coalesce(as_seconds, as_millis).alias("ts"),
    )


def recover_legacy_alerts(messages: DataFrame) -> DataFrame:
    """Parse alerts in the legacy layout into rows with the same schema as ``ALERT.decode``."""
    capture_groups = (r'([^,"\p{IsWhite_Space}]+)', r"(\d+)", *[f"({JSON_NUMBER})"] * 3)
    pattern = r"\A" + LEGACY_ALERT_LAYOUT.replace(" ", " *") % capture_groups + r"\z"
    sensor_id, millis, *numbers = (
        regexp_extract("payload", pattern, g) for g in range(1, 6)
    )
    values = [sensor_id, from_epoch(millis.try_cast("long"), MILLISECOND)]
    values += [finite_or_null(number.try_cast("double")) for number in numbers]
    legacy_messages = messages.filter(col("payload").rlike(pattern))
    return (
        legacy_messages.withColumns(dict(zip(ALERT.columns, values)))
        .drop("payload")
        .dropna()
    )
