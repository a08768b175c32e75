"""Compute alert severity, and format and parse archived alarm messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    regexp_extract,
    try_divide,
    when,
)

from rillwatch.functions.numbers import parse_number, format_shortest_decimal

# Archived alarm message format. The placeholders are the measured value and the severity.
MESSAGE_TEMPLATE = "Value %s outside of confidence interval by %s"

_MESSAGE_PATTERN = r"\A" + MESSAGE_TEMPLATE % (r"(\S*)", r"(\S*)") + r"\z"


def _distance_outside_interval(value: Column, lower: Column, upper: Column) -> Column:
    return when(value < lower, lower - value).otherwise(value - upper)


def severity(value: Column, lower: Column, upper: Column) -> Column:
    """Return the distance of ``value`` outside the interval, divided by the interval width.

    The result is negative inside the interval and null for a zero-width interval.
    """
    return try_divide(_distance_outside_interval(value, lower, upper), upper - lower)


def format_alarm_message(value: Column, lower: Column, upper: Column) -> Column:
    """Format the alarm message.

    For a zero-width interval the severity is ``Infinity``, or ``NaN`` if ``value`` equals the bounds.
    """
    zero_width_score = _distance_outside_interval(value, lower, upper) * float("inf")
    score = coalesce(severity(value, lower, upper), zero_width_score)
    return format_string(
        MESSAGE_TEMPLATE, format_shortest_decimal(value), format_shortest_decimal(score)
    )


def parse_alarm_message(message: Column) -> dict[str, Column]:
    """Extract ``value`` and ``severity``; each is null for free-form text or a non-finite number."""
    return {
        "value": parse_number(regexp_extract(message, _MESSAGE_PATTERN, 1)),
        "severity": parse_number(regexp_extract(message, _MESSAGE_PATTERN, 2)),
    }
