"""Strict number parsing and formatting. Malformed input yields null instead of failing the job."""

import sys

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, lit, when

JSON_INTEGER = r"-?+(?:0|[1-9]\d*+)"
JSON_NUMBER = JSON_INTEGER + r"(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
DECIMAL_INTEGER = r"[+-]?\d++"
DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, relying on Spark ordering NaN above all numbers."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return when(is_finite(value), value)


def parse_number(text: Column, pattern: str = DECIMAL_NUMBER) -> Column:
    """Parse ``text`` as a finite double if it fully matches ``pattern``, otherwise return null."""
    return when(text.rlike(rf"\A{pattern}\z"), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, pattern: str = DECIMAL_INTEGER) -> Column:
    """Parse ``text`` as a 64-bit integer if it fully matches ``pattern``, otherwise return null."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("long"))


def format_shortest_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest string that round-trips, such as ``150.0`` or ``2.5E-4``.

    A cast is sufficient on Java 19 and later. Earlier versions format 2.0E23 as
    1.9999999999999998E23, so they fall back to the Jackson formatter bundled with Spark.
    """
    if SparkSession.active()._jvm.Runtime.version().feature() >= 19:
        return value.cast("string")
    formatter_class = lit("com.fasterxml.jackson.core.io.NumberOutput")
    return when(
        value.isNotNull(),
        java_method(formatter_class, lit("toString"), value, lit(True)),
    )
