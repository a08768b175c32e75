"""Piecewise-linear calibration curves, stored as text such as ``[(0, 70.07), (512, 153.83)]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    try_element_at,
    when,
)

from rillwatch.functions.binding import let
from rillwatch.functions.numbers import is_finite
from rillwatch.schemas import UNCONVERTED

# A knot is a pair of comma-separated numbers. All other text is ignored.
_NUMBER_PATTERN = r"-?\d+(?:\.\d*)?(?:[eE][+-]?\d+)?"
KNOT_PATTERN = rf"({_NUMBER_PATTERN}),\s*({_NUMBER_PATTERN})"


def parse_curve(text: Column) -> Column:
    """Parse the knots in ``text`` into a ``struct<xs, ys, valid>``. Null text yields no knots.

    A curve is valid if it has at least two knots, all finite, with strictly increasing x.
    """

    def extract_coordinates(group: int) -> Column:
        matches = regexp_extract_all(coalesce(text, lit("")), lit(KNOT_PATTERN), group)
        return matches.cast("array<double>")

    def add_valid_flag(knots: Column) -> Column:
        xs, ys = knots["xs"], knots["ys"]
        non_increasing = F.filter(xs, lambda x, i: x >= get(xs, i + 1))
        is_valid = (
            (size(xs) >= 2)
            & (size(non_increasing) == 0)
            & forall(concat(xs, ys), is_finite)
        )
        return struct(xs.alias("xs"), ys.alias("ys"), is_valid.alias("valid"))

    knots = struct(
        extract_coordinates(1).alias("xs"), extract_coordinates(2).alias("ys")
    )
    return let(knots, add_valid_flag)


def _is_in_curve_range(curve: Column, raw: Column) -> Column:
    return raw.between(get(curve["xs"], 0), try_element_at(curve["xs"], lit(-1)))


def calibrated(curve: Column, raw: Column) -> Column:
    """Calibrate ``raw`` by linear interpolation along ``curve``, without extrapolating.

    Returns ``UNCONVERTED`` if the curve is missing or invalid, or ``raw`` is null or out of range.
    """
    xs, ys = curve["xs"], curve["ys"]

    def interpolate(end: Column) -> Column:
        x0 = get(xs, end - 1)
        y0 = get(ys, end - 1)
        x1 = get(xs, end)
        y1 = get(ys, end)
        return when(x1.isNull(), y0).otherwise(y0 + (y1 - y0) / (x1 - x0) * (raw - x0))

    segment_end = size(F.filter(xs, lambda x: x <= raw))
    value = let(segment_end, interpolate)
    return when(curve["valid"] & _is_in_curve_range(curve, raw), value).otherwise(
        UNCONVERTED
    )


def calibration_status(curve: Column, raw: Column) -> Column:
    """Return ``ok``, or the reason :func:`calibrated` could not convert the value."""
    return (
        when(curve.isNull(), "no_curve")
        .when(~curve["valid"], "invalid_curve")
        .when(_is_in_curve_range(curve, raw), "ok")
        .otherwise("out_of_range")
    )
