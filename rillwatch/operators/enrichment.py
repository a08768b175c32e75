"""Enrich readings with sensor attributes and convert them to measurements.

There are three strategies for selecting among a sensor's updates:

* *as of*: the latest update strictly before the reading's event time. This is the ground truth.
* *two versions*: only the last two updates to arrive are available; see :func:`choose_version`.
* *on arrival*: the same, using the last two updates that had arrived when the reading did.

Each adds one column per attribute containing the selected update's ``value``. Pass the updates
through :func:`parse_update_values` first to prepare those values for :func:`apply_attributes`.
"""

from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, first, lit, struct, when

from rillwatch.functions.curves import calibrated, calibration_status, parse_curve
from rillwatch.functions.geo import parse_location
from rillwatch.functions.grid import DEFAULT_RESOLUTION, cell_index
from rillwatch.functions.numbers import parse_integer
from rillwatch.operators.asof import asof_join
from rillwatch.operators.attributes import (
    ATTRIBUTE_KEY,
    get_latest_updates,
    when_parameter,
    pivot_attributes,
    snapshot_to_updates,
    filter_updates_by_parameter,
)
from rillwatch.operators.joins import join_summary
from rillwatch.operators.ordering import partition_ordered_rows
from rillwatch.schemas import ATTRIBUTES, NO_CELL, UNKNOWN

# Factory defaults for unconfigured sensors.
DEFAULT_LOCATION = "104.74207807758722,41.12000077048168"
DEFAULT_CURVE = (
    "[(-1000, 4.166056203999194), (0, 3.4508407298513593), (1000, 4.764646192870792)]"
)
# Placeholder attributes that identify measurements from a deployment smoke test.
PASSTHROUGH_LOCATION = "HERE"
PASSTHROUGH_TYPE = "DEV"


def enrich_asof(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the attributes in effect at each reading's event time, or null where none were set."""
    return asof_join(
        readings, filter_updates_by_parameter(updates), pivot_attributes(col("value"))
    )


def enrich_from_snapshot(
    readings: DataFrame, snapshot: DataFrame, updates: DataFrame
) -> DataFrame:
    """Enrich like :func:`enrich_asof`, using a snapshot as the initial state.

    ``from_snapshot`` counts the attributes taken from the snapshot. On equal timestamps, a logged
    update takes precedence over the snapshot.
    """
    history = filter_updates_by_parameter(
        snapshot_to_updates(snapshot).unionByName(updates)
    )
    value_with_source = struct(
        "value", col("seq").isNull().cast("long").alias("stored")
    )
    joined = asof_join(readings, history, pivot_attributes(value_with_source))
    num_from_snapshot = reduce(
        add, [coalesce(col(name)["stored"], lit(0)) for name in ATTRIBUTES]
    )
    values = [col(name)["value"].alias(name) for name in ATTRIBUTES]
    return joined.select(
        *readings.columns, *values, num_from_snapshot.alias("from_snapshot")
    )


def choose_version(versions: Column, ts: Column) -> Column:
    """Return the ``current`` value if it predates ``ts``, else the ``previous`` value if that does.

    If neither does, use the current value: a live view is better off with an approximation than
    with a null.
    """
    current = versions["current"]
    previous = versions["previous"]
    use_previous = (current["ts"] >= ts) & (previous["ts"] < ts)
    return when(use_previous, previous["value"]).otherwise(current["value"])


def enrich_two_version(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each attribute from its last two updates, treating all updates as already arrived."""

    def get_version(name: str, recency: int) -> Column:
        is_match = (col("parameter") == name) & (col("recency") == recency)
        return first(when(is_match, struct("ts", "value")), ignorenulls=True)

    versions = [
        struct(
            get_version(name, 1).alias("current"),
            get_version(name, 2).alias("previous"),
        ).alias(name)
        for name in ATTRIBUTES
    ]
    state = (
        get_latest_updates(filter_updates_by_parameter(updates), 2)
        .groupBy("sensor_id")
        .agg(*versions)
    )
    joined = join_summary(readings, state, ["sensor_id"], "left")
    return _choose_versions(joined).select(*readings.columns, *ATTRIBUTES)


def enrich_on_arrival(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each attribute from its last two updates that arrived no later than the reading."""
    current = struct("ts", "value")
    arrivals = partition_ordered_rows(
        filter_updates_by_parameter(updates), ATTRIBUTE_KEY, ["arrived_at", "seq"]
    )
    history = arrivals.lagged(current, "previous").rows
    versions = pivot_attributes(struct(current.alias("current"), "previous"))
    joined = asof_join(readings, history, versions, time="arrived_at", inclusive=True)
    return _choose_versions(joined)


def parse_update_values(
    updates: DataFrame,
    resolution: int = DEFAULT_RESOLUTION,
    longitude_first: bool = False,
) -> DataFrame:
    """Parse each attribute update's ``value`` into a ``struct<text, cell, curve>``.

    Locations and curves are parsed before the join because there are far fewer updates than readings.
    """
    return filter_updates_by_parameter(updates).withColumn(
        "value", _parsed_value_column(resolution, longitude_first)
    )


def apply_attributes(enriched: DataFrame) -> DataFrame:
    """Convert readings enriched from :func:`parse_update_values` output to measurements.

    A missing or invalid attribute falls back to its default, and the row is kept. The grid cell
    comes from the location if it is valid, and from the ``cell`` attribute otherwise.
    """

    def text_or_unknown(name: str) -> Column:
        return coalesce(col(name)["text"], lit(UNKNOWN))

    return enriched.select(
        *[name for name in enriched.columns if name not in ATTRIBUTES],
        text_or_unknown("geolocation").alias("location"),
        text_or_unknown("type").alias("type"),
        text_or_unknown("unit").alias("unit"),
        calibrated(col("conversion.curve"), col("raw_value")).alias("con_value"),
        coalesce("geolocation.cell", "cell.cell", lit(NO_CELL)).alias("grid_cell"),
    )


def with_curve(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the parsed ``curve`` in effect at each reading's event time, even if it is invalid."""
    conversions = filter_updates_by_parameter(updates, ["conversion"])
    return asof_join(readings, conversions, {"curve": parse_curve(col("value"))})


def calibrate(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``con_value`` in physical units, and a ``status`` explaining any failed calibration."""
    curve = col("curve")
    raw_value = col("raw_value")
    result_columns = {
        "status": calibration_status(curve, raw_value),
        "con_value": calibrated(curve, raw_value),
    }
    return with_curve(readings, updates).withColumns(result_columns).drop("curve")


def enrich_with_defaults(
    readings: DataFrame,
    updates: DataFrame,
    location: str = DEFAULT_LOCATION,
    curve: str = DEFAULT_CURVE,
) -> DataFrame:
    """Add the location and calibrated value, using and flagging defaults for settings not yet set.

    A setting that is present but invalid is not replaced.
    """
    settings = {
        "geolocation": when_parameter("geolocation", col("value")),
        "curve": when_parameter("conversion", parse_curve(col("value"))),
    }
    joined = asof_join(
        readings,
        filter_updates_by_parameter(updates, ["geolocation", "conversion"]),
        settings,
    )
    curve_used = coalesce("curve", parse_curve(lit(curve)))
    return joined.withColumn("curve_used", curve_used).select(
        *readings.columns,
        coalesce("geolocation", lit(location)).alias("location"),
        col("geolocation").isNull().alias("default_location"),
        calibrated(col("curve_used"), col("raw_value")).alias("con_value"),
        col("curve").isNull().alias("default_curve"),
    )


def enrich_constant(
    measurements: DataFrame,
    location: str = PASSTHROUGH_LOCATION,
    sensor_type: str = PASSTHROUGH_TYPE,
) -> DataFrame:
    """Set a constant location and type, and copy ``raw_value`` to ``con_value``."""
    return measurements.withColumns(
        {
            "location": lit(location),
            "type": lit(sensor_type),
            "con_value": col("raw_value"),
        }
    )


@cache
def _parsed_value_column(resolution: int, longitude_first: bool) -> Column:
    """Build the parsing expression. It is large, so it is cached instead of rebuilt per micro-batch."""
    text = col("value")
    location_cell = cell_index(parse_location(text, longitude_first), resolution)
    cell = coalesce(
        when_parameter("geolocation", location_cell),
        when_parameter("cell", parse_integer(text)),
    )
    curve = when_parameter("conversion", parse_curve(text))
    return struct(text.alias("text"), cell.alias("cell"), curve.alias("curve"))


def _choose_versions(joined: DataFrame) -> DataFrame:
    return joined.withColumns(
        {name: choose_version(col(name), col("ts")) for name in ATTRIBUTES}
    )
