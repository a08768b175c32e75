"""Parse the sensor attribute update log and derive state and snapshots from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    lower,
    regexp_extract,
    row_number,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from rillwatch.functions.curves import parse_curve
from rillwatch.functions.geo import distance_metres, parse_location
from rillwatch.functions.grid import DEFAULT_RESOLUTION, cell_index
from rillwatch.functions.times import MILLISECOND, to_epoch
from rillwatch.operators.ordering import partition_ordered_rows
from rillwatch.operators.writes import has_non_null_key, last_write_wins
from rillwatch.schemas import ATTRIBUTES, NO_CELL

ATTRIBUTE_KEY = ("sensor_id", "parameter")

# A snapshot entry is "value@epochMillis". The value itself may contain an @ or a line break.
_ENTRY_PATTERN = r"(?s)\A(.*)@(\d{1,14})\z"
_DEVICE_AND_FIELD_PATTERN = r"(?s)\A(.*?)(-[^-]*|)\z"


def filter_complete_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null sensor ID, timestamp, parameter and value."""
    return updates.filter(
        has_non_null_key([*ATTRIBUTE_KEY, "ts"]) & col("value").isNotNull()
    )


def filter_updates_by_parameter(
    updates: DataFrame, parameters: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the complete updates for the given parameters."""
    return filter_complete_updates(updates.filter(col("parameter").isin(*parameters)))


def normalize_ids(updates: DataFrame) -> DataFrame:
    """Lowercase sensor IDs as packet parsing does, preserving any field name after the last hyphen."""
    device, field = (
        regexp_extract("sensor_id", _DEVICE_AND_FIELD_PATTERN, group)
        for group in (1, 2)
    )
    return updates.withColumn("sensor_id", concat(lower(device), field))


def when_parameter(parameter: str, value: Column) -> Column:
    """Return ``value`` for updates of ``parameter``, and null otherwise."""
    return when(col("parameter") == parameter, value)


def pivot_attributes(value: Column) -> dict[str, Column]:
    """Return one column per attribute, set to ``value`` for that attribute's updates, else null."""
    return {name: when_parameter(name, value) for name in ATTRIBUTES}


def get_latest_updates(
    updates: DataFrame, limit: int, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest ``limit`` updates per sensor attribute, with ``recency`` 1 for the latest."""
    newest_first = Window.partitionBy(*ATTRIBUTE_KEY).orderBy(*map(desc, order_by))
    ranked = updates.withColumn("recency", row_number().over(newest_first))
    return ranked.filter(col("recency") <= limit)


def build_attribute_state(updates: DataFrame) -> DataFrame:
    """Return each sensor attribute's current and previous value, by arrival order, not event time."""
    version_columns = [
        F.max(when(col("recency") == recency, col(column))).alias(f"{version}_{column}")
        for recency, version in enumerate(("current", "previous"), start=1)
        for column in ("ts", "value")
    ]
    return (
        get_latest_updates(filter_complete_updates(updates), 2)
        .groupBy(*ATTRIBUTE_KEY)
        .agg(*version_columns)
    )


def to_snapshot_entries(updates: DataFrame) -> DataFrame:
    """Format the most recently arrived update of each sensor attribute as a snapshot entry."""
    entry = concat_ws("@", "value", to_epoch("ts", MILLISECOND)).alias("entry")
    entries = filter_complete_updates(updates).select(*ATTRIBUTE_KEY, entry, "seq")
    return last_write_wins(entries, ATTRIBUTE_KEY).drop("seq")


def is_valid_snapshot_entry() -> Column:
    """Return whether a snapshot row's entry ends in an ``@epochMillis`` timestamp."""
    return col("entry").rlike(_ENTRY_PATTERN)


def snapshot_to_updates(snapshot: DataFrame) -> DataFrame:
    """Convert valid snapshot entries to updates that precede all logged updates in arrival order."""
    return snapshot.filter(is_valid_snapshot_entry()).select(
        lit(None).cast("long").alias("seq"),
        timestamp_seconds(lit(0)).alias("arrived_at"),
        "sensor_id",
        timestamp_millis(
            regexp_extract("entry", _ENTRY_PATTERN, 2).try_cast("long")
        ).alias("ts"),
        "parameter",
        regexp_extract("entry", _ENTRY_PATTERN, 1).alias("value"),
    )


def parse_curve_updates(updates: DataFrame) -> DataFrame:
    """Return the conversion updates with their parsed knots ``xs`` and ``ys`` and a ``valid`` flag."""
    conversions = updates.filter(col("parameter") == "conversion")
    parsed = conversions.withColumn("curve", parse_curve(col("value")))
    return parsed.select(*updates.columns, "curve.*")


def parse_location_updates(
    updates: DataFrame,
    resolution: int = DEFAULT_RESOLUTION,
    longitude_first: bool = False,
) -> DataFrame:
    """Return the geolocation updates with their parsed ``lat``, ``lon`` and ``grid_cell``."""
    cell = coalesce(cell_index(col("position"), resolution), lit(NO_CELL))
    return (
        updates.filter(col("parameter") == "geolocation")
        .withColumn("position", parse_location(col("value"), longitude_first))
        .select(*updates.columns, "position.*", cell.alias("grid_cell"))
    )


def find_relocations(updates: DataFrame, min_metres: float = 100.0) -> DataFrame:
    """Return the location updates more than ``min_metres`` from the sensor's previous location."""
    parsed = filter_updates_by_parameter(updates, ["geolocation"]).select(
        "sensor_id", "ts", "seq", parse_location(col("value")).alias("to")
    )
    positions = last_write_wins(
        parsed.filter(col("to").isNotNull()), ["sensor_id", "ts"]
    )
    moves = (
        partition_ordered_rows(positions, ["sensor_id"], ["ts"])
        .lagged(col("to"), "from")
        .rows
    )
    coordinates = [
        col(end)[c].alias(f"{end}_{c}")
        for end in ("from", "to")
        for c in ("lat", "lon")
    ]
    metres = distance_metres(col("from"), col("to")).alias("metres")
    return moves.select("sensor_id", "ts", *coordinates, metres).filter(
        col("metres") > min_metres
    )
