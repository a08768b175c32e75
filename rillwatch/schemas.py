"""Schemas for the platform's records, and sentinel values for missing data.

Logs and topics begin with two arrival columns: ``seq``, the arrival order, and ``arrived_at``,
the time at which the broker received the record. ``ts`` is always the event time.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sentinel values used when a sensor has no location, type, unit, cell or valid conversion curve.
UNKNOWN = "UNKNOWN"
NO_CELL = 999
UNCONVERTED = -99.0

# The update parameters that change how a reading is enriched.
ATTRIBUTES = ("geolocation", "cell", "type", "unit", "conversion")

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def logged(**columns: DataType) -> StructType:
    """Build a schema that starts with the arrival columns ``seq`` and ``arrived_at``."""
    return record(seq=LONG, arrived_at=TIME, **columns)


MESSAGES = logged(payload=TEXT)
READINGS = logged(sensor_id=TEXT, ts=TIME, raw_value=DOUBLE)
UPDATES = logged(sensor_id=TEXT, ts=TIME, parameter=TEXT, value=TEXT)
MEASUREMENTS = logged(
    sensor_id=TEXT,
    ts=TIME,
    raw_value=DOUBLE,
    location=TEXT,
    type=TEXT,
    unit=TEXT,
    con_value=DOUBLE,
    grid_cell=LONG,
)

ATTRIBUTE_SNAPSHOT = record(sensor_id=TEXT, parameter=TEXT, entry=TEXT)
METRIC_SAMPLES = record(metric=TEXT, labels=MapType(TEXT, TEXT), ts=TIME, value=DOUBLE)
OUTAGES = record(
    namespace=TEXT, pending_at=TIME, fired_at=TIME, last_at=TIME, fewest=LONG
)

ARCHIVED_MEASUREMENTS = record(
    sensor_id=TEXT,
    ts=TIME,
    type=TEXT,
    unit=TEXT,
    location=TEXT,
    raw_value=DOUBLE,
    con_value=DOUBLE,
)
ARCHIVED_PARAMETERS = record(sensor_id=TEXT, ts=TIME, parameter=TEXT, value=TEXT)
ARCHIVED_ALARMS = record(sensor_id=TEXT, ts=TIME, message=TEXT)
