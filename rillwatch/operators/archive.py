"""Transformations that prepare rows for the archive, and queries over the archived tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from rillwatch.functions.alerts import format_alarm_message, severity
from rillwatch.functions.curves import calibrated, parse_curve
from rillwatch.functions.geo import parse_location
from rillwatch.functions.numbers import is_finite
from rillwatch.functions.times import QUARTER_HOUR, shift_time, to_epoch, utc_date
from rillwatch.operators.asof import asof_join
from rillwatch.operators.attributes import ATTRIBUTE_KEY, filter_updates_by_parameter
from rillwatch.operators.enrichment import with_curve
from rillwatch.operators.ordering import partition_ordered_rows
from rillwatch.operators.writes import (
    first_write_wins,
    has_non_null_key,
    last_write_wins,
)
from rillwatch.schemas import UNCONVERTED, UNKNOWN
from rillwatch.sources.archive import ARCHIVE_TABLE_SPECS

MEASUREMENT_KEY = list(ARCHIVE_TABLE_SPECS["measurements"].key)
_VALUE_COLUMNS = ("type", "unit", "location", "raw_value", "con_value")


def with_severity(alerts: DataFrame) -> DataFrame:
    """Add each alert's ``severity`` and the ``message`` stored for it in the archive."""
    value_and_bounds = col("value"), col("lower"), col("upper")
    return alerts.withColumns(
        {
            "severity": severity(*value_and_bounds),
            "message": format_alarm_message(*value_and_bounds),
        }
    )


def to_archive_rows(
    records: DataFrame,
    table: str,
    order_by: Sequence[str] = ("seq",),
    last_wins: bool = False,
) -> DataFrame:
    """Project log records onto an archive table's schema and deduplicate them by key.

    Records with a null key column are dropped. The first write wins unless ``last_wins`` is set.
    """
    spec = ARCHIVE_TABLE_SPECS[table]
    valid_records = records.filter(has_non_null_key(spec.key)).select(
        *spec.schema.names, *order_by
    )
    deduplicate = last_write_wins if last_wins else first_write_wins
    return deduplicate(valid_records, spec.key, order_by).drop(*order_by)


def latest_per_sensor(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows per sensor, with ``recency`` 1 for the latest.

    Spark also applies the limit before the shuffle, so a long history only adds scan cost.
    """
    newest_first = Window.partitionBy("sensor_id").orderBy(desc("ts"))
    ranked = df.withColumn("recency", row_number().over(newest_first))
    recency = col("recency")
    return ranked.filter(recency <= limit).withColumn("recency", recency.cast("long"))


def build_parameter_history(parameters: DataFrame) -> DataFrame:
    """Return all versions of each sensor attribute, numbered newest first, with ``valid_to``."""
    versions = (
        partition_ordered_rows(parameters, ATTRIBUTE_KEY, ["ts"])
        .numbered()
        .lagged(col("value"), "before")
        .led(col("ts"), "valid_to")
    )
    changed = (col("position") == 1) | ~col("value").eqNullSafe(col("before"))
    return versions.rows.select(
        *ATTRIBUTE_KEY,
        "ts",
        "value",
        (col("size") - col("position") + 1).alias("version"),
        "valid_to",
        changed.alias("changed"),
    )


def find_key_conflicts(log: DataFrame) -> DataFrame:
    """Return the measurement keys written more than once, with the first and last write of each."""
    valid_records = log.filter(has_non_null_key(MEASUREMENT_KEY))
    variants = valid_records.groupBy(*MEASUREMENT_KEY, *_VALUE_COLUMNS).agg(
        count("*").alias("writes"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    key_stats = variants.groupBy(*MEASUREMENT_KEY).agg(
        F.sum("writes").alias("writes"),
        count("*").alias("variants"),
        F.min("first").alias("first_seq"),
        min_by("raw_value", "first").alias("first_raw_value"),
        F.max("last").alias("last_seq"),
        max_by("raw_value", "last").alias("last_raw_value"),
    )
    return key_stats.filter(col("writes") > 1)


def reconcile(log: DataFrame, archived: DataFrame) -> DataFrame:
    """Count the matching, differing, log-only and archive-only keys per sensor and day."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*MEASUREMENT_KEY, "seq", struct(*_VALUE_COLUMNS).alias(name))

    combined = pack_values(
        log.filter(has_non_null_key(MEASUREMENT_KEY)), "logged"
    ).unionByName(
        pack_values(archived.withColumn("seq", lit(None)), "stored"),
        allowMissingColumns=True,
    )
    values_by_key = combined.groupBy(*MEASUREMENT_KEY).agg(
        min_by("logged", "seq").alias("logged"),
        first("stored", ignorenulls=True).alias("stored"),
    )
    logged, stored = col("logged"), col("stored")
    return values_by_key.groupBy("sensor_id", utc_date("ts").alias("ts_date")).agg(
        count_if(logged == stored).alias("matching"),
        count_if(logged != stored).alias("differing"),
        count_if(stored.isNull()).alias("log_only"),
        count_if(logged.isNull()).alias("archive_only"),
    )


def recalibrate_measurements(
    measurements: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Recompute ``con_value`` from the calibration history and return only the changed rows."""
    return (
        with_curve(measurements, parameters)
        .filter(col("curve").isNotNull())
        .withColumn("corrected", calibrated(col("curve"), col("raw_value")))
        .filter(~col("corrected").eqNullSafe(col("con_value")))
        .withColumn("con_value", col("corrected"))
        .select(measurements.columns)
    )


def build_alarm_context(
    alarms: DataFrame,
    measurements: DataFrame,
    parameters: DataFrame,
    margin: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Return each alarm with its sensor's as-of location and raw value stats within ``margin`` of it.

    Time is split into blocks of length ``2 * margin``, so each alarm's range is a suffix of one
    block plus a prefix of the next. Running aggregates from both ends of a block cover all of its
    alarms in one sort, no matter how much their ranges overlap.
    """
    block_length = 2 * margin
    values = measurements.filter(is_finite("raw_value")).select(
        "sensor_id", col("ts").alias("at"), lit(0).alias("edge"), "raw_value"
    )
    bounds = [
        struct(shift_time("ts", edge * margin).alias("at"), lit(edge).alias("edge"))
        for edge in (-1, 1)
    ]
    boundary_rows = alarms.select(*MEASUREMENT_KEY, inline(array(*bounds)))
    merged = boundary_rows.unionByName(values, allowMissingColumns=True)

    def partial_aggregate(agg_func) -> Column:
        block_window = Window.partitionBy("sensor_id", "block").rowsBetween(
            Window.unboundedPreceding, 0
        )
        prefix = agg_func("raw_value").over(block_window.orderBy("at", "edge"))
        suffix = agg_func("raw_value").over(
            block_window.orderBy(desc("at"), desc("edge"))
        )
        return when(col("edge") == 1, prefix).otherwise(suffix)

    agg_funcs = {"points": count, "min_raw": F.min, "max_raw": F.max, "total": F.sum}
    context = (
        merged.withColumn("block", to_epoch("at", block_length))
        .withColumns(
            {name: partial_aggregate(agg_func) for name, agg_func in agg_funcs.items()}
        )
        .filter(col("edge") != 0)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.min("min_raw").alias("min_raw"),
            F.max("max_raw").alias("max_raw"),
            try_divide(F.sum("total"), F.sum("points")).alias("mean_raw"),
        )
    )
    location_updates = filter_updates_by_parameter(parameters, ["geolocation"])
    located = asof_join(
        alarms.select(MEASUREMENT_KEY), location_updates, {"location": col("value")}
    )
    return located.fillna({"location": UNKNOWN}).join(context, MEASUREMENT_KEY)


def fleet_status(
    measurements: DataFrame, parameters: DataFrame, alarms: DataFrame
) -> DataFrame:
    """Return one row per known sensor with its latest activity and whether its settings are valid."""

    def latest_value(parameter: str) -> Column:
        return max_by("value", when(col("parameter") == parameter, col("ts")))

    measurement_stats = measurements.groupBy("sensor_id").agg(
        count("*").alias("measurements"),
        count_if(coalesce("con_value", lit(UNCONVERTED)) == UNCONVERTED).alias(
            "unconverted"
        ),
        F.max("ts").alias("last_measured"),
        max_by("raw_value", "ts").alias("last_raw_value"),
    )
    alarm_stats = alarms.groupBy("sensor_id").agg(
        count("*").alias("alarms"), F.max("ts").alias("last_alarm")
    )
    config_status = parameters.groupBy("sensor_id").agg(
        parse_location(latest_value("geolocation")).isNotNull().alias("located"),
        parse_curve(latest_value("conversion"))["valid"].alias("calibrated"),
    )
    fleet = measurement_stats.join(alarm_stats, "sensor_id", "full").join(
        config_status, "sensor_id", "full"
    )
    return fleet.fillna(0, ["measurements", "unconverted", "alarms"]).fillna(False)
