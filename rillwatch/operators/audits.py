"""Audits of late-arriving data: rows behind the watermark and readings enriched with stale values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    getbit,
    length,
    lit,
    sequence,
    struct,
    transform,
)

from rillwatch.functions.times import (
    ALLOWED_LATENESS,
    elapsed_micros,
    floor_div,
    shift_time,
)
from rillwatch.operators.asof import asof_join
from rillwatch.operators.attributes import (
    ATTRIBUTE_KEY,
    pivot_attributes,
    filter_updates_by_parameter,
)
from rillwatch.operators.ordering import MAX, partition_ordered_rows
from rillwatch.schemas import ATTRIBUTES
from rillwatch.sources.files import materialize


def find_late_rows(
    df: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the rows that an event-time watermark with the given lateness would have dropped.

    A row's watermark is the maximum ``ts`` that arrived before it, minus ``allowed_lateness``.
    """
    arrivals = partition_ordered_rows(df.filter(col("ts").isNotNull()), [], ["seq"])
    with_max_ts = arrivals.running(MAX, {"_newest": col("ts")}, inclusive=False)
    return (
        with_max_ts.rows.select(
            *df.columns, shift_time("_newest", -allowed_lateness).alias("watermark")
        )
        .filter(col("ts") < col("watermark"))
        .withColumn("behind_ms", floor_div(elapsed_micros("ts", "watermark"), 1000))
    )


def find_stale_enrichment(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the reading-attribute pairs whose correct value arrived after the reading.

    ``final_value`` is the value in effect at the reading's event time, and ``known_value`` is the
    as-of value among the updates that had already arrived. Only rows where they differ are returned.
    """
    history = partition_ordered_rows(
        filter_updates_by_parameter(updates), ATTRIBUTE_KEY, ["ts", "seq"]
    )
    versions = materialize(history.numbered("version", "versions").rows)
    final_update = struct("parameter", "value", "seq", "arrived_at", "version")
    enriched = asof_join(readings, versions, pivot_attributes(final_update))
    late_updates = F.filter(
        array(*ATTRIBUTES), lambda update: update["arrived_at"] > col("arrived_at")
    )
    affected_readings = enriched.withColumn("final", explode(late_updates)).select(
        "seq",
        "sensor_id",
        "ts",
        "arrived_at",
        "final.parameter",
        "final.version",
        col("final.value").alias("final_value"),
        col("final.seq").alias("update_seq"),
    )
    key_columns = ["seq", "sensor_id", "ts", "parameter"]
    return (
        _find_latest_arrived_versions(materialize(affected_readings), versions)
        .groupBy(*key_columns, "final_value", "update_seq")
        .agg(F.max("known")["value"].alias("known_value"))
        .filter(~col("known_value").eqNullSafe(col("final_value")))
        .select(*key_columns, "known_value", "final_value", "update_seq")
    )


def _find_latest_arrived_versions(
    affected_readings: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return candidates for the highest version, up to each reading's own, that had already arrived.

    The lookup is bounded by both version and arrival time, and joining every reading to every
    version would be quadratic for a hot key. As in a Fenwick tree, versions 1 to n are split into
    one block per set bit of n. Within a block only arrival order matters, so a running maximum
    gives that block's candidate.
    """

    def explode_blocks(max_version_col: str, bit_value: int) -> Column:
        def block_id(level: Column) -> Column:
            block_number = call_function("shiftright", col("version"), level + 1)
            return struct(level.alias("level"), block_number.alias("number"))

        levels = sequence(lit(0), length(F.bin(max_version_col)) - 1)
        matching_levels = F.filter(
            levels, lambda level: getbit("version", level) == bit_value
        )
        return explode(transform(matching_levels, block_id)).alias("block")

    query_rows = affected_readings.select(
        "*", explode_blocks("version", 1), lit(True).alias("asks")
    )
    version_rows = versions.withColumn("version", col("version") - 1).select(
        *ATTRIBUTE_KEY,
        "arrived_at",
        "seq",
        explode_blocks("versions", 0),
        lit(False).alias("asks"),
        struct("version", "value").alias("known"),
    )
    merged = query_rows.unionByName(version_rows, allowMissingColumns=True)
    arrivals = partition_ordered_rows(
        merged, [*ATTRIBUTE_KEY, "block"], ["arrived_at", "asks", "seq"]
    )
    return arrivals.running(MAX, {"known": col("known")}).rows.filter("asks")
