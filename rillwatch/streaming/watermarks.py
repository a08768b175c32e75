"""Per-message event-time watermarks that follow a topic's slowest partition."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)

from rillwatch.functions.times import to_micros
from rillwatch.operators.ordering import MAX, partition_ordered_rows
from rillwatch.sources.topics import END_OF_TIME_MICROS, is_heartbeat
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import BEGINNING_OF_TIME_MICROS, EventTimeHorizon


def with_partition_watermark(
    batch: MicroBatch, inspected: DataFrame, num_partitions: int, lateness: timedelta
) -> tuple[DataFrame, EventTimeHorizon]:
    """Return the messages with the ``watermark`` in effect before each, and the batch's horizon.

    A partition's clock is the maximum ``ts`` it has delivered, minus ``lateness``. The watermark is
    the minimum of these clocks, and is null until every partition has one. Each clock is a running
    maximum in stream order, so the result does not depend on micro-batch boundaries.
    """
    candidate_clock = when(
        col("reason").isNull(), unix_micros("ts") - to_micros(lateness)
    )
    partition = coalesce("source_partition", lit(0))
    clock_columns = {
        f"_clock_{n}": when(partition == n, candidate_clock)
        for n in range(num_partitions)
    }
    previous_clocks = batch.recall(
        "partition_clocks", [BEGINNING_OF_TIME_MICROS] * num_partitions
    )

    max_arrival_col = F.max(unix_micros("arrived_at"))
    *batch_clocks, max_arrival = inspected.agg(
        *map(F.max, clock_columns.values()), max_arrival_col
    ).first()
    if max_arrival == END_OF_TIME_MICROS:
        batch_clocks = [END_OF_TIME_MICROS] * num_partitions
    updated_clocks = [
        old if new is None else max(old, new)
        for old, new in zip(previous_clocks, batch_clocks)
    ]
    batch.remember("partition_clocks", updated_clocks)

    ordered = partition_ordered_rows(
        inspected.filter(~is_heartbeat()), [], ["arrived_at", "seq"]
    )
    with_clocks = ordered.running(MAX, clock_columns, inclusive=False).rows
    min_clock = array_min(
        array(
            *(greatest(n, lit(old)) for n, old in zip(clock_columns, previous_clocks))
        )
    )
    watermark = timestamp_micros(nullif(min_clock, lit(BEGINNING_OF_TIME_MICROS)))
    watermarked = with_clocks.withColumn("watermark", watermark).drop(*clock_columns)
    return watermarked, EventTimeHorizon(min(previous_clocks), min(updated_clocks))
