"""Detection of silent sensors, using timers because no incoming row signals inactivity.

Events are pre-aggregated into time buckets as long as the timeout. No silence fits inside one
bucket, so its first and last timestamps are sufficient, and a high-volume sensor adds only a few
rows to its window partition. A batch looks up only sensors with new events or expired timers.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lead

from rillwatch.functions.times import (
    MAX_EPOCH_OFFSET,
    elapsed_micros,
    to_micros,
    shift_time,
    to_epoch,
)
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import EventTimeHorizon
from rillwatch.streaming.state import KeyedState, buffer_until_due, release_due_rows

MAX_SILENCE = timedelta(minutes=90)


def detect_silences(
    batch: MicroBatch,
    events: DataFrame,
    horizon: EventTimeHorizon,
    timeout: timedelta = MAX_SILENCE,
) -> DataFrame:
    """Emit each silence longer than ``timeout`` while ongoing, and again with its ``resumed_at``.

    Closing the topic expires every timer. In that case a sensor counts as silent only if other
    sensors kept reporting for longer than ``timeout`` after its last event.
    """
    buckets = batch.cache(
        release_due_rows(batch, events.select("sensor_id", "ts"), horizon)
        .groupBy("sensor_id", to_epoch("ts", timeout).alias("block"))
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .drop("block")
    )
    last_seen = buckets.groupBy("sensor_id").agg(F.max("last_seen").alias("last_seen"))
    deadline = shift_time("last_seen", timeout)
    state = KeyedState(batch, "last_seen", ["sensor_id"])
    state.write(last_seen)
    expired_timers = buffer_until_due(
        batch, "timers", last_seen, deadline, horizon
    ).filter(horizon.has_passed(deadline))
    stored_last_seen = state.read(last_seen.schema, last_seen.union(expired_timers))

    history = buckets.unionByName(stored_last_seen, allowMissingColumns=True)
    is_overdue = horizon.has_passed(deadline)
    if horizon.after > to_micros(MAX_EPOCH_OFFSET):
        is_overdue = deadline < history.agg(F.max("last_seen")).scalar()
    sensor_window = Window.partitionBy("sensor_id").orderBy("last_seen")
    gaps = history.withColumn(
        "resumed_at", lead("first_seen").over(sensor_window)
    ).drop("first_seen")
    return gaps.filter(
        coalesce(
            elapsed_micros("last_seen", "resumed_at") > to_micros(timeout), is_overdue
        )
    )
