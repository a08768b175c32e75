"""Streaming enrichment. State holds the updates that later readings may still need."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_micros

from rillwatch.operators.attributes import (
    get_latest_updates,
    filter_updates_by_parameter,
)
from rillwatch.operators.enrichment import enrich_asof, enrich_on_arrival
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import EventTimeHorizon
from rillwatch.streaming.state import KeyedState, release_due_rows


def enrich_immediately(
    batch: MicroBatch,
    readings: DataFrame,
    updates: DataFrame,
    arrival_horizon: EventTimeHorizon,
) -> DataFrame:
    """Enrich readings without buffering, using the last two updates that had arrived.

    ``arrival_horizon`` marks how far the readings have been consumed. All updates beyond it are
    retained, so the update topic can safely be consumed ahead of the readings.
    """
    is_past = unix_micros("arrived_at") <= arrival_horizon.after
    with _load_and_merge_updates(
        batch, readings, updates, is_past, 2, ["arrived_at", "seq"]
    ) as all_updates:
        return enrich_on_arrival(readings, all_updates)


def enrich_by_event_time(
    batch: MicroBatch,
    readings: DataFrame,
    updates: DataFrame,
    horizon: EventTimeHorizon,
) -> DataFrame:
    """Buffer readings until no on-time update can precede them, then enrich with an as-of join."""
    due_readings = release_due_rows(batch, readings, horizon)
    is_past = horizon.has_passed("ts")
    with _load_and_merge_updates(
        batch,
        due_readings,
        filter_updates_by_parameter(updates),
        is_past,
        1,
        ["ts", "seq"],
    ) as all_updates:
        return enrich_asof(due_readings, all_updates)


@contextmanager
def _load_and_merge_updates(
    batch: MicroBatch,
    readings: DataFrame,
    updates: DataFrame,
    is_past: Column,
    keep: int,
    order: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield the stored and new updates for the batch's sensors, then write the new state.

    State is rewritten for each sensor with a new update, retaining the last ``keep`` past updates
    per attribute and all future ones. The write starts after the ``with`` block, whose hot-key
    detection populates the cache; run concurrently, both would decode and compile the updates.
    """
    state = KeyedState(batch, "updates", ["sensor_id"])
    updated_sensors = updates.select("sensor_id")
    stored_updates = state.read(
        updates.schema, readings.select("sensor_id").union(updated_sensors)
    )
    all_updates = batch.cache(stored_updates.unionByName(updates))
    yield all_updates
    changed = (
        all_updates.join(updated_sensors, "sensor_id", "left_semi")
        if batch.number
        else all_updates
    )
    latest = get_latest_updates(changed.filter(is_past), keep, order).drop("recency")
    state.write(latest.unionByName(changed.filter(~is_past)))
