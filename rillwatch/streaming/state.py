"""Keyed state and event-time buffers, whose cost scales with the batch, not total state size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, lit, rank, unix_micros, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import EventTimeHorizon

# Broadcast up to this many key hashes to avoid shuffling the stored state.
MAX_BROADCAST_KEYS = 2_000_000

_VERSION, _DUE = "_version", "_due"


class KeyedState:
    """Versioned state rows per key. A batch shuffles and writes only the keys that it accesses."""

    def __init__(self, batch: MicroBatch, name: str, keys: Sequence[str]):
        self._batch = batch
        self._name = name
        self._keys = list(keys)

    def read(self, schema: StructType, lookup_keys: DataFrame) -> DataFrame:
        """Return the current state rows for the keys in ``lookup_keys``."""
        versioned_schema = StructType([*schema, StructField(_VERSION, LongType())])
        stored = self._batch.carried(self._name, versioned_schema)
        if self._batch.number:
            key_hash = xxhash64(*self._keys)
            lookup_hashes = self._batch.cache(
                lookup_keys.select(key_hash.alias("_wanted")).distinct()
            )
            if lookup_hashes.count() <= MAX_BROADCAST_KEYS:
                lookup_hashes = broadcast(lookup_hashes)
            stored = self._newest(
                stored.join(lookup_hashes, key_hash == col("_wanted"), "left_semi")
            )
        return stored.drop(_VERSION)

    def write(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all state rows for its keys and leaving other keys unchanged."""
        versioned = df.withColumn(_VERSION, lit(self._batch.number).cast("long"))
        self._batch.carry(self._name, versioned, self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc(_VERSION))
        )
        return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")


def buffer_until_due(
    batch: MicroBatch,
    name: str,
    df: DataFrame,
    due_time: Column,
    horizon: EventTimeHorizon,
) -> DataFrame:
    """Buffer rows until the horizon passes ``due_time``; return ``df`` plus those buffered earlier."""
    with_due_time = df.withColumn(_DUE, unix_micros(due_time))
    is_pending = col(_DUE) >= horizon.after
    batch.carry(
        name, with_due_time.filter(is_pending), lambda merged: merged.filter(is_pending)
    )
    return read_buffered_rows(batch, name, df.schema, horizon).unionByName(df)


def read_buffered_rows(
    batch: MicroBatch, name: str, schema: StructType, horizon: EventTimeHorizon
) -> DataFrame:
    """Return rows stored earlier by :func:`buffer_until_due` that were not due before this batch."""
    buffered = batch.carried(name, StructType([*schema, StructField(_DUE, LongType())]))
    return buffered.filter(col(_DUE) >= horizon.before).drop(_DUE)


def release_due_rows(
    batch: MicroBatch,
    df: DataFrame,
    horizon: EventTimeHorizon,
    due_time: Column | None = None,
) -> DataFrame:
    """Return the new or buffered on-time rows whose ``ts`` is behind the horizon; buffer the rest.

    Later batches only release rows with a later ``ts``, so sorting each batch's output gives
    event-time order. Pass ``due_time`` to release rows on a timestamp other than ``ts``.
    """
    due_time = col("ts") if due_time is None else due_time
    return buffer_until_due(batch, "waiting", df, due_time, horizon).filter(
        horizon.has_passed(due_time)
    )
