"""Event-time progress tracking based on broker arrival time.

Device clocks are unreliable: one that runs far ahead would push an event-time watermark past all
other devices' rows. The broker's clock is used instead. A row is late if it arrives more than the
allowed lateness after its event time, so once the arrival clock reaches ``A``, no on-time row
before ``A - lateness`` can follow. Results then depend only on the data, not on micro-batch
boundaries. For the same reason, the clock never advances past an unread backlog.

Partitions are consumed at different rates, so the clock follows the slowest one, however far it
lags. A partition is considered idle only if it delivers nothing while the fastest advances by more
than ``max_lag``; it then delays the clock by at most ``max_lag``. If it later delivers rows behind
the horizon, they are handled like any other late rows: counted and set aside, but never lost.
"""

from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_micros, when

from rillwatch.functions.times import (
    ALLOWED_LATENESS,
    MAX_EPOCH_OFFSET,
    SECOND,
    to_interval_string,
    is_late,
    to_micros,
)
from rillwatch.sources.topics import END_OF_TIME_MICROS
from rillwatch.streaming.batches import MicroBatch

BEGINNING_OF_TIME_MICROS = -END_OF_TIME_MICROS


@dataclass(frozen=True)
class EventTimeHorizon:
    """The cutoff for finalized event time before and after a batch, in epoch microseconds."""

    before: int
    after: int

    def has_passed(self, timestamp: Column | str) -> Column:
        """Return whether ``timestamp`` is behind the horizon at the end of the batch."""
        return unix_micros(timestamp) < self.after

    def had_passed(self, timestamp: Column | str) -> Column:
        """Return whether ``timestamp`` was already behind the horizon at the start of the batch."""
        return unix_micros(timestamp) < self.before


class ArrivalClock:
    """A job's arrival clock for one batch, driven by the source partitions of its ``inputs``."""

    def __init__(
        self,
        batch: MicroBatch,
        inputs: Sequence[str],
        lateness: timedelta,
        max_lag: timedelta,
    ):
        self._batch = batch
        self._lateness = lateness
        self._max_lag = max_lag
        initial_progress = {name: {} for name in inputs}
        self._time, self._reached, *activity = batch.recall(
            "clock", (BEGINNING_OF_TIME_MICROS, initial_progress)
        )
        # _front is the latest arrival time; _heard is its value when each partition last delivered.
        self._front, self._heard = activity or (self._time, deepcopy(self._reached))
        self.received = 0

    def is_late(self) -> Column:
        """Return whether a row exceeded the allowed lateness or was read behind the horizon."""
        return is_late(self._lateness) | self._horizon(self._time).had_passed("ts")

    def advance(
        self, df: DataFrame, conditions: dict[str, Column], by: Column | None = None
    ) -> EventTimeHorizon:
        """Advance the clock from ``df`` (only rows matching ``by``, if set) and return the horizon.

        Also count the rows that match each of the ``conditions``.
        """
        counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        arrival = unix_micros("arrived_at")
        latest = F.max(arrival if by is None else when(by, arrival)).alias("latest")
        progress = [
            latest,
            F.max(arrival).alias("reached"),
            count("*").alias("received"),
        ]
        partition_stats = (
            df.groupBy("input", "source_partition").agg(*progress, *counts).collect()
        )
        self._hear(
            [
                row
                for row in partition_stats
                if row.input in self._reached and row.reached is not None
            ]
        )
        clock_time = max(
            self._time, min(self._front, self._batch.backlog_micros, *self._positions())
        )

        self.received = sum(row.received for row in partition_stats)
        self._batch.count(
            **{name: sum(row[name] for row in partition_stats) for name in conditions}
        )
        self._batch.remember(
            "clock", (clock_time, self._reached, self._front, self._heard)
        )
        return self._horizon(clock_time)

    def _hear(self, partition_stats: list[Row]) -> None:
        arrivals = [row.latest for row in partition_stats if row.latest is not None]
        self._front = max([self._front, *arrivals])
        for name, progress in self._reached.items():
            input_stats = [row for row in partition_stats if row.input == name]
            # The first batch reads history, so an input counts as active only to its last arrival.
            last_arrival = max(
                (row.reached for row in input_stats), default=BEGINNING_OF_TIME_MICROS
            )
            for row in input_stats:
                partition = str(row.source_partition or 0)
                progress[partition] = max(
                    row.reached, progress.get(partition, row.reached)
                )
                self._heard[name][partition] = (
                    self._front if self._batch.number else last_arrival
                )

    def _positions(self) -> Iterator[int]:
        """Yield each partition's upper bound on the clock. Closing a topic marks them all idle."""
        cutoff = self._front - to_micros(self._max_lag)
        is_closed = self._front > to_micros(MAX_EPOCH_OFFSET)
        for name, progress in self._reached.items():
            if not progress:
                yield cutoff
            for partition, last_arrival in progress.items():
                is_idle = is_closed or self._heard[name][partition] < cutoff
                yield max(last_arrival, cutoff) if is_idle else last_arrival

    def _horizon(self, clock_time: int) -> EventTimeHorizon:
        return EventTimeHorizon(
            self._time - to_micros(self._lateness),
            clock_time - to_micros(self._lateness),
        )


def with_arrival_watermark(
    stream: DataFrame,
    name: str,
    predicate: Column,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Set a watermark on ``arrived_at`` over all rows and heartbeats, then filter by ``predicate``.

    Received and kept row counts are reported in the query progress under ``name``.
    """
    # Spark treats a row exactly at the watermark as late, hence the extra second.
    watermarked = stream.withWatermark(
        "arrived_at", to_interval_string(lateness + SECOND)
    )
    # observe() blocks predicate pushdown, so no filter can drop heartbeats before the watermark.
    observed = watermarked.observe(
        name, count("*").alias("received"), count_if(predicate).alias("kept")
    )
    return observed.filter(predicate)
