"""Micro-batch processing, with state persisted alongside the checkpoint for later batches.

Grouped state would send all rows of a hot key to one task. Storing state as plain rows lets a later
batch include them and process them with skew-aware operators. Each batch writes only the rows it
adds. Every eighth batch compacts the last eight parts, every 64th compacts those, and so on, so a
row is rewritten a logarithmic number of times and a reader opens at most a few dozen directories.
"""

import json
import logging
import re
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from rillwatch.sources.caching import cached
from rillwatch.sources.concurrency import ConcurrentActionRunner
from rillwatch.sources.files import Folder
from rillwatch.sources.tables import create_empty_df
from rillwatch.sources.topics import END_OF_TIME_MICROS, open_topic

log = logging.getLogger(__name__)

MERGE_FACTOR = 8
_STATE_PART_PATTERN = re.compile(r"(.+)-\d+-(\d+)")


class MicroBatch:
    """A micro-batch with idempotent side effects.

    If a job stops before committing a batch, Spark replays it with the same batch number. Every
    side effect here is keyed by that number and applied once. Side effects are independent, so
    writes run concurrently and :meth:`finish` waits for them. Cached DataFrames are unpersisted
    when the ``with`` block exits.
    """

    def __init__(self, rows: DataFrame, number: int, folder: Folder, producer: str):
        self.rows = rows
        self.number = number
        # Lower bound on the arrival time of records deferred to later batches by the byte limit.
        self.backlog_micros = END_OF_TIME_MICROS
        self.written_parts: list[str] = []
        self._folder = folder
        self._producer = producer
        self._caches = ExitStack()
        self._writes = ConcurrentActionRunner(rows.sparkSession)
        self._counters: dict[str, int | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        with self._caches:
            self._writes.__exit__(*exc_info)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the batch completes."""
        return self._caches.enter_context(cached(rows))

    def publish(self, records: DataFrame, address: str) -> None:
        """Publish this batch's records to a topic or directory asynchronously."""
        segment = f"{self._producer}-{self.number:012d}"
        self._writes.start(partial(open_topic(address).publish, records, segment))

    def report(
        self, rows: DataFrame, counters: dict[str, Column]
    ) -> dict[str, int | None]:
        """Evaluate integer aggregates over ``rows`` and record them with :meth:`count`."""
        values = (
            rows.agg(*[value.alias(name) for name, value in counters.items()])
            .first()
            .asDict()
        )
        self.count(**values)
        return values

    def count(self, **values: int | None) -> None:
        """Set counters for :meth:`finish` to log and save in the checkpoint."""
        self._counters.update(values)

    def await_writes(self) -> None:
        """Wait for all writes submitted so far, and thus for the caches they populate."""
        self._writes.results()

    def finish(self) -> None:
        """Wait for the batch's writes and record its counters. A failed write fails the batch."""
        self.await_writes()
        if self._counters:
            self.remember("counters", self._counters)
            log.info("%s, batch %d: %s", self._folder.path, self.number, self._counters)

    def remember(self, name: str, value: Any) -> None:
        """Save a small JSON-serializable value for the next batch."""
        self._folder.write_text_once(
            f"{name}/{self.number:012d}.json", json.dumps(value)
        )

    def recall(self, name: str, initial: Any) -> Any:
        """Load the value the previous batch saved under ``name``, or ``initial`` in batch 0."""
        if self.number == 0:
            return initial
        return json.loads(self._folder.read_text(f"{name}/{self.number - 1:012d}.json"))

    def observe(self, name: str, update_fn: Callable[[Any], Any], initial: Any) -> Any:
        """Apply ``update_fn`` to the previous batch's value, then save and return the result.

        A replayed batch returns the saved result instead of recomputing it.
        """
        previous_file, current_file = (
            f"{name}/{number:012d}.json" for number in (self.number - 1, self.number)
        )
        if not self._folder.has(current_file):
            previous_value = (
                self.recall(name, initial)
                if self._folder.has(previous_file)
                else initial
            )
            self.remember(name, update_fn(previous_value))
        return json.loads(self._folder.read_text(current_file))

    def is_claimed(self, name: str) -> bool:
        """Return whether any batch has claimed ``name``."""
        return self._folder.has(f"claims/{name}")

    def claim(self, name: str) -> bool:
        """Try to claim ``name`` and return whether this batch was the first to do so."""
        self._folder.write_text_once(f"claims/{name}", str(self.number))
        return self._folder.read_text(f"claims/{name}") == str(self.number)

    def carried(self, name: str, schema: StructType) -> DataFrame:
        """Read the state that earlier batches saved under ``name``. It may include stale rows."""
        return self._read(get_state_parts_before(name, self.number), schema)

    def carry(
        self, name: str, rows: DataFrame, prune_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``rows`` to the state ``name``. Compaction applies ``prune_fn`` to merged rows."""
        *retained_parts, new_part = get_state_parts_before(name, self.number + 1)
        if self._folder.has(f"state/{new_part}"):
            return
        if parts_to_compact := get_state_parts_before(name, self.number)[
            len(retained_parts) :
        ]:
            rows = prune_fn(rows.unionByName(self._read(parts_to_compact, rows.schema)))
        rebalanced_df = rows.hint("rebalance")
        self._writes.start(
            partial(self._folder.write_rows_once, f"state/{new_part}", rebalanced_df)
        )
        self.written_parts.append(new_part)

    def _read(self, parts: list[str], schema: StructType) -> DataFrame:
        spark = self.rows.sparkSession
        paths = [f"{self._folder.path}/state/{p}" for p in parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )


def get_state_parts_before(name: str, number: int) -> list[str]:
    """Return the state directories, named ``name-first-last``, for batches before ``number``."""
    parts, size = [], 1
    while number:
        while number % (size * MERGE_FACTOR) == 0:
            size *= MERGE_FACTOR
        parts.insert(0, f"{name}-{number - size}-{number - 1}")
        number -= size
    return parts


def get_compacted_parts(parts: list[str], number: int) -> list[str]:
    """Return the ``parts`` superseded by compaction, which no batch from ``number`` on reads."""
    matches = [
        match
        for match in map(_STATE_PART_PATTERN.fullmatch, parts)
        if match and int(match[2]) < number
    ]
    return [
        match[0]
        for match in matches
        if match[0] not in get_state_parts_before(match[1], number)
    ]
