"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Vectorised code uses tens of bytes of memory per byte of text, so limit the text per slice.
SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


class WorkerSingleton[T]:
    """An object built lazily from broadcast data once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], T], data: Any):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            # A reference cycle may still be keeping an earlier job's instance alive.
            gc.collect()
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields arrays or lists keyed by column name."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        with _task_memory_scope():
            for columns in func(batches):
                arrays = [
                    _as_array(columns[field.name], field.type) for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``added_schema`` columns that ``func`` computes for each batch."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield batch_to_columns(batch) | func(batch["text"])

    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])
    return map_batches(df, process_batches, schema)


def text_score(func: Callable[[pa.Array], np.ndarray], text: Column) -> Column:
    """Return a column that scores each text by calling ``func`` in an Arrow UDF."""
    _limit_arrow_batch_size(SparkSession.active())

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.array(
            np.concatenate([np.empty(0), *(func(texts[chunk]) for chunk in chunks)])
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _task_memory_scope():
            yield from map(score_batch, batches)

    return arrow_udf(process_batches, "double")(text)


def slice_text_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches to at most ``slice_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[chunk]


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by ``key`` so that no group spans two batches. Groups must be small."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's arrays keyed by column name."""
    return dict(zip(batch.column_names, batch.columns))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_group_start)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. An empty group sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a byte buffer, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a string array; the inverse of ``binary_array``."""
    if not len(strings):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _as_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


@contextmanager
def _task_memory_scope() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release unused memory between tasks.

    Workers are reused across tasks and would otherwise retain their peak memory. Objects built for
    an earlier job are only freed when the next task starts, so memory is also released on entry.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    pool.release_unused()
    try:
        yield
    finally:
        pool.release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already configured. Spark's default suits narrow rows."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
