"""Exponentially weighted moving average (EWMA), a recurrence that window functions cannot express.

Spark shuffles and sorts the rows, then a Python loop processes each partition one Arrow batch at a
time, so a whole group never has to fit in memory.

Large keys are split into slices, but the result is bit-identical to a sequential computation. This
matters because alarm messages print values at full precision. All slices are first evaluated in
parallel from estimated start values. A slice's exact start is the exact end of the previous slice,
so trial results are propagated forward from the first slice. Slices whose exact start was not among
the candidates are retried with refined estimates. Each pass resolves at least one more slice, and
the second pass usually resolves them all.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from rillwatch.operators.ordering import (
    SLICE_COLUMN,
    OrderedRows,
    partition_ordered_rows,
)
from rillwatch.sources.caching import cached

# After this many time constants (1 / weight rows each), the start value's effect has decayed below
# double precision. Slices are at least that long, so a first trial ends within a few bits of exact.
WARMUP_TIME_CONSTANTS = 80
# On a constant or periodic signal, rounding can leave averages from different starts stuck up to
# 1 / (2 * weight) ULPs apart. Doubles up to this many ULPs from an estimate are therefore tried too.
MAX_ULP_STEPS = 64
# Trials that have converged to the same value are deduplicated at intervals of this many rows.
ROWS_BETWEEN_MERGES = 128

_TRIALS_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "key": pa.string(),
        "name": pa.string(),
        "rows": pa.int64(),
        "starts": pa.list_(pa.float64()),
        "ends": pa.list_(pa.float64()),
    }
)

# Best estimate of the start value, keyed by slice ID and average name.
StartEstimates = dict[tuple[int, str], float]


def with_moving_averages(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    weights: dict[str, float],
) -> DataFrame:
    """Add one moving average of ``value`` for each named weight.

    Each average is initialized to its key's first value. Every row applies
    ``average += (value - average) * weight`` and stores the updated average.
    """
    if not all(0 < weight <= 1 for weight in weights.values()):
        raise ValueError(f"weights must lie in (0, 1], not {list(weights.values())}")
    warmup_rows = math.ceil(WARMUP_TIME_CONSTANTS / min(weights.values()))
    ordered = partition_ordered_rows(df, keys, order, min_slice_rows=warmup_rows)
    if ordered.has_slices:
        starts = broadcast(_compute_slice_starts(ordered, value, weights))
        seeds = {name: coalesce(name, value) for name in weights}
        seeded = ordered.sliced.join(starts, SLICE_COLUMN, "left").withColumns(seeds)
    else:
        seeded = ordered.sliced.withColumns({name: col(value) for name in weights})

    group = [*ordered.keys, SLICE_COLUMN]
    sorted_df = seeded.repartition(*group).sortWithinPartitions(*group, *ordered.order)
    compute_ewma = partial(
        _compute_ewma_batches, group=group, value=value, weights=weights
    )
    return sorted_df.mapInArrow(compute_ewma, sorted_df.schema).select(
        *df.columns, *weights
    )


def _compute_ewma_batches(
    batches: Iterator[pa.RecordBatch], group: list[str], value: str, weights: dict
) -> Iterator[pa.RecordBatch]:
    """Replace the start values in each weight's column with the moving average."""
    last_group = None
    averages = dict.fromkeys(weights)
    for batch in filter(len, batches):
        group_keys = batch.select(group)
        start_mask = np.zeros(len(batch), dtype=bool)
        for column in group_keys.columns:
            codes = pc.dictionary_encode(
                column, null_encoding="encode"
            ).indices.to_numpy()
            start_mask[1:] |= codes[1:] != codes[:-1]
        start_mask[0] = group_keys[:1].to_pylist() != last_group
        last_group = group_keys[-1:].to_pylist()

        values = batch[value].to_numpy().tolist()
        start_flags = start_mask.tolist()
        for name, weight in weights.items():
            starts = iter(batch[name].to_numpy()[start_mask].tolist())
            average, ewma_values = averages[name], []
            for current, is_group_start in zip(values, start_flags):
                if is_group_start:
                    average = next(starts)
                average += (current - average) * weight
                ewma_values.append(average)
            averages[name] = average
            index = batch.schema.get_field_index(name)
            batch = batch.set_column(
                index, batch.field(index), pa.array(ewma_values, pa.float64())
            )
        yield batch


@dataclass
class _SliceTrials:
    """Accumulated trial results for one moving average over one slice."""

    key: str
    rows: int
    first_value: float
    latest_trial: tuple[float, float] = (0.0, 0.0)
    # End value for each evaluated start, keyed by the start's exact hex representation.
    ends: dict[str, float] = field(default_factory=dict)

    def estimate_end(self, start: float, weight: float) -> float:
        """Extrapolate the end value for ``start`` from the latest trial.

        Apart from rounding, the recurrence is linear, so a start's error decays by a known factor.
        """
        trial_start, trial_end = self.latest_trial
        return trial_end + (start - trial_start) * (1 - weight) ** self.rows


def _compute_slice_starts(ordered: OrderedRows, value: str, weights: dict) -> DataFrame:
    """Compute each slice's exact start value. The number of slices bounds the data collected."""
    key = to_json(struct(*ordered.keys)).alias("_key")
    projected = ordered.rows_in_slices.select(
        SLICE_COLUMN, *ordered.keys, *ordered.order, value
    )
    sorted_df = projected.repartition(SLICE_COLUMN).sortWithinPartitions(
        SLICE_COLUMN, *ordered.order
    )
    trials_by_slice: dict[tuple[int, str], _SliceTrials] = {}
    # Only the first pass scans the input. Later passes reuse the large keys' cached, sorted values.
    with cached(sorted_df.select(SLICE_COLUMN, key, value)) as values_df:
        unresolved_df, guesses = values_df, {}
        while True:
            evaluate_starts = partial(
                _evaluate_candidate_starts, guesses=guesses, weights=weights
            )
            trials = unresolved_df.mapInArrow(
                evaluate_starts, from_arrow_schema(_TRIALS_SCHEMA)
            )
            for trial in trials.toArrow().to_pylist():
                starts, ends = trial["starts"], trial["ends"]
                initial_state = _SliceTrials(trial["key"], trial["rows"], starts[0])
                state = trials_by_slice.setdefault(
                    (trial["slice"], trial["name"]), initial_state
                )
                state.latest_trial = (starts[0], ends[0])
                state.ends.update(zip(map(float.hex, starts), ends))
            guesses, unresolved_ids = _propagate_slice_starts(trials_by_slice, weights)
            if not unresolved_ids:
                break
            unresolved_df = values_df.where(
                f"{SLICE_COLUMN} IN ({', '.join(map(str, unresolved_ids))})"
            )

    slice_ids = sorted({slice_id for slice_id, _ in trials_by_slice})
    starts = {
        name: pa.array([guesses[i, name] for i in slice_ids], pa.float64())
        for name in weights
    }
    table = pa.table({SLICE_COLUMN: pa.array(slice_ids, pa.int64()), **starts})
    return projected.sparkSession.createDataFrame(table)


def _propagate_slice_starts(
    trials_by_slice: dict[tuple[int, str], _SliceTrials], weights: dict
) -> tuple[StartEstimates, set[int]]:
    """Return each slice's best start estimate and the slices not yet evaluated from that start."""
    starts = {}
    unresolved_ids = set()
    previous_ends = {}
    for (slice_id, name), state in sorted(trials_by_slice.items()):
        start = starts[slice_id, name] = previous_ends.get(
            (state.key, name), state.first_value
        )
        if (end := state.ends.get(start.hex())) is None:
            unresolved_ids.add(slice_id)
            end = state.estimate_end(start, weights[name])
        previous_ends[state.key, name] = end
    return starts, unresolved_ids


def _evaluate_candidate_starts(
    batches: Iterator[pa.RecordBatch], guesses: StartEstimates, weights: dict
) -> Iterator[pa.RecordBatch]:
    """Evaluate each slice from its estimated start and nearby doubles, or else its first value."""
    trials: dict[tuple[int, str], dict] = {}
    for batch in filter(len, batches):
        slice_ids, keys, values = batch.columns
        boundaries = np.flatnonzero(np.diff(slice_ids.to_numpy())) + 1
        for first, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            slice_id = slice_ids[first].as_py()
            chunk = values[first:stop].to_numpy().tolist()
            for name, weight in weights.items():
                if (trial := trials.get((slice_id, name))) is None:
                    starts = (
                        _candidate_starts(guesses[slice_id, name], weight)
                        if guesses
                        else chunk[:1]
                    )
                    trial = {
                        "slice": slice_id,
                        "key": keys[first].as_py(),
                        "name": name,
                        "rows": 0,
                    }
                    trial = trials[slice_id, name] = trial | {
                        "starts": starts,
                        "ends": starts,
                    }
                trial["ends"] = _advance_averages(trial["ends"], chunk, weight)
                trial["rows"] += len(chunk)
    yield pa.RecordBatch.from_pylist(list(trials.values()), _TRIALS_SCHEMA)


def _candidate_starts(estimate: float, weight: float) -> list[float]:
    ulp_steps = range(1, min(math.ceil(1 / weight), MAX_ULP_STEPS) + 1)
    directions = (-math.inf, math.inf)
    return [
        estimate,
        *(
            math.nextafter(estimate, direction, steps=n)
            for direction in directions
            for n in ulp_steps
        ),
    ]


def _advance_averages(
    averages: list[float], values: list[float], weight: float
) -> list[float]:
    for chunk in batched(values, ROWS_BETWEEN_MERGES):
        ends_by_start = {}
        for start_hex in set(map(float.hex, averages)):
            average = float.fromhex(start_hex)
            for current in chunk:
                average += (current - average) * weight
            ends_by_start[start_hex] = average
        averages = [ends_by_start[average.hex()] for average in averages]
    return averages
