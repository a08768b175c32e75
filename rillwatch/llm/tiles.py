"""Pairwise comparison within *tiles*: partitions of an LSH band bucket small enough for one task.

Each member has a ``tile``, a ``node``, the ``group`` it is already known to belong to, and a
``side``. Only members that differ in both group and side are compared. Pairs are never materialised
as rows: screening returns one row per member, and verification returns fewer edges than members.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillwatch.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    get_string_buffers,
    batch_to_columns,
    group_starts,
    group_sums,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    chunk_by_size,
    rebatch_by_group,
)
from rillwatch.llm.minhash import MinHash

SCREENED_SCHEMA = "tile long, node long, group long, partners array<long>"
EDGE_SCHEMA = "a long, b long"
PAIR_BATCH_SIZE = 1 << 15


def screen(batches: Batches, minhash: MinHash) -> Iterator[Columns]:
    """Yield members with a candidate match by signature, listing later matches in ``partners``.

    The input also needs ``n_shingles``, ``signature``, ``bands`` and the tile's ``band``. Each pair
    is evaluated only once, in the first band that both members share.
    """
    for batch in rebatch_by_group(batches, "tile"):
        left, right = np.concatenate(
            list(_iter_candidate_pairs(batch, minhash)), axis=1
        )
        candidate_rows = np.union1d(left, right)
        partner_counts = np.bincount(left, minlength=len(batch))[candidate_rows]
        partners = list_array(
            lengths_to_offsets(partner_counts), batch["node"].take(right)
        )
        candidates = batch.select(["tile", "node", "group"]).take(candidate_rows)
        yield batch_to_columns(candidates) | {"partners": partners}


def confirm(batches: Batches, minhash: MinHash) -> Iterator[Columns]:
    """Verify candidate pairs against their full shingle sets and yield edges between groups.

    The input is the screened members with their ``text``. Pairs already connected by earlier edges
    in the same tile are skipped.
    """
    for batch in rebatch_by_group(batches, "tile"):
        bounds = _tile_bounds(batch)
        tile_bytes = group_sums(pc.binary_length(batch["text"]).to_numpy(), bounds)
        for chunk in chunk_by_size(tile_bytes, SLICE_BYTES):
            tiles = batch[bounds[chunk.start] : bounds[chunk.stop]]
            edges = np.array(
                list(_iter_verified_edges(tiles, minhash)), np.int64
            ).reshape(-1, 2)
            yield {"a": edges[:, 0], "b": edges[:, 1]}


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    return np.append(group_starts(batch["tile"].to_numpy()), len(batch))


def _iter_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[np.ndarray]:
    group, side, band, size = (
        batch[name].to_numpy() for name in ("group", "side", "band", "n_shingles")
    )
    bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
    signatures = (
        get_string_buffers(batch["signature"])[1]
        .view(np.uint64)
        .reshape(len(batch), -1)
    )
    bounds = _tile_bounds(batch)
    rows = np.arange(len(batch))
    pairs_per_row = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    for chunk in chunk_by_size(pairs_per_row, PAIR_BATCH_SIZE):
        left_rows = rows[chunk]
        counts = pairs_per_row[chunk]
        a, b = pairs = np.stack(
            [left_rows.repeat(counts), concat_ranges(left_rows + 1, counts)]
        )
        passes_size_filter = np.minimum(size[a], size[b]) >= minhash.least_overlaps(
            size[a], size[b]
        )
        a, b = pairs = pairs[
            :, passes_size_filter & (group[a] != group[b]) & (side[a] != side[b])
        ]
        a, b = pairs = pairs[:, (bands[a] == bands[b]).argmax(axis=1) == band[a]]
        yield pairs[
            :,
            minhash.estimates(signatures[a], signatures[b]) >= minhash.lowest_estimate,
        ]


def _iter_verified_edges(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    shingle_sets = minhash.shingle_sets(batch["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    nodes = batch["node"].to_numpy()
    groups = batch["group"].to_numpy().copy()
    for start, end in pairwise(_tile_bounds(batch).tolist()):
        tile_groups = groups[start:end]
        for row in range(start, end):
            partners = batch["partners"][row].values.to_numpy()
            partner_rows = start + np.searchsorted(nodes[start:end], partners)
            partner_rows = partner_rows[groups[partner_rows] != groups[row]]
            for partner_row, min_overlap in zip(
                partner_rows, minhash.least_overlaps(sizes[row], sizes[partner_rows])
            ):
                group = groups[row]
                partner_group = groups[partner_row]
                if (
                    group != partner_group
                    and _intersection_size(shingle_sets[row], shingle_sets[partner_row])
                    >= min_overlap
                ):
                    tile_groups[tile_groups == partner_group] = group
                    yield group, partner_group


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
