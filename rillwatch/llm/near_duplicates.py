"""Near-duplicate detection with b-bit MinHash LSH and exact verification on full shingle sets.

1. Documents with identical shingle sets are deduplicated into a single *node*.
2. Nodes that share a band key form a bucket. An oversized bucket is split into blocks, and its
   smallest node id (the pivot) is replicated to each. Within a block, candidate pairs are filtered
   by signature and verified on full sets. This is linear work, and connects nearly all of even the
   largest group of near duplicates.
3. The remaining pairs of an oversized bucket are compared exhaustively, block by block across many
   tasks: the nodes outside its largest group against all of its nodes. Nodes with too many unique
   shingles to match any other, such as those that share only boilerplate, are pruned first.

No pair that shares a band is missed, and no task holds more than two blocks of a bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rillwatch.llm.batches import (
    Columns,
    list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from rillwatch.llm.corpus import (
    semi_join_documents,
    broadcast_if_small,
    join_documents,
    select_keyed_texts,
    anti_join_documents,
)
from rillwatch.llm.minhash import FINGERPRINT_SCHEMA, MinHash
from rillwatch.llm.tiles import EDGE_SCHEMA, SCREENED_SCHEMA, confirm, screen
from rillwatch.operators.components import connected_components
from rillwatch.sources.files import materialize, materialize_with_cleanup

NODES_PER_BLOCK = 256
# A node occupies one block slot per this many shingles, which bounds the text size of a block.
SHINGLES_PER_SLOT = 2_000


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = NODES_PER_BLOCK
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id
    is ``kept``. Texts without words match nothing. Rows with a null id also match nothing and are
    kept with a null component. Duplicate rows get the same result. ``block_nodes`` affects only
    performance.
    """
    texts = select_keyed_texts(docs)
    fingerprints = materialize(
        map_texts(texts, minhash.fingerprints, FINGERPRINT_SCHEMA)
    )
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    representative = F.min(
        struct("doc_id", "text_key", "n_shingles", "bands", "signature")
    )
    nodes = materialize(
        fingerprints.filter(is_eligible)
        .groupBy("set_key")
        .agg(representative.alias("first"), count("*").alias("copies"))
        .select(
            "set_key", "copies", "first.*", monotonically_increasing_id().alias("node")
        )
    )
    groups = _LshSearch(nodes, texts, minhash, block_nodes).groups()

    duplicate_nodes = materialize(
        nodes.join(broadcast_if_small(groups), "node", "left")
        .filter(col("group").isNotNull() | (col("copies") > 1))
        .select("set_key", "doc_id", coalesce("group", "node").alias("group"))
    )
    min_doc_ids = duplicate_nodes.groupBy("group").agg(
        F.min("doc_id").alias("smallest")
    )
    set_components = duplicate_nodes.join(
        broadcast_if_small(min_doc_ids), "group"
    ).select("set_key", "smallest")
    component_id = coalesce(when(is_eligible, col("smallest")), "doc_id")
    return (
        fingerprints.join(broadcast_if_small(set_components), "set_key", "left")
        .select("doc_id", "text_key", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    If that row has duplicates with the same id and text, only one copy is kept.
    """
    duplicate_keys = materialize_with_cleanup(
        lambda: find_near_duplicate_groups(docs, minhash)
        .groupBy("doc_id", "text_key", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    unique_docs = anti_join_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


class _LshSearch:
    """Finds near-duplicate edges among ``nodes`` by comparing the members of each LSH bucket."""

    def __init__(
        self, nodes: DataFrame, texts: DataFrame, minhash: MinHash, block_nodes: int
    ):
        self._nodes = nodes
        self._minhash = minhash
        self._block_nodes = block_nodes
        slots = least(ceil(col("n_shingles") / SHINGLES_PER_SLOT), lit(block_nodes))
        bucket_entries = nodes.select(
            "node", slots.alias("places"), posexplode("bands").alias("band", "bucket")
        )
        candidate_buckets = (
            bucket_entries.groupBy("bucket")
            .agg(
                self._blocks().alias("blocks"),
                F.min("node").alias("pivot"),
                count("*").alias("size"),
            )
            .filter(col("size") > 1)
        )
        self._members = materialize(
            bucket_entries.join(broadcast_if_small(candidate_buckets), "bucket")
        )
        candidates = nodes.join(self._members.select("node").distinct(), "node")
        candidates = broadcast_if_small(candidates.select("node", "doc_id", "text_key"))
        candidate_texts = join_documents(texts, candidates).select("node", "text")
        self._texts = materialize(candidate_texts.dropDuplicates(["node"]))

    def groups(self) -> DataFrame:
        """Return each ``node`` that has an edge, with its connected component as ``group``."""
        groups = self._connect(self._tiles_within_blocks())
        unresolved = materialize(self._unsettled(groups))
        if unresolved.isEmpty():
            return groups
        merges = self._connect(self._tiles_across_blocks(self._linkable(unresolved)))
        return (
            groups.join(
                broadcast_if_small(merges.toDF("group", "merged")), "group", "left"
            )
            .select("node", coalesce("merged", "group").alias("group"))
            .unionByName(merges.join(groups, "node", "left_anti"))
        )

    def _blocks(self, condition: Column | None = None) -> Column:
        slots = (
            col("places")
            if condition is None
            else when(condition, col("places")).otherwise(0)
        )
        return ceil(F.sum(slots) / self._block_nodes)

    def _tiles_within_blocks(self) -> DataFrame:
        assigned_block = array(pmod(xxhash64("bucket", "node"), "blocks"))
        all_blocks = sequence(lit(0), col("blocks") - 1)
        block = explode(
            when(col("node") == col("pivot"), all_blocks).otherwise(assigned_block)
        )
        return (
            self._members.withColumn("block", block)
            .groupBy("bucket", "band", "block")
            .agg(sort_array(collect_list("node")).alias("nodes"))
            # Near duplicates collide in many bands, so keep only the first band per node set.
            .groupBy("nodes")
            .agg(F.min("band").alias("band"))
            .select(
                xxhash64("nodes").alias("tile"), "band", explode("nodes").alias("node")
            )
            .withColumns({"group": col("node"), "side": col("node")})
        )

    def _unsettled(self, groups: DataFrame) -> DataFrame:
        """Return the members of oversized buckets that still contain more than one group."""
        oversized_members = materialize(
            self._members.filter(col("blocks") > 1)
            .join(groups, "node", "left")
            .select(
                "bucket",
                "band",
                "node",
                "places",
                coalesce("group", "node").alias("group"),
            )
        )
        bucket_flags = oversized_members.groupBy("bucket").agg(
            (F.min("group") != F.max("group")).alias("mixed")
        )
        return oversized_members.join(
            broadcast_if_small(bucket_flags.filter("mixed")), "bucket", "left_semi"
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune nodes that share too few shingles with all other members combined to match any."""
        texts = self._texts.join(members.select("node").distinct(), "node")
        shingle_sets = map_texts(
            texts,
            partial(_compute_shingles, minhash=self._minhash),
            "shingles array<long>",
        )
        unique_counts = (
            shingle_sets.select("node", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), count("*").alias("holders"))
            .filter(col("holders") == 1)
            .groupBy("node")
            .count()
        )
        # Allow one extra shingle so that rounding never prunes a true match.
        too_many_unique = (
            col("count") > (1 - self._minhash.threshold) * col("n_shingles") + 1
        )
        pruned_nodes = unique_counts.join(
            self._nodes.select("node", "n_shingles"), "node"
        ).filter(too_many_unique)
        return materialize(members.join(pruned_nodes, "node", "left_anti"))

    def _tiles_across_blocks(self, members: DataFrame) -> DataFrame:
        """Pair each outer block with itself and every later block.

        Outer blocks hold the nodes outside the bucket's largest group and are numbered first.
        """
        group_sizes = members.groupBy("bucket", "group").count()
        largest_groups = group_sizes.groupBy("bucket").agg(
            max_by("group", "count").alias("largest")
        )
        members = members.join(broadcast_if_small(largest_groups), "bucket")
        is_outer = col("group") != col("largest")
        block_counts = members.groupBy("bucket").agg(
            self._blocks(is_outer).alias("outer"),
            self._blocks(~is_outer).alias("inner"),
        )
        num_outer = col("outer")
        num_inner = col("inner")
        node_hash = xxhash64("node")
        block = when(is_outer, pmod(node_hash, num_outer)).otherwise(
            num_outer + pmod(node_hash, num_inner)
        )
        paired_blocks = sequence(
            lit(0), when(is_outer, num_outer + num_inner).otherwise(num_outer) - 1
        )
        tile = xxhash64("bucket", least("side", "other"), greatest("side", "other"))
        side = when(col("side") == col("other"), col("node")).otherwise(col("side"))
        return (
            members.join(
                broadcast_if_small(block_counts.filter(num_outer > 0)), "bucket"
            )
            .withColumns({"side": block, "other": explode(paired_blocks)})
            .select(tile.alias("tile"), "band", "node", "group", side.alias("side"))
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Filter and verify each tile's candidate pairs, then compute connected components."""
        with_signatures = tiles.join(
            self._nodes.select("node", "n_shingles", "bands", "signature"), "node"
        )
        screened = map_batches(
            _partition_by_tile(with_signatures),
            partial(screen, minhash=self._minhash),
            SCREENED_SCHEMA,
        )
        with_texts = _partition_by_tile(screened.join(self._texts, "node"))
        edges = map_batches(
            with_texts, partial(confirm, minhash=self._minhash), EDGE_SCHEMA
        )
        return materialize(connected_components(edges).toDF("node", "group"))


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "node")


def _compute_shingles(texts: pa.Array, minhash: MinHash) -> Columns:
    shingle_sets = minhash.shingle_sets(texts)
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    return {
        "shingles": list_array(offsets, np.concatenate(shingle_sets).view(np.int64))
    }
