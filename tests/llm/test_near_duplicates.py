"""Test b-bit MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rillwatch.llm import queries, queries_sql
from rillwatch.llm.batches import get_string_buffers, rebatch_by_group
from rillwatch.llm.corpus import MAX_BROADCAST_ROWS_CONF
from rillwatch.llm.minhash import FALSE_NEGATIVE_RATE, MinHash
from rillwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    TextGenerator,
    run_corpus_sql,
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support.data import assert_same_rows, setting

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_duplicate_groups(rows, minhash):
    shingle_sets = [shingles(text, minhash.width) for _, text in rows]
    threshold = Fraction(str(minhash.threshold))
    groups = [{i} for i in range(len(rows))]
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if shingle_sets[i] and doc_id is not None
    ]
    for a, b in combinations(eligible_indices, 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [min(rows[member][0] for member in group) for group in groups]
    return sort_rows(
        (doc_id, len(s), component_id, doc_id == component_id)
        for (doc_id, _), s, component_id in zip(rows, shingle_sets, component_ids)
    )


def apply_random_edits(text_gen, words, num_edits):
    words = list(words)
    for i in text_gen.random.sample(range(len(words)), num_edits):
        words[i] = f"edit{text_gen.random.randrange(3)}"
    return words


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_correct_for_random_collisions(bits):
    minhash = MinHash(width=1, bits=bits)
    texts = [
        " ".join(f"{n}-{w + offset}" for w in range(90))
        for n in range(200)
        for offset in (0, 30)
    ]
    packed = get_string_buffers(minhash.fingerprints(pa.array(texts))["signature"])[1]
    signatures = packed.view(np.uint64).reshape(len(texts), -1)
    assert signatures.shape[1] == -(-np.prod(minhash.banding) * bits // 64)
    pair_similarities = minhash.estimates(signatures[::2], signatures[1::2])
    assert pair_similarities.mean() == pytest.approx(0.5, abs=0.015)
    assert minhash.estimates(signatures[:-2], signatures[2:]).mean() == pytest.approx(
        0, abs=0.015
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    num_bands, rows_per_band = MinHash(threshold=threshold).banding
    assert (1 - threshold**rows_per_band) ** num_bands <= FALSE_NEGATIVE_RATE


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    minhash = MinHash(3, 0.85)
    text_gen = TextGenerator(5)
    at_threshold, below_threshold = (
        [f"{prefix}{n}" for n in range(102)] for prefix in "ab"
    )
    chain = [text_gen.words(200)]
    for _ in range(12):
        chain.append(apply_random_edits(text_gen, chain[-1], 4))
    word_lists = [
        at_threshold,
        at_threshold[:87],
        below_threshold,
        below_threshold[:86],
        *chain[::-1],
        ["TWO", "\tWORDS"],
    ]
    rows = (
        [(n, " ".join(words)) for n, words in enumerate(word_lists)]
        + make_edge_case_rows()
        + [(None, "one")]
    )

    result = collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), minhash), *COLUMNS
    )

    assert result == reference_duplicate_groups(rows, minhash)
    assert {(1, 85, 0, False), (3, 84, 3, True)} <= set(result)


def test_skewed_lsh_buckets_lose_no_matches(spark):
    minhash = MinHash(3, 0.85)
    text_gen = TextGenerator(6)
    original = text_gen.words(120)
    shared_prefix = text_gen.words(100)
    variants = [apply_random_edits(text_gen, original, 1 + n % 6) for n in range(90)]
    variants += [apply_random_edits(text_gen, words, 3) for words in variants]
    variants += [shared_prefix + text_gen.words(n % 25) for n in range(50)] + [
        variants[5]
    ] * 120
    text_gen.random.shuffle(variants)
    rows = [(n, " ".join(words)) for n, words in enumerate(variants)]

    with setting(spark, MAX_BROADCAST_ROWS_CONF, 0):
        result_df = find_near_duplicate_groups(
            documents(spark, rows), minhash, block_nodes=4
        )

    assert collect_sorted_tuples(result_df, *COLUMNS) == reference_duplicate_groups(
        rows, minhash
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    words = TextGenerator(7).words(200)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-5])
    docs_df = documents(
        spark,
        [
            (2, text),
            (1, near_duplicate),
            (1, near_duplicate),
            (3, ""),
            (4, None),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (None,),
    ]


def test_rebatch_does_not_split_groups_across_batches():
    keys = [[1, 1], [1], [], [1, 2], [3], [3, 3], [4]]
    batches = (
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert rebatched == [[1, 1, 1, 1], [2], [3, 3, 3], [4]]


def test_near_duplicates_query_matches_sql(spark, fleet):
    expected = run_corpus_sql(fleet, queries_sql.NEAR_DUPLICATES)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.near_duplicates(spark, fleet), expected)
