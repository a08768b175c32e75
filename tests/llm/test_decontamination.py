"""Test the positional index and contamination detection against brute-force scans."""

import re

import pytest

from rillwatch.llm import queries, queries_sql
from rillwatch.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from rillwatch.llm.phrase_index import PhraseIndex
from tests.llm.support import (
    TextGenerator,
    run_corpus_sql,
    documents,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support.data import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def find_shortest_spans(words, phrase, slop):
    def contains_phrase(start, end):
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    for start in range(len(words) if phrase else 0):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            if (
                contains_phrase(start, end)
                and not contains_phrase(start + 1, end)
                and not contains_phrase(start, end - 1)
            ):
                yield start, end


def reference_contamination(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        contaminated,
    )


@pytest.mark.parametrize("slop", [0, 3])
def test_search_matches_brute_force_across_segments_and_blocks(spark, tmp_path, slop):
    text_gen = TextGenerator(1, vocabulary=7)
    rows = [(n, " ".join(text_gen.words(n % 40))) for n in range(60)] + [(60, None)]
    phrases = [(n, " ".join(text_gen.words(n % 6)).upper()) for n in range(40)]
    phrases += [(40, None), (41, "absent")]
    index = PhraseIndex.build(
        documents(spark, rows), f"{tmp_path}/index", segment_bytes=900
    )

    matches_df = index.search(
        create_df(spark, phrases, "phrase_id long, text string"), slop, 500
    )

    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in rows
        for phrase_id, phrase in phrases
        for span in find_shortest_spans(split_words(text), split_words(phrase), slop)
    ]
    assert len(expected) > 500
    assert collect_sorted_tuples(
        matches_df, "doc_id", "phrase_id", "start", "end"
    ) == sort_rows(expected)


def test_contamination_matches_reference_on_injected_overlaps_and_edge_cases(spark):
    text_gen = TextGenerator(2)
    item, filler = text_gen.words(30), ["filler"]
    items = [
        (10, " ".join(item)),
        (9, "; ".join(item[5:20])),
        (9, "; ".join(item[5:20])),
    ]
    items += [(3, "TWO-words!"), (None, "again again"), (4, None), (5, "?!")]
    overlapping_docs = [
        item[:13] + filler * 247,
        item[:13] + filler * 248,
        item[:12],
        item[12:],
        item * 2,
    ]
    overlapping_docs += [item[:14] + filler + item[16:], item[:6], item[6:13]]
    rows = [
        (n, " ".join(words)) for n, words in enumerate(overlapping_docs)
    ] + make_edge_case_rows()

    result_df = find_contamination(
        documents(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    ).cache()

    expected = [reference_contamination(*row, items) for row in rows]
    assert [row[-1] for row in expected[:3]] == [True, False, False]
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert collect_sorted_tuples(result_df, *columns) == sort_rows(expected)
    assert result_df.filter("doc_id = 5").first().spans == [(0, 14), (15, 29)]


def test_drop_contaminated_distinguishes_texts_with_same_id(spark):
    rows = [
        (1, "the answer"),
        (1, "something else"),
        (None, "the answer"),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(1, "The answer")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, "something else"),
        (None, None),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_benchmark_overlap_query_matches_sql(spark, fleet):
    expected = run_corpus_sql(fleet, queries_sql.BENCHMARK_OVERLAP)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, fleet), expected)
