"""Test the pipeline end to end on synthetic documents, and every query on empty tables."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from rillwatch.llm import queries
from rillwatch.llm.corpus import select_texts
from tests.llm.support import (
    TextGenerator,
    documents,
    create_df,
    make_edge_case_rows,
    collect_sorted_tuples,
)

QUERIES = [
    queries.benchmark_overlap,
    queries.byte_bpe_digests,
    queries.quality_rule_verdicts,
    queries.near_duplicates,
    queries.token_record_digests,
    queries.quality_scores,
    queries.main_texts,
    queries.token_counts,
    queries.language_model_scores,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


def test_pipeline_removes_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    text_gen = TextGenerator(12)
    clean = [(n, text_gen.text(3 + n % 12)) for n in range(150)]
    low_quality = [(n, text_gen.text().replace(" ", "### ")) for n in range(200, 240)]
    # The insults are synthetic test data.
    toxic = [
        (n, f"{text_gen.text()} Blockhead. {text_gen.text()} A blockhead.")
        for n in range(300, 340)
    ]
    duplicates = [(400, clean[11][1]), (401, f"{clean[23][1]} One more."), clean[35]]
    benchmark_text = text_gen.text(3)
    rows = [
        *clean,
        *low_quality,
        *toxic,
        *duplicates,
        (500, f"{text_gen.text()} {benchmark_text}"),
        *make_edge_case_rows(),
    ]
    labels = [
        (n, int(not 200 <= n < 300), int(n >= 300))
        for n, _ in (clean + low_quality + toxic)[::2]
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id < 1000")

    expected = {
        doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text in clean
    }
    assert sorted(
        collect_sorted_tuples(result_df, "doc_id", "decoded_sha256")
    ) == sorted(expected.items())


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, fleet, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{fleet}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    assert collect_sorted_tuples(select_texts(docs_df)) == [(0, "a�b")]
