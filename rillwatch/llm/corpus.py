"""Corpus table loaders, and the column expressions and joins shared by corpus operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

from rillwatch.sources.datasets import table_path
from rillwatch.sources.files import materialize

MAX_BROADCAST_ROWS_CONF = "spark.rillwatch.llm.broadcastRows"
MAX_BROADCAST_ROWS = 500_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Load a text table, repartitioning it if it has too few partitions to use all cores."""
    df = load(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def sanitize_text(text: Column) -> Column:
    """Coerce a column to valid UTF-8 text, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the full sanitised ``text`` and any ``extra_columns``."""
    doc_id = col("doc_id").cast("long")
    text = sanitize_text(col("text"))
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), *extra_columns)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, plus a ``text_key`` hash to distinguish texts sharing a ``doc_id``."""
    return select_texts(docs).withColumn("text_key", xxhash64("text"))


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``doc_id`` (null-safe) and ``text_key``."""
    right = right.withColumnsRenamed({"doc_id": "right_id", "text_key": "right_key"})
    condition = col("doc_id").eqNullSafe(col("right_id")) & (
        col("text_key") == col("right_key")
    )
    return left.join(right, condition, how).drop("right_id", "right_key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise fixed-width rows and add a broadcast hint if their count is within the limit.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, str(MAX_BROADCAST_ROWS))
    )
    df = materialize(df)
    return broadcast(df) if df.count() <= max_rows else df


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of ``docs``, with all columns, whose ``(doc_id, text_key)`` is in ``keys``."""
    return _join_on_document_keys(docs, keys, "left_semi")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``semi_join_documents`` filters out."""
    return _join_on_document_keys(docs, keys, "left_anti")


def _join_on_document_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys.select("doc_id", "text_key").distinct())
    same_text = xxhash64(sanitize_text(docs["text"])) == keys["text_key"]
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & same_text, how)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, by CRC-32 of its string ``doc_id`` modulo ``num_folds``.

    Rows with a null id belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def clean_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls, non-binary values and conflicting ids."""
    label = col(label_column).cast("int")
    return (
        labels.select(col("doc_id").cast("long").alias("doc_id"), label.alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Materialise ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    Takes the ids with the lowest hashes, so the sample does not depend on partitioning. If an id
    has several texts, the lexicographically smallest is used.
    """
    matched_labels = clean_binary_labels(labels, label_column).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    examples = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return materialize(
        examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
