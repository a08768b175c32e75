"""Named queries that take ``(spark, data_dir)`` and apply each operator to a whole corpus.

Large outputs are reduced to counts and digests so that runs are easy to compare. The classifiers
and the language model hold out one fold of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from rillwatch.llm.byte_bpe import encode_and_decode
from rillwatch.llm.corpus import in_fold, load, load_texts, resolve_tokenizer_file
from rillwatch.llm.decontamination import find_contamination
from rillwatch.llm.html_extraction import extract_main_text
from rillwatch.llm.language_model import LanguageModel
from rillwatch.llm.minhash import MinHash
from rillwatch.llm.near_duplicates import find_near_duplicate_groups
from rillwatch.llm.quality_classifier import QualityClassifier
from rillwatch.llm.quality_rules import apply_quality_rules
from rillwatch.llm.token_counts import count_tokens
from rillwatch.llm.token_records import TokenRecords
from rillwatch.llm.toxicity import ToxicityClassifier
from rillwatch.sources.files import create_scratch_dir

# Each holdout is (number of folds, index of the held-out fold).
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (4, 2)
LANGUAGE_MODEL_HOLDOUT = (7, 2)
LANGUAGE_MODEL_ORDER = 3
CONTEXT_TOKENS = 512


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents share 13-grams with the benchmark, and which items they match."""
    contamination_df = find_contamination(
        load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    return with_bpe_digests(load_texts(spark, data_dir)).drop("token_ids")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of each language's good documents."""
    results_df = apply_quality_rules(
        load_texts(spark, data_dir), load(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules, "level"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over 3-word shingles."""
    minhash = MinHash(width=3, threshold=0.85)
    return find_near_duplicate_groups(load_texts(spark, data_dir), minhash).drop(
        "text_key"
    )


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as word-level BPE token records, then read them back and summarise them."""
    docs = load(spark, data_dir, "documents")
    output_dir = create_scratch_dir(spark, "tokens")
    records = TokenRecords.write(
        docs, output_dir, resolve_tokenizer_file("word_bpe_49k.json"), end_id=1
    )
    return records.read(packed=True).select(
        "doc_id",
        "start",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    score = train_quality_classifier(spark, data_dir).score(col("text"))
    return _predict_holdout(
        load_texts(spark, data_dir), in_fold(*QUALITY_HOLDOUT), score, 0.5
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = extract_main_text(load_texts(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "by_consensus")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level BPE tokens and flag those over the 512-token context limit."""
    counts_df = count_tokens(
        load_texts(spark, data_dir), resolve_tokenizer_file("byte_bpe_50k.json")
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Kneser-Ney language model trained on the corpus."""
    docs = load_texts(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model_dir = create_scratch_dir(spark, "ngrams")
    model = LanguageModel.train(
        docs.filter(~is_held_out), model_dir, LANGUAGE_MODEL_ORDER
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = train_toxicity_classifier(spark, data_dir).score(col("text"))
    return _predict_holdout(
        load_texts(spark, data_dir), in_fold(*TOXICITY_HOLDOUT), score, 0.3
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the corpus, excluding the held-out fold."""
    labels = load(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    return QualityClassifier.fit(load(spark, data_dir, "documents"), labels)


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier on the corpus, excluding the held-out fold."""
    labels = load(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return ToxicityClassifier.fit(load(spark, data_dir, "documents"), labels)


def with_bpe_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and ``token_ids``."""
    return encode_and_decode(
        docs, resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _predict_holdout(
    docs: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
