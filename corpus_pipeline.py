"""Filter, deduplicate and tokenize raw documents for model training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each
stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Filter
stages preserve the input schema. The classifiers are trained on the labelled documents in
``DATA_DIR``, so the models do not depend on which rows earlier stages removed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rillwatch.llm.corpus import load, load_texts
from rillwatch.llm.decontamination import drop_contaminated
from rillwatch.llm.near_duplicates import drop_near_duplicates
from rillwatch.llm.queries import (
    train_quality_classifier,
    train_toxicity_classifier,
    with_bpe_digests,
)
from rillwatch.session import build_session
from rillwatch.sources.files import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5. Null text is scored as an empty string."""
    return train_quality_classifier(spark, data_dir).keep_good(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.3 or more. Null text is scored as an empty string."""
    return train_toxicity_classifier(spark, data_dir).keep_clean(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id in each cluster.

    Rows are clustered at a similarity threshold of 0.8 over 5-word shingles. Rows with no words or
    a null id never match other rows. Exact duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose word overlap with benchmark passages reaches 5%. Keep rows with no words."""
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE and add digests of the ids and the decoded text.

    Null text produces no token ids.
    """
    return with_bpe_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage."""
    docs = load_texts(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the Parquet result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
