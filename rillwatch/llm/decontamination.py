"""Benchmark contamination detection for a corpus, using a positional index."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from rillwatch.llm.corpus import (
    broadcast_if_small,
    join_documents,
    sanitize_text,
    anti_join_documents,
)
from rillwatch.llm.phrase_index import PhraseIndex
from rillwatch.sources.files import create_scratch_dir, materialize_with_cleanup

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_key")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Index ``docs`` in a scratch directory and run ``compute_contamination`` on the index."""
    index = PhraseIndex.build(
        docs, f"{create_scratch_dir(docs.sparkSession, 'phrases')}/index"
    )
    return compute_contamination(index, benchmark, window, percent, slop)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **rule: int) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    contaminated_df = materialize_with_cleanup(
        lambda: find_contamination(docs, benchmark, **rule).filter("contaminated")
    )
    return anti_join_documents(docs, contaminated_df)


def compute_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark ``(item_id long, text)``.

    Searches for every n-gram of ``window`` words in each item; shorter items are searched whole.
    Each output row has ``doc_id``, ``text_key``, ``n_words``, the merged word ``spans`` of its
    matches, the number of words in them (``n_hit``) and the sorted ``item_ids`` that matched. A
    document is ``contaminated`` if it has a match and at least ``percent`` percent of its words
    are matched.

    Items without words match nothing, and duplicate items count once. Items with a null id
    contribute matches but are omitted from ``item_ids``.
    """
    ngrams = build_benchmark_windows(benchmark, window)
    matches = index.search(ngrams.select("phrase_id", "text").distinct(), slop)
    matched_items = (
        matches.dropDuplicates([*DOCUMENT_KEY_COLUMNS, "phrase_id"])
        .join(
            broadcast_if_small(ngrams.select("phrase_id", "item_id").distinct()),
            "phrase_id",
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    joined_df = join_documents(
        index.documents(),
        join_documents(_merge_match_spans(matches), matched_items),
        "left",
    )
    n_hit = coalesce("n_hit", lit(0))
    return joined_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "n_words",
        coalesce("spans", array()).alias("spans"),
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id``, ``text`` and ``phrase_id`` per word n-gram. Equal n-grams share an id."""
    lowercase_text = translate(
        sanitize_text(col("text")), ascii_uppercase, ascii_lowercase
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, window))
    )
    return (
        benchmark.select(
            "item_id",
            regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
        )
        .select("item_id", explode(ngrams).alias("text"))
        .withColumn("phrase_id", xxhash64("text"))
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select(*DOCUMENT_KEY_COLUMNS, "start", "end")
        .distinct()
        .withColumn("opens", coalesce(col("start") > previous_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_hit"),
        )
    )
