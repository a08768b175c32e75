"""Extract candidate words and n-grams, and derive sentence labels from document toxicity labels.

A document label does not say which sentence is toxic. Every sentence of a clean document is
labelled clean. In a toxic document, a sentence is labelled toxic if it contains a *cue*: a word
whose stem is significantly overrepresented in toxic documents. The remaining sentences are searched
in the same way for a toxic *phrase*: an n-gram whose words may be harmless on their own.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    least,
    lit,
    log,
    octet_length,
    posexplode,
    split,
    struct,
)

from rillwatch.llm.batches import (
    Columns,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from rillwatch.llm.corpus import broadcast_if_small
from rillwatch.llm.minhash import MinHash
from rillwatch.llm.words import NEWLINE, Words, alphanumeric, not_space
from rillwatch.sources.files import materialize

SENTENCE_BREAK_PATTERN = r"[.!?]\s|\n"
STEM_LENGTHS = range(4, 9)
# A cue must be at least this many times more likely in toxic text than in clean text.
MIN_RATIO = 15
# Expected rate of false-positive cues.
FALSE_CUE_RATE = 0.1
# Every toxic document contains an insult, so the threshold for its top stem is this much lower.
LOG_ODDS_MARGIN = math.log(10)
# Word occurrences are bursty, so cap the number of sentences one document counts for per stem.
SENTENCES_PER_TEXT = 3
# N-gram sizes. Longer phrases are matched through their n-grams.
PHRASE_LENGTHS = (2, 3)
# Extracting words and n-grams copies the text many times, so limit the bytes processed at once.
LISTING_SLICE_BYTES = 512 << 10

# Parallel arrays: the terms, their text indices, and their batch-wide sentence indices.
SentenceWords = tuple[pa.Array, np.ndarray, np.ndarray]


def spoken_words(texts: pa.Array) -> SentenceWords:
    """Tokenise texts into lower-case words.

    To catch words split up to evade a filter, also emit the concatenation of tokens separated only
    by punctuation, and of consecutive single letters.
    """
    words = Words(pc.utf8_lower(texts), alphanumeric)
    tokens = words.strings()
    text_indices = words.owners()
    spaces_before = np.cumsum(~not_space(words.data), dtype=np.uint32)[words.starts]
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    joins_next = (np.diff(spaces_before) == 0) | (
        is_single_char[1:] & is_single_char[:-1] & (np.diff(text_indices) == 0)
    )
    first, last = (
        np.flatnonzero(np.diff(joins_next, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    fragments = list_array(
        lengths_to_offsets(last - first + 1),
        tokens.take(concat_ranges(first, last - first + 1)),
    )
    joined = pc.binary_join(fragments, pa.scalar("", pa.large_string()))
    word_indices = np.concatenate([np.arange(len(tokens)), first])
    return (
        pa.concat_arrays([tokens, joined]),
        text_indices[word_indices],
        _sentence_indices(words)[word_indices],
    )


def spoken_runs(texts: pa.Array) -> SentenceWords:
    """Return each sentence's lower-case, space-joined n-grams for n in ``PHRASE_LENGTHS``."""
    words = Words(pc.utf8_lower(texts), alphanumeric)
    tokens = words.strings()
    sentence_indices = _sentence_indices(words)
    ngrams, ngram_starts = [], []
    for length in PHRASE_LENGTHS:
        starts = np.flatnonzero(
            sentence_indices[length - 1 :] == sentence_indices[: 1 - length]
        )
        parts = [tokens.take(starts + shift) for shift in range(length)]
        ngrams.append(
            pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
        )
        ngram_starts.append(starts)
    word_indices = np.concatenate(ngram_starts)
    return (
        pa.concat_arrays(ngrams),
        words.owners()[word_indices],
        sentence_indices[word_indices],
    )


def label_sentences(examples: DataFrame) -> DataFrame:
    """Return one row per sentence of ``examples (doc_id, text, label)`` that can be labelled.

    Each row has the ``label`` and its supporting ``words``: all words of a clean sentence, or only
    the cues of a toxic one. A document may consist of a single sentence.
    """
    sentences = materialize(
        _tokenize_sentences(_explode_sentences(examples), spoken_words)
    )
    sentences = sentences.withColumn("words", array_distinct("words"))
    words = sentences.select(
        "doc_id", "sentence", "label", explode("words").alias("word")
    )
    toxic_sentences = (
        words.filter("label = 1")
        .join(materialize(_find_toxic_keywords(words)), "word", "left_semi")
        .groupBy("doc_id", "sentence", "label")
        .agg(collect_set("word").alias("words"))
    )
    return sentences.filter("label = 0").unionByName(toxic_sentences)


def label_phrases(
    examples: DataFrame, labelled_sentences: DataFrame
) -> DataFrame | None:
    """Like :func:`label_sentences`, with n-grams as ``words``. Return None if none is significant.

    Toxic sentences in ``labelled_sentences`` are excluded: a cue already explains their label, so
    they provide no evidence about their n-grams.
    """
    is_toxic = col("label") == 1
    text_bytes = octet_length("text")
    aggregates = avg("label"), F.sum(text_bytes * col("label")), F.sum(text_bytes)
    toxic_doc_share, toxic_bytes, total_bytes = examples.agg(*aggregates).first()
    if not toxic_bytes or toxic_bytes == total_bytes:
        return None
    # Document frequency scales with document count for common n-grams, and length for rare ones.
    toxic_share = max(toxic_doc_share, toxic_bytes / total_bytes)

    def explode_ngrams(sentences: DataFrame) -> DataFrame:
        return sentences.select(
            "doc_id", "sentence", "label", explode("words").alias("word")
        )

    def count_documents(ngrams: DataFrame, output_col: str) -> DataFrame:
        return ngrams.groupBy("word").agg(count_distinct("doc_id").alias(output_col))

    sentences = _explode_sentences(examples)
    cue_sentences = labelled_sentences.filter(is_toxic)
    unlabelled_sentences = sentences.filter(is_toxic).join(
        cue_sentences, ["doc_id", "sentence"], "left_anti"
    )
    toxic_doc_ngrams = explode_ngrams(
        _tokenize_sentences(unlabelled_sentences, spoken_runs)
    )
    clean_sentences = _tokenize_sentences(sentences.filter(~is_toxic), spoken_runs)
    toxic_count = col("toxic")
    clean_count = coalesce("clean", lit(0))
    # The byte count bounds the number of n-grams. Clean occurrences can only lower the score, so
    # prune candidates on their best-case score first.
    score_upper_bound = _penalized_log_likelihood_ratio(
        toxic_count, lit(0), toxic_share, total_bytes
    )
    candidates = broadcast_if_small(
        count_documents(toxic_doc_ngrams, "toxic").filter(score_upper_bound > 0)
    )
    clean_doc_counts = count_documents(
        explode_ngrams(clean_sentences).join(candidates, "word", "left_semi"), "clean"
    )
    is_cue = _is_overrepresented(toxic_count, clean_count, toxic_share) & (
        _penalized_log_likelihood_ratio(
            toxic_count, clean_count, toxic_share, total_bytes
        )
        > 0
    )
    phrases = materialize(
        candidates.join(clean_doc_counts, "word", "left").filter(is_cue).select("word")
    )
    if phrases.isEmpty():
        return None
    matches_by_sentence = toxic_doc_ngrams.join(phrases, "word", "left_semi").groupBy(
        "doc_id", "sentence", "label"
    )
    return clean_sentences.unionByName(
        matches_by_sentence.agg(collect_set("word").alias("words"))
    )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label, keeping the lowest ``doc_id``.

    Otherwise every word of a heavily duplicated document would qualify as a cue.
    """
    minhash = MinHash(width=2)
    canonical_ids = (
        map_texts(examples, minhash.fingerprints, "bands array<long>")
        .select("doc_id", "label", explode("bands").alias("band"))
        .groupBy("label", "band")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") == minhash.banding[0])
    )
    return examples.join(broadcast_if_small(canonical_ids), "doc_id", "left_semi")


def _sentence_indices(words: Words) -> np.ndarray:
    """Count the ``SENTENCE_BREAK_PATTERN`` matches and text boundaries before each word."""
    space_positions = np.flatnonzero(~not_space(words.data))
    is_break = (words.data[space_positions] == NEWLINE) | np.isin(
        words.data[space_positions - 1], list(b".!?")
    )
    return np.searchsorted(space_positions[is_break], words.starts)


def _explode_sentences(examples: DataFrame) -> DataFrame:
    distinct_sentences = array_distinct(split("text", SENTENCE_BREAK_PATTERN))
    return examples.select(
        "doc_id", "label", posexplode(distinct_sentences).alias("sentence", "text")
    )


def _tokenize_sentences(
    sentences: DataFrame, read: Callable[[pa.Array], SentenceWords]
) -> DataFrame:
    return map_texts(
        sentences,
        partial(_extract_word_lists, read),
        "words array<string>",
        LISTING_SLICE_BYTES,
    )


def _extract_word_lists(
    read: Callable[[pa.Array], SentenceWords], texts: pa.Array
) -> Columns:
    terms, text_indices, _ = read(texts)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return {
        "words": list_array(
            offsets, terms.take(np.argsort(text_indices, kind="stable"))
        )
    }


def _word_prefixes() -> Column:
    """Explode a word into its prefixes, used as stems, and the full word with an end marker."""
    terminated_word = concat("word", lit("$"))
    return explode(
        array_distinct(
            array(
                *(terminated_word.substr(1, n) for n in STEM_LENGTHS), terminated_word
            )
        )
    )


def _is_overrepresented(seen: Column, clean: Column, share: float) -> Column:
    return seen * (1 - share) >= MIN_RATIO * share * clean


def _penalized_log_likelihood_ratio(
    seen: Column, clean: Column, share: float, tried: int
) -> Column:
    """Return the log-likelihood ratio against the base rate, minus a multiple-testing penalty.

    ``seen`` and ``clean`` are a term's toxic and clean counts, ``share`` is the toxic base rate,
    and ``tried`` is the number of terms tested.
    """
    total = seen + clean
    log_ratio = seen * log(seen / total / share)
    log_ratio += coalesce(clean * log(clean / total / (1 - share)), lit(0.0))
    return log_ratio - (math.log(tried / FALSE_CUE_RATE) - log(total))


def _find_toxic_keywords(words: DataFrame) -> DataFrame:
    toxic_count = col("toxic")
    clean_count = col("clean")
    word_counts = materialize(
        words.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
        )
    )
    vocab_size, total_toxic, total_clean = word_counts.agg(
        count("*"), F.sum(toxic_count), F.sum(clean_count)
    ).first()
    if not total_toxic or not total_clean:
        return word_counts.select("word").limit(0)
    toxic_share = total_toxic / (total_toxic + total_clean)
    is_overrepresented = partial(
        _is_overrepresented, clean=clean_count, share=toxic_share
    )
    score_stem = partial(
        _penalized_log_likelihood_ratio,
        clean=clean_count,
        share=toxic_share,
        tried=vocab_size,
    )

    candidate_stems = (
        word_counts.select(_word_prefixes().alias("stem"), toxic_count, clean_count)
        .groupBy("stem")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter(
            is_overrepresented(toxic_count)
            & (score_stem(toxic_count) > -LOG_ODDS_MARGIN)
        )
        .drop("toxic")
    )
    stem_counts_per_doc = materialize(
        words.filter("label = 1")
        .select("doc_id", _word_prefixes().alias("stem"))
        .join(materialize(candidate_stems), "stem")
        .groupBy("stem", "clean", "doc_id")
        .agg(least(count("*"), lit(SENTENCES_PER_TEXT)).alias("seen"))
    )
    stem_scores = stem_counts_per_doc.groupBy("stem", "clean").agg(
        score_stem(F.sum("seen")).alias("evidence")
    )
    top_stem_per_doc = (
        stem_counts_per_doc.join(
            stem_scores.filter(col("evidence") > -LOG_ODDS_MARGIN), "stem"
        )
        .groupBy("doc_id")
        .agg(F.max(struct("evidence", "stem")).alias("best"))
    )
    toxic_stems = (
        stem_scores.filter("evidence > 0")
        .select("stem")
        .union(top_stem_per_doc.select("best.stem"))
    )
    candidate_words = word_counts.filter(
        (toxic_count > 0) & is_overrepresented(toxic_count)
    )
    return (
        candidate_words.select("word", _word_prefixes().alias("stem"))
        .join(toxic_stems, "stem")
        .select("word")
    )
