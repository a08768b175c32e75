"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman).

    p(w | h) = (count(h w) - discount) / count(h .) + backoff_mass(h) / count(h .) * p(w | h')

Here ``h'`` is the context ``h`` without its first word. Each order has three discounts, for counts
of 1, 2 and 3 or more. ``backoff_mass`` is their sum over all continuations of ``h``. The recursion
ends at the uniform distribution over the vocabulary plus one unknown word, and an unseen context
backs off to the lower-order probability unchanged.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit

from rillwatch.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    group_sums,
    map_batches,
    map_texts,
    slice_text_batches,
)
from rillwatch.llm.corpus import join_documents, select_keyed_texts, select_texts
from rillwatch.llm.hash_arrays import HashArray, MappedHashArray, distinct
from rillwatch.llm.ngram_counts import (
    NgramCounter,
    HashedTokens,
    begin_symbol,
    make_ngram_reader,
    compute_table_keys,
)
from rillwatch.llm.task_files import resolve_folder_uri
from rillwatch.sources.files import Folder

MODEL_METADATA_FILE = "model.json"
SCORE_COLUMNS = ("base_score", "score")
SUM_COLUMNS = (
    "n_tokens",
    "n_known",
    *SCORE_COLUMNS,
    *(f"{name}_rest" for name in SCORE_COLUMNS),
)
# About 20 GB of files, shared by the workers on a machine through the page cache.
MAX_MAPPED_ENTRIES = 2_000_000_000
# Linux limits a process to 65,530 memory mappings by default.
MAX_MAPPED_FILES = 30_000
# Log probabilities are summed as two fixed-point digits in this base, so sums are order-independent.
FIXED_POINT_SCALE = 2.0**24
# Used when the counts are too sparse or irregular to estimate the discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """A model's stored count ``tables`` and the summary statistics needed for scoring."""

    order: int
    ranked: bool
    tables: dict[str, HashArray]
    summaries: dict[str, list[int]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int,
        max_mapped: int = MAX_MAPPED_ENTRIES,
        shard_bytes: int = 8 << 20,
    ) -> "LanguageModel":
        """Train a model on ``docs`` and write it to a new ``folder``. Duplicate rows all count.

        Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
        Each task aggregates counts for ``shard_bytes`` of text at a time, using about 15 times that
        much memory. Increase it for a large corpus to keep the number of files low.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        output_folder = Folder(docs.sparkSession, folder)
        if output_folder.has(MODEL_METADATA_FILE):
            raise FileExistsError(f"{folder} already holds a model")
        counter = NgramCounter(
            select_texts(docs),
            resolve_folder_uri(docs.sparkSession, folder),
            shard_bytes,
        )
        ranked = _can_memory_map([counter.count_words()], max_mapped)
        counter.count_ngrams(order, ranked)
        table_names = ["words", *(f"grams{n}" for n in range(1, order + 1))]
        summaries = {name: counter.summary(name) for name in table_names}
        table_names += [f"contexts{n}" for n in range(2, order + 1)]
        model = cls(
            order,
            ranked,
            {name: counter.table(name) for name in table_names},
            summaries,
        )
        output_folder.write_text_once(MODEL_METADATA_FILE, json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model from ``folder``, which may have been moved since training."""
        metadata = json.loads(Folder(spark, folder).read_text(MODEL_METADATA_FILE))
        tables = {}
        for name, table in metadata["tables"].items():
            files = {
                int(shard_id): tuple(file) for shard_id, file in table["files"].items()
            }
            overrides = {"folder": resolve_folder_uri(spark, folder), "files": files}
            tables[name] = HashArray(**table | overrides)
        return cls(**metadata | {"tables": tables})

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.summaries["words"][1]

    def discounts(self, order: int) -> np.ndarray:
        """Return the given order's discounts for counts of 0, 1, 2 and 3 or more."""
        n = np.array(self.summaries[f"grams{order}"][2:], float)
        counts = np.arange(1, 4)
        if n.all():
            estimates = (
                counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            )
            if (estimates > 0).all():
                return np.append(0, estimates)
        return np.append(0, FALLBACK_DISCOUNTS)

    def score(self, docs: DataFrame, max_mapped: int = MAX_MAPPED_ENTRIES) -> DataFrame:
        """Return each row's log10 probability as ``score``, along with its ``perplexity``.

        The result also has ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``
        (log10 probability under an add-one smoothed unigram model). Null text is scored as just the
        end token. A model trained on an empty corpus assigns probability 1 to every token.

        Workers memory-map the model if it has at most ``max_mapped`` entries. A larger model is
        joined to the tokens instead, mapping one shard per task. Both give the same result.
        """
        fits_in_memory = _can_memory_map(list(self.tables.values()), max_mapped)
        sums_df = (
            self._sum_in_place(docs) if fits_in_memory else self._sum_by_joins(docs)
        )
        score_exprs = [
            (
                (col(name) + col(f"{name}_rest") / FIXED_POINT_SCALE)
                / FIXED_POINT_SCALE
            ).alias(name)
            for name in SCORE_COLUMNS
        ]
        scored_df = sums_df.select("doc_id", "n_tokens", "n_known", *score_exprs)
        return scored_df.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _sum_in_place(self, docs: DataFrame) -> DataFrame:
        mapped_tables = {
            name: MappedHashArray(table) for name, table in self.tables.items()
        }
        bos_symbol = begin_symbol(self.tables["words"])
        ranked = self.ranked
        order = self.order
        compute_terms = self._formula()

        def look_up_counts(tokens: HashedTokens) -> dict[str, np.ndarray]:
            """Look up each token's counts, querying single-token tables once per distinct word."""
            unique_hashes, inverse_indices = distinct(tokens.hashes)
            word_entries = mapped_tables["words"].look_up(
                compute_table_keys("words", [unique_hashes])
            )
            symbols = np.insert(
                word_entries[-1].astype(np.uint64) if ranked else unique_hashes,
                0,
                bos_symbol,
            )
            symbol_indices = tokens.ngrams(inverse_indices + 1, order, begin=0)
            ngrams = [symbols[column] for column in symbol_indices]
            counts = {"words": word_entries[:1].take(inverse_indices, axis=1)}
            for name, span in _spans(order).items():
                if len(symbol_indices[span]) == 1:
                    counts[name] = mapped_tables[name].look_up(
                        compute_table_keys(name, [symbols]), *symbol_indices[span]
                    )
                else:
                    counts[name] = mapped_tables[name].look_up(
                        compute_table_keys(name, ngrams[span])
                    )
            return counts

        def sum_terms(texts: pa.Array) -> Columns:
            tokens = HashedTokens(texts)
            terms = compute_terms(look_up_counts(tokens))
            return {
                name: group_sums(terms[name], tokens.offsets) for name in SUM_COLUMNS
            }

        return map_texts(
            select_texts(docs),
            sum_terms,
            ", ".join(f"{name} long" for name in SUM_COLUMNS),
        )

    def _sum_by_joins(self, docs: DataFrame) -> DataFrame:
        doc_key_columns = ("doc_id", "text_key")
        read_ngrams = make_ngram_reader(self.tables["words"], self.ranked, self.order)
        tables = self.tables
        compute_terms = self._formula()

        def explode_token_keys(batches: Batches) -> Iterator[Columns]:
            for batch in slice_text_batches(batches):
                tokens = HashedTokens(batch["text"])
                doc_indices = np.repeat(np.arange(len(batch)), np.diff(tokens.offsets))
                keys = _keys(read_ngrams(tokens)) | {"words": tokens.keys()}
                signed_keys = {
                    name: values.view(np.int64) for name, values in keys.items()
                }
                yield batch_to_columns(
                    batch.select(doc_key_columns).take(doc_indices)
                ) | signed_keys

        def add_term_columns(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                counts = {
                    name: batch[name].flatten().to_numpy().reshape(-1, table.width).T
                    for name, table in tables.items()
                }
                yield batch_to_columns(batch) | compute_terms(counts)

        def build_schema(*names: str) -> str:
            return ", ".join(f"{name} long" for name in (*doc_key_columns, *names))

        texts_df = select_keyed_texts(docs)
        tokens_df = map_batches(
            texts_df.dropDuplicates(doc_key_columns),
            explode_token_keys,
            build_schema(*self.tables),
        )
        for name, table in self.tables.items():
            counts_expr = coalesce("counts", array_repeat(lit(0), table.width))
            entries_df = _entries(docs.sparkSession, table).withColumnRenamed(
                "key", name
            )
            tokens_df = (
                tokens_df.join(entries_df, name, "left")
                .withColumn(name, counts_expr)
                .drop("counts")
            )
        sum_exprs = [F.sum(name).alias(name) for name in SUM_COLUMNS]
        sums_df = (
            map_batches(tokens_df, add_term_columns, build_schema(*SUM_COLUMNS))
            .groupBy(*doc_key_columns)
            .agg(*sum_exprs)
        )
        return join_documents(texts_df.drop("text"), sums_df)

    def _formula(self) -> Callable[[Mapping[str, np.ndarray]], dict[str, np.ndarray]]:
        """Bind ``_compute_token_terms`` to the summaries and discounts, the only state tasks need."""
        discounts = [self.discounts(order) for order in range(1, self.order + 1)]
        return partial(_compute_token_terms, self.summaries, discounts)


def _compute_token_terms(
    summaries: dict[str, list[int]],
    by_order: list[np.ndarray],
    found: Mapping[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """Compute each token's contribution to ``SUM_COLUMNS`` from its counts in each table."""
    num_unigrams, total_count, n1, n2 = summaries["grams1"][:4]
    found = {
        **found,
        "contexts1": np.array([[total_count], [n1], [n2], [num_unigrams - n1 - n2]]),
    }
    vocab_size, train_tokens = summaries["words"][:2]
    word_counts = found["words"][0]
    vocab_size_with_unk = vocab_size + 1
    probabilities = np.full(len(word_counts), 1 / vocab_size_with_unk)
    for order, discounts in enumerate(by_order, start=1):
        ngram_counts, context_counts = (
            found[f"grams{order}"][0],
            found[f"contexts{order}"],
        )
        backoff_mass = sum(discounts[n] * context_counts[n] for n in (1, 2, 3))
        smoothed_counts = (
            ngram_counts
            - discounts[np.minimum(ngram_counts, 3)]
            + backoff_mass * probabilities
        )
        np.divide(
            smoothed_counts,
            context_counts[0],
            out=probabilities,
            where=context_counts[0] > 0,
        )
    return {
        "n_tokens": np.ones(len(word_counts), np.int64),
        "n_known": np.sign(word_counts),
        **_fixed_point_log_probs(
            "base_score", (word_counts + 1) / (train_tokens + vocab_size_with_unk)
        ),
        **_fixed_point_log_probs("score", probabilities),
    }


def _can_memory_map(tables: list[HashArray], max_entries: int) -> bool:
    num_files = sum(len(table.files) for table in tables)
    return num_files <= MAX_MAPPED_FILES and sum(map(len, tables)) <= max_entries


def _spans(order: int) -> dict[str, slice]:
    """Map each n-gram and context table to the slice of n-gram columns that forms its key."""
    ngram_spans = {f"grams{n}": slice(-n, None) for n in range(1, order + 1)}
    return ngram_spans | {f"contexts{n}": slice(-n, -1) for n in range(2, order + 1)}


def _keys(ngrams: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Compute each token's key for every n-gram and context table."""
    return {
        table: compute_table_keys(table, ngrams[span])
        for table, span in _spans(len(ngrams)).items()
    }


def _fixed_point_log_probs(
    name: str, probabilities: np.ndarray
) -> dict[str, np.ndarray]:
    scaled = np.log10(probabilities) * FIXED_POINT_SCALE
    integer_part = scaled.astype(np.int64)
    return {
        name: integer_part,
        f"{name}_rest": ((scaled - integer_part) * FIXED_POINT_SCALE).astype(np.int64),
    }


def _entries(spark: SparkSession, table: HashArray) -> DataFrame:
    """Read a stored table as a DataFrame.

    The merge hint stops Spark from broadcasting it based on the size of the shard list.
    """

    def read_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shard_ids = [
                shard_id
                for shard_id in batch["id"].to_pylist()
                if shard_id in table.files
            ]
            yield from (
                table.entries(table.files[shard_id][0]) for shard_id in shard_ids
            )

    shards_df = spark.range(table.shards, numPartitions=table.shards)
    return map_batches(shards_df, read_shards, "key long, counts array<long>").hint(
        "merge"
    )
