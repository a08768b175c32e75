"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import accumulate

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo ün éa".split()
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "text_key label score kept n_words n_tokens node group count level stratum words start"
    " token_ids path paths host host_key held_out right_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "ÀB ÇD Straße İstanbul ΣΊΣΥΦΟΣ. ΟΔΟΣ, é ́x",
    "no break   x  y　 　z \u0085 w    v   u",
    "nul\x00inside \x1c\x1f end",
    "日本語のテキスト 😀👩‍🔬 𝒳",
    "it's they'll WE'VE 'd '' 's.'t, 12345 3.14, a.b,c..d",
    "a  b   c\n\nd \n e\t\tf  ",
    "<|endoftext|> x<|endoftext|>y  <|startoftext|> <|endof",
    "x" * 3000,
    "again " * 400,
    "line\nline\n\n \nline\r\nline\n \n",
]


class TextGenerator:
    """Generate random text with Zipf-like word frequencies."""

    def __init__(self, seed: int = 0, vocabulary: int = 3000):
        vocab_rng = random.Random(0)
        candidates = (
            "".join(vocab_rng.choices(SYLLABLES, k=1 + n % 4))
            for n in range(2 * vocabulary)
        )
        self.vocabulary = list(dict.fromkeys(candidates))[:vocabulary]
        self._weights = list(
            accumulate(1 / (rank + 3) for rank in range(len(self.vocabulary)))
        )
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, num_sentences: int = 6) -> str:
        sentences = (
            " ".join(self.words(self.random.randint(5, 14)))
            for _ in range(num_sentences)
        )
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_df(
    spark, rows: list[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with operator columns."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    text_gen = TextGenerator(99)
    rows = list(enumerate([*EDGE_CASE_TEXTS, text_gen.text(4000)], first_id))
    duplicate_row = (first_id - 1, text_gen.text())
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id - 1, text_gen.text()),
        (None, text_gen.text()),
        (None, None),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted so that the order does not depend on partitioning."""
    table = df.select(*columns or "*").toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def run_corpus_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pylist()
