"""Helpers for writing small test datasets and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rillwatch.sources.datasets import TABLES, table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2024, 5, 15, 20, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def to_epoch_millis(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(milliseconds=1)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


@contextmanager
def setting(spark, key: str, value) -> Iterator[None]:
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match as multisets, with the same columns and a float tolerance of 1e-9."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _is_approx_equal(actual_row[k], expected_row[k]) for k in actual_row
        )
        assert rows_match, f"got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [
        v - EPOCH if isinstance(v, datetime) else v
        for v in values
        if type(v) is not float
    ]
    return repr(non_float_values), [
        f"{v + 0.0:.6g}" for v in values if type(v) is float
    ]


def _is_approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
