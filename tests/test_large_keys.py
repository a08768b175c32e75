"""Operators split skewed keys into slices and return the same results for any slice size."""

import random
from contextlib import nullcontext
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lag,
    last,
    lead,
    row_number,
    when,
)

from rillwatch.functions import slopes
from rillwatch.operators import ordering
from rillwatch.operators.components import connected_components
from rillwatch.operators.joins import join_summary
from rillwatch.operators.moving_average import with_moving_averages
from rillwatch.operators.ordering import (
    LATEST,
    MAX,
    SLICE_COLUMN,
    SLICE_ROWS_CONFIG_KEY,
    SUM,
    partition_ordered_rows,
)
from tests.support.data import assert_same_rows, collect_rows, setting


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame with many duplicate times, a third of its keys 0 and another third null."""
    row_id = col("id")
    return spark.range(num_rows).select(
        row_id.alias("seq"),
        when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 997).alias("key"),
        (row_id % 4).alias("time"),
        when(row_id % 7 > 2, F.hash(row_id) % 1000 / 8).alias("value"),
    )


def test_skewed_keys_are_sliced_despite_duplicate_times(spark):
    with setting(spark, SLICE_ROWS_CONFIG_KEY, 2_000):
        ordered = partition_ordered_rows(
            create_skewed_df(spark, 120_000), ["key"], ["time", "seq"]
        )
    slice_sizes_df = ordered.sliced.groupBy("key", SLICE_COLUMN).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4_000
    assert {
        row.key for row in slice_sizes_df.collect() if row[SLICE_COLUMN] is not None
    } == {0, None}


def test_only_keys_exceeding_partition_size_are_sliced_by_default(spark):
    bucket = col("id") % 20
    key = when(bucket < 8, -1).when(bucket < 10, -2).otherwise(col("id") % 1000)
    ordered = partition_ordered_rows(
        spark.range(1_000_000).withColumn("key", key), ["key"], ["id"]
    )
    slices = ordered.rows_in_slices.groupBy("key", SLICE_COLUMN).count().collect()
    assert {row.key for row in slices} == {-1}
    assert max(row["count"] for row in slices) < 125_000


def test_slice_count_is_bounded(spark, small_slices, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CUTS", 30)
    ordered = partition_ordered_rows(
        create_skewed_df(spark, 60_000), ["key"], ["time", "seq"]
    )
    assert 10 < ordered.rows_in_slices.select(SLICE_COLUMN).distinct().count() <= 30


def test_window_plan_has_no_join_without_large_keys(spark):
    numbered_df = (
        partition_ordered_rows(create_skewed_df(spark, 3_000), ["key"], ["time", "seq"])
        .numbered()
        .rows
    )
    assert "Join" not in numbered_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("slice_rows", [1, 40])
def test_sliced_windows_match_native_windows(spark, slice_rows):
    df = create_skewed_df(spark, 1_500)
    value = col("value")
    with setting(spark, SLICE_ROWS_CONFIG_KEY, slice_rows):
        ordered = partition_ordered_rows(df, ["key"], ["time", "seq"])
    window = Window.partitionBy("key").orderBy("time", "seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    key_row_count = F.count("*").over(Window.partitionBy("key"))
    lags = {
        name: lag(value, offset).over(window)
        for offset, name in enumerate("abc", start=1)
    }
    cases = [
        (ordered.running(SUM, {"a": value}), {"a": F.sum(value).over(window)}),
        (
            ordered.running(MAX, {"a": value}, inclusive=False),
            {"a": F.max(value).over(preceding_window)},
        ),
        (ordered.running(LATEST, {"a": value}), {"a": last(value, True).over(window)}),
        (
            ordered.numbered("a", "b"),
            {"a": row_number().over(window), "b": key_row_count},
        ),
        (ordered.lagged(value, *lags), lags),
        (ordered.led(value, "a"), {"a": lead(value).over(window)}),
    ]
    for sliced, expected_columns in cases:
        assert_same_rows(sliced.rows, collect_rows(df.withColumns(expected_columns)))


@pytest.mark.parametrize("slice_rows", [10, 5_000, 1_000_000])
def test_moving_average_matches_recurrence_exactly(spark, slice_rows):
    df = create_skewed_df(spark, 120_000).dropna(subset="value")
    weights = {"slow": 0.1, "fast": 0.5}
    with setting(spark, SLICE_ROWS_CONFIG_KEY, slice_rows):
        averaged_df = with_moving_averages(
            df, ["key"], ["time", "seq"], "value", weights
        )
    state = {}
    for row in collect_rows(averaged_df.orderBy("time", "seq")):
        for name, weight in weights.items():
            average = state.get((row["key"], name), row["value"])
            state[row["key"], name] = average + (row["value"] - average) * weight
            assert row[name] == state[row["key"], name]


@pytest.mark.parametrize(
    ("signal", "count", "slice_rows"),
    [("100", 300_000, None), ("100 + id % 2", 30_000, 900), ("0", 12_000, 900)],
)
def test_sliced_moving_average_is_exact_for_constant_and_periodic_signals(
    spark, signal, count, slice_rows
):
    boundary_cases = f"WHEN id = 0 THEN 95 WHEN id = {count - 2} THEN 150 WHEN id = {count - 1} THEN 170"
    df = spark.range(count).selectExpr(
        "id", "1 key", f"double(CASE {boundary_cases} ELSE {signal} END) x"
    )
    with (
        setting(spark, SLICE_ROWS_CONFIG_KEY, slice_rows)
        if slice_rows
        else nullcontext()
    ):
        averaged_df = with_moving_averages(df, ["key"], ["id"], "x", {"average": 0.1})
        assert partition_ordered_rows(df, ["key"], ["id"]).has_slices
    table = averaged_df.toArrow().sort_by("id")
    expected = accumulate(
        table["x"].to_pylist(), lambda mean, x: mean + (x - mean) * 0.1
    )
    assert table["average"].to_pylist() == list(expected)


def test_only_fixed_width_carry_values_get_broadcast_hint(spark, small_slices):
    ordered = partition_ordered_rows(
        create_skewed_df(spark, 1_500), ["key"], ["time", "seq"]
    )
    for data_type, is_hinted in {"double": True, "string": False}.items():
        df = ordered.running(LATEST, {"latest": col("value").cast(data_type)}).rows
        hint_count = (
            df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("strategy=broadcast")
        )
        assert hint_count == 2 + is_hinted


def test_join_to_large_summary_uses_skew_join(spark):
    df = create_skewed_df(spark, 200_000).fillna(0)
    summary_df = df.groupBy("key").agg(avg("value").alias("mean"))
    joined_df = join_summary(df, summary_df, ["key"])
    deviations_df = joined_df.groupBy("key").agg(
        F.max(col("value") - col("mean")), F.max("seq")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
    ):
        deviations_df.collect()
    assert "skew=true" in deviations_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(10_000), 900)
    chain = nodes[:600]
    star = nodes[600:898]
    pair = nodes[898:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star[1:]],
        tuple(pair),
    ]
    with setting(spark, SLICE_ROWS_CONFIG_KEY, 60):
        labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in components) == sorted(
        map(sorted, (chain, star, pair))
    )


@pytest.mark.parametrize(
    "length", [5, slopes.MAX_BRUTE_FORCE_POINTS + 1, slopes.MAX_BRUTE_FORCE_POINTS + 2]
)
def test_median_slope_of_short_and_long_series(spark, length):
    rng = np.random.default_rng(length)
    x = np.cumsum(rng.integers(1, 4, length))
    y = np.round(0.01 * x + rng.standard_cauchy(length), 1)
    i, j = np.triu_indices(length, 1)
    series_df = spark.createDataFrame(
        [(x.tolist(), y.tolist())], "x array<long>, y array<double>"
    )
    slope = series_df.select(slopes.median_slope(col("x"), col("y"))).first()[0]
    assert slope == np.median((y[j] - y[i]) / (x[j] - x[i]))


@pytest.mark.parametrize("kind", ["noise", "frozen", "line", "steps", "spike"])
def test_theil_sen_is_exact_for_long_series(kind):
    rng = np.random.default_rng(0)
    x = np.arange(2_501.0) * 3
    noise = rng.normal(size=len(x)) + x / 1000
    y = {
        "noise": noise,
        "frozen": np.full(len(x), 0.1),
        "line": 0.1 * x + 7,
        "steps": np.round(noise),
        "spike": np.where(x == 300, 3.4e38, noise),
    }[kind]
    i, j = np.triu_indices(len(x), 1)
    assert slopes.theil_sen(x, y) == np.median((y[j] - y[i]) / (x[j] - x[i]))
