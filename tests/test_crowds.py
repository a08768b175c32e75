"""Tests that skewed sensors, cells and tiles are split across tasks, and outliers affect only their neighbours."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from rillwatch.models import imputation
from rillwatch.operators import peers, proximity
from rillwatch.operators.followups import follow_up
from rillwatch.plans import models_sql, neighborhood, neighborhood_sql
from rillwatch.sources.datasets import load
from tests.support.data import (
    assert_same_rows,
    at,
    collect_rows,
    setting,
    run_duckdb_sql,
    write_dataset,
)


def write_measurements_dataset(output_dir, rows):
    defaults = {"ts": at(0), "location": "48,11", "type": "level", "grid_cell": 1}
    return write_dataset(
        output_dir,
        measurements=[defaults | row | {"seq": seq} for seq, row in enumerate(rows)],
    )


@pytest.fixture
def no_broadcasts(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def test_peer_mean_excludes_sensors_own_value(spark, tmp_path):
    values = {"broken": 3.4e38, "b": 100.1, "c": 120.1}
    data_dir = write_measurements_dataset(
        tmp_path, [{"sensor_id": k, "raw_value": v} for k, v in values.items()]
    )
    peer_df = neighborhood.peer_comparison(spark, data_dir).filter(
        "sensor_id = 'broken'"
    )
    surrounding_df = neighborhood.surrounding_comparison(spark, data_dir).filter(
        "sensor_id = 'broken'"
    )
    assert peer_df.first().peer_mean == surrounding_df.first().surrounding_mean == 110.1


def test_imputation_spreads_skewed_cell_across_partitions(
    spark, tmp_path, no_broadcasts
):
    rng = random.Random(0)
    rows = [
        {
            "sensor_id": str(i),
            "ts": at(900 * window),
            "raw_value": window + rng.random(),
        }
        for i in range(900)
        for window in rng.sample(range(16), 14)
    ]
    data_dir = write_measurements_dataset(tmp_path, rows)
    means_df = peers.compute_window_means(load(spark, data_dir, "measurements")).cache()
    imputed_df = imputation.impute(means_df, imputation.fit(means_df))
    actual = collect_rows(imputed_df.withColumn("task", spark_partition_id()))
    assert len({row.pop("task") for row in actual}) == 4
    assert_same_rows(actual, run_duckdb_sql(data_dir, models_sql.IMPUTE_FROM_PEERS))


def test_dense_tiles_on_radius_boundary_are_subdivided(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    rng = random.Random(0)
    levels = []
    original_border_levels = proximity.border_levels

    def spy_border_levels(*args):
        levels.extend(original_border_levels(*args))
        return levels

    def random_location(cluster):
        return (
            f"{48 + 0.0045 * cluster + rng.random() / 2000},{11 + rng.random() / 2000}"
        )

    monkeypatch.setattr(proximity, "border_levels", spy_border_levels)
    rows = [
        {"sensor_id": str(i), "raw_value": i, "location": random_location(i % 2)}
        for i in range(700)
    ]
    data_dir = write_measurements_dataset(tmp_path, rows)
    expected = run_duckdb_sql(data_dir, neighborhood_sql.SURROUNDING_COMPARISON)
    assert_same_rows(neighborhood.surrounding_comparison(spark, data_dir), expected)
    pair_counts = [
        r.sites * r.other_sites
        for tile_pairs_df, _ in levels
        for r in tile_pairs_df.filter("!wholly").collect()
    ]
    assert max(pair_counts) <= proximity.MAX_SITE_PAIRS and len(levels) > 1


def test_followups_are_exact_for_high_frequency_sensor(spark, no_broadcasts):
    rng = random.Random(0)
    points = [(rng.randrange(6000) / 4, float(rng.randrange(400))) for _ in range(9000)]
    lower_bounds = [
        (rng.randrange(6000) / 4, float(rng.randrange(-9, 409))) for _ in range(300)
    ]
    bands = [
        (t, low, low + rng.choice([-1, 0, 0.5, 3, 900])) for t, low in lower_bounds
    ]
    alerts_df = spark.createDataFrame(
        [(seq, "a", at(t), *band) for seq, (t, *band) in enumerate(bands)],
        "seq long, sensor_id string, ts timestamp, lower double, upper double",
    )
    rows = [("a", at(t), value) for t, value in points]
    measurements_df = spark.createDataFrame(rows, ["sensor_id", "ts", "raw_value"])

    expected = []
    for seq, (start, lower, upper) in enumerate(bands):
        followups = [(t, value) for t, value in points if start < t <= start + 900]
        recovered_at = min(
            (at(t) for t, value in followups if lower <= value <= upper), default=None
        )
        expected.append(
            {"seq": seq, "followups": len(followups), "recovered_at": recovered_at}
        )
    assert_same_rows(
        follow_up(alerts_df, measurements_df).drop("sensor_id", "ts"), expected
    )
