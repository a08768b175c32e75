"""Models are accurate on held-out data, have no look-ahead leakage, and handle degenerate input."""

import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, col, cos, sin

from rillwatch.jobs import modeling
from rillwatch.models import arima, escalation, kmeans
from rillwatch.operators.ordering import SLICE_ROWS_CONFIG_KEY
from rillwatch.plans import live, models, neighborhood_sql, series_sql
from rillwatch.sources.datasets import load, table_path
from rillwatch.sources.tables import Table
from rillwatch.streaming.replay import NUM_CHUNKS_CONF_KEY
from tests.support import plain_json as plain
from tests.support.data import (
    assert_same_rows,
    at,
    collect_rows,
    setting,
    run_duckdb_sql,
    write_dataset,
)
from tests.support.plain_jobs import group_by_key, filter_on_time, select_columns


def write_series_dataset(folder, interval_seconds=60, **sensors):
    rows = [
        {
            "sensor_id": sensor_id,
            "ts": at(interval_seconds * index),
            "raw_value": float(value),
        }
        for sensor_id, values in sensors.items()
        for index, value in enumerate(values)
    ]
    measurements = [{**row, "seq": seq, "grid_cell": 1} for seq, row in enumerate(rows)]
    return write_dataset(folder, measurements=measurements)


def test_forecasts_are_accurate_with_narrow_prediction_intervals(spark, fleet):
    naive_errors = {}
    for rows in group_by_key(
        run_duckdb_sql(fleet, series_sql.SENSOR_POINTS), "sensor_id", order=("ts",)
    ).values():
        if len(rows) >= 50:
            for previous, row in pairwise(rows[7 * len(rows) // 10 - 1 :]):
                error = abs(row["raw_value"] - previous["raw_value"])
                naive_errors[row["sensor_id"], row["ts"]] = error
    baseline = np.median(list(naive_errors.values()))

    rows = collect_rows(models.arima_forecast_backtest(spark, fleet))
    assert sorted((row["sensor_id"], row["ts"]) for row in rows) == sorted(naive_errors)
    assert (
        np.median([abs(row["raw_value"] - row["forecast"]) for row in rows])
        <= 1.5 * baseline
    )
    assert np.median([row["upper"] - row["lower"] for row in rows]) <= 30 * baseline
    assert np.mean([row["is_anomaly"] for row in rows]) <= 0.1
    for row in rows:
        assert row["is_anomaly"] != (row["lower"] <= row["raw_value"] <= row["upper"])


def test_arima_recovers_known_coefficients(spark, small_slices, tmp_path):
    diffs = [0.0, 0.0]
    for noise in np.random.default_rng(0).normal(scale=2, size=3000):
        diffs.append(0.5 * diffs[-1] - 0.3 * diffs[-2] + noise)
    measurements_df = load(
        spark, write_series_dataset(tmp_path, a=np.cumsum(diffs)), "measurements"
    )
    model = arima.fit(arima.prepare_backtest_points(measurements_df)).first()
    assert (model.ar1, model.ar2, model.sigma) == pytest.approx(
        (0.5, -0.3, 2), abs=0.06
    )


def test_degenerate_series_get_finite_forecasts(spark, tmp_path):
    series = {
        "flat": [5] * 50,
        "ramp": range(60),
        "huge": [1e308, -1e308] * 30,
        "short": range(49),
    }
    forecasts = collect_rows(
        models.arima_forecast_backtest(spark, write_series_dataset(tmp_path, **series))
    )
    by_sensor = group_by_key(forecasts, "sensor_id", order=("ts",))
    assert {sensor_id: len(rows) for sensor_id, rows in by_sensor.items()} == {
        "flat": 15,
        "ramp": 18,
        "huge": 18,
    }
    assert all(
        -math.inf < r["lower"] <= r["forecast"] <= r["upper"] < math.inf
        for r in forecasts
    )
    assert not any(row["is_anomaly"] for row in by_sensor["flat"] + by_sensor["ramp"])


def test_live_forecasts_match_expanding_window_refit(spark, data_dir):
    rows_by_key = group_by_key(
        filter_on_time(plain.measurements(data_dir)), "sensor_id", "ts"
    )
    expected = []
    for rows in group_by_key(
        [rows[0] for rows in rows_by_key.values()], "sensor_id", order=("ts",)
    ).values():
        diffs = np.diff([row["raw_value"] for row in rows])
        for n_train, row in enumerate(rows[23:], start=20):
            lags = np.stack([diffs[1:], diffs[:-1]], 1)
            targets = diffs[2 : n_train + 2]
            xtx = lags[:n_train].T @ lags[:n_train]
            xty = lags[:n_train].T @ targets
            xtx *= 1 + 1e-6 * np.eye(2)
            weights = np.linalg.solve(xtx, xty) if np.linalg.det(xtx) else np.zeros(2)
            margin = 2.5758 * math.sqrt(
                (targets @ targets - weights @ xty) / (n_train - 2)
            )
            forecast = float(rows[n_train + 2]["raw_value"] + weights @ lags[n_train])
            if abs(row["raw_value"] - forecast) > margin:
                bounds = {"lower": forecast - margin, "upper": forecast + margin}
                expected.append({**row, "value": row["raw_value"], **bounds})
    assert expected
    with setting(spark, NUM_CHUNKS_CONF_KEY, 3):
        alerts_df = live.arima_anomaly_job(spark, data_dir)
    assert_same_rows(alerts_df, select_columns(expected, *alerts_df.columns))


def test_profile_clusters_are_compact_and_deterministic(spark, fleet):
    hourly_means_sql = """
        SELECT sensor_id, hour(ts) AS hour, avg(raw_value) AS mean FROM measurements
        WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(raw_value) GROUP BY ALL
    """
    profiles = group_by_key(
        run_duckdb_sql(fleet, hourly_means_sql), "sensor_id", order=("hour",)
    )
    profiles = {
        sensor_id: [row["mean"] for row in rows]
        for sensor_id, rows in profiles.items()
        if len(rows) == 24
    }
    rows = collect_rows(models.daily_profile_clusters(spark, fleet))
    assert {row["sensor_id"] for row in rows} == {
        sensor_id for sensor_id in profiles if np.ptp(profiles[sensor_id]) >= 1e-6
    }

    means = np.array([profiles[row["sensor_id"]] for row in rows])
    z_scores = (means - means.mean(1, keepdims=True)) / means.std(1, keepdims=True)
    cluster_ids, assignments = np.unique(
        [row["cluster"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [z_scores[assignments == index].mean(0) for index in range(len(cluster_ids))]
    )
    distances = ((z_scores[:, None] - centroids) ** 2).sum(2)
    assert (
        set(cluster_ids) <= set(range(8)) and (distances.argmin(1) == assignments).all()
    )
    assert [row["spread"] for row in rows] == pytest.approx(means.std(1))
    assert [row["squared_distance"] for row in rows] == pytest.approx(distances.min(1))
    assert distances.min(1).sum() <= 0.6 * ((z_scores - z_scores.mean(0)) ** 2).sum()
    with (
        setting(spark, SLICE_ROWS_CONFIG_KEY, 25),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        assert_same_rows(models.daily_profile_clusters(spark, fleet), rows)


def test_centroids_are_identical_across_partition_counts(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_POINTS", 30)
    point = array(col("id") % 3 + sin("id") / 9, cos("id") / 9).alias("point")
    points_df = spark.range(3000).select("id", point)
    single_partition, multi_partition = (
        kmeans.kmeans(points_df.repartition(n), "point", "id", 3) for n in (1, 7)
    )
    assert single_partition.tolist() == multi_partition.tolist()
    assert sorted(single_partition[:, 0]) == pytest.approx([0, 1, 2], abs=1e-3)


@pytest.mark.parametrize(
    "job", [modeling.backtest_forecasts, modeling.predict_escalation]
)
def test_reused_model_is_not_refitted(spark, awkward, tmp_path, job):
    paths = {"model": f"{tmp_path}/model", "output": f"{tmp_path}/output"}
    input_path = table_path(awkward, "measurements")
    model_table = Table(spark, paths["model"])
    first_result = job(spark, measurements=input_path, **paths)
    folders = model_table.folders()
    assert job(
        spark, measurements=input_path, **paths, reuse_model=True
    ) == pytest.approx(first_result)
    assert model_table.folders() == folders


def test_new_sensors_are_assigned_to_stored_clusters(spark, tmp_path):
    def run_clustering(dataset_name, reuse_model, **profiles):
        input_path = table_path(
            write_series_dataset(tmp_path / dataset_name, 3600, **profiles),
            "measurements",
        )
        paths = {"model": f"{tmp_path}/model", "output": f"{tmp_path}/output"}
        modeling.cluster_profiles(
            spark, measurements=input_path, **paths, reuse_model=reuse_model
        )
        return dict(
            Table(spark, paths["output"])
            .read()
            .select("sensor_id", "cluster")
            .collect()
        )

    known_assignments = run_clustering(
        "known", False, rising=range(24), falling=range(24, 0, -1)
    )
    new_assignments = run_clustering(
        "new", True, curved=[-(hour**2) for hour in range(24)]
    )
    assert (
        new_assignments == {"curved": known_assignments["falling"]}
        and known_assignments["falling"] != 0
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    profiles = {
        "a": range(24),
        "twin": range(0, 48, 2),
        "flat": [1] * 24,
        "gappy": range(23),
    }
    rows = models.daily_profile_clusters(
        spark, write_series_dataset(tmp_path, 3600, **profiles)
    ).collect()
    assert sorted(row.sensor_id for row in rows) == ["a", "twin"]
    assert [row.squared_distance for row in rows] == pytest.approx([0, 0])


def test_escalation_scores_holdout_outliers_deterministically(spark, data_dir, fleet):
    ewma_rows = run_duckdb_sql(data_dir, neighborhood_sql.NEIGHBORHOOD_EWMA)
    outliers = [row for row in ewma_rows if row["is_outlier"]]
    holdout = sorted(outliers, key=lambda row: (row["ts"], row["seq"]))[
        7 * len(outliers) // 10 :
    ]
    alerted_seqs = {
        row["seq"]
        for row in run_duckdb_sql(data_dir, neighborhood_sql.NEIGHBORHOOD_BACKFILL_JOB)
    }

    rows = collect_rows(models.escalation_classifier(spark, data_dir))
    labels = sorted((row["seq"], row["escalated"]) for row in rows)
    assert labels == sorted((row["seq"], row["seq"] in alerted_seqs) for row in holdout)
    assert all(0 <= row["score"] <= 1 for row in rows)
    if data_dir == fleet:
        rows_by_label = group_by_key(rows, "escalated")
        score_diffs = np.subtract.outer(
            *[[row["score"] for row in rows_by_label[label]] for label in (True, False)]
        )
        assert (score_diffs > 0).mean() >= 0.65
        assert_same_rows(models.escalation_classifier(spark, data_dir), rows)


def test_escalation_features_do_not_leak_future_data(spark, awkward):
    measurements_df = load(spark, awkward, "measurements")
    is_before_cutoff = col("ts") < at(10_000)
    point_in_time_df = escalation.build_labeled_examples(
        measurements_df.filter(is_before_cutoff)
    ).select("seq", "features.*")
    full_history_df = (
        escalation.build_labeled_examples(measurements_df)
        .filter(is_before_cutoff)
        .select(point_in_time_df.columns[0], "features.*")
    )
    assert_same_rows(full_history_df, collect_rows(point_in_time_df))


def test_escalation_with_single_class_predicts_base_rate(spark, tmp_path):
    sparse_data_dir = write_series_dataset(tmp_path, 3600, a=[0, 100] * 6)
    rows = models.escalation_classifier(spark, sparse_data_dir).collect()
    assert rows and all(not row.escalated and 0 < row.score < 0.2 for row in rows)
