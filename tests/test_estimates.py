"""Tests that sketches and samples stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

from rillwatch.operators.summaries import sample_per_type
from rillwatch.plans import live, series
from rillwatch.sources.datasets import load
from tests.support.data import EPOCH, collect_rows, read_table_rows
from tests.support.plain_jobs import group_by_key


def read_log_rows(data_dir):
    rows = read_table_rows(data_dir, "measurements")
    return [{**row, "type": "UNKNOWN"} if row["type"] is None else row for row in rows]


def assert_quantile(estimate, sorted_values, share, relative_error):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= share * len(sorted_values) <= max_rank + tolerance


def test_active_sensors_per_hour_and_day(spark, data_dir):
    bucketed_rows = [
        {**row, "grain": grain, "start": row["ts"] - (row["ts"] - EPOCH) % duration}
        for row in read_log_rows(data_dir)
        if row["ts"] and row["sensor_id"] is not None
        for grain, duration in (
            ("hour", timedelta(hours=1)),
            ("day", timedelta(days=1)),
        )
    ]
    groups = group_by_key(bucketed_rows, "grain", "type", "start")
    estimates = collect_rows(series.approx_active_sensors(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate["grain"], estimate["type"], estimate["period_start"]]
        sensor_count = len({row["sensor_id"] for row in rows})
        assert estimate["points"] == len(rows)
        assert abs(estimate["sensors"] - sensor_count) <= 0.05 * sensor_count


def test_value_quantiles(spark, data_dir):
    finite_rows = [
        row for row in read_log_rows(data_dir) if math.isfinite(row["raw_value"])
    ]
    groups = group_by_key(finite_rows, "grid_cell", "type", order=("raw_value",))
    estimates = collect_rows(series.approx_value_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        values = [
            row["raw_value"] for row in groups[estimate["grid_cell"], estimate["type"]]
        ]
        assert estimate["points"] == len(values)
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_quantile(estimate[column], values, quantile, 0.01)


def test_arrival_delays(spark, data_dir):
    timestamped_rows = [row for row in read_log_rows(data_dir) if row["ts"]]
    for row in timestamped_rows:
        row["hour"] = row["arrived_at"].replace(minute=0, second=0, microsecond=0)
        row["delay"] = (row["arrived_at"] - row["ts"]) // timedelta(milliseconds=1)
    groups = group_by_key(timestamped_rows, "hour", order=("delay",))
    estimates = collect_rows(live.approx_arrival_delays(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        delays = [row["delay"] for row in groups[estimate["hour_start"]]]
        assert estimate["points"] == len(delays)
        assert estimate["late"] == sum(delay > 60_000 for delay in delays)
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert_quantile(estimate[column], delays, quantile, 0.005)


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    counts = Counter(
        row["sensor_id"]
        for row in read_log_rows(data_dir)
        if row["sensor_id"] is not None
    )
    top_sensors = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:20]
    expected = [(rank, *item) for rank, item in enumerate(top_sensors, start=1)]
    assert sorted(series.approx_heavy_senders(spark, data_dir).collect()) == expected


def test_sample_is_uniform_and_independent_of_partitioning(spark, data_dir):
    sampled_rows = collect_rows(series.tap_sample(spark, data_dir))
    samples_by_type = group_by_key(sampled_rows, "type")
    for sensor_type, rows in group_by_key(read_log_rows(data_dir), "type").items():
        sample, seqs = samples_by_type[sensor_type], [row["seq"] for row in rows]
        assert [row["draw"] for row in sample] == list(
            range(1, min(100, len(rows)) + 1)
        )
        assert all(
            row["population"] == len(rows) and row["seq"] in seqs for row in sample
        )
        if len(rows) >= 200:
            assert 25 <= sum(row["seq"] < seqs[len(seqs) // 2] for row in sample) <= 75

    resampled_df = sample_per_type(
        load(spark, data_dir, "measurements").repartition(7)
    ).select("seq")
    assert sorted(row.seq for row in resampled_df.collect()) == sorted(
        {row["seq"] for row in sampled_rows}
    )
