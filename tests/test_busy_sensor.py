"""Test that other sensors stay distributed across tasks when a hot sensor is split into slices."""

from pyspark.sql.functions import col, format_string, lit, timestamp_seconds, when

from rillwatch.models import arima
from rillwatch.operators.enrichment import enrich_on_arrival
from rillwatch.operators.ordering import partition_ordered_rows
from rillwatch.operators.series import get_sensor_points
from rillwatch.sources.topics import FolderTopic
from tests.support.tasks import as_if_large, get_max_task_share


def readings(spark):
    """Return skewed readings: one hot sensor has 10% of the rows and the others have three each."""
    row_id = col("id")
    return spark.range(3_000).select(
        row_id.alias("seq"),
        timestamp_seconds(row_id).alias("arrived_at"),
        when(row_id % 10 == 0, 0)
        .otherwise(row_id % 1_000)
        .cast("string")
        .alias("sensor_id"),
        timestamp_seconds(row_id).alias("ts"),
        (row_id / 8).alias("raw_value"),
    )


def test_lag_avoids_partition_skew(spark, small_slices):
    with as_if_large(spark):
        points = get_sensor_points(readings(spark))
        assert points.has_slices
        assert get_max_task_share(points.lagged(col("raw_value"), "before").rows) < 0.5


def test_arima_lags_avoid_partition_skew(spark, small_slices):
    with as_if_large(spark):
        points = partition_ordered_rows(readings(spark), ["sensor_id"], ["ts"])
        assert points.has_slices
        assert get_max_task_share(arima.with_lags(points).rows) < 0.5


def test_live_enrichment_avoids_partition_skew(spark, small_slices):
    readings_df = readings(spark)
    unit = col("seq").cast("string")
    updates_df = readings_df.drop("raw_value").withColumns(
        {"parameter": lit("unit"), "value": unit}
    )
    with as_if_large(spark):
        enriched_df = enrich_on_arrival(readings_df, updates_df.filter("seq < 1000"))
        assert get_max_task_share(enriched_df) < 0.5
        after_last_update_df = enriched_df.filter("sensor_id = '0' AND seq >= 1000")
        assert [row.unit for row in after_last_update_df.collect()] == ["990"] * 200


def test_messages_published_by_one_task_are_read_in_parallel(spark, tmp_path):
    messages_df = spark.range(100_000, numPartitions=1).select(
        col("id").alias("seq"),
        timestamp_seconds("id").alias("arrived_at"),
        format_string('{"n": "a", "t": %d}', "id").alias("payload"),
    )
    topic = FolderTopic(str(tmp_path))
    topic.publish(messages_df, "backlog")
    assert get_max_task_share(topic.read(spark)) < 0.5
    assert topic.read(spark).sort("seq").collect() == messages_df.collect()
