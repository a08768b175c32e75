"""Cluster sensors by the shape of their daily profile, regardless of location or unit."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from rillwatch.functions.numbers import is_finite
from rillwatch.functions.times import HOUR, to_epoch
from rillwatch.models.kmeans import kmeans
from rillwatch.operators.neighborhood import is_usable
from rillwatch.operators.peers import varies

HOURS_PER_DAY = 24

_CENTRES_SCHEMA = pa.schema({"cluster": pa.int64(), "centre": pa.list_(pa.float64())})


def build_daily_profiles(measurements: DataFrame) -> DataFrame:
    """Return each sensor's ``profile``: its standardized mean for every UTC hour of the day.

    ``spread`` is the standard deviation of the hourly means. Sensors with a missing hour or
    constant hourly means are excluded.
    """
    hourly_means = (
        measurements.filter(is_usable())
        .groupBy(
            "sensor_id", pmod(to_epoch("ts", HOUR), lit(HOURS_PER_DAY)).alias("hour")
        )
        .agg(avg("raw_value").alias("mean"))
    )
    sensor_stats = hourly_means.groupBy("sensor_id").agg(
        sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"),
        avg("mean").alias("level"),
        when(varies("mean"), stddev_pop("mean")).alias("spread"),
    )
    profile = transform("means", lambda mean: (mean - col("level")) / col("spread"))
    valid_stats = sensor_stats.filter(
        (size("means") == HOURS_PER_DAY) & is_finite("spread")
    )
    return valid_stats.select("sensor_id", "spread", profile.alias("profile"))


def fit(profiles: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Return up to ``num_clusters`` rows, each with a k-means ``centre`` and its members' ``mean``.

    The two differ only if k-means stopped before fully converging.
    """
    centroids = sorted(
        kmeans(profiles, "profile", "sensor_id", num_clusters, seed).tolist()
    )
    centroid_table = pa.table(
        [list(range(len(centroids))), centroids], schema=_CENTRES_SCHEMA
    )
    centroids_df = profiles.sparkSession.createDataFrame(centroid_table)
    assignments = assign_clusters(
        profiles, centroids_df.withColumn("mean", col("centre"))
    )
    mean = array(*[avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)])
    return centroids_df.join(
        assignments.groupBy("cluster").agg(mean.alias("mean")), "cluster"
    )


def assign_clusters(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``cluster`` with the nearest centroid, and the ``squared_distance`` from its mean."""

    def squared_distance_to(point: Column) -> Column:
        squared_diffs = zip_with("profile", point, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    def to_candidate(cluster: Column) -> Column:
        return struct(squared_distance_to(cluster["centre"]), cluster.alias("row"))

    all_clusters = model.agg(collect_list(struct("cluster", "centre", "mean"))).scalar()
    return (
        profiles.withColumn("clusters", all_clusters)
        .withColumn("nearest", array_min(transform("clusters", to_candidate))["row"])
        .withColumn("squared_distance", squared_distance_to(col("nearest.mean")))
        .select(*profiles.columns, "nearest.cluster", "squared_distance")
    )
