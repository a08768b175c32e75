"""Impute a sensor's missing 15-minute windows by linear regression on the mean of its peers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    var_pop,
    xxhash64,
)

from rillwatch.operators.joins import join_summary
from rillwatch.operators.neighborhood import NEIGHBORHOOD_KEY
from rillwatch.operators.peers import SENSOR_KEY, WINDOW_KEY, varies, with_peer_mean

SENSORS_PER_GROUP = 64


def fit(means: DataFrame, min_windows: int = 12) -> DataFrame:
    """Fit a least-squares regression of each sensor's window means on the mean of its peers."""
    slope = try_divide(covar_pop("own_mean", "peer_mean"), var_pop("peer_mean"))
    coefficients = (
        with_peer_mean(means)
        .filter(col("peers") > 0)
        .groupBy(*SENSOR_KEY)
        .agg(
            slope.alias("slope"),
            (avg("own_mean") - slope * avg("peer_mean")).alias("intercept"),
            count("*").alias("train_windows"),
            varies("peer_mean").alias("varies"),
        )
    )
    return coefficients.filter(
        col("varies") & (col("train_windows") >= min_windows)
    ).drop("varies")


def impute(means: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each window where a modeled sensor has no data but its peers do.

    The join is salted: a neighborhood's sensors are hashed into small buckets (the ``team``
    column), and the windows are replicated to each bucket with the list of its sensors that
    reported. This spreads a large cell over many tasks and avoids shuffling sensor-window pairs.
    """
    num_buckets = ceil(count_distinct("sensor_id") / SENSORS_PER_GROUP).alias("teams")
    bucket_counts = means.groupBy(*NEIGHBORHOOD_KEY).agg(num_buckets)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_summary(df, bucket_counts, NEIGHBORHOOD_KEY)
            .withColumn("team", salt)
            .drop("teams")
        )

    sensor_salt = pmod(xxhash64("sensor_id"), "teams")
    all_salts = explode(sequence(lit(0), col("teams") - 1))
    reported = with_salt(means, sensor_salt).groupBy(*WINDOW_KEY, "team")
    windows = with_salt(
        means.groupBy(*WINDOW_KEY).agg(avg("own_mean").alias("peer_mean")), all_salts
    )
    windows = windows.join(
        reported.agg(collect_list("sensor_id").alias("reported")),
        [*WINDOW_KEY, "team"],
        "left",
    )
    estimate = col("intercept") + col("slope") * col("peer_mean")
    return (
        with_salt(coefficients, sensor_salt)
        .join(windows, [*NEIGHBORHOOD_KEY, "team"])
        .filter(~array_contains("reported", col("sensor_id")).eqNullSafe(True))
        .select(
            *SENSOR_KEY,
            "window_start",
            "peer_mean",
            estimate.alias("estimate"),
            "train_windows"
        )
    )
