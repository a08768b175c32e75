"""Outlier bands learned per neighbourhood, as an alternative to a fixed global threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rillwatch.functions.times import floor_div
from rillwatch.models.splits import is_training
from rillwatch.operators.joins import join_summary
from rillwatch.operators.neighborhood import (
    EVENT_ORDER,
    NEIGHBORHOOD_KEY,
    DEFAULT_RULE,
    AlertRule,
    compute_deviations,
)
from rillwatch.operators.ordering import partition_ordered_rows
from rillwatch.operators.ranks import get_values_at_ranks
from rillwatch.sources.files import materialize


def learn_bands(
    measurements: DataFrame, min_points: int = 100, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Learn each neighbourhood's band from the 1st and 99th percentiles of its training residuals.

    A residual is the raw value minus the moving average. The train/test split is chronological, and
    test outliers are counted against both the learned band and the rule's fixed threshold.
    """
    typed_measurements = measurements.filter(col("type").isNotNull())
    residuals = compute_deviations(typed_measurements, rule).select(
        *NEIGHBORHOOD_KEY,
        *EVENT_ORDER,
        (col("raw_value") - col("average")).alias("residual")
    )
    numbered = (
        partition_ordered_rows(
            residuals, NEIGHBORHOOD_KEY, EVENT_ORDER, like=typed_measurements
        )
        .numbered()
        .rows
    )
    history = numbered.filter(col("size") >= min_points).withColumn(
        "training", is_training()
    )
    history = materialize(
        history.select(*NEIGHBORHOOD_KEY, "seq", "residual", "training")
    )

    percentile_ranks = {
        "band_low": lambda size: floor_div(size + 99, 100),
        "band_high": lambda size: floor_div(99 * size + 99, 100),
    }
    bands = get_values_at_ranks(
        history.filter("training"), NEIGHBORHOOD_KEY, "residual", percentile_ranks
    )
    residual = col("residual")
    in_band = residual.between(col("band_low"), col("band_high"))
    return (
        join_summary(history.filter(~col("training")), bands, NEIGHBORHOOD_KEY)
        .groupBy(
            *NEIGHBORHOOD_KEY, *percentile_ranks, col("size").alias("train_points")
        )
        .agg(
            count("*").alias("test_points"),
            count_if(~in_band).alias("outside_learned"),
            count_if(F.abs(residual) > rule.threshold).alias("outside_fixed"),
        )
    )
