"""Logistic regression that predicts whether an outlier will escalate to an alert, one reading ahead.

The model is stored as a table of one weight per feature, so scoring is a column expression.
"""

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
)

from rillwatch.functions.numbers import finite_or_null
from rillwatch.functions.times import elapsed_micros, to_micros
from rillwatch.models.splits import is_training
from rillwatch.operators.neighborhood import (
    EVENT_ORDER,
    DEFAULT_RULE,
    AlertRule,
    compute_deviations,
)
from rillwatch.operators.ordering import SUM, partition_ordered_rows
from rillwatch.sources.files import materialize

INTERCEPT = "intercept"
# Round weights to mask floating-point noise from the order in which tasks sum gradients.
_DECIMALS = 6


def build_labeled_examples(
    measurements: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return every outlier with its ``features``, ``escalated`` label and ``training`` flag.

    Features use no future data: only the outlier itself, its sensor's previous measurement and
    previous outlier, and the size and frequency of that sensor's deviations so far.
    """
    deviations = materialize(
        compute_deviations(measurements, rule).drop("grid_cell", "type", "average")
    )
    reading = struct("ts", "deviation", "raw_value")
    cumulative_columns = {
        "readings": lit(1),
        "outliers": col("is_outlier").cast("int"),
        "total_deviation": col("deviation"),
    }
    outliers = (
        partition_ordered_rows(deviations, ["sensor_id"], EVENT_ORDER)
        .running(SUM, cumulative_columns)
        .lagged(reading, "last_reading")
        .transform(lambda df: materialize(df.filter("is_outlier")))
        .lagged(reading, "last_outlier")
        .led(reading, "next_outlier")
        .rows
    )
    within_window = elapsed_micros("ts", "next_outlier.ts") < to_micros(rule.within)
    deviation_increased = col("next_outlier.deviation") > col("deviation")
    features = [
        coalesce(finite_or_null(value.cast("double")), lit(0.0)).alias(name)
        for name, value in _feature_columns(rule).items()
    ]
    labelled = outliers.select(
        "seq",
        "sensor_id",
        "ts",
        coalesce(within_window & deviation_increased, lit(False)).alias("escalated"),
        struct(*features).alias("features"),
    )
    numbered = (
        partition_ordered_rows(materialize(labelled), [], EVENT_ORDER).numbered().rows
    )
    return numbered.withColumn("training", is_training()).drop("position", "size")


def fit(labelled: DataFrame, regularization: float = 1e-3) -> DataFrame:
    """Fit the model and return it as ``feature, weight`` rows.

    If either class is missing, the model is just an intercept for the smoothed base rate.
    """
    num_positive, num_negative = _count_classes(labelled)
    weights = {INTERCEPT: math.log((num_positive + 1) / (num_negative + 1))}
    if num_positive and num_negative:
        feature_names = labelled.select("features.*").columns
        training_df = labelled.select(
            array_to_vector(array("features.*")).alias("features"),
            col("escalated").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=regularization, maxIter=50, tol=1e-5).fit(
            training_df
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_names, model.coefficients)),
        }
    rows = [
        {"feature": name, "weight": round(value, _DECIMALS)}
        for name, value in weights.items()
    ]
    return labelled.sparkSession.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def score(outliers: DataFrame, model: DataFrame) -> DataFrame:
    """Add the probability of escalation, ``score``, to rows with ``features``."""
    weights = dict(model.select("feature", "weight").collect())
    margin = lit(weights.pop(INTERCEPT))
    for name, weight in weights.items():
        margin += weight * col("features")[name]
    return outliers.withColumn("score", 1 / (1 + exp(-margin)))


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the class counts and the ROC AUC, which is ``None`` unless both classes are present."""
    num_positive, num_negative = _count_classes(scored)
    auc = None
    if num_positive and num_negative:
        predictions = scored.select(
            "score", col("escalated").cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            predictions
        )
    return {
        "escalated": num_positive,
        "not_escalated": num_negative,
        "area_under_roc": auc,
    }


def _feature_columns(rule: AlertRule) -> dict[str, Column]:
    deviation = col("deviation")
    features = {
        "size": log(deviation / rule.threshold),
        "size_for_sensor": log(deviation * col("readings") / col("total_deviation")),
        "outlier_share": col("outliers") / col("readings"),
        "jump": log1p(F.abs(col("raw_value") - col("last_reading.raw_value"))),
        "follows_outlier": col("last_reading.deviation") > rule.threshold,
    }
    for lag_col in ("last_reading", "last_outlier"):
        relative_gap = elapsed_micros(f"{lag_col}.ts", "ts") / to_micros(rule.within)
        growth = log1p(deviation) - log1p(f"{lag_col}.deviation")
        features[f"{lag_col}_is_recent"] = relative_gap < 1
        features[f"{lag_col}_nearness"] = exp(-relative_gap)
        features[f"{lag_col}_growth"] = when(relative_gap < 1, growth)
    return features


def _count_classes(labelled: DataFrame) -> tuple[int, int]:
    return tuple(
        labelled.agg(count_if("escalated"), count_if(~col("escalated"))).first()
    )
