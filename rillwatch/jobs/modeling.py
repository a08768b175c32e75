"""Jobs that fit a model to a stored measurement log, save it, and apply the saved model.

With ``reuse_model``, a job skips training and applies the model saved by an earlier run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwatch import schemas
from rillwatch.models import arima, escalation, imputation, profiles
from rillwatch.models.bands import learn_bands
from rillwatch.operators.neighborhood import DEFAULT_RULE, AlertRule
from rillwatch.operators.peers import compute_window_means
from rillwatch.sources.datasets import read_parquet
from rillwatch.sources.files import materialize
from rillwatch.sources.tables import Table


def backtest_forecasts(
    spark: SparkSession,
    *,
    measurements: str,
    model: str,
    output: str,
    reuse_model: bool = False,
) -> dict[str, int]:
    """Fit ARIMA to each sensor's earlier points and flag later ones outside the prediction interval."""
    points = materialize(
        arima.prepare_backtest_points(
            read_parquet(spark, measurements, schemas.MEASUREMENTS)
        )
    )
    models = _load_or_fit_model(
        model, reuse_model, arima.fit, points.filter("training")
    )
    scored = Table(spark, output).replace(
        arima.score(points.filter(~col("training")), models)
    )
    return {"anomalies": scored.filter("is_anomaly").count()}


def learn_alert_bands(
    spark: SparkSession,
    *,
    measurements: str,
    bands: str,
    rule: AlertRule = DEFAULT_RULE,
) -> dict[str, int]:
    """Learn an outlier band per neighbourhood and save it with a comparison to the fixed band."""
    bands_df = learn_bands(
        read_parquet(spark, measurements, schemas.MEASUREMENTS), rule=rule
    )
    return {"neighborhoods": Table(spark, bands).replace(bands_df).count()}


def impute_gaps(
    spark: SparkSession,
    *,
    measurements: str,
    model: str,
    output: str,
    reuse_model: bool = False,
) -> dict[str, int]:
    """Fit a regression of each sensor on its peers and impute its missing 15-minute windows."""
    means = materialize(
        compute_window_means(read_parquet(spark, measurements, schemas.MEASUREMENTS))
    )
    models = _load_or_fit_model(model, reuse_model, imputation.fit, means)
    return {
        "estimates": Table(spark, output)
        .replace(imputation.impute(means, models))
        .count()
    }


def cluster_profiles(
    spark: SparkSession,
    *,
    measurements: str,
    model: str,
    output: str,
    clusters: int = 8,
    reuse_model: bool = False,
) -> dict[str, int]:
    """Cluster sensors by their daily profiles."""
    profiles_df = materialize(
        profiles.build_daily_profiles(
            read_parquet(spark, measurements, schemas.MEASUREMENTS)
        )
    )
    centroids = _load_or_fit_model(
        model, reuse_model, lambda df: profiles.fit(df, clusters), profiles_df
    )
    return {
        "sensors": Table(spark, output)
        .replace(profiles.assign_clusters(profiles_df, centroids))
        .count()
    }


def predict_escalation(
    spark: SparkSession,
    *,
    measurements: str,
    model: str,
    output: str,
    rule: AlertRule = DEFAULT_RULE,
    reuse_model: bool = False,
) -> dict[str, float | None]:
    """Train an escalation classifier on earlier outliers, score later ones and return its metrics."""
    measurements_df = read_parquet(spark, measurements, schemas.MEASUREMENTS)
    examples = materialize(escalation.build_labeled_examples(measurements_df, rule))
    weights = _load_or_fit_model(
        model, reuse_model, escalation.fit, examples.filter("training")
    )
    scored = escalation.score(examples.filter(~col("training")), weights)
    return escalation.quality(
        Table(spark, output).replace(scored.drop("features", "training"))
    )


def _load_or_fit_model(
    path: str,
    reuse: bool,
    fit: Callable[[DataFrame], DataFrame],
    training_df: DataFrame,
) -> DataFrame:
    table = Table(training_df.sparkSession, path)
    return table.read() if reuse else table.replace(fit(training_df))
