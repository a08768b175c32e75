"""Streaming ARIMA forecasts, with each sensor's model refitted after every point."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rillwatch.models import arima
from rillwatch.operators.archive import latest_per_sensor
from rillwatch.operators.ordering import SUM, partition_ordered_rows
from rillwatch.schemas import DOUBLE, TEXT, TIME, record
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.state import KeyedState


def forecast_incrementally(
    batch: MicroBatch, points: DataFrame, warm_up_steps: int
) -> DataFrame:
    """Forecast each point from its sensor's history, after ``warm_up_steps`` training steps.

    Points must be unique per sensor and timestamp, and later than those of earlier batches. State
    holds each sensor's last three points, the latest of which stores the cumulative model moments.
    """
    terms = arima.moment_terms()
    state_schema = record(
        sensor_id=TEXT, ts=TIME, raw_value=DOUBLE, **dict.fromkeys(terms, DOUBLE)
    )
    state = KeyedState(batch, "models", ["sensor_id"])
    points = batch.cache(points)
    all_points = batch.cache(
        points.unionByName(state.read(state_schema, points), allowMissingColumns=True)
    )

    is_new = col("seq").isNotNull()
    row_terms = {
        f"own_{n}": when(is_new, term).otherwise(col(n)) for n, term in terms.items()
    }
    # A new point's own terms can be recomputed from its lags, so they need not be cached.
    moments = {n: SUM.merge(col(n), when(~is_new, col(f"own_{n}"))) for n in terms}
    with_moments = batch.cache(
        arima.with_lags(partition_ordered_rows(all_points, ["sensor_id"], ["ts"]))
        .transform(lambda series: series.withColumns(row_terms))
        .running(SUM, {name: col(f"own_{name}") for name in terms}, inclusive=False)
        .rows.withColumns(moments)
        .drop(*row_terms)
    )
    is_latest = col("recency") == 1
    totals = {
        n: when(is_latest, SUM.merge(col(n), when(is_new, terms[n]))) for n in terms
    }
    latest_points = latest_per_sensor(with_moments, len(arima.LAG_COLUMNS))
    state.write(latest_points.withColumns(totals).select(state_schema.names))

    scored = arima.with_forecast(arima.fit_coefficients(with_moments.filter(is_new)))
    warmed_up = scored.filter(col("steps") >= warm_up_steps)
    return warmed_up.select(*points.columns, "forecast", "lower", "upper", "is_anomaly")
