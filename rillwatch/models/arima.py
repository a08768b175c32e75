"""One ARIMA(2, 1, 0) model per sensor: each first difference is regressed on the previous two.

Conditional least squares needs only seven sums of products, the *moments*. Fitting is therefore
an aggregation, incremental updates are running sums, and no series has to be collected in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, sqrt, try_divide, when

from rillwatch.functions.numbers import finite_or_null
from rillwatch.models.splits import is_training
from rillwatch.operators.ordering import OrderedRows
from rillwatch.operators.series import get_sensor_points

# The lagged values needed for a forecast, most recent first.
LAG_COLUMNS = ("back1", "back2", "back3")
# Half-width of a 99 percent prediction interval, in standard deviations.
BAND_Z_SCORE = 2.5758
# A small ridge term keeps the equations solvable when the lags are collinear, as on a linear trend.
_RIDGE = 1e-6


def with_lags(points: OrderedRows) -> OrderedRows:
    """Add the ``LAG_COLUMNS`` to each sensor's points."""
    return points.lagged(col("raw_value"), *LAG_COLUMNS)


def moment_terms() -> dict[str, Column]:
    """Return a point's contribution to each moment; null if any of its lags is missing."""
    diff, (diff_lag1, diff_lag2) = (
        col("raw_value") - col("back1"),
        _lagged_differences(),
    )
    products = {
        "steps": lit(1.0),
        "near_near": diff_lag1 * diff_lag1,
        "near_far": diff_lag1 * diff_lag2,
        "far_far": diff_lag2 * diff_lag2,
        "near_change": diff_lag1 * diff,
        "far_change": diff_lag2 * diff,
        "change_change": diff * diff,
    }
    is_valid = finite_or_null(
        diff_lag1 * diff_lag1 + diff_lag2 * diff_lag2 + diff * diff
    ).isNotNull()
    return {name: when(is_valid, product) for name, product in products.items()}


def fit_coefficients(moments: DataFrame) -> DataFrame:
    """Solve the normal equations for ``ar1``, ``ar2`` and the residual standard error ``sigma``.

    A constant or overflowing series gets zero coefficients, so its forecast is its last value.
    """
    sum_x1x1, sum_x2x2 = (col(name) * (1 + _RIDGE) for name in ("near_near", "far_far"))
    sum_x1x2 = col("near_far")
    sum_x1y = col("near_change")
    sum_x2y = col("far_change")

    def divide_by_determinant(numerator: Column) -> Column:
        quotient = try_divide(numerator, sum_x1x1 * sum_x2x2 - sum_x1x2 * sum_x1x2)
        return coalesce(finite_or_null(quotient), lit(0.0))

    residual_sum_squares = (
        col("change_change") - col("ar1") * sum_x1y - col("ar2") * sum_x2y
    )
    sigma = sqrt(residual_sum_squares / greatest(col("steps") - 2, lit(1.0)))
    coefficients = {
        "ar1": divide_by_determinant(sum_x1y * sum_x2x2 - sum_x2y * sum_x1x2),
        "ar2": divide_by_determinant(sum_x2y * sum_x1x1 - sum_x1y * sum_x1x2),
    }
    fitted = moments.withColumns(coefficients)
    return fitted.withColumn("sigma", coalesce(finite_or_null(sigma), lit(0.0)))


def with_forecast(points: DataFrame) -> DataFrame:
    """Add ``forecast``, its interval and ``is_anomaly`` to points with lag and model columns."""
    diff_lag1, diff_lag2 = _lagged_differences()
    prediction = col("back1") + col("ar1") * diff_lag1 + col("ar2") * diff_lag2
    forecast = col("forecast")
    margin = BAND_Z_SCORE * col("sigma")
    bounds = {"lower": forecast - margin, "upper": forecast + margin}
    return (
        points.withColumn("forecast", coalesce(finite_or_null(prediction), "back1"))
        .withColumns(
            {
                name: coalesce(finite_or_null(bound), forecast)
                for name, bound in bounds.items()
            }
        )
        .withColumn("is_anomaly", ~col("raw_value").between(col("lower"), col("upper")))
    )


def prepare_backtest_points(measurements: DataFrame, min_points: int = 50) -> DataFrame:
    """Return points with lags and a ``training`` flag, for sensors with at least ``min_points``."""
    points = with_lags(get_sensor_points(measurements)).numbered().rows
    eligible_points = points.filter(col("size") >= min_points)
    return eligible_points.withColumn("training", is_training()).drop(
        "position", "size"
    )


def fit(points: DataFrame) -> DataFrame:
    """Fit one model per sensor from points with lag columns."""
    moment_sums = [F.sum(term).alias(name) for name, term in moment_terms().items()]
    models = fit_coefficients(points.groupBy("sensor_id").agg(*moment_sums))
    return models.select("sensor_id", "ar1", "ar2", "sigma")


def score(points: DataFrame, models: DataFrame) -> DataFrame:
    """Compute one-step-ahead forecasts for points with lag columns, using each sensor's model."""
    scored = with_forecast(points.join(models, "sensor_id"))
    return scored.select(
        "sensor_id", "ts", "raw_value", "forecast", "lower", "upper", "is_anomaly"
    )


def _lagged_differences() -> tuple[Column, Column]:
    return col("back1") - col("back2"), col("back2") - col("back3")
