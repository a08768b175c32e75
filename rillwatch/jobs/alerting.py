"""Jobs that generate alerts and track their outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from rillwatch import schemas
from rillwatch.functions.times import ALLOWED_LATENESS, HOUR, QUARTER_HOUR, to_micros
from rillwatch.operators.messages import (
    ALERT,
    MEASUREMENT,
    MessageFormat,
    accepted,
    is_rejected,
)
from rillwatch.operators.neighborhood import (
    CORE_COLUMNS,
    EVENT_ORDER,
    DEFAULT_RULE,
    AlertRule,
    find_alerts,
    is_usable,
)
from rillwatch.operators.ordering import keys_of_at_most
from rillwatch.operators.writes import first_write_wins
from rillwatch.sources.datasets import read_parquet
from rillwatch.sources.tables import Table
from rillwatch.sources.topics import get_arrival_order_columns, create_heartbeats
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import ArrivalClock, EventTimeHorizon
from rillwatch.streaming.episodes import sessionize_alerts
from rillwatch.streaming.forecasts import forecast_incrementally
from rillwatch.streaming.inputs import StreamInput, select_input_records
from rillwatch.streaming.neighborhood import (
    detect_outlier_alerts,
    update_moving_averages,
)
from rillwatch.streaming.runs import StreamRun
from rillwatch.streaming.settling import collect_alert_followups
from rillwatch.streaming.state import release_due_rows

# Alerts are emitted well after the measurements that trigger them, so allow more lateness.
ALERT_LATENESS = HOUR


def start_neighborhood_alerts(
    run: StreamRun,
    *,
    measurements: str,
    alerts: str,
    late: str | None = None,
    rule: AlertRule = DEFAULT_RULE,
    lateness: timedelta = ALLOWED_LATENESS,
    order_by_arrival_time: bool = False,
) -> list[StreamingQuery]:
    """Publish an alert when a sensor deviates from its neighbourhood twice, by a growing amount.

    Moving averages are updated in arrival order. A late measurement updates its average but is
    never treated as an outlier, because the outlier pairs around its event time are already final.
    Late measurements are counted and written to ``late`` (default: a checkpoint subfolder). A
    heartbeat after each batch lets consumers distinguish an idle alert topic from a lagging one.
    """

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch, ["measurements"], lateness, run.max_lag)
        decoded, horizon = _decode_batch(batch, clock)
        batch.publish(decoded.filter(clock.is_late()), late or f"{run.checkpoint}/late")
        rows = decoded.select(*CORE_COLUMNS, "arrived_at")
        order_by = ["ts", *get_arrival_order_columns(order_by_arrival_time)]
        with keys_of_at_most(clock.received):
            averaged = update_moving_averages(
                batch, rows, rule, ["arrived_at", "seq", "sensor_id"]
            )
            outliers = averaged.filter(col("is_outlier") & ~clock.is_late()).drop(
                "is_outlier"
            )
            encoded = ALERT.encode(
                detect_outlier_alerts(batch, outliers, horizon, rule, order_by)
            )
        heartbeat = create_heartbeats(
            encoded.sparkSession, max(horizon.after - to_micros(rule.within), 0)
        )
        batch.publish(encoded.unionByName(heartbeat.select(encoded.columns)), alerts)

    return [
        run.consume(
            "alerts", {"measurements": StreamInput(measurements)}, process_batch
        )
    ]


def start_moving_averages(
    run: StreamRun,
    *,
    measurements: str,
    averages: str,
    late: str | None = None,
    rule: AlertRule = DEFAULT_RULE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Add the neighbourhood moving average to each on-time measurement, in event-time order.

    Late rows are counted and written to ``late`` (default: a checkpoint subfolder).
    """

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.cache(batch.rows)
        clock = ArrivalClock(batch, ["measurements"], lateness, run.max_lag)
        horizon = clock.advance(rows, {"late": clock.is_late()})
        batch.publish(rows.filter(clock.is_late()), late or f"{run.checkpoint}/late")
        on_time = rows.filter(is_usable() & ~clock.is_late()).select(
            *CORE_COLUMNS, "arrived_at"
        )
        due_rows = release_due_rows(batch, on_time, horizon)
        batch.publish(
            update_moving_averages(batch, due_rows, rule, EVENT_ORDER), averages
        )

    source = StreamInput(measurements, schemas.MEASUREMENTS)
    return [run.consume("averages", {"measurements": source}, process_batch)]


def start_forecast_alerts(
    run: StreamRun,
    *,
    measurements: str,
    alerts: str,
    late: str | None = None,
    warm_up: int = 20,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Publish an alert when a measurement falls outside its 99% ARIMA prediction interval.

    Each sensor's model is updated with every on-time point and can alert after ``warm_up`` steps.
    Late measurements are counted and written to ``late`` (default: a checkpoint subfolder).
    """

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch, ["measurements"], lateness, run.max_lag)
        decoded, horizon = _decode_batch(batch, clock)
        batch.publish(decoded.filter(clock.is_late()), late or f"{run.checkpoint}/late")
        on_time = decoded.filter(~clock.is_late()).select(schemas.READINGS.names)
        points = first_write_wins(
            release_due_rows(batch, on_time, horizon), ["sensor_id", "ts"]
        )
        anomalies = forecast_incrementally(batch, points, warm_up).filter("is_anomaly")
        batch.publish(
            ALERT.encode(anomalies.withColumnRenamed("raw_value", "value")), alerts
        )

    return [
        run.consume(
            "alerts", {"measurements": StreamInput(measurements)}, process_batch
        )
    ]


def start_alert_episodes(
    run: StreamRun,
    *,
    alerts: str,
    episodes: str,
    late: str | None = None,
    gap: timedelta = QUARTER_HOUR,
    lateness: timedelta = ALERT_LATENESS,
) -> list[StreamingQuery]:
    """Sessionize the alert stream into episodes and append each episode once it closes.

    Late alerts are counted and written to ``late`` (default: a checkpoint subfolder).
    """

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch, ["alerts"], lateness, run.max_lag)
        decoded, horizon = _decode_batch(batch, clock, ALERT)
        batch.publish(decoded.filter(clock.is_late()), late or f"{run.checkpoint}/late")
        closed_episodes = sessionize_alerts(
            batch, decoded.filter(~clock.is_late()), horizon, gap
        )
        batch.publish(closed_episodes, episodes)

    return [run.consume("episodes", {"alerts": StreamInput(alerts)}, process_batch)]


def start_alert_followups(
    run: StreamRun,
    *,
    alerts: str,
    measurements: str,
    followups: str,
    late: str | None = None,
    within: timedelta = QUARTER_HOUR,
    lateness: timedelta = ALERT_LATENESS,
    patience: timedelta = 3 * HOUR,
) -> list[StreamingQuery]:
    """Report for each alert whether and when the sensor returned to its normal band.

    The event-time horizon follows the slower input, unless that input has been idle for longer than
    ``patience``, and never advances past a backlog. Late rows from either input are counted and
    written to ``late`` (default: a checkpoint subfolder).
    """
    inputs = {
        "measurements": StreamInput(measurements, schemas.MEASUREMENTS),
        "alerts": StreamInput(alerts),
    }

    def process_batch(batch: MicroBatch) -> None:
        clock = ArrivalClock(batch, list(inputs), lateness, max(patience, run.max_lag))
        batch_df = batch.cache(batch.rows)
        is_alert = col("input") == "alerts"
        inspected = batch.cache(
            ALERT.inspect(batch_df.filter(is_alert).drop(*MEASUREMENT.columns))
        )
        # Count first to populate both caches; otherwise each side of the union would scan the batch.
        batch.report(inspected, {"undecodable": count_if(is_rejected())})
        rows = batch_df.filter(~is_alert).unionByName(
            inspected, allowMissingColumns=True
        )
        is_valid = col("reason").isNull()
        count_conditions = {"late": is_valid & clock.is_late()}
        horizon = clock.advance(rows, count_conditions)
        batch.publish(
            rows.filter(count_conditions["late"]), late or f"{run.checkpoint}/late"
        )

        on_time = rows.filter(is_valid & ~clock.is_late())
        alerts_df = on_time.filter(is_alert).select("seq", *ALERT.columns)
        measurements_df = select_input_records(
            on_time, "measurements", schemas.MEASUREMENTS
        )
        batch.publish(
            collect_alert_followups(batch, alerts_df, measurements_df, horizon, within),
            followups,
        )

    return [run.consume("followups", inputs, process_batch)]


def backfill_alerts(
    spark: SparkSession,
    *,
    measurements: str,
    alerts: str,
    rule: AlertRule = DEFAULT_RULE,
) -> dict:
    """Apply the neighbourhood rule to stored measurements in event-time order.

    Alerts are written to the ``rows`` and ``json`` (one message per line) tables under ``alerts``.
    A rerun overwrites both. External tools should read the ``json_folders`` in the returned report.
    """
    measurements_df = read_parquet(spark, measurements, schemas.MEASUREMENTS)
    alerts_df = Table(spark, f"{alerts}/rows").replace(
        find_alerts(measurements_df, rule)
    )
    json_table = Table(spark, f"{alerts}/json", file_format="text")
    json_table.replace(alerts_df.select(ALERT.payload))
    unusable_count = measurements_df.filter(~is_usable()).count()
    return {
        "alerts": alerts_df.count(),
        "unusable": unusable_count,
        "json_folders": json_table.folders(),
    }


def _decode_batch(
    batch: MicroBatch, clock: ArrivalClock, message_format: MessageFormat = MEASUREMENT
) -> tuple[DataFrame, EventTimeHorizon]:
    """Return a batch's decoded messages and horizon, reporting undecodable and late counts."""
    inspected = batch.cache(message_format.inspect(batch.rows).drop("payload"))
    count_conditions = {
        "undecodable": is_rejected(),
        "late": col("reason").isNull() & clock.is_late(),
    }
    return accepted(inspected), clock.advance(inspected, count_conditions)
