"""Jobs that monitor the sensor fleet and the platform itself."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillwatch import schemas
from rillwatch.functions.numbers import is_finite
from rillwatch.functions.times import ALLOWED_LATENESS, MINUTE, QUARTER_HOUR
from rillwatch.operators import metrics, summaries
from rillwatch.operators.messages import MEASUREMENT
from rillwatch.operators.outages import (
    merge_spans,
    build_presence_spans,
    recompute_outages,
)
from rillwatch.operators.phases import build_phase_report
from rillwatch.operators.writes import has_non_null_key
from rillwatch.sources.datasets import read_parquet
from rillwatch.sources.tables import PrimaryKeyTable, Table
from rillwatch.sources.topics import is_heartbeat
from rillwatch.streaming import aggregates
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import ArrivalClock
from rillwatch.streaming.inputs import StreamInput
from rillwatch.streaming.runs import StreamRun
from rillwatch.streaming.settling import cell_windows
from rillwatch.streaming.silences import MAX_SILENCE, detect_silences


def build_dashboard(
    spark: SparkSession,
    *,
    samples: str,
    points: str,
    views: str,
    step: timedelta = MINUTE,
) -> dict[str, int]:
    """Compute the performance dashboard from stored metric samples.

    The data points for all panels are written to ``points``, and half-hour summaries to ``views``.
    A rerun overwrites both tables.
    """
    samples_df = read_parquet(spark, samples, schemas.METRIC_SAMPLES)
    points_df = Table(spark, points).replace(metrics.dashboard_points(samples_df, step))
    Table(spark, views).replace(metrics.view_summaries(points_df))
    return {
        "points": points_df.count(),
        "ignored_samples": samples_df.filter(~is_finite("value")).count(),
    }


def report_fault_tests(
    spark: SparkSession, *, samples: str, report: str
) -> dict[str, int]:
    """Report load, throughput, latency, CPU and backpressure per phase of each deployment's run.

    A new phase begins whenever the worker count changes. A rerun overwrites the report.
    """
    phases = build_phase_report(read_parquet(spark, samples, schemas.METRIC_SAMPLES))
    return {"phases": Table(spark, report).replace(phases).count()}


def build_rollup(
    spark: SparkSession, *, measurements: str, summary: str
) -> dict[str, int]:
    """Roll up a stored measurement log by type, cell and hour. A rerun overwrites the summary."""
    rollup = summaries.rollup(read_parquet(spark, measurements, schemas.MEASUREMENTS))
    return {"groups": Table(spark, summary).replace(rollup).count()}


def sketch_sensors(
    spark: SparkSession, *, measurements: str, sketches: str
) -> dict[str, int]:
    """Write a distinct-count sketch of reporting sensors per type and hour, mergeable over any period."""
    measurements_df = read_parquet(spark, measurements, schemas.MEASUREMENTS)
    sketches_df = Table(spark, sketches).replace(
        summaries.hourly_sensor_sketches(measurements_df)
    )
    return {"sketches": sketches_df.count()}


def start_worker_watch(
    run: StreamRun,
    *,
    samples: str,
    outages: str,
    minimum: int = 2,
    hold: timedelta = MINUTE,
) -> list[StreamingQuery]:
    """Maintain a table of outages, when a deployment had fewer than ``minimum`` reporting workers.

    An outage is inserted once it has lasted ``hold`` and is updated while it continues. There is no
    lateness limit: the state holds each worker's presence spans, so late samples correct the table.
    """
    table = PrimaryKeyTable(run.spark, outages, ["namespace", "pending_at"])
    table.create(schemas.OUTAGES)

    def process_batch(batch: MicroBatch) -> None:
        new_spans = batch.cache(build_presence_spans(batch.rows))
        batch.carry("spans", new_spans, merge_spans)
        previous_spans = batch.carried("spans", new_spans.schema)
        table.upsert(
            *recompute_outages(table.read(), previous_spans, new_spans, minimum, hold)
        )

    stream = run.subscribe("samples", samples, schemas.METRIC_SAMPLES)
    return [run.each_batch("outages", stream, process_batch)]


def start_silence_watch(
    run: StreamRun,
    *,
    measurements: str,
    silences: str,
    late: str | None = None,
    limit: timedelta = MAX_SILENCE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Maintain a table of sensor inactivity periods, with a null ``resumed_at`` for ongoing ones.

    Only heartbeats and on-time rows with a sensor ID and timestamp advance the clock. Late rows are
    counted and written to ``late`` (default: a checkpoint subfolder).
    """
    table = PrimaryKeyTable(
        run.spark, silences, ["sensor_id", "last_seen"], time="last_seen"
    )

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.cache(batch.rows)
        clock = ArrivalClock(batch, ["measurements"], lateness, run.max_lag)
        is_activity = has_non_null_key(["sensor_id", "ts"]) & ~clock.is_late()
        horizon = clock.advance(
            rows, {"late": clock.is_late()}, by=is_activity | is_heartbeat()
        )
        batch.publish(rows.filter(clock.is_late()), late or f"{run.checkpoint}/late")
        table.upsert(
            batch.cache(
                detect_silences(batch, rows.filter(is_activity), horizon, limit)
            )
        )

    source = StreamInput(measurements, schemas.MEASUREMENTS)
    return [run.consume("silences", {"measurements": source}, process_batch)]


def start_cell_windows(
    run: StreamRun,
    *,
    measurements: str,
    windows: str,
    late: str | None = None,
    length: timedelta = QUARTER_HOUR,
    slide: timedelta = timedelta(minutes=5),
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Append sliding-window statistics per neighbourhood, for a map of current conditions.

    Late rows are counted and written to ``late`` (default: a checkpoint subfolder).
    """

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.cache(batch.rows)
        clock = ArrivalClock(batch, ["measurements"], lateness, run.max_lag)
        horizon = clock.advance(rows, {"late": clock.is_late()})
        batch.publish(rows.filter(clock.is_late()), late or f"{run.checkpoint}/late")
        closed_windows = cell_windows(
            batch, rows.filter(~clock.is_late()), horizon, length, slide
        )
        batch.publish(closed_windows, windows)

    source = StreamInput(measurements, schemas.MEASUREMENTS)
    return [run.consume("windows", {"measurements": source}, process_batch)]


def start_current_values(
    run: StreamRun, *, measurements: str, values: str
) -> list[StreamingQuery]:
    """Maintain a table of each sensor's latest measurement from the measurement topic."""
    decoded = MEASUREMENT.decode(run.subscribe("measurements", measurements))
    return [
        _start_totals_upsert(
            run, "values", aggregates.current_values(decoded), values, "sensor_id"
        )
    ]


def start_arrival_delays(
    run: StreamRun,
    *,
    measurements: str,
    delays: str,
    lateness: timedelta = ALLOWED_LATENESS,
    lag: timedelta = aggregates.PARTITION_LAG,
) -> list[StreamingQuery]:
    """Maintain a table of hourly measurement arrival delays, for tuning the allowed lateness."""
    stream = run.subscribe("measurements", measurements, schemas.MEASUREMENTS)
    hourly_delays = aggregates.arrival_delays(stream, lateness, lag)
    return [_start_totals_upsert(run, "delays", hourly_delays, delays, "hour_start")]


def _start_totals_upsert(
    run: StreamRun, query_name: str, totals: DataFrame, path: str, key: str
) -> StreamingQuery:
    """Upsert running totals. These are full values rather than deltas, so replays are idempotent."""
    table = PrimaryKeyTable(run.spark, path, [key])
    return run.each_batch(
        query_name, totals, lambda batch: table.upsert(batch.rows), mode="update"
    )
