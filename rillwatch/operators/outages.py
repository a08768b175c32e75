"""Outage detection: a deployment has an outage when too few of its workers report.

The rule is defined per second but evaluated on *spans* of seconds, so the cost scales with the
number of samples rather than the time range. A span has ``namespace, worker, first, last`` and
means that the worker was present for that whole interval. A span with a null worker is the
deployment's observation period.

Samples are aggregated into spans before any shuffle. The windows then see at most one row per
worker per five minutes, or one per second in which a deployment's worker count changed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    try_element_at,
)

from rillwatch.functions.times import MINUTE, SECOND, ceil_time, to_epoch
from rillwatch.operators.metrics import LOOKBACK, label_set

WORKER_METRIC = "worker_cpu_time"


def build_presence_spans(samples: DataFrame, metric: str = WORKER_METRIC) -> DataFrame:
    """Build spans from ``samples``. A worker is present for ``LOOKBACK`` after each sample."""
    namespace = coalesce(try_element_at("labels", lit("namespace")), lit(""))
    samples = samples.withColumn("namespace", namespace)
    epoch_second = to_epoch(ceil_time("ts", SECOND), SECOND)
    observation_spans = samples.groupBy(
        "namespace", lit(None).cast("string").alias("worker")
    ).agg(
        F.min(epoch_second).alias("first"), F.max(to_epoch("ts", SECOND)).alias("last")
    )
    # Samples within one lookback period always overlap, so each period yields a single span.
    worker_spans = (
        samples.filter(col("metric") == metric)
        .withColumn("worker", to_json(label_set("labels")))
        .groupBy("namespace", "worker", to_epoch("ts", LOOKBACK))
        .agg(
            F.min(epoch_second).alias("first"),
            (F.max(epoch_second) + LOOKBACK // SECOND - 1).alias("last"),
        )
    )
    return observation_spans.unionByName(worker_spans.select(observation_spans.columns))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each worker's overlapping or adjacent spans. Input order does not matter."""
    window = Window.partitionBy("namespace", "worker").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = col("worker").isNotNull() & (col("first") > max_previous_end + 1)
    return (
        spans.withColumn("after_break", follows_gap)
        .withColumn("breaks", count_if("after_break").over(window))
        .groupBy("namespace", "worker", "breaks")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("breaks")
    )


def recompute_outages(
    existing_outages: DataFrame,
    existing_spans: DataFrame,
    new_spans: DataFrame,
    min_workers: int = 2,
    min_duration: timedelta = MINUTE,
) -> tuple[DataFrame, DataFrame]:
    """Return the outages recomputed for ``new_spans`` and the ``existing_outages`` they replace.

    Only deployments with new spans are recomputed, starting from the first affected second, or
    from the start of an outage already in progress at that point.
    """
    is_observation = col("worker").isNull()
    observed_until = (
        existing_spans.filter(is_observation)
        .groupBy("namespace")
        .agg(F.max("last").alias("end"))
    )
    affected_since = least(F.min("first"), F.min("end")) - min_duration // SECOND - 1
    affected = new_spans.join(observed_until, "namespace", "left").groupBy("namespace")
    affected = affected.agg(affected_since.alias("since"))
    stale_outages = existing_outages.join(affected, "namespace").filter(
        to_epoch("last_at", SECOND) >= col("since")
    )
    start_times = affected.union(
        stale_outages.select("namespace", to_epoch("pending_at", SECOND))
    )
    recent_spans = (
        existing_spans.unionByName(new_spans)
        .join(
            start_times.groupBy("namespace").agg(F.min("since").alias("since")),
            "namespace",
        )
        .filter(is_observation | (col("last") >= col("since")))
        .withColumn("first", greatest("first", "since"))
    )
    return find_outages(
        merge_spans(recent_spans), min_workers, min_duration
    ), stale_outages.drop("since")


def find_outages(
    merged_spans: DataFrame, min_workers: int = 2, min_duration: timedelta = MINUTE
) -> DataFrame:
    """Find periods of at least ``min_duration`` with fewer than ``min_workers`` workers."""

    def build_event(epoch_second: Column, delta: int) -> Column:
        return struct(epoch_second.alias("second"), lit(delta).alias("amount"))

    span_events = array(build_event(col("first"), 1), build_event(col("last") + 1, -1))
    is_worker = col("worker").isNotNull().cast("int")
    deltas = (
        merged_spans.select("namespace", "worker", inline(span_events))
        .groupBy("namespace", "second")
        .agg(
            F.sum(col("amount") * is_worker).alias("workers"),
            F.sum(col("amount") * (1 - is_worker)).alias("observed"),
        )
    )

    window = Window.partitionBy("namespace").orderBy("second")
    is_below_minimum = (col("observed") > 0) & (col("workers") < min_workers)
    runs = (
        deltas.withColumns(
            {name: F.sum(name).over(window) for name in ("workers", "observed")}
        )
        .withColumn("last", lead("second").over(window) - 1)
        .withColumn("run", count_if(~is_below_minimum).over(window))
        .filter(is_below_minimum)
        .groupBy("namespace", "run")
        .agg(
            F.min("second").alias("first"),
            F.max("last").alias("last"),
            F.min("workers").alias("fewest"),
        )
    )
    fired_at = col("first") + min_duration // SECOND
    return runs.filter(col("last") >= fired_at).select(
        "namespace",
        timestamp_seconds("first").alias("pending_at"),
        timestamp_seconds(fired_at).alias("fired_at"),
        timestamp_seconds("last").alias("last_at"),
        "fewest",
    )
