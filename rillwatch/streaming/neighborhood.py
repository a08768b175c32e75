"""Streaming implementation of the neighborhood alert rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from rillwatch.functions.times import shift_time
from rillwatch.operators.neighborhood import (
    NEIGHBORHOOD_KEY,
    AlertRule,
    build_escalation_alerts,
    find_outlier_pairs,
    with_deviation,
)
from rillwatch.streaming.batches import MicroBatch
from rillwatch.streaming.clocks import EventTimeHorizon
from rillwatch.streaming.state import KeyedState, buffer_until_due


def update_moving_averages(
    batch: MicroBatch, measurements: DataFrame, rule: AlertRule, order_by: Sequence[str]
) -> DataFrame:
    """Add ``average``, ``deviation`` and ``is_outlier``, continuing from the stored averages.

    A moving average starts at its first value, so the stored average is prepended as a seed row.
    """
    state = KeyedState(batch, "averages", NEIGHBORHOOD_KEY)
    seeds = state.read(
        measurements.select(*NEIGHBORHOOD_KEY, "raw_value").schema, measurements
    )
    if batch.number:
        # Hot-key detection, the trial passes over hot-key slices and the fold all read the seeds.
        seeds = batch.cache(seeds)
    seeded = measurements.withColumn("is_new", lit(True)).unionByName(
        seeds.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    order_by = ["is_new", *order_by]
    averaged = batch.cache(with_deviation(seeded, rule, order_by))
    last_average = max_by("average", struct(*order_by)).alias("raw_value")
    state.write(averaged.groupBy(*NEIGHBORHOOD_KEY).agg(last_average))
    # A reader running concurrently with this write would recompute the fold on other executors.
    batch.await_writes()
    return averaged.filter("is_new").drop("is_new")


def detect_outlier_alerts(
    batch: MicroBatch,
    outliers: DataFrame,
    horizon: EventTimeHorizon,
    rule: AlertRule,
    order_by: Sequence[str],
) -> DataFrame:
    """Return alerts for the pairs of on-time outliers completed in this batch.

    An outlier is buffered for as long as it could start a pair. A pair is complete once the horizon
    has passed its second outlier.
    """
    buffered = buffer_until_due(
        batch, "outliers", outliers, shift_time("ts", rule.within), horizon
    )
    pairs = find_outlier_pairs(
        buffered.filter(horizon.has_passed("ts")), rule, order_by
    )
    return build_escalation_alerts(pairs.filter(~horizon.had_passed("second.ts")), rule)
