"""Report a deployment's performance in each phase of a load or fault test.

A test adds or removes workers, so a *phase* is a run of consecutive minutes in which a
deployment's worker count is constant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from rillwatch.functions.times import MINUTE, to_epoch
from rillwatch.operators.metrics import (
    instant_values,
    is_series_of,
    label,
    series_rates,
)

WORKERS_METRIC = "coordinator_workers"
MESSAGES_METRIC = "broker_messages_in"
# Maps each report column to its source metric, required labels and per-minute aggregate function.
REPORT_METRICS = {
    "input_rate": (MESSAGES_METRIC, {"topic": "raw"}, F.sum),
    "output_rate": (MESSAGES_METRIC, {"topic": "rich"}, F.sum),
    "latency_p95": (
        "operator_latency",
        {"quantile": "0.95", "operator_id": "sink"},
        avg,
    ),
    "cpu_load": ("worker_cpu_load", {}, avg),
    "backpressure": ("task_backpressured", {}, avg),
}


def build_phase_report(samples: DataFrame) -> DataFrame:
    """Return one row per phase, averaging each of ``REPORT_METRICS`` over the minutes with data.

    Minutes without a worker count are excluded. Samples are aggregated to one row per deployment
    and minute before the gaps-and-islands window that identifies the phases.
    """
    gauges = sorted(
        {WORKERS_METRIC, *(metric for metric, *_ in REPORT_METRICS.values())}
        - {MESSAGES_METRIC}
    )
    metric_values = instant_values(samples, gauges).unionByName(
        series_rates(samples, [MESSAGES_METRIC])
    )
    per_minute_aggs = [
        agg_func(when(is_series_of(metric, labels), col("value"))).alias(name)
        for name, (metric, labels, agg_func) in {
            "workers": (WORKERS_METRIC, {}, F.max),
            **REPORT_METRICS,
        }.items()
    ]
    row_number = F.row_number().over(
        Window.partitionBy("namespace", "workers").orderBy("step")
    )
    return (
        metric_values.groupBy(label("namespace").alias("namespace"), "step")
        .agg(*per_minute_aggs)
        .filter(col("workers").isNotNull())
        .withColumn("run", to_epoch("step", MINUTE) - row_number)
        .groupBy("namespace", "workers", "run")
        .agg(
            F.min("step").alias("phase_start"),
            count("*").alias("minutes"),
            *(avg(name).alias(name) for name in REPORT_METRICS),
        )
        .select("namespace", "phase_start", "minutes", "workers", *REPORT_METRICS)
    )
