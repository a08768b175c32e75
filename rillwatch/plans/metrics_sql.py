"""DuckDB SQL for the queries over metric samples."""

_NAMED_SERIES = """
SELECT *, coalesce(array_to_string(
    [l.key || '=' || l.value FOR l IN list_sort(map_entries(labels)) IF l.value <> ''], ','
), '') AS series
FROM metric_samples
"""


def _samples_at_steps(lookback_minutes: int) -> str:
    """Build SQL that assigns deduplicated finite samples to one-minute evaluation steps.

    A sample appears at every step whose lookback window contains it.
    """
    return f"""
    FROM (
        SELECT *, time_bucket(INTERVAL 1 MINUTE, ts)
                  + to_minutes(unnest(range({lookback_minutes + 1}))) AS step
        FROM (
            SELECT metric, series, ts, any_value(labels) AS labels, max(value) AS value
            FROM ({_NAMED_SERIES}) WHERE isfinite(value) GROUP BY metric, series, ts
        )
    ) WHERE ts <= step AND ts > step - INTERVAL {lookback_minutes} MINUTE
    """


_INSTANT_VECTORS = f"{_samples_at_steps(5)} QUALIFY ts = max(ts) OVER (PARTITION BY metric, series, step)"

GAUGE_SERIES = f"""
SELECT metric AS panel, series, step, value FROM ({_INSTANT_VECTORS})
WHERE metric IN ('coordinator_workers', 'coordinator_jobs', 'coordinator_cpu_load',
                 'worker_cpu_load')
"""

HEAP_USAGE_RATIO = f"""
SELECT replace(a.metric, '_used', '') AS panel, series, step, a.value / nullif(b.value, 0) AS value
FROM ({_INSTANT_VECTORS}) a JOIN ({_INSTANT_VECTORS}) b USING (series, step)
WHERE a.metric IN ('worker_heap_used', 'coordinator_heap_used')
  AND b.metric = replace(a.metric, '_used', '_committed')
"""

METRIC_LABEL_AVERAGES = f"""
WITH instant AS ({_INSTANT_VECTORS}), latency AS (FROM instant WHERE metric = 'operator_latency')
SELECT panel, coalesce(label, '') AS series, step, avg(value) AS value FROM (
    SELECT 'latency_p95' AS panel, labels['operator_id'] AS label, step, value
    FROM latency WHERE labels['quantile'] = '0.95'
    UNION ALL
    SELECT 'end_to_end_p95', 'sink', step, value
    FROM latency WHERE labels['quantile'] = '0.95' AND labels['operator_id'] = 'sink'
    UNION ALL
    SELECT 'latency_by_quantile', labels['quantile'], step, value FROM latency
    UNION ALL
    SELECT 'backpressure', labels['task_name'], step, value
    FROM instant WHERE metric = 'task_backpressured'
) GROUP BY ALL
"""

_COUNTER_RANGES = f"""
WITH counters(metric, grouped_by) AS (
    VALUES ('broker_messages_in', 'topic'), ('broker_bytes_in', 'topic'),
           ('task_records_in', 'job_name'), ('operator_records_out', 'operator_name')
), gains AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, series, step ORDER BY ts) AS earlier,
           epoch_us(ts) - epoch_us(step) AS instant
    FROM ({_samples_at_steps(2)}) JOIN counters USING (metric)
), ranges AS (
    SELECT metric, series, step, coalesce(any_value(labels[grouped_by]), '') AS label,
           any_value(labels) AS labels,
           sum(if(value < earlier, value, value - earlier)) AS increase,
           first(value ORDER BY ts) AS opening,
           (max(instant) - min(instant)) / 1e6 AS span, span / (count(*) - 1) AS gap,
           (min(instant) + 120e6) / 1e6 AS full_lead, -max(instant) / 1e6 AS full_tail
    FROM gains GROUP BY metric, series, step HAVING count(*) >= 2
), edges AS (
    SELECT *, if(full_tail >= 1.1 * gap, gap / 2, full_tail) AS tail,
           least(if(full_lead >= 1.1 * gap, gap / 2, full_lead),
                 if(increase > 0 AND opening >= 0, span * opening / increase, NULL)) AS lead
    FROM ranges
)
"""

COUNTER_RATES = f"""
{_COUNTER_RANGES}
SELECT metric AS panel, label AS series, step,
       sum(increase * (span + lead + tail) / span / 120) AS value
FROM edges GROUP BY metric, label, step
"""

DASHBOARD_JOB = f"""
SELECT panel, series, time_bucket(INTERVAL 30 MINUTE, step) AS view_start, count(*) AS points,
       avg(value) AS mean_value, max(value) AS max_value, last(value ORDER BY step) AS last_value
FROM (
    ({GAUGE_SERIES}) UNION ALL ({HEAP_USAGE_RATIO})
    UNION ALL ({COUNTER_RATES}) UNION ALL ({METRIC_LABEL_AVERAGES})
) WHERE value IS NOT NULL GROUP BY ALL
"""

MISSING_WORKERS_JOB = f"""
WITH samples AS (
    SELECT *, coalesce(labels['namespace'], '') AS namespace, epoch(ts) AS instant FROM ({_NAMED_SERIES})
), ticks AS (
    SELECT namespace,
           unnest(range(ceil(min(instant))::BIGINT, floor(max(instant))::BIGINT + 1)) AS tick
    FROM samples GROUP BY namespace
), present AS (
    SELECT namespace, series, ceil(instant)::BIGINT + unnest(range(300)) AS tick
    FROM samples WHERE metric = 'worker_cpu_time'
), short AS (
    SELECT namespace, tick, count(DISTINCT series) AS workers,
           tick - row_number() OVER (PARTITION BY namespace ORDER BY tick) AS run
    FROM ticks LEFT JOIN present USING (namespace, tick)
    GROUP BY namespace, tick HAVING workers < 2
)
SELECT namespace, to_timestamp(min(tick)) AS pending_at, to_timestamp(min(tick) + 60) AS fired_at,
       to_timestamp(max(tick)) AS last_at, min(workers) AS fewest
FROM short GROUP BY namespace, run HAVING max(tick) >= min(tick) + 60
"""

FAULT_TEST_REPORT_JOB = f"""
{_COUNTER_RANGES}, figures AS (
    SELECT metric, labels, step, increase * (span + lead + tail) / span / 120 AS value FROM edges
    UNION ALL SELECT metric, labels, step, value FROM ({_INSTANT_VECTORS})
    WHERE metric <> 'broker_messages_in'
), minutes AS (
    SELECT coalesce(labels['namespace'], '') AS namespace, step,
        max(value) FILTER (metric = 'coordinator_workers') AS workers,
        sum(value) FILTER (metric = 'broker_messages_in' AND labels['topic'] = 'raw') AS taken,
        sum(value) FILTER (metric = 'broker_messages_in' AND labels['topic'] = 'rich') AS given,
        avg(value) FILTER (metric = 'operator_latency' AND labels['quantile'] = '0.95'
                           AND labels['operator_id'] = 'sink') AS latency,
        avg(value) FILTER (metric = 'worker_cpu_load') AS cpu,
        avg(value) FILTER (metric = 'task_backpressured') AS pressure
    FROM figures GROUP BY ALL HAVING workers IS NOT NULL
), changes AS (
    SELECT *, lag((step, workers)) OVER (PARTITION BY namespace ORDER BY step)
              IS DISTINCT FROM (step - INTERVAL 1 MINUTE, workers) AS begins
    FROM minutes
)
SELECT namespace, phase_start, count(*) AS minutes, workers, avg(taken) AS input_rate,
       avg(given) AS output_rate, avg(latency) AS latency_p95, avg(cpu) AS cpu_load,
       avg(pressure) AS backpressure
FROM (
    SELECT *, max(step) FILTER (begins) OVER (PARTITION BY namespace ORDER BY step) AS phase_start
    FROM changes
) GROUP BY ALL
"""
