"""DuckDB SQL for the exact aggregations and the per-sensor time series queries."""

from rillwatch.plans.common_sql import IS_USABLE

SENSOR_POINTS = f"""
FROM measurements WHERE {IS_USABLE} QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, ts)
"""

MEASUREMENT_ROLLUP = f"""
SELECT CASE grouping(grid_cell, hour_start)
           WHEN 0 THEN 'cell_hour' WHEN 1 THEN 'cell' ELSE 'type' END AS grain,
       type, grid_cell, hour_start, count(*) AS points, count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (isfinite(con_value) AND con_value <> -99) AS converted,
       min(raw_value) AS min_raw, max(raw_value) AS max_raw, avg(raw_value) AS mean_raw
FROM (
    SELECT * REPLACE (coalesce(type, 'UNKNOWN') AS type),
           time_bucket(INTERVAL 1 HOUR, ts) AS hour_start
    FROM ({SENSOR_POINTS})
) GROUP BY type, ROLLUP (grid_cell, hour_start)
"""

RESAMPLE_MEASUREMENTS = f"""
WITH points AS (
    SELECT sensor_id, ts, raw_value, lead(ts) OVER in_time AS next_ts,
           lead(raw_value) OVER in_time AS next_value
    FROM ({SENSOR_POINTS}) WINDOW in_time AS (PARTITION BY sensor_id ORDER BY ts)
), bridged AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, ts), next_ts, INTERVAL 5 MINUTE)) AS tick
    FROM points WHERE next_ts <= ts + INTERVAL 30 MINUTE
)
SELECT sensor_id, ts AS grid_ts, raw_value AS value, false AS interpolated
FROM points WHERE ts = time_bucket(INTERVAL 5 MINUTE, ts)
UNION ALL
SELECT sensor_id, tick,
       raw_value + (next_value - raw_value) * epoch(tick - ts) / epoch(next_ts - ts), true
FROM bridged WHERE tick > ts
"""

STUCK_SENSORS = f"""
SELECT sensor_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points, raw_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts)
              - row_number() OVER (PARTITION BY sensor_id, raw_value ORDER BY ts) AS run
    FROM ({SENSOR_POINTS})
) GROUP BY sensor_id, raw_value, run HAVING points >= 6 AND last_ts >= first_ts + INTERVAL 1 HOUR
"""

LATE_ARRIVAL_AUDIT = """
SELECT *, (epoch_us(watermark) - epoch_us(ts)) // 1000 AS behind_ms
FROM (
    SELECT seq, sensor_id, ts,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 60 SECOND AS watermark
    FROM measurements
) WHERE ts < watermark
"""
