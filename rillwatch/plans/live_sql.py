"""DuckDB SQL for the final output of the streaming jobs that consume typed logs."""

from rillwatch.plans.common_sql import (
    COMPLETE_UPDATES,
    IS_ON_TIME,
    IS_USABLE,
    with_moving_average,
)
from rillwatch.plans.enrichment_sql import readings_as_of

STREAM_ENRICH_ASOF = f"""
SELECT * EXCLUDE (raw_value, from_snapshot)
FROM ({readings_as_of(f"(FROM readings WHERE {IS_ON_TIME})", f"{COMPLETE_UPDATES} AND {IS_ON_TIME}")})
"""

STREAM_EWMA = f"""
SELECT seq, sensor_id, ts, grid_cell, type, raw_value, average
FROM ({with_moving_average(f"{IS_USABLE} AND {IS_ON_TIME}")})
"""

STREAM_TAP_COUNTERS = f"""
SELECT count(*) AS total_rows, count(*) FILTER (sensor_id IS NULL OR ts IS NULL) AS missing_key,
       count(*) FILTER (NOT isfinite(raw_value)) AS non_finite,
       count(*) FILTER (grid_cell = 999) AS unlocated,
       count(*) FILTER (con_value = -99) AS unconverted,
       count(*) FILTER (NOT {IS_ON_TIME}) AS late, min(ts) AS min_ts, max(ts) AS max_ts
FROM measurements
"""

STREAM_DEDUPLICATE = f"""
SELECT sensor_id, ts, seq, raw_value, con_value
FROM measurements WHERE sensor_id IS NOT NULL AND {IS_ON_TIME}
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY arrived_at, seq) = 1
"""

STREAM_CELL_WINDOWS = f"""
SELECT grid_cell, type, window_start, count(*) AS points, count(DISTINCT sensor_id) AS sensors,
       min(raw_value) AS min_raw, max(raw_value) AS max_raw, avg(raw_value) AS mean_raw
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM measurements WHERE {IS_USABLE} AND type IS NOT NULL AND {IS_ON_TIME}
) GROUP BY ALL
"""

STREAM_SILENT_SENSORS = f"""
SELECT sensor_id, ts AS last_seen, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS resumed_at
FROM (SELECT DISTINCT sensor_id, ts FROM measurements WHERE sensor_id IS NOT NULL AND {IS_ON_TIME})
QUALIFY coalesce(resumed_at, max(ts) OVER ()) > ts + INTERVAL 90 MINUTE
"""
