"""DuckDB reference SQL for the archive queries."""

from rillwatch.plans.common_sql import (
    DECIMAL_PATTERN,
    converted,
    with_coordinates,
    with_knots,
)

_VALUE_COLUMNS = "type, unit, location, raw_value, con_value"
_KEYED_LOG = "FROM measurements WHERE sensor_id IS NOT NULL AND ts IS NOT NULL"

UPSERT_MEASUREMENTS = f"""
SELECT sensor_id, ts, {_VALUE_COLUMNS}
FROM ({_KEYED_LOG} UNION ALL BY NAME FROM archived_measurements)
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC NULLS LAST) = 1
"""

_WITH_CURVES = """
SELECT m.*, c.value AS conversion
FROM archived_measurements m
ASOF LEFT JOIN (FROM archived_parameters WHERE parameter = 'conversion' AND value IS NOT NULL) c
  ON c.sensor_id = m.sensor_id AND m.ts > c.ts
"""

RECALIBRATE_ARCHIVE = f"""
SELECT sensor_id, ts, type, unit, location, raw_value,
       if(status = 'no_curve', con_value, result) AS con_value
FROM ({converted(_WITH_CURVES)})
"""

ARCHIVE_KEY_CONFLICTS = f"""
SELECT sensor_id, ts, count(*) AS writes, count(DISTINCT ({_VALUE_COLUMNS})) AS variants,
       min(seq) AS first_seq, first(raw_value ORDER BY seq) AS first_raw_value,
       max(seq) AS last_seq, last(raw_value ORDER BY seq) AS last_raw_value
{_KEYED_LOG} GROUP BY ALL HAVING writes > 1
"""

ARCHIVE_RECONCILIATION = f"""
WITH log AS (
    SELECT sensor_id, ts, first(({_VALUE_COLUMNS}) ORDER BY seq) AS logged {_KEYED_LOG} GROUP BY ALL
), archive AS (
    SELECT sensor_id, ts, ({_VALUE_COLUMNS}) AS kept FROM archived_measurements
)
SELECT sensor_id, (ts AT TIME ZONE 'UTC')::DATE AS ts_date,
       count(*) FILTER (logged IS NOT DISTINCT FROM kept) AS matching,
       count(logged) FILTER (kept IS NOT NULL AND logged IS DISTINCT FROM kept) AS differing,
       count(*) FILTER (kept IS NULL) AS log_only,
       count(*) FILTER (logged IS NULL) AS archive_only
FROM log FULL JOIN archive USING (sensor_id, ts) GROUP BY ALL
"""

LATEST_MEASUREMENTS = """
SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC) AS recency
FROM archived_measurements QUALIFY recency <= 10
"""

LATEST_ALARMS = rf"""
SELECT sensor_id, ts, recency, message, numbers[1] AS value, numbers[2] AS severity
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC) AS recency,
           [if(regexp_full_match(word, '{DECIMAL_PATTERN}') AND isfinite(TRY_CAST(word AS DOUBLE)),
               TRY_CAST(word AS DOUBLE), NULL) FOR word IN [words.v, words.s]] AS numbers
    FROM (
        SELECT *, regexp_extract(
            message, '^Value (\S*) outside of confidence interval by (\S*)$', ['v', 's']) AS words
        FROM archived_alarms
    )
) WHERE recency <= 3
"""

PARAMETER_HISTORY = """
SELECT sensor_id, parameter, ts, value, row_number() OVER newest_first AS version,
       lag(ts) OVER newest_first AS valid_to,
       lead(ts) OVER newest_first IS NULL
       OR value IS DISTINCT FROM lead(value) OVER newest_first AS changed
FROM archived_parameters
WINDOW newest_first AS (PARTITION BY sensor_id, parameter ORDER BY ts DESC)
"""

ALARM_CONTEXT = """
SELECT a.sensor_id, a.ts, coalesce(p.value, 'UNKNOWN') AS location, count(m.ts) AS points,
       min(m.raw_value) AS min_raw, max(m.raw_value) AS max_raw, avg(m.raw_value) AS mean_raw
FROM archived_alarms a
ASOF LEFT JOIN (FROM archived_parameters WHERE parameter = 'geolocation' AND value IS NOT NULL) p
  ON p.sensor_id = a.sensor_id AND a.ts > p.ts
LEFT JOIN (FROM archived_measurements WHERE isfinite(raw_value)) m
  ON m.sensor_id = a.sensor_id
 AND m.ts BETWEEN a.ts - INTERVAL 15 MINUTE AND a.ts + INTERVAL 15 MINUTE
GROUP BY a.sensor_id, a.ts, p.value
"""

_LATEST_SETTINGS = """
SELECT sensor_id, last(value ORDER BY ts) FILTER (parameter = 'geolocation') AS geolocation,
       last(value ORDER BY ts) FILTER (parameter = 'conversion') AS conversion
FROM archived_parameters GROUP BY ALL
"""

FLEET_STATUS = f"""
WITH measured AS (
    SELECT sensor_id, count(*) AS total, max(ts) AS last_measured,
           count(*) FILTER (con_value = -99 OR con_value IS NULL) AS without_value,
           last(raw_value ORDER BY ts) AS last_raw_value
    FROM archived_measurements GROUP BY ALL
), alarmed AS (
    SELECT sensor_id, count(*) AS raised, max(ts) AS last_alarm FROM archived_alarms GROUP BY ALL
), configured AS ({with_knots(with_coordinates(_LATEST_SETTINGS, "geolocation"), "conversion")})
SELECT sensor_id, coalesce(total, 0) AS measurements, coalesce(without_value, 0) AS unconverted,
       last_measured, last_raw_value, coalesce(raised, 0) AS alarms, last_alarm,
       lat IS NOT NULL AS located, coalesce(valid, false) AS calibrated
FROM measured FULL JOIN alarmed USING (sensor_id) FULL JOIN configured USING (sensor_id)
"""
