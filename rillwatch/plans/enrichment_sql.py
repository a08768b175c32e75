"""DuckDB reference SQL for the sensor attribute and enrichment queries."""

from rillwatch.operators.enrichment import DEFAULT_CURVE, DEFAULT_LOCATION
from rillwatch.plans.common_sql import (
    COMPLETE_UPDATES,
    converted,
    metres,
    with_coordinates,
    with_knots,
)
from rillwatch.schemas import ATTRIBUTES


def readings_as_of(readings: str = "readings", updates: str = COMPLETE_UPDATES) -> str:
    """Build SQL for an as-of join of readings to their five attributes.

    ``from_snapshot`` counts the attributes that came from an update with a null ``seq``.
    """
    columns = ", ".join(
        f"max(value) FILTER (parameter = '{n}') AS {n}" for n in ATTRIBUTES
    )
    return f"""
    SELECT seq, sensor_id, ts, raw_value, {columns},
           count(value) FILTER (update_seq IS NULL AND parameter IN {ATTRIBUTES}) AS from_snapshot
    FROM (
        SELECT r.*, u.parameter, u.value, u.seq AS update_seq
        FROM {readings} r LEFT JOIN ({updates}) u ON u.sensor_id = r.sensor_id AND u.ts < r.ts
        QUALIFY 1 = row_number() OVER (
            PARTITION BY r.seq, u.parameter ORDER BY u.ts DESC, u.seq DESC NULLS LAST)
    ) GROUP BY ALL
    """


ENRICH_ASOF = f"SELECT * EXCLUDE (raw_value, from_snapshot) FROM ({readings_as_of()})"

_SNAPSHOT_AND_LOG = rf"""
{COMPLETE_UPDATES}
UNION ALL BY NAME
SELECT sensor_id, parameter, regexp_replace(entry, '@\d+$', '') AS value,
       make_timestamptz(string_split(entry, '@')[-1]::BIGINT * 1000) AS ts
FROM attribute_snapshot WHERE regexp_matches(entry, '@\d{{1,14}}$')
"""

ENRICH_FROM_SNAPSHOT = f"""
SELECT * EXCLUDE (raw_value) FROM ({readings_as_of(updates=_SNAPSHOT_AND_LOG)})
"""

ATTRIBUTE_STATE = f"""
SELECT sensor_id, parameter, ts AS current_ts, value AS current_value,
       lead(ts) OVER newest_first AS previous_ts, lead(value) OVER newest_first AS previous_value
FROM ({COMPLETE_UPDATES})
WINDOW newest_first AS (PARTITION BY sensor_id, parameter ORDER BY seq DESC)
QUALIFY row_number() OVER newest_first = 1
"""

ENRICH_TWO_VERSION = f"""
SELECT seq, sensor_id, ts,
       {", ".join(f"max(value) FILTER (parameter = '{n}') AS {n}" for n in ATTRIBUTES)}
FROM (
    SELECT *, CASE WHEN current_ts < ts THEN current_value
                   WHEN previous_ts < ts THEN previous_value
                   ELSE current_value END AS value
    FROM readings LEFT JOIN ({ATTRIBUTE_STATE}) USING (sensor_id)
) GROUP BY ALL
"""

CALIBRATE_READINGS = f"""
SELECT seq, sensor_id, ts, status, result AS con_value FROM ({converted(readings_as_of())})
"""

_WITH_DEFAULTS = f"""
SELECT seq, sensor_id, raw_value,
       coalesce(r.geolocation, '{DEFAULT_LOCATION}') AS location,
       r.geolocation IS NULL AS default_location,
       coalesce(r.conversion, '{DEFAULT_CURVE}') AS conversion,
       r.conversion IS NULL AS default_curve
FROM ({readings_as_of()}) r
"""

ENRICH_WITH_DEFAULTS = f"""
SELECT seq, sensor_id, location, default_location, result AS con_value, default_curve
FROM ({converted(_WITH_DEFAULTS)})
"""

STALE_ENRICHMENT_AUDIT = f"""
SELECT r.seq, r.sensor_id, r.ts, u.parameter,
       last(u.value ORDER BY u.ts, u.seq) FILTER (u.arrived_at <= r.arrived_at) AS known_value,
       last(u.value ORDER BY u.ts, u.seq) AS final_value,
       last(u.seq ORDER BY u.ts, u.seq) AS update_seq
FROM readings r JOIN ({COMPLETE_UPDATES}) u ON u.sensor_id = r.sensor_id AND u.ts < r.ts
WHERE u.parameter IN {ATTRIBUTES}
GROUP BY ALL HAVING known_value IS DISTINCT FROM final_value
"""

REFRESH_ATTRIBUTE_SNAPSHOT = f"""
SELECT sensor_id, parameter, coalesce(newest, entry) AS entry
FROM attribute_snapshot FULL JOIN (
    SELECT sensor_id, parameter, last(value || '@' || epoch_us(ts) // 1000 ORDER BY seq) AS newest
    FROM ({COMPLETE_UPDATES}) GROUP BY ALL
) USING (sensor_id, parameter)
"""

PARSE_CURVES = f"""
SELECT seq, sensor_id, xs, ys, valid
FROM ({with_knots("FROM attribute_updates WHERE parameter = 'conversion'", "value")})
"""

POSITIONS = with_coordinates(
    "FROM attribute_updates WHERE parameter = 'geolocation'", "value"
)

SENSOR_RELOCATIONS = f"""
WITH placed AS (
    FROM ({POSITIONS}) WHERE lat IS NOT NULL AND sensor_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY sensor_id, ts)
), moves AS (
    SELECT sensor_id, ts, lag(lat) OVER in_time AS from_lat, lag(lon) OVER in_time AS from_lon,
           lat AS to_lat, lon AS to_lon
    FROM placed WINDOW in_time AS (PARTITION BY sensor_id ORDER BY ts)
)
SELECT *, {metres("from_", "to_")} AS metres FROM moves WHERE from_lat IS NOT NULL AND metres > 100
"""
