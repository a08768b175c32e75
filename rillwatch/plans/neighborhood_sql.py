"""DuckDB SQL for the queries that compare sensors with their neighbours."""

from rillwatch.plans.common_sql import (
    IN_NEIGHBORHOOD,
    IS_USABLE,
    with_moving_average,
    metres,
    with_coordinates,
)

NEIGHBORHOOD_EWMA = f"""
SELECT seq, sensor_id, ts, grid_cell, type, raw_value, average, deviation > 10 AS is_outlier
FROM ({with_moving_average(IS_USABLE)})
"""

_PAIRS = f"""
SELECT *, lead(seq) OVER in_time AS second_seq, lead(ts) OVER in_time AS second_ts,
       lead(deviation) OVER in_time AS second_deviation
FROM ({with_moving_average(IS_USABLE)}) WHERE deviation > 10
WINDOW in_time AS (PARTITION BY sensor_id ORDER BY ts, seq)
QUALIFY second_ts < ts + INTERVAL 15 MINUTE
"""

OUTLIER_PAIRS = f"""
SELECT sensor_id, seq AS first_seq, ts AS first_ts, deviation AS first_deviation,
       second_seq, second_ts, second_deviation, second_deviation > deviation AS escalates
FROM ({_PAIRS})
"""

NEIGHBORHOOD_BACKFILL_JOB = f"""
SELECT seq, sensor_id, ts, raw_value AS value, average - 10 AS lower, average + 10 AS upper
FROM ({_PAIRS}) WHERE second_deviation > deviation
"""

TOP_DEVIATING_SENSORS = f"""
SELECT type, row_number() OVER (
           PARTITION BY type ORDER BY outlier_share DESC, outliers DESC, sensor_id) AS place,
       * EXCLUDE (type)
FROM (
    SELECT type, sensor_id, count(*) AS points, count(*) FILTER (deviation > 10) AS outliers,
           outliers / points AS outlier_share, max(deviation) AS max_deviation
    FROM ({with_moving_average(IN_NEIGHBORHOOD)}) GROUP BY type, sensor_id HAVING outliers > 0
) QUALIFY place <= 20
"""

_AVERAGES_BY_WEIGHT = " UNION ALL ".join(
    f"SELECT {weight}::DOUBLE AS weight, * FROM ({with_moving_average(IS_USABLE, weight)})"
    for weight in (0.05, 0.1, 0.2)
)

ALERT_THRESHOLD_SWEEP = f"""
WITH settings AS (
    SELECT *, unnest([5, 15, 30])::BIGINT AS within_minutes FROM (
        SELECT *, unnest([5, 10, 20])::BIGINT AS threshold FROM (
            SELECT unnest([0.05, 0.1, 0.2])::DOUBLE AS weight))
), found AS (
    SELECT s.*, sensor_id, lead(ts) OVER in_time < ts + to_minutes(within_minutes) AS paired,
           paired AND lead(deviation) OVER in_time > deviation AS alerted
    FROM settings s LEFT JOIN ({_AVERAGES_BY_WEIGHT}) m
      ON m.weight = s.weight AND deviation > threshold
    WINDOW in_time AS (PARTITION BY s.weight, threshold, within_minutes, sensor_id ORDER BY ts, seq)
)
SELECT weight, threshold, within_minutes, count(sensor_id) AS outliers,
       count(*) FILTER (paired) AS pairs, count(*) FILTER (alerted) AS alerts,
       count(DISTINCT sensor_id) FILTER (alerted) AS alerted_sensors
FROM found GROUP BY ALL
"""

AREA_WIDE_EVENTS = f"""
SELECT *, if(outlier_sensors >= 2 AND outlier_sensors > sensors / 2, 'area', 'local') AS extent
FROM (
    SELECT grid_cell, type, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
           count(DISTINCT sensor_id) AS sensors,
           count(DISTINCT sensor_id) FILTER (deviation > 10) AS outlier_sensors,
           max(deviation) AS max_deviation
    FROM ({with_moving_average(IN_NEIGHBORHOOD)}) GROUP BY ALL
) WHERE outlier_sensors > 0
"""

PEER_COMPARISON = f"""
SELECT *, count(*) OVER the_others AS peers, avg(own_mean) OVER the_others AS peer_mean
FROM (
    SELECT grid_cell, type, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, sensor_id,
           avg(raw_value) AS own_mean
    FROM measurements WHERE {IN_NEIGHBORHOOD} GROUP BY ALL
)
WINDOW the_others AS (PARTITION BY grid_cell, type, window_start ORDER BY sensor_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

PEER_CORRELATION = f"""
SELECT grid_cell, type, sensor_id, count(*) AS windows,
       if(least(max(own_mean) - min(own_mean), max(peer_mean) - min(peer_mean)) >= 1e-6,
          corr(own_mean, peer_mean), NULL) AS correlation
FROM ({PEER_COMPARISON}) WHERE peers > 0 GROUP BY ALL HAVING windows >= 12
"""

SENSOR_DRIFT_TREND = f"""
SELECT grid_cell, type, sensor_id, windows, if(abs(slope) < 1e-6, 0, slope) AS drift_per_day
FROM (
    SELECT *, list_median(flatten([
        [(gaps[j] - gaps[i]) / ((starts[j] - starts[i]) / 86400) FOR i IN range(1, j)]
        FOR j IN range(2, windows + 1)])) AS slope
    FROM (
        SELECT grid_cell, type, sensor_id, count(*) AS windows,
               list(own_mean - peer_mean ORDER BY window_start) AS gaps,
               list(epoch(window_start) ORDER BY window_start) AS starts
        FROM ({PEER_COMPARISON}) WHERE peers > 0 GROUP BY ALL HAVING windows >= 24
    )
)
"""

SENSOR_OFFSETS = f"""
WITH RECURSIVE fitted AS (
    SELECT 0 AS iteration, grid_cell, type, window_start, sensor_id, own_mean, 0::DOUBLE AS shift
    FROM ({PEER_COMPARISON}) WHERE peers > 0
    UNION ALL
    SELECT iteration + 1, grid_cell, type, window_start, sensor_id, own_mean,
           avg(own_mean - level) OVER (PARTITION BY grid_cell, type, sensor_id)
    FROM (
        SELECT *, avg(own_mean - shift) OVER (PARTITION BY grid_cell, type, window_start) AS level
        FROM fitted WHERE iteration < 10
    )
)
SELECT grid_cell, type, sensor_id, count(*) AS windows, any_value(shift) AS sensor_offset
FROM fitted WHERE iteration = 10 GROUP BY ALL
"""

CLOGGED_INLET_CANDIDATES = f"""
WITH levels AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
           quantile_disc(raw_value, 0.5) OVER (PARTITION BY grid_cell, sensor_id) AS baseline
    FROM measurements WHERE {IN_NEIGHBORHOOD} AND type = 'level'
), rises AS (
    SELECT grid_cell, hour_start, sensor_id,
           quantile_disc(raw_value, 0.5) - any_value(baseline) AS rise
    FROM levels GROUP BY ALL
)
SELECT *, quantile_disc(rise, 0.5) OVER cell AS cell_rise, count(*) OVER cell AS sensors
FROM rises WINDOW cell AS (PARTITION BY grid_cell, hour_start)
QUALIFY sensors >= 3 AND cell_rise > 10 AND rise - cell_rise > 10
"""

SURROUNDING_COMPARISON = f"""
WITH sensors AS (
    SELECT type, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, sensor_id,
           avg(raw_value) AS own_mean,
           last(lat ORDER BY ts, seq) AS lat, last(lon ORDER BY ts, seq) AS lon
    FROM ({with_coordinates("FROM measurements", "location")}) m
    WHERE {IS_USABLE} AND type IS NOT NULL AND m.lat IS NOT NULL GROUP BY ALL
), near AS (
    SELECT a.type, a.hour_start, a.sensor_id, b.own_mean AS other_mean
    FROM sensors a JOIN sensors b USING (type, hour_start)
    WHERE a.sensor_id <> b.sensor_id AND {metres("a.", "b.")} <= 500
)
SELECT type, hour_start, sensor_id, own_mean, count(other_mean) AS neighbors,
       avg(other_mean) AS surrounding_mean
FROM sensors LEFT JOIN near USING (type, hour_start, sensor_id) GROUP BY ALL
"""

OUTLIER_REGIONS = f"""
WITH RECURSIVE events AS MATERIALIZED (
    SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, seq, lat, lon
    FROM ({with_coordinates(with_moving_average(IS_USABLE), "location")}) WHERE deviation > 10 AND lat IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, hour_start)
), links AS MATERIALIZED (
    SELECT a.seq, b.seq AS linked FROM events a JOIN events b
      ON b.hour_start BETWEEN a.hour_start - INTERVAL 1 HOUR AND a.hour_start + INTERVAL 1 HOUR
    WHERE {metres("a.", "b.")} <= 500
), reached AS (
    SELECT seq, seq AS origin FROM links GROUP BY seq HAVING min(linked) = seq
    UNION
    SELECT linked, origin FROM reached JOIN links USING (seq)
)
SELECT sensor_id, hour_start, seq, region, count(*) OVER (PARTITION BY region) AS region_size
FROM events JOIN (SELECT seq, min(origin) AS region FROM reached GROUP BY seq) USING (seq)
"""
