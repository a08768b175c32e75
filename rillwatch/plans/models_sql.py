"""DuckDB SQL for the models whose results can be reproduced exactly."""

from rillwatch.plans.common_sql import IS_USABLE, with_moving_average
from rillwatch.plans.neighborhood_sql import PEER_COMPARISON

LEARNED_ALERT_BANDS = f"""
WITH histories AS (
    SELECT grid_cell, type, 7 * count(*) // 10 AS m,
           list(raw_value - average ORDER BY place) AS residuals
    FROM ({with_moving_average(f"{IS_USABLE} AND type IS NOT NULL")}) GROUP BY ALL HAVING count(*) >= 100
), bands AS (
    SELECT *, list_sort(residuals[:m])[ceil(m / 100)::BIGINT] AS band_low,
           list_sort(residuals[:m])[ceil(99 * m / 100)::BIGINT] AS band_high,
           residuals[m + 1:] AS later
    FROM histories
)
SELECT grid_cell, type, band_low, band_high, m AS train_points, len(later) AS test_points,
       len([r FOR r IN later IF r < band_low OR r > band_high]) AS outside_learned,
       len([r FOR r IN later IF abs(r) > 10]) AS outside_fixed
FROM bands
"""

IMPUTE_FROM_PEERS = f"""
WITH compared AS ({PEER_COMPARISON}), fitted AS (
    SELECT grid_cell, type, sensor_id, regr_slope(own_mean, peer_mean) AS slope,
           regr_intercept(own_mean, peer_mean) AS intercept, count(*) AS train_windows
    FROM compared WHERE peers > 0 GROUP BY ALL
    HAVING train_windows >= 12 AND max(peer_mean) - min(peer_mean) >= 1e-6
), quarters AS (
    SELECT grid_cell, type, window_start, avg(own_mean) AS peer_mean FROM compared GROUP BY ALL
)
SELECT grid_cell, type, sensor_id, window_start, peer_mean,
       intercept + slope * peer_mean AS estimate, train_windows
FROM fitted JOIN quarters USING (grid_cell, type)
ANTI JOIN compared USING (grid_cell, type, sensor_id, window_start)
"""
