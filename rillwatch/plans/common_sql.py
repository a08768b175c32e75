"""DuckDB SQL fragments shared by the reference queries."""

IS_USABLE = "sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(raw_value)"
IN_NEIGHBORHOOD = f"{IS_USABLE} AND type IS NOT NULL AND grid_cell <> 999"
IS_ON_TIME = "arrived_at <= ts + INTERVAL 60 SECOND"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

COMPLETE_UPDATES = """
SELECT * FROM attribute_updates
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND parameter IS NOT NULL AND value IS NOT NULL
"""

_KNOT_PATTERN = (
    r"(-?\d+(?:\.\d*)?(?:[eE][+-]?\d+)?),\s*(-?\d+(?:\.\d*)?(?:[eE][+-]?\d+)?)"
)


def with_moving_average(condition: str, weight: float = 0.1) -> str:
    """Build SQL that adds an exponential moving average to measurements matching ``condition``.

    The output includes ``average``, ``deviation`` and ``place``, the row number within the
    neighborhood.
    """
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY grid_cell, type) AS neighborhood,
               row_number() OVER (PARTITION BY grid_cell, type ORDER BY ts, seq) AS place
        FROM measurements WHERE {condition}
    ), stretches AS MATERIALIZED (
        SELECT neighborhood, (place - 1) // 64 AS stretch, list(raw_value ORDER BY place) AS raws
        FROM numbered GROUP BY ALL
    ), starts AS (
        SELECT *, raws[1] AS start FROM stretches WHERE stretch = 0
        UNION ALL
        SELECT next.*, list_reduce(s.raws, lambda a, x: a + (x - a) * {weight}::DOUBLE, s.start)
        FROM starts s JOIN stretches next
          ON next.neighborhood = s.neighborhood AND next.stretch = s.stretch + 1
    )
    SELECT *, abs(raw_value - average) AS deviation FROM (
        SELECT n.*, list_reduce(raws[1:(place - 1) % 64 + 1],
                                lambda a, x: a + (x - a) * {weight}::DOUBLE, start) AS average
        FROM numbered n JOIN starts s
          ON s.neighborhood = n.neighborhood AND s.stretch = (place - 1) // 64
    )
    """


def with_coordinates(subquery: str, location_col: str) -> str:
    """Build SQL that parses ``location_col`` into ``lat`` and ``lon``, both null if invalid."""
    return f"""
    SELECT * EXCLUDE (first_piece, second_piece, readable),
           if(readable, TRY_CAST(first_piece AS DOUBLE), NULL) AS lat,
           if(readable, TRY_CAST(second_piece AS DOUBLE), NULL) AS lon
    FROM (
        SELECT *, trim(split_part({location_col}, ',', 1), ' ') AS first_piece,
               trim(split_part({location_col}, ',', 2), ' ') AS second_piece,
               regexp_full_match(first_piece, '{DECIMAL_PATTERN}')
               AND regexp_full_match(second_piece, '{DECIMAL_PATTERN}')
               AND abs(TRY_CAST(first_piece AS DOUBLE)) <= 90
               AND abs(TRY_CAST(second_piece AS DOUBLE)) <= 180 AS readable
        FROM ({subquery})
    )
    """


def metres(a: str, b: str) -> str:
    """Build SQL for the haversine distance between positions with column prefixes ``a`` and ``b``."""
    return f"""2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({b}lat - {a}lat) / 2), 2)
        + cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin(radians({b}lon - {a}lon) / 2), 2))))
    """


def with_knots(subquery: str, curve_col: str) -> str:
    """Build SQL that parses ``curve_col`` into knot arrays ``xs`` and ``ys`` and a ``valid`` flag."""
    return f"""
    SELECT *, len(xs) >= 2 AND xs = list_sort(list_distinct(xs))
              AND len(list_filter(xs || ys, lambda n: NOT isfinite(n))) = 0 AS valid
    FROM (
        SELECT *, regexp_extract_all(coalesce({curve_col}, ''), '{_KNOT_PATTERN}', 1)::DOUBLE[] AS xs,
               regexp_extract_all(coalesce({curve_col}, ''), '{_KNOT_PATTERN}', 2)::DOUBLE[] AS ys
        FROM ({subquery})
    )
    """


def converted(subquery: str) -> str:
    """Build SQL that calibrates ``raw_value`` with ``conversion``, adding ``status`` and ``result``."""
    return f"""
    SELECT *, CASE WHEN status <> 'ok' THEN -99
                   WHEN k = len(xs) THEN ys[k]
                   ELSE ys[k] + (ys[k + 1] - ys[k]) / (xs[k + 1] - xs[k]) * (raw_value - xs[k])
              END AS result
    FROM (
        SELECT *, len(list_filter(xs, lambda x: x <= raw_value)) AS k,
               CASE WHEN conversion IS NULL THEN 'no_curve'
                    WHEN NOT valid THEN 'invalid_curve'
                    WHEN raw_value BETWEEN xs[1] AND xs[-1] THEN 'ok'
                    ELSE 'out_of_range' END AS status
        FROM ({with_knots(subquery, "conversion")})
    )
    """
