"""Row-by-row reference implementations of the platform's jobs."""

import math
import re
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter

from pyspark.sql.functions import col

from rillwatch.functions.geo import parse_location
from rillwatch.functions.grid import cell_index
from rillwatch.sources.archive import ARCHIVE_TABLE_SPECS

ARCHIVE_COLUMNS = {
    name for spec in ARCHIVE_TABLE_SPECS.values() for name in spec.schema.names
}


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def group_by_key(
    rows: list[dict], *key_columns: str, order: tuple[str, ...] = ("seq",)
) -> dict:
    """Group rows by ``key_columns``, with each group sorted by the ``order`` columns."""
    groups = defaultdict(list)
    for row in sorted(rows, key=itemgetter(*order)):
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def filter_on_time(rows: list[dict], max_delay_seconds: int = 60) -> list[dict]:
    return [
        row
        for row in rows
        if row["arrived_at"] - row["ts"] <= timedelta(seconds=max_delay_seconds)
    ]


def calibrate(curve: str, raw_value: float) -> float:
    number_pattern = r"(-?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)"
    knots = [
        (float(x), float(y))
        for x, y in re.findall(rf"{number_pattern},\s*{number_pattern}", curve)
    ]
    all_finite = all(math.isfinite(value) for knot in knots for value in knot)
    if all_finite and all(a[0] < b[0] for a, b in pairwise(knots)):
        for (x0, y0), (x1, y1) in pairwise(knots):
            if x0 <= raw_value <= x1:
                return (
                    y1
                    if raw_value == x1
                    else y0 + (y1 - y0) / (x1 - x0) * (raw_value - x0)
                )
    return -99.0


def as_of(reading: dict, versions: list[dict]) -> dict | None:
    earlier = [version for version in versions if version["ts"] < reading["ts"]]
    return max(earlier, key=itemgetter("ts", "seq"), default=None)


def on_arrival(reading: dict, versions: list[dict]) -> dict | None:
    arrived = [
        version
        for version in versions
        if version["arrived_at"] <= reading["arrived_at"]
    ]
    latest_two = sorted(arrived, key=itemgetter("arrived_at", "seq"), reverse=True)[:2]
    earlier = [version for version in latest_two if version["ts"] < reading["ts"]]
    return next(iter(earlier + latest_two), None)


def enrich(
    spark, readings: list[dict], updates: list[dict], select_version
) -> list[dict]:
    """Enrich readings with the updates picked by ``select_version``. Grid indexing is tested separately."""
    values_df = spark.createDataFrame(
        [(update["value"],) for update in updates], "text string"
    )
    cell_by_location = dict(
        values_df.select("text", cell_index(parse_location(col("text")))).collect()
    )
    history = group_by_key(updates, "sensor_id", "parameter")

    def enrich_reading(reading: dict) -> dict:
        def get_attribute(name: str) -> str:
            version = select_version(reading, history[reading["sensor_id"], name])
            return version["value"] if version else "UNKNOWN"

        cell = get_attribute("cell")
        is_int64 = re.fullmatch("[+-]?[0-9]+", cell) and -(2**63) <= int(cell) < 2**63
        return {
            **reading,
            "location": get_attribute("geolocation"),
            "type": get_attribute("type"),
            "unit": get_attribute("unit"),
            "con_value": calibrate(get_attribute("conversion"), reading["raw_value"]),
            "grid_cell": cell_by_location.get(get_attribute("geolocation"))
            or (int(cell) if is_int64 else 999),
        }

    return [enrich_reading(reading) for reading in drop_columns(readings, "format")]


def reference_live_alerts(measurements: list[dict]) -> list[dict]:
    outliers = []
    arrival_order = ("arrived_at", "seq", "sensor_id")
    for rows in group_by_key(
        measurements, "grid_cell", "type", order=arrival_order
    ).values():
        ewma = rows[0]["raw_value"]
        for row in rows:
            ewma += (row["raw_value"] - ewma) * 0.1
            if (deviation := abs(row["raw_value"] - ewma)) > 10:
                alert_fields = {
                    "value": row["raw_value"],
                    "lower": ewma - 10,
                    "upper": ewma + 10,
                }
                outliers.append({**row, **alert_fields, "deviation": deviation})
    alerts = [
        first
        for rows in group_by_key(
            filter_on_time(outliers), "sensor_id", order=("ts", "seq")
        ).values()
        for first, second in pairwise(rows)
        if second["ts"] - first["ts"] < timedelta(minutes=15)
        and second["deviation"] > first["deviation"]
    ]
    return select_columns(alerts, "seq", "sensor_id", "ts", "value", "lower", "upper")


def reference_archive_rows(
    table: str, existing_rows: list[dict], new_rows: list[dict]
) -> list[dict]:
    """Return an archive table after an insert-only merge, padded with the columns of all tables."""
    spec, rows_by_key = ARCHIVE_TABLE_SPECS[table], {}
    for row in select_columns(
        existing_rows + sorted(new_rows, key=itemgetter("seq")), *spec.schema.names
    ):
        rows_by_key.setdefault(itemgetter(*spec.key)(row), row)
    defaults = {**dict.fromkeys(ARCHIVE_COLUMNS), "archive": table, "parameter": ""}
    return [defaults | row for key, row in rows_by_key.items() if None not in key]
