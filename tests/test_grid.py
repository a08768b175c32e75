"""Tests that grid cells match the H3 standard and preserve spatial locality."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct

from rillwatch.functions.geo import parse_location
from rillwatch.functions.grid import cell_index_to_hex, cell_index
from rillwatch.plans import enrichment, enrichment_sql
from tests.support.data import assert_same_rows, collect_rows, run_duckdb_sql
from tests.support.plain_jobs import select_columns

PENTAGON_BASE_CELLS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}
METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def cells(spark, lats, lons, resolution=8) -> np.ndarray:
    positions_df = spark.createDataFrame(pa.table({"lat": lats, "lon": lons})).coalesce(
        1
    )
    return (
        positions_df.select(cell_index(struct("lat", "lon"), resolution))
        .toArrow()[0]
        .to_numpy()
    )


@pytest.mark.parametrize(
    ("location", "resolution", "address"),
    [
        ("37.775938728915946,-122.41795063018799", 9, "8928308280fffff"),
        ("37.3615593,-122.0553238", 7, "87283472bffffff"),
        ("37.3615593,-122.0553238", 5, "85283473fffffff"),
        ("40.689167,-74.044444", 10, "8a2a1072b59ffff"),
        ("48.8583701,2.2944813", 8, "881fb46741fffff"),
        ("55.71290588,37.79506683", 15, "8f11aa6a38826f6"),
        ("0,0", 0, "8075fffffffffff"),
        ("0,0", 8, "88754e6499fffff"),
        ("90,0", 15, "8f0326233ab0399"),
        ("-90,0", 15, "8ff29380e0d0cc4"),
        ("nowhere", 8, None),
    ],
)
def test_cell_index_matches_known_h3_indexes(spark, location, resolution, address):
    cell = cell_index(parse_location(lit(location)), resolution)
    assert spark.range(1).select(cell_index_to_hex(cell)).first()[0] == address


@pytest.mark.parametrize("resolution", [1, 2])
def test_cells_tile_the_globe_across_face_edges_and_pentagons(spark, resolution):
    indices = np.arange(100_000)
    lats = np.arcsin((2 * indices + 1) / len(indices) - 1)
    lons = indices * math.pi * (3 - math.sqrt(5)) % math.tau - math.pi
    cell_ids = cells(spark, np.degrees(lats), np.degrees(lons), resolution)

    unique_cells, first_index, inverse = np.unique(
        cell_ids, return_index=True, return_inverse=True
    )
    assert len(unique_cells) == 2 + 120 * 7**resolution
    points = np.stack(
        [np.cos(lats) * np.cos(lons), np.cos(lats) * np.sin(lons), np.sin(lats)], 1
    )
    max_distance = np.linalg.norm(points - points[first_index[inverse]], axis=1).max()
    assert max_distance < 0.45 / 7 ** (resolution / 2)
    for cell in unique_cells.tolist():
        digits = f"{cell % 8**15:015o}"[:resolution]
        assert not (
            cell >> 45 & 127 in PENTAGON_BASE_CELLS
            and digits.lstrip("0").startswith("1")
        )


def test_nearby_positions_span_few_cells_and_distant_positions_differ(spark):
    rng = random.Random(0)
    offsets = (
        [(99, step) for step in range(12)]
        + [(2001, step) for step in range(12)]
        + [(0, 0)]
    )
    lats, lons = [], []
    for _ in range(300):
        lat = rng.uniform(-60, 60)
        lon = rng.uniform(-179, 179)
        for metres, step in offsets:
            degrees = metres / METRES_PER_DEGREE
            angle = step * math.tau / 12
            lats.append(lat + degrees * math.sin(angle))
            lons.append(lon + degrees * math.cos(angle) / math.cos(math.radians(lat)))
    for cell_ids in cells(spark, lats, lons).reshape(-1, len(offsets)):
        assert len({*cell_ids[:12], cell_ids[-1]}) <= 3
        assert cell_ids[-1] not in cell_ids[12:24]


def test_only_valid_locations_are_assigned_a_cell(spark, data_dir):
    assigned_df = enrichment.assign_grid_cells(spark, data_dir)
    positions = select_columns(
        run_duckdb_sql(data_dir, enrichment_sql.POSITIONS),
        "seq",
        "sensor_id",
        "lat",
        "lon",
    )
    assert_same_rows(assigned_df.drop("grid_cell"), positions)
    rows = collect_rows(assigned_df)
    assert all((row["grid_cell"] == 999) == (row["lat"] is None) for row in rows)

    indexed_rows = (
        enrichment.h3_cell_index(spark, data_dir).select("seq", "h3_address").collect()
    )
    valid_rows = [row for row in rows if row["lat"] is not None]
    assert dict(indexed_rows) == {
        row["seq"]: f"{row['grid_cell']:x}" for row in valid_rows
    }


def test_parse_location_supports_longitude_first(spark):
    position = parse_location(lit("151.2,-33.9"), longitude_first=True)
    assert tuple(spark.range(1).select(position).first()[0]) == (-33.9, 151.2)


def test_invalid_resolution_raises(spark):
    with pytest.raises(ValueError, match="resolution"):
        cell_index(col("position"), 16)
