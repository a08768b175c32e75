"""Named queries return the same rows as their reference SQL, where one is defined."""

import random
from importlib import import_module

import pytest

from rillwatch.plans import neighborhood, neighborhood_sql
from tests.support.data import assert_same_rows, at, run_duckdb_sql, write_dataset

PLAN_MODULES = (
    "enrichment",
    "archive",
    "neighborhood",
    "series",
    "models",
    "metrics",
    "live",
)


def iter_queries_with_sql():
    for module_name in PLAN_MODULES:
        query_module = import_module(f"rillwatch.plans.{module_name}")
        for name, statement in vars(
            import_module(f"rillwatch.plans.{module_name}_sql")
        ).items():
            if name.isupper() and callable(getattr(query_module, name.lower(), None)):
                yield pytest.param(
                    getattr(query_module, name.lower()), statement, id=name.lower()
                )


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_rows(query(spark, data_dir), run_duckdb_sql(data_dir, statement))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (neighborhood.surrounding_comparison, neighborhood_sql.SURROUNDING_COMPARISON),
        (neighborhood.outlier_regions, neighborhood_sql.OUTLIER_REGIONS),
    ],
    ids=["surroundings", "regions"],
)
def test_spatial_queries_handle_dense_areas_pole_and_antimeridian(
    spark, tmp_path, query, statement
):
    rng = random.Random(0)
    bounding_boxes = [
        (48, 0.01, 11, 0.01),
        (-20, 0.12, 179.94, 0.12),
        (89.93, 0.07, -180, 360),
    ]
    rows = []
    for seq in range(1800):
        south, height, west, width = rng.choice(bounding_boxes)
        lat = south + rng.random() * height
        lon = west + rng.random() * width
        attributes = {
            "location": f"{lat},{(lon + 180) % 360 - 180}",
            "type": "level",
            "grid_cell": 1,
        }
        reading = {"ts": at(rng.randrange(3 * 3600)), "raw_value": rng.uniform(0, 200)}
        rows.append({"seq": seq, "sensor_id": str(seq), **attributes, **reading})
    data_dir = write_dataset(tmp_path, measurements=rows)
    assert_same_rows(query(spark, data_dir), run_duckdb_sql(data_dir, statement))
