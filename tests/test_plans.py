"""Physical plans retain the properties needed to scale to large inputs."""

import re

import pytest

from rillwatch.plans import archive, enrichment, ingest, neighborhood, series


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [ingest.parse_packets, ingest.normalize_update_times])
def test_payload_is_parsed_once_without_python_udf_or_shuffle(spark, fleet, query):
    plan = get_executed_plan(query(spark, fleet))
    assert plan.count("FileScan") == plan.count("regexp_replace") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        enrichment.enrich_asof,
        enrichment.calibrate_readings,
        enrichment.attribute_state,
        archive.parameter_history,
        neighborhood.neighborhood_ewma,
    ],
)
def test_order_dependent_queries_use_single_shuffle(spark, fleet, query):
    assert get_executed_plan(query(spark, fleet)).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [archive.latest_measurements, enrichment.enrich_two_version, series.tap_sample],
)
def test_per_key_limits_apply_before_shuffle(spark, fleet, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, fleet))
    )


@pytest.mark.parametrize(
    "query",
    [
        enrichment.enrich_asof,
        archive.alarm_context,
        neighborhood.surrounding_comparison,
        series.late_arrival_audit,
        series.stuck_sensors,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_or_single_partition(
    spark, awkward, small_slices, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", get_executed_plan(query(spark, awkward))
    )
