"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.support import physical_plan
from tripyard import plans
from tripyard.operators.json_schema import JsonSchema
from tripyard.plans import CALENDAR
from tripyard.reports import profiles, weekly, zones
from tripyard.sources.exports import Exports
from tripyard.sources.pages import extract_response_records

# Reports whose final physical plan covers all processing of the tables or parsed JSON.
REPORTS = [
    "airport_trips",
    "approx_field_cardinality",
    "approx_frequent_routes",
    "borough_flow_matrix",
    "borough_week_totals",
    "demand_spikes",
    "fare_regression",
    "infer_json_types",
    "launch_history",
    "normalize_json_records",
    "partition_coverage",
    "peak_concurrent_trips",
    "profile_stack_offsets",
    "request_output_catalog",
    "route_duration_percentiles",
    "top_routes",
    "trip_column_profile",
    "zone_net_flow",
    "zone_weekly_trend",
]


@pytest.fixture
def exports(spark, data_dir) -> Exports:
    return Exports(spark, str(data_dir / "sf0.001"))


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_python_udf_global_window_or_repeated_json_parse(
    spark, exports, name
):
    plan = physical_plan(plans.catalog()[name](spark, exports.folder))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
    assert not re.search(r"windowspecdefinition\((specified|\S+ (ASC|DESC))", plan)
    assert plan.count("parseJson") <= 1


def test_profile_prunes_columns_and_pushes_down_date_filter(exports):
    profile_df = profiles.borough_profiles(
        exports.trips(), exports.zones(), ["Bronx"], CALENDAR
    )
    plan = physical_plan(profile_df)
    assert "struct<pulocationid:bigint,tpep_pickup_datetime:timestamp_ntz>" in plan
    assert "LessThan(tpep_pickup_datetime,2023-04-01T00:00)" in plan


def test_non_contiguous_weeks_are_pushed_down_as_separate_ranges(exports):
    plan = physical_plan(weekly.weekly_summary(exports.trips(), CALENDAR.weeks()[::6]))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_trips_are_aggregated_before_zone_join(exports, without_broadcasts):
    plan = physical_plan(
        zones.compute_borough_zone_stats(exports.trips(), exports.zones(), "Bronx")
    )
    assert "ReadSchema: struct<pulocationid:bigint>" in plan
    assert re.search(
        r"HashAggregate \(\d+\)\W+((Project|Filter) \(\d+\)\W+)*Scan parquet", plan
    )


def test_child_table_prunes_nested_columns_and_avoids_shuffle(exports):
    records_df = extract_response_records(exports.responses()).where(
        "resource = 'crew'"
    )
    plan = physical_plan(
        JsonSchema().extended(records_df).tables(records_df)["crew__launches"]
    )
    assert (
        "item:struct<list-0:array<struct<value:string>>>" in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize("name", ["airport_trips", "match_refunds"])
def test_selective_trip_filters_run_before_aggregation(spark, exports, name):
    plan_tree = physical_plan(plans.catalog()[name](spark, exports.folder)).split(
        "\n\n"
    )[0]
    post_join_plan = plan_tree[: plan_tree.index("BroadcastHashJoin")]
    assert post_join_plan.count("HashAggregate") == 2 and "Filter" in post_join_plan


def test_landed_records_are_not_reparsed(spark, exports):
    plan = physical_plan(plans.landed_responses(spark, exports.folder).records([1]))
    assert (
        not re.search("parseJson|Python|Exchange", plan) and "PartitionFilters" in plan
    )
