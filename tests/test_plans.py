"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from nichegrid.operators.niche import sst_series, thermal_niche
from nichegrid.queries.directory import get_all_queries
from tests.builders import FOOTPRINT_SCHEMA, make_field, frame, settings

RELATIONAL_QUERIES = [
    "occurrence_cube",
    "annual_counts",
    "species_sst_series",
    "footprint_sst",
    "thermal_preference",
    "effort_bias",
    "taxonomy_rollup",
    "species_heat_exposure",
    "sighting_day_sst",
    "nearest_ocean_cell",
    "range_turnover",
]


def get_executed_plan(spark, data_dir, query_name):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "100000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        return get_final_plan(get_all_queries()[query_name](spark, data_dir))


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", RELATIONAL_QUERIES)
def test_query_uses_single_pruned_scan_only_equi_joins_and_no_python_udfs(
    spark, awkward_dir, name
):
    plan = get_executed_plan(spark, awkward_dir, name)
    (scan,) = find_table_scans(plan, "occurrences")
    assert "occurrenceRemarks" not in scan
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|InArrow", plan)


def test_scan_pushes_down_species_and_flag_filters_and_prunes_nested_columns(
    spark, awkward_dir
):
    (scan,) = find_table_scans(
        get_executed_plan(spark, awkward_dir, "footprint_pyramid"), "occurrences"
    )
    pushed_filters, _, read_schema = scan.partition("PushedFilters")[2].partition(
        "ReadSchema: "
    )
    assert (
        "In(interpreted.aphiaid" in pushed_filters
        and "EqualNullSafe(dropped,true)" in pushed_filters
    )
    nested_fields = "aphiaid:bigint,decimalLongitude:double,decimalLatitude:double"
    assert read_schema == f"struct<dropped:boolean,interpreted:struct<{nested_fields}>>"


def test_sampled_file_filter_is_pushed_down_to_single_scan_for_all_tiles(
    spark, awkward_dir
):
    (scan,) = find_table_scans(
        get_executed_plan(spark, awkward_dir, "fill_land_gaps"), "sst_blocks"
    )
    assert "In(file_key" in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize("months", [140, 300])
@pytest.mark.parametrize("operator", [sst_series, thermal_niche])
def test_series_aggregation_uses_whole_stage_codegen_regardless_of_month_count(
    spark, operator, months
):
    year_months = [
        f"{2000 + month_idx // 12}-{month_idx % 12 + 1:02d}"
        for month_idx in range(months)
    ]
    field = make_field(
        spark,
        year_months,
        [0],
        [0],
        [[[month_idx / 10]] for month_idx in range(months)],
    )
    plan = get_final_plan(
        operator(frame(spark, FOOTPRINT_SCHEMA, [(1, 0, 0, 3)]), field)
    )
    aggregates = [
        line
        for line in plan.splitlines()
        if re.search(r" HashAggregate\(keys=\[aphia_id#\w+, first_slot", line)
    ]
    assert len(aggregates) == 2 and all("*(" in line for line in aggregates)


def test_daily_sst_lookup_shuffles_records_exactly_twice(spark, awkward_dir):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result_df = get_all_queries()["sighting_day_sst"](spark, awkward_dir)
        plan = spark._jvm.PythonSQLUtils.explainString(
            result_df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .*record_id", plan)) == 2
