"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col, expr, rand

from sleetmart.catalogue import jobs
from sleetmart.mart import DerivedMart
from sleetmart.operators.checkpoints import BROADCAST_LIMIT_SETTING
from sleetmart.plans.facts import index_readings, with_nearest_reading
from sleetmart.plans.hours import first_file_timestamps
from sleetmart.reports import olap, summaries
from sleetmart.session import session_settings
from tests.odd_rows import write_raw_tables
from tests.support import assert_same_rows, executed_plan, expected_rows

NO_BROADCAST = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize(
    "name",
    [
        "import_data",
        "match_distance_report",
        "secondary_collisions",
        "recover_missing_weather",
        "read_weather_files",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(spark, raw, name):
    with session_settings(spark, NO_BROADCAST):
        result = jobs()[name](spark, raw)
        assert_same_rows(result, expected_rows(name, raw))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", executed_plan(result)
        )


def test_skew_join_splits_hot_hour_partition(spark):
    coords = (rand(1).alias("latitude"), rand(2).alias("longitude"))
    accidents = spark.range(0, 30_000, 1, 8).select(
        expr("if(id % 3 = 0, 0, id % 1000) AS observed_at"), *coords
    )
    readings = spark.range(3000).select(
        expr("id % 1000 AS observed_at"), col("id").alias("weather_key"), *coords
    )
    with session_settings(spark, {**NO_BROADCAST, **TINY_PARTITIONS}):
        assert "skew=true" in executed_plan(
            with_nearest_reading(accidents, index_readings(readings, "weather_key", 3))
        )


def test_hour_scan_pushes_down_file_filter_and_prunes_columns(sources):
    plan = executed_plan(first_file_timestamps(sources["weather_readings"]))
    assert "EqualTo(file_no,1)" in plan
    assert "temperature" not in plan


def test_cleaning_avoids_shuffle_and_parses_each_value_once(sources):
    mart = DerivedMart(sources)
    readings_plan = executed_plan(mart.readings("*"))
    ottawa_plan = executed_plan(mart.ottawa("*"))
    assert "ShuffleQueryStage" not in readings_plan + ottawa_plan
    assert readings_plan.count("RLIKE") == 0
    assert ottawa_plan.count("RLIKE") == len(["year first", "month first", "clock"])


def test_report_joins_only_required_dimensions(spark, loaded):
    plan = executed_plan(olap.drill_year(spark, loaded.root.path))
    assert plan.count("FileScan") == len(["facts", "hours", "locations"])
    assert "EqualTo(city,Ottawa)" in plan


def capture_plans(spark, monkeypatch, job_name, folder):
    """Run a job and return the physical plans of its checkpoints and its result."""
    dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or original_checkpoint(df)
    )
    result = jobs()[job_name](spark, folder)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        return [executed_plan(df) for df in [*dfs, result]]


def find_table_scans(plans, table):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", ["dice_clear_weather", "dice_fatal_dark_humid"])
def test_dice_query_scans_one_city_and_one_year_of_readings(
    spark, raw, monkeypatch, name
):
    plans = capture_plans(spark, monkeypatch, name, raw)
    timestamps_scan, readings_scan = find_table_scans(plans, "weather_readings")
    assert (
        "EqualTo(file_no,1)" in timestamps_scan
        and "EqualTo(obs_year,2014)" in readings_scan
    )
    assert not find_table_scans(plans, "toronto_collisions")


def test_stage_counts_scans_readings_twice(spark, raw, monkeypatch):
    assert (
        len(
            find_table_scans(
                capture_plans(spark, monkeypatch, "stage_counts", raw),
                "weather_readings",
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", ["city_hour_series", "recover_missing_weather"])
def test_weather_key_lookup_avoids_ranking_all_readings(spark, raw, monkeypatch, name):
    plans = capture_plans(spark, monkeypatch, name, raw)
    assert not [
        plan
        for plan in plans
        if "row_number" in plan and find_table_scans([plan], "weather_readings")
    ]


@pytest.mark.parametrize("name", ["collision_zones", "top_locations_per_neighbourhood"])
@pytest.mark.parametrize("is_loaded", [False, True])
def test_accidents_are_preaggregated_before_location_shuffle(
    spark, raw, loaded, monkeypatch, name, is_loaded
):
    with session_settings(spark, {**NO_BROADCAST, **TINY_PARTITIONS}):
        plans = "\n".join(
            capture_plans(
                spark, monkeypatch, name, loaded.root.path if is_loaded else raw
            )
        )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\([^)]*location.*\n((?:.*\n)*?.*(?:partial_|Scan ).*)",
        plans,
    )
    assert shuffle_inputs and all(
        "partial_" in source or "staging/locations" in source
        for source in shuffle_inputs
    )


def test_rankings_apply_limit_before_shuffle(spark, loaded):
    assert "TakeOrderedAndProject" in executed_plan(
        olap.top_neighbourhoods(spark, loaded.root.path)
    )
    plan = executed_plan(
        summaries.top_locations_per_neighbourhood(spark, loaded.root.path)
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "import_csv_delivery",
        "collision_hotspots",
        "condition_rules",
        "injury_risk_model",
        "hourly_collision_model",
        "stream_clean_readings",
        "stream_collision_weather_match",
    ],
)
def test_empty_input_returns_empty_result(spark, raw, tmp_path, name):
    assert jobs()[name](spark, write_raw_tables(raw, tmp_path, {})).isEmpty()
