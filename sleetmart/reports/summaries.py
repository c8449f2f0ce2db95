"""Subtotals, cubes and rankings over the fact table. ``folder`` is a loaded mart or a folder of raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    row_number,
    struct,
    when,
)

from sleetmart.functions.labels import OTHER_WEATHER, WEATHER_CLASSES, weather_class
from sleetmart.functions.locations import STREET_COLUMNS
from sleetmart.mart import open_mart
from sleetmart.operators.checkpoints import checkpoint, build_lookup
from sleetmart.operators.counts import COUNT, count_by
from sleetmart.storage.staging import output_tables

LOCATION_HIERARCHY = ("city", "neighbourhood", "street_name_highway")
CUBE_COLUMNS = ("city", "year", "environment", "road_surface", "visibility")


def location_hierarchy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up counts from streets (depth 3) to the grand total (depth 0), with each node's share of its parent."""

    def build_node_key(depth: Column) -> Column:
        path_cols = (
            when(depth > level, col(name)).alias(name)
            for level, name in enumerate(LOCATION_HIERARCHY)
        )
        return struct(depth.alias("depth"), *path_cols)

    rolled_up_levels = bit_count(grouping_id())
    nodes_df = checkpoint(
        count_by(
            open_mart(spark, folder).facts(*LOCATION_HIERARCHY), *LOCATION_HIERARCHY
        )
        .rollup(*LOCATION_HIERARCHY)
        .agg(
            (len(LOCATION_HIERARCHY) - rolled_up_levels).alias("depth"),
            F.sum(COUNT).alias(COUNT),
        )
    )
    depth = col("depth")
    parents_df = (
        nodes_df.filter(depth < len(LOCATION_HIERARCHY))
        .select(build_node_key(depth), COUNT)
        .toDF("parent", "parent_count")
    )
    return (
        nodes_df.withColumn("parent", build_node_key(depth - 1))
        .join(parents_df, "parent", "left")
        .selectExpr(
            "depth",
            *LOCATION_HIERARCHY,
            COUNT,
            f"{COUNT} / parent_count AS parent_share",
        )
    )


def conditions_cube(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a cube of total and fatal accident counts by city, year, environment, road surface and light condition.

    ``pooled_mask`` is the grouping ID: one bit per rolled-up column, from 16 (city) to 1 (light), which distinguishes
    subtotals from real nulls. Facts are pre-aggregated so that the cube expands groups rather than fact rows.
    """
    cube_df = (
        open_mart(spark, folder)
        .facts(*CUBE_COLUMNS, "is_fatal")
        .groupBy(*CUBE_COLUMNS)
        .agg(count("*").alias(COUNT), count_if("is_fatal").alias("fatal_count"))
        .cube(*CUBE_COLUMNS)
        .agg(
            grouping_id().cast("int").alias("pooled_mask"),
            F.sum(COUNT).alias(COUNT),
            F.sum("fatal_count").alias("fatal_count"),
        )
        .select("pooled_mask", *CUBE_COLUMNS, COUNT, "fatal_count")
    )
    return output_tables(spark, output).replace("conditions_cube", cube_df)


def top_locations_per_neighbourhood(
    spark: SparkSession, folder: str, n: int = 3
) -> DataFrame:
    """Return each neighbourhood's top ``n`` locations by accident count, with their share of its total.

    Spark applies the rank limit in each task before the shuffle, so no task sorts a whole neighbourhood.
    """
    columns = ("city", "neighbourhood", "location_key", *STREET_COLUMNS)
    counts_df = checkpoint(
        open_mart(spark, folder).location_counts(*columns, facts_only=True)
    )
    counts_df = counts_df.withColumn("area", struct("city", "neighbourhood"))
    area_totals = build_lookup(
        counts_df.groupBy("area").agg(F.sum(COUNT).alias("area_count"))
    )
    rank = row_number().over(
        Window.partitionBy("area").orderBy(desc(COUNT), "location_key")
    )
    top_locations_df = counts_df.withColumn("location_rank", rank).filter(
        col("location_rank") <= n
    )
    return top_locations_df.join(area_totals.table, "area").selectExpr(
        "city",
        "neighbourhood",
        "location_rank",
        "location_key",
        *STREET_COLUMNS,
        COUNT,
        f"{COUNT} / area_count AS neighbourhood_share",
    )


def reported_against_observed_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the collision report's weather class against the matched station's observation, per city."""
    classified_df = (
        open_mart(spark, folder)
        .facts("city", "environment", "weather")
        .select("city", weather_class("environment"), weather_class("weather"))
        .toDF("city", "reported_class", "observed_class")
    )
    observed_counts = (
        expr(f"sum(if(observed_class = '{name}', {COUNT}, 0)) AS observed_{name}")
        for name in (*WEATHER_CLASSES, OTHER_WEATHER)
    )
    agreement = expr(
        f"sum(if(observed_class = reported_class, {COUNT}, 0)) / sum({COUNT}) AS agreement"
    )
    counts_df = count_by(classified_df, *classified_df.columns)
    return counts_df.groupBy("city", "reported_class").agg(
        F.sum(COUNT).alias(COUNT), *observed_counts, agreement
    )
