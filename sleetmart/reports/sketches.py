"""Approximate aggregations using fixed-size, mergeable sketches, which need one pass and minimal shuffling.

``folder`` is the path to a loaded mart or a folder of raw tables.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    struct,
    year,
)

from sleetmart.mart import open_mart
from sleetmart.operators.counts import COUNT
from sleetmart.storage.staging import output_tables

# 2 ** 15 HyperLogLog registers give a standard error of 0.6 percent.
REGISTER_BITS = 15

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_MEASURES = (
    "temperature",
    "relative_humidity",
    "wind_speed",
    "visibility",
    "pressure",
)

# Minimum number of items tracked by the frequent-items sketch. Count error is at most 3.5 * total / items tracked.
TRACKED_STREETS = 8192
_ERROR_FACTOR = 3.5


def approx_distinct_locations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct accident locations at the month, year and city levels.

    One sketch is persisted per city and month. Coarser estimates merge these sketches without rescanning the data.
    """
    monthly_sketches_df = (
        open_mart(spark, folder)
        .collisions("city", "collision_date", "original_location")
        .groupBy(
            "city",
            year("collision_date").alias("year"),
            month("collision_date").alias("month_no"),
        )
        .agg(
            count("*").alias(COUNT),
            hll_sketch_agg("original_location", REGISTER_BITS).alias("sketch"),
        )
    )
    grouping_sets = [["city", "year", "month_no"], ["city", "year"], ["city"]]
    return (
        output_tables(spark, output)
        .replace("monthly_location_sketches", monthly_sketches_df)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum(COUNT).alias(COUNT),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("location_estimate"),
        )
    )


def approx_weather_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the main weather measures for each calendar month."""

    def summarize_measure(measure: str) -> Column:
        percentiles = percentile_approx(
            measure, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return struct(count(measure).alias("count"), percentiles.alias("values")).alias(
            measure
        )

    quantile_exprs = (
        f"summary.values[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return (
        open_mart(spark, folder)
        .readings("observed_at", *QUANTILE_MEASURES)
        .groupBy(month("observed_at").alias("obs_month"))
        .agg(*map(summarize_measure, QUANTILE_MEASURES))
        .unpivot("obs_month", list(QUANTILE_MEASURES), "measure_name", "summary")
        .filter("summary.count > 0")
        .selectExpr(
            "obs_month", "measure_name", "summary.count AS value_count", *quantile_exprs
        )
    )


def approx_frequent_streets(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Estimate which streets account for at least ``share`` of their city's accidents.

    To avoid false negatives, the threshold is 90% of ``share`` and the sketch is sized to keep its error in that margin.
    """
    threshold = 0.9 * share
    max_items_tracked = max(
        TRACKED_STREETS, math.ceil(_ERROR_FACTOR / (share - threshold))
    )
    top_streets = expr(
        f"approx_top_k(street_name_highway, {math.ceil(2 / threshold)}, {max_items_tracked})"
    )
    return (
        open_mart(spark, folder)
        .collisions("city", "street_name_highway")
        .dropna()
        .groupBy("city")
        .agg(count("*").alias("city_total"), top_streets.alias("leaders"))
        .selectExpr(
            "city",
            "inline(leaders) AS (street_name_highway, count_estimate)",
            "city_total",
        )
        .filter(col("count_estimate") >= col("city_total") * threshold)
    )
