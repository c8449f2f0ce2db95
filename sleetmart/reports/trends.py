"""Accident time series, zero-filled for days and years with no accidents.

Facts are aggregated before window functions are applied, so each window has at most one row per day or year.
``folder`` is the path to a loaded mart or a folder of raw tables.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    map_from_entries,
    struct,
    try_divide,
    unix_date,
    year,
)

from sleetmart.mart import Mart, open_mart
from sleetmart.operators.counts import COUNT, count_by, count_per_city


def neighbourhood_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each neighbourhood's accident count and year-over-year change for every year in the mart."""
    mart = open_mart(spark, folder)
    years = mart.hours("year").agg(collect_set("year")).scalar()
    return (
        count_by(
            mart.facts("city", "neighbourhood", "year"), "city", "neighbourhood", "year"
        )
        .groupBy("city", "neighbourhood")
        .agg(map_from_entries(collect_list(struct("year", COUNT))).alias("by_year"))
        .withColumn("years", years)
        .withColumn("year", explode("years"))
        .selectExpr(
            "city",
            "neighbourhood",
            "year",
            f"coalesce(by_year[year], 0) AS {COUNT}",
            "if(array_contains(years, year - 1), coalesce(by_year[year - 1], 0), NULL) AS previous_count",
        )
        .withColumn(
            "change_ratio",
            expr(f"try_divide({COUNT} - previous_count, previous_count)"),
        )
    )


def daily_collision_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily accidents per city, with a 7-day rolling mean over dates in the mart and a year-to-date total."""
    rolling_window = (
        Window.partitionBy("city").orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("city", year("date")).orderBy("date")
    return _city_days(open_mart(spark, folder)).select(
        "city",
        "date",
        COUNT,
        count("*").over(rolling_window).cast("int").alias("week_days"),
        avg(COUNT).over(rolling_window).alias("week_mean"),
        F.sum(COUNT).over(ytd_window).alias("year_to_date"),
    )


def holiday_collision_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the daily accident rate on each holiday and on weekends with the workday rate, per city."""
    day_type = expr(
        "coalesce(holiday_name, if(weekend, 'Weekend', 'Workday')) AS day_type"
    )
    workday_rate = F.max(
        expr("if(day_type = 'Workday', accidents_per_day, NULL)")
    ).over(Window.partitionBy("city"))
    return (
        _city_days(open_mart(spark, folder), "weekend", "holiday_name")
        .groupBy("city", day_type)
        .agg(count("*").alias("day_count"), F.sum(COUNT).alias(COUNT))
        .withColumn("accidents_per_day", col(COUNT) / col("day_count"))
        .withColumn("workday_ratio", try_divide("accidents_per_day", workday_rate))
    )


def _city_days(mart: Mart, *day_attributes: str) -> DataFrame:
    return count_per_city(
        mart.facts("city", "date"),
        mart.hours("date", *day_attributes).distinct(),
        "date",
    )
