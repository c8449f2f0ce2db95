"""OLAP reports: roll-up, drill-down, slice, dice, top-N and bottom-N counts.

Every report counts fact rows: accidents matched to an hour, a location and a weather reading, including duplicates.
``folder`` is the path to a loaded mart or a folder of raw tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sleetmart.mart import open_mart
from sleetmart.operators.counts import (
    bottom_n,
    count_by,
    count_each_level,
    dice_rows,
    order_by_count_desc,
    slice_rows,
    top_n,
)
from sleetmart.settings import OTTAWA

# Maps each level of the location and date hierarchies to its dimension attribute.
LEVELS = {
    "street": "street_name_highway",
    "neighbourhood": "neighbourhood",
    "city": "city",
    "year": "year",
    "month": "month",
    "day": "day",
    "hour": "hour_start",
}


def rollup_street(spark: SparkSession, folder: str) -> DataFrame:
    """Count accidents per street, in descending order. Streets with the same name are combined across cities."""
    return order_by_count_desc(_counts(spark, folder, "street_name_highway"))


def rollup_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Count accidents per neighbourhood, in descending order."""
    return order_by_count_desc(_counts(spark, folder, "neighbourhood"))


def rollup_city(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per city, most first."""
    return order_by_count_desc(_counts(spark, folder, "city"))


def drill_year(spark: SparkSession, folder: str, city: str = OTTAWA.name) -> DataFrame:
    """Count a city's accidents per year."""
    return _counts(spark, folder, "year", city=city)


def drill_month(spark: SparkSession, folder: str, city: str = OTTAWA.name) -> DataFrame:
    """Count a city's accidents per month name, across all years."""
    return _counts(spark, folder, "month", city=city)


def drill_day(spark: SparkSession, folder: str, city: str = OTTAWA.name) -> DataFrame:
    """Count a city's accidents per day of the month, across all months."""
    return _counts(spark, folder, "day", city=city)


def drill_hour(spark: SparkSession, folder: str, city: str = OTTAWA.name) -> DataFrame:
    """Count a city's accidents per hour of the day, across all dates."""
    return _counts(spark, folder, "hour_start", city=city)


def count_by_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Count accidents at every level of the location and date hierarchies, in a single DataFrame."""
    return count_each_level(open_mart(spark, folder).facts(*LEVELS.values()), LEVELS)


def slice_neighbourhood_years(
    spark: SparkSession, folder: str, neighbourhood: str = "Orleans"
) -> DataFrame:
    """Count a neighbourhood's accidents per year."""
    return _counts(spark, folder, "year", neighbourhood=neighbourhood)


def slice_weekdays(
    spark: SparkSession, folder: str, days: Sequence[str] = ("MONDAY", "FRIDAY")
) -> DataFrame:
    """Count accidents for each of the given days of the week."""
    facts_df = open_mart(spark, folder).facts("day_of_week")
    return count_by(slice_rows(facts_df, "day_of_week", days), "day_of_week")


def slice_monday_hours(
    spark: SparkSession,
    folder: str,
    neighbourhoods: Sequence[str] = ("Nepean", "ByWard Market"),
    first_hour: int = 3,
    last_hour: int = 9,
) -> DataFrame:
    """Count Monday accidents per hour for each given neighbourhood, within an inclusive range of hours."""
    facts_df = open_mart(spark, folder).facts(
        "day_of_week", "hour_start", "neighbourhood"
    )
    monday_df = dice_rows(
        facts_df, col("hour_start").between(first_hour, last_hour), day_of_week="MONDAY"
    )
    return count_by(
        slice_rows(monday_df, "neighbourhood", neighbourhoods), *facts_df.columns
    )


def dice_clear_weather(
    spark: SparkSession, folder: str, city: str = OTTAWA.name, year: int = 2014
) -> DataFrame:
    """Count accidents for a city and year where both the collision report and the station recorded clear weather."""
    filters = {"year": year, "city": city, "weather": "Clear", "environment": "Clear"}
    return _counts(spark, folder, *filters, **filters)


def dice_fatal_dark_humid(
    spark: SparkSession,
    folder: str,
    city: str = OTTAWA.name,
    year: int = 2014,
    humidity_above: float = 50,
) -> DataFrame:
    """Count fatal accidents in dark, humid conditions for a city and year, by month, humidity and light condition."""
    group_cols = ("month", "city", "relative_humidity", "visibility")
    facts_df = open_mart(spark, folder).facts(
        *group_cols, city=city, year=year, is_fatal=True
    )
    is_dark = col("visibility").contains("Dark")
    is_humid = col("relative_humidity") > humidity_above
    return count_by(dice_rows(facts_df, is_dark, is_humid), *group_cols)


def top_neighbourhoods(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the ``n`` neighbourhoods with the most accidents."""
    return top_n(_counts(spark, folder, "neighbourhood"), n)


def top_year(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """Return the ``n`` years with the most accidents."""
    return top_n(_counts(spark, folder, "year"), n)


def bottom_neighbourhoods(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the ``n`` neighbourhoods with the fewest accidents, excluding those with none."""
    return bottom_n(_counts(spark, folder, "neighbourhood"), n)


def bottom_months(
    spark: SparkSession,
    folder: str,
    city: str = OTTAWA.name,
    year: int = 2015,
    n: int = 3,
) -> DataFrame:
    """Return the ``n`` months with the fewest accidents for a city and year, excluding those with none."""
    return bottom_n(_counts(spark, folder, "city", "month", city=city, year=year), n)


def _counts(
    spark: SparkSession, folder: str, *group_cols: str, **filters: object
) -> DataFrame:
    return count_by(open_mart(spark, folder).facts(*group_cols, **filters), *group_cols)
