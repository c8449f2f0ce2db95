"""Check the load's assumptions: unique coordinates per station name, Toronto severity and the holiday table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, year

from sleetmart.functions.geo import distance_km, point_from_columns
from sleetmart.mart import DerivedMart, open_mart
from sleetmart.operators.counts import COUNT
from sleetmart.plans.weather import stations_near_cities
from sleetmart.sources.holidays import ontario_holidays
from sleetmart.sources.tables import Sources


def station_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find station names with conflicting coordinates and count their readings, which all get the first station's."""
    mart = DerivedMart(Sources(spark, folder))
    reading_counts = (
        mart.readings("station_name")
        .groupBy("station_name")
        .agg(count("*").alias("reading_count"))
    )
    station_lookup = mart.stations.table.withColumnsRenamed(
        {"latitude": "kept_latitude", "longitude": "kept_longitude"}
    )
    return (
        stations_near_cities(mart.sources["station_inventory"])
        .select("station_name", "latitude", "longitude")
        .distinct()
        .join(station_lookup, "station_name")
        .groupBy("station_name")
        .agg(
            count("*").alias("point_count"),
            F.max(distance_km(point_from_columns("kept_"), point_from_columns())).alias(
                "farthest_km"
            ),
        )
        .filter("point_count > 1")
        .join(reading_counts, "station_name", "left")
        .fillna(0, ["reading_count"])
    )


def toronto_severity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count Toronto accidents classified as fatal in the source, per year. The mart flags every one as fatal."""
    reports = (
        open_mart(spark, folder)
        .toronto("collision_date", "street1", "acclass")
        .filter("street1 IS NOT NULL")
    )
    return (
        reports.groupBy(year("collision_date").alias("year"))
        .agg(
            count("*").alias(COUNT),
            expr("count_if(lower(trim(acclass)) = 'fatal') AS reported_fatal"),
            expr("count_if(acclass IS NULL) AS unclassified"),
        )
        .withColumn(
            "fatal_share", expr(f"try_divide(reported_fatal, {COUNT} - unclassified)")
        )
    )


def holiday_calendar_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the hour dimension with Ontario's holiday rules for each mart date that either marks as a holiday."""
    days = open_mart(spark, folder).hours("date", "year", "holiday_name").distinct()
    return (
        days.join(ontario_holidays(days).toDF("date", "name_by_rule"), "date", "left")
        .filter("holiday_name IS NOT NULL OR name_by_rule IS NOT NULL")
        .selectExpr(
            "date",
            "holiday_name",
            "name_by_rule",
            "holiday_name <=> name_by_rule AS agrees",
        )
    )
