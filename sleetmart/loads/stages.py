"""Individual load stages as standalone jobs, for inspecting a step or exporting its result to another tool.

Each job reads the raw tables in ``folder``. Jobs that take an ``output`` write their result to a table under it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sleetmart.mart import DerivedMart
from sleetmart.operators.rows import missing_to_null
from sleetmart.plans import collisions, hours, weather
from sleetmart.plans.locations import index_places, with_nearest_place
from sleetmart.settings import OTTAWA
from sleetmart.sources.schemas import MEASURES
from sleetmart.sources.tables import Sources
from sleetmart.storage.staging import output_tables


def priority_stations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the province's stations within 75 km of either city, with corrected coordinates and both distances."""
    stations = weather.stations_near_cities(Sources(spark, folder)["station_inventory"])
    return output_tables(spark, output).replace("priority_stations", stations)


def priority_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the priority station readings that have temperature, dew point, humidity and weather text."""
    mart = DerivedMart(Sources(spark, folder))
    readings = weather.filter_complete_readings(
        mart.sources["weather_readings"], mart.stations.table
    )
    return output_tables(spark, output).replace(
        "priority_readings", readings.drop("latitude", "longitude")
    )


def observed_hours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the distinct valid timestamps in the first weather file, keyed in order of first appearance."""
    keyed_hours = hours.assign_hour_keys(
        hours.first_file_timestamps(Sources(spark, folder)["weather_readings"])
    )
    return output_tables(spark, output).replace(
        "observed_hours", keyed_hours.drop("observed_at")
    )


def clean_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the priority readings within seasonal and physical limits, with their hour and weather keys."""
    columns = (
        "weather_key",
        "row_id",
        "hour_key",
        "observed_at",
        "station_name",
        *MEASURES,
        "weather",
    )
    readings = DerivedMart(Sources(spark, folder)).readings(*columns)
    return output_tables(spark, output).replace("clean_readings", readings)


def combine_collision_years(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Combine Ottawa's yearly collision files into one table with normalized dates."""
    combined = collisions.combine_years(Sources(spark, folder)["ottawa_collisions"])
    return output_tables(spark, output).replace("combined_ottawa", combined)


def clean_ottawa_collisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return Ottawa's collisions rounded to an hour in the hour dimension, with codes stripped from their labels."""
    mart = DerivedMart(Sources(spark, folder))
    cleaned = collisions.clean_ottawa(
        mart.sources["ottawa_collisions"], mart.hour_keys.table
    )
    return output_tables(spark, output).replace(
        "clean_ottawa", cleaned.drop("observed_at")
    )


def clean_toronto_collisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return Toronto's collisions that match the hour dimension, with area codes stripped from neighbourhood names."""
    mart = DerivedMart(Sources(spark, folder))
    cleaned = collisions.clean_toronto(
        mart.sources["toronto_collisions"], mart.hour_keys.table
    )
    return output_tables(spark, output).replace(
        "clean_toronto", cleaned.drop("observed_at")
    )


def split_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct Ottawa location string into its format, street and cross streets."""
    location_texts = (
        Sources(spark, folder)["ottawa_collisions"]
        .select("location_text")
        .filter("location_text != ''")
    )
    return collisions.with_streets(location_texts.distinct())


def conform_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Conform both cities' cleaned collisions to one schema, with time of day and fatal and intersection flags."""
    return (
        DerivedMart(Sources(spark, folder))
        .collisions(*collisions.CONFORMED_COLUMNS)
        .drop("observed_at")
    )


def nearest_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Return the neighbourhood nearest to each Ottawa collision's own coordinates, and the distance to it."""
    mart = DerivedMart(Sources(spark, folder))
    reports = mart.sources["ottawa_collisions"]
    points = missing_to_null(
        reports.select(
            "row_id", lit(OTTAWA.name).alias("city"), "latitude", "longitude"
        )
    )
    matched = with_nearest_place(points, index_places(mart.places()), reports.count())
    return matched.select("row_id", "neighbourhood", "distance_km")
