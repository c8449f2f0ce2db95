"""Profile weather station readings for completeness, reporting gaps and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lead,
    lit,
    min_by,
    when,
)

from sleetmart.functions.clock import SECONDS_PER_MINUTE, to_seconds
from sleetmart.functions.geo import city_centre, distance_km, point_from_columns
from sleetmart.functions.text import empty_to_null
from sleetmart.mart import DerivedMart, open_mart
from sleetmart.operators.checkpoints import build_lookup
from sleetmart.operators.runs import as_intervals, merge_intervals
from sleetmart.plans.hours import with_reading_timestamp
from sleetmart.plans.weather import filter_complete_readings, is_complete, is_present
from sleetmart.settings import OTTAWA, TORONTO
from sleetmart.sources.tables import Sources


def station_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report hours covered and missing-value counts for required fields, per station and year."""
    count_conditions = {
        "reading_count": lit(True),
        "bad_stamps": isnull("observed_at"),
        "missing_temperature": ~is_present("temperature"),
        "missing_dew_point": ~is_present("dew_point"),
        "missing_humidity": ~is_present("relative_humidity"),
        "missing_weather": ~is_present("weather"),
    }
    # Encode each day's hours as a bitmask, so counting distinct hours shuffles daily aggregates instead of readings.
    daily_stats = (
        with_reading_timestamp(Sources(spark, folder)["weather_readings"])
        .groupBy(
            empty_to_null("station_name").alias("station_name"),
            "obs_year",
            "obs_month",
            "obs_day",
        )
        .agg(
            expr("bit_or(shiftleft(1, hour(observed_at))) AS hours"),
            count_if(is_complete()).alias("complete"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    reading_count, *error_counts = (
        F.sum(name).alias(name) for name in count_conditions
    )
    return daily_stats.groupBy("station_name", "obs_year").agg(
        reading_count,
        expr("coalesce(sum(bit_count(hours)), 0) AS hour_count"),
        *error_counts,
        expr("sum(complete) / sum(reading_count) AS complete_share"),
    )


def station_reporting_gaps(
    spark: SparkSession, folder: str, longer_than_minutes: int = 180
) -> DataFrame:
    """Find gaps exceeding ``longer_than_minutes`` between consecutive valid readings of each priority station."""
    readings = open_mart(spark, folder).readings("station_name", "observed_at")
    intervals = as_intervals(readings, col("observed_at"))
    merged_intervals = merge_intervals(
        intervals, ["station_name"], longer_than_minutes * SECONDS_PER_MINUTE
    )
    next_seen = lead("first_at").over(
        Window.partitionBy("station_name").orderBy("first_at")
    )
    gap_seconds = to_seconds(col("next_seen")) - to_seconds(col("last_seen"))
    return (
        merged_intervals.select(
            "station_name",
            col("last_at").alias("last_seen"),
            next_seen.alias("next_seen"),
        )
        .filter("next_seen IS NOT NULL")
        .withColumn("gap_minutes", floor(gap_seconds / SECONDS_PER_MINUTE))
    )


def temperature_outliers(
    spark: SparkSession, folder: str, tolerance: float = 8.05, min_stations: int = 3
) -> DataFrame:
    """Find valid readings that differ by more than ``tolerance`` from the median for their hour and nearest city.

    Only each station's first reading per hour is used, so window partitions never exceed the inventory size.
    """
    readings = open_mart(spark, folder).readings(
        "weather_key",
        "hour_key",
        "station_name",
        "latitude",
        "longitude",
        "temperature",
    )
    is_nearer_ottawa = distance_km(
        city_centre(OTTAWA), point_from_columns()
    ) <= distance_km(city_centre(TORONTO), point_from_columns())
    city_hour_window = Window.partitionBy("city", "hour_key")
    return (
        readings.groupBy("hour_key", "station_name", "latitude", "longitude")
        .agg(
            F.min("weather_key").alias("weather_key"),
            min_by("temperature", "weather_key").alias("temperature"),
        )
        .withColumn("city", when(is_nearer_ottawa, OTTAWA.name).otherwise(TORONTO.name))
        .withColumn("station_count", count("*").over(city_hour_window).cast("int"))
        .withColumn(
            "upper_half",
            _is_at_or_above_median("temperature", lit(1), city_hour_window),
        )
        .withColumn(
            "median_temperature",
            F.min(when(col("upper_half"), col("temperature"))).over(city_hour_window),
        )
        .filter(col("station_count") >= min_stations)
        .filter(F.abs(col("temperature") - col("median_temperature")) > tolerance)
        .select(
            "weather_key",
            "hour_key",
            "city",
            "station_name",
            "station_count",
            "temperature",
            "median_temperature",
        )
    )


def seasonal_temperature_bounds(
    spark: SparkSession, folder: str, margin: float = 30
) -> DataFrame:
    """Propose monthly bounds ``margin`` degrees beyond the median daily high and low, to review the configured ones.

    The medians are exact and are computed from a histogram of distinct temperatures.
    """
    mart = DerivedMart(Sources(spark, folder))
    complete_readings = filter_complete_readings(
        mart.sources["weather_readings"], mart.stations.table
    )
    readings = with_reading_timestamp(complete_readings).filter(
        "observed_at IS NOT NULL"
    )
    histogram = (
        readings.groupBy("station_name", "obs_year", "obs_month", "obs_day")
        .agg(F.max("temperature").alias("high"), F.min("temperature").alias("low"))
        .unpivot("obs_month", ["high", "low"], "extreme", "value")
        .groupBy("obs_month", "extreme", "value")
        .agg(count("*").alias("days"))
    )
    is_upper_half = _is_at_or_above_median(
        "value", col("days"), Window.partitionBy("obs_month", "extreme")
    )
    bounds = (
        histogram.withColumn("upper_half", is_upper_half)
        .groupBy("obs_month")
        .agg(
            expr("sum(days) FILTER (WHERE extreme = 'high') AS station_days"),
            expr(
                "min(value) FILTER (WHERE upper_half AND extreme = 'high') AS typical_high"
            ),
            expr(
                "min(value) FILTER (WHERE upper_half AND extreme = 'low') AS typical_low"
            ),
        )
        .withColumn("proposed_high", ceil(col("typical_high") + margin).cast("double"))
        .withColumn("proposed_low", floor(col("typical_low") - margin).cast("double"))
    )
    return (
        readings.join(build_lookup(bounds).table, "obs_month")
        .groupBy(*bounds.columns)
        .agg(
            expr(
                "count_if(temperature NOT BETWEEN proposed_low AND proposed_high) AS outside_count"
            )
        )
    )


def _is_at_or_above_median(
    value_column: str, weight: Column, window: WindowSpec
) -> Column:
    """Check whether a value's cumulative weight is at least half the total. The smallest match is the lower median."""
    return 2 * F.sum(weight).over(window.orderBy(value_column)) >= F.sum(weight).over(
        window
    )
