"""Hourly time series of accidents and weather per city (including hours with no accidents) and readings per station.

``folder`` is a loaded mart or a folder of raw tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from sleetmart.concurrency import run_concurrently
from sleetmart.functions.clock import SECONDS_PER_HOUR, from_seconds, to_seconds
from sleetmart.functions.geo import city_centre, distance_km, point_from_columns
from sleetmart.functions.labels import mentions, weather_terms
from sleetmart.mart import Mart, open_mart
from sleetmart.operators.checkpoints import checkpoint
from sleetmart.operators.counts import COUNT, count_per_city
from sleetmart.operators.rows import first_row_per_group
from sleetmart.operators.runs import as_intervals, merge_intervals
from sleetmart.settings import CITIES, City


def build_hourly_series(
    mart: Mart, reading_columns: Sequence[str], hour_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``city`` and full hour (``hour_at``), with the accident count and the requested columns.

    Reading columns come from the reporting station nearest the city centre, and are null if no station reported.
    """
    struct_columns = list(dict.fromkeys(["reading_order", *reading_columns]))
    hours, accidents, readings = run_concurrently(
        mart.spark,
        lambda: mart.hours("observed_at", *hour_columns),
        lambda: mart.accidents("city", "observed_at"),
        lambda: mart.readings("observed_at", "latitude", "longitude", *struct_columns),
    )

    def get_nearest_reading(city: City) -> Column:
        distance = distance_km(city_centre(city), point_from_columns()).alias("km")
        return F.min(struct(distance, *struct_columns)).alias(city.name)

    counts = count_per_city(
        accidents, hours.filter("minute(observed_at) = 0"), "observed_at"
    )
    weather = (
        readings.groupBy("observed_at")
        .agg(*map(get_nearest_reading, CITIES))
        .unpivot("observed_at", [city.name for city in CITIES], "city", "reading")
    )
    return counts.join(weather, ["city", "observed_at"], "left").selectExpr(
        "city",
        *hour_columns,
        "observed_at AS hour_at",
        COUNT,
        *(f"reading.{name}" for name in reading_columns),
    )


def city_hour_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly accident counts per city, joined with the weather reading nearest the city centre."""
    mart = open_mart(spark, folder)
    measures = ("temperature", "wind_speed", "visibility", "weather")
    series = mart.with_weather_key(
        build_hourly_series(mart, ["reading_order", *measures], ["hour_key"])
    )
    return series.select("city", "hour_key", "hour_at", COUNT, "weather_key", *measures)


def fill_station_hours(
    spark: SparkSession, folder: str, max_gap_hours: int = 3
) -> DataFrame:
    """Return the first reading per station and full hour, filling short gaps by linear interpolation.

    Interpolated rows are marked ``filled``, with the weather text and key forward-filled. Readings are deduplicated by
    station and hour before the shuffle, so window partitions are bounded by the time span, not the reporting frequency.
    """
    measures = ("temperature", "dew_point", "relative_humidity")
    mart = open_mart(spark, folder)
    readings = mart.readings(
        "station_name", "observed_at", "reading_order", *measures, "weather"
    )
    first_readings = first_row_per_group(
        readings.filter("minute(observed_at) = 0"),
        ["station_name", "observed_at"],
        "reading_order",
    )

    second = to_seconds(col("observed_at"))
    next_reading = lead(struct(second.alias("second"), *measures))
    gap_hours = ((col("next.second") - second) / SECONDS_PER_HOUR).cast("int")
    hour_offsets = sequence(
        lit(0), when(gap_hours <= max_gap_hours, gap_hours - 1).otherwise(0)
    )
    series = mart.with_weather_key(first_readings).select(
        "*",
        next_reading.over(
            Window.partitionBy("station_name").orderBy("observed_at")
        ).alias("next"),
    )

    def interpolate(name: str) -> Column:
        delta = when(
            col("step") > 0, (col(f"next.{name}") - col(name)) * col("step") / gap_hours
        )
        return coalesce(col(name) + delta, name).alias(name)

    return series.withColumn("step", explode(hour_offsets)).select(
        "station_name",
        from_seconds(second + col("step") * SECONDS_PER_HOUR).alias("hour_at"),
        (col("step") > 0).alias("filled"),
        "weather_key",
        *map(interpolate, measures),
        "weather",
    )


def collision_rate_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accidents per hour for each weather term, and the ratio to the city's overall rate.

    Normalising by hours makes rare and common weather comparable.
    """
    hours = build_hourly_series(open_mart(spark, folder), ["weather"]).filter(
        "weather IS NOT NULL"
    )
    by_weather = hours.groupBy("city", "weather")
    weather_counts = checkpoint(
        by_weather.agg(count("*").alias("hour_count"), F.sum(COUNT).alias(COUNT))
    )
    city_rates = weather_counts.groupBy("city").agg(
        expr(f"sum({COUNT}) / sum(hour_count) AS city_rate")
    )
    return (
        weather_counts.withColumn("weather_term", explode(weather_terms("weather")))
        .groupBy("city", "weather_term")
        .agg(F.sum("hour_count").alias("hour_count"), F.sum(COUNT).alias(COUNT))
        .withColumn("accidents_per_hour", col(COUNT) / col("hour_count"))
        .join(city_rates, "city")
        .withColumn("relative_rate", try_divide("accidents_per_hour", "city_rate"))
        .drop("city_rate")
    )


def snow_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive snowy hours into intervals per city, with the accident count and minimum temperature."""
    snowy_hours = build_hourly_series(
        open_mart(spark, folder), ["temperature", "weather"]
    ).filter(mentions("weather", "snow"))
    intervals = as_intervals(snowy_hours, col("hour_at")).withColumn("hours", lit(1))
    spells = merge_intervals(
        intervals,
        ["city"],
        SECONDS_PER_HOUR,
        {"hours": F.sum, COUNT: F.sum, "temperature": F.min},
    )
    return spells.selectExpr(
        "city",
        "first_at AS first_hour",
        "last_at AS last_hour",
        "int(hours) AS hour_count",
        COUNT,
        "temperature AS min_temperature",
    )
