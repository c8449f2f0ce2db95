"""Weather enrichment for accidents: fallback readings, spatial interpolation and lookback aggregates.

``folder`` is a loaded mart or a folder of raw tables.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
)

from sleetmart.concurrency import run_concurrently
from sleetmart.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    from_seconds,
    to_seconds,
)
from sleetmart.functions.geo import has_coordinates, point_from_columns
from sleetmart.functions.labels import is_precipitation
from sleetmart.mart import Mart, open_mart
from sleetmart.operators.checkpoints import checkpoint, build_lookup
from sleetmart.operators.nearest import SiteIndex
from sleetmart.operators.rows import with_columns_once
from sleetmart.plans.facts import index_readings, with_nearest_reading

# Clamp distances to this minimum so that a station at zero distance does not get an infinite weight.
MIN_WEIGHTING_DISTANCE_KM = 0.1

# Each station's series is partitioned into time buckets of this many lookback periods for parallel processing.
LOOKBACKS_PER_BUCKET = 100

_STATION_READING_COLUMNS = (
    "station_name",
    "observed_at",
    "latitude",
    "longitude",
    "reading_order",
)


def recover_missing_weather(
    spark: SparkSession, folder: str, max_age_minutes: int = 180
) -> DataFrame:
    """Match accidents in hours with no readings to the nearest station's reading at the latest prior timestamp."""
    mart = open_mart(spark, folder)
    accidents, fallback_timestamps, all_readings = run_concurrently(
        spark,
        lambda: _get_accident_points(mart),
        lambda: _get_fallback_timestamps(
            mart.reporting_hours.stored, max_age_minutes * SECONDS_PER_MINUTE
        ),
        lambda: mart.readings(*_STATION_READING_COLUMNS),
    )
    unmatched = (
        accidents.join(mart.reporting_hours.table, "observed_at", "left_anti")
        .withColumnRenamed("observed_at", "silent_hour")
        .join(fallback_timestamps, "silent_hour", "left")
    )
    readings = checkpoint(
        all_readings.join(fallback_timestamps, "observed_at", "left_semi")
    )
    matched = with_nearest_reading(
        unmatched, index_readings(readings, "reading_order", mart.station_count)
    )
    weather_keys = mart.with_weather_key(
        readings.select("reading_order", "station_name")
    )
    enriched = matched.join(checkpoint(weather_keys), "reading_order", "left")
    return enriched.select("accident_key", "weather_key", "station_name", "age_minutes")


def interpolate_collision_weather(
    spark: SparkSession, folder: str, stations: int = 3
) -> DataFrame:
    """Interpolate each accident's temperature and humidity from the nearest stations by inverse squared distance."""
    mart = open_mart(spark, folder)
    measures = ("temperature", "relative_humidity")

    def index_stations() -> SiteIndex:
        candidates = _get_first_readings(
            mart.readings(*_STATION_READING_COLUMNS, *measures), *measures
        ).drop("station_name")
        return SiteIndex(
            candidates,
            order="reading_order",
            on=["observed_at"],
            max_sites=mart.station_count,
        )

    accidents, index = run_concurrently(
        spark, lambda: _get_accident_points(mart), index_stations
    )
    matched = index.neighbours(
        accidents.filter(has_coordinates(point_from_columns())), stations
    )

    def weighted_sum(value: str) -> Column:
        weight = f"pow(greatest(site.distance_km, {MIN_WEIGHTING_DISTANCE_KM}D), -2)"
        return expr(
            f"aggregate(neighbours, 0D, (total, site) -> total + {value} * {weight})"
        )

    return (
        with_columns_once(matched, {"neighbours": col("neighbours")})
        .filter("neighbours IS NOT NULL")
        .select(
            "accident_key",
            array_size("neighbours").alias("station_count"),
            array_max("neighbours.distance_km").alias("farthest_km"),
            *(
                (weighted_sum(f"site.{name}") / weighted_sum("1")).alias(name)
                for name in measures
            ),
        )
    )


def weather_before_collision(
    spark: SparkSession, folder: str, minutes: int = 360
) -> DataFrame:
    """Summarise precipitation and refreezing at the matched station in the lookback window before each accident."""
    mart = open_mart(spark, folder)

    def index_series() -> tuple[DataFrame, SiteIndex]:
        readings = mart.readings(*_STATION_READING_COLUMNS, "temperature", "weather")
        flagged = readings.withColumn("wet", is_precipitation("weather"))
        first_readings = checkpoint(_get_first_readings(flagged, "temperature", "wet"))
        return first_readings, index_readings(
            first_readings, "reading_order", mart.station_count
        )

    accidents, (series, index) = run_concurrently(
        spark, lambda: _get_accident_points(mart), index_series
    )
    return (
        with_nearest_reading(accidents, index)
        .select("accident_key", "reading_order")
        .join(
            _summarise_prior_readings(series, minutes * SECONDS_PER_MINUTE),
            "reading_order",
        )
        .drop("reading_order")
    )


def _get_accident_points(mart: Mart) -> DataFrame:
    return mart.accidents("accident_key", "observed_at", "latitude", "longitude")


def _get_fallback_timestamps(
    reading_timestamps: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Map each hour with no readings (``silent_hour``) to the latest prior ``observed_at`` and its age.

    Exploding each timestamp into the full hours up to ``max_age_seconds`` later turns the as-of join into a group-by.
    """
    second = col("second")
    age = col("hour") - col("second")
    age_minutes = (age / SECONDS_PER_MINUTE).cast("int")
    return build_lookup(
        reading_timestamps.withColumn("second", to_seconds(col("observed_at")))
        .withColumn(
            "step",
            explode(
                sequence(lit(1), lit(math.ceil(max_age_seconds / SECONDS_PER_HOUR)))
            ),
        )
        .withColumn(
            "hour", (floor(second / SECONDS_PER_HOUR) + col("step")) * SECONDS_PER_HOUR
        )
        .filter(age.between(1, max_age_seconds))
        .groupBy(from_seconds(col("hour")).alias("silent_hour"))
        .agg(
            F.max("observed_at").alias("observed_at"),
            F.min(age_minutes).alias("age_minutes"),
        )
        .join(reading_timestamps.toDF("silent_hour"), "silent_hour", "left_anti")
    ).table


def _get_first_readings(readings: DataFrame, *value_columns: str) -> DataFrame:
    """Return the first reading per station and timestamp. Plain numeric aggregates keep this a hash aggregation."""
    first_values = (
        min_by(name, "reading_order").alias(name)
        for name in ("latitude", "longitude", *value_columns)
    )
    return readings.groupBy("station_name", "observed_at").agg(
        F.min("reading_order").alias("reading_order"), *first_values
    )


def _summarise_prior_readings(series: DataFrame, lookback_seconds: int) -> DataFrame:
    """For each reading, aggregate the station's prior readings within the lookback window.

    Rows at the end of a time bucket are replicated into the next, so windows that cross a boundary are complete.
    """
    bucket_seconds = lookback_seconds * LOOKBACKS_PER_BUCKET
    row_bucket, last_bucket = (
        floor((col("second") + offset) / bucket_seconds)
        for offset in (0, lookback_seconds)
    )
    lookback_window = (
        Window.partitionBy("station_name", "stretch")
        .orderBy("second")
        .rangeBetween(-lookback_seconds, -1)
    )
    aggregates = {
        "reading_count": count("*").over(lookback_window).cast("int"),
        "precipitation_count": count_if("wet").over(lookback_window).cast("int"),
        "min_temperature": F.min("temperature").over(lookback_window),
        "max_temperature": F.max("temperature").over(lookback_window),
    }
    return (
        series.withColumn("second", to_seconds(col("observed_at")))
        .withColumn("stretch", explode(sequence(row_bucket, last_bucket)))
        .withColumns(aggregates)
        .filter(col("stretch") == row_bucket)
        .withColumn(
            "fresh_frost", expr("(temperature <= 0 AND max_temperature > 0) IS TRUE")
        )
        .select("reading_order", *aggregates, "fresh_frost")
    )
