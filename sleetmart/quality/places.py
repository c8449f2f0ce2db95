"""Check how accurately the mart's coordinates and street names represent accident locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_replace,
    upper,
    when,
)

from sleetmart.concurrency import run_concurrently
from sleetmart.functions.geo import distance_km, point_from_columns
from sleetmart.mart import open_mart
from sleetmart.operators.checkpoints import checkpoint, build_lookup
from sleetmart.operators.counts import COUNT, count_by
from sleetmart.operators.nearest import SiteIndex
from sleetmart.operators.rows import first_row_per_group
from sleetmart.operators.spelling import suggest_spellings
from sleetmart.plans.collisions import conform_toronto
from sleetmart.plans.locations import distinct_locations, join_locations
from sleetmart.settings import Rules

CROSS_STREET_RULES = Rules(location_columns=("original_location", "intersection_2"))


def location_point_drift(
    spark: SparkSession, folder: str, far_km: float = 0.5
) -> DataFrame:
    """Report the distances between each location's coordinates in the mart and those of its collisions."""
    mart = open_mart(spark, folder)
    join_keys = mart.rules.location_identity
    locations = mart.locations(*join_keys, "location_key", "latitude", "longitude")
    location_lookup = build_lookup(
        locations.withColumnsRenamed(
            {"latitude": "kept_latitude", "longitude": "kept_longitude"}
        )
    )
    return (
        join_locations(
            mart.collisions(*join_keys, "latitude", "longitude"),
            location_lookup.table,
            mart.rules,
        )
        .withColumn(
            "km", distance_km(point_from_columns(), point_from_columns("kept_"))
        )
        .groupBy("location_key", "city")
        .agg(
            count("*").alias(COUNT),
            count("km").alias("measured_count"),
            count_if(col("km") > far_km).alias("far_count"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )


def locations_by_crossing(spark: SparkSession, folder: str) -> DataFrame:
    """Return Toronto locations keyed by street and cross street, with the impact of using that key.

    For each crossing, count the facts whose neighbourhood or station would differ from the street-level match.
    """
    mart = open_mart(spark, folder)
    columns = (
        *CROSS_STREET_RULES.location_identity,
        "row_id",
        "observed_at",
        "latitude",
        "longitude",
        "hood_name",
    )
    reports = checkpoint(
        conform_toronto(mart.toronto("*"), mart.rules).select(
            *columns, lit(1).alias(COUNT)
        )
    )
    crossings = checkpoint(
        distinct_locations(reports, first_key=0, rules=CROSS_STREET_RULES)
    )
    streets = distinct_locations(crossings, first_key=0).selectExpr(
        "original_location",
        "location_key",
        "struct(latitude, longitude, hood_name) AS street",
    )
    crossings = crossings.withColumnRenamed("location_key", "crossing_key")
    crossings = build_lookup(
        crossings.join(build_lookup(streets).table, "original_location")
    )

    readings = mart.readings(
        "observed_at", "latitude", "longitude", "reading_order", "station_name"
    )
    candidates = first_row_per_group(
        readings, ["observed_at", "latitude", "longitude"], "reading_order"
    )
    station_index = SiteIndex(
        candidates,
        order="reading_order",
        on=["observed_at"],
        max_sites=mart.station_count,
    )
    hourly_counts = count_by(
        reports, *CROSS_STREET_RULES.location_identity, "observed_at"
    ).withColumnRenamed(COUNT, "facts")
    crossing_matches = station_index.nearest(
        join_locations(hourly_counts, crossings.table, CROSS_STREET_RULES)
    ).selectExpr(
        "crossing_key",
        "observed_at",
        "facts",
        "street.latitude",
        "street.longitude",
        "nearest.station_name AS own_station",
        "hood_name IS DISTINCT FROM street.hood_name AS moved",
    )
    station_changed = col("own_station") != col("nearest.station_name")
    count_conditions = {
        "fact_count": lit(True),
        "neighbourhood_changes": col("moved"),
        "station_changes": station_changed,
        "changed_facts": col("moved") | station_changed,
    }
    change_counts = (
        station_index.nearest(
            checkpoint(crossing_matches.filter("own_station IS NOT NULL"))
        )
        .groupBy("crossing_key")
        .agg(
            *(
                F.sum(when(condition, col("facts"))).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    location_columns = (
        "location_key",
        "original_location",
        "intersection_2",
        "longitude",
        "latitude",
    )
    return (
        crossings.stored.join(change_counts, "crossing_key", "left")
        .select(
            "crossing_key",
            *location_columns,
            col("hood_name").alias("neighbourhood"),
            COUNT,
            *count_conditions,
        )
        .fillna(0, list(count_conditions))
    )


def match_distance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report match distances per city and station, and how often a nearer station had no valid reading."""
    mart = open_mart(spark, folder)

    def index_stations() -> SiteIndex:
        readings = mart.readings("latitude", "longitude", "reading_order")
        points = readings.groupBy("latitude", "longitude").agg(
            F.min("reading_order").alias("reading_order")
        )
        return SiteIndex(points, order="reading_order", max_sites=mart.station_count)

    columns = (
        "city",
        "latitude",
        "longitude",
        "station_name",
        "station_latitude",
        "station_longitude",
    )
    matches, station_index = run_concurrently(
        spark,
        lambda: build_lookup(count_by(mart.facts(*columns), *columns)),
        index_stations,
    )
    return (
        station_index.nearest(matches.stored, matches.rows)
        .withColumn(
            "km", distance_km(point_from_columns(), point_from_columns("station_"))
        )
        .withColumn(
            "nearest_km",
            distance_km(point_from_columns(), point_from_columns("nearest.")),
        )
        .groupBy("city", "station_name")
        .agg(
            expr(f"sum({COUNT}) AS fact_count"),
            expr(f"sum(if(km IS NULL, {COUNT}, 0)) AS unlocated_count"),
            expr(f"sum(if(nearest_km < km, {COUNT}, 0)) AS fallback_count"),
            expr(
                f"sum(km * {COUNT}) / sum({COUNT}) FILTER (WHERE km IS NOT NULL) AS mean_km"
            ),
            F.max("km").alias("max_km"),
        )
    )


def street_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for street names that are one edit away from a more frequent name in the same city."""
    streets = (
        open_mart(spark, folder).collisions("city", "street_name_highway").dropna()
    )
    normalized = streets.withColumn(
        "street_name", regexp_replace(upper("street_name_highway"), " {2,}", " ")
    )
    return suggest_spellings(
        count_by(normalized, "city", "street_name"), ["city"], "street_name", COUNT
    )
