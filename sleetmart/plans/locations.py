"""Geocode neighbourhoods, deduplicate collision locations, and assign accident and location keys."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from sleetmart.functions.geo import has_coordinates, point_from_columns
from sleetmart.functions.locations import STREET_COLUMNS
from sleetmart.operators.checkpoints import (
    checkpoint_with_metrics,
    create_small_dataframe,
)
from sleetmart.operators.counts import COUNT
from sleetmart.operators.keys import assign_keys
from sleetmart.operators.nearest import SiteIndex
from sleetmart.operators.rows import first_row_per_group
from sleetmart.plans.collisions import ACCIDENT_DETAILS
from sleetmart.settings import DEFAULT_RULES, OTTAWA, TORONTO, Rules
from sleetmart.sources.schemas import SOURCE_SCHEMAS
from sleetmart.sources.tables import Sources

log = logging.getLogger(__name__)

LOCATION_NATURAL_KEY = ["city", "original_location"]
LOCATION_DETAILS = (
    *STREET_COLUMNS,
    "longitude",
    "latitude",
    "hood_name",
    "is_intersection",
)


def geocode(place_names: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add coordinates from each name's first gazetteer entry, even if they are far away or missing."""
    first_matches = first_row_per_group(gazetteer, ["place_name"], "row_id").drop(
        "row_id"
    )
    return place_names.join(first_matches, "place_name", "left").selectExpr(
        "row_id",
        "place_name",
        "nanvl(latitude, NULL) AS latitude",
        "nanvl(longitude, NULL) AS longitude",
    )


def geocode_neighbourhoods(sources: Sources) -> DataFrame:
    """Geocode the source neighbourhoods. If none are listed, Ottawa locations get a null neighbourhood."""
    if "neighbourhood_names" in sources:
        return geocode(sources["neighbourhood_names"], sources["gazetteer"])
    log.warning("The sources list no neighbourhoods, so Ottawa's locations get none")
    return create_small_dataframe(sources.spark, [], SOURCE_SCHEMAS["gazetteer"])


def index_places(places: DataFrame) -> SiteIndex:
    """Index the geocoded neighbourhoods for nearest-neighbour lookups from Ottawa locations."""
    sites, metrics = checkpoint_with_metrics(
        places.withColumn("city", lit(OTTAWA.name)), rows=count("*")
    )
    return SiteIndex(sites, order="row_id", on=["city"], max_sites=metrics["rows"])


def with_nearest_place(
    points: DataFrame, place_index: SiteIndex, point_count: int
) -> DataFrame:
    """Add the nearest ``neighbourhood`` in the same ``city`` and its ``distance_km``; null without coordinates."""
    neighbourhood = when(
        has_coordinates(point_from_columns()), col("nearest.place_name")
    )
    matched = place_index.nearest(points, point_count)
    return matched.select(
        *points.columns, neighbourhood.alias("neighbourhood"), "nearest.distance_km"
    )


def distinct_locations(
    collisions: DataFrame,
    place_index: SiteIndex | None = None,
    first_key: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per location, taking the available detail columns from its first collision.

    If ``place_index`` is given, add ``neighbourhood``: the reported one for Toronto, the nearest place for Ottawa.
    If ``first_key`` is given, add ``location_key`` in order of first appearance. Sum ``accident_count`` if present.
    """
    key_columns = rules.location_identity
    detail_columns = [
        name
        for name in LOCATION_DETAILS
        if name in collisions.columns and name not in key_columns
    ]
    first_row = min_by(struct("row_id", *detail_columns), "row_id").alias("first")
    sum_columns = [COUNT] if COUNT in collisions.columns else []
    grouped = collisions.groupBy(*key_columns).agg(
        first_row, *(F.sum(name).alias(name) for name in sum_columns)
    )
    locations = grouped.select(*key_columns, "first.*", *sum_columns)
    if place_index is None and first_key is None:
        return locations

    locations, metrics = checkpoint_with_metrics(locations, rows=count("*"))
    if first_key is not None:
        locations = assign_keys(
            locations, "location_key", "row_id", section=_city_order(), start=first_key
        )
    if place_index is not None:
        neighbourhood = when(col("city") == TORONTO.name, col("hood_name")).otherwise(
            col("neighbourhood")
        )
        matched = with_nearest_place(locations, place_index, metrics["rows"])
        locations = matched.withColumn("neighbourhood", neighbourhood).drop(
            "hood_name", "distance_km"
        )
    return locations


def assign_accident_keys(collisions: DataFrame, first_key: int = 0) -> DataFrame:
    """Add ``accident_key`` in source order."""
    return assign_keys(
        collisions, "accident_key", "row_id", section=_city_order(), start=first_key
    )


def with_location_keys(
    accidents: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Look up ``location_key`` for each keyed accident and select the staging columns."""
    columns = (
        "accident_key",
        *LOCATION_NATURAL_KEY,
        "row_id",
        "hour_key",
        "observed_at",
        *ACCIDENT_DETAILS,
        "is_fatal",
    )
    joined = join_locations(
        accidents, locations.select(*rules.location_identity, "location_key"), rules
    )
    return joined.select(*columns, "location_key")


def join_locations(
    df: DataFrame, locations: DataFrame, rules: Rules, how: str = "inner"
) -> DataFrame:
    """Join on the columns that identify a location. Optional keys, such as the cross street, are null-safe."""
    nullable_keys = [
        name for name in rules.location_identity if name not in LOCATION_NATURAL_KEY
    ]
    if not nullable_keys:
        return df.join(locations, LOCATION_NATURAL_KEY, how)
    left, right = (
        side.withColumn("_identity", struct(*nullable_keys)) for side in (df, locations)
    )
    return left.join(
        right.drop(*nullable_keys), [*LOCATION_NATURAL_KEY, "_identity"], how
    ).drop("_identity")


def _city_order() -> Column:
    """Return the sort expression for key assignment: Toronto first, then Ottawa."""
    return (col("city") != TORONTO.name).cast("int")
