"""Spatial analysis of accidents: secondary collisions, hotspots, street networks and response zones.

``folder`` is a loaded mart or a folder of raw tables.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from sleetmart.concurrency import run_concurrently
from sleetmart.functions.clock import timestamp_at_time, to_seconds
from sleetmart.functions.geo import (
    city_centre,
    distance_km,
    has_valid_coordinates,
    point_from_columns,
)
from sleetmart.functions.locations import STREET_COLUMNS
from sleetmart.mart import open_mart
from sleetmart.operators.checkpoints import Lookup, checkpoint, build_lookup
from sleetmart.operators.components import with_component
from sleetmart.operators.counts import COUNT, count_by
from sleetmart.operators.nearest import SiteIndex
from sleetmart.operators.proximity import with_preceding_events
from sleetmart.settings import OTTAWA

# (north, east) offsets to four of a cell's eight neighbours. Edges are undirected, so symmetry covers the rest.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def secondary_collisions(
    spark: SparkSession, folder: str, radius_km: float = 0.25, seconds: int = 3600
) -> DataFrame:
    """Find Ottawa collisions that occurred shortly after others nearby, each with the latest preceding collision."""
    reports = open_mart(spark, folder).ottawa(
        "row_id", "latitude", "longitude", "collision_date", "accident_time"
    )
    second = to_seconds(timestamp_at_time(col("collision_date"), col("accident_time")))
    events = reports.filter(has_valid_coordinates(point_from_columns())).select(
        "row_id", "latitude", "longitude", second.alias("second")
    )
    return with_preceding_events(
        checkpoint(events), radius_km, seconds, near=OTTAWA
    ).select(
        "row_id",
        "forerunner_count",
        col("forerunner.row_id").alias("forerunner_row_id"),
        expr("int(second - forerunner.second) AS gap_seconds"),
        distance_km(point_from_columns(), point_from_columns("forerunner.")).alias(
            "distance_km"
        ),
    )


def collision_hotspots(
    spark: SparkSession, folder: str, cells_per_degree: int = 200, density: int = 2
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``density`` times their city's mean accident count into hotspots."""
    collisions = (
        open_mart(spark, folder)
        .collisions("city", "latitude", "longitude")
        .filter(has_valid_coordinates(point_from_columns()))
    )
    cell_y, cell_x = (
        floor(coordinate * cells_per_degree) for coordinate in point_from_columns()
    )
    binned_collisions = collisions.withColumns({"cell_y": cell_y, "cell_x": cell_x})
    cells = checkpoint(count_by(binned_collisions, "city", "cell_y", "cell_x"))
    city_totals = build_lookup(
        cells.groupBy("city").agg(
            F.sum(COUNT).alias("city_total"), count("*").alias("occupied")
        )
    )

    def build_cell_key(north: int, east: int) -> Column:
        return expr(f"concat_ws(':', city, cell_y + {north}, cell_x + {east})")

    dense_cells = checkpoint(
        cells.join(city_totals.table, "city")
        .filter(col(COUNT) >= density * col("city_total") / col("occupied"))
        .select(*cells.columns, build_cell_key(0, 0).alias("node"))
    )
    neighbour_key = explode(
        array(*(build_cell_key(*offset) for offset in _NEIGHBOUR_OFFSETS))
    )
    candidate_edges = dense_cells.select("node", neighbour_key).toDF("one", "other")
    edges = candidate_edges.join(
        dense_cells.selectExpr("node AS other"), "other", "left_semi"
    )
    return _with_component_totals(
        dense_cells,
        edges,
        F.min(struct("cell_y", "cell_x")).alias("lowest"),
        count("*").alias("hotspot_cells"),
        F.sum(COUNT).alias("hotspot_accidents"),
    ).selectExpr(
        *cells.columns,
        "lowest.cell_y AS hotspot_y",
        "lowest.cell_x AS hotspot_x",
        "hotspot_cells",
        "hotspot_accidents",
    )


def street_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group streets into connected components by reported intersections. Small components suggest invalid names."""
    reports = open_mart(spark, folder).collisions("city", *STREET_COLUMNS)
    # A street paired with null or with itself forms a self-loop, which adds the node without connecting it to others.
    pairs = (
        struct(least(*pair).alias("one"), greatest(*pair).alias("other"))
        for pair in combinations(STREET_COLUMNS, 2)
    )
    intersections = checkpoint(
        reports.select("city", inline(array(*pairs)))
        .filter("one IS NOT NULL")
        .distinct()
    )
    streets = (
        intersections.selectExpr(
            "city",
            "explode(array(one, other)) AS street_name",
            "one != other AS is_link",
        )
        .groupBy("city", "street_name")
        .agg(count_if("is_link").alias("link_count"))
    )
    edges = intersections.select(
        *(
            concat_ws(":", "city", endpoint).alias(endpoint)
            for endpoint in ("one", "other")
        )
    )
    return _with_component_totals(
        streets.withColumn("node", concat_ws(":", "city", "street_name")),
        edges,
        F.min("street_name").alias("network_name"),
        count("*").alias("network_size"),
    ).select(*streets.columns, "network_name", "network_size")


def collision_zones(
    spark: SparkSession, folder: str, radius_km: float = 75, iterations: int = 10
) -> DataFrame:
    """Cluster Ottawa's accidents into response zones using weighted k-means seeded with the neighbourhood points."""
    mart = open_mart(spark, folder)
    within_radius = distance_km(city_centre(OTTAWA), point_from_columns()) <= radius_km
    location_counts = mart.location_counts(
        "latitude", "longitude", city=OTTAWA.name
    ).filter(within_radius)
    seeds = (
        mart.places()
        .filter(within_radius)
        .groupBy("latitude", "longitude")
        .agg(F.min("row_id").alias("zone_id"))
    )
    locations, initial_centroids = run_concurrently(
        spark, lambda: build_lookup(location_counts), lambda: build_lookup(seeds)
    )

    zones = initial_centroids.stored
    for _ in range(iterations):
        centroids = SiteIndex(
            zones.select("zone_id", "latitude", "longitude"),
            order="zone_id",
            max_sites=initial_centroids.rows,
        )
        zones = _update_centroids(locations, centroids)
    return zones


def _update_centroids(locations: Lookup, centroids: SiteIndex) -> DataFrame:
    """Recompute each centroid as the weighted mean of its assigned locations. Empty clusters keep their centroid."""
    assignments = centroids.nearest(locations.stored, locations.rows)
    members = assignments.select("nearest.zone_id", "latitude", "longitude", COUNT)
    weighted_means = (
        expr(
            f"coalesce(try_divide(sum({name} * {COUNT}), sum({COUNT})), min({name})) AS {name}"
        )
        for name in ("latitude", "longitude")
    )
    return (
        members.unionByName(centroids.sites().withColumn(COUNT, lit(0)))
        .filter("zone_id IS NOT NULL")
        .groupBy("zone_id")
        .agg(
            *weighted_means,
            count_if(col(COUNT) > 0).alias("location_count"),
            F.sum(COUNT).alias(COUNT),
        )
    )


def _with_component_totals(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add connected-component totals to each node.

    Uses an aggregation and a join to avoid skew, because one component may contain nearly all nodes.
    """
    labelled_nodes = checkpoint(with_component(nodes, edges))
    return labelled_nodes.join(
        build_lookup(labelled_nodes.groupBy("component").agg(*aggregates)).table,
        "component",
    )
