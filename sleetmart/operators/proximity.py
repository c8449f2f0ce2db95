"""Count preceding events within a radius and a time window, without a quadratic self-join in dense areas.

Events with the same coordinates and second are aggregated into a *spot*. The spots of one small grid cell and period
form a *patch*, which has a bounding box and running totals with at most one entry per second. Each spot is joined only
to its neighbouring patches. A patch fully within the radius is counted from its totals, however many events it holds.
A patch that crosses the circle's boundary is tested spot by spot if it is small, and is otherwise subdivided and matched
again. The work per spot therefore scales with the boundary's length, or the square root of the nearby event count.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    explode,
    expr,
    first,
    floor,
    get,
    lit,
    radians,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from sleetmart.functions.geo import EARTH_RADIUS_KM, distance_km, point_from_columns
from sleetmart.operators.checkpoints import (
    checkpoint,
    build_lookup,
    checkpoint_with_metrics,
)
from sleetmart.operators.rows import union_all
from sleetmart.settings import City

PATCHES_PER_RADIUS = 4
RADII_PER_CELL = 4
PARTS_PER_SIDE = 2
MAX_TESTED_SPOTS = 16

_AXES = ("east", "north", "up")
_POINT_COLUMNS = ["latitude", "longitude", "second"]
_TOLERANCE_KM = 1e-9

# Below this side length, rounding error would keep patches on the boundary however often they were subdivided.
_MIN_SIDE_KM = 1e-7


class PatchMatches(NamedTuple):
    """The matches for one patch size and the number of distance tests they required."""

    found: DataFrame
    distance_tests: int


def with_preceding_events(
    events: DataFrame, radius_km: float, window_seconds: int, near: City
) -> DataFrame:
    """Return the events that follow others by 1 to ``window_seconds`` seconds and lie within ``radius_km`` of them.

    ``events`` has ``row_id``, ``latitude``, ``longitude`` and ``second``. Adds ``forerunner_count`` and the struct
    ``forerunner``, with the same four fields of the latest preceding event; ties go to the lowest ``row_id``. The grid
    is true to scale around ``near``. Elsewhere it is distorted, which affects performance but never the result.
    """
    totals = (
        union_all(
            matches.found
            for matches in iter_patch_matches(events, radius_km, window_seconds, near)
        )
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.sum("events").alias("forerunner_count"),
            F.max("entry").dropFields("seniority").alias("forerunner"),
        )
        .filter("forerunner_count > 0")
    )
    return events.join(build_lookup(totals).table, _POINT_COLUMNS)


def iter_patch_matches(
    events: DataFrame, radius_km: float, window_seconds: int, near: City
) -> Iterator[PatchMatches]:
    """Yield, for each patch size, every spot's partial ``events`` counts and their latest ``entry``."""
    side = radius_km / PATCHES_PER_RADIUS
    spots = checkpoint(
        events.groupBy(*_POINT_COLUMNS)
        .agg(count("*").alias("events"), F.min("row_id").alias("row_id"))
        .withColumns(
            {
                **_local_axes(near),
                "period": floor(col("second") / window_seconds),
                "parent": lit(0),
            }
        )
        .withColumn(
            "patch",
            array(_grid_index("east", side), _grid_index("north", side), "period"),
        )
        .withColumn(
            "entry",
            expr("struct(second, ~row_id AS seniority, row_id, latitude, longitude)"),
        )
    )
    pairs = _join_neighbouring_patches(spots, _aggregate_patches(spots), radius_km)
    in_window = (col("second") - col("entry.second")).between(1, window_seconds)
    while True:
        matched = _match_patches(
            pairs, radius_km, window_seconds, can_divide=side > _MIN_SIDE_KM
        )
        matched, metrics = checkpoint_with_metrics(
            matched, tests=F.sum("tests"), crowded=F.sum(size("crowded"))
        )
        boundary_matches = (
            matched.select(*_POINT_COLUMNS, explode("rim").alias("patch"))
            .join(spots.select("patch", "events", "entry"), "patch")
            .filter(
                in_window
                & (
                    distance_km(point_from_columns(), point_from_columns("entry."))
                    <= radius_km
                )
            )
        )
        yield PatchMatches(
            matched.select(*_POINT_COLUMNS, "events", "entry").unionByName(
                boundary_matches.drop("patch")
            ),
            metrics["tests"] or 0,
        )
        if not metrics["crowded"]:
            return

        side /= PARTS_PER_SIDE
        probes = matched.select(
            *_POINT_COLUMNS, *_AXES, explode("crowded").alias("parent")
        )
        child_patch = concat(
            "patch", array(_grid_index("east", side), _grid_index("north", side))
        )
        subdivided = spots.withColumns({"parent": col("patch"), "patch": child_patch})
        spots = checkpoint(
            subdivided.join(
                build_lookup(probes.select("parent").distinct()).table,
                "parent",
                "left_semi",
            )
        )
        pairs = probes.join(build_lookup(_aggregate_patches(spots)).table, "parent")


def _local_axes(near: City) -> dict[str, Column]:
    """Return Cartesian coordinates in km with ``up`` through the city. Dropping an axis only shortens distances."""
    latitude = radians("latitude")
    delta_lon = radians(col("longitude") - near.longitude)
    equatorial = cos(latitude) * cos(delta_lon)
    polar = sin(latitude)
    sine = math.sin(math.radians(near.latitude))
    cosine = math.cos(math.radians(near.latitude))
    unit_vector = (
        cos(latitude) * sin(delta_lon),
        polar * cosine - equatorial * sine,
        polar * sine + equatorial * cosine,
    )
    return {axis: value * EARTH_RADIUS_KM for axis, value in zip(_AXES, unit_vector)}


def _grid_index(axis: str, side: float, offset: float = 0) -> Column:
    return floor((col(axis) + offset) / side)


def _aggregate_patches(spots: DataFrame) -> DataFrame:
    bound_aggregates = {"low": F.min, "high": F.max}
    bounds = {
        f"{axis}_{suffix}": (aggregate, axis)
        for axis in _AXES
        for suffix, aggregate in bound_aggregates.items()
    }
    per_second = spots.groupBy("patch", "second").agg(
        first("parent").alias("parent"),
        count("*").alias("spots"),
        F.sum("events").alias("events"),
        F.max("entry").alias("entry"),
        *(aggregate(axis).alias(name) for name, (aggregate, axis) in bounds.items()),
    )
    running_totals = per_second.withColumn(
        "so_far", F.sum("events").over(Window.partitionBy("patch").orderBy("second"))
    )
    return running_totals.groupBy("patch", "parent").agg(
        F.sum("spots").alias("spots"),
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        sort_array(collect_list(struct("entry", "so_far"))).alias("timeline"),
        *(aggregate(name).alias(name) for name, (aggregate, _) in bounds.items()),
    )


def _join_neighbouring_patches(
    spots: DataFrame, patches: DataFrame, radius_km: float
) -> DataFrame:
    """Join each spot to the patches of the same or previous period that are in range of its grid cell."""
    cell_km = radius_km * RADII_PER_CELL
    buffer_km = radius_km + _TOLERANCE_KM
    candidates = patches.withColumn(
        "period", expr("explode(array(patch[2], patch[2] + 1))")
    )
    probes = spots.select(*_POINT_COLUMNS, *_AXES, "period")
    for axis in ("east", "north"):
        covered_cells = sequence(
            _grid_index(f"{axis}_low", cell_km, -buffer_km),
            _grid_index(f"{axis}_high", cell_km, buffer_km),
        )
        candidates = candidates.withColumn(f"{axis}_cell", explode(covered_cells))
        probes = probes.withColumn(f"{axis}_cell", _grid_index(axis, cell_km))
    return probes.join(candidates, ["east_cell", "north_cell", "period"])


def _match_patches(
    pairs: DataFrame, radius_km: float, window_seconds: int, can_divide: bool
) -> DataFrame:
    """Aggregate each spot's ``events`` and latest ``entry`` over the patches fully in range.

    Boundary patches are listed in ``rim``, to be tested spot by spot, or in ``crowded``, to be subdivided.
    """

    def box_distance(offset_template: str) -> Column:
        return sqrt(
            expr(
                " + ".join(f"pow({offset_template.format(axis)}, 2)" for axis in _AXES)
            )
        )

    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    intersects = (
        box_distance("greatest({0}_low - {0}, {0} - {0}_high, 0)")
        <= chord_km + _TOLERANCE_KM
    )
    is_contained = (
        box_distance("greatest({0} - {0}_low, {0}_high - {0})")
        < chord_km - _TOLERANCE_KM
    )
    match_type = (
        when(is_contained, "whole")
        .when((col("spots") > MAX_TESTED_SPOTS) & can_divide, "crowded")
        .otherwise("rim")
    )
    candidates = pairs.filter(
        f"first_second < second AND last_second >= second - {window_seconds}"
    ).filter(intersects)
    candidates = _with_preceding_entry_counts(
        candidates,
        {"start": f"second - {window_seconds}", "end": "second"},
        max_entries=window_seconds,
    )

    # Drop the timeline here, while the row still references the joined patch rather than copying it.
    last_in_window = get("timeline", col("end") - 1)
    before_window = get("timeline", col("start") - 1)
    window_stats = {
        "events": last_in_window["so_far"] - coalesce(before_window["so_far"], lit(0)),
        "entry": last_in_window["entry"],
    }
    contained_stats = (
        when(is_contained & (col("end") > col("start")), value).alias(name)
        for name, value in window_stats.items()
    )
    classified = candidates.select(
        *_POINT_COLUMNS,
        *_AXES,
        "patch",
        "spots",
        match_type.alias("verdict"),
        *contained_stats,
    )
    return classified.groupBy(*_POINT_COLUMNS, *_AXES).agg(
        F.sum("events").alias("events"),
        F.max("entry").alias("entry"),
        expr("collect_list(patch) FILTER (WHERE verdict = 'rim') AS rim"),
        expr("collect_list(patch) FILTER (WHERE verdict = 'crowded') AS crowded"),
        expr("sum(if(verdict = 'rim', 1 + spots, 1)) AS tests"),
    )


def _with_preceding_entry_counts(
    rows: DataFrame, cutoffs: dict[str, str], max_entries: int
) -> DataFrame:
    """Add the number of ``timeline`` entries before each cutoff. The binary search is unrolled for code generation."""
    input_columns = rows.columns
    rows = rows.withColumns(dict.fromkeys(cutoffs, lit(0)))
    for step in (1 << power for power in reversed(range(max_entries.bit_length()))):
        step_exprs = (
            f"if(get(timeline, {name} + {step - 1}).entry.second < {cutoff}, {name} + {step}, {name}) AS {name}"
            for name, cutoff in cutoffs.items()
        )
        rows = rows.selectExpr(*input_columns, *step_exprs)
    return rows
