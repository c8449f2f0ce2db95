"""Exact nearest-neighbour join on the sphere, with no limit on the distance.

The sites of each join key are collected into one candidate list, and each point scans the list it is joined to,
so point-site pairs are never materialized as rows. Long lists are first pruned, from coarse grid cells to fine
ones, to the sites that can be among the nearest for some point in the cell. By the triangle inequality these
lie no farther from the cell's centre than its k-th nearest site plus the cell's diagonal.

Pruning replicates a site into every nearby cell. When there are many long lists, they are therefore not pruned,
but shuffled once to their points' partitions for a vectorized search.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    avg,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
)

from sleetmart.concurrency import locked_cached_property
from sleetmart.functions.geo import (
    Point,
    distance_km,
    has_coordinates,
    point_from_columns,
)
from sleetmart.operators.checkpoints import Lookup, checkpoint, build_lookup
from sleetmart.operators.rows import with_columns_once
from sleetmart.operators.sweep import with_nearest_candidates

# Approximate limit on sites per row. Larger sets are searched in shards and the per-shard results are merged.
SITES_PER_SHARD = 8192

# Pruning costs an extra pass over the points. It pays off above this mean list length or this many points per list.
SHORT_LIST = 64
CROWD = 20_000

# Use the vectorized search if lists need a shuffle and exceed this mean length, or if there are this many long lists.
SWEEP_LENGTH_THRESHOLD = 8
LIST_COUNT_THRESHOLD = 256

# Powers of two, so that each cell is fully contained in one cell of the previous size.
CELL_DEGREES = (1 / 2, 1 / 8, 1 / 32)

# Chord length between unit vectors ranks sites like great-circle distance, without trigonometry in the inner loop.
_UNIT_VECTOR = {
    "_x": "cos(radians({0}latitude)) * cos(radians({0}longitude))",
    "_y": "cos(radians({0}latitude)) * sin(radians({0}longitude))",
    "_z": "sin(radians({0}latitude))",
}
_SQUARED_CHORDS = "transform(_sites, site -> pow(site._x - _x, 2) + pow(site._y - _y, 2) + pow(site._z - _z, 2))"
_ROUNDING_TOLERANCE = 1e-12


class SiteIndex:
    """Nearest-neighbour index over sites with a ``latitude`` and a ``longitude``.

    A point is matched only with sites that share its join keys, ``on``. The lowest ``order`` breaks distance ties and
    is also chosen for a point with a missing coordinate. Sites with a missing coordinate are ignored. ``max_sites`` is
    an upper bound on the sites per key; it sets the number of shards and never affects the result.
    """

    def __init__(
        self, sites: DataFrame, *, order: str, max_sites: int, on: Sequence[str] = ()
    ):
        self.order = order
        self._on = list(on)
        self._keys = [*on, "_shard"]
        self._shards = max(1, math.ceil(max_sites / SITES_PER_SHARD))
        self._details = [
            order,
            *(name for name in sites.columns if name != order and name not in on),
        ]
        self._lists = _build_site_lookup(
            sites.filter(has_coordinates(point_from_columns()))
            .groupBy(*on, pmod(F.hash(order), lit(self._shards)).alias("_shard"))
            .agg(collect_list(struct(*self._details)).alias("_sites"))
        )

    def sites(self) -> DataFrame:
        """Return the indexed sites, read from the stored candidate lists."""
        return self._lists.stored.select(*self._on, inline("_sites")).select(
            *self._on, *self._details
        )

    def nearest(self, points: DataFrame, point_count: int = 0) -> DataFrame:
        """Add the struct ``nearest``, which is the first entry of :meth:`neighbours`, or null."""
        matched = self.neighbours(points, 1, point_count)
        return matched.select(*points.columns, get("neighbours", 0).alias("nearest"))

    def neighbours(self, points: DataFrame, k: int, point_count: int = 0) -> DataFrame:
        """Add the array ``neighbours``: a point's ``k`` nearest sites, nearest first, or null if no site matches.

        Each entry holds ``distance_km``, which is null for a point without coordinates, and the site's columns.
        ``point_count``, if known, helps decide whether to prune by grid cell, which evaluates ``points`` twice.
        """
        crowded = point_count > CROWD * self._lists.rows
        if self._shards == 1:
            return self._search_shards(points, k, crowded)

        coordinates = struct("latitude", "longitude")
        top_k = (
            self._search_shards(
                points.select(*self._on, "latitude", "longitude").distinct(), k, crowded
            )
            .filter("neighbours IS NOT NULL")
            .groupBy(*self._on, coordinates.alias("_spot"))
            .agg(
                _k_smallest(flatten(collect_list("neighbours")), k).alias("neighbours")
            )
        )
        matched = points.withColumn("_spot", coordinates).join(
            build_lookup(top_k).table, [*self._on, "_spot"], "left"
        )
        return matched.select(*points.columns, "neighbours")

    def _search_shards(self, points: DataFrame, k: int, crowded: bool) -> DataFrame:
        """Return one row per point and shard, with the point's neighbours within that shard."""

        def with_distance(site: Column) -> Column:
            distance = distance_km(
                point_from_columns(), Point(site["latitude"], site["longitude"])
            )
            return struct(
                distance.alias("distance_km"),
                *(site[name].alias(name) for name in self._details),
            )

        probes = points.withColumn("_shard", explode(lit(list(range(self._shards)))))
        if _should_sweep(self._lists):
            site_count = self._lists.rows * self._lists.metrics["mean_length"]
            candidates = with_nearest_candidates(
                probes, self._lists.stored, self._keys, self.order, k, site_count
            )
        else:
            candidates = _prune_candidates(
                self._attach(probes, *self._narrowed(probes, k, crowded)),
                k,
                _ROUNDING_TOLERANCE,
            )
        matched = with_columns_once(
            candidates,
            {"neighbours": _k_smallest(transform("_sites", with_distance), k)},
        )
        return matched.select(*points.columns, "neighbours")

    @locked_cached_property
    def _lists_with_vectors(self) -> Lookup:
        fields = [f"site.`{name}` AS `{name}`" for name in self._details]
        fields += [
            f"{template.format('site.')} AS {axis}"
            for axis, template in _UNIT_VECTOR.items()
        ]
        sites = expr(f"transform(_sites, site -> struct({', '.join(fields)}))")
        return _build_site_lookup(self._lists.stored.withColumn("_sites", sites))

    def _narrowed(
        self, probes: DataFrame, k: int, crowded: bool
    ) -> tuple[Lookup, float | None]:
        """Prune the lists by grid cell while worthwhile. Return them with their cell size, which is None if unpruned."""
        site_lists = self._lists_with_vectors
        cell_degrees = None
        finest_size = CELL_DEGREES[-1]
        if not (crowded or _has_long_lists(site_lists)):
            return site_lists, cell_degrees
        occupied_cells = probes.select(
            *self._keys, *_cell_centre(finest_size)
        ).distinct()
        if _has_long_lists(site_lists):
            occupied_cells = checkpoint(occupied_cells)
        for size in CELL_DEGREES:
            if _has_long_lists(site_lists) or (crowded and size == finest_size):
                cells = self._attach(
                    occupied_cells.select(*self._keys, *_cell_centre(size)).distinct(),
                    site_lists,
                    cell_degrees,
                )
                pruned = _prune_candidates(
                    cells.filter("_sites IS NOT NULL"),
                    k,
                    math.sqrt(2) * math.radians(size),
                )
                cell = struct("latitude", "longitude").alias("_cell")
                site_lists = _build_site_lookup(
                    pruned.select(*self._keys, cell, "_sites")
                )
                cell_degrees = size
        return site_lists, cell_degrees

    def _attach(
        self, points: DataFrame, site_lists: Lookup, cell_degrees: float | None
    ) -> DataFrame:
        if cell_degrees is None:
            return points.join(site_lists.table, self._keys, "left")
        points_with_cell = points.withColumn(
            "_cell", struct(*_cell_centre(cell_degrees))
        )
        return points_with_cell.join(site_lists.table, [*self._keys, "_cell"], "left")


def _prune_candidates(points: DataFrame, k: int, margin: float) -> DataFrame:
    """Filter each point's ``_sites`` to those at most ``margin`` radians beyond its k-th nearest."""
    kth_squared_chord = (
        array_min("_chords") if k == 1 else get(sort_array("_chords"), k - 1)
    )
    with_chords = with_columns_once(
        _with_unit_vector(points), {"_chords": expr(_SQUARED_CHORDS)}
    )
    return with_columns_once(
        with_chords, {"_reach": F.pow(sqrt(kth_squared_chord) + margin, 2)}
    ).withColumn(
        "_sites",
        expr(
            "if(_reach IS NULL, _sites, filter(_sites, (site, index) -> _chords[index] <= _reach))"
        ),
    )


def _with_unit_vector(rows: DataFrame) -> DataFrame:
    return with_columns_once(
        rows,
        {axis: expr(template.format("")) for axis, template in _UNIT_VECTOR.items()},
    )


def _build_site_lookup(site_lists: DataFrame) -> Lookup:
    return build_lookup(site_lists, mean_length=avg(array_size("_sites")))


def _has_long_lists(site_lists: Lookup) -> bool:
    return (site_lists.metrics["mean_length"] or 0) > SHORT_LIST


def _should_sweep(site_lists: Lookup) -> bool:
    if site_lists.is_small:
        return site_lists.rows >= LIST_COUNT_THRESHOLD and _has_long_lists(site_lists)
    return (site_lists.metrics["mean_length"] or 0) > SWEEP_LENGTH_THRESHOLD


def _cell_centre(degrees: float) -> list[Column]:
    return [
        ((floor(col(name) / degrees) + 0.5) * degrees).alias(name)
        for name in ("latitude", "longitude")
    ]


def _k_smallest(items: Column, k: int) -> Column:
    return F.slice(sort_array(items), 1, k)
