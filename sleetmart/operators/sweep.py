"""Vectorized nearest-neighbour search over many long per-key site lists, shuffling each side once."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sleetmart.operators.checkpoints import build_lookup
from sleetmart.operators.rows import repartition_by_row_count

# A key with more points than this is salted into parts, each with a copy of the site list.
POINTS_PER_PART = 50_000

# Number of point-site pairs whose cosines are held in memory at once.
PAIRS_PER_STEP = 2**18

_ROUNDING_TOLERANCE = 1e-11
_NO_LIST = -1


def with_nearest_candidates(
    points: DataFrame,
    site_lists: DataFrame,
    keys: Sequence[str],
    order: str,
    k: int,
    site_count: float,
) -> DataFrame:
    """Add ``_sites``: the sites with a point's join keys that are among its ``k`` nearest, within rounding tolerance.

    A point without coordinates gets the sites with the lowest ``order``, and one without a list gets null.
    ``site_count`` is the total length of all lists. ``points`` is evaluated twice.
    """
    counts = points.groupBy(*keys).agg(count("*").alias("_points"))
    counts = build_lookup(
        counts.withColumn("_list", monotonically_increasing_id()),
        points=F.sum("_points"),
    )
    num_parts = ceil(col("_points") / POINTS_PER_PART)
    salt = xxhash64(*(name for name, dtype in points.dtypes if "map<" not in dtype))
    salted_points = points.join(counts.table, list(keys), "left").select(
        *points.columns,
        coalesce("_list", lit(_NO_LIST)).alias("_list"),
        coalesce(pmod(salt, num_parts), salt).alias("_part"),
    )

    # One array per field shuffles fewer bytes than an array of structs.
    fields = site_lists.schema["_sites"].dataType.elementType.names
    replicated_lists = site_lists.join(counts.table, list(keys)).select(
        "_list",
        explode(sequence(lit(0), num_parts - 1)).alias("_part"),
        struct(*(col("_sites")[name].alias(name) for name in fields)).alias("_fields"),
    )
    combined = salted_points.unionByName(replicated_lists, allowMissingColumns=True)
    row_count = site_count + (counts.metrics["points"] or 0)
    ordered = (
        repartition_by_row_count(combined, row_count, "_list", "_part")
        .sortWithinPartitions("_list", isnull("_fields"))
        .withColumn(
            "_sites", arrays_zip(*(col("_fields")[name].alias(name) for name in fields))
        )
        .drop("_part", "_fields")
    )
    return ordered.mapInArrow(_make_batch_searcher(order, k), ordered.schema).drop(
        "_list"
    )


def _make_batch_searcher(
    order: str, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` search function. Each site list must directly precede its points in the input."""

    def to_unit_vectors(get_column: Callable[[str], pa.Array]) -> np.ndarray:
        lat, lon = (
            np.radians(np.asarray(get_column(name).cast("double")))
            for name in ("latitude", "longitude")
        )
        with np.errstate(invalid="ignore"):
            return np.column_stack(
                [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
            )

    def select_candidates(
        point_vectors: np.ndarray,
        sites: pa.StructArray,
        site_vectors: np.ndarray,
        list_type: pa.DataType,
    ) -> pa.Array:
        cosines = point_vectors @ site_vectors.T
        cosines[:, np.isnan(site_vectors[:, 0])] = -np.inf
        kth_index = max(len(sites) - k, 0)
        kth_cosine = (
            cosines.max(axis=1)
            if k == 1
            else np.partition(cosines, kth_index, axis=1)[:, kth_index]
        )
        is_candidate = cosines >= kth_cosine[:, None] - _ROUNDING_TOLERANCE
        if (missing_coordinates := np.isnan(point_vectors[:, 0])).any():
            is_candidate[missing_coordinates] = (
                np.asarray(pc.rank(sites.field(order), tiebreaker="min")) <= k
            )
        point_indices, site_indices = np.divmod(
            np.flatnonzero(is_candidate), len(sites)
        )
        offsets = np.searchsorted(
            point_indices, np.arange(len(point_vectors) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, sites.take(site_indices), list_type)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_list_id = sites = site_vectors = None
        for batch in batches:
            site_lists, list_ids, point_vectors = (
                batch["_sites"],
                np.asarray(batch["_list"]),
                to_unit_vectors(batch.column),
            )
            is_list = np.asarray(site_lists.is_valid())
            candidates = []
            boundaries = (
                np.flatnonzero((list_ids[1:] != list_ids[:-1]) | is_list[:-1]) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                if is_list[start]:
                    current_list_id, sites = list_ids[start], site_lists[start].values
                    site_vectors = to_unit_vectors(sites.field)
                elif list_ids[start] != current_list_id:
                    candidates.append(pa.nulls(end - start, site_lists.type))
                else:
                    chunks = pairwise(
                        [*range(start, end, max(PAIRS_PER_STEP // len(sites), 1)), end]
                    )
                    candidates += [
                        select_candidates(
                            point_vectors[low:high],
                            sites,
                            site_vectors,
                            site_lists.type,
                        )
                        for low, high in chunks
                    ]
            if candidates:
                points = batch.select(range(batch.num_columns - 1)).filter(
                    site_lists.is_null()
                )
                yield pa.RecordBatch.from_arrays(
                    [*points.columns, pa.concat_arrays(candidates)], schema=batch.schema
                )

    return search_batches
