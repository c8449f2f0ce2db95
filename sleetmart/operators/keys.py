"""Gapless surrogate keys without a global sort.

Rows are bucketed by the high bits of their order column. Its values are unique, so a bucket never holds more
than ``2 ** BUCKET_BITS`` rows, regardless of skew. A row's key is the number of rows in preceding buckets plus
its rank within its own. Keys do not depend on partitioning, so they are deterministic across task retries.

If a bitmap of the order column is small enough to broadcast, ranks are computed from it without shuffling the rows.
Otherwise the rows are shuffled by bucket and sorted within each one.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from sleetmart.operators.bitmaps import build_bitmaps, rank_in_block, block_index
from sleetmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    create_small_dataframe,
)

BUCKET_BITS = 14
MAX_COLLECTED_BUCKETS = 4096


def assign_keys(
    df: DataFrame,
    key: str,
    order: str,
    *,
    section: Column | None = None,
    start: int = 0,
) -> DataFrame:
    """Add a sequential ``key`` column beginning at ``start``, ordered by ascending ``section`` and then ``order``.

    ``order`` names an integer column that is unique within a section. ``section`` is a small integer that
    separates independently ordered sources. ``df`` is evaluated twice, or three times with the sort fallback.
    """
    sectioned = df.withColumn("_section", lit(0) if section is None else section)
    bitmaps = build_bitmaps(sectioned, order, "_section")
    if bitmaps.is_small and not bitmaps.metrics["unmarked"]:
        sizes = bitmaps.stored.selectExpr("_section", "_block AS _bucket", "_size")
        offsets = _materialized_bucket_offsets(
            sizes, bitmaps.rows, start
        ).withColumnRenamed("_bucket", "_block")
        block_lookup = broadcast(bitmaps.stored.join(offsets, ["_section", "_block"]))
        joined = sectioned.select("*", block_index(order)).join(
            block_lookup, ["_section", "_block"]
        )
        return joined.select(
            (col("_start") + rank_in_block(order)).alias(key), *df.columns
        )

    bucketed = sectioned.withColumn("_bucket", shiftright(order, BUCKET_BITS))
    sizes = bucketed.groupBy("_section", "_bucket").agg(F.count("*").alias("_size"))
    row_number = F.row_number().over(
        Window.partitionBy("_section", "_bucket").orderBy(order)
    )
    joined = bucketed.withColumn("_place", row_number).join(
        _bucket_offsets(sizes, start), ["_section", "_bucket"]
    )
    return joined.select(expr("_start + _place - 1").alias(key), *df.columns)


def rank_rows(
    df: DataFrame, key: str, *order: Column | str, start: int = 0
) -> DataFrame:
    """Add a sequential ``key`` column from ``start`` using a range-partitioned sort. ``order`` must have no ties."""
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_position", monotonically_increasing_id())
    )
    return assign_keys(sorted_df, key, "_position", start=start).drop("_position")


def lookup_population_keys(
    subset: DataFrame, population: DataFrame, key: str, order: str
) -> DataFrame:
    """Add to a small subset the ``key`` that :func:`assign_keys` would assign in ``population``, or null if absent.

    The population's rows are neither sorted nor shuffled. Each task reduces them to one bit per row, and a row's
    key is the number of set bits before its own.
    """
    word_index = shiftright(order, 6).alias("_bucket")
    bit_sql = f"int(`{order}` & 63)"
    words = checkpoint(
        population.groupBy(word_index).agg(
            expr(f"bit_or(shiftleft(1L, {bit_sql})) AS _bits")
        )
    )
    offsets = _nested_bucket_offsets(
        words.selectExpr(
            "0 AS _section", "_bucket", "bigint(bit_count(_bits)) AS _size"
        ),
        0,
    )
    rank = expr(
        f"if(getbit(_bits, {bit_sql}) = 1, _start + bit_count(_bits & ~shiftleft(-1L, {bit_sql})), NULL)"
    )
    joined = subset.select("*", word_index).join(
        words.join(offsets, "_bucket"), "_bucket", "left"
    )
    return joined.select(*subset.columns, rank.alias(key))


def _bucket_offsets(sizes: DataFrame, start: int) -> DataFrame:
    """Compute bucket offsets as an exclusive prefix sum, recursing if there are too many buckets to collect."""
    sizes, metrics = checkpoint_with_metrics(sizes, buckets=F.count("*"))
    return _materialized_bucket_offsets(sizes, metrics["buckets"], start)


def _materialized_bucket_offsets(sizes: DataFrame, count: int, start: int) -> DataFrame:
    if count <= MAX_COLLECTED_BUCKETS:
        buckets = sorted(sizes.collect())
        offsets = accumulate((size for _, _, size in buckets), initial=start)
        rows = [
            (section, bucket, offset)
            for (section, bucket, _), offset in zip(buckets, offsets)
        ]
        return broadcast(
            create_small_dataframe(
                sizes.sparkSession, rows, "_section int, _bucket long, _start long"
            )
        )
    return _nested_bucket_offsets(sizes, start)


def _nested_bucket_offsets(sizes: DataFrame, start: int) -> DataFrame:
    children = sizes.select(
        "_section",
        col("_bucket").alias("_child"),
        shiftright("_bucket", BUCKET_BITS).alias("_bucket"),
        "_size",
    )
    parents = children.groupBy("_section", "_bucket").agg(F.sum("_size").alias("_size"))
    running_total = F.sum("_size").over(
        Window.partitionBy("_section", "_bucket").orderBy("_child")
    )
    return children.join(
        _bucket_offsets(parents, start), ["_section", "_bucket"]
    ).select(
        "_section",
        col("_child").alias("_bucket"),
        (col("_start") + running_total - col("_size")).alias("_start"),
    )
