"""Merge nearby timestamps and intervals into runs (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from sleetmart.functions.clock import to_seconds


def as_intervals(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add ``first_at`` and ``last_at``, making each row a zero-length interval."""
    return df.withColumns({"first_at": timestamp, "last_at": timestamp})


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregates: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge each key's intervals, ``first_at`` to ``last_at``, that are at most ``max_gap`` seconds apart.

    ``aggregates`` maps each column to keep to an aggregate that can be applied in stages, such as a sum or a minimum.

    Intervals that start in the same ``max_gap``-second bucket always share a run, so they are pre-aggregated before
    the shuffle. However many rows a key has, its window then processes at most one per time bucket.
    """
    aggregates = {"first_at": F.min, "last_at": F.max, **(aggregates or {})}
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    start = to_seconds(col("first_at"))
    end = to_seconds(col("last_at"))
    window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, floor(start / max_gap).alias("_slot"))
        .agg(*agg_exprs)
        .withColumn("_after_gap", start - max_previous_end > max_gap)
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
