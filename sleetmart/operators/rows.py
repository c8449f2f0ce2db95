"""General DataFrame helpers: missing values, deduplication, unions and row counts."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, min_by, struct

ROWS_PER_TASK = 500_000


def missing_to_null(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Normalize NaN and empty strings to null in ``columns`` (default: all), so missing values are consistent."""
    templates = {
        "string": "nullif(`{0}`, '') AS `{0}`",
        "double": "nanvl(`{0}`, NULL) AS `{0}`",
    }
    dtypes = {
        name: dtype for name, dtype in df.dtypes if columns is None or name in columns
    }
    return df.selectExpr(
        *(templates.get(dtypes.get(name), "`{0}`").format(name) for name in df.columns)
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, such as parsed text, evaluating each only once per row.

    Catalyst inlines a projected expression into every later filter and join key that uses it, which can run one
    parser a dozen times per row and bloat the generated code until the JVM stops compiling it. It does not inline
    through a generator, so the columns are wrapped in one that yields exactly one row per input row.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(values))
    )


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the entire first row of each group by ``order``, plus any aggregates of the group.

    Partial aggregation runs before the shuffle, so a hot key costs no more than any other.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        min_by(struct(*value_columns), order).alias("_first"), *aggregates
    )
    return grouped.select(*keys, "_first.*", *grouped.columns[len(keys) + 1 :])


def repartition_by_row_count(
    df: DataFrame, row_count: float, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to sort or group ``row_count`` rows in memory."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return one row per DataFrame, with its name in ``label_column`` and its ``row_count``."""
    return union_all(
        df.select(lit(name).alias(label_column), count("*").alias("row_count"))
        for name, df in dfs.items()
    )
