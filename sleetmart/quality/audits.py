"""Validate the star schema's primary and foreign key constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from sleetmart.functions.conditions import any_of
from sleetmart.operators.rows import union_all
from sleetmart.plans.star import ACCIDENTS, DIMENSIONS, FACTS, Star, StarTable

# Word index and bit mask of a key in a bitmap of 64-bit words.
_WORD_INDEX_SQL = "shiftright(key, 6) AS word"
_BIT_MASK_SQL = "shiftleft(1L, int(key & 63))"


class KeyIntegrityError(Exception):
    """Raised when the star schema has duplicate, null or dangling keys."""


def primary_key_violations(star: Star) -> DataFrame:
    """Return one row per null or duplicate primary key in each table. Composite keys are joined with ``/``."""
    return union_all(
        _find_invalid_primary_keys(table, df) for table, df in star.items()
    )


def foreign_key_violations(star: Star) -> DataFrame:
    """Return one row per fact and foreign key that is null or missing from its dimension."""
    return union_all(
        star[FACTS]
        .select(
            FACTS.key,
            lit(dimension.key).alias("key_column"),
            col(dimension.key).alias("key_value"),
        )
        .join(
            star[dimension].select(col(dimension.key).alias("key_value")),
            "key_value",
            "left_anti",
        )
        for dimension in DIMENSIONS
    ).select(FACTS.key, "key_column", "key_value")


def validate_keys(star: Star) -> None:
    """Raise :class:`KeyIntegrityError` with counts by violation type if any primary or foreign key is invalid."""
    if _find_suspect_key_blocks(star).isEmpty():
        return
    fact_violations = _find_invalid_primary_keys(FACTS, star[FACTS]).selectExpr(
        "concat(problem, ' in ', table_name) AS fault", "1L AS cases"
    )
    counts = (
        fact_violations.union(_dimension_faults(star))
        .groupBy("fault")
        .sum("cases")
        .collect()
    )
    if counts:
        raise KeyIntegrityError(
            "; ".join(f"{violation}: {count}" for violation, count in sorted(counts))
        )


def key_statistics(star: Star) -> DataFrame:
    """Return each table's row count, distinct key count and maximum key. Keys are shuffled as bitmaps."""
    return union_all(
        df.select(col(table.key).alias("key"))
        .groupBy(expr(_WORD_INDEX_SQL))
        .agg(
            F.count("*").alias("rows"),
            expr(f"bit_or({_BIT_MASK_SQL}) AS bits"),
            F.max("key").alias("max_key"),
        )
        .select(
            lit(table.name).alias("table_name"),
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            coalesce(F.sum(bit_count("bits")), lit(0)).alias("distinct_keys"),
            F.max("max_key").alias("max_key"),
        )
        for table, df in star.items()
    )


def _key_occurrences(star: Star) -> DataFrame:
    """Return every occurrence of a dimension key, as a primary key or as a foreign key in the fact table."""

    def build_key_columns(dimension: StarTable, is_primary_key: bool) -> list[Column]:
        dimension_index = lit(DIMENSIONS.index(dimension)).alias("dimension")
        return [
            dimension_index,
            col(dimension.key).cast("bigint").alias("key"),
            lit(is_primary_key).alias("is_own"),
        ]

    primary_keys = (
        star[dimension].select(build_key_columns(dimension, True))
        for dimension in DIMENSIONS
    )
    foreign_keys = star[FACTS].select(
        inline(
            array(
                *(
                    struct(build_key_columns(dimension, False))
                    for dimension in DIMENSIONS
                )
            )
        )
    )
    return union_all([*primary_keys, foreign_keys])


def _find_suspect_key_blocks(star: Star) -> DataFrame:
    """Find blocks of 64 keys containing a null, duplicate or dangling key, or an accident with multiple facts.

    Every violation appears in one of these blocks, so checking valid tables shuffles only one bit per key.
    """
    key_blocks = (
        _key_occurrences(star)
        .groupBy("dimension", expr(_WORD_INDEX_SQL))
        .agg(
            expr("count_if(is_own) AS held"),
            expr("count_if(NOT is_own) AS referred"),
            expr(f"bit_or(if(is_own, {_BIT_MASK_SQL}, 0L)) AS held_bits"),
            expr(f"bit_or(if(is_own, 0L, {_BIT_MASK_SQL})) AS referred_bits"),
        )
    )
    return key_blocks.filter(
        "word IS NULL OR held > bit_count(held_bits) OR (referred_bits & ~held_bits) != 0 "
        f"OR dimension = {DIMENSIONS.index(ACCIDENTS)} AND referred > bit_count(referred_bits)"
    )


def _dimension_faults(star: Star) -> DataFrame:
    """Find primary and foreign key violations for all four dimensions in a single aggregation."""
    count_exprs = (
        expr("count_if(is_own) AS held"),
        expr("count_if(NOT is_own) AS referred"),
    )
    table_name = get(lit([dimension.name for dimension in DIMENSIONS]), "dimension")
    key_column = get(lit([dimension.key for dimension in DIMENSIONS]), "dimension")
    violations = stack(
        lit(3),
        *(
            concat(lit("null_key in "), table_name),
            expr("if(key IS NULL AND held > 0, 1L, 0L)"),
        ),
        *(
            concat(lit("repeated_key in "), table_name),
            expr("if(key IS NOT NULL AND held > 1, 1L, 0L)"),
        ),
        *(
            concat(lit("dangling "), key_column),
            expr("if(key IS NULL OR held = 0, referred, 0L)"),
        ),
    )
    key_counts = _key_occurrences(star).groupBy("dimension", "key").agg(*count_exprs)
    return (
        key_counts.filter("key IS NULL OR held != 1")
        .select(violations.alias("fault", "cases"))
        .filter("cases > 0")
    )


def _find_invalid_primary_keys(table: StarTable, rows: DataFrame) -> DataFrame:
    has_null = any_of(map(isnull, table.primary_key))
    key_parts = (
        expr(f"coalesce(string({name}), 'null')") for name in table.primary_key
    )
    return (
        rows.groupBy(*table.primary_key)
        .agg(F.count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
        .select(
            lit(table.name).alias("table_name"),
            concat_ws("/", *key_parts).alias("key_text"),
            when(has_null, "null_key").otherwise("repeated_key").alias("problem"),
            "row_count",
        )
    )
