"""OLAP operators for accident counts: roll-up and drill-down, slice and dice, top N and bottom N."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
)

from sleetmart.functions.conditions import all_of, case_when
from sleetmart.settings import CITIES

COUNT = "accident_count"


def slice_rows(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Filter to rows where ``column`` is one of ``values``."""
    return rows.filter(col(column).isin(list(values)))


def dice_rows(rows: DataFrame, *conditions: Column, **values: object) -> DataFrame:
    """Filter to rows that satisfy all conditions and match all the given column values."""
    return rows.filter(
        all_of([*conditions, *(col(name) == value for name, value in values.items())])
    )


def count_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Count rows grouped by ``columns``. Nulls form their own group."""
    return rows.groupBy(*columns).agg(count("*").alias(COUNT))


def count_per_city(
    rows: DataFrame, periods: DataFrame, period_column: str
) -> DataFrame:
    """Count rows for every combination of city and row of ``periods``, filling missing counts with 0."""
    grid = periods.withColumn("city", explode(lit([city.name for city in CITIES])))
    return grid.join(
        count_by(rows, "city", period_column), ["city", period_column], "left"
    ).fillna(0, [COUNT])


def count_each_level(rows: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    """Count rows at several named levels in one pass. Each is its own grouping set, without its parent levels."""
    columns = list(levels.values())
    level_name = case_when(
        (grouping(column) == 0, name) for name, column in levels.items()
    )
    return (
        rows.groupingSets([[column] for column in columns], *columns)
        .agg(level_name.alias("level_name"), count("*").alias(COUNT))
        .select(
            "level_name",
            coalesce(*(col(name).cast("string") for name in columns)).alias(
                "level_value"
            ),
            COUNT,
        )
    )


def order_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort groups by descending count, breaking ties by the other columns ascending with nulls last."""
    return counts.orderBy(desc(COUNT), *_tie_breakers(counts))


def top_n(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` largest groups, excluding ties beyond the limit."""
    return order_by_count_desc(counts).limit(n)


def bottom_n(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` smallest groups, excluding ties beyond the limit."""
    return counts.orderBy(COUNT, *_tie_breakers(counts)).limit(n)


def _tie_breakers(counts: DataFrame) -> list[Column]:
    return [asc_nulls_last(name) for name in counts.columns if name != COUNT]
