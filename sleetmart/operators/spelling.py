"""Find, for each name, the most frequent name at edit distance 1, without pairwise comparisons.

A *slot* is a blocking key: a name with one wildcard, either replacing a character or inserted. Two different
names are one edit apart if and only if they share a slot, so all names in a slot are one edit from each other. A
name is only compared with the most frequent name in each of its slots, and a slot holds at most one name per character.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from sleetmart.operators.checkpoints import build_lookup

# Hash longer slots with SHA-256, so that a name's shuffle size is linear rather than quadratic in its length.
LONGEST_PLAIN_SLOT = 63


def suggest_spellings(
    counts: DataFrame, keys: Sequence[str], name_column: str, count_column: str
) -> DataFrame:
    """Return the names one insertion, deletion or substitution from a strictly more frequent name with the same ``keys``.

    ``counts`` has one row per key and name. Adds ``suggested_name`` and ``suggested_count`` of the most frequent
    such name; ties go to the first in code-point order.
    """
    names = build_lookup(counts.withColumn("_id", monotonically_increasing_id()))
    length = F.length(name_column)
    position = col("_place")
    width = col("_width")
    remainder = concat(
        left(name_column, position), substr(name_column, position + width + 1)
    )
    slots = (
        names.stored.withColumn("_width", explode(lit([0, 1])))
        .filter(length >= width)
        .withColumn("_place", explode(sequence(lit(0), length - width)))
        .withColumn(
            "_rest",
            when(length - width > LONGEST_PLAIN_SLOT, sha2(remainder, 256)).otherwise(
                remainder
            ),
        )
        .select(*keys, "_place", "_rest", "_id", count_column)
    )

    slot_window = Window.partitionBy(*keys, "_place", "_rest")
    candidates = slots.withColumn(
        "_uneven",
        F.max(count_column).over(slot_window) > F.min(count_column).over(slot_window),
    ).filter("_uneven")
    sort_key = struct(
        (-col(count_column)).alias("rarity"), col(name_column).alias("name")
    )
    return (
        candidates.join(names.table.select("_id", name_column), "_id")
        .withColumn("_leader", F.min(sort_key).over(slot_window))
        .filter(-col("_leader.rarity") > col(count_column))
        .groupBy(*keys, name_column, count_column)
        .agg(F.min("_leader").alias("_leader"))
        .selectExpr(
            *keys,
            name_column,
            count_column,
            "_leader.name AS suggested_name",
            "-_leader.rarity AS suggested_count"
        )
    )
