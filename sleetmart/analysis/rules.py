"""Association rules between frequent combinations of collision conditions and injuries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    try_divide,
)

from sleetmart.functions.conditions import all_of
from sleetmart.functions.labels import is_injury
from sleetmart.mart import open_mart
from sleetmart.operators.checkpoints import checkpoint_with_metrics
from sleetmart.operators.counts import COUNT
from sleetmart.plans.collisions import OTTAWA_CONDITIONS


def condition_rules(
    spark: SparkSession, folder: str, min_percent: int = 1
) -> DataFrame:
    """Find condition combinations with at least ``min_percent`` support among Ottawa's classified collisions.

    A null column is a wildcard. ``lift`` is the rule's injury rate divided by the overall injury rate.
    Collisions are pre-aggregated, so the cube expands distinct combinations rather than individual collisions.
    """
    reports = open_mart(spark, folder).ottawa(
        *OTTAWA_CONDITIONS, "collision_classification"
    )
    condition_counts, metrics = checkpoint_with_metrics(
        reports.withColumn("injured", is_injury(col("collision_classification")))
        .groupBy(*OTTAWA_CONDITIONS)
        .agg(count("injured").alias(COUNT), count_if("injured").alias("injury_count"))
        .filter(col(COUNT) > 0),
        accidents=F.sum(COUNT),
        injury_share=F.sum("injury_count") / F.sum(COUNT),
    )
    has_non_null_keys = all_of(
        (grouping(name) == 1) | isnotnull(name) for name in OTTAWA_CONDITIONS
    )
    return (
        condition_counts.cube(*OTTAWA_CONDITIONS)
        .agg(
            has_non_null_keys.alias("is_rule"),
            F.sum(COUNT).alias(COUNT),
            F.sum("injury_count").alias("injury_count"),
        )
        .filter(col("is_rule") & coalesce(*OTTAWA_CONDITIONS).isNotNull())
        .filter(col(COUNT) * 100 >= (metrics["accidents"] or 0) * min_percent)
        .drop("is_rule")
        .withColumn("injury_share", col("injury_count") / col(COUNT))
        .withColumn(
            "lift", try_divide("injury_share", lit(metrics["injury_share"] or 0.0))
        )
    )
