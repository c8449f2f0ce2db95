"""Detect accidents with anomalous combinations of location, time, reported conditions and station weather.

The model is a set of conditional distributions estimated from counts: light given time of day and season, road
surface given temperature, and so on. Each relation scores an accident by the surprisal of its value in bits, minus
the relation's mean surprisal, so high-cardinality features do not dominate low-cardinality ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    desc,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    lower,
    struct,
    when,
)

from sleetmart.functions.labels import weather_class
from sleetmart.mart import open_mart
from sleetmart.operators.checkpoints import checkpoint, build_lookup
from sleetmart.operators.keys import rank_rows
from sleetmart.operators.rows import with_columns_once
from sleetmart.storage.staging import output_tables

# (feature, conditioning features) pairs. Labels differ between cities, so each city is fitted separately.
RELATIONS = (
    ("neighbourhood", ()),
    ("time_of_day", ("weekend",)),
    ("light", ("time_of_day", "season")),
    ("temperature_band", ("season",)),
    ("station_weather", ("temperature_band",)),
    ("environment", ("station_weather",)),
    ("environment", ("temperature_band",)),
    ("road_surface", ("environment",)),
    ("road_surface", ("temperature_band",)),
    ("traffic_control", ("is_intersection",)),
    ("impact_type", ("traffic_control",)),
)

# Additive smoothing pseudocount, applied to every feature value in every context.
PRIOR_COUNT = 0.5

_DISPLAY_COLUMNS = (
    "city",
    "date",
    "hour_start",
    "street_name_highway",
    "neighbourhood",
    "weather",
    "temperature",
)
_LABEL_COLUMNS = ("environment", "road_surface", "traffic_control", "impact_type")
_RELATION_KEY = ["city", "relation"]
_CASE_KEY = [*_RELATION_KEY, "context", "value"]


def unusual_collisions(
    spark: SparkSession, folder: str, output: str | None = None, n: int | None = None
) -> DataFrame:
    """Return each accident that has a weather reading, with its most anomalous feature and ``review_rank``.

    Rank 1 is the most unusual. ``n`` limits the result to the top N. The model and all scores are saved to ``output``.
    """
    tables = output_tables(spark, output)
    mart = open_mart(spark, folder)
    facts = mart.facts(
        "accident_key",
        *_DISPLAY_COLUMNS,
        *_LABEL_COLUMNS,
        "visibility",
        "weekend",
        "is_intersection",
    )
    accidents = checkpoint(build_categorical_features(facts))
    model = tables.replace("usual_mix_model", fit_surprise_model(accidents))
    scores = tables.replace("surprise_scores", score_surprise(accidents, model))

    ranked = rank_rows(
        scores, "review_rank", desc("surprise_bits"), "accident_key", start=1
    )
    if n is not None:
        ranked = ranked.filter(col("review_rank") <= n)
    score_columns = [name for name in scores.columns if name != "accident_key"]
    return accidents.join(ranked, "accident_key").select(
        "review_rank", "accident_key", *_DISPLAY_COLUMNS, *score_columns
    )


def build_categorical_features(facts: DataFrame) -> DataFrame:
    """Derive the model's categorical features from the facts. Unreported values stay null."""
    return facts.withColumns(
        {
            **{name: lower(name) for name in _LABEL_COLUMNS},
            "light": lower("visibility"),
            "time_of_day": _bin_label("hour_start", 2, "h"),
            "season": expr(
                "array('winter', 'spring', 'summer', 'autumn')[int(month(date) % 12 DIV 3)]"
            ),
            "temperature_band": _bin_label("temperature", 5, "°C"),
            "station_weather": weather_class("weather"),
        }
    ).drop("visibility")


def fit_surprise_model(accidents: DataFrame) -> DataFrame:
    """Compute the mean-centred surprisal in ``bits`` of each ``value`` per city, relation index and ``context``.

    Uses leave-one-out counts so that a one-off accident does not inflate its own probability.
    """
    counts = checkpoint(_explode_cases(accidents).groupBy(*_CASE_KEY).count())
    context_totals = counts.groupBy(*_RELATION_KEY, "context").agg(
        F.sum("count").alias("in_context")
    )
    cardinalities = counts.groupBy(*_RELATION_KEY).agg(
        count_distinct("value").alias("choices")
    )
    probability = (col("count") - 1 + PRIOR_COUNT) / (
        col("in_context") - 1 + PRIOR_COUNT * col("choices")
    )
    with_totals = counts.join(context_totals, [*_RELATION_KEY, "context"]).join(
        cardinalities, _RELATION_KEY
    )
    surprisals = with_totals.withColumn("bits", -log2(probability))
    means = surprisals.groupBy(*_RELATION_KEY).agg(
        expr("sum(count * bits) / sum(count) AS usual_bits")
    )
    return surprisals.join(means, _RELATION_KEY).selectExpr(
        *_CASE_KEY, "count", "round(bits - usual_bits, 6) AS bits"
    )


def score_surprise(accidents: DataFrame, model: DataFrame) -> DataFrame:
    """Return each accident's total ``surprise_bits`` and the feature, value and context that contribute most.

    The model is joined once per relation, which avoids exploding, sorting and regrouping the accidents.
    """
    lookup = build_lookup(model.drop("count"))
    scored = accidents.select("accident_key", "city", *_case_columns())
    for index in range(len(RELATIONS)):
        # Leave a small model unfiltered so that all joins reuse one broadcast.
        subset = (
            lookup.stored
            if lookup.is_small
            else lookup.stored.filter(col("relation") == index)
        )
        subset = subset.select(
            "city",
            struct(*_CASE_KEY[1:]).alias(f"case_{index}"),
            col("bits").alias(f"bits_{index}"),
        )
        scored = scored.join(
            broadcast(subset) if lookup.is_small else build_lookup(subset).table,
            subset.columns[:2],
            "left",
        )

    def build_score_struct(index: int) -> Column:
        bits = col(f"bits_{index}")
        case_fields = (
            f"case_{index}.{name}" for name in ("relation", "value", "context")
        )
        return when(bits.isNotNull(), struct(bits.alias("bits"), *case_fields))

    total_bits = sum(
        coalesce(f"bits_{index}", lit(0.0)) for index in range(len(RELATIONS))
    )
    top_score = greatest(*map(build_score_struct, range(len(RELATIONS))))
    feature_names = lit([feature for feature, _ in RELATIONS])
    return (
        with_columns_once(scored, {"total": total_bits, "oddest": top_score})
        .filter("oddest IS NOT NULL")
        .select(
            "accident_key",
            F.round("total", 6).alias("surprise_bits"),
            get(feature_names, "oddest.relation").alias("oddest_aspect"),
            *(
                col(f"oddest.{name}").alias(f"oddest_{name}")
                for name in ("value", "context", "bits")
            ),
        )
    )


def _explode_cases(accidents: DataFrame) -> DataFrame:
    """Explode to one row per accident and relation, dropping null feature values."""
    return accidents.select(
        "accident_key", "city", inline(array(*_case_columns()))
    ).filter("value IS NOT NULL")


def _case_columns() -> list[Column]:
    """Build a ``case_<index>`` struct of ``relation``, ``context`` and ``value`` for each relation."""

    def build_case_struct(
        index: int, feature: str, context_features: tuple[str, ...]
    ) -> Column:
        context = concat_ws(
            ", ", *(expr(f"concat('{name} ', {name})") for name in context_features)
        )
        return struct(
            lit(index).alias("relation"),
            context.alias("context"),
            col(feature).alias("value"),
        )

    return [
        build_case_struct(index, *relation).alias(f"case_{index}")
        for index, relation in enumerate(RELATIONS)
    ]


def _bin_label(column: str, width: int, unit: str) -> Column:
    start = floor(col(column) / width) * width
    return concat(start, lit(" to "), start + width, lit(f" {unit}"))
