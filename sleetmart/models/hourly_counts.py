"""Model each city's hourly accident count from calendar and weather features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat,
    count,
    expr,
    lit,
    year,
)

from sleetmart.analysis.hourly import build_hourly_series
from sleetmart.functions.labels import OTHER_WEATHER, WEATHER_CLASSES, weather_class
from sleetmart.mart import open_mart
from sleetmart.models.store import HELD_OUT_YEAR, report_metrics, save_and_reload_model
from sleetmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    create_small_dataframe,
)
from sleetmart.operators.counts import COUNT
from sleetmart.settings import CITIES
from sleetmart.storage.staging import output_tables

# Precision of the Gaussian prior on each coefficient. It regularises rare levels, less so as the data grows.
PRIOR_PRECISION = 5.0


class Factor(NamedTuple):
    """A categorical predictor with a multiplicative effect on the accident rate. ``level`` is in ``[0, levels)``."""

    name: str
    level: Column
    levels: int


def hourly_collision_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    held_out_year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Fit a Poisson regression on the years before ``held_out_year`` and predict hourly counts for the rest.

    The mean squared error is reported alongside a baseline that always predicts the city's training mean.
    """
    tables = output_tables(spark, output)
    factors = _build_factors()
    series = build_hourly_series(
        open_mart(spark, folder), ["temperature", "weather"], ["weekend", "holiday"]
    )
    hourly_df = checkpoint(
        series.withColumns({factor.name: factor.level for factor in factors})
    )
    is_held_out = year("hour_at") >= held_out_year
    train_df = hourly_df.filter(~is_held_out)
    test_df = hourly_df.filter(is_held_out)

    model = save_and_reload_model(_fit(train_df, factors), tables, "hourly_collision")

    predictions, metrics = checkpoint_with_metrics(
        model.transform(_with_features(test_df, factors))
        .select("city", "hour_at", COUNT, "predicted_count")
        .join(
            train_df.groupBy("city").agg(avg(COUNT).alias("baseline")), "city", "left"
        ),
        hours=count("*"),
        mean_squared_error=expr(f"avg(pow({COUNT} - predicted_count, 2))"),
        baseline_squared_error=expr(f"avg(pow({COUNT} - baseline, 2))"),
    )
    report_metrics(metrics, tables, "hourly_collision")
    return predictions.drop("baseline")


def _build_factors() -> list[Factor]:
    def index_categories(name: str, value: Column, categories: list[str]) -> Factor:
        return Factor(name, array_position(lit(categories), value) - 1, len(categories))

    return [
        index_categories("city_level", col("city"), [city.name for city in CITIES]),
        Factor("hour_level", expr("hour(hour_at) + if(weekend OR holiday, 24, 0)"), 48),
        Factor("weekday_level", expr("if(holiday, 7, weekday(hour_at))"), 8),
        Factor("season_level", expr("month(hour_at) % 12 DIV 3"), 4),
        index_categories(
            "weather_level", weather_class("weather"), [*WEATHER_CLASSES, OTHER_WEATHER]
        ),
        Factor("frost_level", expr("int(temperature <= 0)"), 2),
    ]


def _with_features(hourly_df: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    """One-hot encode the factors into a ``features`` vector. An unknown level is encoded as all zeros."""
    indicators = (
        f"transform(sequence(0, {levels - 1}), n -> double(n <=> {name}))"
        for name, _, levels in factors
    )
    return hourly_df.withColumn(
        "features", array_to_vector(concat(*map(expr, indicators)))
    )


def _fit(
    hourly_df: DataFrame, factors: Sequence[Factor]
) -> GeneralizedLinearRegressionModel:
    """Fit on the mean count per level combination, weighted by its number of hours, which gives the same likelihood."""
    grouped = hourly_df.groupBy(*(factor.name for factor in factors))
    weighted = grouped.agg(avg(COUNT).alias("rate"), expr("double(count(*)) AS weight"))
    # A pseudo-observation (rate 0.5, no levels set) keeps the fit defined when there are no accidents.
    prior = create_small_dataframe(
        hourly_df.sparkSession, [(0.5, 1.0)], "rate double, weight double"
    )
    train_df, metrics = checkpoint_with_metrics(
        _with_features(weighted.unionByName(prior, allowMissingColumns=True), factors),
        accidents=expr("sum(rate * weight)"),
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="rate",
        weightCol="weight",
        predictionCol="predicted_count",
        regParam=PRIOR_PRECISION / metrics["accidents"],
        tol=1e-4,
    )
    return regression.fit(train_df)
