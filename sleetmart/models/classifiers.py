"""Binary classifiers for collision injuries and for precipitation in weather readings."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    lower,
    quarter,
    weekday,
    year,
)

from sleetmart.functions.labels import is_injury, is_precipitation
from sleetmart.functions.locations import detect_location_shape
from sleetmart.mart import open_mart
from sleetmart.models.store import HELD_OUT_YEAR, report_metrics, save_and_reload_model
from sleetmart.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    create_small_dataframe,
)
from sleetmart.operators.rows import missing_to_null
from sleetmart.plans.collisions import OTTAWA_CONDITIONS
from sleetmart.plans.hours import with_reading_timestamp
from sleetmart.sources.tables import Sources
from sleetmart.storage.staging import TableFolder, output_tables

NUM_HASHED_FEATURES = 2**14
MAX_ITERATIONS = 25

# Precision of the Gaussian prior on each coefficient. It regularises rare categories, less so as the data grows.
PRIOR_PRECISION = 10.0

# Probabilities are rounded to this many decimals and grouped before computing the ROC curve.
CURVE_DECIMALS = 4


def injury_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    held_out_year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Train an injury classifier on Ottawa collisions and score the collisions in the held-out years."""
    mart = open_mart(spark, folder)
    reports = mart.ottawa(
        "row_id",
        "collision_date",
        "adjusted_hour",
        "location_text",
        "collision_classification",
        *OTTAWA_CONDITIONS,
    )
    features = {
        **{name: lower(name) for name in OTTAWA_CONDITIONS},
        "time_of_day": floor(col("adjusted_hour") / 3),
        "weekend": weekday("collision_date") >= 5,
        "quarter": quarter("collision_date"),
        "shape": detect_location_shape(
            col("location_text"), mart.rules.location_shapes
        ),
    }
    label = is_injury(col("collision_classification"))
    is_held_out = year("collision_date") >= held_out_year
    scores = fit_and_score(
        checkpoint(reports),
        features,
        label,
        is_held_out,
        output_tables(spark, output),
        "injury",
    )
    return scores.toDF("row_id", "injured", "injury_probability")


def estimate_precipitation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    held_out_year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Train a precipitation classifier on numeric measurements and score the readings that lack weather text.

    The held-out years are also scored to evaluate the model. Measurements are binned, so sentinel values and
    outliers fall into an edge bin instead of distorting the fit.
    """
    timestamped = with_reading_timestamp(
        missing_to_null(Sources(spark, folder)["weather_readings"])
    )
    readings = timestamped.dropna(
        subset=["observed_at", "temperature", "dew_point", "relative_humidity"]
    )
    features = {
        "temperature": expr("width_bucket(temperature, -20, 30, 5)"),
        "dew_point_spread": expr("width_bucket(temperature - dew_point, 0, 6, 6)"),
        "humidity": expr("width_bucket(relative_humidity, 61, 101, 8)"),
        "visibility": expr("width_bucket(visibility, 0, 27, 9)"),
        "wind_speed": expr("width_bucket(wind_speed, 0, 30, 3)"),
        "pressure": expr("width_bucket(pressure, 97, 102, 5)"),
    }
    label = is_precipitation("weather")
    is_scored = label.isNull() | (col("obs_year") >= held_out_year)
    scores = fit_and_score(
        readings,
        features,
        label,
        is_scored,
        output_tables(spark, output),
        "precipitation",
    )
    return scores.toDF("row_id", "precipitation", "precipitation_probability")


def fit_and_score(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    is_scored: Column,
    tables: TableFolder,
    name: str,
) -> DataFrame:
    """Fit on labelled rows where ``is_scored`` is false, save the model, and use it to score the ``is_scored`` rows.

    All features are categorical, with null as its own category. Returns ``row_id``, ``label`` and ``probability``.
    """
    feature_columns = (
        coalesce(value.cast("string"), lit("")).alias(feature)
        for feature, value in features.items()
    )
    examples = df.select(
        "row_id", label.alias("label"), is_scored.alias("is_scored"), *feature_columns
    )
    model = save_and_reload_model(
        _fit(examples.filter("NOT is_scored AND label IS NOT NULL"), list(features)),
        tables,
        name,
    )

    probability = vector_to_array(col("probability"))[1]
    scored = model.transform(examples.filter("is_scored")).select(
        "row_id", "label", probability.alias("probability")
    )
    scores = tables.replace(f"{name}_scores", scored)
    report_metrics(_evaluate_scores(scores.filter("label IS NOT NULL")), tables, name)
    return scores


def _fit(examples: DataFrame, features: list[str]) -> PipelineModel:
    """Fit a logistic regression on distinct examples weighted by count, so each iteration scans fewer rows."""
    weighted = examples.groupBy(*features, expr("double(label) AS outcome")).agg(
        expr("double(count(*)) AS weight")
    )
    # A pseudo-observation of weight 0.5 per class keeps the fit defined for single-class or empty input.
    prior = create_small_dataframe(
        examples.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "outcome double, weight double"
    )
    train_df, metrics = checkpoint_with_metrics(
        weighted.unionByName(prior, allowMissingColumns=True), weight=F.sum("weight")
    )
    regression = LogisticRegression(
        labelCol="outcome",
        weightCol="weight",
        regParam=PRIOR_PRECISION / metrics["weight"],
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def _evaluate_scores(scores: DataFrame) -> dict[str, float | None]:
    grouped = scores.groupBy(
        F.round("probability", CURVE_DECIMALS).alias("score"),
        expr("double(label) AS outcome"),
    )
    score_counts, metrics = checkpoint_with_metrics(
        grouped.agg(count("*").alias("weight")),
        rows=expr("coalesce(sum(weight), 0)"),
        positive_share=expr("sum(weight * outcome) / sum(weight)"),
        mean_probability=expr("sum(weight * score) / sum(weight)"),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="outcome", weightCol="weight", numBins=0
    )
    has_both_classes = 0 < (metrics["positive_share"] or 0) < 1
    return {
        **metrics,
        "area_under_roc": (
            evaluator.evaluate(score_counts) if has_both_classes else None
        ),
    }
