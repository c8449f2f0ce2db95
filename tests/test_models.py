"""Tests that evaluate models on the holdout year and check that it does not leak into training."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from sleetmart.models.anomalies import unusual_collisions
from sleetmart.models.classifiers import estimate_precipitation, injury_risk_model
from sleetmart.models.hourly_counts import hourly_collision_model
from sleetmart.session import session_settings
from sleetmart.storage.staging import output_tables
from tests.odd_rows import ottawa, reading, make_station, write_with_edge_case_rows
from tests.support import data_folder, expected_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_with_edge_case_rows(
        data_folder("sf0.01"), tmp_path_factory.mktemp("models")
    )


def area_under_roc(labels, scores):
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def copy_with_column_override(
    source_dir, target_dir, table_name, column, predicate, value
):
    """Copy the raw tables, setting ``column`` to ``value`` in the rows of ``table_name`` that match ``predicate``."""
    target_dir.mkdir()
    path = (
        Path(write_with_edge_case_rows(source_dir, target_dir, {}))
        / f"{table_name}.parquet"
    )
    table = pq.read_table(path)
    updated_column = pc.if_else(
        predicate(table).fill_null(False),
        pa.scalar(value, table[column].type),
        table[column],
    )
    pq.write_table(
        table.set_column(table.schema.get_field_index(column), column, updated_column),
        path,
    )
    return str(target_dir)


def is_recent_report(table):
    return pc.match_substring_regex(table["collision_date"], "201[7-9]")


def is_recent_reading(table):
    return pc.greater_equal(table["obs_year"], 2017)


def test_injury_model(spark, folder, tmp_path):
    scores = (
        injury_risk_model(spark, folder, str(tmp_path))
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    reports = expected_rows("clean_ottawa_collisions", folder).to_pandas(
        date_as_object=False
    )
    assert list(scores.index) == sorted(
        reports.row_id[reports.collision_date.dt.year >= 2017]
    )
    assert scores.injury_probability.between(0, 1).all()

    labelled = scores.dropna()
    auc = area_under_roc(labelled.injured, labelled.injury_probability)
    assert auc >= 0.65
    assert labelled.injury_probability.mean() == pytest.approx(
        labelled.injured.mean(), abs=0.06
    )
    assert output_tables(spark, str(tmp_path))[
        "injury_quality"
    ].first().area_under_roc == pytest.approx(auc, abs=1e-3)
    assert PipelineModel.load(str(tmp_path / "injury_model")).stages

    relabelled_dir = copy_with_column_override(
        folder,
        tmp_path / "raw",
        "ottawa_collisions",
        "collision_classification",
        is_recent_report,
        "1 - Fatal injury",
    )
    rerun_scores = (
        injury_risk_model(spark, relabelled_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert rerun_scores.injured.all()
    assert list(rerun_scores.injury_probability) == pytest.approx(
        list(scores.injury_probability), abs=1e-9
    )


def test_precipitation_model(spark, folder, tmp_path):
    scores = (
        estimate_precipitation(spark, folder)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    readings = expected_rows("stamped_readings", folder).to_pandas()
    valid_readings = readings.dropna(
        subset=["observed_at", "temperature", "dew_point", "relative_humidity"]
    )
    assert list(scores.index) == sorted(
        valid_readings.row_id[
            valid_readings.weather.isna() | (valid_readings.obs_year >= 2017)
        ]
    )
    assert scores.precipitation_probability.between(0, 1).all()
    labelled = scores.dropna()
    assert (
        area_under_roc(labelled.precipitation, labelled.precipitation_probability)
        >= 0.85
    )

    relabelled_dir = copy_with_column_override(
        folder,
        tmp_path / "raw",
        "weather_readings",
        "weather",
        is_recent_reading,
        "Rain",
    )
    rerun_scores = (
        estimate_precipitation(spark, relabelled_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert list(rerun_scores.precipitation_probability) == pytest.approx(
        list(scores.precipitation_probability), abs=1e-9
    )


def test_hourly_model(spark, folder, tmp_path):
    key_cols = ["city", "hour_at"]
    predictions = (
        hourly_collision_model(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values(key_cols, ignore_index=True)
    )
    series = (
        expected_rows("city_hour_series", folder)
        .to_pandas()
        .sort_values(key_cols, ignore_index=True)
    )
    is_holdout = series.hour_at.dt.year >= 2017
    assert predictions.drop(columns="predicted_count").equals(
        series[is_holdout][[*key_cols, "accident_count"]].reset_index(drop=True)
    )

    baseline = predictions.city.map(
        series[~is_holdout].groupby("city").accident_count.mean()
    )
    mse = ((predictions.accident_count - predictions.predicted_count) ** 2).mean()
    assert (predictions.predicted_count >= 0).all()
    assert mse <= 0.85 * ((predictions.accident_count - baseline) ** 2).mean()

    null_locations_dir = copy_with_column_override(
        folder,
        tmp_path / "raw",
        "ottawa_collisions",
        "location_text",
        is_recent_report,
        None,
    )
    rerun_predictions = (
        hourly_collision_model(spark, null_locations_dir)
        .toArrow()
        .to_pandas()
        .sort_values(key_cols, ignore_index=True)
    )
    assert rerun_predictions.accident_count.sum() < predictions.accident_count.sum()
    assert list(rerun_predictions.predicted_count) == pytest.approx(
        list(predictions.predicted_count), abs=1e-9
    )


def test_contradictory_report_ranks_among_top_anomalies(spark, tmp_path):
    # Synthetic anomaly: darkness, snow and ice at noon on a hot, clear day.
    anomalous_fields = {
        "light": "07 - Dark",
        "environment": "03 - Snow",
        "surface_condition": "06 - Ice",
    }
    injected_rows = {
        "station_inventory": [make_station("PLANTED", 45.5, -75.75)],
        "weather_readings": [
            reading("PLANTED", (2014, 7, 15), "12:00", temperature=28.0, dew_point=15.0)
        ],
        "ottawa_collisions": [
            ottawa("PLANTED ST @ B", "2014-07-15", "12:00:00 PM", **anomalous_fields)
        ],
    }
    folder = write_with_edge_case_rows(data_folder("sf0.01"), tmp_path, injected_rows)
    ranking = sorted(unusual_collisions(spark, folder, n=50).collect())
    assert [row.review_rank for row in ranking] == list(range(1, 51))
    assert [row.surprise_bits for row in ranking] == sorted(
        (row.surprise_bits for row in ranking), reverse=True
    )
    assert "PLANTED ST" in [row.street_name_highway for row in ranking[:3]]


def test_every_fact_is_ranked_without_gaps_at_any_partition_count(spark, raw, loaded):
    def collect_ranking(num_partitions):
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_settings(spark, settings):
            return sorted(
                unusual_collisions(spark, loaded.root.path)
                .select("review_rank", "accident_key")
                .collect()
            )

    ranks, accident_keys = zip(*collect_ranking("3"))
    assert list(zip(ranks, accident_keys)) == collect_ranking("11")
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert sorted(accident_keys) == sorted(
        expected_rows("build_fact_table", raw)["accident_key"].to_pylist()
    )
