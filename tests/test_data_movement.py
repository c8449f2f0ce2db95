"""Tests that jobs avoid unnecessary shuffles without changing their results. All rows built here are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import struct, to_json
from sleetmart.models import anomalies
from sleetmart.operators import bitmaps, nearest, sweep
from sleetmart.operators.checkpoints import (
    BROADCAST_LIMIT_SETTING,
    build_lookup,
    create_small_dataframe,
)
from sleetmart.operators.keys import assign_keys
from sleetmart.plans import facts
from sleetmart.plans.collisions import clean_ottawa
from sleetmart.plans.star import FACTS, STAR_TABLES, WEATHER, star_join
from sleetmart.quality import audits
from sleetmart.session import session_settings
from sleetmart.streaming.collisions import CollisionWeatherMatch
from sleetmart.streaming.weather import DailyStationWeather
from tests.support import assert_same_rows, executed_plan

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("k, sites_per_shard", [(1, 8192), (3, 200)])
def test_large_site_lists_are_not_replicated_per_grid_cell(
    spark, monkeypatch, k, sites_per_shard
):
    monkeypatch.setattr(nearest, "SITES_PER_SHARD", sites_per_shard)
    monkeypatch.setattr(sweep, "POINTS_PER_PART", 40)
    monkeypatch.setattr(sweep, "PAIRS_PER_STEP", 2000)
    rng = random.Random(4)
    schema = "number long, hour int, latitude double, longitude double"
    coords = [(rng.gauss(45.4, 0.3), rng.gauss(-75.7, 0.3)) for _ in range(280)]
    edge_cases = [(None, 1.0), (float("nan"), 1.0), (10.0, 179.99)]
    sites = [
        (hour, *coord) for hour in (0, 1, 2) for coord in coords[:190] * 2 + edge_cases
    ] + [(3, *coord) for coord in edge_cases]
    points = [
        (hour, *coord)
        for hour in (0, 1, 3, 4, None)
        for coord in coords[180:] + edge_cases + [(0.0, 0.0)]
    ]
    sites, points = (
        create_small_dataframe(
            spark,
            [(number, *row) for number, row in enumerate(rng.sample(rows, len(rows)))],
            schema,
        )
        for rows in (sites, points)
    )

    def find_neighbours():
        neighbours_df = nearest.SiteIndex(
            sites, order="number", on=["hour"], max_sites=400
        ).neighbours(points, k)
        return neighbours_df.select(
            "number", to_json(struct("*")).alias("found")
        ).toArrow()

    with monkeypatch.context() as full_scan_patch:
        full_scan_patch.setattr(nearest, "SHORT_LIST", 400)
        expected = find_neighbours()
    monkeypatch.setattr(
        nearest,
        "_cell_centre",
        lambda degrees: pytest.fail("The lists were copied by map cell"),
    )
    with session_settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "99",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        },
    ):
        assert_same_rows(find_neighbours(), expected)


def test_skewed_hour_yields_same_candidates(spark, monkeypatch):
    coord_exprs = ("double(id % 5) AS latitude", "1d AS longitude")
    readings_df = spark.range(1000).selectExpr(
        "id % 2 AS observed_at", "id AS weather_key", *coord_exprs
    )
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 100)
    sites_df = facts.index_readings(readings_df, "weather_key", 5).sites()
    assert sorted(site.weather_key for site in sites_df.collect()) == list(range(10))


@pytest.mark.parametrize("limit", ["100000", "-1"])
def test_membership_is_exact_and_avoids_shuffle_when_bitmap_is_broadcast(spark, limit):
    members = [-(2**63), 2**63 - 1, -1, 0, 63, 63, 64, 1023, 1024, None]
    values = [*members, *range(-70, 1100, 7)]
    values_df, members_df = (
        create_small_dataframe(spark, [(value,) for value in ids], "id long")
        for ids in (values, members)
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        flagged_df = bitmaps.with_membership(values_df, members_df, "id", "is_member")
    expected = [(value, value is not None and value in members) for value in values]
    assert_same_rows(
        flagged_df,
        create_small_dataframe(spark, expected, "id long, is_member boolean"),
    )
    assert ("ShuffleQueryStage" in executed_plan(flagged_df)) == (limit == "-1")


@pytest.mark.parametrize("limit, repeats", [("100000", 0), ("100000", 9), ("-1", 0)])
def test_assign_keys_avoids_shuffle_for_unique_ids_within_broadcast_limit(
    spark, limit, repeats
):
    ids = random.Random(5).sample(range(-2500, 2500), 4000)
    ids += ids[:repeats]
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        keyed_df = assign_keys(
            create_small_dataframe(spark, [(row_id,) for row_id in ids], "id long"),
            "key",
            "id",
            start=3,
        )
    assert sorted(keyed_df.collect()) == list(enumerate(sorted(ids), start=3))
    assert ("ShuffleQueryStage" in executed_plan(keyed_df)) == (
        limit == "-1" or repeats > 0
    )


def make_star(spark, keys):
    """Build a star schema in which every primary key column contains the given values."""
    keys_df = create_small_dataframe(spark, [(key,) for key in keys], "id long")
    return {
        table: keys_df.selectExpr(*(f"id AS {name}" for name in table.primary_key))
        for table in STAR_TABLES
    }


def test_validate_keys_groups_by_key_only_when_violations_exist(spark, monkeypatch):
    valid_star = make_star(spark, range(-70, 200))
    for table, invalid_key in product((WEATHER, FACTS), (63, None)):
        with pytest.raises(audits.KeyIntegrityError, match=f"key in {table.name}: 1"):
            audits.validate_keys(
                {
                    **valid_star,
                    table: make_star(spark, [*range(-70, 200), invalid_key])[table],
                }
            )
    with pytest.raises(audits.KeyIntegrityError, match="^dangling weather_key: 1$"):
        audits.validate_keys(
            {**valid_star, WEATHER: valid_star[WEATHER].filter("weather_key != 63")}
        )
    monkeypatch.setattr(
        audits, "_dimension_faults", lambda star: pytest.fail("Every key was shuffled")
    )
    audits.validate_keys(valid_star)


def test_star_join_does_not_shuffle_hours_or_unmatched_readings(spark, loaded):
    with session_settings(spark, NO_AUTO_BROADCAST):
        joined_df = loaded.warehouse.joined()
        plan = executed_plan(joined_df)
    assert "hashpartitioning(hour_key" not in plan and "getbit" in plan
    assert_same_rows(joined_df, star_join(loaded.warehouse.star()))


def test_surprise_scoring_avoids_sort_and_shuffle(spark):
    features = sorted(
        {
            name
            for feature, context_cols in anomalies.RELATIONS
            for name in (feature, *context_cols)
        }
    )
    feature_exprs = (
        f"string(nullif(pmod(hash(id, '{name}'), 4), 0)) AS {name}" for name in features
    )
    accidents_df = spark.range(300).selectExpr(
        "id AS accident_key", "string(id % 2) AS city", *feature_exprs
    )
    model_df = build_lookup(
        anomalies.fit_surprise_model(accidents_df.filter("accident_key < 40"))
    ).stored
    scores_df = anomalies.score_surprise(accidents_df, model_df)
    assert not re.search("Sort|ShuffleQueryStage", executed_plan(scores_df))

    cases = (
        anomalies._explode_cases(accidents_df)
        .join(model_df, ["city", "relation", "context", "value"])
        .collect()
    )
    assert scores_df.count() == len({case.accident_key for case in cases})
    for key, total_bits, *top_contributor in scores_df.collect():
        accident_cases = [
            (case.bits, case.relation, case.value, case.context)
            for case in cases
            if case.accident_key == key
        ]
        bits, relation, value, context = max(accident_cases)
        assert total_bits == pytest.approx(
            sum(case[0] for case in accident_cases), abs=1e-9
        )
        assert top_contributor == [
            anomalies.RELATIONS[relation][0],
            value,
            context,
            bits,
        ]


def test_stream_shuffles_weather_columns_only_for_matched_readings(
    spark, sources, tmp_path, monkeypatch
):
    job = CollisionWeatherMatch(sources, str(tmp_path))
    upserts = []
    monkeypatch.setattr(job._matches, "upsert", lambda version, df: upserts.append(df))
    batch_df = spark.range(50).selectExpr(
        *(
            "if(id = 0, id, NULL) AS row_id",
            "nullif(id, 0) AS reading_row_id",
            "0L AS hour_key",
        ),
        *(
            "timestamp_ntz'2014-01-01' AS observed_at",
            "double(id) AS latitude",
            "0d AS longitude",
        ),
        *("string(id) AS station_name", "1d AS temperature", "'Fog' AS weather"),
    )
    with session_settings(spark, NO_AUTO_BROADCAST):
        job._absorb(batch_df, 0)
        assert "getbit" in executed_plan(upserts[0])
    assert upserts[0].select("row_id", "station_name").collect() == [(0, "1")]


@pytest.mark.parametrize(
    "keys, wanted",
    [([], (0, 0, None)), ([None, -1, 0, 63, 63, 64, 2**40], (7, 5, 2**40))],
)
def test_key_statistics_avoids_count_distinct_shuffle(spark, keys, wanted):
    stats_df = audits.key_statistics({WEATHER: make_star(spark, keys)[WEATHER]})
    assert stats_df.collect() == [(WEATHER.name, *wanted)]
    assert "count(distinct" not in executed_plan(stats_df)


def test_collisions_join_staged_hours_without_shuffle(spark, sources, loaded):
    with session_settings(spark, NO_AUTO_BROADCAST):
        assert "ShuffleQueryStage" not in executed_plan(
            clean_ottawa(sources["ottawa_collisions"], loaded.hours())
        )


def test_daily_summary_partition_count_scales_with_reading_count(
    spark, sources, tmp_path, monkeypatch
):
    job = DailyStationWeather(sources, str(tmp_path))
    upserts = []
    num_partitions = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr("sleetmart.operators.rows.ROWS_PER_TASK", 10)
    monkeypatch.setattr(job._days, "upsert", lambda version, df: upserts.append(df))
    columns = (
        "string(id DIV 10) AS station_name",
        "timestamp_ntz'2014-01-01' AS observed_at",
        "id / 2 AS temperature",
    )
    batch_df = spark.range(10 * num_partitions).selectExpr(*columns)
    job._absorb(batch_df.union(batch_df), 0)
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", executed_plan(upserts[0])
    ) == [str(num_partitions)]
    assert [day.reading_count for day in upserts[0].collect()] == [10] * num_partitions
