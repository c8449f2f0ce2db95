"""Tests for load commands and merges that are rejected, rerun or interrupted."""

import shutil

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, when

from sleetmart.loads.commands import (
    COMMANDS,
    MartLoad,
    MissingInputError,
    get_finished_commands,
)
from sleetmart.loads.delivery import CsvLoad, unpack_delivery
from sleetmart.mart import DerivedMart, open_mart
from sleetmart.plans.star import (
    ACCIDENTS,
    FACTS,
    HOURS,
    JOINED_COLUMNS,
    LOCATIONS,
    STAR_TABLES,
    WEATHER,
    star_join,
)
from sleetmart.quality.audits import (
    KeyIntegrityError,
    foreign_key_violations,
    primary_key_violations,
    validate_keys,
)
from sleetmart.quality.places import CROSS_STREET_RULES
from sleetmart.settings import ValueRange, Rules
from sleetmart.sources.tables import Sources
from sleetmart.storage.store import MartStore
from tests.support import assert_same_rows, expected_rows


@pytest.mark.parametrize("command", ["weather", "collisions", "facts"])
def test_command_raises_on_missing_inputs(spark, sources, command):
    store = MartStore(spark)
    with pytest.raises(MissingInputError):
        MartLoad(sources, store).run(command)
    assert not store.journal.entries()


def test_reloading_dimension_invalidates_facts_until_resumed(
    spark, sources, loaded, copy
):
    MartLoad(sources, copy).run("weather")
    assert list(get_finished_commands(copy)) == ["hours", "weather", "collisions"]
    with pytest.raises(MissingInputError):
        open_mart(spark, copy.root.path)

    resumed_load = MartLoad(sources, copy)
    resumed_load.resume()
    assert resumed_load.row_counts == {FACTS.name: loaded.warehouse.read(FACTS).count()}
    assert list(get_finished_commands(copy)) == list(COMMANDS)
    for table in STAR_TABLES:
        assert_same_rows(copy.warehouse.read(table), loaded.warehouse.read(table))


def test_task_retries_do_not_change_load_output(spark, sources, loaded):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    flaky_sources = {
        name: sources[name]
        .repartition(3)
        .mapInArrow(fail_at_end_of_first_attempt, sources[name].schema)
        for name in ("weather_readings", "ottawa_collisions", "station_inventory")
    }
    load = MartLoad(sources.replacing(**flaky_sources), MartStore(spark))
    load.run_all()
    for table, expected_df in loaded.warehouse.star().items():
        assert_same_rows(load.store.warehouse.read(table), expected_df)
        assert load.row_counts[table.name] == expected_df.count()


def test_derived_mart_matches_stored_mart(spark, raw, loaded):
    derived = open_mart(spark, raw)
    stored = open_mart(spark, loaded.root.path)
    assert_same_rows(derived.facts(*JOINED_COLUMNS), stored.facts(*JOINED_COLUMNS))
    columns = ("accident_key", "row_id", "holiday", *LOCATIONS.columns)
    assert_same_rows(derived.accidents(*columns), stored.accidents(*columns))


def test_mart_persists_and_enforces_its_rules(spark, sources, loaded):
    store = MartStore(spark)
    rules = Rules(humidity=ValueRange(0, 60), month_first_years=(2016, 2017))
    MartLoad(sources, store, rules).run("hours")
    assert store.rules() == rules
    with pytest.raises(MissingInputError, match="other rules"):
        MartLoad(sources, store, Rules()).run("weather")
    MartLoad(sources, store).run("weather")
    expected_df = loaded.warehouse.read(WEATHER).filter("relative_humidity <= 60")
    assert_same_rows(
        store.warehouse.read(WEATHER).drop("weather_key"),
        expected_df.drop("weather_key"),
    )


def test_holidays_and_neighbourhoods_are_optional(spark, sources, loaded):
    required = (
        "weather_readings",
        "station_inventory",
        "ottawa_collisions",
        "toronto_collisions",
    )
    mart = DerivedMart(
        Sources(spark).replacing(**{name: sources[name] for name in required})
    )
    published_years_filter = "year BETWEEN 2012 AND 2018"
    hours_df = mart.hours(*HOURS.columns).filter(published_years_filter)
    assert_same_rows(
        hours_df, loaded.warehouse.read(HOURS).filter(published_years_filter)
    )
    ottawa_df = mart.locations("city", "neighbourhood").filter("city = 'Ottawa'")
    assert ottawa_df.distinct().collect() == [("Ottawa", None)]


def test_locations_can_be_keyed_by_cross_street(spark, raw, sources, tmp_path):
    store = MartStore(spark, str(tmp_path))
    MartLoad(sources, store, CROSS_STREET_RULES).run_all()
    assert_same_rows(
        DerivedMart(sources, CROSS_STREET_RULES).facts(*JOINED_COLUMNS),
        star_join(store.warehouse.star()),
    )

    columns = ["original_location", "intersection_2", "neighbourhood"]
    counts_df = open_mart(spark, store.root.path).location_counts(
        "location_key", *columns, city="Toronto"
    )
    expected = expected_rows("locations_by_crossing", raw).select(
        ["crossing_key", *columns, "accident_count"]
    )
    assert_same_rows(
        counts_df.withColumnRenamed("location_key", "crossing_key"), expected
    )


def test_csv_commands_scan_only_required_files_and_resume_scans_none(
    spark, raw, sources, tmp_path
):
    store = MartStore(spark, str(tmp_path))
    scan_calls = []
    scan = unpack_delivery(sources, store)

    def spy_scan(kinds, group):
        scan_calls.append((*kinds, group))
        return scan(kinds, group)

    with pytest.raises(MissingInputError):
        CsvLoad(spy_scan, sources, store).run("weather")
    for command in ("hours", "weather", "collisions"):
        CsvLoad(spy_scan, sources, MartStore(spark, str(tmp_path))).run(command)
    CsvLoad(spy_scan, sources, store).resume()
    assert scan_calls == [
        ("weather", 1),
        ("stations", "weather", None),
        ("ottawa", "toronto", None),
    ]
    assert_same_rows(
        star_join(store.warehouse.star()), expected_rows("import_csv_delivery", raw)
    )


def test_command_is_unfinished_when_staging_table_is_missing(spark, loaded, tmp_path):
    shutil.copytree(
        loaded.root.path,
        tmp_path / "mart",
        ignore=shutil.ignore_patterns("clean_readings"),
    )
    assert list(get_finished_commands(MartStore(spark, str(tmp_path / "mart")))) == [
        "hours",
        "collisions",
    ]


def test_drop_star_resets_finished_commands(copy):
    copy.drop_star()
    assert not get_finished_commands(copy)


def test_facts_with_dangling_keys_are_not_published(sources, loaded, copy):
    copy.warehouse.replace(
        LOCATIONS, loaded.warehouse.read(LOCATIONS).filter("city = 'Ottawa'")
    )
    copy.warehouse.replace(FACTS, loaded.warehouse.read(FACTS).filter("false"))
    with pytest.raises(KeyIntegrityError, match="dangling location_key"):
        MartLoad(sources, copy).run("facts")
    assert copy.warehouse.read(FACTS).isEmpty()


def test_audits_report_exactly_the_injected_key_violations(loaded):
    star = loaded.warehouse.star()
    validate_keys(star)
    fact = star[FACTS].orderBy("accident_key").first()
    weather_key_with_null = when(
        col("accident_key") != fact.accident_key, col("weather_key")
    )
    corrupted_star = {
        **star,
        HOURS: star[HOURS].union(star[HOURS].filter("hour_key = 3")),
        ACCIDENTS: star[ACCIDENTS].filter(col("accident_key") != fact.accident_key),
        FACTS: star[FACTS].withColumn("weather_key", weather_key_with_null),
    }
    assert set(primary_key_violations(corrupted_star).collect()) == {
        ("hours", "3", "repeated_key", 2),
        (
            "accident_facts",
            f"{fact.hour_key}/{fact.location_key}/{fact.accident_key}/null",
            "null_key",
            1,
        ),
    }
    assert set(foreign_key_violations(corrupted_star).collect()) == {
        (fact.accident_key, "accident_key", fact.accident_key),
        (fact.accident_key, "weather_key", None),
    }
    with pytest.raises(KeyIntegrityError) as exc_info:
        validate_keys(corrupted_star)
    violations = [
        "dangling accident_key",
        "dangling weather_key",
        "null_key in accident_facts",
        "repeated_key in hours",
    ]
    assert str(exc_info.value) == "; ".join(
        f"{violation}: 1" for violation in violations
    )
