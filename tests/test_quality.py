"""Tests that quarantine tables store rejected rows in full and that row counts reconcile with the source."""

from datetime import date

from pyspark.sql import functions as F

from sleetmart.plans.star import FACTS, WEATHER
from sleetmart.quality.assumptions import holiday_calendar_check
from sleetmart.quality.losses import rejected_collisions, rejected_readings
from sleetmart.quality.repeats import dedupe_collisions
from sleetmart.sources.schemas import COLLISION_TABLES
from sleetmart.storage.staging import output_tables
from tests.odd_rows import reading, write_raw_tables


def _is_subset_of_source(stored_df, source_df):
    return stored_df.select(source_df.columns).exceptAll(source_df).isEmpty()


def test_every_reading_is_loaded_or_quarantined(spark, raw, sources, loaded, tmp_path):
    rejected_readings(spark, raw, str(tmp_path))
    quarantined_df = output_tables(spark, str(tmp_path))["rejected_readings"]
    source_df = sources["weather_readings"]
    assert _is_subset_of_source(quarantined_df, source_df)
    assert (
        quarantined_df.count() + loaded.warehouse.read(WEATHER).count()
        == source_df.count()
    )


def test_every_collision_is_loaded_or_quarantined(
    spark, raw, sources, loaded, tmp_path
):
    rejected_collisions(spark, raw, str(tmp_path))
    tables = output_tables(spark, str(tmp_path))
    valid_count = 0
    for name in COLLISION_TABLES.values():
        assert _is_subset_of_source(tables[f"rejected_{name}"], sources[name])
        valid_count += sources[name].count() - tables[f"rejected_{name}"].count()
    assert valid_count == loaded.warehouse.read(FACTS).count()


def test_deduplicated_copy_counts_sum_to_source_row_count(
    spark, raw, sources, tmp_path
):
    dedupe_collisions(spark, raw, str(tmp_path))
    for name in COLLISION_TABLES.values():
        deduped_df = output_tables(spark, str(tmp_path))[f"distinct_{name}"]
        assert set(sources[name].columns) < set(deduped_df.columns)
        assert (
            deduped_df.agg(F.sum("copy_count")).first()[0]
            == sources[name].count()
            > deduped_df.count()
        )


def test_holiday_check_reports_mismatches_in_both_directions(spark, raw, tmp_path):
    days = [(2014, 7, 1), (2014, 7, 2), (2014, 7, 3), (2014, 9, 1)]
    holidays = {date(2014, 7, 1): "Canada Day", date(2014, 7, 2): "Staff Picnic"}
    rows = {
        "weather_readings": [reading("A", day, "10:00") for day in days],
        "holiday_dates": [
            {"holiday_date": day, "holiday_name": name}
            for day, name in holidays.items()
        ],
    }
    assert sorted(
        holiday_calendar_check(spark, write_raw_tables(raw, tmp_path, rows)).collect()
    ) == [
        (date(2014, 7, 1), "Canada Day", "Canada Day", True),
        (date(2014, 7, 2), "Staff Picnic", None, False),
        (date(2014, 9, 1), None, "Labour Day", False),
    ]
