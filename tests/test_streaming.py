"""Tests that streaming output is independent of arrival order, batch size and restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sleetmart.mart import DerivedMart
from sleetmart.operators.checkpoints import create_small_dataframe
from sleetmart.settings import Rules
from sleetmart.sources.schemas import SOURCE_SCHEMAS
from sleetmart.storage.upserts import UpsertTable
from sleetmart.streaming.collisions import (
    CollisionWeatherMatch,
    HourlyCollisionCounts,
    LocationBursts,
)
from sleetmart.streaming.weather import (
    CleanReadings,
    DailyStationWeather,
    LatestStationReading,
)
from tests.odd_rows import SPRING, ottawa, reading
from tests.support import assert_same_rows, expected_rows


def append_to_inbox(job, table, df):
    df.write.mode("append").parquet(job.inbox(table).path)


def ingest_and_collect(job, table, row_id, row):
    values = [
        {"row_id": row_id, **row}.get(column)
        for column in job.known.sources[table].columns
    ]
    append_to_inbox(
        job, table, create_small_dataframe(job.spark, [values], SOURCE_SCHEMAS[table])
    )
    job.catch_up()
    return sorted(job.table().collect())


@pytest.mark.parametrize(
    "kind",
    [
        DailyStationWeather,
        LatestStationReading,
        HourlyCollisionCounts,
        CollisionWeatherMatch,
        LocationBursts,
    ],
)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    raw, sources, tmp_path, monkeypatch, kind
):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, *args):
        original_upsert(table, *args)
        raise ConnectionError

    job = kind(sources, str(tmp_path))
    for table in job.inputs:
        append_to_inbox(job, table, sources[table].filter("hash(row_id) > 0"))
    job.catch_up()
    for table in job.inputs:
        append_to_inbox(job, table, sources[table].filter("hash(row_id) <= 0"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        job.catch_up()

    restarted_job = kind(sources, str(tmp_path))
    restarted_job.catch_up()
    assert_same_rows(restarted_job.table(), expected_rows(f"stream_{kind.name}", raw))


@pytest.mark.parametrize(
    "kind", [DailyStationWeather, CollisionWeatherMatch, LocationBursts]
)
def test_small_batch_spanning_five_years_has_low_write_amplification(
    sources, tmp_path, kind
):
    job = kind(sources, str(tmp_path))
    table = kind.inputs[0]
    late_df = (
        sources[table]
        .selectExpr("*", "hash(row_id) AS draw")
        .orderBy("draw")
        .limit(100)
        .drop("draw")
    )
    for name in job.inputs:
        append_to_inbox(
            job,
            name,
            sources[name].exceptAll(late_df) if name == table else sources[name],
        )
    job.catch_up()
    existing_files = set((tmp_path / kind.name / "table").rglob("*.parquet"))

    append_to_inbox(job, table, late_df)
    job.catch_up()
    new_files = (
        set((tmp_path / kind.name / "table").rglob("*.parquet")) - existing_files
    )
    assert all(path.exists() for path in existing_files)
    assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) <= 110


def test_interrupted_replay_resumes_from_checkpoint(
    raw, sources, tmp_path, monkeypatch
):
    job = LocationBursts(sources, str(tmp_path))

    def catch_up_then_fail():
        LocationBursts.catch_up(job)
        raise ConnectionError

    monkeypatch.setattr(job, "catch_up", catch_up_then_fail)
    with pytest.raises(ConnectionError):
        job.replay()
    for _ in range(2):
        assert_same_rows(
            LocationBursts(sources, str(tmp_path)).replay(),
            expected_rows("stream_location_bursts", raw),
        )


def test_stream_applies_custom_rules(sources):
    rules = Rules(radius_km=30, monthly_highs=(5,) * 12)
    streamed_df = CleanReadings(sources, rules=rules).replay(waves=1)
    assert_same_rows(
        streamed_df.select("row_id"), DerivedMart(sources, rules).readings("row_id")
    )


def test_collision_matches_late_reading_and_updates_to_nearest(sources):
    job = CollisionWeatherMatch(sources)

    def ingest_and_get_matched_ids(row_id, station):
        matches = ingest_and_collect(
            job, "weather_readings", row_id, reading(station, SPRING, "02:00")
        )
        return [match.reading_row_id for match in matches]

    assert (
        ingest_and_collect(
            job, "ottawa_collisions", 1, ottawa("A @ B", "2014-03-09", "2:00:00 AM")
        )
        == []
    )
    assert ingest_and_get_matched_ids(10, "WEST") == [10]
    assert ingest_and_get_matched_ids(30, "ON THE SPOT") == [30]
    assert ingest_and_get_matched_ids(5, "EAST") == [30]
    assert ingest_and_get_matched_ids(20, "ON THE SPOT") == [20]


def test_late_report_merges_bursts_across_year_boundary(sources):
    job = LocationBursts(sources)
    evening = [("2014-12-31", "9:00:00 PM"), ("2014-12-31", "10:00:00 PM")]
    morning = [("2015-1-1", "2:00:00 AM"), ("2015-1-1", "4:00:00 AM")]
    for row_id, event_time in enumerate(evening + morning):
        bursts = ingest_and_collect(
            job, "ottawa_collisions", row_id, ottawa("A", *event_time)
        )
    assert [burst.report_count for burst in bursts] == [2, 2]
    assert ingest_and_collect(
        job, "ottawa_collisions", 9, ottawa("A", "2015-1-1", "12:00:00 AM")
    ) == [("A", datetime(2014, 12, 31, 21), datetime(2015, 1, 1, 4), 5)]
