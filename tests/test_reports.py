"""Tests for report ordering, report parameters, and the error bounds of approximate aggregations."""

import pytest

from sleetmart.reports import olap, sketches
from sleetmart.reports.pack import (
    RANKED_REPORT_PREFIXES,
    STANDARD_REPORTS,
    standard_report_pack,
)
from tests.support import data_folder, expected_rows


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def collisions(folder):
    return expected_rows("conform_collisions", folder).to_pandas(date_as_object=False)


@pytest.mark.parametrize(
    "report", [olap.top_neighbourhoods, olap.bottom_neighbourhoods, olap.bottom_months]
)
def test_rankings_are_sorted(spark, raw, loaded, report):
    assert (
        report(spark, loaded.root.path).toArrow().to_pylist()
        == expected_rows(report.__name__, raw).to_pylist()
    )


def test_rollup_is_sorted_by_count_descending(spark, loaded):
    counts = [
        row.accident_count
        for row in olap.rollup_street(spark, loaded.root.path).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_drill_down_filters_by_requested_city(spark, loaded):
    totals = dict(olap.rollup_city(spark, loaded.root.path).collect())
    assert (
        sum(
            dict(
                olap.drill_hour(spark, loaded.root.path, city="Toronto").collect()
            ).values()
        )
        == totals["Toronto"]
    )


def test_report_pack_contains_all_standard_reports(spark, raw, loaded):
    pack = sorted(
        standard_report_pack(spark, loaded.root.path).collect(),
        key=lambda row: row.row_no,
    )
    for report in STANDARD_REPORTS:
        rows = [row for row in pack if row.report == report.__name__]
        actual = [
            {**row.group_values, "accident_count": str(row.accident_count)}
            for row in rows
        ]
        assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
        expected = stringify_rows(expected_rows(report.__name__, raw).to_pylist())
        assert len(actual) == len(expected) and all(row in actual for row in expected)
        if report.__name__.startswith(RANKED_REPORT_PREFIXES):
            assert actual == stringify_rows(
                row.asDict() for row in report(spark, loaded.root.path).collect()
            )


def stringify_rows(rows):
    return [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]


def test_approx_distinct_locations_are_within_five_percent(spark, folder, collisions):
    dated = collisions.assign(
        year=collisions.collision_date.dt.year, month=collisions.collision_date.dt.month
    )
    exact = {}
    for group_cols in (["city"], ["city", "year"], ["city", "year", "month"]):
        for key, group in dated.groupby(group_cols):
            exact[(*key, None, None)[:3]] = (
                len(group),
                group.original_location.nunique(),
            )

    actual = {
        row[:3]: row[3:]
        for row in sketches.approx_distinct_locations(spark, folder).collect()
    }
    assert actual == {
        key: (rows, pytest.approx(distinct, rel=0.05, abs=2))
        for key, (rows, distinct) in exact.items()
    }


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    readings = expected_rows("clean_readings", folder).to_pandas()
    actual = sketches.approx_weather_quantiles(spark, folder).collect()
    assert len(actual) == 12 * 5
    for row in actual:
        values = readings[row.measure_name][
            readings.observed_at.dt.month == row.obs_month
        ].dropna()
        assert row.value_count == len(values)
        tolerance = 0.005 * len(values) + 1
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_frequent_streets_include_all_heavy_hitters(spark, folder, collisions):
    estimates = sketches.approx_frequent_streets(spark, folder).collect()
    for city, group in collisions.groupby("city"):
        counts = group.street_name_highway.value_counts()
        total = counts.sum()
        actual = {row.street_name_highway: row for row in estimates if row.city == city}
        assert (
            set(counts[counts >= 0.01 * total].index)
            <= set(actual)
            <= set(counts[counts >= 0.008 * total].index)
        )
        for street, row in actual.items():
            assert (
                row.city_total == total
                and abs(row.count_estimate - counts[street]) <= 0.002 * total
            )
