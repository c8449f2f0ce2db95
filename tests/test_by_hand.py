"""Test jobs on small synthetic edge cases against hand-calculated results."""

from datetime import date, datetime

import pytest

from sleetmart.catalogue import jobs
from tests.odd_rows import (
    FIRST_EDGE_CASE_ID,
    ottawa,
    reading,
    make_station,
    toronto,
    write_raw_tables,
)

EVE = (2014, 12, 31)
NEW_YEAR = (2015, 1, 1)
THAW = (2014, 3, 20)
ONE_STATION = [make_station("A", 45.5, -75.75)]


@pytest.fixture
def run(spark, raw, tmp_path):
    def run_job(name, **tables):
        data_dir = write_raw_tables(
            raw, tmp_path, {"station_inventory": ONE_STATION, **tables}
        )
        return sorted(map(tuple, jobs()[name](spark, data_dir).collect()))

    return run_job


def make_invalid_reading(day, time):
    """Build a reading that fails validation but still adds its timestamp to the hour dimension."""
    return reading("A", day, time, weather=None)


def test_snow_spell_spans_year_boundary_and_ends_at_any_gap(run):
    readings = [
        reading("A", EVE, "22:00"),
        reading("A", EVE, "23:00", weather="Snow", temperature=-4.0),
        reading("A", NEW_YEAR, "00:00", weather="Fog,BLOWING SNOW", temperature=-6.0),
        make_invalid_reading(NEW_YEAR, "01:00"),
        reading("A", NEW_YEAR, "02:00", weather="Snow"),
        reading("A", NEW_YEAR, "04:00", weather="Snow"),
    ]
    reports = [
        ottawa("A @ B", "2014-12-31", "11:10:00 PM"),
        ottawa("A @ B", "2015-01-01", "12:10:00 AM"),
    ]
    assert run("snow_spells", weather_readings=readings, ottawa_collisions=reports)[
        :3
    ] == [
        ("Ottawa", datetime(2014, 12, 31, 23), datetime(2015, 1, 1, 0), 2, 2, -6.0),
        ("Ottawa", datetime(2015, 1, 1, 2), datetime(2015, 1, 1, 2), 1, 0, -1.0),
        ("Ottawa", datetime(2015, 1, 1, 4), datetime(2015, 1, 1, 4), 1, 0, -1.0),
    ]


def test_rolling_week_skips_missing_days_and_year_to_date_resets(run):
    readings = [
        reading("A", day, "08:00")
        for day in (EVE, NEW_YEAR, (2015, 1, 6), (2015, 1, 7))
    ]
    reports = [
        toronto("ELM", day, 8)
        for day in (
            "2014-12-31",
            "2014-12-31",
            "2015-01-01",
            "2015-01-07",
            "2015-01-07",
        )
    ]
    assert run(
        "daily_collision_trend", weather_readings=readings, toronto_collisions=reports
    )[4:] == [
        ("Toronto", date(2014, 12, 31), 2, 1, 2.0, 2),
        ("Toronto", date(2015, 1, 1), 1, 2, 1.5, 1),
        ("Toronto", date(2015, 1, 6), 0, 3, 1.0, 1),
        ("Toronto", date(2015, 1, 7), 2, 3, 1.0, 3),
    ]


def test_weather_before_collision_looks_back_exactly_six_hours(run):
    readings = [
        reading("A", EVE, "19:59", temperature=9.0, weather="Rain"),
        reading("A", EVE, "20:00", temperature=2.0, weather="Drizzle"),
        reading("A", EVE, "23:00", temperature=-3.0),
        reading("A", EVE, "23:00", temperature=-9.0, weather="Snow"),
        reading("A", NEW_YEAR, "02:00", temperature=0.0),
        reading("A", NEW_YEAR, "09:00"),
    ]
    reports = [toronto("ELM", "2015-01-01", hour) for hour in (2, 9)]
    assert run(
        "weather_before_collision",
        weather_readings=readings,
        toronto_collisions=reports,
    ) == [
        (0, 2, 1, -3.0, 2.0, True),
        (1, 0, 0, None, None, False),
    ]


def test_missing_weather_recovery_looks_back_exactly_three_hours(run):
    readings = [
        reading("A", EVE, "22:00"),
        make_invalid_reading(NEW_YEAR, "01:00"),
        reading("A", NEW_YEAR, "04:59"),
    ]
    readings.append(make_invalid_reading(NEW_YEAR, "08:00"))
    reports = [toronto("ELM", "2015-01-01", hour) for hour in (1, 8)]
    assert run(
        "recover_missing_weather", weather_readings=readings, toronto_collisions=reports
    ) == [
        (0, 0, "A", 180),
        (1, None, None, None),
    ]


def test_interpolates_three_hour_gap_but_not_four_hour_gap(run):
    readings = [
        reading("A", EVE, "23:00", temperature=0.0, weather="Fog"),
        reading("A", EVE, "23:00", temperature=9.0),
        reading("A", NEW_YEAR, "00:30", temperature=9.0),
        reading("A", NEW_YEAR, "02:00", temperature=3.0, relative_humidity=50.0),
        reading("A", NEW_YEAR, "06:00"),
    ]
    assert run("fill_station_hours", weather_readings=readings) == [
        ("A", datetime(2014, 12, 31, 23), False, 0, 0.0, -3.0, 80.0, "Fog"),
        ("A", datetime(2015, 1, 1, 0), True, 0, 1.0, -3.0, 70.0, "Fog"),
        ("A", datetime(2015, 1, 1, 1), True, 0, 2.0, -3.0, 60.0, "Fog"),
        ("A", datetime(2015, 1, 1, 2), False, 3, 3.0, -3.0, 50.0, "Clear"),
        ("A", datetime(2015, 1, 1, 6), False, 4, -1.0, -3.0, 80.0, "Clear"),
    ]


def test_zone_centroids_are_weighted_means_and_need_only_ottawa_tables(
    spark, raw, tmp_path
):
    points = {"Busy": (45.5, -75.5), "Quiet": (45.0, -76.0)}
    reports = [
        ("A @ B", 45.25),
        ("A @ B", 45.0),
        ("A @ B", 45.0),
        ("C @ D", 45.75),
        ("FAR @ OFF", 50.0),
    ]
    tables = {
        "weather_readings": [make_invalid_reading(THAW, "08:00")],
        "ottawa_collisions": [
            ottawa(location, "2014-03-20", "8:00:00 AM", latitude=lat)
            for location, lat in reports
        ],
        "neighbourhood_names": [{"place_name": name} for name in points],
        "gazetteer": [
            {"place_name": name, "latitude": pos[0], "longitude": pos[1]}
            for name, pos in points.items()
        ],
    }
    data_dir = write_raw_tables(raw, tmp_path, tables)
    for unused_path in set(tmp_path.iterdir()) - {
        tmp_path / f"{name}.parquet" for name in tables
    }:
        unused_path.unlink()
    busy_zone, quiet_zone = sorted(jobs()["collision_zones"](spark, data_dir).collect())
    assert busy_zone == (FIRST_EDGE_CASE_ID, 45.375, -75.75, 2, 4)
    assert quiet_zone[1:] == (45.0, -76.0, 0, 0)


def test_typical_temperatures_are_lower_medians(run):
    days = {1: (-2.5, 1.0), 2: (-1.5, 2.5), 3: (0.0, 3.0), 4: (1.0, 33.0, 33.5)}
    readings = [
        reading("A", (2015, 1, day), "08:00", temperature=value)
        for day in days
        for value in days[day]
    ]
    assert run("seasonal_temperature_bounds", weather_readings=readings) == [
        (1, 4, 2.5, -1.5, 33.0, -32.0, 1)
    ]


def test_coverage_losses_count_only_timestamps_missing_from_first_file(run):
    readings = [
        reading("A", THAW, "08:00"),
        *(reading("A", THAW, time, file_no=2) for time in ("08:00", "09:00", "09:00")),
        reading("A", THAW, "10:00", file_no=2, temperature=99.0),
    ]
    reports = [toronto("ELM", "2014-03-20", hour) for hour in (8, 9, 10, 10)]
    assert run(
        "hour_coverage_losses", weather_readings=readings, toronto_collisions=reports
    ) == [(2014, 3, 2, 2, 3, 1)]


def test_same_station_name_at_two_nearby_locations_is_a_conflict(run):
    stations = [
        *ONE_STATION * 2,
        make_station("A", 45.4, -75.75),
        make_station("B", 45.5, -75.5),
        make_station("B", 60.0, -75.5),
    ]
    readings = [reading(name, THAW, "08:00") for name in "AAB"]
    actual = run(
        "station_name_conflicts", station_inventory=stations, weather_readings=readings
    )
    assert actual == [("A", 2, pytest.approx(11.1195, abs=1e-4), 2)]


def test_fatal_share_excludes_unclassified_reports(run):
    classes = [
        " FATAL ",
        "Non-Fatal Injury",
        "Non-Fatal Injury",
        "Property Damage",
        "",
        None,
    ]
    reports = [
        *(toronto("ELM", "2014-03-20", 8, acclass=label) for label in classes),
        toronto("", "2014-03-20", 8),
    ]
    actual = run(
        "toronto_severity_check",
        weather_readings=[make_invalid_reading(THAW, "08:00")],
        toronto_collisions=reports,
    )
    assert actual == [(2014, 6, 1, 2, 0.25)]


def test_dice_excludes_humidity_of_fifty_and_uses_coordinates_from_earlier_year(run):
    stations = [*ONE_STATION, make_station("B", 45.2, -75.75)]
    readings = [
        make_invalid_reading((2013, 5, 5), "08:00"),
        *(
            reading("A", THAW, time, relative_humidity=90.0)
            for time in ("08:00", "09:00")
        ),
        reading("B", THAW, "08:00", relative_humidity=50.0),
        reading("B", THAW, "09:00", relative_humidity=50.5),
    ]
    reports = [
        ottawa("A @ B", "2013-05-05", "8:00:00 AM", latitude=45.2),
        *(ottawa("A @ B", "2014-03-20", time) for time in ("8:00:00 AM", "9:00:00 AM")),
        ottawa("A @ B", "2014-03-20", "9:00:00 AM", light="07 - dark"),
    ]
    tables = {
        "station_inventory": stations,
        "weather_readings": readings,
        "ottawa_collisions": reports,
    }
    assert run("dice_fatal_dark_humid", **tables) == [
        ("MARCH", "Ottawa", 50.5, "Dark", 1)
    ]


def test_distant_intersection_maps_to_different_neighbourhood_and_station(run):
    stations = [make_station("SOUTH", 43.7, -79.4), make_station("NORTH", 43.9, -79.4)]
    readings = [
        reading("SOUTH", THAW, "08:00"),
        reading("NORTH", THAW, "08:00"),
        make_invalid_reading(THAW, "09:00"),
    ]
    distant = {"street2": None, "latitude": 43.9, "hood_name": "Hill(2)"}
    reports = [
        toronto("ELM", "2014-03-20", 8),
        *(toronto("ELM", "2014-03-20", hour, **distant) for hour in (8, 8, 9)),
    ]
    tables = {
        "station_inventory": stations,
        "weather_readings": readings,
        "toronto_collisions": reports,
    }
    assert run("locations_by_crossing", **tables) == [
        (0, 0, "ELM", "FIR AVE", -79.4, 43.7, "Dale ", 1, 1, 0, 0, 0),
        (1, 0, "ELM", None, -79.4, 43.9, "Hill", 3, 2, 2, 2, 2),
    ]
