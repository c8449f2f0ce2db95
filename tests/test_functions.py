"""Edge-case tests for column functions. The malformed text is synthetic."""

import csv
import io
import math
import sys
from datetime import date, datetime, timedelta

import pytest
from dateutil.easter import easter
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform
from pyspark.sql.types import DoubleType, IntegerType, StringType

from sleetmart.functions import cells, clock, labels, text
from sleetmart.functions.geo import Point, city_centre, distance_km
from sleetmart.operators.checkpoints import create_small_dataframe
from sleetmart.plans.collisions import with_streets
from sleetmart.settings import DEFAULT_RULES, OTTAWA, TORONTO, LocationShape, Rules
from sleetmart.sources.holidays import ontario_holidays
from tests.support import assert_same_rows, evaluate

TEXT_CASES = {
    text.without_code_prefix: {
        "01 - Clear": "Clear",
        "02 - Non-fatal injury": "Non fatal injury",
        "3-a - b\t": "a   b",
        "Clear": None,
        "01 \N{EN DASH} Clear": None,
        "01 - -": None,
        None: None,
    },
    text.without_area_codes: {
        "Lakeside (70)": "Lakeside ",
        "(7)": None,
        "A (1)(b)(22)": "A (b)",
        "A (٣)": "A (٣)",
    },
    clock.year_first_date: {
        "2014-01-06": date(2014, 1, 6),
        "2014-1-6": date(2014, 1, 6),
        **dict.fromkeys(
            [
                "2015-02-29",
                "2014-01-06 ",
                "2014-01-06\n",
                "14-01-06",
                "2014-01",
                "1/6/2014",
                "0000-01-01",
            ]
        ),
    },
    clock.month_first_date: {
        "1/5/2017": date(2017, 1, 5),
        "13/5/2017": None,
        "1/5/17": None,
        "2017-01-05": None,
    },
    clock.written_date: {
        "2015-03-01T23:00:00-05:00": date(2015, 3, 1),
        "2015-3-1T23:00": None,
        "": None,
    },
    clock.from_twelve_hour_clock: {
        "12:10:00 AM": "00:10:00",
        "12:10:00 PM": "12:10:00",
        "08:29:59 pm": "20:29:59",
        **dict.fromkeys(
            ["0:10:00 AM", "13:00:00 PM", "8:29 AM", "8:29:00AM", "8:60:00 AM"]
        ),
    },
    clock.nearest_hour: {"08:29:59": 8, "08:30:00": 9, "23:45:00": 0, None: None},
    labels.weather_class: {
        "Freezing Rain": "freezing",
        "RAIN,Snow": "snow",
        "Mainly Clear": "dry",
        None: "other",
    },
    labels.weather_terms: {"Rain, FOG,rain,": ["rain", "fog"], " ": []},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert evaluate(spark, function, TEXT_CASES[function]) == TEXT_CASES[function]


def test_trim_strips_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    ]
    assert set(
        evaluate(
            spark, text.trimmed, [f"{space}à é{space}" for space in spaces]
        ).values()
    ) == {"à é"}


def test_hhmm_time_offset_wraps_around_midnight(spark):
    cases = {
        453: "23:53:00",
        5: "19:05:00",
        1700: "12:00:00",
        2400: None,
        1260: None,
        -1: None,
        None: None,
    }
    assert (
        evaluate(spark, lambda hhmm: clock.format_hhmm_time(hhmm, -5), cases, "int")
        == cases
    )


def test_epoch_seconds_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2014, 3, 9, 2, 30),
        datetime(2014, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    seconds = evaluate(spark, clock.to_seconds, timestamps, "timestamp_ntz")
    assert seconds == {
        timestamp: (timestamp - datetime(1970, 1, 1)).total_seconds()
        for timestamp in timestamps
    }
    assert sorted(
        evaluate(spark, clock.from_seconds, seconds.values(), "long").values()
    ) == sorted(timestamps)


def test_distance_km(spark):
    ottawa = city_centre(OTTAWA)
    antipode = Point(lit(-OTTAWA.latitude), lit(OTTAWA.longitude + 180))
    null_point = Point(lit(None).cast("double"), lit(0.0))
    destinations = (city_centre(TORONTO), ottawa, antipode, null_point)
    actual = (
        spark.range(1)
        .select(*(distance_km(ottawa, destination) for destination in destinations))
        .first()
    )
    assert tuple(actual) == (
        pytest.approx(359.918563),
        0,
        pytest.approx(math.pi * 6371.0088),
        None,
    )


def _split_locations(spark, locations, rules=DEFAULT_RULES):
    rows = with_streets(
        create_small_dataframe(
            spark, [(location,) for location in locations], "location_text string"
        ),
        rules,
    ).collect()
    return {row[0]: tuple(row[2:]) for row in rows}


def test_locations_are_split_on_unpadded_separators(spark):
    cases = {
        "A btwn B & C": ("A", "B", "C", True),
        "A btwn B&C & D": ("A", "B", "C", True),
        "A & B btwn C": ("A & B", "C", None, False),
        "A btwn B btwn C & D": ("A", "B", None, True),
        "A @ B/C": ("A", "B/C", None, False),
        "A/B/C/D": ("A", "B", "C", True),
        " @ \t": (None, None, None, False),
        "A/B": (None, None, None, None),
    }
    assert _split_locations(spark, cases) == cases


def test_supports_custom_location_formats(spark):
    rules = Rules(
        location_shapes=(
            LocationShape("at_two", " @ ", "/"),
            *DEFAULT_RULES.location_shapes,
        )
    )
    assert _split_locations(spark, ["A @ B/C", "A @ B"], rules) == {
        "A @ B/C": ("A", "B", "C", True),
        "A @ B": ("A", "B", None, False),
    }


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," é\\\t'), min_size=2, max_size=6), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip_with_minimal_and_full_quoting(spark, records):
    cases = {}
    for record in records:
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
            cases[buffer.getvalue()] = record
    assert (
        evaluate(
            spark,
            lambda line: transform(cells.split_fields(line), cells.unquoted),
            cases,
        )
        == cases
    )


def test_detects_unclosed_quotes(spark):
    cases = {
        'a,"b': True,
        'a,"b,c': True,
        'a,"b""': True,
        '"': True,
        'a,"b"': False,
        'a,""': False,
        'a,5" b': False,
    }
    assert (
        evaluate(
            spark,
            lambda line: cells.ends_inside_quotes(cells.split_fields(line)),
            cases,
        )
        == cases
    )


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (StringType(), {" ": " ", " NA": " NA", "NA": None, "#N/A": None, "": None}),
        (
            IntegerType(),
            {" -7 ": -7, "+07": 7, "7.0": None, "2147483648": None, "\t7": None},
        ),
        (
            DoubleType(),
            {
                " 1.5 ": 1.5,
                "-.5": -0.5,
                "3": 3.0,
                "1,5": None,
                "1.5d": None,
                "inf": None,
                "NaN": None,
            },
        ),
    ],
)
def test_parse_cell_by_data_type(spark, data_type, cases):
    assert (
        evaluate(spark, lambda cell: cells.parse_cell(cell, data_type), cases) == cases
    )


def _years(spark, first_year, last_year):
    return spark.range(first_year, last_year + 1).selectExpr("int(id) AS year")


def test_holiday_rules_match_published_calendar(spark, sources):
    assert_same_rows(
        ontario_holidays(_years(spark, 2012, 2018)), sources["holiday_dates"]
    )


def test_good_friday_over_many_centuries(spark):
    actual = (
        ontario_holidays(_years(spark, 1600, 2999))
        .filter("holiday_name = 'Good Friday'")
        .collect()
    )
    assert {row.holiday_date for row in actual} == {
        easter(year) - timedelta(2) for year in range(1600, 3000)
    }
