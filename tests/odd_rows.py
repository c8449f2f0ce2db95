"""Synthetic raw rows covering the edge cases of every rule. Many are deliberately malformed."""

from collections.abc import Mapping, Sequence
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sleetmart.sources.schemas import SOURCE_SCHEMAS

FIRST_EDGE_CASE_ID = 2**50


def make_station(name, latitude, longitude, province="ONTARIO"):
    return {
        "station_name": name,
        "province": province,
        "latitude": latitude,
        "longitude": longitude,
    }


def reading(name, date, time, **overrides):
    year, month, day = date
    metadata = {
        "file_no": 1,
        "obs_year": year,
        "obs_month": month,
        "obs_day": day,
        "obs_time": time,
    }
    measures = {
        "temperature": -1.0,
        "dew_point": -3.0,
        "relative_humidity": 80.0,
        "pressure": 100.0,
    }
    return {
        "station_name": name,
        "weather": "Clear",
        **metadata,
        **measures,
        **overrides,
    }


def ottawa(location, date, time, **overrides):
    labels = {
        "environment": "01 - Clear",
        "light": "07 - Dark",
        "collision_classification": "01 - Fatal injury",
    }
    location_fields = {"location_text": location, "latitude": 45.5, "longitude": -75.75}
    return {
        "file_year": 2014,
        "collision_date": date,
        "collision_time": time,
        **location_fields,
        **labels,
        **overrides,
    }


def toronto(street, date, hour, **overrides):
    location = {
        "street1": street,
        "street2": "FIR AVE",
        "latitude": 43.7,
        "longitude": -79.4,
        "hood_name": "Dale (7)",
    }
    return {
        "collision_date": date,
        "collision_hour": hour,
        "collision_time": 453,
        **location,
        **overrides,
    }


def lines(name, kind, group, *texts):
    metadata = {"file_name": name, "file_kind": kind, "file_group": group}
    return [
        {**metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]


# Ontario DST transitions: 02:00 is skipped on the first date and 01:00 occurs twice on the second.
SPRING, AUTUMN = (2014, 3, 9), (2014, 11, 2)

EDGE_CASE_ROWS = {
    "station_inventory": [
        make_station("WEST", -45.5, 76.0),
        make_station("EAST", 45.5, -75.5),
        make_station("EAST TWIN", 45.5, -75.5),
        make_station("EAST", 45.2, -75.2),
        make_station("ON THE SPOT", 45.5, -75.75),
        make_station("OVER THE RIVER", 45.5, -75.7, "QUEBEC"),
        make_station("ADRIFT", nan, -75.7),
        make_station("", 45.4, -75.7),
    ],
    "weather_readings": [
        reading("EAST", SPRING, "01:00", temperature=1.5, weather="Snow"),
        reading("WEST", SPRING, "01:00", weather="Snow"),
        reading("WEST", SPRING, "02:00", weather="SNOW, snow,", wind_direction=2.5),
        reading("EAST TWIN", SPRING, "02:00", weather="Snow", wind_direction=36.0),
        reading("EAST", SPRING, "02:00", weather="Snow", temperature=20.0),
        reading("EAST", SPRING, "02:00", weather="Snow", temperature=20.0),
        reading(
            "EAST",
            SPRING,
            "03:00",
            weather="Snow",
            wind_speed=nan,
            relative_humidity=50.0,
        ),
        reading("ON THE SPOT", SPRING, "03:00", file_no=6, weather="Snow"),
        reading("EAST", SPRING, "03:30"),
        reading("OVER THE RIVER", SPRING, "04:00"),
        reading("ON THE SPOT", SPRING, "04:00", file_no=6),
        reading("EAST", SPRING, "06:00", weather=""),
        reading("EAST", SPRING, "07:00", wind_direction=36.5),
        reading("EAST", SPRING, "08:00", temperature=32.1),
        reading("EAST", SPRING, "09:00", file_no=2),
        reading("EAST", SPRING, "00:00", temperature=-37.0, weather=" "),
        reading("EAST", AUTUMN, "00:00"),
        reading("EAST", AUTUMN, "03:00"),
        reading("EAST", AUTUMN, "06:01"),
        reading("EAST", (2015, 12, 31), "23:00", weather="Snow"),
        reading("EAST", (2016, 1, 1), "00:00", weather="Snow"),
        reading("EAST", (1, 1, 1), "00:00"),
        reading("EAST", (1969, 12, 31), "23:00"),
        reading("EAST", (9999, 12, 31), "20:00"),
        reading("EAST", (0, 1, 1), "00:00"),
        reading("EAST", (10000, 1, 1), "00:00"),
        reading("EAST", (2015, 2, 29), "00:00"),
        reading("EAST", (2015, -1, 1), "00:00"),
        reading("EAST", (2015, None, 1), "00:00"),
        *(
            reading("EAST", SPRING, time)
            for time in ("24:00", "5:00", "05:00 ", "05:00\n", "05:60", None)
        ),
        reading("", SPRING, "01:00"),
        {"file_no": 1},
    ],
    "ottawa_collisions": [
        ottawa("A btwn B & C", "2014-03-09", "1:29:59 AM"),
        ottawa("A btwn B & C", "2014-3-9", "01:30:00 am", latitude=45.501),
        ottawa("A btwn B & C", "2014-03-09", "2:30:00 AM"),
        ottawa("A btwn B & C", "2014-03-09", "2:30:00 AM"),
        ottawa("A btwn B & C", "3/9/2014", "4:29:00 AM", file_year=2017),
        ottawa("NEW @ LATE", "03/09/2014", "2:00:00 AM", file_year=2017),
        ottawa("NEW @ LATE", "2014-03-09", "2:00:00 AM", latitude=45.3),
        ottawa("A btwn B&C & D", "2014-03-09", "11:45:00 PM", light="7-Dark - lit\t"),
        ottawa("A btwn & B", "2014-03-09", "12:10:00 AM", environment="Clear"),
        ottawa(
            "AbtwnB btwn C & D",
            "2014-03-09",
            "2:00:00 AM",
            environment="01 \N{EN DASH} Clear",
        ),
        ottawa("A @ B/C", "2014-03-09", "2:00:00 AM", latitude=nan),
        ottawa("A @ B/C", "2014-03-09", "6:00:00 AM"),
        ottawa("A/B/C/D", "2014-03-09", "7:00:00 AM", latitude=0.0, longitude=0.0),
        ottawa("A/B/C/D", "2014-03-09", "8:00:00 AM"),
        ottawa("A/B/C/D", "2014-03-09", "9:00:00 AM"),
        ottawa("//", "2014-03-09", "2:00:00 AM", longitude=75.75),
        ottawa('\xa0RUE "ÉTÉ",\t@ x @ \\', "2014-03-09", "2:00:00 AM", environment="-"),
        ottawa("LONG" * 700 + " @ B", "2014-03-09", "2:00:00 AM"),
        ottawa("A ST", "2014-03-09", "2:00:00 AM"),
        ottawa("", "2014-03-09", "2:00:00 AM"),
        *(
            ottawa("A @ B", date, "2:00:00 AM")
            for date in ("3/9/2014", " 2014-03-09", "2014-02-30", "0000-01-01")
        ),
        *(
            ottawa("A @ B", "2014-03-09", time)
            for time in ("0:00:00 AM", "13:00:00 PM", "2:00 AM", "2:00:60 AM")
        ),
        ottawa("A @ B", "0001-01-01", "12:00:00 AM"),
        ottawa("A @ B", "1969-12-31", "11:00:00 PM"),
        ottawa("A @ B", "1969-12-31", "11:20:00 PM"),
        {"file_year": 2013},
    ],
    "toronto_collisions": [
        toronto("A @ B", "2014-03-09T23:00:00-05:00", 2, hood_name="(7)"),
        toronto(
            " PINE ST",
            "2014-03-09",
            2,
            collision_time=5,
            hood_name="Dale (1) (east) (22)",
        ),
        toronto(
            " PINE ST",
            "2014-03-09",
            3,
            collision_time=2360,
            street2="ASH RD",
            loccoord="Intersection",
        ),
        toronto("pine  sté", "2014-03-09", 3, collision_time=-5, latitude=None),
        toronto(" ", "2014-03-09", 2, collision_time=1275, street2=""),
        toronto("", "2014-03-09", 2),
        toronto("PINE ST", "2014-3-9", 2),
        toronto("PINE ST", "2014-03-09", 24),
        toronto("PINE ST", "2014-03-09", 2**31 - 1),
        {},
    ],
    "neighbourhood_names": [
        {"place_name": name}
        for name in ("Westend", "Eastend", "Eastend twin", "Nowhere")
    ],
    "gazetteer": [
        {"place_name": "Eastend twin", "latitude": 45.5, "longitude": -75.7421875},
        {"place_name": "Eastend", "latitude": 45.5, "longitude": -75.7421875},
        {"place_name": "Westend", "latitude": 45.5, "longitude": -75.7578125},
        {"place_name": "Nowhere", "latitude": nan, "longitude": -75.75},
        {"place_name": "Nowhere", "latitude": 45.5, "longitude": -75.75},
    ],
    "file_lines": [
        *lines("only a preamble.csv", "stations", 0, "one", "two"),
        *lines("", "weather", 1, ""),
        *lines(
            "z: 100% = été/odd.csv",
            "stations",
            0,
            '\N{ZERO WIDTH NO-BREAK SPACE}"unclosed',
            "",
            "a,b",
            'Elevation (m),"Name",Province,Latitude (Decimal Degrees),Longitude (Decimal Degrees)\r',
            ' 12. ,"A ""B"", C",ONTARIO,+45.5,-.5\r',
            '1e3," ","NA","45,5",Infinity',
            ",,,,",
            "\r",
            '1,"cut,ONTARIO,45,-75',
            "1,2,3,4,5,6",
            f'1,"{"long," * 5000}",ONTARIO,45,-75',
        ),
    ],
}


def write_with_edge_case_rows(
    source: str, target: Path, extra: Mapping[str, Sequence[dict]] = EDGE_CASE_ROWS
) -> str:
    """Copy the raw tables, adding rows that sort last in source order but are written first in each file."""
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(Path(source) / f"{name}.parquet")
        extended = pa.concat_tables(
            [_as_table(extra.get(name, ()), table.schema), table]
        )
        pq.write_table(extended, target / f"{name}.parquet")
    return str(target)


def write_raw_tables(
    source: str, target: Path, rows_by_table: Mapping[str, Sequence[dict]]
) -> str:
    """Write raw tables containing only the given rows, using the table schemas in ``source``."""
    for name in SOURCE_SCHEMAS:
        schema = pq.read_schema(Path(source) / f"{name}.parquet")
        pq.write_table(
            _as_table(rows_by_table.get(name, ()), schema), target / f"{name}.parquet"
        )
    return str(target)


def _as_table(rows: Sequence[dict], schema: pa.Schema) -> pa.Table:
    rows_with_ids = [
        {schema.names[0]: FIRST_EDGE_CASE_ID + 9000 * i, **row}
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows_with_ids[::-1], schema)
