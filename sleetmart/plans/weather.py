"""Select nearby weather stations and validate their readings.

Reading validation uses only row filters and lookups, so it supports both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, least, lit

from sleetmart.functions.conditions import all_of
from sleetmart.functions.geo import city_centre, distance_km, point_from_columns
from sleetmart.operators.checkpoints import Lookup, build_lookup
from sleetmart.operators.keys import assign_keys
from sleetmart.operators.rows import first_row_per_group, missing_to_null
from sleetmart.plans.hours import TIMESTAMP_FIELDS
from sleetmart.settings import CITIES, DEFAULT_RULES, ValueRange, Rules
from sleetmart.sources.schemas import MEASURES

REQUIRED_FIELDS = ("temperature", "dew_point", "relative_humidity", "weather")


def stations_near_cities(
    inventory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the province's stations within the configured radius of either city, with the distance to each.

    Coordinate signs in the inventory are unreliable, so latitude is first forced positive and longitude negative.
    """
    distances = {
        f"distance_to_{city.name.lower()}": distance_km(
            city_centre(city), point_from_columns()
        )
        for city in CITIES
    }
    return (
        missing_to_null(inventory.filter(col("province") == rules.province))
        .withColumns({"latitude": F.abs("latitude"), "longitude": -F.abs("longitude")})
        .withColumns(distances)
        .filter(least(*distances) <= rules.radius_km)
    )


def build_station_lookup(stations: DataFrame) -> Lookup:
    """Build a lookup of coordinates by station name, keeping the first station for each name."""
    named_stations = stations.filter("station_name IS NOT NULL").select(
        "station_name", "row_id", "latitude", "longitude"
    )
    return build_lookup(
        first_row_per_group(named_stations, ["station_name"], "row_id").drop("row_id")
    )


def is_present(field: str) -> Column:
    """Check whether a raw reading has a value in this field. The result is never null."""
    has_value = f"NOT isnan({field})" if field in MEASURES else f"{field} != ''"
    return expr(f"{field} IS NOT NULL AND {has_value}")


def is_complete() -> Column:
    """Check whether a raw reading has all required fields."""
    return all_of(map(is_present, REQUIRED_FIELDS))


def is_in_seasonal_range(field: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a temperature is within the bounds for the reading's month. Missing values do not pass."""
    low, high = (
        get(lit([None, *bounds]), "obs_month")
        for bounds in (rules.monthly_lows, rules.monthly_highs)
    )
    return col(field).between(low, high)


def range_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the range checks for raw readings, keyed by rejection reason."""

    def is_missing_or_in_range(field: str, bounds: ValueRange) -> Column:
        return ~is_present(field) | col(field).between(*bounds)

    return {
        "temperature_range": is_in_seasonal_range("temperature", rules),
        "dew_point_range": is_in_seasonal_range("dew_point", rules),
        "humidity_range": is_missing_or_in_range("relative_humidity", rules.humidity),
        "wind_speed_range": is_missing_or_in_range("wind_speed", rules.wind_speed),
        "wind_direction_range": is_missing_or_in_range(
            "wind_direction", rules.wind_direction
        ),
        "visibility_range": is_missing_or_in_range("visibility", rules.visibility),
    }


def filter_complete_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return complete readings from the stations in :func:`build_station_lookup`, with station coordinates."""
    joined = readings.filter(is_complete()).join(stations, "station_name")
    return missing_to_null(joined.select(*readings.columns, "latitude", "longitude"))


def filter_plausible_readings(
    readings: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the complete readings that pass every range check."""
    return filter_complete_readings(
        readings.filter(all_of(range_checks(rules).values())), stations
    )


def filter_valid_readings(
    readings: DataFrame,
    stations: DataFrame,
    hours: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the plausible readings that match the hour dimension. Duplicates are kept.

    A valid timestamp has only one representation, so the raw fields serve as join keys without parsing.
    """
    return (
        filter_plausible_readings(readings, stations, rules)
        .join(
            hours.select(*TIMESTAMP_FIELDS, "observed_at", "hour_key"),
            list(TIMESTAMP_FIELDS),
        )
        .select(
            "row_id",
            "hour_key",
            "observed_at",
            "station_name",
            "latitude",
            "longitude",
            *MEASURES,
            "weather",
        )
    )


def assign_weather_keys(readings: DataFrame, first_key: int = 0) -> DataFrame:
    """Add ``weather_key`` in source order."""
    return assign_keys(readings, "weather_key", "row_id", start=first_key)


def build_weather_dimension(readings: DataFrame) -> DataFrame:
    """Build the weather dimension from keyed readings, rounding wind direction to an integer."""
    return readings.withColumn("wind_direction", F.round("wind_direction").cast("int"))
