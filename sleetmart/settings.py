"""Cities covered by the mart and the rules for parsing and validating source data."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from math import inf
from typing import Any, NamedTuple


class City(NamedTuple):
    """A city and its reference coordinates for distance calculations."""

    name: str
    latitude: float
    longitude: float


class ValueRange(NamedTuple):
    """An inclusive range of plausible values."""

    low: float
    high: float


class LocationShape(NamedTuple):
    """A location string format: a street followed by cross streets, each preceded by its own separator."""

    name: str
    first_separator: str
    second_separator: str | None = None


OTTAWA = City("Ottawa", 45.41117, -75.69812)
TORONTO = City("Toronto", 43.5232, -79.3832)
CITIES = (OTTAWA, TORONTO)


@dataclass(frozen=True)
class Rules:
    """Filtering, validation and parsing rules for a load."""

    # Include stations in this province that are within this radius of either city.
    province: str = "ONTARIO"
    radius_km: float = 75.0

    # Number of the weather file whose timestamps populate the hour dimension.
    hours_file: int = 1

    # Plausible air and dew-point temperatures in degrees Celsius, January to December.
    monthly_highs: tuple[float, ...] = (24, 27, 32, 41, 49, 54, 57, 55, 50, 43, 25, 28)
    monthly_lows: tuple[float, ...] = (
        -44,
        -43,
        -37,
        -29,
        -22,
        -17,
        -14,
        -16,
        -20,
        -26,
        -32,
        -39,
    )

    # Physical limits in percent, km/h, tens of degrees and km, respectively.
    humidity: ValueRange = ValueRange(0, 100)
    wind_speed: ValueRange = ValueRange(0, inf)
    wind_direction: ValueRange = ValueRange(0, 36)
    visibility: ValueRange = ValueRange(0, inf)

    # Years whose Ottawa files use month/day/year dates instead of year-month-day.
    month_first_years: tuple[int, ...] = (2017,)

    # Ottawa's location formats in priority order; the first match is used.
    location_shapes: tuple[LocationShape, ...] = (
        LocationShape("between_two", " btwn ", " & "),
        LocationShape("at_sign", " @ "),
        LocationShape("slashes", "/", "/"),
        LocationShape("between_one", " btwn "),
    )

    # Offset in hours: Toronto times are treated as UTC and converted to Eastern Standard Time.
    toronto_clock_shift: int = -5

    # Accepted Toronto date formats: any of "iso", "year/month/day" and "month/day/year".
    toronto_date_formats: tuple[str, ...] = ("iso",)

    # Columns that identify a location within a city. Adding "intersection_2" splits Toronto's streets by cross street.
    location_columns: tuple[str, ...] = ("original_location",)

    @property
    def location_identity(self) -> list[str]:
        """The natural key columns of a location, always including ``city`` and ``original_location``."""
        return list(
            dict.fromkeys(["city", "original_location", *self.location_columns])
        )

    def updated(self, overrides: Mapping[str, Any]) -> "Rules":
        """Return a copy with the overrides applied, converting plain JSON values to the field types."""

        def coerce_value(name: str, value: Any) -> Any:
            if name == "location_shapes":
                return tuple(LocationShape(*format_args) for format_args in value)
            if isinstance(getattr(self, name), ValueRange):
                return ValueRange(*value)
            return tuple(value) if isinstance(value, list) else value

        return replace(
            self,
            **{name: coerce_value(name, value) for name, value in overrides.items()}
        )


DEFAULT_RULES = Rules()
