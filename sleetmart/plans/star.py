"""Star schema definitions for the fact table and its four dimensions, and the join across them."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Primary key column name in stored dimensions. Everywhere else, the fact table's foreign key name is used.
STORED_KEY = "key"


@dataclass(frozen=True, eq=False)
class StarTable:
    """Schema of a fact or dimension table: its primary key, attribute columns and their types."""

    name: str
    key: str
    primary_key: tuple[str, ...]
    attributes: Mapping[str, str]
    joined_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """All columns, keys first."""
        return [*self.primary_key, *self.attributes]

    @property
    def joined_attributes(self) -> list[str]:
        """The attribute column names after the star join."""
        return [self.joined_names.get(name, name) for name in self.attributes]

    @property
    def stored_key(self) -> tuple[str, ...]:
        """The stored names of the primary key columns."""
        return (STORED_KEY,) if len(self.primary_key) == 1 else self.primary_key

    @property
    def own_stored_key(self) -> str:
        """The stored name of ``key``, the column that uniquely identifies a row."""
        return STORED_KEY if len(self.primary_key) == 1 else self.key

    @property
    def stored_types(self) -> dict[str, str]:
        """A mapping of stored column names to data types."""
        return {**dict.fromkeys(self.stored_key, "bigint"), **self.attributes}

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Select the published columns and rename them to their stored names."""
        return _select_aliased(df, zip(self.columns, self.stored_types))

    def from_stored(self, df: DataFrame) -> DataFrame:
        """Restore the logical column names; the inverse of :meth:`to_stored`."""
        return _select_aliased(df, zip(self.stored_types, self.columns))


def _select_aliased(df: DataFrame, aliases: Iterable[tuple[str, str]]) -> DataFrame:
    return df.selectExpr(*(f"`{old}` AS `{new}`" for old, new in aliases))


def _dimension(
    name: str, key: str, attributes: Mapping[str, str], **joined_names: str
) -> StarTable:
    return StarTable(name, key, (key,), attributes, joined_names)


HOURS = _dimension(
    "hours",
    "hour_key",
    {
        "hour_start": "int",
        "hour_end": "int",
        "date": "date",
        "day_of_week": "string",
        "day": "int",
        "month": "string",
        "year": "int",
        "weekend": "boolean",
        "holiday": "boolean",
        "holiday_name": "string",
    },
)
LOCATIONS = _dimension(
    "locations",
    "location_key",
    {
        "street_name_highway": "string",
        "intersection_1": "string",
        "intersection_2": "string",
        "longitude": "double",
        "latitude": "double",
        "neighbourhood": "string",
        "city": "string",
    },
)
ACCIDENTS = _dimension(
    "accidents",
    "accident_key",
    {
        "accident_time": "string",
        "environment": "string",
        "road_surface": "string",
        "traffic_control": "string",
        "visibility": "string",
        "impact_type": "string",
    },
)
WEATHER = _dimension(
    "weather",
    "weather_key",
    {
        "station_name": "string",
        "longitude": "double",
        "latitude": "double",
        "temperature": "double",
        "visibility": "double",
        "wind_speed": "double",
        "wind_chill": "double",
        "wind_direction": "int",
        "pressure": "double",
        "relative_humidity": "double",
        "humidex": "double",
        "weather": "string",
    },
    longitude="station_longitude",
    latitude="station_latitude",
    visibility="visibility_km",
)
DIMENSIONS = (HOURS, LOCATIONS, ACCIDENTS, WEATHER)
FACTS = StarTable(
    "accident_facts",
    "accident_key",
    tuple(dimension.key for dimension in DIMENSIONS),
    {"is_fatal": "boolean", "is_intersection": "boolean"},
)
STAR_TABLES = (*DIMENSIONS, FACTS)

FACT_COLUMNS = (
    "accident_key",
    "hour_key",
    "location_key",
    "weather_key",
    *FACTS.attributes,
)
JOINED_COLUMNS = (
    *FACT_COLUMNS,
    *(name for dimension in DIMENSIONS for name in dimension.joined_attributes),
)

Star = Mapping[StarTable, DataFrame]


def star_join(
    star: Star, columns: Sequence[str] = JOINED_COLUMNS, order: Sequence[StarTable] = ()
) -> DataFrame:
    """Return the requested columns for every fact, joining only the dimensions that provide them.

    Skipping a dimension cannot change row counts, because keys are validated before the facts are published.
    The dimensions in ``order`` are joined first.
    """
    joined = star[FACTS]
    for dimension in dict.fromkeys([*order, *DIMENSIONS]):
        if aliases := [
            pair
            for pair in zip(dimension.attributes, dimension.joined_attributes)
            if pair[1] in columns
        ]:
            joined = joined.join(
                _select_aliased(
                    star[dimension], [(dimension.key, dimension.key), *aliases]
                ),
                dimension.key,
            )
    return joined.select(*columns)
