"""A common read interface for the mart, whether it is already loaded or computed from a folder of raw tables.

Reports and analyses request only the columns they need from a :class:`Mart`. A stored mart reads and joins only
the tables that contain them. A derived mart runs only the stages that produce them: it skips surrogate key
assignment, neighbourhood lookup and station matching unless a requested column depends on them.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sleetmart.concurrency import locked_cached_property, run_concurrently
from sleetmart.loads.commands import COMMANDS, MartLoad, require_finished
from sleetmart.operators.checkpoints import Lookup, checkpoint, build_lookup
from sleetmart.operators.counts import COUNT, count_by, dice_rows
from sleetmart.operators.keys import assign_keys, lookup_population_keys
from sleetmart.operators.nearest import SiteIndex
from sleetmart.operators.rows import union_all
from sleetmart.plans import weather
from sleetmart.plans.collisions import (
    CONFORMED_COLUMNS,
    join_known_hours,
    conform_collisions,
    conform_reports,
    parse_ottawa,
    parse_toronto,
)
from sleetmart.plans.facts import index_readings, with_nearest_reading
from sleetmart.plans.hours import (
    HOLIDAY_COLUMNS,
    first_file_timestamps,
    build_hour_dimension,
    with_calendar,
)
from sleetmart.plans.locations import (
    distinct_locations,
    index_places,
    join_locations,
    assign_accident_keys,
    geocode_neighbourhoods,
)
from sleetmart.plans.star import DIMENSIONS, FACTS, HOURS, LOCATIONS, WEATHER, star_join
from sleetmart.settings import DEFAULT_RULES, OTTAWA, TORONTO, City, Rules
from sleetmart.sources.schemas import COLLISION_TABLES
from sleetmart.sources.tables import Sources
from sleetmart.storage.store import MartStore

# Columns an accident inherits from its location's first report. City and street depend only on the location text.
_LOCATION_DIM_COLUMNS = {*LOCATIONS.columns, "is_intersection"} - {
    "city",
    "street_name_highway",
}


class Mart(ABC):
    """Read access to the load stages and the joined star schema. Each method returns exactly the requested columns."""

    spark: SparkSession
    rules: Rules

    @property
    @abstractmethod
    def station_count(self) -> int:
        """An upper bound on the number of stations that have readings."""

    @abstractmethod
    def places(self) -> DataFrame:
        """Return the geocoded neighbourhoods."""

    @abstractmethod
    def hours(self, *columns: str) -> DataFrame:
        """Return the hour dimension, with each hour's timestamp as ``observed_at``."""

    @abstractmethod
    def readings(self, *columns: str) -> DataFrame:
        """Return the valid readings with their station coordinates.

        ``reading_order`` is unique and sorts like ``weather_key``, but needs no extra computation.
        """

    @abstractmethod
    def ottawa(self, *columns: str) -> DataFrame:
        """Return Ottawa's cleaned reports, including those with an unrecognized location format."""

    @abstractmethod
    def toronto(self, *columns: str) -> DataFrame:
        """Return Toronto's cleaned reports, including those with no street name."""

    @abstractmethod
    def collisions(self, *columns: str) -> DataFrame:
        """Return both cities' conformed reports, each with its own coordinates and streets."""

    @abstractmethod
    def locations(self, *columns: str) -> DataFrame:
        """Return the distinct locations."""

    @abstractmethod
    def accidents(self, *columns: str) -> DataFrame:
        """Return all accidents with their hour and location attributes, whether or not they have a weather reading."""

    @abstractmethod
    def facts(self, *columns: str, **filters: object) -> DataFrame:
        """Return star schema columns for the accidents that have a reading and match all attribute ``filters``."""

    @abstractmethod
    def location_counts(
        self, *columns: str, city: str | None = None, facts_only: bool = False
    ) -> DataFrame:
        """Return ``columns`` and ``accident_count`` for each location with accidents (or facts, if ``facts_only``).

        Accidents are aggregated before location attributes are added, so busy locations do not skew the shuffle.
        """

    @abstractmethod
    def with_weather_key(self, df: DataFrame) -> DataFrame:
        """Add the ``weather_key`` for each row's ``reading_order``. Cheaper than assigning keys to all readings."""

    @abstractmethod
    def stored(self) -> MartStore:
        """Return the store backing this mart. A derived mart is first loaded into a new store."""

    @locked_cached_property
    def reporting_hours(self) -> Lookup:
        """Lookup of the ``observed_at`` values that have a valid reading."""
        return build_lookup(self.readings("observed_at").distinct())


class StoredMart(Mart):
    """A mart backed by the persisted tables of a completed load."""

    def __init__(self, store: MartStore):
        require_finished(store, *COMMANDS)
        self.spark = store.spark
        self.store = store

    @locked_cached_property
    def rules(self) -> Rules:
        return self.store.rules()

    @locked_cached_property
    def station_count(self) -> int:
        return self.store.station_count()

    def places(self) -> DataFrame:
        return self.store.places()

    def hours(self, *columns: str) -> DataFrame:
        timestamps = self.store.staging["observed_hours"].select(
            "hour_key", "observed_at"
        )
        return (
            self.store.warehouse.read(HOURS)
            .join(timestamps, "hour_key")
            .select(*columns)
        )

    def readings(self, *columns: str) -> DataFrame:
        return (
            self.store.readings()
            .withColumn("reading_order", col("weather_key"))
            .select(*columns)
        )

    def ottawa(self, *columns: str) -> DataFrame:
        return self.store.staging["clean_ottawa"].select(*columns)

    def toronto(self, *columns: str) -> DataFrame:
        return self.store.staging["clean_toronto"].select(*columns)

    def collisions(self, *columns: str) -> DataFrame:
        return conform_collisions(
            self.ottawa("*"), self.toronto("*"), self.rules
        ).select(*columns)

    def locations(self, *columns: str) -> DataFrame:
        return self.store.staging["locations"].select(*columns)

    def accidents(self, *columns: str) -> DataFrame:
        df = self.store.staging["accidents"]
        if location_cols := _filter_columns(
            columns, _LOCATION_DIM_COLUMNS - {"location_key"} | {"street_name_highway"}
        ):
            df = df.join(self.locations("location_key", *location_cols), "location_key")
        if _filter_columns(columns, HOURS.attributes):
            df = df.join(self.store.warehouse.read(HOURS), "hour_key")
        return df.select(*columns)

    def facts(self, *columns: str, **filters: object) -> DataFrame:
        required_cols = _deduplicate_columns(*columns, *filters)
        tables = [
            FACTS,
            *(
                dim
                for dim in DIMENSIONS
                if _filter_columns(required_cols, dim.joined_attributes)
            ),
        ]
        joined = star_join(
            {table: self.store.warehouse.read(table) for table in tables}, required_cols
        )
        return dice_rows(joined, **filters).select(*columns)

    def location_counts(
        self, *columns: str, city: str | None = None, facts_only: bool = False
    ) -> DataFrame:
        accidents = (
            self.store.warehouse.read(FACTS)
            if facts_only
            else self.store.staging["accidents"]
        )
        locations = self.store.staging["locations"].filter(
            lit(city is None) | (col("city") == city)
        )
        return locations.join(
            count_by(accidents, "location_key"), "location_key"
        ).select(*columns, COUNT)

    def with_weather_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn("weather_key", col("reading_order"))

    def stored(self) -> MartStore:
        return self.store


class DerivedMart(Mart):
    """A mart computed on demand from raw sources, with the same results as a full load."""

    def __init__(self, sources: Sources, rules: Rules = DEFAULT_RULES):
        self.spark = sources.spark
        self.sources = sources
        self.rules = rules
        self._cities = [TORONTO, OTTAWA]

    @locked_cached_property
    def stations(self) -> Lookup:
        """Lookup of coordinates by station name, for stations near either city."""
        return weather.build_station_lookup(
            weather.stations_near_cities(self.sources["station_inventory"], self.rules)
        )

    @locked_cached_property
    def stamps(self) -> Lookup:
        """Lookup of every hour's timestamp."""
        return build_lookup(
            first_file_timestamps(self.sources["weather_readings"], self.rules)
        )

    @locked_cached_property
    def hour_keys(self) -> Lookup:
        """Lookup of every hour's timestamp and ``hour_key``."""
        return build_lookup(
            assign_keys(self.stamps.stored, "hour_key", "first_row_id").drop(
                "first_row_id"
            )
        )

    @property
    def station_count(self) -> int:
        return self.stations.rows

    def places(self) -> DataFrame:
        return geocode_neighbourhoods(self.sources)

    def hours(self, *columns: str) -> DataFrame:
        hours = self.hour_keys if "hour_key" in columns else self.stamps
        return self._with_hour_attributes(hours.stored, columns).select(*columns)

    def readings(self, *columns: str) -> DataFrame:
        return self._readings_for(columns).select(*columns)

    def ottawa(self, *columns: str) -> DataFrame:
        return self._at_known_hours(lambda: self._parsed(OTTAWA), columns)

    def toronto(self, *columns: str) -> DataFrame:
        return self._at_known_hours(lambda: self._parsed(TORONTO), columns)

    def collisions(self, *columns: str) -> DataFrame:
        conformed = (
            conform_reports(city, self._parsed(city), self.rules)
            for city in self._cities
        )
        return self._at_known_hours(lambda: union_all(conformed), columns)

    def locations(self, *columns: str) -> DataFrame:
        return self._locations_of(
            self._collision_columns(columns, reused=False), columns
        ).select(*columns)

    def accidents(self, *columns: str) -> DataFrame:
        natural_key = self.rules.location_identity
        location_cols = _filter_columns(
            columns, _LOCATION_DIM_COLUMNS - set(natural_key)
        )
        collisions = self._collision_columns(
            columns, reused=bool(location_cols) or "accident_key" in columns
        )

        def assign_keys_if_requested() -> DataFrame:
            return (
                assign_accident_keys(collisions)
                if "accident_key" in columns
                else collisions
            )

        def build_location_lookup() -> Lookup:
            return build_lookup(
                self._locations_of(collisions, location_cols).select(
                    *natural_key, *location_cols
                )
            )

        if location_cols:
            df, location_lookup = run_concurrently(
                self.spark, assign_keys_if_requested, build_location_lookup
            )
            df = join_locations(
                df.drop(*location_cols), location_lookup.table, self.rules
            )
        else:
            df = assign_keys_if_requested()
        return self._with_hour_attributes(df, columns).select(*columns)

    def facts(self, *columns: str, **filters: object) -> DataFrame:
        required_cols = _deduplicate_columns(*columns, *filters, "observed_at")
        weather_cols = _filter_columns(
            required_cols, [WEATHER.key, *WEATHER.joined_attributes]
        )
        accident_filters = {
            name: value for name, value in filters.items() if name not in weather_cols
        }
        mart = self._narrowed(filters.get("city"), required_cols)

        def filter_accidents(*extra_cols: str) -> DataFrame:
            accident_cols = _deduplicate_columns(
                *(c for c in required_cols if c not in weather_cols), *extra_cols
            )
            return dice_rows(mart.accidents(*accident_cols), **accident_filters)

        if not weather_cols:
            accidents, hours = run_concurrently(
                self.spark, filter_accidents, lambda: mart.reporting_hours
            )
            return accidents.join(hours.table, "observed_at", "left_semi").select(
                *columns
            )

        if accident_filters and WEATHER.key not in required_cols:
            accidents = checkpoint(filter_accidents("latitude", "longitude"))
            hours = build_lookup(accidents.select("observed_at").distinct())
            readings = mart._readings_for((), filters.get("year"))
            readings = checkpoint(
                readings.join(hours.table, "observed_at", "left_semi")
            )
            reading_index = index_readings(
                readings, "reading_order", mart.station_count
            )
        else:
            accidents, reading_index, readings = run_concurrently(
                self.spark,
                lambda: filter_accidents("latitude", "longitude"),
                lambda: mart._reading_index,
                lambda: mart._readings_for(weather_cols),
            )
        weather_dim = weather.build_weather_dimension(readings).withColumnsRenamed(
            WEATHER.joined_names
        )
        matched_accidents = with_nearest_reading(accidents, reading_index)
        joined = matched_accidents.join(
            weather_dim.select("reading_order", *weather_cols), "reading_order"
        )
        return dice_rows(joined, **filters).select(*columns)

    def location_counts(
        self, *columns: str, city: str | None = None, facts_only: bool = False
    ) -> DataFrame:
        mart = self._narrowed(city, columns)
        if facts_only:
            collisions, hours = run_concurrently(
                self.spark,
                lambda: mart._collision_columns(columns, reused=False),
                lambda: mart.reporting_hours,
            )
            collisions = collisions.join(
                hours.table.withColumn(COUNT, lit(1)), "observed_at", "left"
            )
        else:
            collisions = mart._collision_columns(columns, reused=False).withColumn(
                COUNT, lit(1)
            )
        city_filter = lit(city is None) | (col("city") == city)
        return (
            mart._locations_of(collisions, columns)
            .filter(city_filter & (col(COUNT) > 0))
            .select(*columns, COUNT)
        )

    def with_weather_key(self, df: DataFrame) -> DataFrame:
        return lookup_population_keys(
            df, self.readings("reading_order"), "weather_key", "reading_order"
        )

    def stored(self) -> MartStore:
        store = MartStore(self.spark)
        MartLoad(self.sources, store, self.rules).run_all()
        return store

    @locked_cached_property
    def _place_index(self) -> SiteIndex:
        return index_places(self.places())

    @locked_cached_property
    def _reading_index(self) -> SiteIndex:
        return index_readings(
            self._readings_for(()), "reading_order", self.station_count
        )

    def _narrowed(self, city: object, columns: Collection[str]) -> "DerivedMart":
        """Return this mart restricted to ``city``, unless a requested surrogate key is numbered across all cities."""
        cities = [candidate for candidate in self._cities if candidate.name == city]
        if not cities or _filter_columns(columns, ["accident_key", "location_key"]):
            return self
        city_mart = copy(self)
        city_mart._cities = cities
        return city_mart

    def _hours_for(self, columns: Collection[str]) -> DataFrame:
        return (
            self.hour_keys.table
            if "hour_key" in columns
            else self.stamps.table.withColumn("hour_key", lit(None))
        )

    def _readings_for(self, columns: Collection[str], year: object = None) -> DataFrame:
        stations, hours = run_concurrently(
            self.spark, lambda: self.stations, lambda: self._hours_for(columns)
        )
        raw_readings = self.sources["weather_readings"].filter(
            lit(year is None) | (col("obs_year") == year)
        )
        readings = weather.filter_valid_readings(
            raw_readings, stations.table, hours, self.rules
        )
        readings = readings.withColumn("reading_order", col("row_id"))
        return (
            weather.assign_weather_keys(readings)
            if "weather_key" in columns
            else readings
        )

    def _parsed(self, city: City) -> DataFrame:
        return (parse_ottawa if city == OTTAWA else parse_toronto)(
            self.sources[COLLISION_TABLES[city]], self.rules
        )

    def _at_known_hours(
        self, parse: Callable[[], DataFrame], columns: Collection[str]
    ) -> DataFrame:
        reports, hours = run_concurrently(
            self.spark, parse, lambda: self._hours_for(columns)
        )
        return join_known_hours(reports, hours).select(*columns)

    def _collision_columns(self, columns: Collection[str], reused: bool) -> DataFrame:
        """Select the conformed collision columns needed to derive ``columns``.

        If ``reused`` is true, the result is checkpointed so that the reports are parsed only once.
        """
        required_cols = {
            "row_id",
            "observed_at",
            *self.rules.location_identity,
            *columns,
        }

        def select_collisions() -> DataFrame:
            df = self.collisions(*_filter_columns(CONFORMED_COLUMNS, required_cols))
            return checkpoint(df) if reused else df

        if "neighbourhood" not in columns:
            return select_collisions()
        required_cols |= {"hood_name", "latitude", "longitude"}
        return run_concurrently(
            self.spark, select_collisions, lambda: self._place_index
        )[0]

    def _locations_of(
        self, collisions: DataFrame, columns: Collection[str]
    ) -> DataFrame:
        place_index = self._place_index if "neighbourhood" in columns else None
        return distinct_locations(
            collisions,
            place_index,
            0 if "location_key" in columns else None,
            self.rules,
        )

    def _with_hour_attributes(
        self, df: DataFrame, columns: Collection[str]
    ) -> DataFrame:
        if _filter_columns(columns, HOLIDAY_COLUMNS):
            return build_hour_dimension(df, self.sources)
        return with_calendar(df) if _filter_columns(columns, HOURS.attributes) else df


def open_mart(spark: SparkSession, folder: str) -> Mart:
    """Open ``folder`` as a stored mart if a load has written to it, otherwise derive a mart from its raw tables."""
    store = MartStore(spark, folder)
    return (
        StoredMart(store)
        if store.journal.entries()
        else DerivedMart(Sources(spark, folder))
    )


def _filter_columns(columns: Iterable[str], candidates: Collection[str]) -> list[str]:
    return [name for name in columns if name in candidates]


def _deduplicate_columns(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))
