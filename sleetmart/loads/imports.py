"""Jobs that load the full star schema, or one subject area, from a folder of raw tables.

Each job runs the load commands its table depends on, writes to the mart folder ``output``, and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession

from sleetmart.functions.locations import STREET_COLUMNS
from sleetmart.loads.commands import MartLoad
from sleetmart.plans.collisions import ACCIDENT_DETAILS
from sleetmart.plans.locations import LOCATION_NATURAL_KEY
from sleetmart.plans.star import FACT_COLUMNS, FACTS, HOURS, WEATHER
from sleetmart.sources.tables import Sources
from sleetmart.storage.store import MartStore


def import_data(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all five tables and return the fact table joined to its four dimensions."""
    store = MartStore(spark, output)
    MartLoad(Sources(spark, folder), store).run_all()
    return store.warehouse.joined()


def geocode_neighbourhoods(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Look up each listed neighbourhood in the gazetteer and store the results for the collision load."""
    store = MartStore(spark, output)
    MartLoad(Sources(spark, folder), store).geocode()
    return store.places()


def import_hours(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the hour dimension: each timestamp in the first weather file, with calendar attributes and holidays."""
    return _run_load_commands(spark, folder, output, "hours").warehouse.read(HOURS)


def import_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the weather dimension: valid readings from stations near either city, with station coordinates."""
    return _run_load_commands(spark, folder, output, "hours", "weather").warehouse.read(
        WEATHER
    )


def import_locations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the collisions and return the staged locations with their streets, coordinates and neighbourhood."""
    locations = _run_load_commands(
        spark, folder, output, "hours", "collisions"
    ).staging["locations"]
    return locations.select(
        "location_key",
        *LOCATION_NATURAL_KEY,
        *STREET_COLUMNS,
        "longitude",
        "latitude",
        "neighbourhood",
        "is_intersection"
    )


def import_accidents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the collisions and return the staged accidents with their source row ID, hour key and location key."""
    accidents = _run_load_commands(
        spark, folder, output, "hours", "collisions"
    ).staging["accidents"]
    return accidents.select(
        "accident_key",
        "city",
        "row_id",
        "hour_key",
        "location_key",
        *ACCIDENT_DETAILS,
        "is_fatal"
    )


def build_fact_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the fact table, matching each accident to the reading of the nearest station reporting in that hour."""
    store = MartStore(spark, output)
    MartLoad(Sources(spark, folder), store).run_all()
    return store.warehouse.read(FACTS).select(*FACT_COLUMNS)


def _run_load_commands(
    spark: SparkSession, folder: str, output: str | None, *commands: str
) -> MartStore:
    store = MartStore(spark, output)
    MartLoad(Sources(spark, folder), store).run(*commands)
    return store
