"""Match each accident to the nearest weather reading in the same hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sleetmart.operators.nearest import SiteIndex
from sleetmart.operators.rows import ROWS_PER_TASK, repartition_by_row_count

# The accident columns needed to build the fact table.
MATCHED_COLUMNS = (
    "accident_key",
    "hour_key",
    "observed_at",
    "location_key",
    "is_fatal",
)


def index_readings(readings: DataFrame, order: str, station_count: int) -> SiteIndex:
    """Build a nearest-neighbour index of readings per ``observed_at``. ``order`` identifies a reading and breaks ties.

    Only an hour's first reading at each station location can be matched, so readings are deduplicated. That leaves at
    most ``station_count`` candidates per hour, however many duplicates a station has. Deduplication and indexing share
    one shuffle by hour. If an hour has too many readings for one task, they are also deduplicated before that shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("observed_at", "latitude", "longitude").agg(
            F.min(order).alias(order)
        )

    row_count, max_per_hour = (
        readings.groupBy("observed_at")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    candidates = deduplicate(
        repartition_by_row_count(
            deduplicate(readings) if max_per_hour > ROWS_PER_TASK else readings,
            row_count,
            "observed_at",
        )
    )
    return SiteIndex(
        candidates, order=order, on=["observed_at"], max_sites=station_count
    )


def with_nearest_reading(points: DataFrame, readings: SiteIndex) -> DataFrame:
    """Add the identifier and ``distance_km`` of the nearest reading in each point's hour; null if there is none."""
    return readings.nearest(points).select(
        *points.columns, f"nearest.{readings.order}", "nearest.distance_km"
    )


def accident_facts(
    accidents: DataFrame, locations: DataFrame, readings: DataFrame, station_count: int
) -> DataFrame:
    """Build one fact row per accident whose hour has a reading. Distances use the location's coordinates."""
    accident_points = accidents.select(*MATCHED_COLUMNS).join(
        locations.select("location_key", "latitude", "longitude", "is_intersection"),
        "location_key",
    )
    return (
        with_nearest_reading(
            accident_points, index_readings(readings, "weather_key", station_count)
        )
        .filter("weather_key IS NOT NULL")
        .select(
            "accident_key",
            "hour_key",
            "location_key",
            "weather_key",
            "is_fatal",
            "is_intersection",
        )
    )
