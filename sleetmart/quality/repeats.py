"""Detect duplicate source rows. The mart does not deduplicate them, so they inflate its counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sleetmart.concurrency import run_concurrently
from sleetmart.operators.rows import missing_to_null, union_all
from sleetmart.plans.hours import TIMESTAMP_FIELDS, with_reading_timestamp
from sleetmart.settings import City
from sleetmart.sources.schemas import COLLISION_TABLES, MEASURES
from sleetmart.sources.tables import Sources
from sleetmart.storage.staging import output_tables


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, after normalizing missing values to null.

    Each output row has its group's minimum ``row_id``, the maximum as ``last_row_id``, and a ``copy_count``.
    """
    dedup_columns = [name for name in df.columns if name != "row_id"]
    return (
        missing_to_null(df)
        .groupBy(*dedup_columns)
        .agg(
            F.min("row_id").alias("row_id"),
            F.max("row_id").alias("last_row_id"),
            count("*").alias("copy_count"),
        )
        .select(*df.columns, "last_row_id", "copy_count")
    )


def dedupe_collisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each city's deduplicated collisions and return how many times the mart would count each one."""
    sources = Sources(spark, folder)
    tables = output_tables(spark, output)

    def write_deduplicated(city: City, table_name: str) -> DataFrame:
        deduplicated = tables.replace(
            f"distinct_{table_name}", deduplicate_rows(sources[table_name])
        )
        return deduplicated.select(
            lit(city.name).alias("city"), "row_id", "last_row_id", "copy_count"
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(write_deduplicated, *source)
                for source in COLLISION_TABLES.items()
            ),
        )
    )


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicates by station and timestamp. ``version_count`` is 1 for exact duplicates, higher for conflicts."""
    readings = Sources(spark, folder)["weather_readings"].filter("station_name != ''")
    duplicates = (
        missing_to_null(readings)
        .groupBy("station_name", *TIMESTAMP_FIELDS, *MEASURES, "weather")
        .agg(count("*").alias("copies"), F.min("row_id").alias("row_id"))
        .groupBy("station_name", *TIMESTAMP_FIELDS)
        .agg(
            F.sum("copies").alias("reading_count"),
            count("*").alias("version_count"),
            F.min("row_id").alias("first_row_id"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .filter("reading_count > 1")
    )
    metric_columns = (
        "reading_count",
        "version_count",
        "first_row_id",
        "min_temperature",
        "max_temperature",
    )
    return (
        with_reading_timestamp(duplicates)
        .filter("observed_at IS NOT NULL")
        .select("station_name", "observed_at", *metric_columns)
    )
