"""Report where and why the load drops rows. These jobs read the raw tables in ``folder``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    month,
    when,
    year,
)

from sleetmart.concurrency import run_concurrently
from sleetmart.functions.conditions import all_of
from sleetmart.mart import DerivedMart
from sleetmart.operators.checkpoints import checkpoint
from sleetmart.operators.counts import COUNT, count_by
from sleetmart.operators.rows import count_rows, union_all
from sleetmart.plans.hours import TIMESTAMP_FIELDS, with_reading_timestamp
from sleetmart.plans.locations import LOCATION_NATURAL_KEY
from sleetmart.plans.rejections import (
    with_reading_reason,
    with_report_hour,
    with_report_reason,
)
from sleetmart.plans.weather import (
    is_complete,
    filter_plausible_readings,
    range_checks,
    stations_near_cities,
)
from sleetmart.settings import City
from sleetmart.sources.schemas import COLLISION_TABLES
from sleetmart.sources.tables import Sources
from sleetmart.storage.staging import output_tables


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of every input, pipeline stage and loaded table."""
    sources = Sources(spark, folder)
    mart = DerivedMart(sources)
    accidents, reading_counts = run_concurrently(
        spark,
        lambda: checkpoint(mart.collisions(*LOCATION_NATURAL_KEY, "observed_at")),
        lambda: _count_readings_by_stage(mart),
    )
    fact_counts = count_by(accidents, "observed_at").join(
        reading_counts.filter("clean_readings > 0"), "observed_at", "left_semi"
    )
    stages = {
        **{
            name: sources[name]
            for name in ("station_inventory", *COLLISION_TABLES.values())
        },
        "priority_stations": stations_near_cities(sources["station_inventory"]),
        "observed_hours": mart.hours("observed_at"),
        "clean_ottawa_collisions": mart.ottawa("row_id"),
        "clean_toronto_collisions": mart.toronto("row_id"),
        "import_locations": accidents.select(*LOCATION_NATURAL_KEY).distinct(),
        "import_accidents": accidents,
    }
    reading_totals = [
        _stage_total(reading_counts, name, name)
        for name in reading_counts.drop("observed_at").columns
    ]
    return union_all(
        [
            count_rows(stages, "stage_name"),
            *reading_totals,
            _stage_total(fact_counts, COUNT, "build_fact_table"),
        ]
    )


def rejected_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the full record of each rejected reading, with its first matching rejection reason."""
    mart = DerivedMart(Sources(spark, folder))
    stations, timestamps = run_concurrently(
        spark, lambda: mart.stations.table, lambda: mart.stamps.table
    )
    classified = with_reading_reason(
        mart.sources["weather_readings"], stations, timestamps, mart.rules
    )
    quarantined = output_tables(spark, output).replace(
        "rejected_readings", classified.filter("reason IS NOT NULL")
    )
    return quarantined.select("row_id", "file_no", "reason")


def rejected_collisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the full record of each collision with no fact row, by city, with its first rejection reason."""
    mart = DerivedMart(Sources(spark, folder))
    tables = output_tables(spark, output)

    def quarantine(city: City, table_name: str) -> DataFrame:
        reason = coalesce("reason", when(isnull("has_weather"), "no_weather"))
        rejected = (
            with_report_reason(
                mart.sources[table_name], city, mart.stamps.table, mart.rules
            )
            .join(
                mart.reporting_hours.table.withColumn("has_weather", lit(True)),
                "observed_at",
                "left",
            )
            .select(*mart.sources[table_name].columns, reason.alias("reason"))
            .filter("reason IS NOT NULL")
        )
        return tables.replace(f"rejected_{table_name}", rejected).select(
            lit(city.name).alias("city"), "row_id", "reason"
        )

    return union_all(
        run_concurrently(
            spark,
            *(partial(quarantine, *source) for source in COLLISION_TABLES.items()),
        )
    )


def hour_coverage_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly data loss caused by building the hour dimension from a single weather file.

    Count the timestamps missing from that file, the plausible readings and the collisions at those timestamps, and
    the collisions that would match a reading if the other files also contributed hours.
    """
    mart = DerivedMart(Sources(spark, folder))
    stations, timestamps = run_concurrently(
        spark, lambda: mart.stations.table, lambda: mart.stamps.table
    )
    plausible_readings = filter_plausible_readings(
        mart.sources["weather_readings"], stations, mart.rules
    )
    unmatched_readings = with_reading_timestamp(
        plausible_readings.join(timestamps, list(TIMESTAMP_FIELDS), "left_anti")
    )
    reports = (
        with_report_hour(mart.sources[table_name], city, mart.rules)
        for city, table_name in COLLISION_TABLES.items()
    )
    collisions = union_all(df.select("observed_at") for df in reports)
    return (
        unmatched_readings.selectExpr("observed_at", "true AS is_reading")
        .unionByName(
            collisions.join(timestamps, "observed_at", "left_anti").withColumn(
                "is_reading", lit(False)
            )
        )
        .filter("observed_at IS NOT NULL")
        .groupBy("observed_at")
        .agg(
            expr("count_if(is_reading) AS readings"),
            expr("count_if(NOT is_reading) AS collisions"),
        )
        .groupBy(
            year("observed_at").alias("year"), month("observed_at").alias("month_no")
        )
        .agg(
            count("*").alias("missing_stamps"),
            F.sum("readings").alias("lost_readings"),
            F.sum("collisions").alias("lost_collisions"),
            expr("sum(if(readings > 0, collisions, 0)) AS recoverable_collisions"),
        )
    )


def _count_readings_by_stage(mart: DerivedMart) -> DataFrame:
    """Count the readings at each stage per mart hour in a single scan. Unmatched hours are grouped under null."""
    stations, timestamps = run_concurrently(
        mart.spark, lambda: mart.stations.table, lambda: mart.stamps.table
    )
    is_priority = isnotnull("latitude") & is_complete()
    is_clean = all_of(
        [is_priority, isnotnull("observed_at"), *range_checks(mart.rules).values()]
    )
    stage_conditions = {
        "weather_readings": lit(True),
        "priority_readings": is_priority,
        "clean_readings": is_clean,
    }
    return checkpoint(
        mart.sources["weather_readings"]
        .join(stations, "station_name", "left")
        .join(timestamps, list(TIMESTAMP_FIELDS), "left")
        .groupBy("observed_at")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in stage_conditions.items()
            )
        )
    )


def _stage_total(counts: DataFrame, count_column: str, stage_name: str) -> DataFrame:
    return counts.select(
        lit(stage_name).alias("stage_name"),
        coalesce(F.sum(count_column), lit(0)).alias("row_count"),
    )
