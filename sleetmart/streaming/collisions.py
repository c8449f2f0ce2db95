"""Streaming jobs that process incoming collision reports."""

from collections.abc import Collection
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from sleetmart.functions.clock import SECONDS_PER_HOUR, timestamp_at_time
from sleetmart.functions.geo import has_coordinates, point_from_columns
from sleetmart.operators.bitmaps import bitmap_semi_join
from sleetmart.operators.checkpoints import (
    checkpoint,
    build_lookup,
    checkpoint_with_metrics,
)
from sleetmart.operators.counts import COUNT
from sleetmart.operators.rows import first_row_per_group
from sleetmart.operators.runs import as_intervals, merge_intervals
from sleetmart.plans.collisions import (
    clean_ottawa,
    clean_toronto,
    combine_years,
    conform_collisions,
    with_accident_time,
)
from sleetmart.plans.facts import index_readings, with_nearest_reading
from sleetmart.plans.weather import filter_valid_readings
from sleetmart.settings import DEFAULT_RULES, Rules
from sleetmart.sources.tables import Sources
from sleetmart.storage.upserts import IS_DELETED, UpsertTable
from sleetmart.streaming.jobs import BatchLog, StreamJob, small_state_partitions

BURST_GAP_SECONDS = 2 * SECONDS_PER_HOUR
MAX_DAY_RANGES = 32


class HourlyCollisionCounts(StreamJob):
    """Maintains hourly collision counts for both cities by event time. Late reports are always counted."""

    name = "hourly_collision_counts"
    inputs = ("ottawa_collisions", "toronto_collisions")

    def __init__(
        self, sources: Sources, output: str | None = None, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(sources, output, rules)
        self._counts = UpsertTable(
            self.home / "table",
            "city string, hour_key bigint, hour_at timestamp_ntz, accident_count bigint, fatal_count bigint, "
            "intersection_count bigint",
            keys=["hour_key", "city"],
        )

    def table(self) -> DataFrame:
        return self._counts.read()

    def _writer(self) -> DataStreamWriter:
        hours = self.known.hour_keys.table
        ottawa, toronto = map(self._arrivals, self.inputs)
        counts = (
            conform_collisions(
                clean_ottawa(ottawa, hours, self.rules),
                clean_toronto(toronto, hours, self.rules),
                self.rules,
            )
            .groupBy("city", "hour_key", col("observed_at").alias("hour_at"))
            .agg(
                count("*").alias(COUNT),
                count_if("is_fatal").alias("fatal_count"),
                count_if("is_intersection").alias("intersection_count"),
            )
        )
        return counts.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self._counts.upsert(batch_id, batch_df)
        )

    def _partitions(self) -> int | None:
        return small_state_partitions(self.known.hour_keys)


class CollisionWeatherMatch(StreamJob):
    """Matches Ottawa collisions to weather readings in any arrival order, updating a match when a better one arrives.

    Both inputs are logged. Each micro-batch matches its new collisions and rematches earlier ones in the hours for
    which it has new readings. Unmatched collisions remain in the log to be matched later.
    """

    name = "collision_weather_match"
    inputs = ("ottawa_collisions", "weather_readings")

    _POINT = ("row_id", "hour_key", "observed_at", "latitude", "longitude")
    _WEATHER = ("station_name", "temperature", "weather")

    def __init__(
        self, sources: Sources, output: str | None = None, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(sources, output, rules)
        self._log = BatchLog(
            self.home / "log",
            "row_id bigint, reading_row_id bigint, hour_key bigint, observed_at timestamp_ntz, latitude double, "
            "longitude double, station_name string, temperature double, weather string",
        )
        self._matches = UpsertTable(
            self.home / "table",
            "row_id bigint, hour_key bigint, reading_row_id bigint, station_name string, distance_km double, "
            "temperature double, weather string",
            keys=["row_id"],
        )

    def table(self) -> DataFrame:
        return self._matches.read()

    def _writer(self) -> DataStreamWriter:
        hours = self.known.hour_keys.table
        ottawa, weather = map(self._arrivals, self.inputs)
        collisions = (
            clean_ottawa(ottawa, hours, self.rules)
            .filter(has_coordinates(point_from_columns()))
            .select(*self._POINT)
        )
        readings = filter_valid_readings(
            weather, self.known.stations.table, hours, self.rules
        )
        readings = readings.select(*self._POINT, *self._WEATHER).withColumnRenamed(
            "row_id", "reading_row_id"
        )
        return readings.unionByName(
            collisions, allowMissingColumns=True
        ).writeStream.foreachBatch(self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate readings to the first per station and hour. Only collisions have a row_id, so all are retained.
        deduplicated_df = first_row_per_group(
            batch_df,
            ["row_id", "observed_at", "latitude", "longitude"],
            struct("reading_row_id"),
        )
        log_df = self._log.extend(batch_id, deduplicated_df)

        is_new = col("batch") == batch_id
        readings = log_df.filter("reading_row_id IS NOT NULL")
        collisions = log_df.filter("row_id IS NOT NULL").select(*self._POINT, "batch")
        collisions_to_rematch = collisions.filter(~is_new).join(
            readings.filter(is_new), "observed_at", "left_semi"
        )
        affected_collisions = collisions.filter(is_new).unionByName(
            collisions_to_rematch
        )
        matches = with_nearest_reading(
            affected_collisions,
            index_readings(readings, "reading_row_id", self.known.station_count),
        )
        matches = matches.select("row_id", "hour_key", "reading_row_id", "distance_km")
        matches = checkpoint(matches.filter("reading_row_id IS NOT NULL"))
        weather = bitmap_semi_join(
            readings.select("reading_row_id", *self._WEATHER), matches, "reading_row_id"
        )
        self._matches.upsert(batch_id, matches.join(weather, "reading_row_id"))


class LocationBursts(StreamJob):
    """Detects bursts by sessionizing Ottawa collisions per location, with a maximum gap of two hours.

    All sessions are stored, including those with a single report, because a late report can extend one or merge two.
    The table is sorted by day, and each micro-batch reads only the sessions near the dates of its reports.
    """

    name = "location_bursts"
    inputs = ("ottawa_collisions",)

    def __init__(
        self, sources: Sources, output: str | None = None, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(sources, output, rules)
        self._runs = UpsertTable(
            self.home / "table",
            "location_text string, first_at timestamp_ntz, last_at timestamp_ntz, report_count bigint, "
            "first_day int, last_day int",
            keys=["location_text", "first_at"],
            order=["first_day"],
        )

    def table(self) -> DataFrame:
        return (
            self._runs.read().filter("first_at < last_at").drop("first_day", "last_day")
        )

    def _writer(self) -> DataStreamWriter:
        reports_with_location = self._arrivals("ottawa_collisions").filter(
            "location_text != ''"
        )
        reports = with_accident_time(combine_years(reports_with_location, self.rules))
        event_time = timestamp_at_time(col("collision_date"), col("accident_time"))
        return reports.select(
            "location_text", event_time.alias("moment")
        ).writeStream.foreachBatch(self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        report_counts = batch_df.groupBy("location_text", "moment").agg(
            count("moment").alias("report_count")
        )
        events, metrics = checkpoint_with_metrics(
            report_counts.filter("report_count > 0"),
            days=collect_set(_epoch_day("moment")),
        )
        if not metrics["days"]:
            return

        sessions_in_range = (
            self._runs.read()
            .filter(_is_near_days(metrics["days"]))
            .drop("first_day", "last_day")
        )
        locations = build_lookup(events.select("location_text").distinct())
        candidate_sessions = checkpoint(
            sessions_in_range.join(locations.table, "location_text", "left_semi")
        )
        new_intervals = (
            as_intervals(events, col("moment"))
            .drop("moment")
            .withColumn("is_changed", lit(True))
        )
        intervals = candidate_sessions.withColumn("is_changed", lit(False)).unionByName(
            new_intervals
        )
        aggregations = {"report_count": F.sum, "is_changed": F.max}
        sessions = checkpoint(
            merge_intervals(
                intervals, ["location_text"], BURST_GAP_SECONDS, aggregations
            )
        )

        tombstones = candidate_sessions.join(
            sessions, self._runs.keys, "left_anti"
        ).withColumn(IS_DELETED, lit(True))
        changes = (
            sessions.filter("is_changed")
            .drop("is_changed")
            .withColumn(IS_DELETED, lit(False))
            .unionByName(tombstones)
        )
        self._runs.upsert(
            batch_id,
            changes.withColumns(
                {"first_day": _epoch_day("first_at"), "last_day": _epoch_day("last_at")}
            ),
        )


def stream_hourly_collision_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay both cities' reports in ``folder`` through :class:`HourlyCollisionCounts`."""
    return HourlyCollisionCounts(Sources(spark, folder), output, rules).replay()


def stream_collision_weather_match(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay Ottawa's reports and the readings in ``folder`` through :class:`CollisionWeatherMatch`."""
    return CollisionWeatherMatch(Sources(spark, folder), output, rules).replay()


def stream_location_bursts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay Ottawa's reports in ``folder`` through :class:`LocationBursts`."""
    return LocationBursts(Sources(spark, folder), output, rules).replay()


def _epoch_day(timestamp_column: str) -> Column:
    return unix_date(col(timestamp_column).cast("date"))


def _is_near_days(days: Collection[int]) -> Column:
    """Build a filter for sessions that may be within a day of any of ``days``, as a few ranges for Parquet pushdown."""
    largest_gaps = sorted(pairwise(sorted(days)), key=lambda gap: gap[0] - gap[1])[
        : MAX_DAY_RANGES - 1
    ]
    bounds = sorted([min(days), max(days), *chain.from_iterable(largest_gaps)])
    predicates = (
        f"last_day >= {start - 1} AND first_day <= {end + 1}"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(predicates))
