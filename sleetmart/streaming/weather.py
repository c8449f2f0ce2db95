"""Streaming jobs that process incoming weather readings."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, col, count, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from sleetmart.operators.rows import repartition_by_row_count
from sleetmart.plans.hours import with_reading_timestamp
from sleetmart.plans.weather import (
    filter_complete_readings,
    is_in_seasonal_range,
    filter_valid_readings,
)
from sleetmart.settings import DEFAULT_RULES, Rules
from sleetmart.sources.tables import Sources
from sleetmart.storage.upserts import UpsertTable
from sleetmart.streaming.jobs import BatchLog, StreamJob, small_state_partitions


class CleanReadings(StreamJob):
    """Validates incoming readings and appends the valid ones exactly once using Spark's file sink."""

    name = "clean_readings"
    inputs = ("weather_readings",)

    def table(self) -> DataFrame:
        (self.home / "table").create()
        return self.spark.read.schema(self._valid.schema).parquet(
            (self.home / "table").path
        )

    def _writer(self) -> DataStreamWriter:
        return self._valid.writeStream.format("parquet").option(
            "path", (self.home / "table").path
        )

    @cached_property
    def _valid(self) -> DataFrame:
        stations_df = self.known.stations.table
        hours_df = self.known.hour_keys.table
        return filter_valid_readings(
            self._arrivals("weather_readings"), stations_df, hours_df, self.rules
        )


class DailyStationWeather(StreamJob):
    """Maintains daily temperature aggregates per station, deduplicating readings however late they arrive.

    Each micro-batch's distinct readings are logged, and the affected days are recomputed from the log.
    Both steps repartition by row count, so memory per task does not grow with the batch size.
    """

    name = "daily_station_weather"
    inputs = ("weather_readings",)

    def __init__(
        self, sources: Sources, output: str | None = None, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(sources, output, rules)
        self._seen = BatchLog(
            self.home / "seen",
            "station_name string, observed_at timestamp_ntz, temperature double",
        )
        self._days = UpsertTable(
            self.home / "table",
            "station_name string, date date, reading_count bigint, min_temperature double, max_temperature double, "
            "mean_temperature double",
            keys=["date", "station_name"],
        )

    def table(self) -> DataFrame:
        return self._days.read()

    def _writer(self) -> DataStreamWriter:
        with_station_df = self._arrivals("weather_readings").filter(
            "station_name != ''"
        )
        in_range_df = with_station_df.filter(
            is_in_seasonal_range("temperature", self.rules)
        )
        readings_df = (
            with_reading_timestamp(in_range_df)
            .select("station_name", "observed_at", "temperature")
            .dropna()
        )
        return readings_df.writeStream.foreachBatch(self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def repartition_by_station_day(readings_df: DataFrame) -> DataFrame:
            dated_df = readings_df.withColumn("date", col("observed_at").cast("date"))
            return repartition_by_row_count(
                dated_df, readings_df.count(), "station_name", "date"
            )

        daily_updates_df = (
            repartition_by_station_day(
                self._seen.extend(
                    batch_id, repartition_by_station_day(batch_df).distinct()
                )
            )
            .groupBy("station_name", "date", "observed_at", "temperature")
            .agg(F.min("batch").alias("batch"))
            .groupBy("station_name", "date")
            .agg(
                F.max("batch").alias("changed_in"),
                count("*").alias("reading_count"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                avg("temperature").alias("mean_temperature"),
            )
            .filter(col("changed_in") == batch_id)
        )
        self._days.upsert(batch_id, daily_updates_df)


class LatestStationReading(StreamJob):
    """Maintains the latest complete reading per priority station. Older, late readings only increment the count."""

    name = "latest_station_reading"
    inputs = ("weather_readings",)

    def __init__(
        self, sources: Sources, output: str | None = None, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(sources, output, rules)
        self._latest = UpsertTable(
            self.home / "table",
            "station_name string, observed_at timestamp_ntz, row_id bigint, temperature double, "
            "relative_humidity double, weather string, reading_count bigint",
            keys=["station_name"],
        )

    def table(self) -> DataFrame:
        return self._latest.read()

    def _writer(self) -> DataStreamWriter:
        reading = struct(
            "observed_at", "row_id", "temperature", "relative_humidity", "weather"
        )
        ordering_key = struct("observed_at", bitwise_not("row_id"))
        latest_df = (
            with_reading_timestamp(
                filter_complete_readings(
                    self._arrivals("weather_readings"), self.known.stations.table
                )
            )
            .filter("observed_at IS NOT NULL")
            .groupBy("station_name")
            .agg(
                max_by(reading, ordering_key).alias("latest"),
                count("*").alias("reading_count"),
            )
            .select("station_name", "latest.*", "reading_count")
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(
            lambda updates_df, batch_id: self._latest.upsert(batch_id, updates_df)
        )

    def _partitions(self) -> int | None:
        return small_state_partitions(self.known.stations)


def stream_clean_readings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the readings in ``folder`` through :class:`CleanReadings`."""
    return CleanReadings(Sources(spark, folder), output, rules).replay()


def stream_daily_station_weather(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the readings in ``folder`` through :class:`DailyStationWeather`."""
    return DailyStationWeather(Sources(spark, folder), output, rules).replay()


def stream_latest_station_reading(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the readings in ``folder`` through :class:`LatestStationReading`."""
    return LatestStationReading(Sources(spark, folder), output, rules).replay()
