"""Build the hour dimension from the first weather file's timestamps and their calendar attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    isnotnull,
    upper,
    weekday,
    year,
)

from sleetmart.functions.clock import build_timestamp
from sleetmart.operators.checkpoints import checkpoint
from sleetmart.operators.keys import assign_keys
from sleetmart.operators.rows import with_columns_once
from sleetmart.settings import DEFAULT_RULES, Rules
from sleetmart.sources.holidays import ontario_holidays
from sleetmart.sources.tables import Sources

TIMESTAMP_FIELDS = ("obs_year", "obs_month", "obs_day", "obs_time")
HOLIDAY_COLUMNS = ("holiday", "holiday_name")


def parse_reading_timestamp() -> Column:
    """Parse a raw reading's four date and time fields into a timestamp, or null if they are invalid."""
    return build_timestamp(*map(col, TIMESTAMP_FIELDS))


def with_reading_timestamp(readings: DataFrame) -> DataFrame:
    """Add :func:`parse_reading_timestamp` as ``observed_at``."""
    return with_columns_once(readings, {"observed_at": parse_reading_timestamp()})


def first_file_timestamps(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each valid timestamp in the file that defines the hours, with its ``first_row_id``."""
    file_readings = readings.filter(col("file_no") == rules.hours_file)
    timestamps = file_readings.groupBy(*TIMESTAMP_FIELDS).agg(
        F.min("row_id").alias("first_row_id")
    )
    return with_reading_timestamp(timestamps).filter("observed_at IS NOT NULL")


def assign_hour_keys(timestamps: DataFrame) -> DataFrame:
    """Assign the surrogate key ``hour_key`` in order of first appearance, not chronologically."""
    return assign_keys(checkpoint(timestamps), "hour_key", "first_row_id")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the calendar attributes of ``observed_at``."""
    date = col("observed_at").cast("date")
    hour = F.hour("observed_at")
    return df.withColumns(
        {
            "hour_start": hour,
            "hour_end": (hour + 1) % 24,
            "date": date,
            "day_of_week": upper(date_format(date, "EEEE")),
            "day": dayofmonth(date),
            "month": upper(date_format(date, "MMMM")),
            "year": year(date),
            "weekend": weekday(date) >= 5,
        }
    )


def with_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday`` and ``holiday_name`` by ``date``, from a table with one row per holiday date."""
    joined = df.join(holidays.withColumnRenamed("holiday_date", "date"), "date", "left")
    return joined.withColumn("holiday", isnotnull("holiday_name"))


def build_hour_dimension(hours: DataFrame, sources: Sources) -> DataFrame:
    """Add calendar and holiday attributes, using the ``holiday_dates`` source if present, else Ontario's rules."""
    calendar_hours = with_calendar(hours)
    return with_holidays(
        calendar_hours,
        (
            sources["holiday_dates"]
            if "holiday_dates" in sources
            else ontario_holidays(calendar_hours)
        ),
    )
