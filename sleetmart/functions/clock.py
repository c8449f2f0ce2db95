"""Date and time parsing and conversion.

All timestamps are wall-clock values of type ``timestamp_ntz``, so no result depends on the session time zone
or on daylight saving. Invalid date or time strings parse to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    lpad,
    make_dt_interval,
    pmod,
    substring,
    substring_index,
    translate,
    try_make_timestamp_ntz,
    when,
)

from sleetmart.functions.text import is_full_match, split_part_literal

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _extract_int(text: Column | str, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def build_timestamp(year: Column, month: Column, day: Column, clock: Column) -> Column:
    """Build a timestamp from a valid date in the years 1 to 9999 and a time in strict ``HH:MM`` format."""
    is_valid = year.between(1, 9999) & is_full_match(
        clock, r"([01][0-9]|2[0-3]):[0-5][0-9]"
    )
    hour = _extract_int(clock, 1, 2)
    minute = _extract_int(clock, 4, 2)
    return when(
        is_valid, try_make_timestamp_ntz(year, month, day, hour, minute, lit(0))
    )


def year_first_date(text: Column) -> Column:
    """Parse a date such as ``2014-01-06`` or ``2014-1-6``."""
    return when(
        is_full_match(text, _YEAR_PATTERN + r"-[0-9]{1,2}-[0-9]{1,2}"),
        text.try_cast("date"),
    )


def month_first_date(text: Column) -> Column:
    """Parse a month-first date such as ``01/06/2017`` or ``1/6/2017``."""
    reordered = concat_ws(
        "-",
        split_part_literal(text, "/", 3),
        split_part_literal(text, "/", 1),
        split_part_literal(text, "/", 2),
    )
    return when(
        is_full_match(text, r"[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN),
        reordered.try_cast("date"),
    )


def written_date(text: Column) -> Column:
    """Parse the date prefix of an ISO timestamp, ignoring any time or UTC offset after it."""
    date = substring(text, 1, len("yyyy-MM-dd"))
    return when(
        is_full_match(date, _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"),
        date.try_cast("date"),
    )


# Parsers for the date at the start of a string, keyed by format name.
DATE_FORMATS = {
    "iso": written_date,
    "year/month/day": lambda text: year_first_date(
        translate(substring_index(text, " ", 1), "/-", "-/")
    ),
    "month/day/year": lambda text: month_first_date(substring_index(text, " ", 1)),
}


def from_twelve_hour_clock(text: Column) -> Column:
    """Convert a 12-hour time to 24-hour format: ``8:29:00 PM`` becomes ``20:29:00``."""
    is_pm = substring(text, -2, 1).isin("P", "p")
    hour = substring_index(text, ":", 1).try_cast("int") % 12 + when(
        is_pm, 12
    ).otherwise(0)
    is_valid = is_full_match(text, r"(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]")
    return when(
        is_valid,
        concat(
            _pad_two_digits(hour), substring(text, -len(":mm:ss AM"), len(":mm:ss"))
        ),
    )


def format_hhmm_time(hhmm: Column, shift_hours: int = 0) -> Column:
    """Format an integer such as ``453`` as ``04:53:00``, adding ``shift_hours`` and wrapping at midnight."""
    hour, minute = floor(hhmm / 100), hhmm % 100
    formatted = concat_ws(
        ":",
        _pad_two_digits(pmod(hour + shift_hours, 24)),
        _pad_two_digits(minute),
        lit("00"),
    )
    return when(hhmm.between(0, 2359) & (minute < 60), formatted)


def nearest_hour(clock: Column | str) -> Column:
    """Round an ``HH:mm:ss`` time to the nearest hour. Minute 30 rounds up, and 23:30 onwards wraps to 0."""
    return (
        _extract_int(clock, 1, 2) + (_extract_int(clock, 4, 2) >= 30).cast("int")
    ) % 24


def timestamp_at_hour(date: Column, hour: Column) -> Column:
    """Combine a date and an hour (0 to 23) into a timestamp at the start of that hour."""
    return when(
        hour.between(0, 23), date.cast("timestamp_ntz") + make_dt_interval(hours=hour)
    )


def timestamp_at_time(date: Column, clock: Column) -> Column:
    """Combine a date and an ``HH:mm:ss`` time into a timestamp."""
    hours, minutes, seconds = (_extract_int(clock, start, 2) for start in (1, 4, 7))
    return date.cast("timestamp_ntz") + make_dt_interval(
        hours=hours, mins=minutes, secs=seconds
    )


def to_seconds(moment: Column) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01 00:00:00."""
    return (moment - expr(_EPOCH)).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert wall-clock epoch seconds to a timestamp; the inverse of :func:`to_seconds`."""
    return expr(_EPOCH) + seconds.cast("interval second")
