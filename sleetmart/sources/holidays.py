"""Rule-based calendar of Ontario public holidays, used when a load has no holiday table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    floor,
    inline,
    lit,
    make_date,
    next_day,
    struct,
    when,
)

# Fixed-date holidays: (month, day), then the day offsets to the observed date if it falls on (Saturday, Sunday).
# Christmas and Boxing Day always shift by two days so that their observed dates do not collide.
FIXED_HOLIDAYS = {
    "New Year's Day": ((1, 1), (2, 1)),
    "Canada Day": ((7, 1), (2, 1)),
    "Christmas Day": ((12, 25), (2, 2)),
    "Boxing Day": ((12, 26), (2, 2)),
}

# Holidays on the first Monday after a (month, day), with the first year they apply.
MONDAY_HOLIDAYS = {
    "Family Day": ((2, 14), 2008),
    "Victoria Day": ((5, 17), 1),
    "Civic Holiday": ((7, 31), 1),
    "Labour Day": ((8, 31), 1),
    "Thanksgiving": ((10, 7), 1),
}

_SATURDAY, _SUNDAY = 5, 6


def ontario_holidays(years_df: DataFrame) -> DataFrame:
    """Return ``holiday_date`` and ``holiday_name`` for all holidays and observed days in each input ``year``."""
    year = col("year")
    dates = {"Good Friday": date_sub(_easter_sunday(year), 2)}
    for name, (month_day, (saturday_offset, sunday_offset)) in FIXED_HOLIDAYS.items():
        dates[name] = date = _date_in(year, *month_day)
        weekday = F.weekday(date)
        observed_offset = when(weekday == _SATURDAY, saturday_offset).when(
            weekday == _SUNDAY, sunday_offset
        )
        dates[f"{name} (Observed)"] = date_add(date, observed_offset)
    for name, (month_day, first_year) in MONDAY_HOLIDAYS.items():
        dates[name] = when(
            year >= first_year, next_day(_date_in(year, *month_day), "Monday")
        )

    entries = (
        struct(date.alias("holiday_date"), lit(name).alias("holiday_name"))
        for name, date in dates.items()
    )
    return years_df.select("year").distinct().select(inline(array(*entries))).dropna()


def _date_in(year: Column, month: int, day: int) -> Column:
    return make_date(year, lit(month), lit(day))


def _easter_sunday(year: Column) -> Column:
    """Compute the date of Gregorian Easter: the first Sunday after the paschal full moon."""
    metonic_year = year % 19
    century = floor(year / 100)
    correction = century - floor(century / 4) - floor((8 * century + 13) / 25)
    offset_days = (19 * metonic_year + 15 + correction) % 30
    needs_adjustment = (offset_days == 29) | ((offset_days == 28) & (metonic_year > 10))
    full_moon = date_add(
        _date_in(year, 3, 21), (offset_days - needs_adjustment.cast("int")).cast("int")
    )
    return next_day(full_moon, "Sunday")
