"""Clean each city's collision reports and conform them to a common schema.

These are row-level transformations and hour lookups, so they work on both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from sleetmart.functions import clock
from sleetmart.functions.labels import FATAL_INJURY
from sleetmart.functions.locations import (
    STREET_COLUMNS,
    parse_location,
    detect_location_shape,
)
from sleetmart.functions.text import trimmed, without_area_codes, without_code_prefix
from sleetmart.operators.rows import missing_to_null, with_columns_once
from sleetmart.settings import DEFAULT_RULES, OTTAWA, TORONTO, City, Rules

OTTAWA_LABELS = (
    "environment",
    "light",
    "surface_condition",
    "traffic_control",
    "collision_classification",
    "impact_type",
)
OTTAWA_CONDITIONS = tuple(
    label for label in OTTAWA_LABELS if label != "collision_classification"
)
ACCIDENT_DETAILS = (
    "accident_time",
    "environment",
    "road_surface",
    "traffic_control",
    "visibility",
    "impact_type",
)
CONFORMED_COLUMNS = (
    "city",
    "row_id",
    "hour_key",
    "observed_at",
    "collision_date",
    "original_location",
    *STREET_COLUMNS,
    "longitude",
    "latitude",
    "hood_name",
    *ACCIDENT_DETAILS,
    "is_fatal",
    "is_intersection",
)


def parse_ottawa_date(rules: Rules = DEFAULT_RULES) -> Column:
    """Parse a raw Ottawa report's date using the format of its yearly file."""
    raw_date = col("collision_date")
    is_month_first = col("file_year").isin(list(rules.month_first_years))
    return when(is_month_first, clock.month_first_date(raw_date)).otherwise(
        clock.year_first_date(raw_date)
    )


def parse_toronto_date(rules: Rules = DEFAULT_RULES) -> Column:
    """Parse a raw Toronto report's date using the first accepted format that matches."""
    return coalesce(
        *(
            clock.DATE_FORMATS[name](col("collision_date"))
            for name in rules.toronto_date_formats
        )
    )


def combine_years(ottawa: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return Ottawa's reports for all years with ``collision_date`` as a date, or null if it cannot be parsed."""
    return missing_to_null(
        with_columns_once(ottawa, {"collision_date": parse_ottawa_date(rules)})
    ).select(*ottawa.columns)


def with_accident_time(ottawa: DataFrame) -> DataFrame:
    """Add ``accident_time``: Ottawa's 12-hour time as ``HH:mm:ss``, or null if it cannot be parsed."""
    return with_columns_once(
        ottawa, {"accident_time": clock.from_twelve_hour_clock(col("collision_time"))}
    )


def parse_ottawa(ottawa: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse Ottawa's reports, stripping label code prefixes and rounding the time to the hour as ``observed_at``.

    Rounding never changes the date, so a report at 23:30 or later is assigned to hour 0 of the same day.
    """
    with_time = with_accident_time(combine_years(ottawa, rules))
    with_hour = with_time.withColumn(
        "adjusted_hour", clock.nearest_hour("accident_time")
    )
    return _with_observed_at(with_hour, "adjusted_hour").select(
        "row_id",
        "observed_at",
        "collision_date",
        "accident_time",
        "adjusted_hour",
        "location_text",
        "longitude",
        "latitude",
        *(without_code_prefix(label).alias(label) for label in OTTAWA_LABELS),
    )


def parse_toronto(toronto: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse Toronto's reports, stripping neighbourhood area codes and using the reported hour for ``observed_at``."""
    with_date = with_columns_once(
        toronto, {"collision_date": parse_toronto_date(rules)}
    )
    with_timestamp = _with_observed_at(
        missing_to_null(with_date).select(*toronto.columns), "collision_hour"
    )
    return with_timestamp.withColumn("hood_name", without_area_codes("hood_name"))


def join_known_hours(reports: DataFrame, hours: DataFrame) -> DataFrame:
    """Inner-join parsed reports to the mart's hours on ``observed_at``, adding ``hour_key``."""
    detail_columns = [name for name in reports.columns if name != "row_id"]
    return reports.join(hours.select("observed_at", "hour_key"), "observed_at").select(
        "row_id", "hour_key", *detail_columns
    )


def clean_ottawa(
    ottawa: DataFrame, hours: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse Ottawa's reports and keep those that match the mart's hours."""
    return join_known_hours(parse_ottawa(ottawa, rules), hours)


def clean_toronto(
    toronto: DataFrame, hours: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse Toronto's reports and keep those that match the mart's hours."""
    return join_known_hours(parse_toronto(toronto, rules), hours)


def clean_reports(
    city: City, reports: DataFrame, hours: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the given city's reports and keep those that match the mart's hours."""
    return (clean_ottawa if city == OTTAWA else clean_toronto)(reports, hours, rules)


def with_streets(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse ``location_text`` into ``shape``, street columns and ``is_intersection``; all null if no shape matches."""
    text = col("location_text")
    shapes = rules.location_shapes
    with_shape = with_columns_once(df, {"shape": detect_location_shape(text, shapes)})
    return with_shape.withColumns(parse_location(text, col("shape"), shapes))


def conform_ottawa(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conform parsed Ottawa reports to the common schema, dropping those with an unrecognized location shape."""
    columns = {
        "city": lit(OTTAWA.name),
        "original_location": col("location_text"),
        "hood_name": lit(None).cast("string"),
        "road_surface": col("surface_condition"),
        "visibility": col("light"),
        "is_fatal": col("collision_classification").eqNullSafe(FATAL_INJURY),
    }
    return _select_conformed_columns(
        with_streets(reports, rules).filter("shape IS NOT NULL").withColumns(columns)
    )


def conform_toronto(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conform parsed Toronto reports to the common schema, dropping those with a null ``street1``.

    The mart treats every collision in the feed as fatal and by default identifies a location by its first street.
    The feed's ``visibility`` is a weather condition, whereas the mart's is the light condition.
    """
    street = trimmed("street1")
    columns = {
        "city": lit(TORONTO.name),
        "original_location": col("street1"),
        "street_name_highway": street,
        "intersection_1": street,
        "intersection_2": trimmed("street2"),
        "accident_time": clock.format_hhmm_time(
            col("collision_time"), rules.toronto_clock_shift
        ),
        "environment": col("visibility"),
        "road_surface": col("rdsfcond"),
        "traffic_control": col("traffctl"),
        "visibility": col("light"),
        "impact_type": col("impactype"),
        "is_fatal": lit(True),
        "is_intersection": col("loccoord").eqNullSafe("Intersection"),
    }
    return _select_conformed_columns(
        reports.filter("street1 IS NOT NULL").withColumns(columns)
    )


def conform_reports(
    city: City, reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Conform the given city's parsed reports to the common schema."""
    return (conform_ottawa if city == OTTAWA else conform_toronto)(reports, rules)


def conform_collisions(
    ottawa: DataFrame, toronto: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Conform and union both cities' parsed reports, keyed by ``city`` and ``row_id``."""
    return conform_toronto(toronto, rules).unionByName(conform_ottawa(ottawa, rules))


def _with_observed_at(reports: DataFrame, hour_column: str) -> DataFrame:
    return with_columns_once(
        reports,
        {
            "observed_at": clock.timestamp_at_hour(
                col("collision_date"), col(hour_column)
            )
        },
    )


def _select_conformed_columns(reports: DataFrame) -> DataFrame:
    """Select the conformed columns. ``hour_key`` is optional, as reports may be conformed before the hour lookup."""
    return reports.select(
        *(
            name
            for name in CONFORMED_COLUMNS
            if name != "hour_key" or name in reports.columns
        )
    )
