"""Classification of the text labels in weather observations and collision reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    split,
    transform,
    trim,
)

from sleetmart.functions.conditions import any_of, case_when

# Weather classes and their keywords, in order of precedence.
WEATHER_CLASSES = {
    "freezing": ("freezing",),
    "snow": ("snow",),
    "rain": ("rain", "drizzle"),
    "fog": ("fog",),
    "dry": ("clear", "cloudy"),
}
OTHER_WEATHER = "other"
PRECIPITATION_WORDS = ("rain", "snow", "drizzle")

# Ottawa's collision classifications with their code prefixes stripped.
FATAL_INJURY = "Fatal injury"
NON_FATAL_INJURY = "Non fatal injury"


def mentions(text: Column | str, *keywords: str) -> Column:
    """Check case-insensitively whether the text contains any of the keywords, which must be lowercase."""
    lower_text = lower(text)
    return any_of(lower_text.contains(keyword) for keyword in keywords)


def is_precipitation(text: Column | str) -> Column:
    """Check whether a weather description reports rain, snow or drizzle; null for null input."""
    return mentions(text, *PRECIPITATION_WORDS)


def weather_class(text: Column | str) -> Column:
    """Classify the weather description from a station or collision report. Never returns null."""
    cases = (
        (mentions(text, *keywords), name) for name, keywords in WEATHER_CLASSES.items()
    )
    return case_when(cases).otherwise(OTHER_WEATHER)


def weather_terms(text: Column | str) -> Column:
    """Split a comma-separated weather description into distinct lowercase terms."""
    terms = transform(split(lower(text), ","), lambda term: trim(term))
    return array_remove(array_distinct(terms), "")


def is_injury(classification: Column) -> Column:
    """Check whether a collision caused a fatal or non-fatal injury; null if it is unclassified."""
    return classification.isin(FATAL_INJURY, NON_FATAL_INJURY)
