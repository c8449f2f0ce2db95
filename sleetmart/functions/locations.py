"""Parse streets and cross streets from free-text locations such as ``ELM ST btwn OAK AVE & ASH RD``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import instr, lit, position

from sleetmart.functions.conditions import case_when
from sleetmart.functions.text import split_part_literal, trimmed
from sleetmart.settings import LocationShape

STREET_COLUMNS = ("street_name_highway", "intersection_1", "intersection_2")


def _matches_shape(text: Column, fmt: LocationShape) -> Column:
    first_pos = instr(text, fmt.first_separator)
    if fmt.second_separator is None:
        return first_pos > 0
    second_pos = position(
        lit(fmt.second_separator), text, first_pos + len(fmt.first_separator)
    )
    return (first_pos > 0) & (second_pos > 0)


def _split_streets(text: Column, fmt: LocationShape) -> tuple[Column, Column, Column]:
    """Split on the stripped separators; their surrounding spaces only matter for format detection."""
    first_sep = fmt.first_separator.strip()
    street = split_part_literal(text, first_sep, 1)
    cross_street = split_part_literal(text, first_sep, 2)
    if fmt.second_separator is None:
        return street, cross_street, lit(None).cast("string")
    second_sep = fmt.second_separator.strip()
    if second_sep == first_sep:
        return street, cross_street, split_part_literal(text, first_sep, 3)
    return (
        street,
        split_part_literal(cross_street, second_sep, 1),
        split_part_literal(cross_street, second_sep, 2),
    )


def detect_location_shape(text: Column, formats: Sequence[LocationShape]) -> Column:
    """Return the name of the first location format that matches the text, or null if none does."""
    return case_when((_matches_shape(text, fmt), fmt.name) for fmt in formats)


def parse_location(
    text: Column, format_name: Column, formats: Sequence[LocationShape]
) -> dict[str, Column]:
    """Return the three street columns and ``is_intersection``, which is true for formats with two cross streets."""
    format_conditions = [format_name == fmt.name for fmt in formats]
    candidates_by_column = zip(*(_split_streets(text, fmt) for fmt in formats))
    parsed_columns = {
        column: trimmed(case_when(zip(format_conditions, candidates)))
        for column, candidates in zip(STREET_COLUMNS, candidates_by_column)
    }
    parsed_columns["is_intersection"] = case_when(
        zip(format_conditions, (fmt.second_separator is not None for fmt in formats))
    )
    return parsed_columns
