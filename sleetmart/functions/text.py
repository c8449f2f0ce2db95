"""String cleaning helpers for labels and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    instr,
    lit,
    nullif,
    nullifzero,
    regexp_replace,
    replace,
    rlike,
    substr,
    substring_index,
)

# The code points with the Unicode White_Space property.
_ASCII_SPACES = (*range(0x09, 0x0E), 0x20)
_OTHER_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _OTHER_SPACES))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return empty_to_null(btrim(text, lit(WHITE_SPACE)))


def split_part_literal(text: Column | str, separator: str, part_number: int) -> Column:
    """Split on a literal separator and return the 1-based ``part_number``, or an empty string if out of range.

    Unlike ``split_part``, this does not compile a regular expression per row. The separator must not overlap itself.
    """
    padded = concat(text, lit(separator * (part_number - 1)))
    return substring_index(
        substring_index(padded, separator, part_number), separator, -1
    )


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the regular expression matches the entire string."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def without_code_prefix(label: Column | str) -> Column:
    """The wording of a coded label: ``02 - Non-fatal injury`` gives ``Non fatal injury``.

    A label without a hyphen has no code and gives null.
    """
    from_hyphen = substr(label, nullifzero(instr(label, "-")))
    return trimmed(replace(from_hyphen, lit("-"), lit(" ")))


def without_area_codes(name: Column | str) -> Column:
    """Remove parenthesised numeric codes from a neighbourhood name, preserving any space before them."""
    return empty_to_null(regexp_replace(name, r"\([0-9]+\)", ""))
