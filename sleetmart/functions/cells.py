"""Column expressions for splitting CSV lines into fields and parsing typed values.

Spark's CSV reader applies one header to every file in a scan and tolerates unclosed quotes. Ingestion needs
per-file headers and must report each malformed line, so lines are parsed with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from sleetmart.functions.text import is_full_match

# Tokens that represent missing values in the source data.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',({_OPEN_QUOTED_FIELD_PATTERN}(?:"[^,]*+)?|[^,]*+)'
_INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
_DECIMAL_PATTERN = r" *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++) *+"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. An unclosed quote consumes the rest of the line."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def ends_inside_quotes(fields: Column) -> Column:
    """Check whether the last field has an unclosed opening quote."""
    last_field = element_at(fields, -1)
    return last_field.startswith('"') & is_full_match(
        last_field, _OPEN_QUOTED_FIELD_PATTERN
    )


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse a cell as a string, integer or decimal. Return null for missing-value tokens and invalid numbers."""
    if isinstance(data_type, StringType):
        return when(~text.isin(*MISSING_TOKENS), text)
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return when(is_full_match(text, pattern), text.try_cast(data_type.simpleString()))
