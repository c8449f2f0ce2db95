"""Validation and parsing for a delivery of CSV files with varying column layouts."""

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    get,
    left,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    transform,
    when,
)
from pyspark.sql.types import StructType

from sleetmart.functions.cells import (
    ends_inside_quotes,
    split_fields,
    parse_cell,
    unquoted,
)
from sleetmart.functions.conditions import case_when
from sleetmart.operators.checkpoints import Lookup, checkpoint, build_lookup
from sleetmart.operators.keys import rank_rows
from sleetmart.sources.schemas import SOURCE_SCHEMAS


class FileKind(NamedTuple):
    """A file kind's target raw table and its mapping from required headers to column names."""

    table: str
    columns: Mapping[str, str]
    group_column: str | None = None
    header_line: int = 1


# Header names exactly as they appear in the source files.
FILE_KINDS = {
    "stations": FileKind(
        "station_inventory",
        {
            "Name": "station_name",
            "Province": "province",
            "Latitude (Decimal Degrees)": "latitude",
            "Longitude (Decimal Degrees)": "longitude",
            "Elevation (m)": "elevation",
        },
        header_line=4,
    ),
    "weather": FileKind(
        "weather_readings",
        {
            "X.Date.Time": "date_time",
            "Year": "obs_year",
            "Month": "obs_month",
            "Day": "obs_day",
            "Time": "obs_time",
            "Temp...C.": "temperature",
            "Dew.Point.Temp...C.": "dew_point",
            "Rel.Hum....": "relative_humidity",
            "Wind.Dir..10s.deg.": "wind_direction",
            "Wind.Spd..km.h.": "wind_speed",
            "Visibility..km.": "visibility",
            "Stn.Press..kPa.": "pressure",
            "Hmdx": "humidex",
            "Wind.Chill": "wind_chill",
            "Weather.": "weather",
            "X.U.FEFF..Station.Name.": "station_name",
            "X.Province.": "province",
        },
        group_column="file_no",
    ),
    "ottawa": FileKind(
        "ottawa_collisions",
        {
            "LOCATION": "location_text",
            "LONGITUDE": "longitude",
            "LATITUDE": "latitude",
            "DATE": "collision_date",
            "TIME": "collision_time",
            "ENVIRONMENT": "environment",
            "LIGHT": "light",
            "SURFACE_CONDITION": "surface_condition",
            "TRAFFIC_CONTROL": "traffic_control",
            "COLLISION_CLASSIFICATION": "collision_classification",
            "IMPACT_TYPE": "impact_type",
        },
        group_column="file_year",
    ),
    "toronto": FileKind(
        "toronto_collisions",
        {
            "DATE": "collision_date",
            "TIME": "collision_time",
            "Hour": "collision_hour",
            "STREET1": "street1",
            "STREET2": "street2",
            "LATITUDE": "latitude",
            "LONGITUDE": "longitude",
            "LOCCOORD": "loccoord",
            "TRAFFCTL": "traffctl",
            "VISIBILITY": "visibility",
            "LIGHT": "light",
            "RDSFCOND": "rdsfcond",
            "IMPACTYPE": "impactype",
            "ACCLASS": "acclass",
            "Hood_Name": "hood_name",
        },
    ),
}

LINE_STATUSES = ("good", "bad", "blank")

_LINE_NUMBER_BITS = 32


class ValidationResult(NamedTuple):
    """A per-file summary of ``missing`` headers and line counts, plus all malformed lines."""

    files: DataFrame
    bad_lines: DataFrame


class Delivery:
    """CSV files represented as rows of ``file_name``, ``file_kind``, ``file_group``, ``line_no`` and ``line_text``.

    Fields never span lines, so each line is validated independently against its file's header, in any partition.
    """

    def __init__(self, lines_df: DataFrame):
        self.lines = lines_df

    def validate(self) -> ValidationResult:
        """Validate each file's required headers and each line's field count in a single pass."""
        is_bad = col("verdict") == "bad"
        error_cols = (
            when(is_bad, col(name)).alias(name) for name in ("line_no", "line_text")
        )
        counts_df = checkpoint(
            self._judged(self.lines)
            .groupBy("file_name", "file_kind", "verdict", *error_cols)
            .count()
        )
        status_counts = (
            expr(f"sum(if(verdict = '{name}', count, 0)) AS {name}_lines")
            for name in LINE_STATUSES
        )
        files_df = (
            counts_df.groupBy("file_name", "file_kind")
            .agg(*status_counts)
            .join(
                self._headers.table.select("file_name", "missing"), "file_name", "left"
            )
            .withColumn("missing", coalesce("missing", _required_headers()))
            .withColumns(
                {
                    "missing_headers": array_size("missing"),
                    "accepted": array_size("missing") == 0,
                }
            )
        )
        return ValidationResult(
            files_df,
            counts_df.filter(is_bad).select("file_name", "line_no", "line_text"),
        )

    def rows(self, kind_name: str) -> DataFrame:
        """Parse valid lines from accepted files of one kind into typed rows, with ``file_name`` and ``line_no`` first."""
        kind = FILE_KINDS[kind_name]
        schema = StructType.fromDDL(SOURCE_SCHEMAS[kind.table])
        group_cols = (
            [col("file_group").alias(kind.group_column)] if kind.group_column else []
        )
        classified_df = self._judged(self.lines.filter(col("file_kind") == kind_name))
        required_fields = expr("transform(positions, place -> get(fields, place))")
        cells = when(
            col("text").contains('"'), transform(required_fields, unquoted)
        ).otherwise(required_fields)
        parsed_cols = (
            parse_cell(col(f"cell_{index}"), schema[name].dataType).alias(name)
            for index, name in enumerate(kind.columns.values())
        )
        return (
            classified_df.filter("verdict = 'good' AND array_size(missing) = 0")
            .withColumn("cells", cells)
            .withColumns(
                {
                    f"cell_{index}": get("cells", index)
                    for index in range(len(kind.columns))
                }
            )
            .select("file_name", "line_no", *group_cols, *parsed_cols)
        )

    def raw_table(self, kind_name: str) -> DataFrame:
        """Build the raw table for a file kind, with ``row_id`` ordered by file name and line number."""
        rows_df = self.rows(kind_name).join(self.file_ranks.table, "file_name")
        row_id = shiftleft("file_rank", _LINE_NUMBER_BITS) + col("line_no")
        return rows_df.select(row_id.alias("row_id"), "*").drop(
            "file_name", "file_rank", "line_no"
        )

    @cached_property
    def file_ranks(self) -> Lookup:
        """Lookup of ``file_name`` to ``file_rank``, used by :func:`with_source_line` to trace rows to their source."""
        return build_lookup(
            rank_rows(
                self._headers.stored.select("file_name"), "file_rank", "file_name"
            )
        )

    @cached_property
    def _headers(self) -> Lookup:
        """Lookup of each file's field count, required header positions and missing headers."""
        is_candidate = col("line_no").isin(
            sorted({kind.header_line for kind in FILE_KINDS.values()})
        )
        without_bom = when(
            col("line_no") == 1, regexp_replace("text", r"\A\x{FEFF}", "")
        ).otherwise(col("text"))
        positions = transform(
            "required", lambda header: array_position("names", header).cast("int") - 1
        )
        return build_lookup(
            self.lines.filter(is_candidate & (col("line_no") == _header_line()))
            .groupBy("file_name", "file_kind", "line_no")
            .agg(F.min("line_text").alias("line_text"))
            .withColumn("text", _strip_carriage_return())
            .withColumns(
                {
                    "names": transform(split_fields(without_bom), unquoted),
                    "required": _required_headers(),
                }
            )
            .select(
                "file_name",
                array_size("names").alias("field_count"),
                positions.alias("positions"),
                array_except("required", "names").alias("missing"),
            )
        )

    def _judged(self, lines_df: DataFrame) -> DataFrame:
        """Add each line's ``fields`` and validation status (``verdict``, null up to and including the header)."""
        fields = col("fields")
        is_malformed = ends_inside_quotes(fields) | ~array_size(fields).eqNullSafe(
            col("field_count")
        )
        status = (
            when(col("text") == "", "blank").when(is_malformed, "bad").otherwise("good")
        )
        return (
            lines_df.withColumn("text", _strip_carriage_return())
            .withColumn("fields", split_fields(col("text")))
            .join(self._headers.table, "file_name", "left")
            .withColumn("verdict", when(col("line_no") > _header_line(), status))
        )


def with_source_line(df: DataFrame, file_ranks_df: DataFrame) -> DataFrame:
    """Add the source ``file_name`` and ``line_no`` by decoding the ``row_id`` of a delivery's raw table."""
    file_rank = shiftright("row_id", _LINE_NUMBER_BITS)
    line_no = col("row_id") % (1 << _LINE_NUMBER_BITS)
    decoded_df = df.withColumns(
        {"file_rank": file_rank, "line_no": line_no.cast("int")}
    )
    return decoded_df.join(file_ranks_df, "file_rank").drop("file_rank")


def _strip_carriage_return() -> Column:
    line = col("line_text")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _header_line() -> Column:
    return case_when(
        (col("file_kind") == name, kind.header_line)
        for name, kind in FILE_KINDS.items()
    ).otherwise(1)


def _required_headers() -> Column:
    cases = (
        (col("file_kind") == name, lit(list(kind.columns)))
        for name, kind in FILE_KINDS.items()
    )
    return case_when(cases).otherwise(array())
