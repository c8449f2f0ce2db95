"""Convert between text files and DataFrames of numbered lines without forcing a whole file through one task."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    url_decode,
    url_encode,
)

from sleetmart.operators.checkpoints import build_lookup, create_small_dataframe
from sleetmart.operators.rows import union_all
from sleetmart.sources.delivery import FILE_KINDS
from sleetmart.storage.files import Folder

_FILE_COLUMNS = ("file_kind", "file_group", "file_name")
_FILE_SCHEMA = "file_kind string, file_group int, file_name string"
_SCANNED_SCHEMA = (
    f"{_FILE_SCHEMA}, line_text string, part string, block_start bigint, place bigint"
)
_SPLIT_COLUMNS = ["file_name", "part", "block_start"]


class DeliveredFiles(NamedTuple):
    """A path or glob for files of one kind. ``group`` is a weather file's number or an Ottawa file's year."""

    path: str
    kind: str
    group: int = 0


def scan_files(
    spark: SparkSession,
    deliveries: Iterable[DeliveredFiles],
    kinds: Collection[str] = FILE_KINDS,
    group: int | None = None,
) -> DataFrame:
    """Read text files as lines, using the path as ``file_name``. Materialize the result before :func:`number_lines`.

    Only files that match ``kinds`` and, if given, ``group`` are read.
    """
    deliveries = [
        files
        for files in deliveries
        if files.kind in kinds and group in (None, files.group)
    ]
    if not deliveries:
        return create_small_dataframe(spark, [], _SCANNED_SCHEMA)
    return union_all(
        spark.read.text(files.path, lineSep="\n").select(
            lit(files.kind).alias("file_kind"),
            lit(files.group).alias("file_group"),
            col("_metadata.file_path").alias("file_name"),
            *_line_and_position(),
        )
        for files in deliveries
    )


def write_line_files(lines_df: DataFrame, folder: Folder) -> None:
    """Write lines as text, partitioned by file kind, group and name. Large files are split into consecutive parts."""
    sort_cols = (*_FILE_COLUMNS, "line_no")
    encoded_df = _pad_missing_header_lines(lines_df).withColumn(
        "file_name", url_encode("file_name")
    )
    sorted_df = (
        encoded_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*_FILE_COLUMNS, "line_text")
    )
    writer = sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*_FILE_COLUMNS).text(folder.claim().path, lineSep="\n")


def scan_unpacked(
    folder: Folder, kinds: Collection[str] = FILE_KINDS, group: int | None = None
) -> DataFrame:
    """Like :func:`scan_files`, but for files written by :func:`write_line_files`."""
    if not any(name.startswith("file_kind=") for name in folder.names()):
        return create_small_dataframe(folder.spark, [], _SCANNED_SCHEMA)
    text_df = folder.spark.read.schema(f"value string, {_FILE_SCHEMA}").text(
        folder.path, lineSep="\n"
    )
    text_df = text_df.filter(
        col("file_kind").isin(*kinds)
        & (lit(group is None) | (col("file_group") == group))
    )
    decoded_name = url_decode(coalesce("file_name", lit("")))
    return text_df.select(*_FILE_COLUMNS, *_line_and_position()).withColumn(
        "file_name", decoded_name
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Assign ``line_no`` to materialized lines: the line count of the file's earlier splits plus the in-split position."""
    splits_df = scanned_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("place").alias("first_place"), count("*").alias("lines")
    )
    file_window = Window.partitionBy("file_name").orderBy(
        length("part"), "part", "block_start"
    )
    prior_lines = F.sum("lines").over(file_window) - col("lines")
    offsets = build_lookup(
        splits_df.select(
            *_SPLIT_COLUMNS, (prior_lines + 1 - col("first_place")).alias("shift")
        )
    )
    return scanned_df.join(offsets.table, _SPLIT_COLUMNS).selectExpr(
        *_FILE_COLUMNS, "int(place + shift) AS line_no", "line_text"
    )


def _pad_missing_header_lines(lines_df: DataFrame) -> DataFrame:
    """Fill gaps at the start of each file with blank lines so that the header keeps its line number."""
    last_header_line = max(kind.header_line for kind in FILE_KINDS.values())
    padding_df = (
        lines_df.filter(col("line_no").between(1, last_header_line))
        .groupBy(*_FILE_COLUMNS)
        .agg(
            expr(
                "array_except(sequence(1, max(line_no)), collect_set(line_no)) AS absent"
            )
        )
        .selectExpr(*_FILE_COLUMNS, "explode(absent) AS line_no", "'' AS line_text")
    )
    return lines_df.select(*padding_df.columns).unionByName(padding_df)


def _line_and_position() -> list[Column]:
    """Return the text and position columns. ``place`` is consecutive within a split, but its start varies by scan."""
    return [
        col("value").alias("line_text"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("place"),
    ]
