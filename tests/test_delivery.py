"""Tests that line numbers are preserved across input splits and that all invalid input is quarantined."""

import pytest

from sleetmart.loads.delivery import validate_delivered_files
from sleetmart.operators.checkpoints import checkpoint
from sleetmart.session import session_settings
from sleetmart.sources.line_files import (
    DeliveredFiles,
    number_lines,
    scan_files,
    scan_unpacked,
    write_line_files,
)
from sleetmart.storage.files import Folder
from sleetmart.storage.staging import output_tables
from tests.support import assert_same_rows


@pytest.mark.parametrize("split_bytes", ["128m", "3k"])
def test_unpacked_files_round_trip(spark, sources, tmp_path, split_bytes):
    # The text reader strips the byte-order mark (BOM), which delivery parsing ignores anyway.
    strip_bom_expr = "replace(line_text, '\N{ZERO WIDTH NO-BREAK SPACE}') AS line_text"
    lines_df = sources["file_lines"].selectExpr(
        "file_kind", "file_group", "file_name", "line_no", strip_bom_expr
    )
    folder = Folder(spark, tmp_path / "files")
    write_line_files(lines_df, folder)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_same_rows(number_lines(checkpoint(scan_unpacked(folder))), lines_df)


def test_large_file_is_unpacked_by_multiple_tasks(spark, tmp_path):
    lines_df = spark.range(5000).selectExpr(
        "'weather' AS file_kind",
        "1 AS file_group",
        "'a.csv' AS file_name",
        "int(id + 1) AS line_no",
        "string(id) AS line_text",
    )
    folder = Folder(spark, tmp_path / "files")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_line_files(lines_df, folder)
    assert len(list(tmp_path.rglob("part-*"))) == 8
    assert_same_rows(number_lines(checkpoint(scan_unpacked(folder))), lines_df)


def test_header_line_number_is_preserved_when_earlier_line_is_missing(
    spark, sources, tmp_path
):
    stations_df = sources["file_lines"].filter("file_kind = 'stations'").drop("line_id")
    folder = Folder(spark, tmp_path / "files")
    write_line_files(stations_df.filter("line_no != 2"), folder)
    actual_df = number_lines(checkpoint(scan_unpacked(folder))).select(
        stations_df.columns
    )
    assert_same_rows(
        actual_df.filter("line_no >= 4"), stations_df.filter("line_no >= 4")
    )


def test_plain_file_lines_are_numbered_across_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("".join(f"{number}\n" for number in range(1, 3001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        scanned_df = checkpoint(
            scan_files(spark, [DeliveredFiles(str(tmp_path / "*.csv"), "toronto")])
        )
    assert scanned_df.select("block_start").distinct().count() > 10
    numbered_lines = number_lines(scanned_df).select("line_no", "line_text").collect()
    assert sorted(numbered_lines) == [
        (number, str(number)) for number in range(1, 3001)
    ]


def test_bad_lines_and_rejected_files_are_quarantined(spark, raw, sources, tmp_path):
    files = validate_delivered_files(spark, raw, str(tmp_path)).collect()
    quarantine = output_tables(spark, str(tmp_path))

    bad_lines_df = quarantine["bad_lines"]
    assert bad_lines_df.count() == sum(file.bad_lines for file in files) > 0
    assert bad_lines_df.exceptAll(
        sources["file_lines"].select(bad_lines_df.columns)
    ).isEmpty()
    missing_header_counts = {
        file.file_name: len(file.missing)
        for file in quarantine["refused_files"].collect()
    }
    assert missing_header_counts == {
        file.file_name: file.missing_headers for file in files if not file.accepted
    }
