"""Tests for streaming exact deduplication: results, state recovery after restarts and hash collision handling."""

from hashlib import sha256

from pyspark.sql.functions import length, lower

from sleetmart.llm.exact_duplicates import ExactDeduplicator
from tests.llm.brute_force import documents

LONG = "long " * 200_000


def collect_dedup_results(deduplicator):
    rows = (
        deduplicator.decisions()
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )
    return sorted(map(tuple, rows), key=lambda row: (row[0] or 0, row[3]))


def test_keeps_highest_id_among_duplicates(spark):
    rows = [(1, "a"), (9, "a"), (9, "a"), (None, "a"), (2, "A"), (3, None), (4, "")]
    rows += [(5, LONG), (6, LONG), (7, LONG + "x")]
    docs_df = documents(spark, rows, "digest", "locator", "kept")
    deduplicator = ExactDeduplicator.of_frame(docs_df).catch_up()
    assert collect_dedup_results(deduplicator) == [
        (None, 9, 4, False),
        (1, 9, 4, False),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (9, 9, 4, False),
        (9, 9, 4, True),
    ]
    assert (
        deduplicator.decisions().filter("doc_id = 3").first().digest
        == sha256().hexdigest()
    )
    deduplicated_df = deduplicator.kept_documents()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.locator) for row in deduplicated_df.collect()) == [
        (doc_id, "old") for doc_id in (2, 4, 6, 7, 9)
    ]


def test_state_survives_restart_and_hash_collisions_are_not_merged(spark, tmp_path):
    source_dir = str(tmp_path / "in box")
    output_dir = str(tmp_path / "home")

    def append_and_deduplicate(rows):
        documents(spark, rows).write.mode("append").parquet(source_dir)
        return ExactDeduplicator(
            spark, source_dir, output_dir, digest=length
        ).catch_up()

    assert collect_dedup_results(append_and_deduplicate([(5, "one")])) == [
        (5, 5, 1, True)
    ]
    resumed = append_and_deduplicate(
        [(2, "one"), (8, "one"), (3, "two"), (4, "two"), (6, "six"), (7, "other")]
    )
    assert collect_dedup_results(resumed) == [
        (2, 8, 3, False),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 8, 3, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 3, True),
    ]
    assert {
        row.first_id for row in resumed.decisions().filter("digest = '3'").collect()
    } == {5}
    assert "RocksDB" in (tmp_path / "home" / "checkpoint" / "offsets" / "1").read_text()


def test_reprocessing_uncommitted_batch_is_idempotent(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    output_dir = tmp_path / "home"
    documents(spark, [(1, "a"), (2, "a")]).write.parquet(source_dir)
    ExactDeduplicator(spark, source_dir, str(output_dir)).catch_up()
    for commit in (output_dir / "checkpoint" / "commits").iterdir():
        commit.unlink()
    assert collect_dedup_results(
        ExactDeduplicator(spark, source_dir, str(output_dir)).catch_up()
    ) == [(1, 2, 2, False), (2, 2, 2, True)]


def test_streams_parquet_scan_in_place_and_copies_transformed_dataframes(
    spark, tmp_path
):
    documents(spark, [(1, "a"), (2, "A")]).write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))
    input_dfs = [
        source_df,
        source_df.filter("doc_id = 1"),
        source_df.withColumn("text", lower("text")),
        source_df.union(source_df),
    ]
    in_place = [
        ExactDeduplicator.of_frame(df).source.endswith(str(tmp_path / "source"))
        for df in input_dfs
    ]
    assert in_place == [True, False, False, False]


def test_empty_table(spark):
    deduplicator = ExactDeduplicator.of_frame(documents(spark, [])).catch_up()
    assert (
        collect_dedup_results(deduplicator)
        == deduplicator.kept_documents().collect()
        == []
    )
