"""Test the corpus pipeline on synthetic documents that exercise every stage."""

import random
import shutil
from collections import Counter

import pytest

import corpus_pipeline
from sleetmart.operators.checkpoints import create_small_dataframe
from tests.llm.brute_force import random_text

# The last three column names deliberately collide with names the operators use.
SCHEMA = "doc_id bigint, text string, lang string, source string, score string, contaminated string, document string"


def write_tables(spark, data_dir, documents, items):
    rows = [(*row, "old", "old", "old") for row in documents]
    create_small_dataframe(spark, rows, SCHEMA).repartition(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_small_dataframe(spark, items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(11)
    texts = [random_text(rng, 80) for _ in range(30)]
    foreign_text = random_text(rng, 80, "sch ün ber ach")
    question = random_text(rng, 20)
    documents = [
        *((doc_id, text, "aa", "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)),
        (30, foreign_text, "bb", None),
        (31, random_text(rng, 50_000), None, "a"),
        *(
            (doc_id, text, "aa", "a")
            for doc_id, text in [(40, None), (41, ""), (42, "123 ?")]
        ),
        *[(50, texts[0], "aa", "b")] * 2,
        (60, f"{texts[1]} again", "aa", "a"),
        (70, f"{random_text(rng, 50)} {question}", "aa", "a"),
    ]
    data_dir = write_tables(spark, tmp_path, documents, [(1, question), (2, None)])
    output_dir = tmp_path / "output"
    mix = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()

    remaining = Counter(spark.read.parquet(f"{data_dir}/documents.parquet").collect())
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[40, 41, 42], [0, 50], [60], [70]]
    ):
        output = Counter(spark.read.parquet(str(output_dir / name)).collect())
        assert (
            output <= remaining
            and sorted(row.doc_id for row in (remaining - output).elements())
            == dropped_ids
        )
        remaining = output
    assert {row.doc_id for row in mix} <= {row.doc_id for row in remaining}
    assert sum(row.size for row in mix if row.source == "b") == pytest.approx(
        2 * 16 * 80
    )

    shutil.rmtree(output_dir / "mixing")
    files_before = sorted((output_dir / "near_dedup").iterdir())
    assert Counter(
        corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()
    ) == Counter(mix)
    assert sorted((output_dir / "near_dedup").iterdir()) == files_before


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("stage", "rows_left"), list(zip(corpus_pipeline.STAGES, [3, 3, 5, 5, 5]))
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, tmp_path, stage, rows_left
):
    documents = [
        (None, None, None, None),
        (1, "", None, None),
        (None, "lone", "aa", "a"),
        *[(2, "two", "aa", "a")] * 2,
    ]
    data_dir, (_, run_stage) = write_tables(spark, tmp_path, documents, []), stage
    assert (
        run_stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        ).count()
        == rows_left
    )
