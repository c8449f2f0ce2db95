"""Tests for benchmark decontamination, checked against a brute-force search."""

import random

import pytest

from sleetmart.llm.decontamination import find_contamination
from sleetmart.operators.checkpoints import create_small_dataframe
from tests.llm.brute_force import measure_contamination, documents, random_text

RNG = random.Random(1)
PASSAGE = random_text(RNG, 30)
ITEMS = [
    (2, PASSAGE),
    (10, "Shared opening: " + " ".join(PASSAGE.split()[:12])),
    (3, "Émile"),
    (4, "two words"),
    (4, "the same id again"),
    (5, "la " * 25),
    (6, None),
    (7, "?!"),
    (None, "an item without an id"),
    *((100 + i, random_text(RNG, RNG.randint(1, 14), "a")) for i in range(12)),
]
TEXTS = [
    None,
    "",
    PASSAGE.upper().replace(" ", ",\n"),
    " ".join(PASSAGE.split()[:9]),
    " ".join(PASSAGE.split()[9:18]),
    "émile is not Émile, but TWO_WORDS are two words",
    "two",
    "words",
    "la " * 5000,
    "here is an item without an id, and the same id again",
    f"{random_text(RNG, 60_000)} {PASSAGE}",
    *(random_text(RNG, 300, "a") for _ in range(20)),
]
ROWS = [*enumerate(TEXTS), (2, TEXTS[2]), (None, PASSAGE)]


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(10, 1 << 20), (10, 400), (2, 1 << 20)]
)
def test_hits_match_brute_force_search(spark, window, shard_bytes):
    docs_df = documents(spark, ROWS, "n_words", "item_ids", "item_id")
    results = find_contamination(
        docs_df, benchmark(spark, ITEMS), window, shard_bytes
    ).collect()
    assert len(results) == len(ROWS)
    for row in results:
        assert (row.n_words, row.n_hit, row.item_ids) == measure_contamination(
            row.text, ITEMS, window
        )
        assert (row.contaminated, row.item_id) == (row.n_hit > 0, "old")


def test_hit_spans_are_merged_word_index_ranges(spark):
    docs_df = documents(spark, [(1, "x two words two words y two words")])
    spans = find_contamination(docs_df, benchmark(spark, ITEMS)).first().hit_spans
    assert [tuple(span) for span in spans] == [(1, 5), (6, 8)]


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    row = find_contamination(
        documents(spark, [(1, PASSAGE)]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        30,
        0,
        [],
        False,
    )
