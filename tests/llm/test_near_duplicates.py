"""Tests for SetSketch properties and near-duplicate grouping, checked against an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from sleetmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from sleetmart.llm.setsketch import (
    JaccardEstimator,
    compute_band_keys,
    choose_band_width,
    sketch,
)
from tests.llm.brute_force import documents, near_groups, random_text


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def build_corpus():
    rng = random.Random(3)
    base_text = random_text(rng, 120)
    boilerplate = random_text(rng, 40)
    long_text = random_text(rng, 50_000)
    edit_chain = [random_text(rng, 150)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unique_words = [f"w{i}" for i in range(24)]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(120)),
        *(f"{boilerplate} {random_text(rng, rng.randint(1, 12))}" for _ in range(80)),
        *edit_chain,
        *[random_text(rng, 30)] * 60,
        *(" ".join(unique_words[:count]) for count in (24, 21)),
        *(
            None,
            None,
            "",
            " \t\n",
            "Two words",
            "two\x0bWORDS",
            "two words more",
            "É",
            "é",
        ),
        *(
            long_text,
            apply_random_edits(rng, long_text, 20),
            long_text[: len(long_text) // 2],
        ),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (7, texts[7])]


@pytest.mark.parametrize("cutting", [{}, {"crowded_bucket": 3, "chunk_shingles": 4000}])
def test_groups_match_all_pairs_comparison(spark, cutting):
    rows = build_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows, "kept", "node", "digest"),
        SimilarityConfig(0.85, **cutting),
    )
    assert sorted(map(tuple, groups_df.collect())) == sorted(
        near_groups(rows, Fraction(85, 100))
    )


def test_large_bucket_pruning_keeps_pairs_at_threshold(spark):
    rng, texts = random.Random(12), []
    for _ in range(150):
        words = random_text(rng, rng.randint(20, 70)).split()
        trim_counts = [rng.randint(0, len(words) // 7) for _ in range(2)]
        texts += [
            " ".join(words[trim_counts[0] :]),
            " ".join(words[: len(words) - trim_counts[1]]),
        ]
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(0.85, crowded_bucket=1)
    )
    assert sorted(map(tuple, groups_df.collect())) == near_groups(
        rows, Fraction(85, 100)
    )


def test_drop_near_duplicates_preserves_columns_and_handles_null_ids(spark):
    text = random_text(random.Random(1), 60)
    docs_df = documents(
        spark,
        [(4, text), (5, f"{text} more"), (None, text), (6, None), (7, None)],
        "kept",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.kept) for row in deduplicated_df.collect()) == [
        (4, "old"),
        (6, "old"),
        (7, "old"),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [2, 30, 3000])
def test_union_sketch_equals_elementwise_max_of_sketches(size):
    elements = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    subset_sketches = sketch(elements, np.array([size // 2, 0, size // 2]))
    assert (subset_sketches.max(axis=0) == sketch(elements, np.array([size]))[0]).all()


@pytest.mark.parametrize(("common", "own"), [(170, 15), (60, 70)])
def test_sketch_registers_estimate_jaccard_similarity(common, own):
    num_pairs = 500
    similarity = common / (common + 2 * own)
    elements = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, common + 2 * own), np.uint64
    )
    sizes = np.full(num_pairs, common + own)
    left = sketch(elements[:, own:].ravel(), sizes)
    right = sketch(elements[:, :-own].ravel(), sizes)
    estimator = JaccardEstimator(left, right, sizes, sizes)
    assert estimator.similarity.mean() == pytest.approx(similarity, abs=0.01)
    assert (estimator.may_reach(0.85) == (similarity >= 0.85)).all()
    has_band_match = (
        compute_band_keys(left, choose_band_width(0.85))
        == compute_band_keys(right, choose_band_width(0.85))
    ).any(axis=1)
    assert has_band_match.all() if similarity >= 0.85 else has_band_match.mean() < 0.3
