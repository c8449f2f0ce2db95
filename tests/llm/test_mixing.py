"""Tests for target allocation, the knapsack solver (checked against brute force) and end-to-end source mixing."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sleetmart.llm.mixing import (
    bounded_knapsack,
    fit_budget,
    mix_sources,
    allocate_source_targets,
    explode_copies,
    word_count,
)
from sleetmart.operators.checkpoints import create_small_dataframe
from sleetmart.session import session_settings
from tests.support import executed_plan

SCHEMA = "doc_id bigint, source string, text string"
SETTINGS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_passes": 2}


@pytest.mark.parametrize(
    ("budget_share", "targets"), [(0.05, [10, 50, 40, 0]), (3, [10, 50, 940, 0])]
)
def test_budget_above_source_cap_is_redistributed(spark, budget_share, targets):
    sources_df = create_small_dataframe(
        spark,
        [(10, 5.0), (50, 2.0), (940, 1.0), (1000, 0.0)],
        "source_size bigint, weight double",
    )
    assert [
        row.target
        for row in allocate_source_targets(
            sources_df, budget_share, max_passes=1
        ).collect()
    ] == targets


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_total_closest_to_budget(counts_by_size, budget):
    sizes = np.array(list(counts_by_size))
    counts = np.array(list(counts_by_size.values()))
    selected_counts = bounded_knapsack(sizes, counts, budget, np.random.default_rng(0))
    totals = {
        sizes @ choice for choice in product(*(range(count + 1) for count in counts))
    }
    assert (selected_counts <= counts).all()
    assert sizes @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_across_lengths():
    sizes = np.arange(1, 3000)
    counts = 10**9 // sizes
    budget = int(sizes @ counts) // 3
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=0.01)


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(9)
    sources = ["Z"] * 20 + ["a"] * 300 + ["é"] * 300 + [None] * 300
    rows = [
        (doc_id, source, "w\t" * rng.randint(1, 50))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(2000, "a", "one two")] * 400 + [
        (None, "é", "w " * 3000),
        (2001, "Z", None),
        (2002, "Z", ""),
    ]
    docs_df = create_small_dataframe(spark, rows, SCHEMA).withColumns(
        {"size": lit("old"), "target": lit("old")}
    )
    mixed_rows = mix_sources(docs_df, size=word_count(), **SETTINGS).collect()
    assert Counter(mixed_rows) == Counter(
        mix_sources(docs_df.repartition(5), size=word_count(), **SETTINGS).collect()
    )

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        assert row.size == len((row.text or "").split()) and row.copies in (0, 1, 2)
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    remaining_budget = (
        1.5 * source_sizes.total() - 2 * source_sizes["Z"] - 2 * source_sizes[None]
    )
    targets = {
        "Z": 2 * source_sizes["Z"],
        "a": remaining_budget * 2 / 3,
        "é": remaining_budget / 3,
        None: 2 * source_sizes[None],
    }
    assert len(mixed_rows) == len(rows)
    assert {row.source: row.source_size for row in mixed_rows} == source_sizes
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5)


def test_named_weights_and_seed_determine_exploded_rows(spark):
    docs_df = create_small_dataframe(
        spark, [(doc_id, "ab"[doc_id % 2], "w") for doc_id in range(200)], SCHEMA
    )

    def collect_sample(seed):
        mixed_df = mix_sources(
            docs_df, {"a": 1}, word_count(), budget_share=0.75, max_passes=3, seed=seed
        )
        return {
            (row.source, row.doc_id, row.copy_no)
            for row in explode_copies(mixed_df).collect()
        }

    first_sample = collect_sample(seed=1)
    assert Counter((source, copy_no) for source, _, copy_no in first_sample) == {
        ("a", 1): 100,
        ("a", 2): 50,
    }
    assert first_sample != collect_sample(seed=2)


def test_shuffles_documents_once_and_distinguishes_empty_source_from_null(spark):
    docs_df = create_small_dataframe(spark, [(1, "", "w"), (2, None, "w")], SCHEMA)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_sources(docs_df, {"": 1}, word_count(), max_passes=2)
        assert executed_plan(mixed_df).count("Exchange hashpartitioning") == len(
            ["documents", "quotas"]
        )
    assert sorted(mixed_df.select("doc_id", "copies").collect()) == [(1, 2), (2, 0)]


def test_empty_table(spark):
    assert (
        mix_sources(
            create_small_dataframe(spark, [], SCHEMA), size=word_count(), **SETTINGS
        ).collect()
        == []
    )
