"""Test the run-length index and repeated passage removal against brute-force substring counts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sleetmart.llm.anchors import chunk_texts
from sleetmart.llm.repeated_passages import ANCHOR_BYTES, remove_repeated_passages
from sleetmart.llm.run_length_index import RunLengthIndex
from tests.llm.brute_force import documents, random_text, without_repeats

STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes)


@settings(deadline=None)
@given(st.lists(st.tuples(STRINGS, st.sampled_from([1, 1, 2])), min_size=1, max_size=6))
def test_matching_statistics(collection):
    strings, copies = zip(*collection)
    index = RunLengthIndex(strings, np.array(copies))
    statistics = index.matching_statistics()
    suffixes = [
        string[start:]
        for string, count in collection
        for start in range(len(string))
        for _ in range(count)
    ]
    for string, offset in zip(strings, index.offsets):
        for start in range(len(string)):
            prefixes = (string[start:end] for end in range(start + 1, len(string) + 1))
            longest_match = sum(
                sum(suffix.startswith(prefix) for suffix in suffixes) > 1
                for prefix in prefixes
            )
            assert statistics[offset + start] == longest_match


def test_repetitive_text_has_few_runs():
    text = random_text(random.Random(0), 80).encode()
    index = RunLengthIndex([text + bytes([i]) for i in range(200)], np.ones(200))
    assert index.runs < index.offsets[-1] / 50


@settings(deadline=None)
@given(st.lists(STRINGS, max_size=5), st.integers(0, 9))
def test_chunks_cover_each_window_once_and_equal_windows_share_anchor(texts, slack):
    window_size, seen, anchors = 10, [], {}
    for chunks in chunk_texts(texts, window_size, slack):
        for row, chunk_start, size, anchor in zip(
            chunks.rows, chunks.starts, chunks.sizes, chunks.anchors
        ):
            assert size <= window_size + 2 * slack
            for start in range(chunk_start, chunk_start + size - window_size + 1):
                seen.append((row, start))
                assert (
                    anchors.setdefault(texts[row][start : start + window_size], anchor)
                    == anchor
                )
    assert seen == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


def build_corpus():
    rng = random.Random(10)
    passage = random_text(rng, 70)
    at_threshold = random_text(rng, 60)[:200]
    too_short = random_text(rng, 60)[:199]
    multibyte_text = random_text(rng, 60, "é è ü ß 語")
    texts = [
        *(
            f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}"
            for _ in range(40)
        ),
        *[random_text(rng, 90)] * 30,
        *(
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"1{too_short}2",
            f"3{too_short}4",
            too_short,
            too_short,
        ),
        *(
            f"é{multibyte_text}é",
            f"©{multibyte_text}è",
            "x" * 200,
            "y" * 201,
            "ab" * 3000,
            "\0" * 300,
        ),
        *(None, "", passage[:150], passage[150:300]),
        f"{random_text(rng, 100_000)}{passage}",
        "{0} and {0}".format(random_text(rng, 50)),
        random_text(rng, 80),
    ]
    return [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (None, random_text(rng, 50)),
        (None, passage),
    ]


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(200, ANCHOR_BYTES), (200, 1500), (16, ANCHOR_BYTES)]
)
def test_removed_spans_match_brute_force(spark, length, anchor_bytes):
    rows = build_corpus()
    expected = dict(zip(rows, without_repeats([text for _, text in rows], length)))
    docs_df = documents(spark, rows, "kept_bytes", "copies", "start")
    actual = remove_repeated_passages(docs_df, length, anchor_bytes).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            [tuple(span) for span in row.removed_spans],
            row.kept_bytes,
        ) == expected[row.doc_id, row.text]
        assert row.copies == "old"


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
