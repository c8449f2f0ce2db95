"""Test token counts against the reference tokenizer."""

import json
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sleetmart.llm.token_counts import TokenCounter, count_tokens
from tests.llm.brute_force import documents

TEXT_FRAGMENTS = [*"'stS \n\xa0\x1c1²!é語😀", "re", "ll", "  ", "<|endoftext|>"]


def tokenizer_file(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def both_counters():
    return TokenCounter.from_file(tokenizer_file()), Tokenizer.from_file(
        tokenizer_file()
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_counts_match_reference_tokenizer(texts):
    counter, tokenizer = both_counters()
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count([text.encode() for text in texts]).tolist() == expected


def test_fast_path_excludes_tokens_unreachable_by_merges():
    config = json.loads(Path(tokenizer_file()).read_text()) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4},
        "merges": [["a", "b"]],
    }
    counter = TokenCounter(json.dumps(config))
    assert counter.whole_tokens == {b"a", b"b", b"c", b"ab"}
    assert counter.count([b"abc", b"ab"]).tolist() == [2, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(tokenizer_file("word_bpe_49k.json"))


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "It's é<|endoftext|>"),
        (3, "It's é<|endoftext|>"),
        (None, "quixotry, " * 40_000),
    ]
    actual = count_tokens(
        documents(spark, rows, "n_tokens", "n"), tokenizer_file()
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = len(
            both_counters()[1].encode(row.text or "", add_special_tokens=False)
        )
        assert (row.n_bytes, row.n_tokens, row.n) == (
            len((row.text or "").encode()),
            expected,
            "old",
        )
    assert count_tokens(documents(spark, []), tokenizer_file()).collect() == []
