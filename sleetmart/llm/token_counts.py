"""Exact token counts for byte-level BPE, with a fast path for pre-tokens that encode to a single token.

BPE never merges across pre-tokens, so a text's count is the sum over its pre-tokens. A vocabulary entry does not
necessarily encode to one token, because the merge rules may never produce it. Each entry is therefore encoded
once up front, and those that yield a single token take the fast path. BPE runs only on the remaining pre-tokens,
and the results are cached per worker.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length, struct
from tokenizers import Tokenizer

from sleetmart.llm.arrays import lengths_to_offsets, is_run_start
from sleetmart.llm.blocks import (
    apply_text_udf,
    broadcast_with_code,
    encode_utf8,
    with_struct_fields,
)
from sleetmart.llm.words import SPACE

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
MERGE_CACHE_ENTRIES = 500_000
MAX_CACHED_PRE_TOKEN_BYTES = 64

_BLOCK_BYTES = 2 * 1024 * 1024
_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _WHITE = range(5)

# Suffixes that the byte-level split pattern groups with a leading apostrophe into a separate pre-token.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, replacing any existing columns with those names. Does not shuffle.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file for a byte-level BPE. Counts match that library's, without
    inserting special tokens or truncating; an added token that appears in the text counts as one token. Null or empty
    texts have zero tokens, long texts are counted in full, and duplicate rows are each counted. Invalid UTF-8 bytes
    are tokenized as replacement characters.
    """
    counter = broadcast_with_code(
        docs.sparkSession, TokenCounter.from_file(tokenizer_path)
    )
    valid_text = encode_utf8(make_valid_utf8(col(text_col).cast("string")))
    counts = apply_text_udf(
        lambda texts: {"n": counter.value.count(texts)},
        "n bigint",
        valid_text,
        _BLOCK_BYTES,
    )
    n_bytes = octet_length(encode_utf8(text_col)).cast("bigint")
    return with_struct_fields(
        docs, struct(n_bytes.alias("n_bytes"), counts["n"].alias("n_tokens"))
    )


class TokenCounter:
    """Count tokens using a set of verified single-token strings and a per-worker cache of BPE results."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._alphabet = _byte_alphabet()
        self.whole_tokens = self._prove_whole_tokens()
        added_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_token = re.compile(
            b"|".join(map(re.escape, added_tokens)) or b"(?!)"
        )
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self._merged: dict[bytes, int] = {}

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a tokenizer file, raising ``ValueError`` if it is too large to broadcast."""
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        return cls(Path(path).read_text(encoding="utf-8"))

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text. Texts must be valid UTF-8."""
        split_texts = [self._added_token.split(text) for text in texts]
        pre_tokens, part_offsets = self._pre_tokenize(
            [part for parts in split_texts for part in parts]
        )
        encoded = pre_tokens.dictionary_encode()
        whole_tokens = self.whole_tokens
        cache = self._merged
        counts = [
            1 if word in whole_tokens else cache.get(word) or self._merge(word)
            for word in _to_bytes_list(encoded.dictionary)
        ]

        part_counts = np.array([len(parts) for parts in split_texts])
        cumulative_counts = lengths_to_offsets(
            np.array(counts, np.int64)[encoded.indices.to_numpy()]
        )
        return (
            np.diff(cumulative_counts[part_offsets[lengths_to_offsets(part_counts)]])
            + part_counts
            - 1
        )

    def _prove_whole_tokens(self) -> frozenset[bytes]:
        char_to_byte = {
            character: byte for byte, character in enumerate(self._alphabet)
        }
        encode = self._tokenizer.model.tokenize
        return frozenset(
            bytes(char_to_byte[character] for character in token)
            for token in self._tokenizer.get_vocab(with_added_tokens=False)
            if set(token) <= char_to_byte.keys() and len(encode(token)) == 1
        )

    def _merge(self, pre_token: bytes) -> int:
        n_tokens = len(
            self._tokenizer.model.tokenize(
                pre_token.decode("latin-1").translate(self._alphabet)
            )
        )
        if len(self._merged) >= MERGE_CACHE_ENTRIES:
            self._merged.clear()
        if len(pre_token) <= MAX_CACHED_PRE_TOKEN_BYTES:
            self._merged[pre_token] = n_tokens
        return n_tokens

    def _pre_tokenize(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts and the index of each text's first pre-token."""
        joined = b"".join(texts)
        codes = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(
            np.frombuffer(joined + b" ", np.uint8) & 0xC0 != 0x80
        )
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_text_boundary = np.zeros(len(codes) + 1, bool)
        is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True

        offsets = byte_offsets[
            _find_pre_token_boundaries(codes, self._classify(codes), is_text_boundary)
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ), np.searchsorted(offsets, text_offsets)

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Classify each code point by probing the tokenizer, since its Unicode tables may differ from Python's."""
        classes = self._classes[codes]
        if not (is_unknown := classes == _UNKNOWN).any():
            return classes
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
        for code in np.unique(codes[is_unknown]):
            matches = (
                char_class
                for char_class, example in examples.items()
                if len(split(example + chr(code))) == 1
            )
            self._classes[code] = next(matches, _WHITE)
        return self._classes[codes]


def _find_pre_token_boundaries(
    codes: np.ndarray, classes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte-level pattern's split points: one entry before each character and one at the end."""
    is_boundary = np.append(is_run_start(classes), True)

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    is_whitespace = classes == _WHITE
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    is_boundary[:-2] |= precedes_word
    is_boundary[1:-1] &= ~(precedes_word & (codes[:-1] == SPACE))
    is_boundary |= is_text_boundary

    apostrophes = np.flatnonzero((codes == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert to a list like ``to_pylist``, but without creating an Arrow scalar for each value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _byte_alphabet() -> str:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from 256 upward."""
    unused_codes = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != SPACE else next(unused_codes))
        for byte in range(256)
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not model.get("dropout")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE with the standard split, no normaliser and no prefix space is supported"
        )
