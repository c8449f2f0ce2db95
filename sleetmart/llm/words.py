"""Extract words, word shingles and character n-grams from a block of texts as flat arrays."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sleetmart.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    explode_indices,
    mix64,
    lengths_to_offsets,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps bytes matching the pattern to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITE_SPACE_SPLIT_TABLE = build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_SPLIT_TABLE = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words(NamedTuple):
    """Tokenized texts. ``edges`` holds each word's start and end; ``offsets`` holds each text's first word index."""

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> "Words":
        """Split texts into words using a table from ``build_translation_table``."""
        data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        is_word_byte = data != SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(data, edges, np.searchsorted(edges, text_starts) // 2)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow binary array."""
        edges = self.edges if len(self.edges) else np.zeros(1, np.int64)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).take(
            2 * indices
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - self.edges[::2]
        windows = sliding_uint64_view(self.data)

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        word_ids, chunk_ids = explode_indices((lengths[long_words] - 1) // 8)
        word_ids = long_words[word_ids]
        byte_offsets = 8 * (chunk_ids + 1)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            ),
        )
        return hashes


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words, ignoring text boundaries."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    return hashes


def padded_code_points(
    texts: Sequence[bytes], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, add ``padding`` spaces on both sides, and return the code points and text offsets.

    The padding ensures that an n-gram of up to ``padding + 1`` characters depends only on the text it starts in.
    """
    pad = " " * padding
    padded = [f"{pad}{text.decode(errors='replace').lower()}{pad}" for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) for text in padded])


def ngram_buckets(
    codes: np.ndarray, orders: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the character n-gram starting at each position."""
    padded = np.concatenate([codes, np.full(max(orders), SPACE, np.uint32)])
    hashes = np.ones(len(codes), np.uint32)
    for order in range(1, max(orders) + 1):
        hashes ^= hashes >> 15
        hashes += padded[order - 1 : order - 1 + len(codes)]
        hashes *= _GOLDEN_RATIO_32
        if order in orders:
            yield hashes >> (32 - bits)
