"""Split texts into overlapping chunks so that identical windows always fall into chunks with the same anchor.

A window's anchor is the minimum hash among its substrings that are ``slack`` bytes shorter than the window, so it
depends only on the window's content (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Adjacent windows
usually share an anchor, and a chunk is the text covered by such a run. Every window belongs to exactly one chunk.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from sleetmart.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    lengths_to_offsets,
    positions_to_rows,
    is_run_start,
)

_WINDOWS_PER_BATCH = 1 << 19
_POSITION_MASK = (1 << 24) - 1


class ChunkBatch(NamedTuple):
    """Parallel arrays of each chunk's text index, start offset, size, anchor, anchor occurrence count and digest."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    sightings: np.ndarray
    digests: np.ndarray


def chunk_texts(
    texts: Sequence[bytes], window_bytes: int, slack: int
) -> Iterator[ChunkBatch]:
    """Yield the texts' chunks in bounded batches. No chunk is longer than ``window_bytes + 2 * slack`` bytes."""
    buffer = memoryview(b"".join(texts))
    offsets = lengths_to_offsets([len(text) for text in texts])
    text_boundaries = np.concatenate([offsets, offsets - window_bytes + 1])
    for batch_start in range(0, len(buffer) - window_bytes + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            np.frombuffer(
                buffer[
                    batch_start : batch_start + _WINDOWS_PER_BATCH + window_bytes - 1
                ],
                np.uint8,
            ),
            window_bytes - slack,
        )
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes)), slack + 1
        )
        is_boundary = is_run_start(minimizers)
        is_boundary[
            text_boundaries[
                (text_boundaries >= batch_start)
                & (text_boundaries < batch_start + len(minimizers))
            ]
            - batch_start
        ] = True

        starts = np.flatnonzero(is_boundary) + batch_start
        window_counts = np.diff(starts, append=batch_start + len(minimizers))
        rows = positions_to_rows(offsets, starts)
        within_text = starts + window_bytes <= offsets[rows + 1]
        starts = starts[within_text]
        window_counts = window_counts[within_text]
        rows = rows[within_text]
        anchors = hashes[minimizers[starts - batch_start] & _POSITION_MASK]

        # In periodic text the same anchor recurs every few bytes, so merge those runs up to a bounded length.
        group_starts = np.flatnonzero(
            is_run_start(anchors, rows, (starts - offsets[rows]) // (slack + 1))
        )
        anchor_counts = np.diff(group_starts, append=len(starts))
        sizes = np.add.reduceat(window_counts, group_starts) + window_bytes - 1
        starts = starts[group_starts]
        rows = rows[group_starts]
        bounds = zip(starts.tolist(), (starts + sizes).tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(buffer[start:end]) for start, end in bounds]
        )
        digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        yield ChunkBatch(
            rows,
            starts - offsets[rows],
            sizes,
            anchors[group_starts],
            anchor_counts,
            digest_halves,
        )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed width."""
    hashes, current_width = (sliding_uint64_view(data), 8) if length >= 8 else (data, 1)
    hashes = hashes * GOLDEN_RATIO_64
    while current_width < length:
        step = min(current_width, length - current_width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined += hashes[step:]
        combined *= GOLDEN_RATIO_64
        hashes = combined
        current_width = current_width + step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
