"""Build sets of hashed word shingles from documents and cluster a bounded tile of them within a single task."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from sleetmart.llm.arrays import explode_indices, lengths_to_offsets, is_run_start
from sleetmart.llm.setsketch import JaccardEstimator
from sleetmart.llm.words import WHITE_SPACE_SPLIT_TABLE, Words, shingle_hashes

_PAIRS_PER_BATCH = 4096
_SHINGLES_PER_BATCH = 2048


def build_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the shingle count per text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts, WHITE_SPACE_SPLIT_TABLE)
    lengths = np.diff(words.offsets)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    rows, positions = explode_indices(counts)
    shingles = shingle_hashes(padded, width)[
        lengths_to_offsets(lengths + width - 1)[rows] + positions
    ]
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles, rows)
    return shingles[is_first], np.bincount(rows[is_first], minlength=len(texts))


def find_similar_pairs(
    shingles: np.ndarray,
    sizes: np.ndarray,
    registers: np.ndarray,
    candidate_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in the square matrix ``candidate_mask`` whose exact Jaccard similarity meets the threshold."""
    large_enough = np.greater_equal.outer(
        threshold.denominator * sizes, threshold.numerator * sizes
    )
    left, right = np.nonzero(candidate_mask & large_enough & large_enough.T)
    may_match = np.zeros(len(left), bool)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        estimator = JaccardEstimator(
            registers[left[batch]],
            registers[right[batch]],
            sizes[left[batch]],
            sizes[right[batch]],
        )
        may_match[batch] = estimator.may_reach(float(threshold))
    left, right = left[may_match], right[may_match]
    if not len(left):
        return left, right

    is_paired = np.zeros(len(sizes), bool)
    is_paired[left] = is_paired[right] = True
    local_ids = np.cumsum(is_paired) - 1
    overlaps = _intersection_sizes(
        shingles[np.repeat(is_paired, sizes)], sizes[is_paired]
    )[local_ids[left], local_ids[right]]
    is_similar = threshold.denominator * overlaps >= threshold.numerator * (
        sizes[left] + sizes[right] - overlaps
    )
    return left[is_similar], right[is_similar]


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given undirected edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of different sets from the incidence matrix of shared shingles."""
    order = np.argsort(shingles, kind="stable")
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(columns // _SHINGLES_PER_BATCH)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
