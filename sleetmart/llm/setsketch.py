"""SetSketch: a compact, register-based summary of a set (Ertl, "SetSketch: filling the gap between MinHash and
HyperLogLog", VLDB 2021).

Each element generates exponentially spaced points and assigns each to a random register. A register stores the
truncated logarithm of its minimum point. The sketch of a union is the element-wise maximum of the sketches. Registers
of two sets collide with probability at least their Jaccard similarity, so bands of registers can be used as
locality-sensitive hashing (LSH) keys.
"""

import numpy as np

from sleetmart.llm.arrays import GOLDEN_RATIO_64, mix64

NUM_REGISTERS = 128
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 2**16 - 1

# Maximum probability that a pair at the threshold shares no band, and the log-likelihood gap needed to prune a pair.
BAND_MISS_PROBABILITY = 1e-7
LOG_LIKELIHOOD_MARGIN = 20.0

_GRID = np.linspace(0, 1, 21, dtype=np.float32)


def sketch(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set. ``elements`` holds the concatenated 64-bit hashes of all sets."""
    min_points = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(
            n_draws, n_draws := n_draws + max(n_draws // 2, 1), dtype=np.uint64
        )
        bits = mix64(draw_indices[:, None] * GOLDEN_RATIO_64 + elements).view(np.int64)
        spacings = -np.log((bits >> 11) * 2.0**-53 + (0.5 + 2.0**-53))
        points = last_points + (
            spacings.cumsum(axis=0) if len(draw_indices) > 1 else spacings
        )
        np.minimum.at(
            min_points.ravel(),
            (set_ids * NUM_REGISTERS + (bits & (NUM_REGISTERS - 1))).ravel(),
            points.ravel(),
        )

        # Once an element's last point reaches its set's largest register minimum, it cannot update any register.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]

    with np.errstate(divide="ignore"):
        registers = np.floor(
            1 - np.log(min_points / (RATE * NUM_REGISTERS)) / np.log(BASE)
        )
    return registers.clip(0, MAX_REGISTER_VALUE).astype(np.uint16)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width whose miss rate at the threshold is within ``BAND_MISS_PROBABILITY``, else 1."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (NUM_REGISTERS // w) <= BAND_MISS_PROBABILITY
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band's index and register values into an LSH key."""
    n_bands = NUM_REGISTERS // width
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for offset in range(width):
        keys = mix64(keys + registers[:, offset : n_bands * width : width])
    return keys.view(np.int64)


class JaccardEstimator:
    """Estimate the Jaccard similarity of pairs of non-empty sets from their registers and known sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._higher = (left > right).sum(axis=1, dtype=np.uint8).astype(np.float32)
        self._lower = (left < right).sum(axis=1, dtype=np.uint8).astype(np.float32)
        self._share = (left_size / (left_size + right_size)).astype(np.float32)

        max_similarity = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )
        log_likelihoods = self._log_likelihood(
            _GRID[:, None] * max_similarity.astype(np.float32)
        )
        self.similarity = _GRID[log_likelihoods.argmax(axis=0)] * max_similarity
        self._best = log_likelihoods.max(axis=0)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Flag pairs for which a likelihood-ratio test cannot rule out a similarity of at least ``threshold``."""
        return (self.similarity >= threshold) | (
            self._log_likelihood(threshold) >= self._best - LOG_LIKELIHOOD_MARGIN
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def compute_prob_higher(size_fraction: np.ndarray) -> np.ndarray:
            return np.log1p(
                (size_fraction - (1 - size_fraction) * similarity) * (1 / BASE - 1)
            ) / -float(np.log(BASE))

        prob_higher = compute_prob_higher(self._share)
        prob_lower = compute_prob_higher(1 - self._share)
        counts = (self._higher, self._lower, NUM_REGISTERS - self._higher - self._lower)
        probs = (prob_higher, prob_lower, 1 - prob_higher - prob_lower)
        return sum(
            count * np.log(np.maximum(prob, 1e-9)) for count, prob in zip(counts, probs)
        )
