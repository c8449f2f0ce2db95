"""Language identification for monolingual and multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, and each document as a mixture in which
every segment of a few words comes from one language. Expectation-maximisation (EM) estimates the mixture weights.
Languages are then selected greedily by weight while the log-likelihood gain exceeds a penalty (based on Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents", TACL 2014).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from sleetmart.llm.arrays import (
    explode_indices,
    build_list_array,
    lengths_to_offsets,
    build_struct_array,
)
from sleetmart.llm.blocks import (
    map_texts,
    apply_text_udf,
    broadcast_with_code,
    iter_text_blocks,
    encode_utf8,
    with_struct_fields,
)
from sleetmart.llm.words import SPACE, ngram_buckets, padded_code_points

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 16
MAX_LANGUAGES = 512
SEGMENT_WORDS = 4
EM_STEPS = 10

# Log-likelihood gain required to add another language, on top of half the log of the segment count.
LANGUAGE_PENALTY = 12.0

# Probability mass spread uniformly over all n-grams, so an unseen n-gram does not favour any language.
_SMOOTHING = 0.01

# Floor on the likelihood ratio, which limits how much a single segment can penalise a language.
_MIN_LIKELIHOOD = 1e-6

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and each language's log-probabilities per n-gram bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame, text: str = "text", label: str = "lang"
) -> LanguageModel:
    """Train a model from the n-gram counts of all labelled rows. Each task emits only its aggregated counts.

    Labels whose texts contain no letters are omitted. The model takes 256 KiB per language and is broadcast to every
    executor, so more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    training_df = labelled_df.select(
        col(label).cast("string").alias("lang"), encode_utf8(text).alias("text")
    ).dropna(subset="lang")
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")

    partial_counts = map_texts(
        training_df, _count_ngrams, "lang string, bucket bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    profiles = total_counts.groupBy("lang").agg(
        collect_list(struct("bucket", "count")).alias("counts")
    )
    profiles = profiles.toArrow().sort_by("lang")

    log_probabilities = np.zeros((profiles.num_rows, 1 << BUCKET_BITS), np.float32)
    for row, profile in zip(log_probabilities, profiles["counts"]):
        buckets, counts = (field.to_numpy() for field in profile.values.flatten())
        row[buckets] = counts / counts.sum()
        np.log((1 - _SMOOTHING) * row + _SMOOTHING / len(row), out=row)
    return LanguageModel(tuple(profiles["lang"].to_pylist()), log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns, replacing existing columns with the same names.

    ``languages`` lists the detected languages in descending order of share, and ``lang_pred`` is the top language.
    ``score`` is its share times the posterior probability that the text attributed to it is in that language.
    Predictions use the full text and nothing else, so duplicate rows get the same result. Ties are broken by name in
    ascending order. Null text, text with no letters, or an empty model yields ``und``, a score of 0 and an empty list.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: _predict(broadcast_model.value, texts),
            _PREDICTION_SCHEMA,
            encode_utf8(text),
        ),
    )


def _encode_letters(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points, with non-letters replaced by spaces, and the offsets of the texts."""
    codes, offsets = padded_code_points(texts, max(NGRAM_ORDERS) - 1)
    is_letter = codes - np.uint32(ord("a")) < 26
    non_ascii = np.flatnonzero(codes > 127)
    is_letter[non_ascii] = np.strings.isalpha(codes[non_ascii].view("<U1"))
    return (codes - np.uint32(SPACE)) * is_letter + np.uint32(SPACE), offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for texts, block in iter_text_blocks(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(block["lang"].to_pylist(), texts):
            texts_by_language[language].append(text)
        for language, language_texts in texts_by_language.items():
            for buckets in ngram_buckets(
                _encode_letters(language_texts)[0], NGRAM_ORDERS, BUCKET_BITS
            ):
                counts[language] += np.bincount(buckets, minlength=1 << BUCKET_BITS)

    whitespace_buckets = np.concatenate(
        list(ngram_buckets(np.array([SPACE], np.uint32), NGRAM_ORDERS, BUCKET_BITS))
    )
    for language, bucket_counts in counts.items():
        bucket_counts[whitespace_buckets] = 0
        observed = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "bucket": observed,
                "count": bucket_counts[observed],
            }
        )


def _predict(model: LanguageModel, texts: Sequence[bytes]) -> dict[str, object]:
    log_likelihoods, segment_counts = _segment_log_likelihoods(model, texts)
    valid_rows = (
        np.flatnonzero(segment_counts) if model.languages else np.zeros(0, np.int64)
    )
    shares = np.zeros((len(texts), len(model.languages)))
    predicted_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if len(valid_rows):
        solver = _MixtureSolver(log_likelihoods, segment_counts[valid_rows])
        selected_shares = solver.select()
        shares[valid_rows], predicted_ids[valid_rows] = (
            selected_shares.T,
            selected_shares.argmax(axis=0),
        )
        scores[valid_rows] = (
            selected_shares.max(axis=0) * solver.certainty(selected_shares)
        ).clip(0, 1)

    names = pa.array([*model.languages, UNDETERMINED])
    rows, language_ids = np.nonzero(shares)
    language_ids = language_ids[np.lexsort((-shares[rows, language_ids], rows))]
    entries = build_struct_array(
        lang=names.take(language_ids), share=shares[rows, language_ids]
    )
    return {
        "lang_pred": names.take(predicted_ids),
        "score": scores,
        "languages": build_list_array(rows, entries, len(texts)),
    }


def _segment_log_likelihoods(
    model: LanguageModel, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods of shape (languages, segments) and the segment count of each text."""
    codes, offsets = _encode_letters(texts)
    word_boundaries = np.flatnonzero((codes[:-1] == SPACE) & (codes[1:] != SPACE))
    word_offsets = np.searchsorted(word_boundaries, offsets)
    segment_counts = -(-np.diff(word_offsets) // SEGMENT_WORDS)
    rows, positions = explode_indices(segment_counts)
    starts = np.where(
        positions == 0,
        offsets[rows],
        word_boundaries[word_offsets[rows] + positions * SEGMENT_WORDS],
    )

    log_likelihoods = np.zeros((len(model.languages), len(starts)), np.float32)
    buckets_by_order = [
        buckets.astype(np.intp)
        for buckets in ngram_buckets(codes, NGRAM_ORDERS, BUCKET_BITS)
    ]
    for language_scores, log_probs in zip(log_likelihoods, model.log_probabilities):
        # Use an unseen n-gram as the baseline, so the padding between texts contributes zero.
        log_probs = log_probs - log_probs.min()
        language_scores[:] = np.add.reduceat(
            sum(log_probs.take(buckets) for buckets in buckets_by_order), starts
        )

    # Each character is scored once per n-gram order, so average over the orders to avoid overcounting.
    return log_likelihoods / len(NGRAM_ORDERS), segment_counts


class _MixtureSolver:
    """Vectorised EM solver for a batch of documents. Shares are mixture weights of shape (languages, documents)."""

    def __init__(self, log_likelihoods: np.ndarray, segment_counts: np.ndarray):
        self.evidence = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0),
            np.float32(np.log(_MIN_LIKELIHOOD)),
        )
        self.likelihoods = np.exp(self.evidence)
        self.segment_counts = segment_counts
        self.firsts = lengths_to_offsets(segment_counts)[:-1]

    def select(self) -> np.ndarray:
        """Select languages greedily by penalised likelihood and return their shares."""
        unrestricted_shares = self._fit(
            np.ones((len(self.evidence), len(self.firsts)), np.float32)
        )
        ranks = np.argsort(
            np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0
        )
        penalty = LANGUAGE_PENALTY + np.log(self.segment_counts) / 2

        shares = (ranks == 0).astype(np.float32)
        prev_log_likelihood = self._log_likelihood(shares)
        is_improving = np.ones(len(self.firsts), bool)
        for num_languages in range(2, len(self.evidence) + 1):
            candidate_shares = self._fit(unrestricted_shares * (ranks < num_languages))
            log_likelihood = self._log_likelihood(candidate_shares)
            is_improving &= log_likelihood > prev_log_likelihood + penalty
            if not is_improving.any():
                break
            shares = np.where(is_improving, candidate_shares, shares)
            prev_log_likelihood = log_likelihood
        return shares

    def certainty(self, shares: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each document's top language, given the segments attributed to it."""
        top_lang = shares.argmax(axis=0)
        weights = np.take_along_axis(
            self._responsibilities(shares),
            np.repeat(top_lang, self.segment_counts)[None],
            0,
        )
        totals = np.add.reduceat(self.evidence * weights, self.firsts, axis=1)
        odds = np.exp(totals - totals.max(axis=0))
        return np.take_along_axis(odds, top_lang[None], 0)[0] / odds.sum(axis=0)

    def _fit(self, shares: np.ndarray) -> np.ndarray:
        for _ in range(EM_STEPS):
            shares = np.add.reduceat(
                self._responsibilities(shares), self.firsts, axis=1
            )
            shares /= shares.sum(axis=0)
            shares[shares < _MIN_LIKELIHOOD**2] = 0
        return shares

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self.segment_counts, axis=1) * self.likelihoods

    def _responsibilities(self, shares: np.ndarray) -> np.ndarray:
        joint = self._joint(shares)
        return joint / joint.sum(axis=0)

    def _log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.log(self._joint(shares).sum(axis=0)), self.firsts, dtype=np.float64
        )
