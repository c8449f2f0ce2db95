"""A toxicity classifier using character n-grams scaled by their naive Bayes log-count ratios.

The ratios are computed from all labelled rows and also select the n-grams associated with toxicity. Logistic regression
on the scaled features then corrects for their correlation (Wang and Manning, "Baselines and bigrams", ACL 2012).
Ratios compare relative frequencies within each class, and features are length-normalised n-gram rates, which avoids
a bias towards long texts in both training and scoring.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when, xxhash64

from sleetmart.llm.arrays import build_list_array, positions_to_rows, build_struct_array
from sleetmart.llm.blocks import (
    map_texts,
    apply_text_udf,
    broadcast_with_code,
    iter_text_blocks,
    encode_utf8,
    with_struct_fields,
)
from sleetmart.llm.logistic import CooMatrix, fit_logistic, sigmoid
from sleetmart.llm.scratch import ScratchSpace
from sleetmart.llm.words import ngram_buckets, padded_code_points

NGRAM_ORDERS = (3, 4, 5, 6)
BUCKET_BITS = 22
MAX_FIT_ROWS = 12_000
L2_PENALTY = 5.0

# Number of top-ranked n-grams that get an individual weight on top of the one shared by all significant n-grams.
NUM_UNPOOLED_WEIGHTS = 2000

# Rates are per _RATE_CHARS characters. _DAMPING_CHARS is added to each length to damp the rates of very short texts.
_RATE_CHARS = 3000
_DAMPING_CHARS = 200

# Smoothing pseudocount per n-gram, split between the classes in proportion to their total n-gram counts.
_PRIOR_COUNT = 2

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83

# Sentinel bucket outside the hash range that holds the row count per class.
_TOTALS_BUCKET = 1 << BUCKET_BITS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model holding the hash bucket, log-count ratio and weight of each significant n-gram."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _column_of_bucket(self) -> np.ndarray:
        columns = np.full(
            1 << BUCKET_BITS, -1, np.min_scalar_type(-len(self.buckets) - 1)
        )
        columns[self.buckets] = np.arange(len(self.buckets))
        return columns

    def features(self, texts: Sequence[bytes]) -> CooMatrix:
        """Return a sparse matrix of scaled n-gram rates, with one row per text."""
        buckets_by_order, offsets = _hash_ngrams(texts)
        coords = []
        for buckets in buckets_by_order:
            columns = self._column_of_bucket.take(buckets)
            positions = np.flatnonzero(columns >= 0)
            coords.append(
                positions_to_rows(offsets, positions) << 32 | columns[positions]
            )
        coords, counts = np.unique(np.concatenate(coords), return_counts=True)
        rows, columns = coords >> 32, coords & 0xFFFFFFFF
        rates = counts * _RATE_CHARS / (np.diff(offsets)[rows] + _DAMPING_CHARS)
        return CooMatrix(
            rows,
            columns,
            np.log1p(rates) * self.ratios[columns],
            (len(texts), len(self.buckets)),
        )

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(self.features(texts).times(self.weights) + self.intercept)


def train_toxicity_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_unpooled_weights: int = NUM_UNPOOLED_WEIGHTS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> ToxicityModel:
    """Train a model on the rows labelled 0 or 1, treating null text as empty.

    Rows are deduplicated by text and label. All significant n-grams contribute to one pooled naive Bayes feature,
    and the top ``max_unpooled_weights`` are also used as individual features. Only the regression is fitted on a
    sample: at most ``max_fit_rows`` distinct texts, balanced by class and reweighted to the original class sizes.
    If either class is missing, the model predicts a constant: the fraction of toxic rows, smoothed by adding one
    clean row.
    """
    valid_df = labelled_df.select(
        encode_utf8(text_col).alias("text"), col(label_col).cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    with ScratchSpace(labelled_df.sparkSession) as scratch:
        examples = scratch.store(valid_df.distinct())
        partial_counts = map_texts(
            examples, _count_ngrams_by_class, "bucket int, clean bigint, toxic bigint"
        )
        counts = partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
        counts = scratch.store(counts)
        class_sizes = counts.filter(col("bucket") == _TOTALS_BUCKET).select(
            "clean", "toxic"
        ).first() or (0, 0)
        if not all(class_sizes):
            empty = np.zeros(0, np.int64)
            return ToxicityModel(
                empty,
                empty,
                empty,
                np.log(valid_df.count()) if class_sizes[1] else -np.inf,
            )
        model = _select_significant_ngrams(
            counts.filter(col("bucket") != _TOTALS_BUCKET)
        )

        # Scale the pooled feature so that the shared weight incurs the L2 penalty once per n-gram.
        scale = max(len(model.buckets), 1) ** -0.5
        n_unpooled = min(max_unpooled_weights, len(model.buckets))
        features, labels = _sample_training_data(
            examples, model, n_unpooled, scale, class_sizes, max(max_fit_rows // 2, 1)
        )

    sample_weights = (
        np.array(class_sizes) / np.bincount(labels, minlength=2).clip(min=1)
    )[labels]
    coefs, intercept = fit_logistic(
        features, labels, sample_weights / sample_weights.mean(), L2_PENALTY
    )
    weights = (
        np.pad(coefs[:n_unpooled], (0, len(model.buckets) - n_unpooled))
        + scale * coefs[n_unpooled]
    )
    return replace(model, weights=weights, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1], replacing any existing column with that name. Does not shuffle.

    The score depends only on the full text, so duplicate rows get the same score. Null text is treated as empty.
    """
    model_bc = broadcast_with_code(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: {"score": model_bc.value.score(texts)},
            "score double",
            encode_utf8(text_col),
        ),
    )


def _hash_ngrams(texts: Sequence[bytes]) -> tuple[Iterator[np.ndarray], np.ndarray]:
    codes, offsets = padded_code_points(texts, max(NGRAM_ORDERS) - 1)
    return ngram_buckets(codes, NGRAM_ORDERS, BUCKET_BITS), offsets


def _count_ngrams_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams per hash bucket in a partition's clean and toxic rows.

    Each row contributes ``1 + floor(log2(occurrences))`` per bucket, so one repetitive text cannot dominate. Integer
    counts keep the totals independent of partitioning.
    """
    counts = np.zeros((2, _TOTALS_BUCKET + 1), np.uint32)
    for texts, block in iter_text_blocks(batches):
        buckets_by_order, offsets = _hash_ngrams(texts)
        buckets = np.stack(list(buckets_by_order), axis=1)
        for toxic, start, end in zip(block["toxic"].to_numpy(), offsets, offsets[1:]):
            row_buckets, occurrences = np.unique(buckets[start:end], return_counts=True)
            counts[toxic][row_buckets] += np.frexp(occurrences)[1].astype(np.uint32)
            counts[toxic, _TOTALS_BUCKET] += 1
    nonzero_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    clean, toxic = counts[:, nonzero_buckets].astype(np.int64)
    yield from pa.table(
        {"bucket": nonzero_buckets, "clean": clean, "toxic": toxic}
    ).to_batches(100_000)


def _select_significant_ngrams(counts: DataFrame) -> ToxicityModel:
    """Return a zero-weight model of the n-grams significantly more frequent in toxic rows, most significant first.

    N-grams associated with clean rows are excluded so that benign context cannot offset toxic content.
    """
    clean, toxic = col("clean"), col("toxic")
    (toxic_share,) = counts.select(F.sum(toxic) / F.sum(clean + toxic)).first()

    def compute_llr_term(count: Column, share: float) -> Column:
        return when(
            count > 0, count * log(count / (share * (clean + toxic)))
        ).otherwise(0)

    gain = compute_llr_term(toxic, toxic_share) + compute_llr_term(
        clean, 1 - toxic_share
    )
    ratio = log(
        (toxic / toxic_share + _PRIOR_COUNT)
        / (clean / (1 - toxic_share) + _PRIOR_COUNT)
    )
    ngram_stats = counts.select("bucket", ratio.alias("ratio"), gain.alias("gain"))
    ngram_stats = ngram_stats.filter(
        (col("ratio") > 0) & (2 * col("gain") > _SIGNIFICANCE_THRESHOLD)
    )
    selected = ngram_stats.toArrow().sort_by(
        [("gain", "descending"), ("bucket", "ascending")]
    )
    return ToxicityModel(
        selected["bucket"].to_numpy(),
        selected["ratio"].to_numpy(),
        np.zeros(selected.num_rows),
        0.0,
    )


def _pool_features(features: CooMatrix, n_unpooled: int, scale: float) -> CooMatrix:
    """Keep the first ``n_unpooled`` columns and append the scaled sum of all columns."""
    n_rows = features.shape[0]
    is_unpooled = features.columns < n_unpooled
    row_ends = np.bincount(features.rows[is_unpooled], minlength=n_rows).cumsum()
    pooled = (
        np.arange(n_rows),
        n_unpooled,
        scale * np.bincount(features.rows, features.values, n_rows),
    )
    return CooMatrix(
        *(
            np.insert(array[is_unpooled], row_ends, values)
            for array, values in zip(features, pooled)
        ),
        (n_rows, n_unpooled + 1),
    )


def _sample_training_data(
    examples: DataFrame,
    model: ToxicityModel,
    n_unpooled: int,
    scale: float,
    class_sizes: Sequence[int],
    n_per_class: int,
) -> tuple[CooMatrix, np.ndarray]:
    """Return pooled features and labels for a deterministic, hash-based sample stratified by class."""
    model_bc = broadcast_with_code(examples.sparkSession, model)

    def featurize(texts: Sequence[bytes]) -> dict[str, object]:
        rows, columns, values, _ = _pool_features(
            model_bc.value.features(texts), n_unpooled, scale
        )
        cells = build_struct_array(
            column=columns.astype(np.int32), value=values.astype(np.float32)
        )
        return {"cells": build_list_array(rows, cells, len(texts))}

    class_size = when(col("toxic") == 1, class_sizes[1]).otherwise(class_sizes[0])
    hashed_df = examples.withColumn(
        "draw", (xxhash64("text") / 2.0**64 + 0.5) * class_size
    )
    cells = apply_text_udf(
        featurize, "cells array<struct<column: int, value: float>>", col("text")
    )["cells"]
    sample = hashed_df.filter(col("draw") < n_per_class).select(
        "draw", "toxic", cells.alias("cells")
    )
    sample = (
        sample.dropDuplicates(["draw", "toxic"])
        .orderBy("draw", "toxic")
        .limit(2 * n_per_class)
        .toArrow()
    )

    cells = sample["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in cells.flatten().flatten())
    rows = cells.value_parent_indices().to_numpy()
    shape = (sample.num_rows, n_unpooled + 1)
    return (
        CooMatrix(rows, columns.astype(np.intp), values, shape),
        sample["toxic"].to_numpy(),
    )
