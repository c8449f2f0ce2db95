"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Every window of a benchmark item is a set of word shingles. A document that contains the window contains all of
them, so with shingles ordered by ascending corpus frequency, the rarest is a required prefix and the only join key.
A candidate match must fit within the document and have the second-rarest shingle at the expected offset, and is then
verified word by word. The benchmark is broadcast, so the search never shuffles the documents.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from sleetmart.llm.arrays import (
    slice_by_weight,
    explode_indices,
    build_list_array,
    lengths_to_offsets,
    positions_to_rows,
    is_run_start,
    build_struct_array,
)
from sleetmart.llm.blocks import (
    map_texts,
    apply_text_udf,
    broadcast_with_code,
    temp_column_name,
    iter_text_blocks,
    encode_utf8,
    with_struct_fields,
)
from sleetmart.llm.scratch import store
from sleetmart.llm.spans import SPANS_TYPE, total_span_length, merge_spans
from sleetmart.llm.words import PUNCTUATION_SPLIT_TABLE, Words, shingle_hashes
from sleetmart.operators.checkpoints import checkpoint_with_metrics

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
SHARD_BYTES = 8 * 1024 * 1024

_CANDIDATES_PER_BATCH = 50_000
_ITEM_BUCKETS = 4096
_MATCH_SCHEMA = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each row of ``docs`` with the overlap between its ``text`` and a benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. These columns are added or
    replaced: ``n_words``; ``hit_spans``, the maximal ranges of word indices covered by matching windows; ``n_hit``,
    their total length; ``item_ids``, the matching items' ids as sorted strings; ``contaminated``.

    A null or empty text has no words in either input, and long texts are not truncated. Duplicate documents each keep
    their row. Items that share an id are listed once, and an item with a null id produces hits but is not listed.

    The benchmark is measured and broadcast in shards of about ``shard_bytes``. Each shard costs two scans of the
    corpus, and if there are several, their hits are joined back to the documents.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    shards = _shards(benchmark, shard_bytes)
    first_matches, *remaining_matches = (
        _matches(docs, _WindowIndex(shard, window_words)) for shard in shards
    )
    annotated_df = with_struct_fields(docs, first_matches)
    if remaining_matches:
        annotated_df = _merge_matches(annotated_df, docs, remaining_matches)
    return annotated_df.withColumn(
        "n_hit", total_span_length(col("hit_spans"))
    ).withColumn("contaminated", col("n_hit") > 0)


def _shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into one or more shards, each smaller than ``shard_bytes`` excluding its last item."""
    items_df = benchmark.select(
        col("item_id").cast("string"), encode_utf8().alias("text")
    )
    item_bytes = octet_length("text") + octet_length(encode_utf8("item_id")) + 8
    items_df, metrics = checkpoint_with_metrics(
        items_df.withColumn("size", item_bytes), size=F.sum("size")
    )
    total_bytes = metrics["size"] or 0
    if total_bytes <= shard_bytes:
        yield items_df.toArrow()
        return

    items_df = items_df.withColumn(
        "bucket", pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS))
    )
    bucket_sizes_df = items_df.groupBy("bucket").agg(F.sum("size").alias("size"))
    bucket_offsets_df = bucket_sizes_df.select(
        "bucket",
        (F.sum("size").over(Window.orderBy("bucket")) - col("size")).alias("before"),
    )
    bucket_window = (
        Window.partitionBy("bucket")
        .orderBy("item_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("before") + F.sum("size").over(bucket_window) - col("size")
    sharded_df = store(
        items_df.join(broadcast(bucket_offsets_df), "bucket").withColumn(
            "shard", floor(offset / shard_bytes)
        )
    )
    for shard_id in range(-(-total_bytes // shard_bytes)):
        if (table := sharded_df.filter(col("shard") == shard_id).toArrow()).num_rows:
            yield table


def _matches(docs: DataFrame, index: "_WindowIndex") -> Column:
    """Count a shard's shingles across the corpus and return a column that matches each text against its windows."""
    shingles_broadcast = broadcast_with_code(docs.sparkSession, index.shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shingles_broadcast.value.hashes), np.int64)
        for texts, _ in iter_text_blocks(batches):
            for _, _, shingle_ids in shingles_broadcast.value.occurrences(
                Words.of(texts, PUNCTUATION_SPLIT_TABLE)
            ):
                np.add.at(counts, shingle_ids, 1)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": seen_ids, "count": counts[seen_ids]})

    partial_counts_df = map_texts(
        docs.select(encode_utf8().alias("text")),
        count_shingles,
        "shingle bigint, count bigint",
    )
    totals = (
        partial_counts_df.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    frequency = np.zeros(len(index.shingles.hashes), np.int64)
    frequency[totals["shingle"].to_numpy()] = totals["count"].to_numpy()

    join_broadcast = broadcast_with_code(
        docs.sparkSession, _PrefixJoin(index, frequency)
    )
    return apply_text_udf(
        lambda texts: join_broadcast.value.search(texts), _MATCH_SCHEMA, encode_utf8()
    )


def _merge_matches(
    annotated_df: DataFrame, docs: DataFrame, remaining_matches: Sequence[Column]
) -> DataFrame:
    digest_col = temp_column_name()
    spans_col = temp_column_name()
    items_col = temp_column_name()
    text_digest = sha2(encode_utf8(), 256)
    hits_df = reduce(
        DataFrame.union,
        (
            docs.select(text_digest.alias(digest_col), matches.alias("found"))
            for matches in remaining_matches
        ),
    )
    hits_by_digest_df = (
        hits_df.filter(size("found.hit_spans") > 0)
        .groupBy(digest_col)
        .agg(
            collect_set("found.hit_spans").alias(spans_col),
            collect_set("found.item_ids").alias(items_col),
        )
    )

    def concat_shard_results(base_col: str, collected_col: str) -> Column:
        return coalesce(concat(base_col, flatten(collected_col)), base_col)

    return (
        annotated_df.withColumn(digest_col, text_digest)
        .join(store(hits_by_digest_df), digest_col, "left")
        .withColumn(
            "hit_spans", merge_spans(concat_shard_results("hit_spans", spans_col))
        )
        .withColumn(
            "item_ids",
            sort_array(array_distinct(concat_shard_results("item_ids", items_col))),
        )
        .drop(digest_col, spans_col, items_col)
    )


class _ShingleSet:
    """Sorted shingle hashes, with a prefilter on their leading bits that rejects nearly all non-members."""

    def __init__(self, hashes: np.ndarray, widths: Sequence[int]):
        self.hashes = np.unique(hashes)
        self.widths = widths
        prefix_bits = max(16, len(self.hashes).bit_length() + 4)
        self._shift = 64 - prefix_bits
        self._may_hold = np.zeros(1 << prefix_bits, bool)
        self._may_hold[self.hashes >> self._shift] = True

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield all shingle hashes, the positions of those in the set, and their indices in the set."""
        word_hashes = words.hashes()
        for width in self.widths:
            hashes = shingle_hashes(word_hashes, width)
            positions = np.flatnonzero(
                self._may_hold[(hashes >> self._shift).view(np.int64)]
            )
            shingle_ids = np.searchsorted(self.hashes, hashes[positions]).clip(
                max=len(self.hashes) - 1
            )
            within_text = (
                positions + width
                <= words.offsets[positions_to_rows(words.offsets, positions) + 1]
            )
            is_match = within_text & (self.hashes[shingle_ids] == hashes[positions])
            yield hashes, positions[is_match], shingle_ids[is_match]


class _WindowIndex:
    """Index of distinct benchmark windows: each one's start position in the items' words and the items containing it."""

    def __init__(self, items: pa.Table, window_words: int):
        self.words = Words.of(items["text"].to_pylist(), PUNCTUATION_SPLIT_TABLE)
        item_lengths = np.diff(self.words.offsets)
        item_rows, local_offsets = explode_indices(
            np.maximum(item_lengths - window_words + 1, item_lengths > 0)
        )
        starts = self.words.offsets[item_rows] + local_offsets
        lengths = np.minimum(item_lengths, window_words)[item_rows]
        _, first_indices, window_ids = np.unique(
            self._identities(starts, lengths), return_index=True, return_inverse=True
        )
        self.starts = starts[first_indices]
        self.lengths = lengths[first_indices]

        ids = items["item_id"].to_pylist()
        self.item_ids = pa.array(sorted(set(ids) - {None}), pa.string())
        id_to_index = {
            item_id: i for i, item_id in enumerate(self.item_ids.to_pylist())
        }
        item_indices = np.array(
            [id_to_index.get(item_id, -1) for item_id in ids], np.int64
        )[item_rows]
        window_ids, self.items = _distinct_pairs(
            window_ids[item_indices >= 0], item_indices[item_indices >= 0]
        )
        self.item_offsets = np.searchsorted(
            window_ids, np.arange(len(first_indices) + 1)
        )

        # A window shorter than the shingle width is treated as a single shingle.
        width_at = np.repeat(
            np.minimum(item_lengths, min(SHINGLE_WORDS, window_words)), item_lengths
        )
        within_item = np.arange(len(width_at)) + width_at <= np.repeat(
            self.words.offsets[1:], item_lengths
        )
        word_hashes = self.words.hashes()
        widths = np.unique(width_at).tolist()
        self.shingle_at = np.zeros(len(width_at), np.uint64)
        for width in widths:
            positions = np.flatnonzero(within_item & (width_at == width))
            self.shingle_at[positions] = shingle_hashes(word_hashes, width)[positions]
        self.shingles = _ShingleSet(self.shingle_at[within_item], widths)

    def _identities(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return an integer key per window. Keys are equal if and only if the word sequences are."""
        token_ids = (
            self.words.spelled(np.arange(self.words.offsets[-1]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        keys = lengths
        for offset in range(lengths.max(initial=0)):
            extended_keys = (
                keys * len(token_ids)
                + token_ids[starts + np.minimum(offset, lengths - 1)]
            )
            keys = np.unique(extended_keys, return_inverse=True)[1]
        return keys


class _PrefixJoin:
    """Inverted index of windows keyed by their rarest shingle, for joining against the shingles of input texts."""

    def __init__(self, index: _WindowIndex, frequency: np.ndarray):
        self.index = index
        frequency_at = np.append(frequency, 0)[
            np.searchsorted(index.shingles.hashes, index.shingle_at)
        ]
        self.rarest_place = self._rarest_places(frequency_at, other_than=-1)
        self.second_place = self._rarest_places(
            frequency_at, other_than=self.rarest_place
        )

        prefixes = index.shingle_at[index.starts + self.rarest_place]
        self.prefixes = _ShingleSet(prefixes, index.shingles.widths)
        self.postings = np.argsort(prefixes)
        self.posting_offsets = lengths_to_offsets(
            np.unique(prefixes, return_counts=True)[1]
        )

    def search(self, texts: Sequence[bytes]) -> dict[str, object]:
        """Return each text's word count, hit spans and matching benchmark item ids."""
        index = self.index
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        coverage_deltas = np.zeros(words.offsets[-1] + 1, np.int32)
        rows = item_indices = np.zeros(0, np.int64)
        for starts, window_ids in self._candidates(words):
            starts, window_ids = self._contained(words, starts, window_ids)
            np.add.at(coverage_deltas, starts, 1)
            np.add.at(coverage_deltas, starts + index.lengths[window_ids], -1)
            match_rows, window_ids = _distinct_pairs(
                positions_to_rows(words.offsets, starts), window_ids
            )
            match_indices, local_offsets = explode_indices(
                index.item_offsets[window_ids + 1] - index.item_offsets[window_ids]
            )
            matched_items = index.items[
                index.item_offsets[window_ids[match_indices]] + local_offsets
            ]
            rows, item_indices = _distinct_pairs(
                np.append(rows, match_rows[match_indices]),
                np.append(item_indices, matched_items),
            )

        hit_positions = np.flatnonzero(np.cumsum(coverage_deltas))
        hit_rows = positions_to_rows(words.offsets, hit_positions)
        run_starts = np.flatnonzero(
            is_run_start(hit_positions - np.arange(len(hit_positions)), hit_rows)
        )
        span_starts = hit_positions[run_starts] - words.offsets[hit_rows[run_starts]]
        spans = build_struct_array(
            start=span_starts,
            end=span_starts + np.diff(run_starts, append=len(hit_positions)),
        )
        return {
            "n_words": np.diff(words.offsets),
            "hit_spans": build_list_array(hit_rows[run_starts], spans, len(texts)),
            "item_ids": build_list_array(
                rows, index.item_ids.take(item_indices), len(texts)
            ),
        }

    def _rarest_places(
        self, frequency_at: np.ndarray, other_than: np.ndarray | int
    ) -> np.ndarray:
        starts = self.index.starts
        max_offset = np.maximum(self.index.lengths - SHINGLE_WORDS, 0)
        rarest_offsets = np.zeros(len(starts), np.int32)
        min_frequency = np.full(len(starts), np.inf)
        for offset in range(max_offset.max(initial=0) + 1):
            frequency = frequency_at[starts + np.minimum(offset, max_offset)]
            is_rarer = (
                (frequency < min_frequency)
                & (offset <= max_offset)
                & (offset != other_than)
            )
            rarest_offsets[is_rarer], min_frequency[is_rarer] = (
                offset,
                frequency[is_rarer],
            )
        return rarest_offsets

    def _candidates(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and window ids of candidate matches in bounded batches."""
        index = self.index
        for hashes, positions, prefix_ids in self.prefixes.occurrences(words):
            posting_counts = (
                self.posting_offsets[prefix_ids + 1] - self.posting_offsets[prefix_ids]
            )
            for batch_slice in slice_by_weight(posting_counts, _CANDIDATES_PER_BATCH):
                occurrence_indices, local_offsets = explode_indices(
                    posting_counts[batch_slice]
                )
                window_ids = self.postings[
                    self.posting_offsets[prefix_ids[batch_slice]][occurrence_indices]
                    + local_offsets
                ]
                rows = positions_to_rows(words.offsets, positions[batch_slice])[
                    occurrence_indices
                ]
                starts = (
                    positions[batch_slice][occurrence_indices]
                    - self.rarest_place[window_ids]
                )
                ends = starts + index.lengths[window_ids]
                within_text = (starts >= words.offsets[rows]) & (
                    ends <= words.offsets[rows + 1]
                )
                starts = starts[within_text]
                window_ids = window_ids[within_text]
                second_offsets = self.second_place[window_ids]
                has_second_shingle = (
                    hashes.take(starts + second_offsets, mode="clip")
                    == index.shingle_at[index.starts[window_ids] + second_offsets]
                )
                yield starts[has_second_shingle], window_ids[has_second_shingle]

    def _contained(
        self, words: Words, starts: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that match their window word for word."""
        candidate_indices, local_offsets = explode_indices(
            self.index.lengths[window_ids]
        )
        actual_words = words.spelled(starts[candidate_indices] + local_offsets)
        expected_words = self.index.words.spelled(
            self.index.starts[window_ids][candidate_indices] + local_offsets
        )
        is_mismatch = pc.not_equal(actual_words, expected_words).to_numpy(
            zero_copy_only=False
        )
        is_exact_match = (
            np.bincount(candidate_indices[is_mismatch], minlength=len(window_ids)) == 0
        )
        return starts[is_exact_match], window_ids[is_exact_match]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.unique(left << 32 | right)
    return packed >> 32, packed & 0xFFFFFFFF
