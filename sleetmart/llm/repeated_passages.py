"""Exact substring deduplication: remove long repeated passages using run-length Burrows-Wheeler indexes.

A single index of the whole corpus would not fit in memory, so the corpus is split into overlapping chunks such that
identical windows fall in chunks with the same anchor. A chunk with a unique anchor contains no repeats, so its text is
never shuffled. Identical chunks are deduplicated and shuffled once, with a count. The remaining chunks are partitioned
by anchor into bounded shards; each shard is indexed, and its matching statistics identify the long matches. Chunks of
a skewed anchor that exceeds one shard are processed recursively with longer anchors. The recursion ends at the latest
when the anchor covers the whole window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    first,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from sleetmart.llm.anchors import chunk_texts
from sleetmart.llm.arrays import positions_to_rows, is_run_start
from sleetmart.llm.blocks import (
    map_texts,
    temp_column_name,
    iter_text_blocks,
    encode_utf8,
)
from sleetmart.llm.run_length_index import MAX_INDEX_SYMBOLS, RunLengthIndex
from sleetmart.llm.scratch import ScratchSpace
from sleetmart.llm.spans import bind_once, merge_spans
from sleetmart.operators.checkpoints import build_lookup

MIN_BYTES = 200
ANCHOR_BYTES = MAX_INDEX_SYMBOLS * 3 // 4

_SHARD_BYTES = MAX_INDEX_SYMBOLS // 8

# Each key is two 64-bit values: hashes of the id and text for a document, or the two halves of the digest for a chunk.
_TEXT_KEY = ["text_high", "text_low"]
_CHUNK_KEY = ["piece_high", "piece_low"]
_CHUNK_LOCATION_COLUMNS = [
    *_TEXT_KEY,
    *_CHUNK_KEY,
    "anchor",
    "offset",
    "size",
    "copies",
    "sightings",
]
_CHUNK_SPAN_COLUMNS = [*_CHUNK_KEY, "start", "end"]


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Add or replace ``removed_spans`` and ``kept_bytes`` on a DataFrame with ``doc_id`` and ``text`` columns.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also occurs at another
    position, in the same document or another; all occurrences are removed. ``removed_spans`` holds the maximal removed
    byte ranges and ``kept_bytes`` the remainder, which may begin or end mid-character. Null texts are treated as empty,
    and long texts are not truncated. Duplicate rows count as separate occurrences, and ids may be null or non-unique.

    ``anchor_bytes`` limits the bytes of text per anchor in a single index. It never affects the result.
    """
    if not 1 <= min_bytes < anchor_bytes <= ANCHOR_BYTES:
        raise ValueError(
            f"min_bytes must be positive and below anchor_bytes, and that at most {ANCHOR_BYTES}"
        )
    doc_key = struct(
        xxhash64("doc_id").alias(_TEXT_KEY[0]),
        xxhash64(encode_utf8()).alias(_TEXT_KEY[1]),
    )
    texts = docs.select(doc_key.alias("id"), encode_utf8().alias("text")).selectExpr(
        "id.*", "text", "1L AS copies"
    )
    join_key = temp_column_name()
    spans_col = temp_column_name()
    with ScratchSpace(docs.sparkSession) as scratch:
        spans = _find_repeated_spans(
            texts, min_bytes, min_bytes * 4 // 5, anchor_bytes, scratch
        )
        merged_spans = merge_spans(collect_set(struct("start", "end")))
        span_lookup = build_lookup(
            spans.groupBy(struct(*_TEXT_KEY).alias(join_key)).agg(
                merged_spans.alias(spans_col)
            )
        )
    return (
        docs.withColumn(join_key, doc_key)
        .join(span_lookup.table, join_key, "left")
        .withColumn("removed_spans", coalesce(spans_col, array()))
        .withColumn(
            "kept_bytes",
            bind_once(
                encode_utf8(), lambda data: _remove_spans(data, col("removed_spans"))
            ),
        )
        .drop(join_key, spans_col)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"].cast("array<int>"))
    ends = concat(spans["start"].cast("array<int>"), array(octet_length(data)))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")


def _find_repeated_spans(
    texts: DataFrame, window: int, slack: int, anchor_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return byte ranges, possibly overlapping, that together cover all repeated windows in the texts."""
    locations = _find_candidate_chunks(texts, window, slack, scratch)
    distinct_chunks = _deduplicate_chunks(
        locations, anchor_bytes if slack else None, scratch
    )
    chunks = scratch.store(_with_chunk_text(distinct_chunks, texts))
    chunk_spans = _find_matched_spans(chunks.filter("NOT is_crowded"), window)
    if not distinct_chunks.filter("is_crowded").isEmpty():
        skewed_texts = (
            chunks.filter("is_crowded")
            .select(*_CHUNK_KEY, "text", "copies")
            .toDF(*_TEXT_KEY, "text", "copies")
        )
        skewed_texts = scratch.store(skewed_texts.hint("rebalance"))
        chunk_spans = chunk_spans.union(
            _find_repeated_spans(
                skewed_texts, window, slack // 4, anchor_bytes, scratch
            )
        )
    located_spans = locations.join(scratch.store(chunk_spans), _CHUNK_KEY)
    return located_spans.selectExpr(
        *_TEXT_KEY, "offset + start AS start", "offset + end AS end"
    )


def _find_candidate_chunks(
    texts: DataFrame, window: int, slack: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the locations of chunks whose anchor occurs more than once, without their text."""

    def locate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_texts, block in iter_text_blocks(batches):
            for chunks in chunk_texts(block_texts, window, slack):
                key_high, key_low, copies = (
                    block[name].to_numpy()[chunks.rows]
                    for name in [*_TEXT_KEY, "copies"]
                )
                metadata = [
                    chunks.anchors,
                    chunks.starts,
                    chunks.sizes,
                    copies,
                    copies * chunks.sightings,
                ]
                yield pa.record_batch(
                    [key_high, key_low, *chunks.digests.T, *metadata],
                    names=_CHUNK_LOCATION_COLUMNS,
                )

    with ScratchSpace(texts.sparkSession) as temp_scratch:
        locations = temp_scratch.store(
            map_texts(texts, locate_chunks, _bigint_schema(_CHUNK_LOCATION_COLUMNS))
        )
        repeated_anchors = (
            locations.groupBy("anchor")
            .agg(F.sum("sightings").alias("sightings"))
            .filter("sightings > 1")
        )
        repeated_anchors = temp_scratch.store(repeated_anchors.select("anchor"))
        return scratch.store(
            locations.drop("sightings").join(repeated_anchors, "anchor", "left_semi")
        )


def _deduplicate_chunks(
    locations: DataFrame, anchor_bytes: int | None, scratch: ScratchSpace
) -> DataFrame:
    """Return distinct chunks with their copy count, one source location, and an ``is_crowded`` flag for skewed anchors."""
    source_cols = [first(name).alias(name) for name in [*_TEXT_KEY, "offset"]]
    chunks = scratch.store(
        locations.groupBy(*_CHUNK_KEY, "anchor", "size").agg(
            F.sum("copies").alias("copies"), *source_cols
        )
    )
    anchor_sizes = chunks.groupBy("anchor").agg(F.sum(col("size") + 1).alias("bytes"))
    skewed_anchors = scratch.store(anchor_sizes.filter(col("bytes") > anchor_bytes))
    return chunks.join(skewed_anchors, "anchor", "left").withColumn(
        "is_crowded", isnotnull("bytes")
    )


def _with_chunk_text(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``text`` to each chunk. Chunks are grouped by source text, so each text is joined once regardless of length."""
    chunk_list = collect_list(
        struct(*_CHUNK_KEY, "anchor", "size", "copies", "offset", "is_crowded")
    ).alias("pieces")

    def extract_chunks(data: Column) -> Column:
        def add_text(chunk: Column) -> Column:
            return chunk.withField(
                "text",
                data.substr(
                    (chunk["offset"] + 1).cast("int"), chunk["size"].cast("int")
                ),
            )

        return transform("pieces", add_text)

    sources = (
        texts.select(*_TEXT_KEY, "text")
        .join(chunks.groupBy(*_TEXT_KEY).agg(chunk_list), _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
    )
    return sources.select(inline(bind_once(col("text"), extract_chunks))).drop("offset")


def _find_matched_spans(chunks: DataFrame, window: int) -> DataFrame:
    """Return the byte ranges within chunks that are covered by matches of at least ``window`` bytes."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            index = RunLengthIndex(
                shard["text"].to_pylist(), shard["copies"].to_numpy()
            )
            is_long_match = index.matching_statistics() >= window
            starts, ends = (
                np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
            )
            rows = positions_to_rows(index.offsets, starts)
            spans = [
                starts - index.offsets[rows],
                ends + window - 1 - index.offsets[rows],
            ]
            yield pa.record_batch(
                [*(shard[name].to_numpy()[rows] for name in _CHUNK_KEY), *spans],
                names=_CHUNK_SPAN_COLUMNS,
            )

    return (
        chunks.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_spans, _bigint_schema(_CHUNK_SPAN_COLUMNS))
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup chunks sorted by anchor into shards, flushing at the first anchor boundary once a shard is full."""
    buffer, buffered_bytes, last_anchor = [], 0, None
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        run_starts = np.flatnonzero(is_run_start(anchors))
        slice_start = 0
        run_sizes = np.add.reduceat(batch["size"].to_numpy() + 1, run_starts)
        for run_start, anchor, run_size in zip(
            run_starts.tolist(), anchors[run_starts].tolist(), run_sizes.tolist()
        ):
            if buffered_bytes >= _SHARD_BYTES and anchor != last_anchor:
                yield pa.Table.from_batches([*buffer, batch[slice_start:run_start]])
                buffer = []
                buffered_bytes = 0
                slice_start = run_start
            buffered_bytes = buffered_bytes + run_size
            last_anchor = anchor
        buffer.append(batch[slice_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _bigint_schema(names: list[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)
