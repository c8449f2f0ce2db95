"""Near-duplicate detection using LSH banding of SetSketch registers and exact verification on full shingle sets.

1. Deduplicate documents by shingle set into nodes, so a group of exact duplicates costs no more than one document.
2. Bucket nodes by band key. Buckets with the same minimum node (the leader) are merged into one candidate group.
3. Apply prefix filtering to oversized buckets, which usually hold unrelated documents with common boilerplate. Their
   members are re-bucketed by their rarest shingles, of which any two similar sets must share at least one.
4. Split candidate groups into tiles of bounded size. Each tile filters pairs by likelihood estimate, verifies the
   remaining candidates, and emits one edge per node. Nodes that are known to be connected are not compared again.
5. Compute connected components from the edges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sleetmart.llm.arrays import lengths_to_offsets
from sleetmart.llm.blocks import apply_text_udf, temp_column_name, encode_utf8
from sleetmart.llm.scratch import ScratchSpace, store
from sleetmart.llm.setsketch import compute_band_keys, choose_band_width, sketch
from sleetmart.llm.shingle_sets import (
    label_connected_components,
    build_shingle_sets,
    find_similar_pairs,
)
from sleetmart.operators.checkpoints import build_lookup
from sleetmart.operators.components import connected_components

# Fixed per-node overhead added to the shingle count, which limits the number of small sets in a tile.
_NODE_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings. ``crowded_bucket`` and ``chunk_shingles`` never affect the result."""

    threshold: float = 0.8
    shingle_words: int = 5
    crowded_bucket: int = 64
    chunk_shingles: int = 1 << 17

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold still match."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the set of 64-bit hashes of
    all its word shingles; a document with too few words yields a single shingle. Documents match if their Jaccard
    similarity is at least the threshold. ``component_id`` is the minimum id in the connected component, and that
    document is marked ``kept``. There are no false positives, and the false negative rate for a pair exactly at the
    threshold is below one in ten million.

    Null texts and texts without words never match. Duplicate rows are preserved and get identical results. A null id
    is never used as ``component_id`` if the component has a non-null id. Only ``doc_id`` and ``text`` are read.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.store(
            docs.select("doc_id", _lsh_signature_column(config).alias("set")).select(
                "doc_id", "set.*"
            )
        )
        distinct_sets = signatures.filter("n_shingles > 0").groupBy("digest")
        distinct_sets = distinct_sets.agg(
            F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
        )
        nodes = scratch.store(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )

        components = scratch.store(
            connected_components(_SimilarityJoin(config, scratch).links(docs, nodes))
        )
        labelled = scratch.store(
            nodes.join(components, "node", "left").select(
                "digest", "doc_id", "component"
            )
        )
        component_ids = scratch.store(
            labelled.groupBy("component").agg(F.min("doc_id").alias("lowest_id"))
        )
        canonical_ids = labelled.join(component_ids, "component").select(
            "digest", "lowest_id"
        )
        canonical_ids = scratch.store(
            canonical_ids.union(
                labelled.filter("component IS NULL").select("digest", "doc_id")
            )
        )

        component_id = coalesce("lowest_id", "doc_id")
        groups = signatures.join(canonical_ids, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")),
        )
        return store(groups.toDF("doc_id", "n_shingles", "component_id", "kept"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with each group's minimum id, with all columns. Rows sharing an id are kept or dropped together."""
    keep_flags = (
        find_near_duplicate_groups(docs, config)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    join_key = temp_column_name()
    dropped_ids = build_lookup(
        keep_flags.filter("NOT kept").select(col("doc_id").alias(join_key))
    )
    return docs.join(
        dropped_ids.table, col("doc_id").eqNullSafe(col(join_key)), "left_anti"
    )


def _build_sets_and_sketches(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[dict[str, object], list[bytes], np.ndarray]:
    shingles, sizes = build_shingle_sets(texts, shingle_words)
    packed_sets = [
        shingles[start:end].tobytes()
        for start, end in pairwise(lengths_to_offsets(sizes).tolist())
    ]
    metadata = {
        "digest": [xxhash.xxh3_128_digest(packed) for packed in packed_sets],
        "n_shingles": sizes,
    }
    return metadata, packed_sets, sketch(shingles, sizes)


def _lsh_signature_column(config: SimilarityConfig) -> Column:
    band_width = choose_band_width(config.threshold)

    def compute_signatures(texts: Sequence[bytes]) -> dict[str, object]:
        metadata, _, registers = _build_sets_and_sketches(texts, config.shingle_words)
        return {**metadata, "bands": list(compute_band_keys(registers, band_width))}

    return apply_text_udf(
        compute_signatures,
        "digest binary, n_shingles bigint, bands array<bigint>",
        encode_utf8(),
    )


def _shingle_set_column(config: SimilarityConfig) -> Column:
    def compute_sets(texts: Sequence[bytes]) -> dict[str, object]:
        metadata, shingles, registers = _build_sets_and_sketches(
            texts, config.shingle_words
        )
        return {
            **metadata,
            "shingles": shingles,
            "registers": [row.tobytes() for row in registers],
        }

    return apply_text_udf(
        compute_sets,
        "digest binary, n_shingles bigint, shingles binary, registers binary",
        encode_utf8(),
    )


class _SimilarityJoin:
    """Builds verified edges from band keys. Hot keys are only joined to materialized tables, so Spark can split the skew."""

    def __init__(self, config: SimilarityConfig, scratch: ScratchSpace):
        self.similarity = config
        self.store = scratch.store

    def links(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return edges (``one``, ``other``) with the same connected components as the graph of all similar pairs."""
        bucketed = self._with_leaders(
            nodes.select("node", explode("bands").alias("bucket"))
        )
        is_oversized = (col("members") > self.similarity.crowded_bucket).alias(
            "crowded"
        )
        candidates = self.store(
            bucketed.select("leader", "node", is_oversized).distinct()
        )
        sets = self._full_sets(
            docs,
            nodes.join(candidates, "node", "left_semi").select(
                "node", "digest", "doc_id"
            ),
        )

        members = candidates.filter("NOT crowded").select("leader", "node")
        if not candidates.filter("crowded").isEmpty():
            prefix_buckets = self._prefix_buckets(
                sets.join(candidates.filter("crowded"), "node", "left_semi")
            )
            members = members.union(
                self._with_leaders(prefix_buckets).select("leader", "node")
            ).distinct()

        weights = sets.select(
            "node", (col("n_shingles") + _NODE_WEIGHT).alias("weight")
        )
        members = self.store(members.join(weights, "node"))
        edges = self._link_tiles(self._first_tiles(members), sets)
        if not (unresolved := edges.filter("chunks > 2 AND chunk > 0")).isEmpty():
            edges = edges.union(
                self._link_tiles(self._remaining_tiles(unresolved), sets)
            )
        return edges.select(col("node").alias("one"), col("root").alias("other"))

    def _with_leaders(self, bucketed: DataFrame) -> DataFrame:
        """Add each bucket's minimum node and size to its rows, dropping singleton buckets."""
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.min("node").alias("leader"), count("*").alias("members")
        )
        return bucketed.join(self.store(bucket_stats.filter("members > 1")), "bucket")

    def _full_sets(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Recompute shingle sets for candidate nodes only. Sets are larger than their text, so are not stored upfront."""
        nodes = self.store(nodes)
        candidate_ids = build_lookup(nodes.select(col("doc_id").alias("wanted_id")))
        candidates = docs.select("doc_id", "text").join(
            candidate_ids.table, expr("doc_id <=> wanted_id"), "left_semi"
        )
        sets = (
            candidates.select(_shingle_set_column(self.similarity).alias("set"))
            .select("set.*")
            .dropDuplicates(["digest"])
        )
        return self.store(
            sets.join(nodes, "digest").select(
                "node", "n_shingles", "shingles", "registers"
            )
        )

    def _prefix_buckets(self, sets: DataFrame) -> DataFrame:
        """Return ``node`` and ``bucket`` for enough of each set's rarest shingles that any similar set must share one."""

        def unpack_sets(packed_sets: Sequence[bytes]) -> dict[str, object]:
            return {
                "shingles": [np.frombuffer(packed, np.int64) for packed in packed_sets]
            }

        unpacked = apply_text_udf(
            unpack_sets, "shingles array<bigint>", col("shingles")
        )["shingles"]
        sets = sets.withColumn("shingles", unpacked)
        shingles = self.store(
            sets.select("node", "n_shingles", explode("shingles").alias("bucket"))
        )
        shared_shingles = self.store(
            shingles.groupBy("bucket").count().filter("count > 1")
        )
        by_frequency = sort_array(collect_list(struct("count", "bucket")))[
            "bucket"
        ].alias("shingles")
        sorted_sets = (
            shingles.join(shared_shingles, "bucket")
            .groupBy("node", "n_shingles")
            .agg(by_frequency)
        )

        # Similar sets share at least min_overlap shingles, so dropping the last min_overlap - 1 leaves one in the prefix.
        numerator, denominator = self.similarity.exact_threshold.as_integer_ratio()
        min_overlap = expr(f"(n_shingles * {numerator} - 1) DIV {denominator} + 1")
        prefix = F.slice(
            "shingles",
            1,
            greatest(size("shingles") - min_overlap + 1, lit(0)).cast("int"),
        )
        entries = sorted_sets.select(
            "node",
            "n_shingles",
            size("shingles").alias("recurring"),
            posexplode(prefix),
        )
        return self._within_reach(
            entries.selectExpr(
                "node", "n_shingles", "col AS bucket", "recurring - pos AS left"
            )
        )

    def _within_reach(self, entries: DataFrame) -> DataFrame:
        """Apply positional filtering: keep entries whose shingle could be the rarest one shared with a similar set.

        In that case the overlap is at most ``left``, the number of shingles from that position on, which bounds the
        other set's size. Every pair has a smaller set, so a bucket needs a member that could match a set of its own size.
        """
        numerator, denominator = self.similarity.exact_threshold.as_integer_ratio()
        max_match_size = expr(
            f"bigint(left) * {numerator + denominator} DIV {numerator} - n_shingles"
        )
        entries = self.store(entries.withColumn("largest_partner", max_match_size))
        smaller_sets = entries.filter("largest_partner >= n_shingles").groupBy("bucket")
        bounds = self.store(
            smaller_sets.agg(
                F.min("n_shingles").alias("least"),
                F.max("largest_partner").alias("most"),
            )
        )
        candidates = entries.join(bounds, "bucket").filter(
            "largest_partner >= least AND n_shingles <= most"
        )
        return self.store(candidates.select("node", "bucket"))

    def _chunks(self, weight: Column) -> Column:
        return ceil(coalesce(F.sum(weight), lit(0)) / self.similarity.chunk_shingles)

    def _first_tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each candidate group into chunks, and pair chunk 0 with each of the others."""
        chunk_counts = self.store(
            members.groupBy("leader").agg(self._chunks(col("weight")).alias("chunks"))
        )
        chunked = members.join(chunk_counts, "leader").withColumn(
            "chunk", pmod(xxhash64("leader", "node"), "chunks")
        )
        tiles = expr(
            "IF(chunk = 0, sequence(1L, greatest(chunks - 1, 1)), array(chunk))"
        )
        return chunked.withColumns({"tile": explode(tiles), "side": lit(0)})

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Pair non-core chunks with each other and with core chunks. Core nodes are already connected to each other."""
        n_outer = self._chunks(when(~col("in_core"), col("weight")))
        n_core = self._chunks(when(col("in_core"), col("weight")))
        chunk_counts = members.groupBy("leader").agg(
            n_outer.alias("outer_chunks"), (n_outer + n_core).alias("chunks")
        )
        node_hash = xxhash64("leader", "node")
        core_chunk = col("outer_chunks") + pmod(
            node_hash, col("chunks") - col("outer_chunks")
        )
        return (
            members.drop("chunks")
            .join(self.store(chunk_counts.filter("outer_chunks > 0")), "leader")
            .withColumn(
                "chunk",
                when(col("in_core"), core_chunk).otherwise(
                    pmod(node_hash, "outer_chunks")
                ),
            )
            .withColumn(
                "partner",
                explode(expr("sequence(0L, IF(in_core, outer_chunks, chunks) - 1)")),
            )
            .withColumn(
                "tile",
                expr("least(chunk, partner) * chunks + greatest(chunk, partner)"),
            )
            .withColumn("side", expr("int(sign(chunk - partner))"))
        )

    def _link_tiles(self, tiled: DataFrame, sets: DataFrame) -> DataFrame:
        """Label each row with its component's ``root`` in its tile. Rows with the same non-zero ``side`` are not compared.

        ``in_core`` marks nodes connected to the largest component formed by chunk 0 alone, which is the same in
        every tile containing that chunk.
        """
        threshold = self.similarity.exact_threshold
        passthrough_cols = ["leader", "node", "weight", "chunk", "chunks"]

        def label_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("chunk", "ascending"), ("node", "ascending")])
            nodes, chunks, sides, sizes = (
                tile[name].to_numpy()
                for name in ("node", "chunk", "side", "n_shingles")
            )
            shingles = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
            registers = np.frombuffer(
                b"".join(tile["registers"].to_pylist()), np.uint16
            ).reshape(len(nodes), -1)
            candidate_mask = np.triu(np.multiply.outer(sides, sides) <= 0, 1)
            src, dst = find_similar_pairs(
                shingles, sizes, registers, candidate_mask, threshold
            )

            roots = label_connected_components(len(nodes), src, dst)
            in_first_chunk = chunks[dst] == 0
            core_root = np.bincount(
                label_connected_components(
                    len(nodes), src[in_first_chunk], dst[in_first_chunk]
                )
            ).argmax()
            in_core = (roots == roots[core_root]) & (chunks[core_root] == 0)
            return pa.table(
                {name: tile[name] for name in passthrough_cols}
                | {"root": nodes[roots], "in_core": in_core}
            )

        schema = (
            ", ".join(f"{name} bigint" for name in [*passthrough_cols, "root"])
            + ", in_core boolean"
        )
        tiles = (
            tiled.select(*passthrough_cols, "tile", "side")
            .join(sets, "node")
            .groupBy("leader", "tile")
        )
        return self.store(tiles.applyInArrow(label_tile, schema))
