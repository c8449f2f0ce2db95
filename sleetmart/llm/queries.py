"""Queries that run each operator on a folder of Parquet tables with production settings and return a compact result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from sleetmart.llm.blocks import encode_utf8
from sleetmart.llm.decontamination import find_contamination
from sleetmart.llm.exact_duplicates import ExactDeduplicator
from sleetmart.llm.language import identify_languages, train_language_model
from sleetmart.llm.main_text import extract_main_text
from sleetmart.llm.mixing import mix_sources, word_count
from sleetmart.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from sleetmart.llm.personal_data import (
    CANDIDATE_DETECTOR,
    RULE_DETECTORS,
    find_personal_data,
)
from sleetmart.llm.repeated_passages import remove_repeated_passages
from sleetmart.llm.scratch import store
from sleetmart.llm.spans import total_span_length
from sleetmart.llm.token_counts import count_tokens
from sleetmart.llm.toxicity import score_toxicity, train_toxicity_model
from sleetmart.operators.checkpoints import build_lookup

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3
NEAR_DEDUP_CONFIG = SimilarityConfig(threshold=0.85)
MIX_CONFIG = {"weights": (5, 2, 1), "budget_share": 1.5, "max_passes": 2}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with one of four folds held out."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", in_fold(2, 4).alias("held_out")
    )
    labels = build_lookup(
        read_table(spark, folder, "labels")
        .filter(~in_fold(2, 4))
        .select("doc_id", "toxic")
        .distinct()
    )
    scored = score_toxicity(
        docs, train_toxicity_model(docs.join(labels.table, "doc_id"))
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its minimum id, and whether the document is kept."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), NEAR_DEDUP_CONFIG
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of every web page and its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's main language, using a model trained with one of three folds held out."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(1, 3))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. The default tokenizer is loaded from ``$TOKENIZER_DIR``."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id to keep, which is the group's maximum."""
    decisions = (
        ExactDeduplicator(spark, f"{folder}/documents.parquet").catch_up().decisions()
    )
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule-based spans, and all spans including learned ones."""

    def filter_by_kind(name: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == name)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(rule.name)).cast("bigint").alias(f"n_{rule.name}")
            for rule in RULE_DETECTORS
        ),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != CANDIDATE_DETECTOR.name)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken from each document for a weighted source mix of 1.5 times the corpus size."""
    doc_sizes = store(
        read_table(spark, folder, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    return mix_sources(doc_sizes, size=col("size"), **MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 200 bytes, and hash the remaining bytes."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        octet_length(encode_utf8()).cast("bigint").alias("n_bytes"),
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
