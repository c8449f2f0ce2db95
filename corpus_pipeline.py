"""Build a training mix from raw documents: language filtering, exact and near deduplication, decontamination, mixing.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last filter rows and preserve the input schema, including any extra columns. Empty input produces empty output, and
long texts are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from sleetmart.llm.decontamination import find_contamination
from sleetmart.llm.exact_duplicates import ExactDeduplicator
from sleetmart.llm.language import identify_languages, train_language_model
from sleetmart.llm.mixing import mix_sources, explode_copies, word_count
from sleetmart.llm.near_duplicates import drop_near_duplicates
from sleetmart.llm.queries import MIX_CONFIG, read_table
from sleetmart.storage.staging import output_tables

# Scores below this threshold indicate no dominant language. An even mix of two languages still passes.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts with no letters.

    The model is trained on rows labelled with ``lang``; if there are none, every document is dropped.
    Duplicate rows get the same result.
    """
    scored_df = identify_languages(_pack_documents(docs), train_language_model(docs))
    return _unpack_documents(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id even if rows repeat. Null text is treated as empty."""
    return ExactDeduplicator.of_frame(docs).catch_up().kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by five-word shingle similarity of at least 0.8.

    Texts with no words are always kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item.

    Null texts are kept. Duplicate rows get the same result.
    """
    flagged_df = find_contamination(
        _pack_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_documents(flagged_df.filter(~col("contaminated")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. A null source is its own group, and a null text has size 0.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``copy_no``, overwriting any columns with those names.
    """
    return explode_copies(mix_sources(docs, size=word_count(), **MIX_CONFIG))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing a Parquet table named after each stage to ``output``.

    ``output`` defaults to a new directory. Rerunning with the same directory resumes after the last completed stage.
    """
    tables = output_tables(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (
            tables[name]
            if name in tables
            else tables.replace(name, stage(spark, docs, sf_dir))
        )
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack the rest of the row into a struct, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("document"))


def _unpack_documents(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")
