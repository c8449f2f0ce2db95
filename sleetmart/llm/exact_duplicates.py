"""Exact deduplication as a stateful streaming query over Parquet files, using only built-in functions.

State is stored in RocksDB and never expires, so duplicates are detected however late they arrive. For each digest it
holds the id and locator (file and row) of the first document seen, but not its text. When a digest recurs, both texts
are fetched by locator and compared in full, so even a hash collision cannot merge different texts.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sleetmart.llm.blocks import temp_column_name, encode_utf8
from sleetmart.llm.scratch import ScratchSpace, store
from sleetmart.operators.checkpoints import build_lookup
from sleetmart.session import session_settings
from sleetmart.storage.files import output_folder

MAX_BYTES_PER_BATCH = 256 * 1024**3

# If a batch's digest matches span more files than this, scan all files for their texts instead of filtering by path.
MAX_NAMED_FILES = 10_000

_LEDGER_SCHEMA = "doc_id {id}, digest string, locator struct<file: string, row: bigint>, first_id {id}, variant binary"
_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "192",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise RocksDB preallocates several megabytes of disk per partition, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Compute the default digest: SHA-256 as lowercase hex."""
    return sha2(text, 256)


class ExactDeduplicator:
    """Finds exact duplicates among the (``doc_id``, ``text``) rows of the Parquet files that arrive at ``source``.

    Texts of any length are compared byte for byte, with null treated as empty. Among duplicates, the row with the
    largest id is kept. Null ids sort lowest, and ties, such as repeated rows, go to the last by file and row index.
    Other columns are ignored. Source files must not be moved or modified, since the state references their rows.

    State and results are stored in ``home``; a new instance on the same folder resumes and reads only new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        home: str | None = None,
        schema: StructType | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source.rstrip("/")
        self.digest = digest
        self.home = output_folder(spark, home)
        self.schema = schema or spark.read.parquet(source).schema

    @classmethod
    def of_frame(
        cls, docs: DataFrame, digest: Callable[[Column], Column] = sha256
    ) -> "ExactDeduplicator":
        """Create a deduplicator for any DataFrame. Unless it is a plain Parquet scan, it is written to get locators."""
        if (source := _get_parquet_scan_path(docs)) is None:
            staging_dir = output_folder(docs.sparkSession)
            store(docs, staging_dir)
            source = staging_dir.path
        return cls(docs.sparkSession, source, schema=docs.schema, digest=digest)

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self._changes()
            .writeStream.outputMode("update")
            .foreachBatch(self._record_batch)
        )
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_DEFAULTS.items()
        }
        settings["spark.sql.streaming.stateStore.providerClass"] = _STATE_PROVIDER
        with session_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", (self.home / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> "ExactDeduplicator":
        """Process the files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return one deduplication decision per row processed so far; empty if no rows have been processed.

        Columns: ``doc_id``; ``keep_id``; ``group_size``; ``kept``; ``digest``; ``first_id``, the id under which the
        digest was first seen, which later files never change; and ``locator``.
        """
        ledger_df = self._ledger()
        canonical_row = F.max(struct("doc_id", "locator")).alias("keeper")
        groups_df = store(
            ledger_df.groupBy("digest", "variant").agg(
                canonical_row, count("*").alias("group_size")
            )
        )
        is_canonical = col("locator") == col("keeper.locator")
        return ledger_df.join(groups_df, ["digest", "variant"]).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            is_canonical.alias("kept"),
            "digest",
            "first_id",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the processed rows that remain after deduplication, with all their columns."""
        locator_col = temp_column_name()
        file_col = temp_column_name()
        duplicates = build_lookup(
            self.decisions()
            .filter(~col("kept"))
            .select(col("locator").alias(locator_col))
        )
        processed_files = build_lookup(
            self._ledger().select(col("locator.file").alias(file_col)).distinct()
        )
        return (
            self._documents()
            .withColumns(
                {locator_col: _row_locator(), file_col: _row_locator()["file"]}
            )
            .join(processed_files.table, file_col, "left_semi")
            .join(duplicates.table, locator_col, "left_anti")
            .drop(locator_col, file_col)
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _ledger(self) -> DataFrame:
        (ledger_dir := (self.home / "ledger").claim()).create()
        schema = _LEDGER_SCHEMA.format(id=self.schema["doc_id"].dataType.simpleString())
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(ledger_dir.path)
        )

    def _changes(self) -> DataFrame:
        """Union each micro-batch's rows with the state entries they updated. Only state entries have ``copies`` set."""
        # The file stream source only accepts a single file as a glob pattern.
        pattern = (
            re.sub(r"[^/]+$", r"{\g<0>}", self.source)
            if self._is_one_file()
            else self.source
        )
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d"
        )
        digest = self.digest(encode_utf8()).cast("string").alias("digest")
        rows_df = (
            reader.schema(self.schema)
            .parquet(pattern)
            .select("doc_id", digest, _row_locator().alias("locator"))
        )

        timestamped_df = rows_df.withColumn(
            "arrival",
            struct(current_timestamp().alias("batch_time"), "locator", "doc_id"),
        )
        state_df = timestamped_df.groupBy("digest").agg(
            F.min("arrival").alias("first"), count("*").alias("copies")
        )
        state_updates_df = state_df.select(
            "first.doc_id", "digest", "first.locator", "copies"
        )
        return rows_df.unionByName(state_updates_df, allowMissingColumns=True)

    def _is_one_file(self) -> bool:
        file_system, path = output_folder(self.spark, self.source).resolve()
        return file_system.isFile(path)

    def _record_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own ledger directory, overwriting it so that retries are idempotent."""
        with ScratchSpace(self.spark) as scratch:
            batch_df = scratch.store(batch_df)
            state_updates_df = batch_df.filter("copies IS NOT NULL").selectExpr(
                "digest", "doc_id AS first_id", "locator AS first"
            )
            rows_df = scratch.store(
                batch_df.filter("copies IS NULL")
                .drop("copies")
                .join(state_updates_df, "digest")
            )

            # Resolve hash collisions: a text that differs from the first with its digest is keyed by its own bytes.
            variant = when(
                col("text") != col("first_text"), concat(lit(b"+"), "text")
            ).otherwise(lit(b""))
            verified_df = self._with_both_texts(
                rows_df.filter("locator != first"), scratch
            ).withColumn("variant", variant)
            first_seen_df = rows_df.filter("locator = first").withColumn(
                "variant", lit(b"")
            )
            ledger_df = first_seen_df.unionByName(
                verified_df.drop("text", "first_text")
            ).drop("first")
            ledger_df.write.mode("overwrite").parquet(
                ((self.home / "ledger").claim() / f"batch-{batch_id}").path
            )

    def _with_both_texts(
        self, candidates_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        locator_lookup = build_lookup(
            candidates_df.select(
                explode(array("locator", "first")).alias("locator")
            ).distinct()
        )
        files = [
            file
            for (file,) in locator_lookup.stored.select("locator.file")
            .distinct()
            .take(MAX_NAMED_FILES + 1)
        ]
        docs = self._documents()
        if len(files) <= MAX_NAMED_FILES:
            docs = docs.filter(col("_metadata.file_path").isin(files))

        source_texts_df = docs.select(
            _row_locator().alias("locator"), encode_utf8().alias("text")
        )
        texts_df = scratch.store(
            source_texts_df.join(locator_lookup.table, "locator", "left_semi")
        )
        if texts_df.count() != locator_lookup.rows:
            raise FileNotFoundError(
                f"Rows that the state points to are no longer in {self.source}"
            )
        return candidates_df.join(texts_df, "locator").join(
            texts_df.toDF("first", "first_text"), "first"
        )


def _get_parquet_scan_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is an unfiltered Parquet scan whose file listing is unchanged, else None."""
    plan = docs._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    source = plan.relation().location().rootPaths().head().toString()
    rescanned_df = docs.sparkSession.read.schema(docs.schema).parquet(source)
    return source if set(rescanned_df.inputFiles()) == set(docs.inputFiles()) else None


def _row_locator() -> Column:
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
