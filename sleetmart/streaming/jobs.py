"""Shared infrastructure for streaming jobs: input directories, checkpointing and full-table replay.

Reports can arrive months late and must still be counted, so no job uses a watermark. Instead, jobs use Spark's state
store only for state bounded by the station inventory and the calendar, and store unbounded state in Parquet.
"""

from abc import ABC, abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, lit, pmod, unix_date, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sleetmart.concurrency import run_concurrently
from sleetmart.mart import DerivedMart
from sleetmart.operators.checkpoints import Lookup
from sleetmart.session import session_settings
from sleetmart.settings import DEFAULT_RULES, Rules
from sleetmart.sources.schemas import SOURCE_SCHEMAS
from sleetmart.sources.tables import Sources
from sleetmart.storage.files import Folder, output_folder
from sleetmart.storage.segments import SegmentLog

MAX_BYTES_PER_BATCH = 256 * 1024**3
REPLAY_WAVES = 3
PARTITIONS_SETTING = "spark.sleetmart.stream.partitions"

# State with one row per station or hour needs few partitions, and each partition writes files in every micro-batch.
SMALL_STATE_PARTITIONS = 4


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from input directories and incrementally update one table.

    All job data is stored under ``<output>/<name>``, so a new instance on the same folder resumes the job.
    ``sources`` provides the static reference data: the station inventory and the file that defines the hours.
    To match a mart's results, the job must use that mart's ``rules``.
    """

    name: str
    inputs: tuple[str, ...]

    def __init__(
        self, sources: Sources, output: str | None = None, rules: Rules = DEFAULT_RULES
    ):
        self.spark = sources.spark
        self.rules = rules
        self.known = DerivedMart(sources, rules)
        self.home = output_folder(self.spark, output) / self.name

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table for all data processed so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream and configure its sink."""

    def inbox(self, table_name: str) -> Folder:
        """Return the input directory for a raw table. It is scanned recursively for new files."""
        return self.home / "inbox" / table_name

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        writer = self._checkpointed_writer.trigger(**trigger)
        partitions = self.spark.conf.get(PARTITIONS_SETTING, None) or self._partitions()
        with session_settings(
            self.spark,
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {},
        ):
            return writer.start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def replay(self, waves: int = REPLAY_WAVES) -> DataFrame:
        """Replay the full source tables through the job and return its output table.

        Rows are hash-partitioned into ``waves`` groups regardless of event time, and the job restarts between groups.
        An interrupted replay resumes where it left off when called again with the same output folder.
        """
        staging_dir = self.home / "holding"

        def stage_table(table_name: str) -> None:
            if not (staging_dir / table_name / "_SUCCESS").exists():
                staged_df = self.known.sources[table_name].withColumn(
                    "wave", pmod(xxhash64("row_id"), lit(waves))
                )
                writer = staged_df.write.mode("overwrite").option(
                    "partitionOverwriteMode", "static"
                )
                writer.partitionBy("wave").parquet(
                    (staging_dir / table_name).claim().path
                )

        # Allow one open file writer per wave so that tasks do not have to sort by the partition column.
        with session_settings(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": str(waves + 1)}
        ):
            run_concurrently(
                self.spark,
                lambda: self._checkpointed_writer,
                *(partial(stage_table, name) for name in self.inputs),
            )
        pending_waves = {
            name
            for table_name in self.inputs
            for name in (staging_dir / table_name).names()
            if name.startswith("wave=")
        }
        for wave in sorted(pending_waves):
            for table_name in self.inputs:
                if (wave_dir := staging_dir / table_name / wave).exists():
                    wave_dir.move_to(self.inbox(table_name) / wave.replace("=", "-"))
            self.catch_up()
        if not pending_waves:
            self.catch_up()
        return self.table()

    def _partitions(self) -> int | None:
        """Return the shuffle partition count, or None for the session default. ``PARTITIONS_SETTING`` overrides it."""
        return None

    @cached_property
    def _checkpointed_writer(self) -> DataStreamWriter:
        return self._writer().option(
            "checkpointLocation", (self.home / "checkpoint").path
        )

    def _arrivals(self, table_name: str) -> DataFrame:
        self.inbox(table_name).create()
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
        )
        return reader.schema(SOURCE_SCHEMAS[table_name]).parquet(
            self.inbox(table_name).path
        )


class BatchLog(SegmentLog):
    """Log of each micro-batch's rows, sorted by the date of ``observed_at`` to enable data skipping."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, f"{schema}, day_no int", order=["day_no"])

    def extend(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Append a micro-batch and return all logged rows for the affected days, with their ``batch`` ID."""
        observation = Observation()
        dated_df = batch_df.withColumn(
            "day_no", unix_date(col("observed_at").cast("date"))
        )
        self.add(
            batch_id, dated_df.observe(observation, collect_set("day_no").alias("days"))
        )

        affected_days = ", ".join(map(str, observation.get["days"]))
        log_df = self.scan(self.segments()).withColumnRenamed("version", "batch")
        return log_df.filter(
            f"day_no IN ({affected_days})" if affected_days else "false"
        ).drop("day_no")


def small_state_partitions(lookup: Lookup) -> int | None:
    """Return the partition count for a small-state job, or None if its lookup is too large for a broadcast join."""
    return SMALL_STATE_PARTITIONS if lookup.is_small else None
