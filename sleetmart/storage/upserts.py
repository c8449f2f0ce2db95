"""Upserts and deletes on plain Parquet, with write cost proportional to the change rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sleetmart.operators.rows import first_row_per_group
from sleetmart.storage.files import Folder
from sleetmart.storage.segments import SegmentLog

IS_DELETED = "is_deleted"


class UpsertTable(SegmentLog):
    """A merge-on-read table backed by a change log. Reads and compaction keep only the latest version of each key."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(folder, f"{schema}, {IS_DELETED} boolean", order or keys)
        self.keys = list(keys)

    def upsert(self, version: int, changes: DataFrame) -> None:
        """Upsert rows by key, treating rows with ``is_deleted`` set as deletes.

        Idempotent per version, so a restarted stream can safely replay a batch.
        """
        self.add(
            version,
            (
                changes
                if IS_DELETED in changes.columns
                else changes.withColumn(IS_DELETED, lit(False))
            ),
        )

    def read(self) -> DataFrame:
        """Return the current snapshot. The oldest segment, usually the largest, is only filtered, never aggregated."""
        segments = self.segments()
        return self._changed(
            _drop_deleted_rows(self.scan(segments[:1])), self.scan(segments[1:])
        )

    def applied_to(self, base_df: DataFrame) -> DataFrame:
        """Apply all logged changes to ``base_df``, which must have the same columns as this table."""
        return self._changed(base_df, self.scan(self.segments()))

    def _changed(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes, self.keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            _drop_deleted_rows(self._condensed(changes, is_whole_log=False))
        )

    def _condensed(self, rows: DataFrame, is_whole_log: bool) -> DataFrame:
        latest_df = first_row_per_group(rows, self.keys, -col("version"))
        return latest_df.filter(~col(IS_DELETED)) if is_whole_log else latest_df


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col(IS_DELETED)).drop(IS_DELETED, "version")
