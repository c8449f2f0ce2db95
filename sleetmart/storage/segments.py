"""An append-only Parquet log with size-tiered segment compaction to keep reads and writes cheap."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sleetmart.operators.checkpoints import create_small_dataframe
from sleetmart.storage.files import Folder
from sleetmart.storage.staging import observe_row_count

MAX_SEGMENTS = 8

_COMMIT_MARKER_PREFIX = "_committed-"


class Segment(NamedTuple):
    """The inclusive version range and row count of a segment folder."""

    first: int
    last: int
    rows: int


class SegmentLog:
    """A single-writer log of rows appended with increasing version numbers, each version exactly once.

    A segment is visible only once its commit marker exists, so a job can safely fail at any point. Segments are sorted
    by ``order``, which lets filters on those columns skip most row groups. A compacted segment supersedes its inputs,
    which are no longer read but stay on disk because a running query may still be using them.
    """

    def __init__(self, folder: Folder, schema: str, order: Sequence[str]):
        self.folder = folder
        self.schema = f"{schema}, version bigint"
        self.order = list(order)

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first."""
        active = []
        for segment in sorted(
            self._committed(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def superseded(self) -> list[Folder]:
        """Return superseded segment folders and commit markers, which can be deleted once earlier queries finish."""
        obsolete = sorted(set(self._committed()) - set(self.segments()))
        return [
            path
            for segment in obsolete
            for path in (
                self.location(segment),
                self.folder / _commit_marker_name(segment),
            )
        ]

    def next_version(self) -> int:
        """Return the lowest version that can still be appended."""
        return max((segment.last + 1 for segment in self.segments()), default=0)

    def location(self, segment: Segment) -> Folder:
        """Return the folder containing a segment's data files."""
        return self.folder / f"versions-{segment.first}-{segment.last}"

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read all rows of the given segments, including the ``version`` column."""
        if paths := [
            self.location(segment).path for segment in segments if segment.rows
        ]:
            return self.folder.spark.read.schema(self.schema).parquet(*paths)
        return create_small_dataframe(self.folder.spark, [], self.schema)

    def add(self, version: int, rows: DataFrame) -> None:
        """Append rows as a new segment. Replaying a committed version leaves the log unchanged."""
        if version < self.next_version():
            # Use a noop write, because a restarted stream commits its state only when the batch is consumed.
            rows.write.format("noop").mode("append").save()
            return
        self._write(
            version, version, rows.withColumn("version", lit(version).cast("bigint"))
        )
        if len(segments := self.segments()) > MAX_SEGMENTS:
            self._merge_tail(segments)

    def _committed(self) -> list[Segment]:
        names = (
            name.removeprefix(_COMMIT_MARKER_PREFIX)
            for name in self.folder.names()
            if name.startswith(_COMMIT_MARKER_PREFIX)
        )
        return [Segment(*map(int, name.split("-"))) for name in names]

    def _merge_tail(self, segments: list[Segment]) -> None:
        """Compact from the first segment no larger than all later ones combined, which limits write amplification."""
        sizes = [segment.rows for segment in segments]
        start = next(
            (
                index
                for index, size in enumerate(sizes[:-1])
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if start is not None:
            compacted_df = self._condensed(
                self.scan(segments[start:]), is_whole_log=start == 0
            )
            self._write(
                segments[start].first,
                segments[-1].last,
                compacted_df.repartitionByRange(*self.order),
            )

    def _condensed(self, rows: DataFrame, is_whole_log: bool) -> DataFrame:
        """Return the rows to retain during compaction. By default, all rows are retained."""
        return rows

    def _write(self, first_version: int, last_version: int, rows: DataFrame) -> None:
        columns = StructType.fromDDL(self.schema).names
        rows, observation = observe_row_count(
            rows.select(*columns).sortWithinPartitions(self.order)
        )
        self.folder.claim()
        rows.write.mode("overwrite").parquet(
            self.location(Segment(first_version, last_version, 0)).path
        )
        self.folder.mark(
            _commit_marker_name(
                Segment(first_version, last_version, observation.get["rows"])
            )
        )


def _commit_marker_name(segment: Segment) -> str:
    return _COMMIT_MARKER_PREFIX + "-".join(map(str, segment))
