"""Named Parquet staging tables for passing data between jobs."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from sleetmart.storage.files import Folder, output_folder

log = logging.getLogger(__name__)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation whose ``rows`` metric holds the row count after a write."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


class TableFolder:
    """A folder of Parquet tables, each in a subfolder named after it. Other contents are left untouched."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._schemas: dict[str, StructType] = {}

    def __contains__(self, name: str) -> bool:
        return (self.folder / name / "_SUCCESS").exists()

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.folder.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        df = reader.parquet((self.folder / name).path)
        self._schemas[name] = df.schema
        return df

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named table with ``df`` and return the stored table."""
        self._write(name, df, "overwrite")
        self._schemas[name] = df.schema
        return self[name]

    def append(self, name: str, df: DataFrame) -> int:
        """Append ``df`` to the named table and return the number of rows written."""
        return self._write(name, df.select(*self[name].columns), "append")

    def _write(self, name: str, df: DataFrame, mode: str) -> int:
        df, observation = observe_row_count(df)
        df.write.mode(mode).parquet((self.folder / name).claim().path)
        row_count = observation.get["rows"]
        log.info("Wrote %d rows to %s", row_count, self.folder / name)
        return row_count


def output_tables(spark: SparkSession, path: str | None = None) -> TableFolder:
    """Return a job's output tables, located at ``path`` or else in a unique subfolder of the shared folder."""
    return TableFolder(output_folder(spark, path))
