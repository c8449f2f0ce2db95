"""Intermediate tables materialised in the cluster's shared storage, so they survive executor loss."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from sleetmart.session import session_settings
from sleetmart.storage.files import Folder, output_folder

# Shuffle files are not needed once the table is written, so clean them up without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Defaults to a new folder, kept while results may depend on it."""
    folder = folder or output_folder(df.sparkSession)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


class ScratchSpace(AbstractContextManager):
    """Context manager that stores temporary tables in a new folder and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = output_folder(spark)
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a new temporary table and read it back."""
        self._tables += 1
        return store(df, self._folder / f"table-{self._tables}")

    def __exit__(self, *exc_info) -> None:
        file_system, path = self._folder.resolve()
        file_system.delete(path, True)
