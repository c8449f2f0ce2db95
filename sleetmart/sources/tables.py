"""Access to the raw source tables for a load."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from sleetmart.sources.schemas import SOURCE_SCHEMAS
from sleetmart.storage.files import Folder


@dataclass(frozen=True)
class Sources:
    """Raw tables stored at ``<folder>/<name>.parquet``, each of which can be overridden with a DataFrame."""

    spark: SparkSession
    folder: str | None = None
    replacements: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.replacements:
            return self.replacements[name]
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            self._location(name).path
        )

    def __contains__(self, name: str) -> bool:
        return name in self.replacements or (
            self.folder is not None and self._location(name).exists()
        )

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return replace(self, replacements={**self.replacements, **tables})

    def with_place_list(self, path: str) -> "Sources":
        """Return a copy that reads neighbourhoods from a CSV file of ID, name, latitude and longitude, with a header."""
        places_df = self.spark.read.csv(
            path, SOURCE_SCHEMAS["gazetteer"], header=True, escape='"', mode="FAILFAST"
        )
        return self.replacing(
            neighbourhood_names=places_df.select("row_id", "place_name"),
            gazetteer=places_df,
        )

    def _location(self, name: str) -> Folder:
        if self.folder is None:
            raise KeyError(f"No source for the table {name}")
        return Folder(self.spark, self.folder) / f"{name}.parquet"
