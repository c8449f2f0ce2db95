"""Read and write CSV tables with a lossless round trip."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sleetmart.storage.files import Folder

# Fields may contain newlines, so the files are not splittable. This caps the rows that one task must read.
MAX_ROWS_PER_FILE = 500_000

# Quotes are escaped by doubling (RFC 4180), nulls are empty fields, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Write CSV files with headers, overwriting any previous export in the folder."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(folder.claim().path)


def read_csv(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on any header or value that does not match the schema."""
    reader = folder.spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(folder.path, multiLine=True, enforceSchema=False, mode="FAILFAST")
