"""Reliable checkpoints with observed metrics, and join lookups that are broadcast based on measured size."""

from collections.abc import Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from sleetmart.storage.files import output_folder, shared_folder
from sleetmart.storage.staging import observe_row_count

BROADCAST_LIMIT_SETTING = "spark.sleetmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_WORD_BYTES = 8


class Lookup(NamedTuple):
    """A checkpointed lookup table and the metrics observed while writing it."""

    stored: DataFrame
    is_small: bool
    rows: int
    metrics: dict[str, Any]

    @property
    def table(self) -> DataFrame:
        """The DataFrame with a broadcast or merge join hint, based on measured size rather than Spark's estimate."""
        return self.stored.hint("broadcast" if self.is_small else "merge")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, observation.get


def materialize_parquet(df: DataFrame) -> tuple[DataFrame, int]:
    """Write a DataFrame to Parquet in the shared folder and return the reloaded table and its row count.

    Use this instead of a checkpoint for iterative self-joins. A checkpoint inherits its plan's size estimate, and
    the estimates multiply until planning alone takes minutes. A Parquet table's estimate is just its file size.
    """
    path = output_folder(df.sparkSession).path
    observed, observation = observe_row_count(df)
    observed.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get["rows"]


def build_lookup(df: DataFrame, **metrics: Column) -> Lookup:
    """Checkpoint and measure the side of a join that has few rows per key.

    It is broadcast if its measured size is within ``spark.sleetmart.broadcastBytes``. Otherwise the join
    shuffles, and because this side is now a plain scan, adaptive query execution can split skewed partitions on
    the other side; it cannot do that for a join that reads directly from an aggregation.
    """
    row_bytes_sql = " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    checkpointed, stats = checkpoint_with_metrics(
        df, _rows=count("*"), _bytes=F.sum(expr(row_bytes_sql)), **metrics
    )
    row_count = stats.pop("_rows")
    size_bytes = stats.pop("_bytes") or 0
    return Lookup(
        checkpointed, size_bytes <= broadcast_limit(df.sparkSession), row_count, stats
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _fixed_bytes(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        sizes = [_fixed_bytes(field.dataType) for field in data_type]
        return None if None in sizes else _WORD_BYTES + sum(sizes)
    return (
        None
        if isinstance(data_type, (StringType, BinaryType, ArrayType))
        else _WORD_BYTES
    )


def _bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if (fixed_size := _fixed_bytes(data_type)) is not None:
        return f"{fixed_size}L"
    if isinstance(data_type, StructType):
        size_sql = " + ".join(
            _bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif not isinstance(data_type, ArrayType):
        size_sql = f"octet_length({value_sql})"
    elif (fixed_size := _fixed_bytes(data_type.elementType)) is not None:
        size_sql = f"array_size({value_sql}) * {fixed_size}L"
    else:
        size_sql = f"aggregate({value_sql}, 0L, (total, item) -> total + {_bytes_sql('item', data_type.elementType)})"
    return f"{_WORD_BYTES}L + coalesce({size_sql}, 0)"
