"""Run NumPy code over a text column in small blocks, so that task memory does not grow with input size."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sleetmart.llm.arrays import slice_by_weight

BLOCK_BYTES = 256 * 1024
ARROW_BATCH_BYTES = 4 * 1024 * 1024

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Added to each row's text size, so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 256


def encode_utf8(text: str | Column = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string").cast("binary"), lit(b""))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Split batches with a binary ``text`` column into blocks of whole rows, yielding ``(texts, block)`` pairs."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            block_bytes,
        ):
            block = batch[row_slice]
            yield block["text"].to_pylist(), block


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python for the rest of the session, unless a limit is already set.

    A default batch of documents takes tens of megabytes, and the JVM and the Python worker hold several copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def map_texts(
    df: DataFrame, transform: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a capped batch size over rows that contain full texts."""
    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(transform, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def apply_text_udf(
    func: Callable[[list[bytes]], Mapping[str, object]],
    schema: str,
    texts: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a struct column from binary texts. ``func`` maps a block of texts to one array per ``schema`` field."""
    limit_arrow_batches(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_blocks(column: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": column})], block_bytes)
        results = [
            pa.record_batch(func(block), schema=arrow_schema).to_struct_array()
            for block, _ in blocks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic, or the optimiser inlines it into any filter on its result and runs it twice.
    return arrow_udf(process_blocks, return_type).asNondeterministic()(texts)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with its class definitions, which a plain broadcast omits."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce__(self):
        return pickle.loads, (bytes(self),)
