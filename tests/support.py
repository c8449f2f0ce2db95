"""Helpers for running Spark in tests and comparing its results with reference SQL."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from sleetmart.definitions import build_query
from sleetmart.operators.checkpoints import create_small_dataframe
from sleetmart.session import build_session
from sleetmart.sources.schemas import SOURCE_SCHEMAS


def start_session(temp_dir: Path) -> SparkSession:
    """Start a local session with one retry per task and a DST time zone. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
    }
    spark = build_session("local[*,2]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def evaluate(
    spark: SparkSession,
    func: Callable[[Column], Column],
    inputs: Iterable,
    dtype: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    df = create_small_dataframe(spark, [(value,) for value in inputs], f"value {dtype}")
    return dict(df.select("value", func(col("value"))).collect())


def data_folder(scale: str) -> str:
    """Return the raw table directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the raw tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def expected_rows(name: str, data_dir: str) -> pa.Table:
    """Return the result of the named reference SQL query on the tables in ``data_dir``."""
    return run_sql(build_query(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = [(field.name, field.type) for field in expected.schema]
    assert [
        (field.name, field.type) for field in actual.schema
    ] == columns, f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    floats_last = sorted(columns, key=lambda column: pa.types.is_floating(column[1]))
    sort_keys = [(name, "ascending") for name, _ in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, data_type in columns:
        if pa.types.is_floating(data_type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            actual_vals, expected_vals = (
                table[name].fill_null(0).to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_vals,
                expected_vals,
                rtol=1e-9,
                atol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
