"""Test helpers for comparing Spark results with expected tables."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def to_spark_df(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def to_pandas(df: DataFrame, index: str | list[str] | None = None) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf
        if index is None
        else pdf.set_index(index, verify_integrity=True).sort_index()
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def reference_huber_slope(x: np.ndarray, y: np.ndarray) -> float:
    """Return the midpoint of the slopes that minimize Huber loss, bisecting for each endpoint."""

    def find_endpoint(is_below):
        low, high = -1e4, 1e4
        for _ in range(200):
            mid = (low + high) / 2
            neg_grad = np.sum(x * np.clip(y - mid * x, -10, 10))
            low, high = (mid, high) if is_below(neg_grad) else (low, mid)
        return low

    return (
        find_endpoint(lambda neg_grad: neg_grad > 0)
        + find_endpoint(lambda neg_grad: neg_grad >= 0)
    ) / 2


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot reorder them."""
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
