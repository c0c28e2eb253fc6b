"""Helpers for comparing results."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthstat.runtime import create_small_df


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in data_dir registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def make_training_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Build a training DataFrame from a feature matrix and labels, ranking rows in input order."""
    rows = zip(
        range(1, len(features) + 1), features.astype(float).tolist(), map(float, labels)
    )
    return create_small_df(
        spark, rows, "rank bigint, features array<double>, label double"
    )


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    return np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding error in doubles."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for (name, dtype), actual_values, expected_values in zip(
        _columns(actual), zip(*actual_rows), zip(*expected_rows)
    ):
        if "double" in dtype:
            np.testing.assert_allclose(
                np.array(actual_values, float),
                np.array(expected_values, float),
                1e-10,
                1e-11,
                err_msg=name,
            )
        else:
            assert actual_values == expected_values, name


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )
