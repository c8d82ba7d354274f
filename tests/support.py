"""Helpers for comparing results, inspecting query plans and injecting job failures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from lintel.sources.versions import VersionedFolder


def get_data_dir(name: str) -> str:
    """Return the directory of a test dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted by every field with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def values(df: DataFrame, column: str, order_by: str = "id") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [value for _, value in collect_sorted_tuples(df, order_by, column)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_quantile_bounds(
    samples: np.ndarray, p: float, tolerance: float = 0.001
) -> tuple[float, float]:
    """Return the lower and upper bounds of quantile ``p`` for a rank error of ``tolerance``."""
    sorted_samples = np.sort(samples)
    rank = (len(sorted_samples) - 1) * p
    max_rank_error = tolerance * len(sorted_samples)
    low, high = np.clip(
        [np.floor(rank - max_rank_error), np.ceil(rank + max_rank_error)],
        0,
        len(sorted_samples) - 1,
    )
    return sorted_samples[int(low)], sorted_samples[int(high)]


def assert_within_rank_error(estimate: float, samples: np.ndarray, p: float) -> None:
    low, high = get_quantile_bounds(samples, p)
    assert low <= estimate <= high, (low, estimate, high)


@contextmanager
def fail_before_publishing(output: str) -> Iterator[None]:
    """Inject a failure between writing and publishing ``output`` and assert the block raises it."""
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder, version):
        if folder.location.endswith(f"/{output}"):
            raise RuntimeError("stopped by the test")
        original_publish(folder, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedFolder, "publish", publish_or_fail)
        yield
