"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import os
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from voxelgrove.sources.tables import SCHEMAS


def get_data_dir(name: str) -> str:
    """Return the path to a sample dataset. Only `odd`, a copy with nulls and duplicate rows, is optional."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not data_dir.is_dir():
        pytest.skip(f"there is no {data_dir}")
    return str(data_dir)


def run_sql(statement: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(statement, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Scalar floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:3] == [], name


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    sortable = pa.table(
        {name: _to_sortable_column(table[name]) for name in table.column_names}
    )
    sort_keys = sorted(
        sortable.column_names,
        key=lambda name: pa.types.is_floating(sortable[name].type),
    )
    return sortable.sort_by([(name, "ascending") for name in sort_keys])


def _to_sortable_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    if pa.types.is_list(column.type):
        return pa.array(
            [_hash_list(row.values) if row.is_valid else None for row in column],
            pa.binary(),
        )
    return column


def _hash_list(values: pa.Array) -> bytes:
    """Hash all elements of a list, treating NaNs as equal to each other and distinct from null."""
    if pa.types.is_string(values.type):
        return sha256(
            repr(values.to_numpy(zero_copy_only=False).tolist()).encode()
        ).digest()
    numbers = values.to_numpy(zero_copy_only=False).astype(np.float64)
    is_null = values.is_null().to_numpy(zero_copy_only=False)
    return sha256(
        np.where(np.isnan(numbers), np.nan, numbers).tobytes() + is_null.tobytes()
    ).digest()
