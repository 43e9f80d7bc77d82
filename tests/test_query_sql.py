"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, get_data_dir, run_sql
from tests.support import started_ahead
from voxelgrove.queries.catalogue import discover_queries
from voxelgrove.sources.tables import SCHEMAS

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    """Create a data directory in which every table except ``model_nodes`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = pq.read_table(Path(get_data_dir("sf0.001")) / f"{name}.parquet")
        pq.write_table(
            table if name == "model_nodes" else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder_of(empty_folder):
    return lambda dataset: empty_folder if dataset == "empty" else get_data_dir(dataset)


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folder_of(tables)).toArrow()

    with started_ahead(request, run_query, "name", "tables") as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folder_of, name, tables):
    expected = run_sql(STATEMENTS[name], folder_of(tables))
    assert_same_rows(results[name, tables].result(), expected)
