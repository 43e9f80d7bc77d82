"""Evaluate full-size models on held-out records from the sample tables."""

from __future__ import annotations

from collections import Counter
from inspect import signature
from math import sqrt

import pytest

from tests.comparison import get_data_dir, run_sql
from voxelgrove.queries.sql_parts import TEST_RECORDS, TRAIN_RECORDS


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


def with_query_result(query_name: str):
    """Parametrize a test so it receives the named query's `result` and `output` folder."""
    return pytest.mark.parametrize("name", [query_name])


@pytest.fixture
def output(outputs, name):
    return outputs / name


def fetch_rows(statement, folder):
    return [tuple(row.values()) for row in run_sql(statement, folder).to_pylist()]


@pytest.fixture(scope="module")
def test_labels(folder):
    return {
        row[:2]: row[2]
        for row in fetch_rows(
            f"SELECT file_name, line_no, label FROM {TEST_RECORDS}", folder
        )
    }


@pytest.fixture(scope="module")
def train_labels(folder):
    """Return `(scan_id, label)` for every training record."""
    return fetch_rows(f"SELECT scan_id, label FROM {TRAIN_RECORDS}", folder)


def f1(*counts) -> float:
    tp = sum(row.tp for row in counts)
    n_errors = sum(row.fp + row.fn for row in counts)
    return 2 * tp / (2 * tp + n_errors)


def compute_f1(scored_rows, prediction_col: str) -> float:
    confusion = Counter((row.label, row[prediction_col]) for row in scored_rows)
    return (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    )


def assert_counts_match_labels(counts, labels) -> None:
    for row in counts:
        assert row.n == row.tn + row.fp + row.fn + row.tp == len(labels)
        assert row.n_foreground == row.fn + row.tp == sum(labels)


def assert_ensemble_quality(counts, labels) -> None:
    by_model = {row.model: row for row in counts}
    assert sorted(row.model for row in counts) == ["BT1", "BT2", "RF1", "VOTE"]
    assert_counts_match_labels(counts, labels)
    assert all(f1(row) >= 0.7 for row in counts)
    assert all(
        by_model["VOTE"].tp <= row.tp and by_model["VOTE"].fp <= row.fp
        for row in counts
    )


def assert_one_row_per_record(scored_rows, labels) -> None:
    assert (
        len(scored_rows) == len(labels)
        and {(row.file_name, row.line_no): row.label for row in scored_rows} == labels
    )
