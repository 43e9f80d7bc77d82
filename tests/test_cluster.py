"""Test queries that write intermediate files on a simulated cluster whose scratch directory is a shared mount."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.small_tables import N_RECORDS, write_small_tables
from tests.support import as_cluster
from tests.test_query_sql import QUERIES, STATEMENTS
from voxelgrove.queries import axons, records


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_small_tables(spark, tmp_path_factory.mktemp("tables"))


@pytest.fixture(autouse=True)
def cluster(spark):
    with as_cluster(spark):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "accuracy",
        "align_by_position",
        "classify_scans",
        "assign_row_ids",
        "confusion_matrix",
        "build_labeled_records",
        "axon_lengths",
        "ensemble_vote",
        "export_axon_trees",
        "evaluate_saved_models",
        "ingest_records",
        "ingest_scans",
        "filter_by_label",
        "load_models",
        "load_and_predict",
        "nerve_graph",
        "nerve_nodes",
        "predict_unlabeled",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_sql(STATEMENTS[name], folder)
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, folder).toArrow(), expected)


def test_auto_trace_matches_manually_traced_axon(spark, folder):
    assert_matches_sql(
        axons.auto_trace_axons(spark, folder), axons.AXON_LENGTHS_SQL, folder
    )


def test_training_sets_augment_foreground_records_eightfold(spark, folder):
    assert (
        records.prepare_training_sets(spark, folder).filter("label = 1").count()
        == 8 * N_RECORDS // 2
    )
