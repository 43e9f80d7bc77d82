"""Tests that jobs return the same results when executors repeatedly lose shuffle output and cached blocks."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, get_data_dir, run_sql
from tests.support import losing_executor_data
from voxelgrove.queries import axons, predictions, scans, scoring
from voxelgrove.runtime import materialize


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            scoring.load_and_predict,
            scoring.LOAD_AND_PREDICT_SQL,
            id="labels in input order",
        ),
        pytest.param(
            predictions.align_by_position,
            predictions.ALIGN_BY_POSITION_SQL,
            id="numbered lines",
        ),
        pytest.param(
            scans.build_labeled_records, scans.BUILD_LABELED_RECORDS_SQL, id="patches"
        ),
        pytest.param(axons.nerve_graph, axons.NERVE_GRAPH_SQL, id="components"),
    ],
)
def test_query_recovers_from_executor_data_loss(spark, query, statement):
    data_dir = get_data_dir("sf0.01")
    with losing_executor_data(spark):
        result = query(spark, data_dir).toArrow()
    assert_same_rows(result, run_sql(statement, data_dir))
