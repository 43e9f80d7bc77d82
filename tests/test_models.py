"""Tests for fitting, saving and loading models."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    SMALL_PATCH,
    create_df,
    random_ensemble,
    collect_sorted,
    generate_small_records,
)
from voxelgrove.errors import ModelError
from voxelgrove.models.store import ModelStore
from voxelgrove.operators.features import feature_vectors
from voxelgrove.operators.sampling import random_split
from voxelgrove.runtime import materialize

KEY_COLUMNS = ["row_id"]
SCORE_COLUMNS = ["rf1_score", "bt1_score", "bt2_score", "rf1", "bt1", "bt2"]

# Every seventh label is flipped, so that leaves are impure and the trees disagree.
NOISY_RECORDS = [
    (voxels, label ^ (index % 7 == 0))
    for index, (voxels, label) in enumerate(generate_small_records(600, seed=1))
]


@pytest.fixture(scope="module")
def records(spark):
    return create_df(
        spark,
        [(row_id, None, *record) for row_id, record in enumerate(NOISY_RECORDS)],
        "patches",
    )


@pytest.fixture(scope="module")
def examples(records):
    return materialize(feature_vectors(records, SMALL_PATCH))


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_external_node_table_loads_only_with_contiguous_tree_numbers(spark, tmp_path):
    forest_df = create_df(spark, random_ensemble(27, seed=3), "model_nodes").filter(
        "model = 'RF1'"
    )
    forest_df.write.parquet(str(tmp_path / "whole" / "RF1"))
    forest_df.filter("tree_no != 1").write.parquet(str(tmp_path / "holed" / "RF1"))
    assert collect_sorted(
        ModelStore(spark, str(tmp_path / "whole")).load(["RF1"], SMALL_PATCH)
    ) == collect_sorted(forest_df)
    with pytest.raises(ModelError, match="trees"):
        ModelStore(spark, str(tmp_path / "holed")).load(["RF1"])
