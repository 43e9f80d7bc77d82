"""Tests for tables maintained through incremental batch upserts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import raise_error

from tests.support import NAN, timestamp_at_minute, create_df, collect_sorted
from voxelgrove.operators.traces import filter_painted
from voxelgrove.operators.voting import latest_predictions
from voxelgrove.plans.current_tables import prediction_table, trace_table
from voxelgrove.sources.commits import UpsertTable


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    rng = random.Random(1)
    predictions = [
        (
            rng.randrange(30),
            rng.choice(["RF1", "BT1", "bt1"]),
            rng.choice([0.0, 1.0, NAN]),
            timestamp_at_minute(rng.randrange(4)),
        )
        for _ in range(400)
    ]
    table = prediction_table(spark, str(tmp_path))
    assert collect_sorted(table.read()) == []
    for batch_no in [*range(9), 0, 4]:
        table.merge(create_df(spark, predictions[batch_no::9], "stored_predictions"))
    assert collect_sorted(table.read()) == collect_sorted(
        latest_predictions(create_df(spark, predictions, "stored_predictions"))
    )
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 4
    assert table.superseded() == [
        f"{tmp_path}/rows/commit={commit_no}" for commit_no in range(1, 9)
    ]


def test_active_commit_dirs_grow_logarithmically_with_batch_count(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint", lambda df: df.distinct(), ["id"], fan_in=2
    )
    for n_batches in range(1, 12):
        table.merge(spark.range(n_batches - 1, n_batches, numPartitions=1))
        assert (
            len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()})
            == n_batches.bit_count()
        )
    assert collect_sorted(table.read()) == [(row_id,) for row_id in range(11)]


def test_late_arriving_older_mark_does_not_restore_erased_voxel(spark, tmp_path):
    table = trace_table(spark, str(tmp_path))
    for batch in (
        [(1, 0, 1), (9, 1, 0)],
        [(2, 0, 0), (3, 2, 1)],
        [(4, 1, 1), (8, 2, 1)],
    ):
        marks = [
            (mark_id, 7, 0, 0, c, label, timestamp_at_minute(0))
            for mark_id, c, label in batch
        ]
        table.merge(create_df(spark, marks, "trace_marks"))
        table.compact()
    assert collect_sorted(filter_painted(table.read()), "c", "mark_id") == [(2, 8)]


def test_failed_merge_preserves_previous_table_state(spark, tmp_path):
    first_df, second_df = (
        create_df(
            spark,
            [(1, "RF1", prediction, timestamp_at_minute(prediction))],
            "stored_predictions",
        )
        for prediction in (0.0, 1.0)
    )
    table = prediction_table(spark, str(tmp_path))
    table.merge(first_df)
    with pytest.raises(Exception, match="stopped on purpose"):
        table.merge(
            second_df,
            notes=lambda latest_df: latest_df.filter(
                raise_error("stopped on purpose").isNull()
            ),
        )
    assert list((tmp_path / "rows" / "commit=2").glob("*.parquet"))

    reopened_table = prediction_table(spark, str(tmp_path))
    assert collect_sorted(reopened_table.read()) == collect_sorted(first_df)
    reopened_table.merge(second_df)
    assert collect_sorted(reopened_table.read()) == collect_sorted(second_df)
