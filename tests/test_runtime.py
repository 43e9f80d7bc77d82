"""Tests for shared scratch storage, broadcast size checks and skew-resistant joins."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_timestamp, spark_partition_id, when

from tests.comparison import assert_matches_sql, get_data_dir
from tests.support import physical_plan, collect_sorted, session_settings
from voxelgrove import runtime
from voxelgrove.operators.joins import lookup_join, salted_join
from voxelgrove.queries import records, scans
from voxelgrove.session import start_session
from voxelgrove.sources.storage import Location
from voxelgrove.sources.tables import read_table


def make_mock_session(spark, master: str, conf: dict[str, str]):
    """Return a mock session with no checkpoint directory and a list recording paths passed to ``setCheckpointDir``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    context.applicationId, context.defaultParallelism = "application", 4
    session = SimpleNamespace(
        sparkContext=context,
        conf=conf,
        range=spark.range,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    return session, checkpoint_dirs


def with_remote_disks(spark, session, n_local_tasks: int):
    """Patch the mock session so the driver sees files from only the first ``n_local_tasks`` tasks."""
    session.range = lambda *_, **__: spark.range(
        0, n_local_tasks, numPartitions=n_local_tasks
    )
    return session


def test_session_tuning_preserves_user_config(spark):
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "1024"
    with session_settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": "77"}):
        assert (
            start_session().conf.get("spark.sql.parquet.columnarReaderBatchSize")
            == "77"
        )


def test_read_table_supports_predicate_pushdown_and_column_pruning(spark):
    plan = physical_plan(
        read_table(spark, get_data_dir("sf0.1"), "scan_voxels")
        .filter("z = 3")
        .select("c")
    )
    assert (
        "Exchange" not in plan
        and "EqualTo(z,3)" in plan
        and "ReadSchema: struct<z:bigint,c:bigint>" in plan
    )


def test_queries_run_after_setting_startup_config_on_active_session(spark):
    reused_session = SparkSession.builder.config(
        "spark.executor.memory", "2g"
    ).getOrCreate()
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(
        scans.project_scans_xy(reused_session, data_dir),
        scans.PROJECT_SCANS_XY_SQL,
        data_dir,
    )
    assert_matches_sql(
        records.class_balance(reused_session, data_dir),
        records.CLASS_BALANCE_SQL,
        data_dir,
    )


def test_materialize_writes_to_checkpoint_dir_and_returns_stable_rows(spark):
    materialized_df = runtime.materialize(
        spark.range(5).withColumn("at", current_timestamp())
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted(materialized_df) == collect_sorted(materialized_df)


def test_scratch_scope_removes_only_its_own_files(spark):
    existing_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope():
        files = [
            Location(spark, path)
            for path in runtime.materialize(existing_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert collect_sorted(runtime.materialize(existing_df)) == [(0,), (1,), (2,)]


def test_cluster_requires_shared_checkpoint_dir(spark, tmp_path):
    local_conf = {runtime.CHECKPOINT_SETTING: str(tmp_path)}
    for conf, expected_error in (
        ({}, "spark.checkpoint.dir"),
        (local_conf, "local to each machine"),
    ):
        with pytest.raises(RuntimeError, match=expected_error):
            runtime.get_scratch_root(
                with_remote_disks(
                    spark, make_mock_session(spark, "yarn", conf)[0], n_local_tasks=3
                )
            )
    mounted_session, _ = make_mock_session(
        spark, "yarn", local_conf | {runtime.MOUNTED_SETTING: "true"}
    )
    assert runtime.get_scratch_root(
        with_remote_disks(spark, mounted_session, n_local_tasks=3)
    ).path == str(tmp_path)
    assert runtime.get_scratch_root(
        make_mock_session(spark, "yarn", local_conf)[0]
    ).path == str(tmp_path)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "master", ["spark://cluster:7077", "yarn", "k8s://https://cluster"]
)
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_shared_mount_is_auto_detected_with_single_probe(
    spark, tmp_path, master, scheme
):
    root = f"{scheme}{tmp_path}/not/made/yet"
    session, checkpoint_dirs = make_mock_session(
        spark, master, {runtime.CHECKPOINT_SETTING: root}
    )
    session.range = Mock(wraps=spark.range)
    assert runtime.get_scratch_root(session).path == root and checkpoint_dirs == [root]
    assert (
        runtime.get_scratch_root(session).path == root and session.range.call_count == 1
    )


def test_local_session_defaults_to_temp_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session, checkpoint_dirs = make_mock_session(spark, "local[2]", {})
    assert [runtime.get_scratch_root(session).path] == checkpoint_dirs and str(
        tmp_path
    ) in checkpoint_dirs[0]


def test_lookup_is_broadcast_only_within_row_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in physical_plan(
        df.join(runtime.broadcast_if_small(lookup_df, 10), "id")
    )
    assert "Broadcast" not in physical_plan(
        df.join(runtime.broadcast_if_small(lookup_df, 9), "id")
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one join key and some keys are null."""
    return spark.range(9000).withColumn(
        "key", when(col("id") % 3 == 0, 0).when(col("id") > 50, col("id"))
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 9000, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_resistant_joins_match_regular_join(skewed, lookup, how):
    expected = collect_sorted(skewed.join(lookup, "key", how))
    assert (
        collect_sorted(
            salted_join(skewed, lookup, ["key"], ["id"], how, rows_per_share=20)
        )
        == expected
    )
    assert collect_sorted(lookup_join(skewed, lookup, ["key"], ["id"], how)) == expected
    assert (
        collect_sorted(
            lookup_join(skewed, lookup, ["key"], ["id"], how, max_broadcast_rows=5)
        )
        == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, lookup):
    joined_df = salted_join(skewed, lookup, ["key"], ["id"], rows_per_share=20)
    partition_sizes = [
        size
        for _, size in collect_sorted(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 2 * sum(
        partition_sizes
    ) / len(partition_sizes)
