"""Tests for hierarchical hash sharding: weighted distribution, rebalancing, slot assignment and output files."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    assert_keeps_clashing_columns,
    assert_native_plan,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import collect_sorted
from voxelgrove.llm.sharding import (
    Shard,
    assign_shards,
    select_shard,
    build_uniform_tree,
    slot_stride,
    write_shards,
)
from voxelgrove.llm.shuffles import MAX_TIES, with_random_draws

N_KEYS = 40_000


def get_reassigned_keys(spark, old_tree, new_tree) -> list:
    assignments_df = (
        spark.range(N_KEYS)
        .select(*(select_shard(col("id"), tree) for tree in (old_tree, new_tree)))
        .toDF("old", "new")
    )
    return assignments_df.filter("old != new").collect()


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 2, 0, 5, 0.5, 1.5, 3]
    tree = [
        replace(shard, weight=weight)
        for shard, weight in zip(build_uniform_tree(len(weights)), weights)
    ]
    counts = dict(
        collect_sorted(
            spark.range(N_KEYS).groupBy(select_shard(col("id"), tree)["shard"]).count()
        )
    )
    expected = {
        shard_id: N_KEYS * weight / sum(weights)
        for shard_id, weight in enumerate(weights)
        if weight
    }
    assert counts == pytest.approx(expected, rel=0.08)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    reassigned = get_reassigned_keys(
        spark, build_uniform_tree(16), build_uniform_tree(17)
    )
    assert {row.new.shard for row in reassigned} == {16}
    assert len(reassigned) == pytest.approx(N_KEYS / 17, rel=0.08)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    tree = build_uniform_tree(16)
    reweighted_tree = [
        replace(tree[0], weight=0.5),
        replace(tree[1], weight=1.5),
        *tree[2:],
    ]
    assert {
        (row.old.shard, row.new.shard)
        for row in get_reassigned_keys(spark, tree, reweighted_tree[::-1])
    } == {(0, 1)}


def test_rows_move_only_to_subtrees_that_gained_weight(spark):
    tree = build_uniform_tree(16)
    reassigned = get_reassigned_keys(
        spark, tree, [*tree, Shard(16, "region-0", "rack-1")]
    )
    target_subtrees = {
        next(new for old, new in zip(row.old, row.new) if old != new)
        for row in reassigned
    }
    assert target_subtrees == {"region-0", "rack-1", 16}


@pytest.mark.parametrize("max_ties", [MAX_TIES, 100])
def test_slots_are_contiguous_and_independent_of_partitioning(spark, max_ties):
    edge_cases = [(None, None), (None, ""), (7, "again"), *[(-1, "hot")] * 300]
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*((doc_id, "x") for doc_id in range(600)), *edge_cases]
        )
    )
    sharded_df = assign_shards(
        docs.withColumn("slot", lit("stale")), build_uniform_tree(4), max_ties=max_ties
    )
    assignments = collect_sorted(sharded_df, "shard", "slot", "doc_id")
    sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(4) for slot in range(sizes[shard])
    ]
    assert (
        len(assignments) == 903
        and len({(doc_id, shard) for shard, _, doc_id in assignments}) == 602
    )
    repartitioned_df = assign_shards(
        docs.repartition(5), build_uniform_tree(4), max_ties=max_ties
    )
    assert collect_sorted(repartitioned_df, "shard", "slot", "doc_id") == assignments
    assert sharded_df.columns == [*docs.columns, "region", "rack", "shard", "slot"]
    assert_keeps_clashing_columns(sharded_df)
    assert_native_plan(sharded_df)


def test_duplicate_documents_are_spread_apart_within_shard(spark):
    docs = create_documents_df(
        spark, [(doc_id, "x") for doc_id in range(1000) for _ in range(1 + doc_id % 3)]
    )
    assignments = collect_sorted(
        assign_shards(docs, build_uniform_tree(2)), "doc_id", "slot"
    )
    gaps = [
        next_slot - slot
        for (doc_id, slot), (next_id, next_slot) in pairwise(assignments)
        if doc_id == next_id
    ]
    assert len(gaps) == 999 and min(gaps) > 150


def test_stride_visits_every_slot():
    for n_slots in range(1, 500):
        stride = slot_stride(n_slots)
        assert sorted(step * stride % n_slots for step in range(n_slots)) == list(
            range(n_slots)
        )


def test_skewed_ids_are_distributed_evenly_across_blocks(spark):
    docs = create_documents_df(
        spark, [(doc_id, "x") for doc_id in [*range(1000), *[-1, None] * 1000]]
    )
    draws_df = with_random_draws(docs, col("doc_id"), "test", seed=0, max_ties=100)
    sizes = Counter(int(draw * 20) for (draw,) in collect_sorted(draws_df, "draw"))
    assert sizes.total() == 3000 and max(sizes.values()) < 200


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    docs = create_documents_df(
        spark,
        [
            (doc_id, "long " * (200_000 if doc_id == 3 else doc_id))
            for doc_id in range(100)
        ],
    )
    write_shards(
        assign_shards(docs, build_uniform_tree(2)),
        str(tmp_path / "out"),
        rows_per_file=20,
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out")), *docs.columns
    ) == collect_sorted(docs)
    (second_file,) = (tmp_path / "out" / "shard=1" / "part=1").glob("*.parquet")
    assert pq.read_table(second_file)["slot"].to_pylist() == list(range(20, 40))


def test_empty_input_returns_no_rows_and_invalid_tree_raises(spark):
    assert (
        collect_sorted(
            assign_shards(create_documents_df(spark, []), build_uniform_tree(4))
        )
        == []
    )
    for tree in (
        [],
        build_uniform_tree(1) * 2,
        [Shard(0, "a", "b", -1)],
        [Shard(0, "a", "b", 0)],
    ):
        with pytest.raises(ValueError):
            select_shard(col("id"), tree)
