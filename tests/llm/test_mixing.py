"""Tests for source mixing: targets against an exact-fraction reference, and systematic sampling guarantees."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.samples import (
    assert_keeps_clashing_columns,
    assert_native_plan,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import NAN, create_df, collect_sorted
from voxelgrove.llm import mixing
from voxelgrove.llm.mixing import (
    MixSettings,
    mix_sources,
    plan_mix,
    compute_source_targets,
    word_count,
)
from voxelgrove.llm.queries import cycling_weights
from voxelgrove.llm.shuffles import with_prefix_sums

RNG = random.Random(1)
WEIGHTS = {"hot": 5, "small": 5, "middle": 2, None: 1, "slight": 0.1}
SOURCES = ["hot"] * 12 + [
    "small",
    "middle",
    "middle",
    "middle",
    None,
    None,
    "slight",
    "slight",
    "unlisted",
]
DOC_SIZES = [
    (doc_id, RNG.choice(SOURCES), int(RNG.lognormvariate(3, 1.2)))
    for doc_id in range(3000)
]


@pytest.fixture
def sized(spark):
    return create_df(spark, DOC_SIZES, "doc_id bigint, source string, size bigint")


@pytest.fixture
def weights(spark):
    return create_df(
        spark,
        [*WEIGHTS.items(), ("absent", 9), ("unlisted", NAN)],
        "source string, weight double",
    )


def reference_targets(volume: float) -> dict:
    sizes = Counter()
    for _, source, size in DOC_SIZES:
        sizes[source] += size
    capped = {}
    while uncapped := [source for source in WEIGHTS if source not in capped]:
        remaining_budget = Fraction(volume) * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget
            * WEIGHTS[source]
            / sum(WEIGHTS[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped | allocations | {"unlisted": 0}
        capped |= newly_capped
    return capped | {"unlisted": 0}


@pytest.mark.parametrize("volume", [0.1, 1.5, 5])
def test_redistributes_shortfall_from_capped_sources(sized, weights, volume):
    targets = dict(
        collect_sorted(
            compute_source_targets(sized, weights, MixSettings(volume)),
            "source",
            "target",
        )
    )
    assert targets == pytest.approx(reference_targets(volume))


def test_each_source_is_within_one_document_of_target(sized, weights):
    plan_df = plan_mix(sized, weights)
    plan_rows = plan_df.collect()
    for source in set(SOURCES):
        source_rows = [row for row in plan_rows if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
    assert collect_sorted(plan_mix(sized.repartition(5), weights)) == collect_sorted(
        plan_df
    )
    assert collect_sorted(
        plan_mix(sized, weights, MixSettings(seed=1))
    ) != collect_sorted(plan_df)
    assert_native_plan(plan_df)


def test_mix_plan_is_unchanged_above_broadcast_threshold(sized, weights, monkeypatch):
    expected = collect_sorted(plan_mix(sized, weights))
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 2)
    assert collect_sorted(plan_mix(sized, weights)) == expected


def test_source_with_duplicate_or_null_ids_reaches_target(spark, weights):
    rows = [(doc_id, "hot", 10) for doc_id in [*range(400), *[7, None] * 400]]
    sizes_df = create_df(spark, rows, "doc_id bigint, source string, size bigint")
    settings = MixSettings(max_ties=50)
    plan_rows = collect_sorted(
        plan_mix(sizes_df, weights, settings), "doc_id", "copies"
    )
    assert Counter(copies for _, copies in plan_rows) == {1: 600, 2: 600}
    assert (
        collect_sorted(
            plan_mix(sizes_df.repartition(5), weights, settings), "doc_id", "copies"
        )
        == plan_rows
    )


def test_edge_case_rows_are_upsampled_unchanged(spark, weights):
    edge_cases = [
        (None, "a b", None),
        (1, None, None),
        (2, "", "hot"),
        *[(3, "c d", "hot")] * 2,
        (4, "e " * 300_000, "hot"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, edge_cases))
    mixed_df = mix_sources(docs, weights, MixSettings(volume=2))
    assert collect_sorted(mixed_df) == collect_sorted(docs.union(docs))
    assert_keeps_clashing_columns(mixed_df)
    assert_native_plan(mixed_df)


def test_input_without_words_returns_no_rows(spark, weights):
    for rows in ([], [(1, " ", "hot")]):
        assert (
            collect_sorted(mix_sources(create_documents_df(spark, rows), weights)) == []
        )


def test_word_count_splits_only_on_ascii_whitespace(spark):
    docs = create_documents_df(
        spark, enumerate([None, "", " a\tb\x0bc\r\nd ", "a b\x1fc"])
    )
    assert collect_sorted(docs.select("doc_id", word_count())) == [
        (0, 0),
        (1, 0),
        (2, 4),
        (3, 1),
    ]


def test_weights_cycle_through_sources_by_code_point_with_null_last(spark):
    sorted_sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    weights_df = cycling_weights(
        create_documents_df(spark, [(1, "x", source) for source in sorted_sources * 2])
    )
    assert dict(collect_sorted(weights_df)) == dict(zip(sorted_sources, [5, 2, 1] * 3))


def test_prefix_sums_accumulate_across_nested_blocks(spark):
    df = spark.range(500).selectExpr(
        "id % 2 AS side", "id div 100 AS coarse", "id div 10 AS fine", "id"
    )
    result_df = with_prefix_sums(
        df.orderBy(xxhash64("id")), ["side", "coarse", "fine"], ["id"], ["id"]
    )
    assert collect_sorted(result_df, "id", "id_before") == [
        (row_id, sum(range(row_id % 2, row_id, 2))) for row_id in range(500)
    ]
