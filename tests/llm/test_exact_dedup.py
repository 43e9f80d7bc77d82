"""Tests for exact deduplication against a pure-Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.samples import (
    assert_keeps_clashing_columns,
    assert_native_plan,
    create_documents_df,
    sort_nulls_first,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted
from voxelgrove.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)

RNG = random.Random(1)
TEXTS = (
    ["hot"] * 300 + ["warm"] * 120 + [f"text {RNG.randrange(300)}" for _ in range(480)]
)
RNG.shuffle(TEXTS)
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (-3, "Hot"),
    (-4, "hot "),
    (None, "hot"),
    (None, "no id"),
    (-5, "é" * 1_000_000),
]
CORPUS = [*enumerate(TEXTS), *EDGE_CASE_DOCS, (5000, "twice"), (5000, "twice")]


def reference_duplicate_groups() -> dict[str, tuple]:
    ids_by_text = {}
    for doc_id, text in CORPUS:
        ids_by_text.setdefault(text or "", []).append((doc_id,))
    return {
        text: (sort_nulls_first(group)[-1][0], len(group))
        for text, group in ids_by_text.items()
    }


@pytest.mark.parametrize("counters", [3, 8, 50])
def test_misra_gries_summary_is_bounded_and_includes_all_heavy_hitters(spark, counters):
    digests_df = create_df(
        spark, enumerate(TEXTS), "doc_id bigint, digest string"
    ).repartition(7)
    summary = dict(collect_sorted(misra_gries(digests_df, counters)))
    true_counts = Counter(TEXTS)
    error_bound = len(TEXTS) / (counters + 1)
    assert len(summary) <= counters
    assert all(
        count - error_bound <= summary.get(text, 0) <= count
        for text, count in true_counts.items()
    )
    heavy_hitters = sorted(
        (text, count) for text, count in true_counts.items() if count > error_bound
    )
    assert (
        collect_sorted(find_heavy_hitters(digests_df, counters), "digest", "group_size")
        == heavy_hitters
        != []
    )


@pytest.mark.parametrize("counters", [1, 8, None])
def test_keeps_largest_id_regardless_of_group_splitting(spark, counters):
    groups = reference_duplicate_groups()
    result_df = find_exact_duplicates(
        with_clashing_columns(create_documents_df(spark, CORPUS)), counters
    )
    assert collect_sorted(result_df) == sort_nulls_first(
        (
            doc_id,
            *groups[text or ""],
            doc_id == groups[text or ""][0],
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in CORPUS
    )
    assert_native_plan(result_df)


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    deduped_df = drop_exact_duplicates(
        with_clashing_columns(create_documents_df(spark, CORPUS)), counters=8
    )
    assert collect_sorted(deduped_df, "doc_id") == sort_nulls_first(
        group[:1] for group in reference_duplicate_groups().values()
    )
    assert_keeps_clashing_columns(deduped_df)
    assert_native_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(find_exact_duplicates(create_documents_df(spark, [])))
        == collect_sorted(drop_exact_duplicates(create_documents_df(spark, [])))
        == []
    )
