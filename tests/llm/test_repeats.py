"""Tests for repeated-passage removal against a brute-force reference that counts every window."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import create_documents_df, random_text, with_clashing_columns
from tests.support import collect_sorted
from voxelgrove.llm.kernels.batches import sizes_to_offsets
from voxelgrove.llm.kernels.suffixes import (
    find_anchor_runs,
    longest_previous_factors,
    suffix_array,
)
from voxelgrove.llm.repeats import RepeatSettings, remove_repeats

SMALL_ALPHABET_BYTES = st.text("ab\0", max_size=60).map(str.encode)


def reference_remove_repeats(corpus, length: int, keep_first: bool) -> list[tuple]:
    texts = sorted((doc_id, (text or "").encode()) for doc_id, text in corpus)
    counts = Counter(
        data[pos : pos + length]
        for _, data in texts
        for pos in range(len(data) - length + 1)
    )
    seen, result = set(), []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            window = data[pos : pos + length]
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[pos : pos + length] = b"x" * length
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return result


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    boilerplate = random_text(rng, 70)
    at_threshold = "é" + random_text(rng, 60)[:198]
    below_threshold = random_text(rng, 60)[:199]
    texts = [
        random_text(rng, rng.randrange(90))
        + boilerplate[rng.randrange(90) :]
        + random_text(rng, 20)
        for _ in range(60)
    ]
    texts += [texts[0]] * 30 + [
        texts[1][:250] + "!" + texts[1][251:],
        random_text(rng, 50) * 3,
        None,
        "",
        "short",
        "short",
    ]
    texts += [
        f"{delimiter}{passage}{delimiter}"
        for delimiter in "<>"
        for passage in (at_threshold, below_threshold)
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "cd" * 101,
        "efg" * 20_000,
        random_text(rng, 20_000) + boilerplate,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES, max_size=5), st.integers(1, 6), st.integers(0, 8))
def test_every_window_is_in_one_run_and_equal_windows_share_an_anchor(
    texts, anchor_length, extra_length
):
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    length = anchor_length + extra_length
    runs = find_anchor_runs(data, offsets, length, anchor_length)
    assignments = [
        (pos, anchor)
        for _, start, size, anchor, _ in zip(*runs)
        for pos in range(start, start + size)
    ]
    assert [pos for pos, _ in assignments] == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - length + 1)
    ]
    window_counts = Counter(
        (data[pos : pos + length], anchor) for pos, anchor in assignments
    )
    assert len(window_counts) == len({window for window, _ in window_counts})
    assert all(
        runs.n_anchors[runs.anchor == anchor].sum() >= count
        for (_, anchor), count in window_counts.items()
    )


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES.filter(bool), st.integers(1, 9))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = text + b"$" * depth
    order, lcp = suffix_array(data, np.arange(len(text)), depth)

    def common_prefix_length(i: int, j: int) -> int:
        return len(os.path.commonprefix([data[i : i + depth], data[j : j + depth]]))

    for pos, factor, source in zip(order, *longest_previous_factors(order, lcp)):
        assert factor == max(
            (common_prefix_length(pos, prev_pos) for prev_pos in range(pos)), default=0
        )
        assert (
            not factor
            or order[source] < pos
            and common_prefix_length(pos, order[source]) == factor
        )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(
    ("length", "max_bucket_bytes"), [(200, 16 << 20), (200, 3000), (12, 200)]
)
def test_remove_repeats_matches_reference_for_any_bucket_size(
    spark, length, max_bucket_bytes, keep_first
):
    corpus = generate_corpus()
    repeat_settings = RepeatSettings(length, keep_first, max_bucket_bytes)
    result_df = remove_repeats(
        with_clashing_columns(create_documents_df(spark, corpus)), repeat_settings
    )
    assert collect_sorted(result_df.drop("text")) == reference_remove_repeats(
        corpus, length, keep_first
    )


def test_handles_null_and_duplicate_ids(spark):
    docs = create_documents_df(
        spark, [(None, "abcé"), (1, "abcè"), (2, "twice"), (2, "twice"), (2, "other")]
    )
    expected_keep_first = [
        (None, "abcé"),
        (1, "�"),
        (2, "other"),
        (2, "twice"),
        (2, "twice"),
    ]
    assert (
        collect_sorted(remove_repeats(docs, RepeatSettings(4)), "doc_id", "text")
        == expected_keep_first
    )
    expected_remove_all = [(None, "�"), (1, "�"), (2, ""), (2, ""), (2, "other")]
    assert (
        collect_sorted(
            remove_repeats(docs, RepeatSettings(4, keep_first=False)), "doc_id", "text"
        )
        == expected_remove_all
    )


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, corpus):
    assert collect_sorted(
        remove_repeats(create_documents_df(spark, corpus)).drop("text")
    ) == reference_remove_repeats(corpus, 200, True)
