"""Tests for the prefix-filtered join against a brute-force comparison of every passage and window."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_keeps_clashing_columns,
    create_documents_df,
    sort_nulls_first,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, physical_plan, collect_sorted
from voxelgrove.llm import passage_join
from voxelgrove.llm.corpus import SCHEMAS
from voxelgrove.llm.decontamination import drop_contaminated, find_contamination
from voxelgrove.llm.kernels.containment import (
    DocumentBatch,
    MatchRule,
    index_passages,
    build_prefix_filter,
)
from voxelgrove.llm.kernels.sieves import (
    shingle_hashes,
    bloom_filter_masks,
    probe_bloom_filter,
)

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "B", "b", "é", "c,", "-"]), max_size=14).map(
        " ".join
    ),
    max_size=4,
)
RULES = st.builds(
    MatchRule,
    st.none() | st.integers(1, 7),
    st.integers(1, 4),
    st.sampled_from([0.3, 0.8, 1.0]),
    st.booleans(),
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngrams(tokens: list, size: int) -> list[tuple]:
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


def reference_matches(
    text: str | None, item: str | None, rule: MatchRule
) -> set[tuple]:
    doc_tokens = tokenize(text)
    item_tokens = tokenize(item)
    spans = set()
    size = min(len(item_tokens), rule.passage_words or len(item_tokens))
    for passage in ngrams(item_tokens, size) if item_tokens else []:
        shingles = set(ngrams(passage, min(size, rule.shingle_words)))
        for start, window in enumerate(ngrams(doc_tokens, min(size, len(doc_tokens)))):
            if window == passage or not rule.verbatim:
                overlap = shingles.intersection(
                    ngrams(window, min(size, rule.shingle_words))
                )
                if len(overlap) >= rule.containment * len(shingles) - 1e-9:
                    spans.add((start, start + len(window)))
    return spans


def to_binary_array(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, RULES)
def test_prefix_filtered_search_matches_brute_force(texts, items, rule):
    passages = index_passages(to_binary_array(items), rule)
    batch = DocumentBatch(to_binary_array(texts), passages)
    prefixes = build_prefix_filter(passages, *batch.shingle_counts())
    assert {
        match
        for match_arrays in batch.matches(prefixes, rule.verbatim)
        for match in zip(*match_arrays)
    } == {
        (offset + start, offset + stop, item_index)
        for offset, text in zip(batch.bounds, texts)
        for item_index, item in enumerate(items)
        for start, stop in reference_matches(text, item, rule)
    }


@settings(deadline=None, max_examples=200)
@given(TEXTS, TEXTS, RULES, st.sampled_from([1, 1000]))
def test_bloom_filter_has_no_false_negatives_at_any_load(texts, items, rule, n_cells):
    passages = index_passages(to_binary_array(items), rule)
    bloom_filter = np.zeros(n_cells, np.int64)
    hashes = shingle_hashes(passages)
    np.bitwise_or.at(bloom_filter, *bloom_filter_masks(hashes, n_cells))
    n_words, _, candidates = probe_bloom_filter(
        to_binary_array(texts), bloom_filter, rule.shingle_words
    )
    shingles, counts = DocumentBatch(to_binary_array(texts), passages).shingle_counts()
    assert n_words.tolist() == [len(tokenize(text)) for text in texts]
    assert [
        Counter(candidates)[shingle_hash] for shingle_hash in hashes[shingles]
    ] == counts.tolist()


def test_prefix_filter_selects_only_rarest_shingles():
    passages = index_passages(
        to_binary_array(["a b c d e"]), MatchRule(None, 1, 0.8, False)
    )
    prefixes = build_prefix_filter(passages, np.arange(5), np.array([9, 1, 8, 2, 7]))
    assert passages.vocabulary.take(prefixes >> 32).to_pylist() == [b"b", b"d"]


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(None, 5, 0.8, False)])
@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_report_matches_reference_for_any_block_size(spark, rule, block_bytes):
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, size))
        for item_id, size in enumerate([40, 40, 13, 12, 3, 0], start=8)
    ]
    items += [
        (20, items[0][1][60:]),
        (8, "Second, text"),
        (21, None),
        (None, "item without id"),
        items[1],
    ]
    excerpts = [(text or "").upper()[rng.choice([0, 0, 9]) :] for _, text in items * 3]
    corpus = list(
        enumerate(
            f"{random_text(rng, rng.choice([0, 30, 300]))}\n{excerpt}?"
            for excerpt in excerpts
        )
    )
    corpus += [
        (90, None),
        (91, ""),
        (None, items[2][1]),
        (0, "another text"),
        *[corpus[2]] * 150,
    ]
    corpus += [
        (doc_id, f"{random_text(rng, doc_id)} {items[2][1]}") for doc_id in (247, 248)
    ]

    expected = []
    for doc_id, text in corpus:
        matches = [
            (item_id, span)
            for item_id, item in items
            for span in reference_matches(text, item, rule)
        ]
        n_words = len(tokenize(text))
        n_hit = len({pos for _, span in matches for pos in range(*span)})
        item_ids = sorted({item_id for item_id, _ in matches} - {None})
        expected.append(
            (doc_id, n_words, n_hit, item_ids, n_hit > 0 and 20 * n_hit >= n_words)
        )
    docs = create_documents_df(spark, corpus)
    benchmark = with_clashing_columns(create_df(spark, items, SCHEMAS["benchmark"]))
    report_df = find_contamination(
        with_clashing_columns(docs), benchmark, rule, block_bytes=block_bytes
    )
    assert collect_sorted(report_df.drop("spans")) == sort_nulls_first(expected)


def test_match_at_end_of_long_document_is_reported_without_dropping_it(spark):
    item = random_text(random.Random(2), 13)
    corpus = [
        (1, "filler " * 1_000_000 + item),
        (2, item),
        (2, "clean"),
        (2, "clean"),
        (None, item),
        (3, None),
    ]
    docs = with_clashing_columns(create_documents_df(spark, corpus))
    benchmark = create_df(spark, [(5, item)], SCHEMAS["benchmark"])
    assert collect_sorted(
        find_contamination(docs, benchmark).filter("doc_id = 1"), "spans"
    ) == [([(1_000_000, 1_000_013)],)]
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert collect_sorted(decontaminated_df, "doc_id") == [(1,), (2,), (2,), (3,)]
    assert_keeps_clashing_columns(decontaminated_df)


def test_single_block_benchmark_avoids_shuffle(spark):
    docs = create_df(spark, [(1, "a b")], "doc_id bigint, text string")
    items = [(5, "a b")]
    assert "Exchange" not in physical_plan(
        find_contamination(docs, create_df(spark, items, SCHEMAS["benchmark"]))
    )


def test_multi_block_benchmark_takes_three_scans_and_handles_skew(spark, monkeypatch):
    monkeypatch.setattr(passage_join, "_BYTES_PER_SHARE", 500)
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(item_id, random_text(rng, 20)) for item_id in range(40)]
    item_ids = [doc_id % 40 if doc_id % 2 else 0 for doc_id in range(120)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = create_documents_df(
        spark,
        [
            (doc_id, f"see {items[item_id][1]}")
            for doc_id, item_id in enumerate(item_ids)
        ],
    )
    benchmark = create_df(spark, items, SCHEMAS["benchmark"])
    report_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), benchmark, block_bytes=100
    )
    assert collect_sorted(report_df, "doc_id", "n_hit", "item_ids") == [
        (doc_id, 20, [item_id]) for doc_id, item_id in enumerate(item_ids)
    ]
    assert rows_read.value == 3 * len(item_ids)


def test_multi_block_benchmark_with_no_matches(spark):
    benchmark = create_df(
        spark, [(1, "a b"), (2, "..."), (3, None)], SCHEMAS["benchmark"]
    )
    clean_df, empty_df = (
        find_contamination(create_documents_df(spark, rows), benchmark, block_bytes=1)
        for rows in ([(1, "c")], [])
    )
    assert (collect_sorted(clean_df), collect_sorted(empty_df)) == (
        [(1, 1, 0, [], [], False)],
        [],
    )


def test_empty_benchmark_or_corpus_reports_no_contamination(spark):
    empty_benchmark, benchmark = (
        create_df(spark, items, SCHEMAS["benchmark"]) for items in ([], [(1, "a b")])
    )
    assert collect_sorted(
        find_contamination(create_documents_df(spark, [(1, "a b")]), empty_benchmark)
    ) == [(1, 2, 0, [], [], False)]
    assert (
        collect_sorted(find_contamination(create_documents_df(spark, []), benchmark))
        == []
    )
