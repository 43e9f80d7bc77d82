"""Integration tests for the built-in corpus queries and the pipeline on the sample tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from html import unescape
from zlib import crc32

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, get_data_dir, run_sql
from tests.llm.samples import (
    assert_keeps_clashing_columns,
    create_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_toxicity import generate_labeled_examples, create_docs_and_labels
from tests.support import create_df, losing_executor_data, collect_sorted
from voxelgrove.llm import queries
from voxelgrove.llm.__main__ import main
from voxelgrove.llm.corpus import SCHEMAS, read_corpus_table
from voxelgrove.llm.decontamination import find_contamination
from voxelgrove.llm.shuffles import checkpoint_to_scratch


@pytest.fixture(scope="module")
def sample():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, sample):
    return collect_sorted(
        read_corpus_table(spark, sample, "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact copies", "benchmark overlap"],
)
def test_query_matches_reference_sql(spark, query, statement, name):
    data_dir = get_data_dir(name)
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(statement, data_dir, SCHEMAS)
    )


def test_toxicity_model_meets_f1_threshold_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    scored_rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    confusion = Counter(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_page_texts_extracts_article_blocks(spark, sample):
    expected = []
    for page_id, url, html in collect_sorted(read_corpus_table(spark, sample, "pages")):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.page_texts(spark, sample)) == expected


def test_multi_block_benchmark_matches_broadcast_result(spark, sample):
    docs, benchmark = (
        read_corpus_table(spark, sample, name) for name in ("documents", "benchmark")
    )
    expected = collect_sorted(find_contamination(docs, benchmark))
    assert any(contaminated for *_, contaminated in expected)
    assert (
        collect_sorted(find_contamination(docs, benchmark, block_bytes=2000))
        == expected
    )


def test_repeated_passages_match_reference_under_executor_data_loss(
    spark, sample, texts
):
    with losing_executor_data(spark):
        actual = collect_sorted(queries.repeated_passages(spark, sample))
    assert actual == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(
            texts, 200, keep_first=False
        )
    ]


def test_fingerprints_match_reference_under_executor_data_loss(spark, sample, texts):
    with losing_executor_data(spark):
        actual = collect_sorted(
            queries.near_duplicates(spark, sample), "doc_id", "fingerprint"
        )
    assert actual == [
        (doc_id, f"{reference_simhash(text) % 2**64:016x}") for doc_id, text in texts
    ]


def test_shard_assignment_reports_sizes_and_crcs_and_rebalances_only_to_new_shard(
    spark, sample, texts
):
    sharded_df = queries.shard_assignment(spark, sample)
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode())) for doc_id, text in texts
    ]
    assert collect_sorted(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert set(
        collect_sorted(sharded_df.filter("grown_shard != shard"), "grown_shard")
    ) == {(16,)}


def test_mix_targets_sum_to_150_percent_of_word_count(spark, sample):
    plan_rows = queries.source_mix(spark, sample).collect()
    assert sum({row.source: row.target for row in plan_rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan_rows)
    )
    assert all(
        row.taken <= 2 * row.size and row.target <= 2 * row.source_size
        for row in plan_rows
    )


def test_transcripts_and_token_totals_cover_all_input_rows(spark, sample, texts):
    n_turns = read_corpus_table(spark, sample, "conversations").count()
    assert (
        sum(row.n_turns for row in queries.chat_transcripts(spark, sample).collect())
        == n_turns
    )
    assert sum(
        row.n_docs for row in queries.token_totals(spark, sample).collect()
    ) == len(texts)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    examples = generate_labeled_examples(300, seed=5)
    item = random_text(rng, 20)
    original = random_text(rng, 3000)
    injected_rows = [
        (1000, original),
        (1001, f"{original} more"),
        (1002, f"Quiz: {item}"),
        (1003, "w1 snerk w2 plonkuz"),
    ]
    edge_cases = [
        (1004, None),
        (1005, ""),
        (None, "no id"),
        (1006, "twice"),
        (1006, "twice"),
        (1007, random_text(rng, 200_000)),
    ]
    docs, labels = create_docs_and_labels(spark, examples)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    create_df(spark, [(1, item)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs = with_clashing_columns(
        docs.union(create_documents_df(spark, injected_rows + edge_cases))
    )
    counts = [Counter(row.doc_id for row in docs.collect())]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_to_scratch(stage(spark, docs, str(tmp_path)))
        counts.append(Counter(row.doc_id for row in docs.collect()))
    raw, non_toxic, deduped, decontaminated, mixed, sharded = counts
    assert set(raw - non_toxic) == {
        1003,
        *(doc_id for doc_id, _, toxic in examples if toxic),
    }
    assert (set(non_toxic - deduped), set(deduped - decontaminated)) == (
        {1001, 1005, 1006},
        {1002},
    )
    assert (
        set(mixed) == set(decontaminated)
        and abs(mixed.total() - 1.5 * decontaminated.total()) <= 1
    )
    assert (
        sharded == mixed
        and len(set(collect_sorted(docs, "shard", "slot"))) == mixed.total()
    )
    assert_keeps_clashing_columns(docs)


def test_cli_writes_query_result_and_shards(spark, sample, texts, tmp_path):
    main(["exact_copies", sample, str(tmp_path / "copies")])
    assert spark.read.parquet(str(tmp_path / "copies")).count() == len(texts)
    corpus_pipeline.main([sample, str(tmp_path / "shards")])
    assert (
        len(list(tmp_path.glob("shards/shard=*/part=0/*.parquet"))) == queries.N_SHARDS
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.warns(UserWarning, match="no toxicity model"):
        assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
