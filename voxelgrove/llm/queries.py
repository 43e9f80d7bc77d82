"""Predefined corpus queries. Each takes `(spark, data_dir)` and applies one operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
)

from voxelgrove.llm.chat import render_conversations
from voxelgrove.llm.corpus import read_corpus_table, utf8_bytes
from voxelgrove.llm.decontamination import find_contamination
from voxelgrove.llm.exact_dedup import find_exact_duplicates
from voxelgrove.llm.html_extraction import extract_main_text
from voxelgrove.llm.mixing import plan_mix, word_count
from voxelgrove.llm.repeats import RepeatSettings, remove_repeats
from voxelgrove.llm.sharding import assign_shards, select_shard, build_uniform_tree
from voxelgrove.llm.shuffles import checkpoint_to_scratch
from voxelgrove.llm.simhash import find_near_duplicates
from voxelgrove.llm.token_counts import TokenLedger, Tokenizer
from voxelgrove.llm.toxicity import fit_toxicity, score_toxicity
from voxelgrove.operators.numbering import number_rows
from voxelgrove.runtime import create_scratch_folder

N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity training labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Return `(source, weight)`, cycling `SOURCE_WEIGHTS` over the sources in code point order, nulls last."""
    sources = checkpoint_to_scratch(
        docs.select("source", isnull("source").alias("is_null")).distinct()
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("place") % len(SOURCE_WEIGHTS)).cast("int")]
    return number_rows(sources, ["is_null", "source"], "place").select(
        "source", weight.alias("weight")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the `held_out` documents' labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing menus, ads and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("bigint"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return render_conversations(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS given(is_item, id, text)
), placed AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), passages AS (
    SELECT id AS item_id, words[place : place + 12] AS words
    FROM texts, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS starts(place)
    WHERE is_item AND len(words) > 0
), found AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT doc_id, place, size, words[1 : size] AS words
          FROM ahead, (SELECT DISTINCT len(words) AS size FROM passages) WHERE len(words) >= size)
    JOIN passages USING (words)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM found GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and checksum, plus the shard it would get if one more were added."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size = (octet_length(utf8_bytes()).cast("bigint") + 1).alias("size")
    checksum = crc32(utf8_bytes()).alias("text_crc32")
    doc_stats = docs.select("doc_id", size, checksum, lit("key").alias("law"))
    grown_shard = select_shard(
        col("doc_id").cast("bigint"), build_uniform_tree(N_SHARDS + 1)
    )["shard"].alias("grown_shard")
    sharded = assign_shards(doc_stats, build_uniform_tree(N_SHARDS))
    return sharded.select(
        *doc_stats.columns, "shard", "slot", grown_shard, "region", "rack"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 200-byte passages, including first occurrences."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"),
        RepeatSettings(keep_first=False),
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Commit the corpus to a new ledger and return document, byte and token counts by source and language.

    The vocabulary is read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer = Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    ledger = TokenLedger(spark, create_scratch_folder(spark, "token-ledger").path)
    ledger.commit(
        "whole corpus",
        [tokenizer],
        upserts=read_corpus_table(spark, data_dir, "documents"),
    )
    return ledger.totals()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clustered = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clustered.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = checkpoint_to_scratch(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    plan = plan_mix(doc_sizes, cycling_weights(doc_sizes))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )
