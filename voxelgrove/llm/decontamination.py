"""Detect documents that contain benchmark passages using a prefix-filtered set join.

The first pass counts the corpus frequency of each benchmark shingle. The second joins documents to each
passage's rarest shingles, prunes windows that are too short or have too few benchmark shingles, and verifies
the remaining candidates exactly. A benchmark that fits in one size-limited block is broadcast, so both passes
run map-side and frequently quoted passages cause no skew. Larger benchmarks use a shuffle join that produces
the same result; see `passage_join`.

Words are runs of ASCII letters, ASCII digits and any non-ASCII characters, with A-Z lowercased. Null text has
no words. Items without words match nothing, and rows with the same `item_id` count as one item. Items with a
null id still match words but are omitted from `item_ids`. An empty benchmark flags no documents, and an empty
corpus produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    floor,
    lit,
    octet_length,
    sort_array,
    xxhash64,
)

from voxelgrove.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    pack_columns,
    unpack_columns,
    utf8_bytes,
)
from voxelgrove.llm.kernels.batches import split_batches
from voxelgrove.llm.kernels.containment import (
    DocumentBatch,
    MatchRule,
    PassageIndex,
    index_passages,
    build_prefix_filter,
)
from voxelgrove.llm.passage_join import MATCHES, search_with_shuffle
from voxelgrove.llm.shuffles import checkpoint_to_scratch, with_prefix_sums
from voxelgrove.llm.spans import SPANS_TYPE, covered_length
from voxelgrove.runtime import broadcast_if_small

CONTAMINATION_THRESHOLD = Fraction(1, 20)
BLOCK_BYTES = 2 << 20

_BYTES_PER_BATCH = 4 << 20
_SUMMED_BLOCKS = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, spans, item_ids, contaminated)` per row of `docs`, including duplicates.

    A word is a hit if it is in a window that matches under `rule`. `spans` are zero-based word ranges covering
    the hits and may overlap. A document is contaminated if it has a hit and its hit ratio is at least `threshold`.
    Each benchmark block holds at most `block_bytes` plus one item. Other columns are ignored.
    """
    report = _build_contamination_report(docs, benchmark, rule, threshold, block_bytes)
    return report.select(
        "key.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    threshold: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Drop contaminated rows from `docs`, preserving all columns and any uncontaminated duplicates."""
    report = _build_contamination_report(docs, benchmark, rule, threshold, BLOCK_BYTES)
    contaminated_keys = checkpoint_to_scratch(
        report.filter("contaminated").select("key").distinct()
    )
    return unpack_columns(
        pack_columns(docs, doc_key().alias("key")).join(
            broadcast_if_small(contaminated_keys), "key", "left_anti"
        )
    )


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule,
    threshold: Fraction,
    block_bytes: int,
) -> DataFrame:
    texts = docs.select(doc_key().alias("key"), utf8_bytes().alias("bytes"))
    id_type = benchmark.schema["item_id"].dataType
    schema = f"key {DOC_KEY_TYPE}, n_words bigint, spans {SPANS_TYPE}, item_ids array<{id_type.simpleString()}>"
    items = _partition_benchmark(benchmark, block_bytes)
    if items.filter(col("block") > 0).isEmpty():
        matches = _broadcast_search(texts, items.toArrow(), rule, schema)
    else:
        matches = search_with_shuffle(texts, items, rule, schema)
    normalized = matches.withColumns(
        {name: sort_array(array_distinct(array_compact(name))) for name in MATCHES}
    )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return normalized.withColumn("n_hit", covered_length("spans")).withColumn(
        "contaminated", is_contaminated
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Return distinct items as `(block, place, item_id, bytes)`. `block` is zero-based; `place` is a unique offset."""
    items = benchmark.select("item_id", utf8_bytes().alias("bytes")).distinct()
    item_hash = xxhash64("item_id", "bytes")
    size = octet_length("bytes").cast("bigint") + 1
    items = items.withColumns(
        {
            "all": lit(0),
            "range": item_hash % _SUMMED_BLOCKS,
            "draw": item_hash,
            "size": size,
        }
    )
    items_with_offsets = with_prefix_sums(items, ["all", "range"], ["draw"], ["size"])
    block = floor(col("size_before") / block_bytes).alias("block")
    return checkpoint_to_scratch(
        items_with_offsets.select(
            block, col("size_before").alias("place"), "item_id", "bytes"
        )
    )


def _broadcast_search(
    texts: DataFrame, items: pa.Table, rule: MatchRule, schema: str
) -> DataFrame:
    """Find each document's matches by broadcasting a single-block benchmark."""
    sc = texts.sparkSession.sparkContext
    passages = index_passages(items["bytes"].combine_chunks(), rule)
    passages_bc = sc.broadcast(tuple(passages))
    counts = _shingle_frequencies(texts, passages_bc).toArrow()
    prefix_filter_bc = sc.broadcast(
        build_prefix_filter(
            passages, counts["shingle"].to_numpy(), counts["n"].to_numpy()
        )
    )
    item_ids_bc = sc.broadcast(items["item_id"].combine_chunks())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", _BYTES_PER_BATCH):
            documents = DocumentBatch(batch["bytes"], PassageIndex(*passages_bc.value))
            report = documents.report(
                prefix_filter_bc.value, rule.verbatim, item_ids_bc.value
            )
            yield pa.record_batch({"key": batch["key"], **report})

    return texts.mapInArrow(search_partition, schema)


def _shingle_frequencies(texts: DataFrame, passages_bc: Broadcast) -> DataFrame:
    """Count corpus occurrences of each passage shingle, returning at most one `(shingle, n)` row per shingle."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", _BYTES_PER_BATCH):
            documents = DocumentBatch(batch["bytes"], PassageIndex(*passages_bc.value))
            yield pa.record_batch(list(documents.shingle_counts()), ["shingle", "n"])

    counts = texts.select("bytes").mapInArrow(count_shingles, "shingle int, n bigint")
    return counts.groupBy("shingle").agg(F.sum("n").alias("n"))
