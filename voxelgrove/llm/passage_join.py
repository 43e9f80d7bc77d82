"""Prefix-filtered set join for benchmarks that are too large to broadcast.

The corpus is scanned three times regardless of the number of benchmark blocks: to count shingles, to find candidate
documents containing a passage's rarest shingles, and to route those candidates to the passages' blocks for
verification. Size-capped Bloom filters drop other shingles before the shuffles. Hashes are only used for routing,
so collisions add work but do not affect results.

`texts` has columns `(key, bytes)`. `items` has columns `(block, place, item_id, bytes)`, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from voxelgrove.llm.corpus import DOC_KEY_TYPE
from voxelgrove.llm.kernels.batches import to_list_array, value_lengths, split_batches
from voxelgrove.llm.kernels.containment import (
    DocumentBatch,
    MatchRule,
    PassageIndex,
    index_passages,
    build_prefix_filter,
    unpack_pairs,
)
from voxelgrove.llm.kernels.sieves import (
    shingle_hashes,
    bloom_filter_masks,
    probe_bloom_filter,
)
from voxelgrove.llm.shuffles import skew_join, checkpoint_to_scratch
from voxelgrove.runtime import repartition_by_keys, broadcast_if_small

MATCHES = ("spans", "item_ids")

# Cap each Bloom filter at 64 MB.
_MAX_SIEVE_CELLS = 1 << 23
_BYTES_PER_BATCH = 2 << 20
_BYTES_PER_SHARE = 32 << 20


def search_with_shuffle(
    texts: DataFrame, items: DataFrame, rule: MatchRule, schema: str
) -> DataFrame:
    """Find benchmark matches, returning `(key, n_words, spans, item_ids)` in `schema` for each row of `texts`."""
    prefixes = _select_prefix_shingles(texts, items, rule)
    probed_docs = _probe_hash_filter(texts, _broadcast_hash_filter(prefixes), rule)
    verified = _verify(
        texts,
        _route_docs_to_blocks(probed_docs, prefixes),
        _build_block_indexes(items, prefixes),
        rule,
        schema,
    )

    agg_exprs = (flatten(collect_list(name)).alias(name) for name in MATCHES)
    matches = verified.filter(size("spans") > 0).groupBy("key").agg(*agg_exprs)
    joined = skew_join(
        probed_docs.select("key", "n_words", "place"),
        matches,
        "key",
        "place",
        probed_docs.count(),
    )
    return joined.select(
        "key", "n_words", *(coalesce(name, array()).alias(name) for name in MATCHES)
    )


def _passages(block: pa.Table, rule: MatchRule) -> PassageIndex:
    return index_passages(block.sort_by("place")["bytes"].combine_chunks(), rule)


def _broadcast_hash_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter over the `hash` column."""
    n_cells = min(hashes.count() + 1, _MAX_SIEVE_CELLS)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(bloom_filter_masks(batch["hash"].to_numpy(), n_cells)),
                ["cell", "bits"],
            )

    masks = hashes.select("hash").mapInArrow(compute_masks, "cell bigint, bits bigint")
    cells = masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bloom_filter)


def _select_prefix_shingles(
    texts: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Select each passage's rarest shingles in the corpus, as one `(block, prefix, hash)` row per passage and shingle."""

    def list_shingles(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        passages = _passages(block, rule)
        shingle_ids = np.unique(unpack_pairs(passages.members)[1])
        hashes = shingle_hashes(passages)[shingle_ids]
        return pa.table(
            {
                "block": pa.repeat(key[0], len(shingle_ids)),
                "shingle": shingle_ids,
                "hash": hashes,
            }
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", _BYTES_PER_BATCH):
            *_, hashes = probe_bloom_filter(
                batch["bytes"], bloom_filter.value, rule.shingle_words
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["hash", "n"]
            )

    def select_prefixes(
        key: tuple[pa.Scalar], block: pa.Table, counts: pa.Table
    ) -> pa.Table:
        passages = _passages(block, rule)
        prefixes = build_prefix_filter(
            passages, counts["shingle"].to_numpy(), counts["n"].to_numpy()
        )
        hashes = shingle_hashes(passages)[unpack_pairs(prefixes)[0]]
        return pa.table(
            {
                "block": pa.repeat(key[0], len(prefixes)),
                "prefix": prefixes,
                "hash": hashes,
            }
        )

    blocks = repartition_by_keys(items, "block").groupBy("block")
    shingles = checkpoint_to_scratch(
        blocks.applyInArrow(list_shingles, "block bigint, shingle bigint, hash bigint")
    )
    bloom_filter = _broadcast_hash_filter(shingles)
    corpus_counts = (
        texts.select("bytes")
        .mapInArrow(count_shingles, "hash bigint, n bigint")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
    )
    counts_by_block = repartition_by_keys(
        shingles.join(corpus_counts.hint("merge"), "hash"), "block"
    ).groupBy("block")
    return checkpoint_to_scratch(
        blocks.cogroup(counts_by_block).applyInArrow(
            select_prefixes, "block bigint, prefix bigint, hash bigint"
        )
    )


def _probe_hash_filter(
    texts: DataFrame, bloom_filter: Broadcast, rule: MatchRule
) -> DataFrame:
    """Return each row's word and byte counts, a unique ID (`place`), and the shingle `hashes` that pass the filter."""

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", _BYTES_PER_BATCH):
            n_words, *hits = probe_bloom_filter(
                batch["bytes"], bloom_filter.value, rule.shingle_words
            )
            row_indices, hashes = np.unique(hits, axis=1)
            sizes = {"n_words": n_words, "n_bytes": value_lengths(batch["bytes"])}
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    **sizes,
                    "hashes": to_list_array(hashes, row_indices, batch.num_rows),
                }
            )

    probed_docs = texts.mapInArrow(
        probe_batches,
        f"key {DOC_KEY_TYPE}, n_words bigint, n_bytes bigint, hashes array<bigint>",
    )
    return checkpoint_to_scratch(
        probed_docs.withColumn("place", monotonically_increasing_id())
    )


def _route_docs_to_blocks(probed_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one `(key, n_bytes, block)` row for each document and block that share a prefix shingle."""
    doc_hashes = checkpoint_to_scratch(
        probed_docs.select("key", "n_bytes", explode("hashes").alias("hash")).distinct()
    )
    blocks_by_hash = prefixes.groupBy("hash").agg(collect_set("block").alias("blocks"))
    joined = skew_join(doc_hashes, blocks_by_hash, "hash", "key", doc_hashes.count())
    return checkpoint_to_scratch(
        joined.select("key", "n_bytes", explode("blocks").alias("block")).distinct()
    )


def _build_block_indexes(items: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one `(block, items, prefixes)` row for each block with at least one passage."""
    items_by_block = items.groupBy("block").agg(
        collect_list(struct("place", "item_id", "bytes")).alias("items")
    )
    prefixes_by_block = prefixes.groupBy("block").agg(
        sort_array(collect_list("prefix")).alias("prefixes")
    )
    return items_by_block.join(prefixes_by_block.hint("merge"), "block")


def _verify(
    texts: DataFrame,
    routes: DataFrame,
    indexes: DataFrame,
    rule: MatchRule,
    schema: str,
) -> DataFrame:
    """Verify each document against the blocks it is routed to. Skewed blocks are salted across multiple tasks."""

    def verify_candidates(candidates: pa.Table, index: pa.Table) -> pa.Table:
        block = pa.Table.from_struct_array(index["items"][0].values).sort_by("place")
        passages = _passages(block, rule)
        prefixes = index["prefixes"][0].values.to_numpy()
        reports = []
        for batch in split_batches(candidates.to_batches(), "bytes", _BYTES_PER_BATCH):
            documents = DocumentBatch(batch["bytes"], passages)
            report = documents.report(
                prefixes, rule.verbatim, block["item_id"].combine_chunks()
            )
            reports.append(pa.record_batch({"key": batch["key"], **report}))
        return pa.Table.from_batches(reports)

    salt_counts = broadcast_if_small(
        routes.groupBy("block").agg(
            ceil(F.sum("n_bytes") / _BYTES_PER_SHARE).alias("n_shares")
        )
    )
    doc_salt = pmod(xxhash64("key"), "n_shares").alias("share")
    all_salts = explode(sequence(lit(0), col("n_shares") - 1)).alias("share")
    candidate_docs = texts.join(
        broadcast_if_small(routes.select("key").distinct()), "key", "left_semi"
    ).dropDuplicates(["key"])
    salted_docs = candidate_docs.join(
        routes.join(salt_counts, "block")
        .select("key", "block", doc_salt)
        .hint("merge"),
        "key",
    )
    replicated_indexes = indexes.join(salt_counts, "block").select(
        "block", "items", "prefixes", all_salts
    )
    documents, blocks = (
        repartition_by_keys(df, "block", "share").groupBy("block", "share")
        for df in (salted_docs, replicated_indexes)
    )
    return documents.cogroup(blocks).applyInArrow(verify_candidates, schema)
