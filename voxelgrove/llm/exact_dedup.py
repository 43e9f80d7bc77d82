"""Exact deduplication that avoids shuffling large duplicate groups.

A Misra-Gries summary identifies a small set of candidate heavy-hitter digests. These are counted exactly and
the ids to keep are broadcast, so their duplicates are resolved map-side. All other groups are provably small
and are shuffled as usual. All steps are DataFrame operations.

Texts are compared by SHA-256, with null treated as empty. Among duplicates, the row with the largest `doc_id`
is kept, and null ids rank lowest. Fully identical rows are treated like any other duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    sha2,
    shiftright,
    unhex,
    xxhash64,
)

from voxelgrove.llm.corpus import pack_columns, unpack_columns, utf8_bytes
from voxelgrove.llm.shuffles import checkpoint_to_scratch
from voxelgrove.runtime import get_task_count

MIN_COUNTERS = 1024

# Each initial summary covers 2**16 consecutive rows. `_MERGE_LEVELS` lists the summary count after each merge.
_BLOCK_BITS = 16
_MERGE_LEVELS = (4096, 64, 1)


def _text_digest() -> Column:
    return unhex(sha2(utf8_bytes(), 256)).alias("digest")


def misra_gries(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` `(digest, n)` rows, including all digests in over 1/(`counters` + 1) of the input.

    `n` underestimates the true count by at most that fraction of the input. Summaries are merged by summing their
    counts and subtracting the (`counters` + 1)-th largest from each; see Agarwal et al., "Mergeable summaries", 2012.
    """
    block = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    summaries = _merge_summaries(
        digests.select(block.alias("block"), "digest", lit(1).alias("n")), counters
    )
    for n_blocks in _MERGE_LEVELS:
        summaries = _merge_summaries(
            summaries.withColumn("block", pmod(xxhash64("block"), lit(n_blocks))),
            counters,
        )
    return summaries.drop("block")


def _merge_summaries(entries: DataFrame, counters: int) -> DataFrame:
    totals = (
        entries.repartition("block")
        .groupBy("block", "digest")
        .agg(F.sum("n").alias("n"))
    )
    rank_window = Window.partitionBy("block").orderBy(desc("n"))
    block_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value("n", counters + 1).over(block_window), lit(0))
    return totals.withColumn("n", col("n") - decrement).filter(col("n") > 0)


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the exact `(digest, keep_id, group_size)` for groups with over 1/(`counters` + 1) of the rows.

    At most `counters` groups qualify. With the default, no other group can fill half a shuffle partition.
    """
    counters = counters or max(MIN_COUNTERS, 2 * get_task_count(digests.sparkSession))
    candidates = digests.join(
        broadcast(misra_gries(digests, counters)), "digest", "left_semi"
    )
    exact_counts = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return checkpoint_to_scratch(
        exact_counts.filter(col("group_size") > digests.count() // (counters + 1))
    )


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256)` for each row of `docs`.

    Other columns are ignored, and empty input produces no rows. `kept` is true when `doc_id` equals
    `keep_id`, so if the retained row appears twice in the input, both occurrences are marked.
    """
    digests = checkpoint_to_scratch(docs.select("doc_id", _text_digest()))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    small_groups = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    all_groups = digests.join(heavy_hitters, "digest").unionByName(small_groups)
    return all_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep exactly one row per text, with all its columns. Heavy-hitter duplicates are filtered before the shuffle."""
    heavy_hitters = find_heavy_hitters(
        checkpoint_to_scratch(docs.select("doc_id", _text_digest())), counters
    )
    rows = pack_columns(docs, "doc_id", _text_digest()).join(
        broadcast(heavy_hitters), "digest", "left"
    )
    candidates = rows.filter(
        col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
    )
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    )
    return unpack_columns(candidates.withColumn("rank", rank).filter(col("rank") == 1))
