"""Exact substring deduplication of a corpus using longest-previous-factor arrays.

A *window* is a substring of length `min_bytes` starting at any byte of a document. In suffix order, the previous
and the next suffix with a smaller position give a suffix's longest earlier match. If that match covers a
whole window, the window is a duplicate of an earlier one.

Sorting every suffix would shuffle hundreds of times the corpus size, so the suffix array is built in
buckets, keyed by an anchor that identical windows share. Windows with a unique anchor cannot be repeated and
are never sorted. The rest are shuffled as text segments that each hold a run of windows, and segments are
deduplicated before the shuffle. Oversized buckets are split using longer anchors, up to whole windows.
Anchor hashes are used only for partitioning: matching compares the actual bytes, and no match is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    make_valid_utf8,
    octet_length,
    struct,
)

from voxelgrove.llm.corpus import DOC_KEY_TYPE, doc_key, utf8_bytes
from voxelgrove.llm.kernels.batches import chunk_by_size, split_batches
from voxelgrove.llm.kernels.pieces import (
    cut_at_anchors,
    cut_outside_runs,
    list_anchors,
    remove_outside_runs,
    find_non_repeated_runs,
)
from voxelgrove.llm.kernels.suffixes import MAX_LENGTH
from voxelgrove.llm.shuffles import checkpoint_to_scratch
from voxelgrove.llm.spans import SPANS_TYPE
from voxelgrove.runtime import repartition_by_keys, broadcast_if_small, union_all

_BYTES_PER_BATCH = 2 << 20
_SORTED_BYTES_PER_BATCH = 4 << 20

_ANCHORS_SCHEMA = "anchor bigint, n bigint, doc_id bigint, version bigint, run bigint"
_SEGMENTS_SCHEMA = f"key {DOC_KEY_TYPE}, start bigint, copies bigint, bytes binary, anchor bigint, n_anchors bigint"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for the minimum repeat length and whether to keep the first occurrence.

    `max_bucket_bytes` limits the size of the windows one task sorts at a time. It does not affect the result.
    """

    min_bytes: int = 200
    keep_first: bool = True
    max_bucket_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= MAX_LENGTH:
            raise ValueError(f"min_bytes must be between 1 and {MAX_LENGTH}")

    def anchor_lengths(self) -> list[int]:
        """Return anchor lengths from a third of a window to a full window, dividing the gap by 5 each step."""
        gaps = [2 * self.min_bytes // 3]
        while gaps[-1]:
            gaps.append(gaps[-1] // 5)
        return [self.min_bytes - gap for gap in gaps]


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove all bytes covered by repeated windows, returning `(doc_id, n_bytes, spans, kept, text)` per row.

    With `keep_first`, a window is repeated if it also occurs earlier, ordered by `doc_id` (nulls first) and then
    offset. Otherwise, it is repeated if it occurs anywhere else. Matches may overlap and may be within a single
    document, but never cross document boundaries, and are evaluated against the original input.

    `spans` are the maximal removed ranges of UTF-8 bytes, and `kept` is the rest. `text` is `kept` with U+FFFD
    for any partially removed character. Null text is treated as empty. Rows with the same id and text get the
    same result, so with `keep_first` they all count as the first occurrence. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = docs.select(doc_key().alias("key"), utf8_bytes().alias("bytes"))
    window_length = settings.min_bytes
    anchor_length = settings.anchor_lengths()[0]
    unique_anchor_runs = _collect_runs_by_document(
        _find_unique_anchor_runs(
            _map_in_batches(
                texts, list_anchors, _ANCHORS_SCHEMA, window_length, anchor_length
            )
        )
    )
    segments = _map_in_batches(
        _with_runs(texts, unique_anchor_runs),
        cut_outside_runs,
        _SEGMENTS_SCHEMA,
        window_length,
        anchor_length,
    )
    unmatched_runs = _collect_runs_by_document(
        _search_buckets(_bucket_segments(segments, settings), settings)
    )

    retained_runs = (
        unique_anchor_runs.union(unmatched_runs)
        .groupBy("key")
        .agg(flatten(collect_list("runs")).alias("runs"))
    )
    result = _map_in_batches(
        _with_runs(texts, retained_runs),
        remove_outside_runs,
        _RESULT_SCHEMA,
        window_length,
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _map_in_batches(
    df: DataFrame,
    kernel: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    *kernel_args: int,
) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", _BYTES_PER_BATCH):
            yield from kernel(batch, *kernel_args)

    return df.mapInArrow(apply_kernel, schema)


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    return checkpoint_to_scratch(
        runs.repartition("key").groupBy("key").agg(collect_list("run").alias("runs"))
    )


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    joined = texts.join(runs.hint("merge"), "key", "left")
    return joined.withColumn("runs", coalesce("runs", array().cast("array<bigint>")))


def _find_unique_anchor_runs(anchors: DataFrame) -> DataFrame:
    """Return `(key, run)` for runs whose anchor occurs once in the corpus, avoiding a join on anchors."""
    location_aggs = [F.max(name).alias(name) for name in ("doc_id", "version", "run")]
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("n").alias("n"), *location_aggs)
        .filter(col("n") == 1)
    )
    return unique_anchors.select(struct("doc_id", "version").alias("key"), "run")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its first position and occurrence count."""
    deduplicated = segments.groupBy("anchor", "bytes").agg(
        F.min(struct("key", "start")).alias("first"),
        F.sum("copies").alias("copies"),
        F.max("n_anchors").alias("n_anchors"),
    )
    n_bytes = octet_length("bytes").alias("n_bytes")
    return checkpoint_to_scratch(
        deduplicated.select(
            "first.*", "copies", "bytes", "anchor", "n_anchors", n_bytes
        )
    )


def _bucket_segments(segments: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Group segments into size-limited buckets so that all occurrences of a window share a bucket."""
    window_length = settings.min_bytes
    bucket_bytes = (F.sum(col("n_bytes") - window_length + 1) * window_length).alias(
        "size"
    )
    segments = _deduplicate_segments(segments)
    finalized = []
    for anchor_length in settings.anchor_lengths()[1:]:
        bucket_sizes = segments.groupBy("anchor").agg(bucket_bytes)
        oversized = broadcast_if_small(
            bucket_sizes.filter(col("size") > settings.max_bucket_bytes).select(
                "anchor"
            )
        )
        if oversized.isEmpty():
            break
        finalized.append(segments.join(oversized, "anchor", "left_anti"))
        subsegments = _map_in_batches(
            segments.join(oversized, "anchor"),
            cut_at_anchors,
            _SEGMENTS_SCHEMA,
            window_length,
            anchor_length,
        )
        segments = _deduplicate_segments(subsegments)

    segment_list = collect_list(struct("key", "start", "copies", "bytes")).alias(
        "pieces"
    )
    grouped = repartition_by_keys(union_all([*finalized, segments]), "anchor").groupBy(
        "anchor"
    )
    return grouped.agg(
        segment_list, bucket_bytes, F.sum("n_anchors").alias("n_anchors")
    )


def _search_buckets(buckets: DataFrame, settings: RepeatSettings) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                batch["size"].to_numpy(), _SORTED_BYTES_PER_BATCH
            ):
                yield find_non_repeated_runs(
                    batch[chunk], settings.min_bytes, settings.keep_first
                )

    return buckets.mapInArrow(search_batches, f"key {DOC_KEY_TYPE}, run bigint")
