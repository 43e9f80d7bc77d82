"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints are bucketed by their bits under each of a few masks. The masks are built so that any set of
up to `radius` bits is excluded by one of them, so no pair within the radius is missed; see Pagh, "Locality-sensitive
hashing without false negatives", 2016. Oversized buckets are split with covering masks over their remaining bits.

Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size forms a
single shingle. Null or blank text has fingerprint 0 and is matched like any other text. Null ids sort
first. Empty input returns no rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    size,
)

from voxelgrove.llm.components import connected_components
from voxelgrove.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    pack_columns,
    unpack_columns,
    utf8_bytes,
)
from voxelgrove.llm.kernels.batches import value_lengths, split_batches
from voxelgrove.llm.kernels.fingerprints import simhash, build_spanning_forest
from voxelgrove.llm.shuffles import skew_join, checkpoint_to_scratch
from voxelgrove.runtime import repartition_by_keys, broadcast_if_small, union_all

_BITS = 64
_MEMBERS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints match within Hamming distance `radius`. `max_bucket` limits work without affecting the result."""

    shingle_words: int = 3
    radius: int = 3
    max_bucket: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.max_bucket < 2**self.radius
        ):
            raise ValueError(
                "need shingle_words >= 1, radius >= 0 and max_bucket >= 2 ** radius"
            )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending `base_mask`, such that any `radius` other bits are all unset in some mask.

    Each remaining bit is assigned a non-zero vector over GF(2) of length `radius` + 1. The mask for a vector v sets
    the bits whose vector is not orthogonal to v, and any `radius` vectors have a common orthogonal vector.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    # The sign bit has a negative value in two's complement.
    bit_values = [-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in free_bits]
    return [
        base_mask
        + sum(
            value
            for i, value in enumerate(bit_values)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges `(node, other)` giving distinct fingerprints the same components as all pairs within the radius."""
    members, masks, levels = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        child_masks_json = json.dumps(
            {mask: covering_masks(settings.radius, mask) for mask in masks}
        )
        child_masks = from_json(lit(child_masks_json), "map<string, array<bigint>>")[
            col("mask").cast("string")
        ]
        members = members.select("fingerprint", explode(child_masks).alias("mask"))
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))

        bucket_sizes = members.groupBy("mask", "bits").count()
        oversized = broadcast_if_small(
            bucket_sizes.filter(col("count") > settings.max_bucket).drop("count")
        )
        levels.append(members.join(oversized, ["mask", "bits"], "left_anti"))
        members = members.join(oversized, ["mask", "bits"], "left_semi")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "members", _MEMBERS_PER_BATCH):
            endpoints = build_spanning_forest(
                batch["members"].flatten().to_numpy(),
                value_lengths(batch["members"]),
                settings.radius,
            )
            yield pa.record_batch(list(endpoints), ["node", "other"])

    grouped = repartition_by_keys(union_all(levels), "mask", "bits").groupBy(
        "mask", "bits"
    )
    buckets = grouped.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return buckets.select("members").mapInArrow(
        build_edges, "node bigint, other bigint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [simhash(text.as_py(), shingle_words) for text in batch["bytes"]],
                pa.int64(),
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    texts = docs.select(doc_key().alias("key"), utf8_bytes().alias("bytes"))
    return texts.mapInArrow(hash_batches, f"key {DOC_KEY_TYPE}, fingerprint bigint")


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct fingerprint with its `first` document and the `root` of its connected component."""
    distinct = checkpoint_to_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct, settings)
    ).withColumnRenamed("node", "fingerprint")
    return checkpoint_to_scratch(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each row of `docs`, including duplicate rows.

    `component_id` is the minimum id in the document's connected component. Other columns are ignored.
    """
    fingerprints = checkpoint_to_scratch(
        _compute_fingerprints(docs, settings.shingle_words)
    )
    clusters = _cluster_fingerprints(fingerprints, settings)
    n_docs = fingerprints.count()
    components = clusters.groupBy("root").agg(
        F.min("first")["doc_id"].alias("component_id")
    )
    component_lookup = skew_join(
        clusters, components, "root", "fingerprint", n_docs
    ).select("fingerprint", "component_id")
    return skew_join(
        fingerprints, component_lookup, "fingerprint", "key", n_docs
    ).select("key.doc_id", *component_lookup.columns)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row with the minimum id from each connected component, preserving all columns."""
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, settings.shingle_words), settings
    )
    canonical_keys = clusters.groupBy("root").agg(F.min("first").alias("key"))
    canonical_docs = pack_columns(docs, doc_key().alias("key")).join(
        canonical_keys.hint("merge"), "key"
    )
    return unpack_columns(canonical_docs.dropDuplicates(["key"]))
