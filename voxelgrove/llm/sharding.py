"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

Each level uses straw selection: every child gets a hash of the document id and its own name, scaled by its
weight, and the highest score is selected; see Weil et al., "CRUSH", 2006. A child is selected in proportion to
its weight, and its score is independent of its siblings, so when weights change, documents move only into or
out of the subtrees whose weight changed. All steps are DataFrame operations.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    from_json,
    inline,
    lit,
    log1p,
    struct,
    transform,
)

from voxelgrove.functions.draws import uniform_draw
from voxelgrove.llm.corpus import pack_columns, unpack_columns
from voxelgrove.llm.shuffles import MAX_TIES, with_random_draws, with_prefix_sums

PLACEMENT_COLUMNS = ("region", "rack", "shard", "slot")

# Number of blocks each shard is split into for row numbering.
_SLOT_BLOCKS = 4096
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. The weight of a rack or region is the sum of its shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions sequentially.

    When all regions are full, adding a shard creates a new region, so documents move only to the new shard.
    """
    racks = [number // shards_per_rack for number in range(n_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def select_shard(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the `(region, rack, shard)` struct for a key. Shards with weight 0 are never selected."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must be distinct")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError("shard weights must be finite, not negative and not all 0")

    weights = {
        (shard.region, shard.rack, shard.number): shard.weight
        for shard in tree
        if shard.weight
    }
    node_index, paths = lit(0), [()]
    for depth in (1, 2, 3):
        subtree_weights = defaultdict(float)
        for path, weight in sorted(weights.items()):
            subtree_weights[path[:depth]] += weight
        children = {parent: [] for parent in paths}
        for index, (path, weight) in enumerate(subtree_weights.items()):
            children[path[:-1]].append(
                {"index": index, "name": json.dumps(path), "weight": weight}
            )
        children_by_parent = _json_literal(
            list(children.values()),
            "array<array<struct<index: int, name: string, weight: double>>>",
        )
        node_index, paths = _straw_select(
            key, children_by_parent[node_index], seed
        ), list(subtree_weights)
    leaves = [dict(zip(PLACEMENT_COLUMNS, path)) for path in paths]
    return _json_literal(
        leaves, "array<struct<region: string, rack: string, shard: int>>"
    )[node_index]


def _json_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _straw_select(key: Column, children: Column, seed: int) -> Column:
    def score_child(child: Column) -> Column:
        straw_length = (
            log1p(-uniform_draw([child["name"], key], "straw", seed)) / child["weight"]
        )
        return struct(straw_length.alias("length"), child["index"].alias("index"))

    return array_max(transform(children, score_child))["index"]


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], seed: int = 0, max_ties: int = MAX_TIES
) -> DataFrame:
    """Add `region`, `rack` and `shard`, based only on `doc_id`, and `slot`, the row's position in its shard.

    Slots are contiguous from 0, in a seeded random order, so each shard is already shuffled for training.
    Rows with the same id (such as upsampled copies from a mix) or a null id share a shard and are spread
    across its slots; if there are more than `max_ties` of them, they are numbered across multiple tasks. Other
    columns pass through regardless of content, except that those named like the new columns are replaced.
    Empty input returns no rows.
    """
    key = col("doc_id").cast("bigint")
    assigned = pack_columns(
        docs,
        "doc_id",
        select_shard(key, tree, seed).alias("place"),
        replacing=PLACEMENT_COLUMNS,
    )
    assigned = assigned.withColumn("shard", col("place.shard"))
    bucketed = with_random_draws(assigned, key, "slot", seed, max_ties).withColumns(
        {"block": floor(col("draw") * _SLOT_BLOCKS), "rows": lit(1).cast("bigint")}
    )
    numbered = with_prefix_sums(
        bucketed, ["shard", "block"], ["draw", "doc_id"], ["rows"]
    )
    slot = (
        col("rows_before").cast("decimal(19, 0)") * col("stride") % col("n_slots")
    ).cast("bigint")
    return unpack_columns(
        numbered.join(broadcast(_compute_shard_strides(assigned)), "shard"),
        "place.*",
        slot.alias("slot"),
    )


def slot_stride(n_slots: int) -> int:
    """Return a stride coprime with `n_slots` that visits every slot once and spaces successive visits far apart."""
    return next(
        stride
        for stride in count(round(n_slots * _INVERSE_GOLDEN_RATIO))
        if math.gcd(stride, n_slots) == 1
    )


def _compute_shard_strides(assigned: DataFrame) -> DataFrame:
    """Return `(shard, n_slots, stride)`, with at most one row per shard."""
    shard_sizes = assigned.groupBy("shard").count().collect()
    strides = [
        {"shard": shard, "n_slots": size, "stride": slot_stride(size)}
        for shard, size in shard_sizes
    ]
    strides_literal = _json_literal(
        strides, "array<struct<shard: int, n_slots: bigint, stride: bigint>>"
    )
    return assigned.sparkSession.range(1, numPartitions=1).select(
        inline(strides_literal)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` as `shard=<n>/part=<m>` Parquet partitions, each sorted by slot."""
    parts = sharded.withColumn("part", floor(col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
