"""Diagnostics for saved tree models. Each function reads records once per pass and never shuffles them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from voxelgrove.functions.geometry import ORIENTATIONS, source_indices
from voxelgrove.kernels.patches import Patches, decode_patches
from voxelgrove.kernels.trees import (
    PackedTrees,
    model_sums,
    iter_leaf_indices,
    count_split_visits,
)
from voxelgrove.models.broadcasts import unpack_trees
from voxelgrove.models.scoring import TreeScorer
from voxelgrove.runtime import materialize, union_all


def vote_in_all_orientations(scorer: TreeScorer, records: DataFrame) -> DataFrame:
    """Add `votes`, the unanimous vote for each of the eight orientations, starting with the original.

    Patches are not copied: each orientation reads the same patch through an index permutation.
    """
    models = scorer.models
    permutations = [
        source_indices(name, scorer.shape.width, scorer.shape.depth)
        for name in ORIENTATIONS
    ]

    def score_orientations(
        packed_models: list[PackedTrees], patches: Patches
    ) -> np.ndarray:
        oriented_views = (
            patches._replace(offsets=permutation) for permutation in permutations
        )
        return np.hstack(
            [
                model_sums(models, packed_models, view, stop_at_veto=True)
                for view in oriented_views
            ]
        )

    def build_vote(orientation: int) -> Column:
        indexed_models = enumerate(models, start=orientation * len(models))
        return reduce(
            and_,
            (
                col("_scores")[index] > scorer.trees.cutoff(model)
                for index, model in indexed_models
            ),
        )

    votes = array(
        *(
            build_vote(orientation).cast("double")
            for orientation in range(len(permutations))
        )
    )
    return (
        scorer.sum_over_trees(records, score_orientations, "_scores")
        .withColumn("votes", votes)
        .drop("_scores")
    )


def staged_margins(scorer: TreeScorer, records: DataFrame) -> DataFrame:
    """Return one row per record, `model` and `n_rounds`, with the `margin` after that many trees."""
    n_trees = scorer.trees.n_trees
    # A record's margins are stored in one array. Each model has a contiguous slice with one element per tree.
    offsets = dict(zip(n_trees, accumulate(n_trees.values(), initial=0)))

    def accumulate_margins(
        packed_models: list[PackedTrees], patches: Patches
    ) -> np.ndarray:
        margins = np.zeros((len(patches.origins), sum(n_trees.values())))
        for trees in packed_models:
            start = offsets[trees.model]
            model_margins = margins[
                :, start + trees.first_tree : start + n_trees[trees.model]
            ]
            for patch_rows, leaves in iter_leaf_indices(trees, patches):
                model_margins[patch_rows, : len(trees.roots)] = trees.value.take(leaves)
            np.cumsum(model_margins, axis=1, out=model_margins)
        return margins

    slices = (
        struct(
            lit(model).alias("model"),
            F.slice("_margins", start + 1, n_trees[model]).alias("_own"),
        )
        for model, start in offsets.items()
    )
    by_model = scorer.sum_over_trees(records, accumulate_margins, "_margins").select(
        "*", inline(array(*slices))
    )
    staged = by_model.drop("voxels", "_margins").select(
        "*", posexplode("_own").alias("n_rounds", "margin")
    )
    return staged.withColumn("n_rounds", col("n_rounds") + 1).drop("_own")


def count_feature_visits(scorer: TreeScorer, records: DataFrame) -> DataFrame:
    """Return the split visit count `n_visits` and the visit-weighted total `gain` per `model` and `feature`."""
    counts = [_count_visits_per_partition(scorer, records, scorer.trees.first_pass)]
    counts += [
        materialize(_count_visits_per_partition(scorer, records, trees))
        for trees in scorer.trees.later_passes()
    ]
    sums = (F.sum(name).alias(name) for name in ("n_visits", "gain"))
    return union_all(counts).groupBy("model", "feature").agg(*sums)


def _count_visits_per_partition(
    scorer: TreeScorer, records: DataFrame, tree_broadcast: Broadcast
) -> DataFrame:
    """Count only leaf visits in each partition, then derive the visits to their ancestor splits."""
    patch_size = scorer.shape.size
    dark_limit = scorer.dark_limit

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_counts = [
            (trees, np.zeros(len(trees.value), np.int64))
            for trees in unpack_trees(tree_broadcast)
        ]
        for batch in batches:
            patches, _ = decode_patches(batch["voxels"], patch_size, dark_limit)
            for trees, leaf_counts in model_counts:
                for _, leaves in iter_leaf_indices(trees, patches):
                    np.add.at(leaf_counts, leaves.ravel(), 1)
        for trees, leaf_counts in model_counts:
            yield _aggregate_by_feature(trees, count_split_visits(trees, leaf_counts))

    return records.select("voxels").mapInArrow(
        count_visits, "model string, feature int, n_visits long, gain double"
    )


def _aggregate_by_feature(
    trees: PackedTrees, split_visits: np.ndarray
) -> pa.RecordBatch:
    feature = trees.feature[: trees.n_splits]
    n_visits = np.bincount(feature, split_visits).astype(np.int64)
    gain = np.bincount(feature, split_visits * trees.gain).astype(np.float64)
    visited = np.flatnonzero(n_visits).astype(np.int32)
    model = pa.repeat(trees.model, len(visited))
    return pa.record_batch(
        {
            "model": model,
            "feature": visited,
            "n_visits": n_visits[visited],
            "gain": gain[visited],
        }
    )
