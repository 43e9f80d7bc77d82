"""Vectorized decision tree inference on batches of patches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from voxelgrove.kernels.patches import Patches

# Number of tree traversals per batch, sized so that working arrays fit in the CPU cache.
_TRAVERSALS_PER_BATCH = 1 << 15


class PackedTrees(NamedTuple):
    """Consecutive trees of one model, packed into arrays indexed by node.

    Split nodes come first, and each leaf is its own child. The left and right `children` of node `n` are at
    `2n` and `2n + 1`. A leaf's `value` is its contribution to the score. `first_tree` is the index of the first
    of these trees in the model. A sum at or below `veto_limit` means that the model predicts background.
    """

    model: str
    first_tree: int
    veto_limit: float
    n_splits: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    gain: np.ndarray


def iter_leaf_indices(
    trees: PackedTrees, patches: Patches
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice of the patches and the leaf index that each patch reaches in each tree."""
    n_trees = len(trees.roots)
    feature_offsets = patches.offsets[trees.feature]

    def descend(node: np.ndarray, origin: np.ndarray) -> np.ndarray:
        """Descend two levels, the full depth of a boosted tree. Finished traversals stay at their leaf."""
        for _ in range(2):
            goes_right = patches.cells.take(
                origin + feature_offsets.take(node)
            ) > trees.threshold.take(node)
            node = trees.children.take(2 * node + goes_right)
        return node

    batch_size = max(1, _TRAVERSALS_PER_BATCH // n_trees)
    for start in range(0, len(patches.origins), batch_size):
        origins = patches.origins[start : start + batch_size]
        nodes = descend(trees.roots, origins[:, None]).ravel()
        active = np.flatnonzero(nodes < trees.n_splits)
        while len(active):
            nodes[active] = next_nodes = descend(
                nodes.take(active), origins.take(active // n_trees)
            )
            active = active.compress(next_nodes < trees.n_splits)
        yield slice(start, start + batch_size), nodes.reshape(-1, n_trees)


def sum_leaf_values(
    parts: Sequence[PackedTrees], patches: Patches, stop_at_veto: bool = False
) -> np.ndarray:
    """Return the sum of leaf values for each patch and model part.

    With `stop_at_veto`, once a model classifies a patch as background, later parts skip it and report -inf.
    """
    sums = np.full((len(patches.origins), len(parts)), -np.inf)
    active = np.arange(len(patches.origins))
    for column, trees in enumerate(parts):
        for batch_slice, leaves in iter_leaf_indices(
            trees, patches._replace(origins=patches.origins[active])
        ):
            sums[active[batch_slice], column] = trees.value.take(leaves).sum(axis=1)
        if stop_at_veto:
            active = active[sums[active, column] > trees.veto_limit]
    return sums


def model_sums(
    models: Sequence[str],
    parts: Sequence[PackedTrees],
    patches: Patches,
    stop_at_veto: bool = False,
) -> np.ndarray:
    """Return `sum_leaf_values` with one column per entry in `models`. Models missing from `parts` get 0."""
    sums = np.zeros((len(patches.origins), len(models)))
    sums[:, [models.index(trees.model) for trees in parts]] = sum_leaf_values(
        parts, patches, stop_at_veto
    )
    return sums


def is_unanimous_foreground(
    parts: Sequence[PackedTrees], patches: Patches
) -> np.ndarray:
    """Check whether each patch is classified as foreground by every model fully contained in `parts`."""
    veto_limits = [trees.veto_limit for trees in parts]
    return (sum_leaf_values(parts, patches, stop_at_veto=True) > veto_limits).all(
        axis=1
    )


def count_split_visits(trees: PackedTrees, leaf_counts: np.ndarray) -> np.ndarray:
    """Count the traversals through each split node, given the number that ended at each leaf."""
    parent = np.full(len(leaf_counts), -1)
    parent[trees.children[: 2 * trees.n_splits]] = np.repeat(
        np.arange(trees.n_splits), 2
    )
    visits = np.zeros(trees.n_splits, np.int64)
    nodes = np.flatnonzero(leaf_counts)
    counts = leaf_counts[nodes]
    while len(nodes):
        nodes = parent[nodes]
        nodes, counts = nodes[nodes >= 0], counts[nodes >= 0]
        np.add.at(visits, nodes, counts)
    return visits
