"""Pack a table of tree nodes into flat arrays for traversal on the executors."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from voxelgrove.errors import ModelError
from voxelgrove.kernels.trees import PackedTrees
from voxelgrove.settings import FOREGROUND, FOREST, PatchShape

ROOT_NODE = 1

# A node with a null in any of these columns is a leaf.
_SPLIT_COLUMNS = ("feature", "threshold", "left_no", "right_no")


def plan_passes(
    tree_sizes: Mapping[tuple[str, int], int], max_nodes: int
) -> list[dict[str, list[int]]]:
    """Group `(model, tree_no)` keys into passes of at most `max_nodes` nodes, listing each pass's trees by model.

    Smaller models come first because they are the cheapest way to reject a record early.
    """
    model_sizes: Counter[str] = Counter()
    for (model, _), size in tree_sizes.items():
        model_sizes[model] += size
    passes: list[dict[str, list[int]]] = []
    remaining_capacity = 0
    for model, tree_no in sorted(
        tree_sizes, key=lambda tree_key: (model_sizes[tree_key[0]], tree_key)
    ):
        size = tree_sizes[model, tree_no]
        if size > max_nodes:
            raise ModelError(
                f"tree {tree_no} of {model} alone has over {max_nodes} nodes"
            )
        if size > remaining_capacity:
            passes.append({})
            remaining_capacity = max_nodes
        passes[-1].setdefault(model, []).append(tree_no)
        remaining_capacity -= size
    return passes


def pack_trees(
    nodes: pa.Table, model: str, first_tree: int, veto_limit: float, shape: PatchShape
) -> PackedTrees:
    """Pack one model's nodes, validating that every traversal terminates and feature indices are in bounds."""
    nodes = nodes.filter(pc.equal(nodes["model"], model))
    is_split = np.all(
        [nodes[name].is_valid().to_numpy() for name in _SPLIT_COLUMNS], axis=0
    )
    splits = nodes.filter(is_split)
    leaves = nodes.filter(~is_split)
    nodes = pa.concat_tables([splits, leaves])
    node_index = pd.MultiIndex.from_arrays(
        [nodes["tree_no"].to_numpy(), nodes["node_no"].to_numpy()]
    )

    def find_indices(tree_no: np.ndarray, node_no: np.ndarray) -> np.ndarray:
        return node_index.get_indexer(pd.MultiIndex.from_arrays([tree_no, node_no]))

    tree_numbers = np.unique(nodes["tree_no"].to_numpy())
    roots = find_indices(tree_numbers, np.full_like(tree_numbers, ROOT_NODE))
    children = [
        find_indices(splits["tree_no"].to_numpy(), splits[side].to_numpy())
        for side in ("left_no", "right_no")
    ]
    child_indices = np.column_stack(children).ravel()
    referenced_indices = np.concatenate([roots, child_indices])
    if referenced_indices.min() < 0 or np.bincount(referenced_indices).max() > 1:
        raise ModelError(f"the nodes of {model} do not form whole trees")
    feature = splits["feature"].to_numpy().astype(np.int64)
    if ((feature < 0) | (feature >= shape.size)).any():
        raise ModelError(
            f"{model} uses features that a patch of {shape.size} voxels does not have"
        )

    prediction = nodes["prediction"].to_numpy()
    value = (
        prediction == FOREGROUND
        if model == FOREST
        else prediction * nodes["tree_weight"].to_numpy()
    )
    return PackedTrees(
        model=model,
        first_tree=first_tree,
        veto_limit=veto_limit,
        n_splits=len(splits),
        roots=roots,
        feature=np.pad(feature, (0, len(leaves))),
        threshold=np.pad(splits["threshold"].to_numpy(), (0, len(leaves))),
        children=np.concatenate(
            [child_indices, np.repeat(np.arange(len(splits), len(nodes)), 2)]
        ),
        value=value.astype(np.float64),
        gain=splits["gain"].fill_null(0.0).to_numpy(),
    )
