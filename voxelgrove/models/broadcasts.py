"""Broadcast saved trees to the executors in chunks of bounded size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voxelgrove.errors import ModelError
from voxelgrove.kernels.trees import PackedTrees
from voxelgrove.models.packing import pack_trees, plan_passes
from voxelgrove.runtime import collect_if_small
from voxelgrove.settings import FOREST, PatchShape

# A packed node takes at most 48 bytes, so one broadcast stays below 200 MB.
MAX_BROADCAST_NODES = 4_000_000


class TreeBroadcasts:
    """Broadcasts the trees of `models`, split into passes of at most `max_nodes` nodes each.

    Most ensembles fit in a single pass. Larger ones are collected to the driver one pass at a time.
    """

    def __init__(
        self, nodes: DataFrame, models: Sequence[str], shape: PatchShape, max_nodes: int
    ):
        self._shape = shape
        self._nodes = nodes.filter(col("model").isin(*models))
        self._all_nodes = collect_if_small(self._nodes, max_nodes)
        tree_sizes = self._tree_sizes()
        self.n_trees = {
            model: sum(tree_model == model for tree_model, _ in tree_sizes)
            for model in models
        }
        if missing := [model for model, count in self.n_trees.items() if not count]:
            raise ModelError(f"there are no trees for {', '.join(missing)}")
        self._passes = plan_passes(tree_sizes, max_nodes)

    @property
    def n_passes(self) -> int:
        return len(self._passes)

    def cutoff(self, model: str) -> float:
        """Return the score above which a model predicts foreground: half a forest's trees, or a margin of 0."""
        return self.n_trees[model] / 2 if model == FOREST else 0.0

    @cached_property
    def first_pass(self) -> Broadcast:
        """The cached broadcast for the first pass. It stays on the executors for as long as it is in use."""
        return self._broadcast(0)

    def later_passes(self) -> Iterator[Broadcast]:
        """Yield a broadcast per remaining pass. Advancing destroys it, so materialize its results first."""
        for pass_index in range(1, self.n_passes):
            tree_broadcast = self._broadcast(pass_index)
            try:
                yield tree_broadcast
            finally:
                tree_broadcast.destroy()

    def _tree_sizes(self) -> dict[tuple[str, int], int]:
        if self._all_nodes is not None:
            return Counter(
                zip(
                    self._all_nodes["model"].to_pylist(),
                    self._all_nodes["tree_no"].to_pylist(),
                )
            )
        counts = self._nodes.groupBy("model", "tree_no").count().collect()
        return {(model, tree_no): n_nodes for model, tree_no, n_nodes in counts}

    def _nodes_of_pass(self, pass_index: int) -> pa.Table:
        if self._all_nodes is not None:
            return self._all_nodes
        predicates = (
            (col("model") == model)
            & col("tree_no").between(tree_numbers[0], tree_numbers[-1])
            for model, tree_numbers in self._passes[pass_index].items()
        )
        return self._nodes.filter(reduce(or_, predicates)).toArrow()

    def _broadcast(self, pass_index: int) -> Broadcast:
        nodes = self._nodes_of_pass(pass_index)
        packed_models = []
        for model, tree_numbers in self._passes[pass_index].items():
            first_tree = sum(
                len(earlier_pass.get(model, ()))
                for earlier_pass in self._passes[:pass_index]
            )
            # A subset of a model's trees cannot determine its prediction, so disable early rejection for it.
            veto_limit = (
                self.cutoff(model)
                if len(tree_numbers) == self.n_trees[model]
                else -np.inf
            )
            packed_models.append(
                tuple(pack_trees(nodes, model, first_tree, veto_limit, self._shape))
            )
        return self._nodes.sparkSession.sparkContext.broadcast(packed_models)


def unpack_trees(tree_broadcast: Broadcast) -> list[PackedTrees]:
    """Rebuild a pass's trees in a task. They are broadcast as plain tuples, which deserialize without this package."""
    return [PackedTrees(*fields) for fields in tree_broadcast.value]
