"""Score records with saved trees, stored as a table with one row per node.

Spark ML cannot build a model from such a table, and a join per tree level would shuffle every record
thirty times. The trees are therefore broadcast and evaluated map-side on each batch of records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, zip_with

from voxelgrove.kernels.patches import Patches, decode_patches
from voxelgrove.kernels.trees import PackedTrees, model_sums
from voxelgrove.models.broadcasts import (
    MAX_BROADCAST_NODES,
    TreeBroadcasts,
    unpack_trees,
)
from voxelgrove.operators.voting import with_vote
from voxelgrove.runtime import materialize
from voxelgrove.settings import (
    DARK_THRESHOLD,
    MODELS,
    STANDARD_PATCH,
    UNANIMOUS_VOTE_COUNT,
    PatchShape,
    get_prediction_column,
    score_column_of,
)

# Returns one numeric row per patch. Results must be additive across subsets of the trees.
TreeFunction = Callable[[list[PackedTrees], Patches], np.ndarray]


class TreeScorer:
    """Applies the saved `models` to the `voxels` column without shuffling records.

    The forest predicts foreground if over half its trees do, a boosted model if its weighted leaf sum is
    positive. Voxels can be an array or the validated text from `records.with_voxels`. Records whose voxels
    are null or have the wrong shape get null results.

    An ensemble of at most `max_nodes` nodes uses a single broadcast. A larger one is applied in several
    passes over the records, each with as many trees as fit within that limit.
    """

    def __init__(
        self,
        nodes: DataFrame,
        models: Sequence[str] = MODELS,
        shape: PatchShape = STANDARD_PATCH,
        dark_limit: float = DARK_THRESHOLD,
        max_nodes: int = MAX_BROADCAST_NODES,
    ):
        self.models = tuple(models)
        self.shape = shape
        self.dark_limit = dark_limit
        self.trees = TreeBroadcasts(nodes, self.models, shape, max_nodes)

    def score(self, records: DataFrame) -> DataFrame:
        """Add each model's prediction and score: the count of foreground tree votes, or the weighted leaf sum."""
        scored = self.sum_over_trees(
            records, partial(model_sums, self.models), "_scores"
        )
        output_columns = {}
        for index, model in enumerate(self.models):
            score = col("_scores")[index]
            output_columns[score_column_of(model)] = score
            output_columns[get_prediction_column(model)] = (
                score > self.trees.cutoff(model)
            ).cast("double")
        return scored.withColumns(output_columns).drop("_scores")

    def classify(
        self, records: DataFrame, min_votes: int = UNANIMOUS_VOTE_COUNT
    ) -> DataFrame:
        """Replace `voxels` with the three models' predictions and their ensemble `vote`."""
        classified = with_vote(self.score(records), min_votes)
        return classified.drop("voxels", "n_votes", *map(score_column_of, self.models))

    def sum_over_trees(
        self, records: DataFrame, tree_fn: TreeFunction, output_col: str
    ) -> DataFrame:
        """Add the array column `output_col`, the element-wise sum of the `tree_fn` results over all passes."""
        summed = records.withColumn(
            output_col, self._as_column(tree_fn, self.trees.first_pass)
        )
        for tree_broadcast in self.trees.later_passes():
            total = zip_with(
                output_col,
                self._as_column(tree_fn, tree_broadcast),
                lambda acc, x: acc + x,
            )
            summed = materialize(summed.withColumn(output_col, total))
        return summed

    def _as_column(self, tree_fn: TreeFunction, tree_broadcast: Broadcast) -> Column:
        patch_size = self.shape.size
        dark_limit = self.dark_limit

        @arrow_udf("array<double>")
        def walk_trees(voxels: pa.Array) -> pa.Array:
            patches, is_valid = decode_patches(voxels, patch_size, dark_limit)
            results = tree_fn(unpack_trees(tree_broadcast), patches)
            offsets = (
                np.concatenate([[0], np.cumsum(is_valid)]).astype(np.int32)
                * results.shape[1]
            )
            return pa.ListArray.from_arrays(
                offsets, results.ravel(), mask=pa.array(~is_valid)
            )

        # The UDF is deterministic. Marking it nondeterministic stops Spark re-evaluating it in filters on its result.
        return walk_trees.asNondeterministic()("voxels")
