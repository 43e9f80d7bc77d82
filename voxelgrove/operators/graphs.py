"""Build the nerve connectivity graph from voxel skeletons.

Points with exactly two neighbours form the edges. All other points, the endpoints and junctions, form the
nodes. Each edge and node is identified by its minimum voxel position, formatted as `z:r:c`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from voxelgrove.operators.components import (
    AXES,
    MAX_LINKS_PER_TASK,
    POINT_TILE_SIZE,
    label_components,
    neighbour_offsets,
    voxel_position,
    with_neighbours,
)
from voxelgrove.operators.strips import VOXEL_KEY
from voxelgrove.operators.tiles import Extent

# The distance between voxels along z, r and c. In microscopy, slice spacing often exceeds pixel spacing.
Spacing = tuple[float, float, float]
UNIT_SPACING = (1.0, 1.0, 1.0)


class NerveGraph:
    """The edges and nodes of a point set. Components are labelled once, when the graph is constructed."""

    def __init__(
        self,
        points: DataFrame,
        tile_size: Extent = POINT_TILE_SIZE,
        max_links: int = MAX_LINKS_PER_TASK,
    ):
        flagged_points = with_neighbours(points).withColumn(
            "on_edge", bit_count("neighbours") == 2
        )
        self._parts = label_components(
            flagged_points, ["scan_id", "on_edge"], tile_size, max_links
        )

    def edges(self) -> DataFrame:
        """Return one row per `edge`, with `from_node`, `to_node` and `n_voxels`. An isolated cycle has null nodes."""
        return self.measured_edges().drop("length", "span", "tortuosity")

    def measured_edges(self, spacing: Spacing = UNIT_SPACING) -> DataFrame:
        """Return the edges with node-to-node path `length`, straight-line `span`, and their ratio, `tortuosity`."""
        is_node = col("node").isNotNull()
        step_length = _distance((col(f"d_{axis}") for axis in AXES), spacing)
        start_point, end_point = (
            agg_fn(when(is_node, voxel_position())) for agg_fn in (F.min, F.max)
        )
        by_edge = (
            self._contacts()
            .join(self._node_voxels(), list(VOXEL_KEY), "left")
            .groupBy("scan_id", "component")
        )
        metrics = by_edge.agg(
            _format_voxel_id(F.min("node")).alias("from_node"),
            _format_voxel_id(F.max("node")).alias("to_node"),
            expr("count(*) div 2").alias("n_voxels"),
            # A step within an edge appears twice, once per direction. A step to a node appears only once.
            F.sum(when(is_node, step_length).otherwise(step_length / 2)).alias(
                "length"
            ),
            _distance(
                (end_point[axis] - start_point[axis] for axis in AXES), spacing
            ).alias("span"),
        )
        edges = metrics.withColumn(
            "component", _format_voxel_id(col("component"))
        ).withColumnRenamed("component", "edge")
        return edges.withColumn("tortuosity", try_divide("length", "span"))

    def nodes(self) -> DataFrame:
        """Return one row per `node`, with `n_voxels`, `degree` (incident edge ends) and a degree-based `kind`."""
        voxel_degrees = self._contacts().groupBy(*VOXEL_KEY).count()
        by_node = (
            self._node_voxels()
            .join(voxel_degrees, list(VOXEL_KEY), "left")
            .groupBy("scan_id", "node")
        )
        metrics = by_node.agg(
            count("*").alias("n_voxels"),
            coalesce(F.sum("count"), lit(0)).alias("degree"),
        )
        degree = col("degree")
        kind = (
            when(degree == 0, "isolated")
            .when(degree == 1, "end")
            .when(degree == 2, "bend")
            .otherwise("junction")
        )
        return metrics.withColumns(
            {"node": _format_voxel_id(col("node")), "kind": kind}
        )

    def _node_voxels(self) -> DataFrame:
        return (
            self._parts.filter(~col("on_edge"))
            .select(*VOXEL_KEY, col("component").alias("node"))
            .hint("merge")
        )

    def _contacts(self) -> DataFrame:
        """Return two rows per edge voxel, each with the coordinates of one of its neighbours."""
        exploded = self._parts.filter("on_edge").select("*", neighbour_offsets())
        adjacent = exploded.filter(bit_get("neighbours", "step_no") == 1)
        return adjacent.withColumns(
            {axis: col(axis) + col(f"d_{axis}") for axis in AXES}
        )


def _format_voxel_id(voxel: Column) -> Column:
    return when(voxel.isNotNull(), concat_ws(":", *(voxel[axis] for axis in AXES)))


def _distance(deltas: Iterable[Column], spacing: Spacing) -> Column:
    return sqrt(
        sum((delta * axis_spacing) ** 2 for delta, axis_spacing in zip(deltas, spacing))
    )
