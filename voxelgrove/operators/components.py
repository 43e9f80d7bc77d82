"""Connected-component labelling of voxels.

Voxels in a scan are adjacent if they differ by at most 1 on every axis (26-connectivity). A point set is a
DataFrame of distinct `(scan_id, z, r, c)` rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from voxelgrove.kernels.topology import NEIGHBOUR_OFFSETS, least_touching, union_sets
from voxelgrove.operators.scan_reports import extent
from voxelgrove.operators.strips import VOXEL_KEY
from voxelgrove.operators.tiles import (
    TILE,
    Extent,
    Tiling,
    repartition_by_box,
    map_tiles,
)
from voxelgrove.runtime import materialize

AXES = ("z", "r", "c")

# Points are sparse, so they use larger tiles than full scans do.
POINT_TILE_SIZE = (64, 256, 256)
MAX_LINKS_PER_TASK = 1_000_000

_POSITION_TYPE = "struct<z: bigint, r: bigint, c: bigint>"


def voxel_position() -> Column:
    """Return a voxel's position as a struct that sorts by z, then r, then c."""
    return struct(*AXES)


def coordinates(points: pa.Table) -> np.ndarray:
    """Return the points as an array with one `(z, r, c)` per row."""
    return np.column_stack([points[axis].to_numpy() for axis in AXES])


def _to_position_structs(points: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(np.ascontiguousarray(points.T)), AXES)


def label_components(
    points: DataFrame,
    group_cols: Sequence[str] = ("scan_id",),
    tile_size: Extent = POINT_TILE_SIZE,
    max_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Add `component`, the minimum voxel position connected to each point within its `group_cols` group.

    Each tile is labelled independently. The local components are then merged using the much smaller
    graph that links them through points on tile boundaries.
    """
    group_cols = list(group_cols)
    tiled = Tiling(AXES, tile_size, (1, 1, 1)).spread(points)

    def label_tile(tile: pa.Table) -> Iterator[pa.Table]:
        coords = coordinates(tile)
        yield tile.drop_columns(list(TILE)).append_column(
            "piece", _to_position_structs(coords[least_touching(coords)])
        )

    local_labels = materialize(
        map_tiles(
            tiled,
            label_tile,
            f"{tiled.drop(*TILE).schema.toDDL()}, piece {_POSITION_TYPE}",
            group_cols,
        )
    )
    links = local_labels.filter("on_seam").select(
        *group_cols, voxel_position().alias("node"), col("piece").alias("other")
    )
    labeled = local_labels.filter("in_core").withColumn("component", col("piece"))
    roots = _find_component_roots(links, group_cols, max_links)
    if roots is not None:
        labeled = labeled.join(
            roots.withColumnRenamed("node", "piece").hint("merge"),
            [*group_cols, "piece"],
            "left",
        )
        labeled = labeled.withColumn("component", coalesce("least", "piece"))
    return labeled.select(*points.columns, "component")


def _find_component_roots(
    links: DataFrame, group_cols: list[str], max_links: int, level: int = 0
) -> DataFrame | None:
    """Map each `node` of an undirected graph to `least`, its component's minimum. Return None if there are no links.

    If every group has at most `max_links` links, each group is solved in memory. Otherwise the graph is first
    contracted, which reduces it to a constant fraction of its nodes regardless of topology.
    """
    max_group_size = links.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
    if max_group_size is None:
        return None
    if max_group_size <= max_links:
        return _find_components_per_group(links, group_cols)

    clusters = materialize(_cluster_by_min_hash(links, group_cols, level))
    contracted = links
    for endpoint in ("node", "other"):
        lookup = clusters.withColumnRenamed("node", endpoint).hint("merge")
        contracted = (
            contracted.join(lookup, [*group_cols, endpoint])
            .drop(endpoint)
            .withColumnRenamed("cluster", endpoint)
        )
    contracted = materialize(contracted.filter(col("node") != col("other")).distinct())

    roots = _find_component_roots(contracted, group_cols, max_links, level + 1)
    if roots is None:
        return clusters.withColumnRenamed("cluster", "least")
    resolved = clusters.join(
        roots.withColumnRenamed("node", "cluster").hint("merge"),
        [*group_cols, "cluster"],
        "left",
    )
    return materialize(
        resolved.select(
            *group_cols, "node", coalesce("least", "cluster").alias("least")
        )
    )


def _cluster_by_min_hash(
    links: DataFrame, group_cols: list[str], level: int
) -> DataFrame:
    """Assign each node a leader: the node with the minimum hash among itself and its neighbours.

    Nodes with the same leader are connected, and their minimum node becomes the `cluster` ID. See
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
    """
    endpoints = [col("node"), col("other")]
    leader = least(
        *(
            struct(xxhash64(lit(level), node).alias("hash"), node.alias("at"))
            for node in endpoints
        )
    )
    candidates = links.select(
        *group_cols, leader.alias("leader"), explode(array(*endpoints)).alias("node")
    )
    assignments = candidates.groupBy(*group_cols, "node").agg(
        F.min("leader").alias("leader")
    )
    return assignments.select(
        *group_cols,
        "node",
        F.min("node").over(Window.partitionBy(*group_cols, "leader")).alias("cluster"),
    )


def _find_components_per_group(links: DataFrame, group_cols: list[str]) -> DataFrame:
    def find_roots(table: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [
                coordinates(pa.Table.from_struct_array(table[name]))
                for name in ("node", "other")
            ]
        )
        nodes, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
        roots = union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        keys = table.select(group_cols).take(np.zeros(len(nodes), np.int64))
        return keys.append_column("node", _to_position_structs(nodes)).append_column(
            "least", _to_position_structs(nodes[roots])
        )

    schema = f"{links.select(*group_cols).schema.toDDL()}, node {_POSITION_TYPE}, least {_POSITION_TYPE}"
    return links.groupBy(*group_cols).applyInArrow(find_roots, schema)


def component_sizes(labeled: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each component's minimum voxel position, `n_voxels`, bounding box size and any extra `aggregates`."""
    sizes = labeled.groupBy("scan_id", "component").agg(
        count("*").alias("n_voxels"),
        extent("z").alias("depth"),
        extent("r").alias("height"),
        extent("c").alias("width"),
        *aggregates,
    )
    return sizes.select("scan_id", "component.*", *sizes.columns[2:])


def neighbour_offsets() -> Column:
    """Return a generator column of the 27 offsets `(step_no, d_z, d_r, d_c)` to a voxel's neighbours and itself."""
    offset_structs = (
        f"named_struct('step_no', {step_no}, 'd_z', {d_z}, 'd_r', {d_r}, 'd_c', {d_c})"
        for step_no, (d_z, d_r, d_c) in enumerate(NEIGHBOUR_OFFSETS)
    )
    return expr(f"inline(array({', '.join(offset_structs)}))")


def with_neighbours(points: DataFrame) -> DataFrame:
    """Return the points with `neighbours`, a bitmask with a bit set for each offset occupied by another point."""
    self_bit = 1 << (len(NEIGHBOUR_OFFSETS) // 2)
    exploded = repartition_by_box(points).select(*VOXEL_KEY, neighbour_offsets())
    shifted = exploded.withColumns(
        {axis: col(axis) - col(f"d_{axis}") for axis in AXES}
    )
    masks = shifted.groupBy(*VOXEL_KEY).agg(
        expr("bit_or(shiftleft(1, step_no))").alias("neighbours")
    )
    occupied = masks.filter(col("neighbours").bitwiseAND(self_bit) != 0)
    return occupied.withColumn("neighbours", col("neighbours") - self_bit)
