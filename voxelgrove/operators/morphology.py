"""Convert axons to rooted trees, the representation used by neuron-morphology tools.

An axon's root is its endpoint with the smallest coordinates, or its smallest voxel if it has no endpoints.
A voxel's parent is the smallest adjacent voxel that is one step closer to the root, which breaks cycles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    lit,
    struct,
    when,
)

from voxelgrove.kernels.paths import shortest_paths
from voxelgrove.operators.components import (
    AXES,
    POINT_TILE_SIZE,
    label_components,
    with_neighbours,
)
from voxelgrove.operators.joins import lookup_join
from voxelgrove.operators.numbering import number_rows_within_group
from voxelgrove.operators.strips import VOXEL_KEY
from voxelgrove.operators.tiles import Extent, Tiling, map_tiles
from voxelgrove.runtime import repartition_by_keys, materialize, union_all

MAX_VOXELS_PER_TASK = 500_000

# The SWC format's structure code for an axon, the radius of a line one voxel wide, and the parent of a root.
SWC_AXON = 2
SWC_RADIUS = 0.5
NO_PARENT = -1

_PATHS_SCHEMA = (
    "scan_id bigint, place array<bigint>, n_steps bigint, parent array<bigint>"
)


def build_rooted_trees(
    points: DataFrame,
    tile_size: Extent = POINT_TILE_SIZE,
    max_voxels: int = MAX_VOXELS_PER_TASK,
) -> DataFrame:
    """Assign each point `point_no`, `parent_no` and `n_steps`, its shortest-path distance from the root.

    A scan's points are numbered from 1 by root, distance and position, so parents precede their children.
    Axons of up to `max_voxels` are traversed in one task and larger ones tile by tile, with the same result.
    """
    labeled = label_components(with_neighbours(points), tile_size=tile_size)
    labeled = materialize(labeled.withColumn("place", array(*AXES)))
    root = F.min(struct(bit_count("neighbours") != 1, "place"))["place"].alias("root")
    axons = labeled.groupBy("scan_id", "component").agg(
        root, (count("*") > max_voxels).alias("is_large")
    )
    rooted = lookup_join(labeled, axons, ["scan_id", "component"], spread_by=AXES)

    paths = _shortest_paths_by_axon(rooted.filter(~col("is_large"))).union(
        _shortest_paths_by_tile(rooted.filter("is_large"), tile_size)
    )
    nodes = materialize(
        rooted.select(*VOXEL_KEY, "place", "root").join(paths, ["scan_id", "place"])
    )
    numbered = number_rows_within_group(
        nodes, ["scan_id"], ["root", "n_steps", "place"], "rank"
    )
    parents = numbered.select(
        "scan_id", col("place").alias("parent"), (col("rank") + 1).alias("parent_no")
    )
    return numbered.join(parents, ["scan_id", "parent"]).select(
        *VOXEL_KEY,
        (col("rank") + 1).alias("point_no"),
        when(col("n_steps") == 0, NO_PARENT)
        .otherwise(col("parent_no"))
        .alias("parent_no"),
        "n_steps",
    )


def to_swc_lines(trees: DataFrame) -> DataFrame:
    """Format rooted trees as `(file_name, line_no, line)` rows, with one SWC file per scan."""
    line = concat_ws(
        " ", "point_no", lit(SWC_AXON), "c", "r", "z", lit(SWC_RADIUS), "parent_no"
    )
    file_name = format_string("%d.swc", "scan_id")
    return trees.select(
        file_name.alias("file_name"),
        col("point_no").alias("line_no"),
        line.alias("line"),
    )


def _to_paths_table(rows: Iterable[tuple]) -> pa.Table:
    int_type = pa.int64()
    position_type = pa.list_(pa.int64())
    row_type = pa.struct(
        {
            "scan_id": int_type,
            "place": position_type,
            "n_steps": int_type,
            "parent": position_type,
        }
    )
    return pa.Table.from_struct_array(pa.array(list(rows), row_type))


def _shortest_paths_by_axon(points: DataFrame) -> DataFrame:
    """Compute shortest paths one axon at a time. As in the tiled version, a root is its own parent."""

    def traverse_axons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for axon in zip(*batch.columns):
                scan_id, root, positions = (value.as_py() for value in axon)
                paths = shortest_paths(
                    set(map(tuple, positions)), {tuple(root): (0, tuple(root))}
                )
                yield from _to_paths_table(
                    (scan_id, position, *path) for position, path in paths.items()
                ).to_batches()

    axons = (
        repartition_by_keys(points, "scan_id", "root")
        .groupBy("scan_id", "root")
        .agg(collect_list("place"))
    )
    return axons.mapInArrow(traverse_axons, _PATHS_SCHEMA)


def _shortest_paths_by_tile(points: DataFrame, tile_size: Extent) -> DataFrame:
    """Compute shortest paths iteratively, visiting only tiles with a path found or improved in the previous pass."""

    def relax_paths(tile: pa.Table) -> Iterator[pa.Table]:
        rows, known_paths = tile.to_pylist(), {}
        for row in rows:
            if row["parent"]:
                path = (row["n_steps"], tuple(row["parent"]))
                known_paths[tuple(row["place"])] = min(
                    path, known_paths.get(tuple(row["place"]), path)
                )
        in_core = {tuple(row["place"]): row["in_core"] for row in rows}
        improved_paths = (
            shortest_paths(in_core.keys(), known_paths).items() - known_paths.items()
        )
        yield _to_paths_table(
            (rows[0]["scan_id"], position, *path)
            for position, path in improved_paths
            if in_core[position]
        )

    tiling = Tiling(AXES, tile_size, (1, 1, 1))
    coordinates = {axis: col("place")[index] for index, axis in enumerate(AXES)}
    roots = points.filter(col("place") == col("root"))
    path_updates = [
        materialize(
            roots.selectExpr("scan_id", "place", "0L AS n_steps", "place AS parent")
        )
    ]
    while not path_updates[-1].isEmpty():
        rows = union_all(path_updates).unionByName(
            points.select("scan_id", "place"), allowMissingColumns=True
        )
        active_tiles = tiling.spread_around(
            rows.withColumns(coordinates), path_updates[-1].withColumns(coordinates)
        )
        path_updates.append(
            materialize(map_tiles(active_tiles, relax_paths, _PATHS_SCHEMA))
        )
    best_paths = (
        union_all(path_updates)
        .groupBy("scan_id", "place")
        .agg(F.min(struct("n_steps", "parent")).alias("path"))
    )
    return best_paths.select("scan_id", "place", "path.*")
