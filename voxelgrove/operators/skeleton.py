"""Skeletonize foreground voxels into centre lines comparable to manual traces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from voxelgrove.kernels.topology import THINNING_HALO, least_touching, thin_once
from voxelgrove.operators.components import (
    AXES,
    POINT_TILE_SIZE,
    coordinates,
    label_components,
    neighbour_offsets,
    voxel_position,
    with_neighbours,
)
from voxelgrove.operators.strips import VOXEL_KEY
from voxelgrove.operators.tiles import Extent, Tiling, floor_div, map_tiles
from voxelgrove.runtime import materialize, union_all

MAX_GAP = 3
MIN_AXON_VOXELS = 4


def skeletonize(points: DataFrame, tile_size: Extent = POINT_TILE_SIZE) -> DataFrame:
    """Iteratively thin a set of points to centre lines, preserving connectivity.

    The tile halo covers the reach of one thinning pass, so the result does not depend on tile size. After the
    first pass, only tiles affected by a removal are reprocessed, and only the removed points are materialized.
    """
    tiling = Tiling(AXES, tile_size, THINNING_HALO)
    points = points.select(*VOXEL_KEY)
    schema = f"{points.schema.toDDL()}, stays boolean, is_final boolean"
    first_pass = materialize(map_tiles(tiling.spread(points), _thin_tile, schema))
    points = remaining = first_pass.filter("stays").select(*VOXEL_KEY)
    removed = first_pass.filter(~col("stays"))
    later_removals = []
    while not (frontier := removed.filter(~col("is_final"))).isEmpty():
        thinned = map_tiles(
            tiling.spread_around(remaining, frontier), _thin_tile, schema
        )
        later_removals.append(removed := materialize(thinned.filter(~col("stays"))))
        remaining = points.unionByName(
            union_all(later_removals).select(*VOXEL_KEY, "stays"),
            allowMissingColumns=True,
        )
    return (
        points.join(union_all(later_removals), list(VOXEL_KEY), "left_anti")
        if later_removals
        else points
    )


def _thin_tile(tile: pa.Table) -> Iterator[pa.Table]:
    """Thin a tile once, or to convergence if its halo is empty. A row with non-null `stays` is a tombstone for its point."""
    if "stays" in tile.column_names:
        tombstone_counts = tile.group_by(
            [*VOXEL_KEY, "in_core"], use_threads=False
        ).aggregate([("stays", "count")])
        tile = tombstone_counts.filter(tombstone_counts["stays_count"].to_numpy() == 0)
    positions = coordinates(tile)
    is_final = tile["in_core"].to_numpy().all()
    keep_mask = np.ones(len(tile), bool)
    while len(tile) and not (pass_keep_mask := thin_once(positions[keep_mask])).all():
        keep_mask[keep_mask] = pass_keep_mask
        if not is_final:
            break
    thinned = tile.select(VOXEL_KEY).append_column("stays", pa.array(keep_mask))
    yield thinned.append_column(
        "is_final", pa.array(np.full(len(tile), is_final))
    ).filter(tile["in_core"])


def find_mutual_nearest_endpoints(
    lines: DataFrame, max_gap: int = MAX_GAP, tile_size: Extent = POINT_TILE_SIZE
) -> DataFrame:
    """Return mutually nearest endpoints of different components, as `end`, `other` and `n_missing`.

    At most `max_gap` voxels may be missing between them. Endpoints are joined on a grid with cell size
    `max_gap + 1`, so each is compared only with those in its 27-cell neighbourhood.
    """
    components = label_components(with_neighbours(lines), tile_size=tile_size)
    grid_cell = [floor_div(axis, max_gap + 1).alias(axis) for axis in AXES]
    endpoints = components.filter(bit_count("neighbours") <= 1).select(
        "scan_id", *grid_cell, voxel_position().alias("end"), "component"
    )

    candidates = endpoints.withColumnsRenamed(
        {"end": "other", "component": "other_component"}
    ).hint("merge")
    n_missing = greatest(*map(F.abs, _endpoint_offsets())) - 1
    nearest = (
        endpoints.select("*", neighbour_offsets())
        .withColumns({axis: col(axis) + col(f"d_{axis}") for axis in AXES})
        .join(candidates, list(VOXEL_KEY))
        .filter((col("component") != col("other_component")) & (n_missing <= max_gap))
        .groupBy("scan_id", "end")
        .agg(
            F.min(
                struct(sum(offset * offset for offset in _endpoint_offsets()), "other")
            ).other.alias("other")
        )
    )
    pairs = nearest.groupBy(
        "scan_id",
        least("end", "other").alias("end"),
        greatest("end", "other").alias("other"),
    )
    return (
        pairs.count()
        .filter(col("count") == 2)
        .select("scan_id", "end", "other", n_missing.alias("n_missing"))
    )


def _endpoint_offsets() -> list[Column]:
    return [col("other")[axis] - col("end")[axis] for axis in AXES]


def bridge_gaps(
    lines: DataFrame, max_gap: int = MAX_GAP, tile_size: Extent = POINT_TILE_SIZE
) -> DataFrame:
    """Interpolate a straight line between each pair from `find_mutual_nearest_endpoints`."""
    gap_steps = find_mutual_nearest_endpoints(lines, max_gap, tile_size).withColumn(
        "taken", explode(sequence(lit(1), "n_missing"))
    )
    interpolated = [
        (
            col("end")[axis]
            + F.round(offset * col("taken") / (col("n_missing") + 1)).cast("bigint")
        ).alias(axis)
        for axis, offset in zip(AXES, _endpoint_offsets())
    ]
    return (
        lines.select(*VOXEL_KEY)
        .unionByName(gap_steps.select("scan_id", *interpolated))
        .distinct()
    )


def drop_small_components(
    lines: DataFrame,
    min_voxels: int = MIN_AXON_VOXELS,
    tile_size: Extent = POINT_TILE_SIZE,
) -> DataFrame:
    """Remove connected components with fewer than `min_voxels` voxels.

    A large enough component has `min_voxels` voxels within `min_voxels` steps of any of its points, so
    tiles with a halo that wide can be filtered independently.
    """
    lines = lines.select(*VOXEL_KEY)

    def filter_tile(tile: pa.Table) -> Iterator[pa.Table]:
        component_ids = least_touching(coordinates(tile))
        yield tile.select(VOXEL_KEY).filter(
            (np.bincount(component_ids)[component_ids] >= min_voxels)
            & tile["in_core"].to_numpy()
        )

    return map_tiles(
        Tiling(AXES, tile_size, (min_voxels,) * 3).spread(lines),
        filter_tile,
        lines.schema,
    )


def centre_lines(
    foreground: DataFrame,
    max_gap: int = MAX_GAP,
    min_voxels: int = MIN_AXON_VOXELS,
    tile_size: Extent = POINT_TILE_SIZE,
) -> DataFrame:
    """Skeletonize foreground voxels, bridge short gaps, then drop components too small to be axons."""
    return drop_small_components(
        bridge_gaps(skeletonize(foreground, tile_size), max_gap, tile_size),
        min_voxels,
        tile_size,
    )
