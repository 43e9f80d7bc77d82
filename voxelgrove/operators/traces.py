"""Derive the manually traced axon voxels and the uncertainty zone around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    sequence,
    when,
)

from voxelgrove.operators.strips import (
    LANES,
    STRIP_KEY,
    VOXEL_KEY,
    mask_difference,
    join_strips,
    lane_is_set,
    pack_scans,
    explode_mask,
    with_lane,
)
from voxelgrove.operators.tiles import repartition_by_box

PAINT = 1
ZONE_WIDTH = 2


def latest_marks(marks: DataFrame) -> DataFrame:
    """Return the mark with the highest `mark_id` per voxel, keeping erasures as tombstones for older paint marks."""
    latest_values = (
        max_by(name, "mark_id").alias(name) for name in ("label", "traced_at")
    )
    return marks.groupBy(*VOXEL_KEY).agg(
        F.max("mark_id").alias("mark_id"), *latest_values
    )


def filter_painted(current_marks: DataFrame) -> DataFrame:
    """Return the voxels whose latest mark is `PAINT`, with that mark's ID and timestamp."""
    return current_marks.filter(col("label") == PAINT).drop("label")


def traced_voxels(marks: DataFrame) -> DataFrame:
    """Return the distinct voxels that remain painted after applying the edit log."""
    return filter_painted(latest_marks(marks)).select(*VOXEL_KEY)


def dilate_trace(traced: DataFrame, width: int = ZONE_WIDTH) -> DataFrame:
    """Return strips with masks `within_0` to `within_<width>`: voxels within that Chebyshev distance of the trace.

    Dilating a voxel along its row gives a run of bits in a three-strip window, so only slice and
    row offsets are exploded, rather than the whole cube around the voxel.
    """
    if not 0 <= width <= LANES:
        raise ValueError(f"width must lie between 0 and {LANES}, got {width}")

    def row_mask(distance: int) -> Column:
        window = (
            f"shiftleft({(1 << (2 * distance + 1)) - 1}L, lane + {LANES - distance})"
        )
        return expr(
            f"int(shiftright({window}, {LANES} * (d_strip + 1)) & {(1 << LANES) - 1})"
        )

    offsets = explode(sequence(lit(-width), lit(width)))
    neighbours = (
        with_lane(repartition_by_box(traced) if width else traced)
        .withColumn("d_strip", explode(lit([-1, 0, 1])))
        .filter(row_mask(width) != 0)
        .withColumn("d_z", offsets)
        .withColumn("d_r", offsets)
        .withColumns(
            {axis: col(axis) + col(f"d_{axis}") for axis in ("z", "r", "strip")}
        )
    )
    zr_distance = greatest(F.abs("d_z"), F.abs("d_r"))
    masks = (
        bit_or(when(zr_distance <= distance, row_mask(distance)).otherwise(0)).alias(
            f"within_{distance}"
        )
        for distance in range(width + 1)
    )
    return neighbours.groupBy(*STRIP_KEY).agg(*masks)


def with_trace(
    strips: DataFrame, traced: DataFrame, width: int = ZONE_WIDTH
) -> DataFrame:
    """Add the `traced` and `uncertain` masks to strips."""
    trace_masks = dilate_trace(traced, width).select(
        *STRIP_KEY,
        col("within_0").alias("traced"),
        mask_difference(col(f"within_{width}"), col("within_0")).alias("uncertain"),
    )
    return join_strips(strips, trace_masks, "left").fillna(0, ["traced", "uncertain"])


def uncertainty_zone(
    voxels: DataFrame, traced: DataFrame, width: int = ZONE_WIDTH
) -> DataFrame:
    """Return the untraced scan voxels within `width` of the trace, with their `distance` to it."""
    strips = join_strips(pack_scans(voxels), dilate_trace(traced, width))
    zone_mask = mask_difference(
        col("present").bitwiseAND(col(f"within_{width}")), col("within_0")
    )
    distance = coalesce(
        *(when(lane_is_set(f"within_{d}"), d) for d in range(width + 1))
    )
    return explode_mask(strips, zone_mask).select(
        *VOXEL_KEY, distance.alias("distance")
    )
