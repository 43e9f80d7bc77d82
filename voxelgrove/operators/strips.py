"""Scans as strips: runs of 16 voxels along an image row, keyed by `(scan_id, z, r, strip)`.

A strip holds its `intensities` as an array, and any set of its voxels as a mask with one bit per lane.
Packing is a fixed-width aggregation, so repeated rows vanish and a scan shrinks to a sixteenth of its
rows before it is first shuffled. No key is larger than a strip, however large a scan is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
)

VOXEL_KEY = ("scan_id", "z", "r", "c")
STRIP_KEY = ("scan_id", "z", "r", "strip")
STRIP_SCHEMA = "scan_id bigint, z bigint, r bigint, strip bigint"

_LANE_BITS = 4
LANES = 1 << _LANE_BITS


def with_lane(voxels: DataFrame) -> DataFrame:
    """Add the `strip` that holds column `c`, and the `lane` within it."""
    column = col("c").cast("bigint")
    return voxels.withColumns(
        {
            "strip": shiftright(column, _LANE_BITS),
            "lane": column.bitwiseAND(LANES - 1).cast("int"),
        }
    )


def lane_mask() -> Column:
    """The aggregate mask of the lanes that a group's rows are in."""
    return expr("bit_or(shiftleft(1, lane))")


def max_by_lane(name: str) -> Column:
    """The aggregate array of a column's greatest value in each lane."""
    return expr(
        f"array({', '.join(f'max(if(lane = {lane}, {name}, NULL))' for lane in range(LANES))})"
    )


def pack_scans(voxels: DataFrame) -> DataFrame:
    """Strips with `intensities` (null if dead or missing), the mask `present`, and the input's `n_rows`."""
    packed = (
        max_by_lane("intensity").alias("intensities"),
        lane_mask().alias("present"),
    )
    return (
        with_lane(voxels).groupBy(*STRIP_KEY).agg(*packed, count("*").alias("n_rows"))
    )


def merge_strips(strips: DataFrame) -> DataFrame:
    """Combine the intensities of strips whose voxels were packed at different times."""
    lanes = ", ".join(f"max(intensities[{lane}])" for lane in range(LANES))
    return strips.groupBy(*STRIP_KEY).agg(expr(f"array({lanes})").alias("intensities"))


def pack_mask(points: DataFrame, name: str) -> DataFrame:
    """A set of voxels as strips with the mask `name`."""
    return with_lane(points).groupBy(*STRIP_KEY).agg(lane_mask().alias(name))


def join_strips(strips: DataFrame, masks: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the strip key, on which packed frames are partitioned already.

    Scans compress so well that the size of their files says little about the size of their strips, so
    neither side is left to be broadcast on that estimate.
    """
    return strips.join(masks.hint("merge"), list(STRIP_KEY), how)


def lane_is_set(mask: str | Column) -> Column:
    """Whether a mask holds the voxel in the row's `lane`."""
    return bit_get(mask, col("lane")) == 1


def mask_difference(mask: Column, excluded: Column) -> Column:
    """The voxels of one mask that are not in another."""
    return mask.bitwiseAND(bitwise_not(excluded))


def explode_mask(strips: DataFrame, mask: Column) -> DataFrame:
    """One row per voxel of a mask, with its `lane` and column `c` next to the strip's own columns."""
    lanes = strips.filter(mask != 0).withColumn(
        "lane", explode(sequence(lit(0), lit(LANES - 1)))
    )
    return lanes.filter(lane_is_set(mask)).withColumn("c", lane_image_column())


def lane_image_column() -> Column:
    """The image column `c` of the row's `strip` and `lane`."""
    return col("strip") * LANES + col("lane")


def lane_intensity() -> Column:
    """The intensity of the voxel in the row's `lane`."""
    return col("intensities")[col("lane")]
