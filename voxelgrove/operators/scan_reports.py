"""Scan-level summary statistics and projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_count,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    length,
    lit,
    max_by,
    shiftleft,
    shiftright,
    size,
    struct,
)

from voxelgrove.operators.metrics import cutoff_curve
from voxelgrove.operators.strips import (
    LANES,
    mask_difference,
    max_by_lane,
    lane_intensity,
    lane_is_set,
    lane_mask,
    explode_mask,
    with_lane,
)
from voxelgrove.operators.traces import with_trace
from voxelgrove.settings import FULL_SCALE

PER_MILLES = (500, 950, 990, 999)


def extent(column: str | Column) -> Column:
    """Return an aggregate for the length of an integer column's inclusive min-to-max range."""
    return F.max(column) - F.min(column) + 1


def scan_inventory(strips: DataFrame) -> DataFrame:
    """Report each scan's bounding box size and counts of duplicate, dead and missing voxels and missing slices."""
    present = col("present")
    first_lane = bit_count(present.bitwiseAND(-present) - 1)
    last_lane = length(F.bin(present)) - 1
    strip_start = col("strip") * LANES
    totals = strips.groupBy("scan_id").agg(
        extent("z").alias("depth"),
        extent("r").alias("height"),
        (F.max(strip_start + last_lane) - F.min(strip_start + first_lane) + 1).alias(
            "width"
        ),
        F.sum(bit_count(present)).alias("n_voxels"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(size(array_compact("intensities"))).alias("n_alive"),
        count_distinct("z").alias("n_slices"),
    )
    return totals.selectExpr(
        "scan_id",
        "depth",
        "height",
        "width",
        "n_voxels",
        "n_rows - n_voxels AS n_repeated",
        "n_voxels - n_alive AS n_dead",
        "depth * height * width - n_voxels AS n_missing",
        "depth - n_slices AS n_missing_slices",
    )


def project_xy(voxels: DataFrame, traced: DataFrame) -> DataFrame:
    """Compute a maximum intensity projection: each pixel's `intensity`, first brightest slice and `traced` flag.

    Intensity and slice are packed into one sort key, so most of the work is a hash aggregate by strip.
    The key fits only the low 32 bits of `z`, so stacks of 2**32 slices are compared in a second aggregation.
    """
    strip_keys = ["scan_id", "r", "strip"]
    low_bits_mask = 2**32 - 1
    rank = (
        shiftleft(col("intensity").cast("bigint"), 32)
        + low_bits_mask
        - col("z").bitwiseAND(low_bits_mask)
    )
    ranked = with_lane(voxels).withColumns(
        {"rank": rank, "stack": col("z").bitwiseAND(~low_bits_mask)}
    )
    image = ranked.groupBy(*strip_keys, "stack").agg(
        max_by_lane("rank").alias("ranks"), lane_mask().alias("present")
    )
    trace_masks = (
        with_lane(traced).groupBy(*strip_keys).agg(lane_mask().alias("traced"))
    )

    max_rank = col("ranks")[col("lane")]
    intensity = shiftright(max_rank, 32).cast("int")
    z = col("stack") + (low_bits_mask - max_rank.bitwiseAND(low_bits_mask))
    by_pixel = explode_mask(
        image.join(trace_masks.hint("merge"), strip_keys, "left"), col("present")
    ).groupBy(*strip_keys, "c")
    return by_pixel.agg(
        F.max(intensity).alias("intensity"),
        max_by(z, struct(intensity, bitwise_not("stack"))).alias("brightest_z"),
        coalesce(bool_or(lane_is_set("traced")), lit(False)).alias("traced"),
    ).drop("strip")


def intensity_quantiles(
    strips: DataFrame, per_milles: Sequence[int] = PER_MILLES
) -> DataFrame:
    """Compute nearest-rank intensity quantiles over each scan's `n` voxels, with `per_mille` in thousandths.

    An 8-bit histogram is exact and smaller than a quantile sketch.
    """
    intensities = strips.select(
        "scan_id", explode("intensities").alias("intensity")
    ).dropna()
    scan_window = Window.partitionBy("scan_id")
    histogram = intensities.groupBy("scan_id", "intensity").count()
    cumulative = histogram.withColumns(
        {
            "n": F.sum("count").over(scan_window),
            "n_up_to": F.sum("count").over(scan_window.orderBy("intensity")),
        }
    )
    exploded = cumulative.withColumn("per_mille", explode(lit(list(per_milles))))
    candidates = exploded.filter(col("n_up_to") * 1000 >= col("per_mille") * col("n"))
    return candidates.groupBy("scan_id", "per_mille", "n").agg(
        F.min("intensity").alias("intensity")
    )


def threshold_sweep(strips: DataFrame, traced: DataFrame) -> DataFrame:
    """Compute confusion counts of `intensity > threshold` against the trace for every 8-bit threshold."""
    certain_voxels = explode_mask(
        with_trace(strips, traced), mask_difference(col("present"), col("uncertain"))
    )
    labeled = certain_voxels.withColumn("label", lane_is_set("traced").cast("double"))
    curve = cutoff_curve(labeled, lane_intensity(), 1, int(FULL_SCALE) + 1)
    return curve.withColumn("cutoff", col("cutoff") - 1).withColumnRenamed(
        "cutoff", "threshold"
    )


def confusion_against_trace(classified: DataFrame, traced: DataFrame) -> DataFrame:
    """Compute per-scan confusion counts for classified strips, excluding the uncertainty zone."""
    evaluation_mask = mask_difference(col("complete"), col("uncertain"))
    actual = col("traced")
    predicted = col("foreground")
    cell_masks = {
        "tn": bitwise_not(actual.bitwiseOR(predicted)),
        "fp": mask_difference(predicted, actual),
        "fn": mask_difference(actual, predicted),
        "tp": actual.bitwiseAND(predicted),
    }
    counts = (
        F.sum(bit_count(evaluation_mask.bitwiseAND(mask))).alias(cell)
        for cell, mask in cell_masks.items()
    )
    return (
        with_trace(classified, traced)
        .filter(evaluation_mask != 0)
        .groupBy("scan_id")
        .agg(*counts)
    )
