"""Validate a trace against the image, the classifier output or another trace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    try_divide,
)

from voxelgrove.operators.components import (
    component_sizes,
    label_components,
    with_neighbours,
)
from voxelgrove.operators.skeleton import MIN_AXON_VOXELS
from voxelgrove.operators.strips import (
    VOXEL_KEY,
    join_strips,
    lane_intensity,
    lane_is_set,
    pack_mask,
    explode_mask,
    with_lane,
)
from voxelgrove.operators.traces import ZONE_WIDTH, with_trace
from voxelgrove.settings import DARK_THRESHOLD


def find_suspect_marks(
    strips: DataFrame, traced: DataFrame, dark_threshold: float = DARK_THRESHOLD
) -> DataFrame:
    """Return traced voxels that are `off_image`, `dark` or `isolated`, and so may be annotation errors.

    A dead pixel carries no information about the tissue and is not flagged as dark.
    """
    joined = join_strips(with_lane(with_neighbours(traced)), strips, "left")
    flags = {
        "off_image": coalesce(~lane_is_set("present"), lit(True)),
        "dark": coalesce(lane_intensity() <= dark_threshold, lit(False)),
        "isolated": col("neighbours") == 0,
    }
    return joined.withColumns(flags).select(*VOXEL_KEY, *flags).filter(greatest(*flags))


def find_untraced_components(
    classified: DataFrame,
    traced: DataFrame,
    min_voxels: int = MIN_AXON_VOXELS,
    tolerance: int = ZONE_WIDTH,
) -> DataFrame:
    """Return connected `foreground` components of at least `min_voxels` with no voxel within `tolerance` of the trace."""
    foreground = with_trace(
        classified.filter(col("foreground") != 0), traced, tolerance
    )
    points = explode_mask(foreground, col("foreground")).select(
        *VOXEL_KEY, lane_is_set(_near_trace()).alias("near")
    )
    sizes = component_sizes(label_components(points), bool_or("near").alias("near"))
    return sizes.filter(~col("near") & (col("n_voxels") >= min_voxels)).drop("near")


def compare_traces(
    predicted: DataFrame,
    manual: DataFrame,
    classified: DataFrame,
    tolerance: int = ZONE_WIDTH,
) -> DataFrame:
    """Compute per-scan precision and recall of a predicted trace, matching voxels within `tolerance`.

    Lines one voxel wide rarely coincide even when both are correct, hence the tolerance. `precision` is the
    fraction of `predicted` voxels with a match. `recall` is the fraction of `manual` voxels with a match,
    restricted to the `complete` mask of `classified` because no others could have been detected.
    """
    detectable = join_strips(pack_mask(manual, "line"), classified).withColumn(
        "line", expr("line & complete")
    )

    def count_matches(
        lines: DataFrame, reference: DataFrame, total_column: str, matched_column: str
    ) -> DataFrame:
        matched_mask = col("line").bitwiseAND(_near_trace())
        joined = with_trace(lines.filter(col("line") != 0), reference, tolerance)
        return joined.select(
            "scan_id",
            bit_count("line").alias(total_column),
            bit_count(matched_mask).alias(matched_column),
        )

    precision_counts = count_matches(
        pack_mask(predicted, "line"), manual, "n_found", "n_confirmed"
    )
    counts = precision_counts.unionByName(
        count_matches(detectable, predicted, "n_by_hand", "n_recovered"),
        allowMissingColumns=True,
    )
    totals = (
        counts.fillna(0)
        .groupBy("scan_id")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
    )
    return totals.withColumns(
        {
            "precision": try_divide("n_confirmed", "n_found"),
            "recall": try_divide("n_recovered", "n_by_hand"),
        }
    )


def _near_trace() -> Column:
    return col("traced").bitwiseOR(col("uncertain"))
