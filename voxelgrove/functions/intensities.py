"""Feature preprocessing for patch intensities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    size,
    transform,
    when,
)

from voxelgrove.settings import DARK_THRESHOLD, FULL_SCALE

# Spark ML rejects infinite features. This bound exceeds any real intensity, and its square is still finite.
_MAX_FEATURE_VALUE = 1e100


def is_bright(value: Column, dark_threshold: float = DARK_THRESHOLD) -> Column:
    """Check whether a value exceeds the dark threshold, excluding NaN, which Spark orders above all numbers."""
    return (value > dark_threshold) & ~isnan(value)


def bright_indices(voxels: Column, dark_threshold: float = DARK_THRESHOLD) -> Column:
    """Return the zero-based indices of a patch's bright voxels in ascending order."""
    indices = transform(
        voxels,
        lambda value, index: when(is_bright(value, dark_threshold), index).otherwise(
            -1
        ),
    )
    return array_remove(indices, -1)


def count_bright(voxels: Column) -> Column:
    """Count the bright voxels. Zeros are common, so they are removed first to avoid evaluating the lambda on them."""
    return size(F.filter(array_remove(voxels, 0.0), lambda value: is_bright(value)))


def normalize_voxels(voxels: Column, full_scale: float = FULL_SCALE) -> Column:
    """Divide each voxel by `full_scale` without clipping. Nulls and NaN are preserved."""
    return transform(voxels, lambda value: value / full_scale)


def thresholded(voxels: Column, dark_threshold: float = DARK_THRESHOLD) -> Column:
    """Build the ensemble's features: keep bright voxels, clipped to a finite range, and set all others to 0."""
    return transform(
        voxels,
        lambda value: when(is_bright(value, dark_threshold), _clip(value)).otherwise(
            0.0
        ),
    )


def finite(voxels: Column) -> Column:
    """Replace NaN and null voxels with 0 and clip the rest to a finite range."""
    return transform(
        voxels, lambda value: _clip(coalesce(nanvl(value, lit(0.0)), lit(0.0)))
    )


def _clip(value: Column) -> Column:
    return greatest(least(value, lit(_MAX_FEATURE_VALUE)), lit(-_MAX_FEATURE_VALUE))
