"""The eight rotations and reflections of a patch's square slices."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    flatten,
    from_json,
    lit,
    sequence,
    size,
    struct,
    transform,
)

ORIGINAL = "original"

# Variant -> (whether to reverse the row order first, number of 90-degree clockwise rotations).
ORIENTATIONS = {
    ORIGINAL: (False, 0),
    "rot90": (False, 1),
    "rot180": (False, 2),
    "rot270": (False, 3),
    "mirror": (True, 0),
    "mirror_rot90": (True, 1),
    "mirror_rot180": (True, 2),
    "mirror_rot270": (True, 3),
}


def source_indices(variant: str, width: int, depth: int = 1) -> np.ndarray:
    """Return the index in the original patch for each position in the transformed patch."""
    mirrored, quarter_turns = ORIENTATIONS[variant]
    indices = np.arange(depth * width * width).reshape(depth, width, width)
    if mirrored:
        indices = indices[:, ::-1]
    return np.rot90(indices, -quarter_turns, axes=(1, 2)).ravel()


def orientation_table(variants: Iterable[str], width: int) -> Column:
    """Build a constant array of `(variant, sources)` structs, where `sources` is the permutation for one slice."""
    entries = []
    for variant in variants:
        permutation = from_json(
            lit(str(source_indices(variant, width).tolist())), "array<int>"
        )
        entries.append(
            struct(lit(variant).alias("variant"), permutation.alias("sources"))
        )
    return array(*entries)


def has_complete_slices(voxels: Column, width: int) -> Column:
    """Check whether a patch consists of one or more complete slices."""
    return (size(voxels) > 0) & (size(voxels) % (width * width) == 0)


def permute_slices(voxels: Column, permutation: Column) -> Column:
    """Apply `permutation` to each slice of a patch of any depth and element type.

    Pass column references: an expression would be re-evaluated for every voxel.
    """
    slice_starts = sequence(lit(0), size(voxels) - 1, size(permutation))
    slices = transform(
        slice_starts,
        lambda start: transform(permutation, lambda offset: voxels[start + offset]),
    )
    return flatten(slices)
