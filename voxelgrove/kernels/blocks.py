"""Dense array representation of a single scan tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def box_offsets(shape: tuple[int, ...], radius: tuple[int, int, int]) -> np.ndarray:
    """Return the flat-index offsets of all cells within `radius` in an array of `shape`, in z, r, c order."""
    d_z, d_r, d_c = np.ix_(*(np.arange(-extent, extent + 1) for extent in radius))
    return ((d_z * shape[1] + d_r) * shape[2] + d_c).ravel()


def pack_bitmasks(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into an integer bitmask with one bit per lane."""
    return (flags @ (1 << np.arange(flags.shape[1]))).astype(np.int32)


def unpack_bitmasks(masks: np.ndarray, n_lanes: int) -> np.ndarray:
    """Unpack bitmasks into rows of boolean flags. Inverse of `pack_bitmasks`."""
    return masks[:, None] >> np.arange(n_lanes) & 1 == 1


class VoxelBlock:
    """The intensities of a tile's strips, stored as a dense array over their bounding box.

    `cell` maps each strip's voxels to indices in the flat array `values`. `complete` marks the voxels
    that are in the tile's core and have no missing intensities within `radius`.
    """

    def __init__(self, strips: pa.Table, radius: tuple[int, int, int]):
        coords = _strip_coordinates(strips)
        self._corner = coords.min(axis=1, keepdims=True)
        coords -= self._corner
        self._row_at = np.full(coords.max(axis=1) + 1, -1)
        self._row_at[tuple(coords)] = np.arange(len(strips))

        intensities = strips["intensities"].combine_chunks().flatten()
        n_lanes = len(intensities) // len(strips)
        n_slices, n_rows, n_strips = self._row_at.shape
        shape = (n_slices, n_rows, n_strips * n_lanes)
        self.cell = np.ravel_multi_index(coords, self._row_at.shape)[
            :, None
        ] * n_lanes + np.arange(n_lanes)
        self.offsets = box_offsets(shape, radius)
        self.values = np.zeros(np.prod(shape), np.int32)
        self.values[self.cell.ravel()] = intensities.fill_null(0).to_numpy()
        is_valid = np.zeros(shape, bool)
        is_valid.ravel()[self.cell.ravel()] = intensities.is_valid().to_numpy(
            zero_copy_only=False
        )
        self.complete = (
            _erode(is_valid, radius).ravel()[self.cell]
            & strips["in_core"].to_numpy()[:, None]
        )

    def rows_of(self, keys: pa.Table) -> np.ndarray:
        """Return the row index of each `(z, r, strip)` key in the tile's strips, or -1 if not found."""
        coords = _strip_coordinates(keys) - self._corner
        in_bounds = (
            (coords >= 0) & (coords < np.array(self._row_at.shape)[:, None])
        ).all(axis=0)
        return np.where(in_bounds, self._row_at[tuple(coords * in_bounds)], -1)

    def patches_at(self, rows: np.ndarray, lanes: np.ndarray) -> pa.ListArray:
        """Extract patches for the voxels at the given strip rows and lanes. The voxels must be `complete`."""
        values = self.values.take(self.cell[rows, lanes][:, None] + self.offsets)
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, len(self.offsets)), values.ravel()
        )


def _strip_coordinates(strips: pa.Table) -> np.ndarray:
    return np.stack([strips[axis].to_numpy() for axis in ("z", "r", "strip")])


def _erode(mask: np.ndarray, radius: tuple[int, int, int]) -> np.ndarray:
    """Apply binary erosion with a box of the given `radius`, treating out-of-bounds cells as False."""
    for axis, extent in enumerate(radius):
        padded = np.pad(np.moveaxis(mask, axis, 0), [(extent, extent), (0, 0), (0, 0)])
        length = mask.shape[axis]
        eroded = padded[:length].copy()
        for shift in range(1, 2 * extent + 1):
            eroded &= padded[shift : shift + length]
        mask = np.moveaxis(eroded, 0, axis)
    return mask
