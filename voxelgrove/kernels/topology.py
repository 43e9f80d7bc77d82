"""Per-tile topology: connected-component labelling and thinning of voxels to centre lines."""

from __future__ import annotations

from itertools import product

import numpy as np

from voxelgrove.kernels.blocks import box_offsets

# A voxel's 3x3x3 neighbourhood is encoded as a 27-bit mask, in z, r, c order.
NEIGHBOUR_OFFSETS = np.array(list(product((-1, 0, 1), repeat=3)))
_CENTRE_INDEX = 13
_AXIS_SHIFTS = (9, 3, 1)

# Order of the thinning directions. Switching axis at each step avoids shortening lines.
_FACE_DIRECTIONS = ((-1, 0, 0), (0, 1, 0), (0, 0, -1), (1, 0, 0), (0, -1, 0), (0, 0, 1))

# Maximum distance along z, r and c that a voxel's effect propagates in one `thin_once` call. Each of the six
# directions iterates over eight parity classes, during which z parity flips once, r three times and c seven.
THINNING_HALO = (12, 24, 48)


def _to_bitmask(selected: np.ndarray) -> int:
    return int((1 << np.flatnonzero(selected)).sum())


_FACE_MASK = _to_bitmask(np.abs(NEIGHBOUR_OFFSETS).sum(axis=1) == 1)
_FACE_AND_EDGE_MASK = _FACE_MASK | _to_bitmask(
    np.abs(NEIGHBOUR_OFFSETS).sum(axis=1) == 2
)
_SHIFT_MASKS = [
    (
        _to_bitmask(NEIGHBOUR_OFFSETS[:, axis] < 1),
        _to_bitmask(NEIGHBOUR_OFFSETS[:, axis] > -1),
    )
    for axis in range(3)
]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each element pair (union-find). `roots` maps each element to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _to_flat_grid(points: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the size of a padded flat grid around the points, their indices in it, and neighbour offsets."""
    coords = points - points.min(axis=0) + 1
    shape = tuple(coords.max(axis=0) + 2)
    return (
        int(np.prod(shape)),
        np.ravel_multi_index(coords.T, shape),
        box_offsets(shape, (1, 1, 1)),
    )


def least_touching(points: np.ndarray) -> np.ndarray:
    """Label distinct `(z, r, c)` points with the index of the smallest point in their connected component."""
    size, cells, offsets = _to_flat_grid(points)
    order = np.argsort(cells)
    rank_grid = np.zeros(size, np.int32)
    rank_grid[cells[order]] = np.arange(1, len(points) + 1)
    roots = np.arange(len(points))
    for offset in offsets[:_CENTRE_INDEX]:
        neighbour_ranks = rank_grid[cells[order] + offset]
        adjacent = np.flatnonzero(neighbour_ranks)
        roots = union_sets(roots, adjacent, neighbour_ranks[adjacent] - 1)
    return order[roots[rank_grid[cells] - 1]]


def thin_once(points: np.ndarray) -> np.ndarray:
    """Run one thinning pass that preserves topology and endpoints, and return a mask of the remaining points.

    For each direction, the candidates are simple border voxels that have a neighbour on the opposite side
    and are not endpoints. Voxels in the same parity class are never adjacent, so each class is rechecked
    and removed in one batch.
    """
    size, cells, offsets = _to_flat_grid(points)
    foreground = np.zeros(size, bool)
    foreground[cells] = True
    parity = (points & 1) @ (4, 2, 1)

    def get_neighbour_masks(indices: np.ndarray) -> np.ndarray:
        return (
            foreground[indices[:, None] + offsets] @ (1 << np.arange(len(offsets)))
        ) & ~(1 << _CENTRE_INDEX)

    for direction in _FACE_DIRECTIONS:
        border = np.flatnonzero(
            foreground[cells]
            & ~foreground[
                cells + offsets[_CENTRE_INDEX + np.dot(direction, _AXIS_SHIFTS)]
            ]
        )
        neighbours = get_neighbour_masks(cells[border])
        has_opposite_neighbour = (
            neighbours & _to_bitmask(NEIGHBOUR_OFFSETS @ direction < 0) != 0
        )
        is_endpoint = neighbours & (neighbours - 1) == 0
        border = border[
            has_opposite_neighbour & ~is_endpoint & is_simple_point(neighbours)
        ]
        for parity_class in np.unique(parity[border]):
            candidates = cells[border[parity[border] == parity_class]]
            foreground[candidates[is_simple_point(get_neighbour_masks(candidates))]] = (
                False
            )
    return foreground[cells]


def is_simple_point(neighbours: np.ndarray) -> np.ndarray:
    """Check, for each neighbour bitmask, whether removing the centre voxel preserves topology.

    This holds if the foreground neighbours form one connected component, as does the face-adjacent background
    (Bertrand and Malandain, "A new characterization of three-dimensional simple points", 1994).
    """
    is_connected = (neighbours != 0) & (
        _flood_fill(neighbours & -neighbours, neighbours, diagonal=True) == neighbours
    )
    background_faces = ~neighbours & _FACE_MASK
    background_component = _flood_fill(
        background_faces & -background_faces,
        ~neighbours & _FACE_AND_EDGE_MASK,
        diagonal=False,
    )
    return (
        is_connected
        & (background_faces != 0)
        & (background_component & _FACE_MASK == background_faces)
    )


def _flood_fill(filled: np.ndarray, mask: np.ndarray, diagonal: bool) -> np.ndarray:
    while True:
        dilated = filled
        for shift, (can_increment, can_decrement) in zip(_AXIS_SHIFTS, _SHIFT_MASKS):
            source = dilated if diagonal else filled
            dilated = (
                dilated
                | (source & can_increment) << shift
                | (source & can_decrement) >> shift
            )
        if np.array_equal(dilated & mask, filled):
            return filled
        filled = dilated & mask
