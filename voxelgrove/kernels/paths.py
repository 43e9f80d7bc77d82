"""Shortest paths over adjacent voxels within a single axon or tile."""

from __future__ import annotations

from collections.abc import Mapping, Set
from heapq import heappop, heappush
from itertools import product

Coordinate = tuple[int, int, int]


def shortest_paths(
    voxels: Set[Coordinate], initial_paths: Mapping[Coordinate, tuple[int, Coordinate]]
) -> dict[Coordinate, tuple[int, Coordinate]]:
    """Run Dijkstra from `initial_paths`, each a `(distance, parent)` pair. Break ties by smallest parent."""
    paths = dict(initial_paths)
    queue = sorted((distance, voxel) for voxel, (distance, _) in initial_paths.items())
    while queue:
        distance, voxel = heappop(queue)
        for neighbour in product(*((value - 1, value, value + 1) for value in voxel)):
            if neighbour in voxels and (
                neighbour not in paths or (distance + 1, voxel) < paths[neighbour]
            ):
                paths[neighbour] = (distance + 1, voxel)
                heappush(queue, (distance + 1, neighbour))
    return paths
