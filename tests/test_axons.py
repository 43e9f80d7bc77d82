"""Test connected components, graph extraction and skeletonization on voxel sets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.comparison import get_data_dir, run_sql
from tests.support import (
    POINTS_SCHEMA,
    min_chebyshev_distance,
    create_df,
    neighbours,
    reference_components,
    collect_sorted,
)
from voxelgrove.kernels.topology import NEIGHBOUR_OFFSETS, is_simple_point, thin_once
from voxelgrove.operators import components, morphology, skeleton
from voxelgrove.operators.graphs import NerveGraph
from voxelgrove.plans.tracing import export_trees
from voxelgrove.queries import axons, sql_parts

RING = {
    (3, 0, r, c)
    for r, c in [(0, 1), (0, 2), (1, 3), (2, 3), (3, 2), (3, 1), (2, 0), (1, 0)]
}


def generate_axon_points(seed: int) -> set[tuple]:
    """Generate intersecting random walks, a long line at very large coordinates, a ring and isolated voxels."""
    rng = random.Random(seed)
    points = {
        *RING,
        (3, 9, 9, 9),
        (4, 0, 0, 1),
        *((2**40, 2**35, -step, step % 2) for step in range(300)),
    }
    for _ in range(14):
        position = np.array([rng.randrange(-12, 12) for _ in range(3)])
        direction = NEIGHBOUR_OFFSETS[rng.randrange(13)]
        for _ in range(30):
            points.add((1, *position.tolist()))
            direction = (
                direction
                if rng.random() < 0.8
                else NEIGHBOUR_OFFSETS[rng.randrange(27)]
            )
            position += direction
    return points


def make_tube(start, end, radius: float, scan_id: int = 1) -> set[tuple]:
    axis = np.linspace(start, end, 200)
    bbox = (
        range(int(low - radius) - 1, int(high + radius) + 2)
        for low, high in zip(axis.min(0), axis.max(0))
    )
    return {
        (scan_id, *coords)
        for coords in product(*bbox)
        if np.linalg.norm(axis - coords, axis=1).min() <= radius
    }


def skeletonize_untiled(points: set[tuple]) -> set[tuple]:
    coords = np.array([point[1:] for point in points])
    while not (keep_mask := thin_once(coords)).all():
        coords = coords[keep_mask]
    return {(1, *point) for point in coords.tolist()}


SETTINGS = [{}, {"tile_size": (3, 4, 5)}, {"tile_size": (3, 4, 5), "max_links": 40}]
SETTING_IDS = ["large tiles", "small tiles", "contracted"]


@pytest.mark.parametrize("settings", SETTINGS, ids=SETTING_IDS)
def test_components_match_flood_fill(spark, settings):
    points = generate_axon_points(1)
    labeled_df = components.label_components(
        create_df(spark, points, POINTS_SCHEMA), **settings
    )
    assert collect_sorted(labeled_df) == [
        (*point, root[1:])
        for point, root in sorted(reference_components(points).items())
    ]


def test_labels_chain_using_only_graph_contraction(spark):
    chain_df = create_df(spark, [(1, 0, 0, c) for c in range(-6, 6)], POINTS_SCHEMA)
    sizes_df = components.component_sizes(
        components.label_components(chain_df, tile_size=(4, 4, 4), max_links=0)
    )
    assert collect_sorted(sizes_df) == [(1, 0, 0, -6, 12, 1, 1, 12)]


@pytest.mark.parametrize("settings", SETTINGS, ids=SETTING_IDS)
def test_nerve_graph_matches_flood_fill(spark, settings):
    points = generate_axon_points(2)
    edge_points = {point for point in points if len(neighbours(point, points)) == 2}
    node_by_point = reference_components(points - edge_points)
    edge_by_point = reference_components(edge_points)
    endpoints = defaultdict(list)
    for edge_point, edge in edge_by_point.items():
        endpoints[edge] += [
            node_by_point[neighbour]
            for neighbour in neighbours(edge_point, points)
            if neighbour in node_by_point
        ]

    def format_id(point):
        return point and ":".join(map(str, point[1:]))

    expected = {
        (
            edge[0],
            format_id(edge),
            format_id(min(endpoints[edge], default=None)),
            format_id(max(endpoints[edge], default=None)),
            size,
        )
        for edge, size in Counter(edge_by_point.values()).items()
    }
    graph = NerveGraph(create_df(spark, points, POINTS_SCHEMA), **settings)
    assert Counter(collect_sorted(graph.edges())) == Counter(expected)
    assert (3, "0:0:1", None, None, 8) in expected

    degree = Counter(node for nodes in endpoints.values() for node in nodes)
    kinds = ["isolated", "end", "bend"]
    assert collect_sorted(graph.nodes()) == sorted(
        (
            node[0],
            format_id(node),
            size,
            degree[node],
            kinds[degree[node]] if degree[node] < 3 else "junction",
        )
        for node, size in Counter(node_by_point.values()).items()
    )


def reference_trees(points: set[tuple]) -> list[tuple]:
    visits, unvisited = {}, set(points)
    for root in sorted(
        points, key=lambda point: (len(neighbours(point, points)) != 1, point)
    ):
        frontier, depth = {root: None} if root in unvisited else {}, 0
        while frontier:
            unvisited -= frontier.keys()
            visits |= {
                point: (root, depth, point, parent)
                for point, parent in frontier.items()
            }
            frontier = {
                child: point
                for point in sorted(frontier, reverse=True)
                for child in neighbours(point, unvisited)
            }
            depth += 1
    node_ids, count_by_scan = {None: -1}, Counter()
    for point in sorted(points, key=visits.get):
        node_ids[point] = count_by_scan[point[0]] = count_by_scan[point[0]] + 1
    return sorted(
        (*point, node_ids[point], node_ids[parent], depth)
        for _, depth, point, parent in visits.values()
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"tile_size": (16, 128, 16), "max_voxels": 9}],
    ids=["by axon", "by tile"],
)
def test_rooted_trees_match_breadth_first_search(spark, settings):
    points = generate_axon_points(seed=1) | make_tube(
        (0, 0, 0), (9, 5, 20), 1.8, scan_id=5
    )
    assert collect_sorted(
        morphology.build_rooted_trees(
            create_df(spark, points, POINTS_SCHEMA), **settings
        )
    ) == reference_trees(points)


def test_exports_one_swc_file_per_scan(spark, tmp_path):
    export_trees(
        create_df(
            spark,
            [(7, 0, 5, 9), (7, 1, 4, 8), (7, 1, 6, 9), (-2, 3, 2, 1)],
            POINTS_SCHEMA,
        ),
        f"{tmp_path}/out",
    )
    assert {
        path.name: path.read_text().splitlines() for path in tmp_path.glob("out/*.swc")
    } == {
        "7.swc": ["1 2 8 4 1 0.5 -1", "2 2 9 5 0 0.5 1", "3 2 9 6 1 0.5 2"],
        "-2.swc": ["1 2 1 2 3 0.5 -1"],
    }


def test_edges_are_measured_from_node_to_node(spark):
    vertical_line = {(1, z, 0, 0) for z in range(-2, 4)}
    arch = {(2, 0, r, c) for c, r in enumerate([0, 1, 2, 2, 1, 0])}
    edges_df = NerveGraph(
        create_df(spark, vertical_line | arch | RING, POINTS_SCHEMA)
    ).measured_edges(spacing=(10, 3, 4))
    assert collect_sorted(edges_df, "scan_id", "length", "span", "tortuosity") == [
        (1, 50.0, 50.0, 1.0),
        (2, 4 * 5 + 4.0, 20.0, 1.2),
        (3, 4 * 5 + 2 * 4 + 2 * 3.0, None, None),
    ]


def test_is_simple_point_matches_reference():
    rng = np.random.default_rng(1)
    neighbourhoods = rng.random((3000, 27)) < rng.random((3000, 1))
    neighbourhoods[:, 13] = False

    def reference_is_simple(mask) -> bool:
        foreground = {tuple(offset) for offset in NEIGHBOUR_OFFSETS[mask].tolist()}
        background = {
            tuple(offset)
            for offset in NEIGHBOUR_OFFSETS.tolist()
            if 1 <= sum(map(abs, offset)) <= 2
        } - foreground
        faces = {offset for offset in background if sum(map(abs, offset)) == 1}
        visited = set(sorted(faces)[:1])
        for _ in background:
            visited |= {
                a
                for a in background - visited
                if any(sum(abs(x - y) for x, y in zip(a, b)) == 1 for b in visited)
            }
        return (
            len(set(reference_components(foreground).values())) == 1
            and bool(faces)
            and faces <= visited
        )

    assert is_simple_point(neighbourhoods @ (1 << np.arange(27))).tolist() == [
        reference_is_simple(mask) for mask in neighbourhoods
    ]


@pytest.mark.parametrize("radius", [0.9, 1.2, 1.6, 2.3, 3.1])
@pytest.mark.parametrize(
    "end",
    [(0, 0, 30), (0, 30, 0), (30, 0, 0), (0, 22, 22), (17, -17, 17), (5, 13, -28)],
)
def test_thinning_reduces_tube_to_single_centre_line(end, radius):
    start = np.array([0.5, 0.3, 0.5])
    line = skeletonize_untiled(make_tube(start, start + end, radius))
    assert Counter(len(neighbours(point, line)) for point in line) == {
        1: 2,
        2: len(line) - 2,
    }
    assert len(line) >= max(map(abs, end)) - 2
    assert len(line - make_tube(start, start + end, 1.5)) <= 2 * radius


def test_thinning_preserves_loops_and_is_independent_of_tiling(spark):
    corners = [(0, 0, 0), (20, 60, 10), (45, 50, 130), (5, -10, 120)]
    loop = set().union(
        *(
            make_tube(corner, corners[index - 1], 2.4)
            for index, corner in enumerate(corners)
        )
    )
    rng = random.Random(3)
    noise = {
        (1, *coords)
        for coords in product(range(60, 90), range(30), range(70))
        if rng.random() < 0.6
    }
    thinned = set(
        collect_sorted(
            skeleton.skeletonize(
                create_df(spark, loop | noise, POINTS_SCHEMA), tile_size=(16, 32, 32)
            )
        )
    )
    assert thinned == skeletonize_untiled(loop | noise)
    assert {len(neighbours(point, thinned)) for point in thinned & loop} == {2}


def test_later_thinning_passes_skip_converged_tiles(spark, monkeypatch):
    blob = {(1, *coords) for coords in product(range(46, 58), range(12), range(12))}
    lines = {(1, z, 300 * line_no, 0) for line_no in range(1, 9) for z in range(200)}
    tiles_per_pass = []
    original_map_tiles = skeleton.map_tiles

    def spy_map_tiles(tiled_df, *args):
        tiles_per_pass.append(set(collect_sorted(tiled_df, "tile_z", "tile_r")))
        return original_map_tiles(tiled_df, *args)

    monkeypatch.setattr(skeleton, "map_tiles", spy_map_tiles)
    assert (
        set(
            collect_sorted(
                skeleton.skeletonize(create_df(spark, blob | lines, POINTS_SCHEMA))
            )
        )
        == skeletonize_untiled(blob) | lines
    )
    assert (
        len(tiles_per_pass[0]) > 30
        and len(tiles_per_pass) > 3
        and all(tiles <= {(0, 0), (1, 0)} for tiles in tiles_per_pass[1:])
    )


def test_bridges_only_short_gaps_between_different_components(spark):
    segments = {(1, 0, 0, c) for c in [*range(-9, -2), *range(1, 8), *range(12, 18)]}
    open_ring = RING - {(3, 0, 0, 1)}
    other_scan = {(2, 0, 0, 9)}
    bridged_df = skeleton.bridge_gaps(
        create_df(spark, segments | open_ring | other_scan, POINTS_SCHEMA), max_gap=3
    )
    assert collect_sorted(bridged_df) == sorted(
        segments | open_ring | other_scan | {(1, 0, 0, c) for c in (-2, -1, 0)}
    )


def test_drops_small_components_across_tile_boundaries(spark):
    rng = random.Random(4)
    points = {
        (1, *coords)
        for coords in product(range(-8, 8), repeat=3)
        if rng.random() < 0.06
    }
    component_by_point = reference_components(points)
    sizes = Counter(component_by_point.values())
    filtered_df = skeleton.drop_small_components(
        create_df(spark, points, POINTS_SCHEMA), min_voxels=4, tile_size=(3, 3, 3)
    )
    assert collect_sorted(filtered_df) == sorted(
        point for point in points if sizes[component_by_point[point]] >= 4
    )


def test_bifurcation_with_gap_and_noise_yields_three_edges(spark):
    trunk = {point for point in make_tube((0, 0, 0), (0, 0, 30), 1.5) if point[3] != 12}
    branches = make_tube((0, 0, 30), (0, 18, 48), 1.5) | make_tube(
        (0, 0, 30), (0, -18, 48), 1.5
    )
    noise = make_tube((9, 9, 9), (9, 9, 9), 1.5)
    edges = (
        NerveGraph(
            skeleton.centre_lines(
                create_df(spark, trunk | branches | noise, POINTS_SCHEMA)
            )
        )
        .edges()
        .collect()
    )
    assert sorted(
        Counter(
            node for edge in edges for node in (edge.from_node, edge.to_node)
        ).values()
    ) == [1, 1, 1, 3]


def test_auto_trace_approximates_manual_trace(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    edges_df = axons.auto_trace_axons(spark, data_dir, str(tmp_path))
    auto_points = set(
        collect_sorted(spark.read.parquet(str(tmp_path / "centre_lines")))
    )
    assert sum(edge.n_voxels for edge in edges_df.collect()) == sum(
        len(neighbours(point, auto_points)) == 2 for point in auto_points
    )

    def fetch_points(relation):
        return [
            tuple(row.values())
            for row in run_sql(
                f"SELECT scan_id, z, r, c FROM {relation}", data_dir
            ).to_pylist()
        ]

    manual_points = fetch_points(sql_parts.TRACED_VOXELS)
    classifiable_points = set(manual_points) & set(
        fetch_points(sql_parts.COMPLETE_VOXELS)
    )
    assert (
        np.mean(
            [min_chebyshev_distance(manual_points, point) <= 2 for point in auto_points]
        )
        >= 0.8
    )
    assert (
        np.mean(
            [
                min_chebyshev_distance(auto_points, point) <= 2
                for point in classifiable_points
            ]
        )
        >= 0.8
    )
    assert len(auto_points) <= 1.5 * len(classifiable_points)
