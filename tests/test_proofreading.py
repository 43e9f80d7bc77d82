"""Tests for trace proofreading, using brute-force pairwise voxel comparison as the reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_data_dir
from tests.support import (
    POINTS_SCHEMA,
    min_chebyshev_distance,
    create_df,
    neighbours,
    generate_edge_case_scans,
    collect_sorted,
)
from voxelgrove.operators import proofreading
from voxelgrove.operators.strips import pack_mask, pack_scans
from voxelgrove.queries import axons


def line(scan_id: int, r: int, columns: range) -> set[tuple]:
    return {(scan_id, 0, r, c) for c in columns}


def test_flags_out_of_bounds_dark_and_isolated_marks(spark):
    voxels = generate_edge_case_scans()
    intensity = {row[:4]: row[4] for row in voxels}
    null_voxels = [voxel for voxel, value in intensity.items() if value is None]
    traced = {
        *random.Random(1).sample(sorted(intensity), 250),
        *null_voxels,
        (7, 0, 0, 21),
        (7, -99, 0, 0),
        (404, 0, 0, 0),
    }
    rows_with_flags = [
        (
            *voxel,
            voxel not in intensity,
            intensity.get(voxel) is not None and intensity[voxel] <= 20,
            not neighbours(voxel, traced),
        )
        for voxel in sorted(traced)
    ]
    suspect_df = proofreading.find_suspect_marks(
        pack_scans(create_df(spark, voxels, "scan_voxels")),
        create_df(spark, traced, POINTS_SCHEMA),
    )
    assert (
        collect_sorted(suspect_df)
        == [row for row in rows_with_flags if any(row[4:])]
        != rows_with_flags
    )


def test_untraced_components_exclude_small_and_near_trace_foreground(spark):
    near_trace = line(1, 0, range(-40, 40))
    untraced = line(1, 10, range(-3, 1))
    too_small = line(1, 20, range(3))
    other_scan = line(2, 0, range(30, 40))
    traced_df = create_df(spark, [(1, 2, 2, 41), (1, 0, 13, 0)], POINTS_SCHEMA)
    classified_df = pack_mask(
        create_df(spark, near_trace | untraced | too_small | other_scan, POINTS_SCHEMA),
        "foreground",
    )
    assert collect_sorted(
        proofreading.find_untraced_components(classified_df, traced_df)
    ) == [
        (1, 0, 10, -3, 4, 1, 1, 4),
        (2, 0, 0, 30, 10, 1, 1, 10),
    ]


@pytest.mark.parametrize("tolerance", [0, 2])
def test_traces_are_compared_within_tolerance(spark, tolerance):
    rng = random.Random(2)

    def generate_points(scan_ids: list[int]) -> set[tuple]:
        return {
            (
                rng.choice(scan_ids),
                rng.randrange(4),
                rng.randrange(9),
                rng.randrange(-60, 60),
            )
            for _ in range(250)
        }

    auto_trace = generate_points([1, 2, 3])
    manual_trace = generate_points([2, 3, 4, 5])
    search_region = auto_trace | {
        voxel for voxel in manual_trace if voxel[0] != 5 and voxel[1] > 0
    }
    expected = []
    for scan_id in (1, 2, 3, 4):
        confirmed = [
            min_chebyshev_distance(manual_trace, voxel) <= tolerance
            for voxel in auto_trace
            if voxel[0] == scan_id
        ]
        recovered = [
            min_chebyshev_distance(auto_trace, voxel) <= tolerance
            for voxel in manual_trace & search_region
            if voxel[0] == scan_id
        ]
        precision_recall = (
            sum(flags) / len(flags) if flags else None
            for flags in (confirmed, recovered)
        )
        expected.append(
            (
                scan_id,
                len(confirmed),
                sum(confirmed),
                len(recovered),
                sum(recovered),
                *precision_recall,
            )
        )
    complete_df = pack_mask(create_df(spark, search_region, POINTS_SCHEMA), "complete")
    trace_dfs = (
        create_df(spark, points, POINTS_SCHEMA) for points in (auto_trace, manual_trace)
    )
    assert (
        collect_sorted(proofreading.compare_traces(*trace_dfs, complete_df, tolerance))
        == expected
    )


def test_auto_trace_has_high_precision_and_recall_on_sample_scans(spark):
    scores_df = axons.score_auto_trace(spark, get_data_dir("sf0.01"))
    precision_recall = scores_df.agg(
        F.sum("n_confirmed") / F.sum("n_found"),
        F.sum("n_recovered") / F.sum("n_by_hand"),
    ).first()
    assert min(precision_recall) >= 0.8
