"""Tests for whole-scan operators against a per-voxel Python reference, using small tiles to exercise tile boundaries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.comparison import get_data_dir, run_sql
from tests.support import (
    POINTS_SCHEMA,
    SMALL_PATCH,
    ReferenceEnsemble,
    timestamp_at_minute,
    min_chebyshev_distance,
    create_df,
    generate_edge_case_scans,
    physical_plan,
    reference_patches,
    random_ensemble,
    collect_sorted,
)
from voxelgrove.models.scoring import TreeScorer
from voxelgrove.operators import scan_reports, traces
from voxelgrove.operators.strips import pack_scans
from voxelgrove.queries import scans as scan_queries
from voxelgrove.queries import sql_parts

VOXELS = generate_edge_case_scans()
INTENSITY = {row[:4]: row[4] for row in VOXELS}
PATCHES = reference_patches(VOXELS, SMALL_PATCH)
UNMATCHED_POINTS = [(7, -5, 0, 0), (7, 0, 0, 22), (7, 99, 1, 1), (12345, 0, 0, 0)]
TRACED = {
    *random.Random(1).sample(sorted(INTENSITY), 12),
    *UNMATCHED_POINTS,
    *((7, 1, 2, c) for c in (-17, -16, -1, 0, 15, 16)),
}
DISTANCE = {voxel: min_chebyshev_distance(TRACED, voxel) for voxel in INTENSITY}
NODES = random_ensemble(SMALL_PATCH.size, seed=3)
VOTES = {
    voxel: int(ReferenceEnsemble(NODES).vote(patch)) for voxel, patch in PATCHES.items()
}

HOT_VOXEL = min(PATCHES)
CENTRES = [
    (centre_id, *voxel)
    for centre_id, voxel in enumerate(
        [
            *sorted(INTENSITY)[::5],
            *sorted(TRACED),
            *[HOT_VOXEL] * 300,
            (None, 1, 1, 1),
            (7, 1, None, 1),
        ]
    )
]


@pytest.fixture(scope="module")
def voxels(spark):
    return create_df(spark, VOXELS, "scan_voxels")


@pytest.fixture(scope="module")
def traced(spark):
    return create_df(spark, TRACED, POINTS_SCHEMA)


@pytest.fixture(scope="module")
def scorer(spark):
    return TreeScorer(create_df(spark, NODES, "model_nodes"), shape=SMALL_PATCH)


def test_highest_mark_id_takes_precedence_regardless_of_timestamp(spark):
    edits = [
        (1, 0, 1, 9),
        (2, 0, 0, 1),
        (3, 1, 0, 9),
        (4, 1, 1, 1),
        (4, 1, 1, 1),
        (5, -2, 1, 1),
        (6, 3, 0, 1),
    ]
    marks = [
        (mark_id, 7, 0, 0, c, label, timestamp_at_minute(minute))
        for mark_id, c, label, minute in edits
    ]
    assert collect_sorted(
        traces.traced_voxels(create_df(spark, marks, "trace_marks"))
    ) == [(7, 0, 0, -2), (7, 0, 0, 1)]


@pytest.mark.parametrize("width", [1, 2, 4])
def test_uncertainty_zone(voxels, traced, width):
    expected = sorted(
        (*voxel, distance)
        for voxel, distance in DISTANCE.items()
        if 0 < distance <= width
    )
    assert collect_sorted(traces.uncertainty_zone(voxels, traced, width)) == expected


def assert_prunes_other_scans(scan_df, scan_id: int) -> None:
    plan = physical_plan(scan_df)
    assert (
        "PartitionFilters: [isnotnull(scan_bucket" in plan
        and f"EqualTo(scan_id,{scan_id})" in plan
    )


def test_sample_centres_keeps_one_eighth_of_background(spark):
    data_dir = get_data_dir("sf0.01")
    eligible_rows = run_sql(
        f"SELECT * FROM {sql_parts.label_confident_voxels(sql_parts.COMPLETE_VOXELS)}",
        data_dir,
    ).to_pylist()
    sampled_rows = collect_sorted(scan_queries.sample_centres(spark, data_dir))
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= {
        tuple(row.values()) for row in eligible_rows
    }
    eligible_counts = Counter(row["label"] for row in eligible_rows)
    sampled_counts = Counter(row[4] for row in sampled_rows)
    assert (
        sampled_counts[1] == eligible_counts[1]
        and abs(sampled_counts[0] - eligible_counts[0] / 8)
        <= 1.7 * eligible_counts[0] ** 0.5 + 1
    )


def test_threshold_sweep(voxels, traced):
    confident_voxels = {
        voxel: value
        for voxel, value in INTENSITY.items()
        if not 0 < DISTANCE[voxel] <= 2
    }
    histogram = Counter(
        (voxel in TRACED, value)
        for voxel, value in confident_voxels.items()
        if value is not None
    )
    expected = []
    for threshold in range(256):
        confusion_counts = Counter()
        for (label, value), count in histogram.items():
            confusion_counts[label, value > threshold] += count
        expected.append(
            (threshold, *(confusion_counts[a, b] for a in (0, 1) for b in (0, 1)))
        )
    assert (
        collect_sorted(scan_reports.threshold_sweep(pack_scans(voxels), traced))
        == expected
    )


def test_max_intensity_projection(spark, traced):
    image = [row for row in VOXELS if row[0] != 2**40] + [
        (3, 0, 0, 0, None),
        (3, 4, 0, 1, -9),
        (3, -6, 0, 1, -9),
    ]
    image += [(3, 2**40, 0, 2, 7), (3, 5, 0, 2, 6), (3, -(2**40), 0, 2, None)]
    samples_by_pixel = defaultdict(list)
    for scan_id, z, r, c, value in image:
        samples_by_pixel[scan_id, r, c] += [] if value is None else [(value, z)]
    traced_pixels = {(scan_id, r, c) for scan_id, _, r, c in TRACED}
    assert collect_sorted(
        scan_reports.project_xy(create_df(spark, image, "scan_voxels"), traced)
    ) == [
        (
            *pixel,
            *max(
                samples,
                key=lambda sample: (sample[0], -sample[1]),
                default=(None, None),
            ),
            pixel in traced_pixels,
        )
        for pixel, samples in sorted(samples_by_pixel.items())
    ]


def test_intensity_quantiles_count_each_voxel_once(spark):
    image = [(1, 0, 0, c, c) for c in range(1, 1001)]
    image += [(1, 0, 0, 1, 1)] * 500 + [(1, 1, 0, 0, None), (2, 0, 0, 0, None)]
    quantiles_df = scan_reports.intensity_quantiles(
        pack_scans(create_df(spark, image, "scan_voxels"))
    )
    assert collect_sorted(quantiles_df) == [
        (1, per_mille, 1000, per_mille) for per_mille in (500, 950, 990, 999)
    ]
