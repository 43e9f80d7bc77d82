"""Shared test helpers, synthetic data generators and pure-Python reference implementations."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path
from threading import Event
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from voxelgrove.runtime import create_local_dataframe, get_scratch_root
from voxelgrove.settings import (
    BoostingSettings,
    EnsembleSettings,
    ForestSettings,
    PatchShape,
)
from voxelgrove.sources.tables import SCHEMAS

NAN = float("nan")
SMALL_PATCH = PatchShape(depth=3, width=3)
SMALL_ENSEMBLE = EnsembleSettings(
    rf1=ForestSettings(n_trees=9, max_depth=6),
    bt1=BoostingSettings(n_trees=4),
    bt2=BoostingSettings(n_trees=3),
    shape=SMALL_PATCH,
)
POINTS_SCHEMA = "scan_id bigint, z bigint, r bigint, c bigint"


def create_df(spark: SparkSession, data: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, where `schema` is either a DDL string or a table name in `SCHEMAS`."""
    return create_local_dataframe(spark, data, SCHEMAS.get(schema, schema))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def as_cluster(spark: SparkSession) -> Iterator[None]:
    """Mock the master URL to simulate a standalone cluster whose scratch directory is on a shared mount."""
    assert get_scratch_root(spark).qualified().startswith("file:")
    with mock.patch.object(spark.sparkContext, "master", "spark://cluster:7077"):
        yield


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, func: Callable, *param_names: str
) -> Iterator[dict[tuple, Future]]:
    """Submit `func` to a thread pool with the `param_names` values of each selected test in the module.

    Cases run concurrently because a single small query leaves most cores idle.
    """
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [tuple(params[name] for name in param_names) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(func, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def losing_executor_data(spark: SparkSession) -> Iterator[None]:
    """Repeatedly drop shuffle output and cached blocks, with exponential backoff so that stages can finish."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    block_manager = jvm_context.env().blockManager()

    def inject_failures() -> int:
        n_failures = 0
        while not stop_event.wait(0.03 * 1.08**n_failures):
            jvm_context.dagScheduler().workerRemoved(
                "local", block_manager.blockManagerId().host(), "lost on purpose"
            )
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                block_manager.master().removeRdd(rdd_id, False)
            n_failures += 1
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        assert future.result() >= 2


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def list_visible_files(directory: Path) -> list[Path]:
    return sorted(
        path for path in directory.iterdir() if not path.name.startswith((".", "_"))
    )


def read_output_lines(directory: Path) -> list[str]:
    return [
        line
        for path in list_visible_files(directory)
        for line in path.read_text().splitlines()
    ]


def generate_small_records(count: int, seed: int) -> list[tuple[list[int], int]]:
    """Generate noisy 3x3x3 patches. About a quarter are foreground, with a bright centre line along the z axis."""
    rng = random.Random(seed)
    records = []
    for _ in range(count):
        label = int(rng.random() < 0.25)
        voxels = [rng.choice([0, 0, 0, 7, 20, 21, 60]) for _ in range(SMALL_PATCH.size)]
        if label:
            voxels[4::9] = [rng.randrange(120, 256) for _ in range(3)]
        records.append((voxels, label))
    return records


def format_record_line(voxels: Iterable, *extra_fields: object) -> str:
    return ",".join(map(str, [*voxels, *extra_fields]))


def random_ensemble(n_features: int, seed: int) -> list[tuple]:
    """Generate nodes for three models, covering root-only trees, partially null splits and tied forest votes."""
    rng = random.Random(seed)
    nodes = []

    def build_subtree(
        model: str, tree_no: int, weight: float, node_no: int, depth: int
    ) -> None:
        value = (
            float(rng.random() < 0.65)
            if model == "RF1"
            else round(rng.uniform(-0.7, 1), 6)
        )
        split = [None] * 4
        if depth and rng.random() < 0.85:
            split = [
                rng.randrange(n_features),
                rng.choice([0.0, 10.5, 21.0, 60.0]),
                2 * node_no,
                2 * node_no + 1,
            ]
            for child in split[2:]:
                build_subtree(model, tree_no, weight, child, depth - 1)
            if rng.random() < 0.1:
                split[rng.randrange(4)] = None
        nodes.append(
            (
                model,
                tree_no,
                node_no,
                weight,
                value,
                *split,
                rng.choice([None, 0.25, rng.random()]),
            )
        )

    for model, n_trees, depth in (("RF1", 6, 5), ("BT1", 5, 2), ("BT2", 3, 2)):
        for tree_no in range(n_trees):
            build_subtree(model, tree_no, 1.0 if tree_no == 0 else 0.5, 1, depth)
    rng.shuffle(nodes)
    return nodes


class ReferenceEnsemble:
    """Pure-Python ensemble that scores one record at a time by traversing each tree."""

    def __init__(self, nodes: list[tuple]):
        self.nodes = {node[:3]: node[3:] for node in nodes}

    def paths(self, model: str, voxels: list) -> list[list[tuple]]:
        features = [
            value if value is not None and value > 20 else 0 for value in voxels
        ]
        paths = []
        for _, tree_no, _ in sorted(
            key for key in self.nodes if key[0] == model and key[2] == 1
        ):
            path = [self.nodes[model, tree_no, 1]]
            while None not in path[-1][2:6]:
                feature, threshold, left_no, right_no = path[-1][2:6]
                path.append(
                    self.nodes[
                        model,
                        tree_no,
                        left_no if features[feature] <= threshold else right_no,
                    ]
                )
            paths.append(path)
        return paths

    def leaf_values(self, model: str, voxels: list) -> list[float]:
        leaves = [path[-1] for path in self.paths(model, voxels)]
        return [leaf[1] if model == "RF1" else leaf[0] * leaf[1] for leaf in leaves]

    def predictions(self, voxels: list) -> tuple[float, ...]:
        values_by_model = {
            model: self.leaf_values(model, voxels) for model in ("RF1", "BT1", "BT2")
        }
        return tuple(
            float(sum(values) > (len(values) / 2 if model == "RF1" else 0))
            for model, values in values_by_model.items()
        )

    def vote(self, voxels: list) -> float:
        return min(self.predictions(voxels))


def generate_edge_case_scans(seed: int = 5) -> list[tuple]:
    """Generate three scans with negative and very large coordinates, missing voxels, null intensities and duplicates."""
    rng = random.Random(seed)
    bounding_boxes = {
        7: (range(-3, 5), range(-4, 5), range(-19, 21)),
        2**40: (range(2**33, 2**33 + 4), range(6), range(2**35 - 3, 2**35 + 4)),
        9: (range(2), range(4), range(4)),
    }
    voxels = []
    for scan_id, bbox in bounding_boxes.items():
        for coords in product(*bbox):
            draw = rng.random()
            intensity = (
                None
                if draw < 0.004
                else rng.choice([0, 0, 0, 5, 20, 21, 60, 200, 255, 300, -2])
            )
            voxels += [(scan_id, *coords, intensity)] * (
                0 if draw > 0.996 else 3 if draw > 0.9 else 1
            )
    rng.shuffle(voxels)
    return voxels


def reference_patches(voxels: list[tuple], shape: PatchShape) -> dict[tuple, list[int]]:
    """Return the patch centred on each voxel, skipping incomplete patches."""
    intensities = {row[:4]: row[4] for row in voxels}
    offsets = list(product(*(range(-extent, extent + 1) for extent in shape.reach)))
    patches = {
        (scan_id, z, r, c): [
            intensities.get((scan_id, z + d_z, r + d_r, c + d_c))
            for d_z, d_r, d_c in offsets
        ]
        for scan_id, z, r, c in intensities
    }
    return {voxel: patch for voxel, patch in patches.items() if None not in patch}


def min_chebyshev_distance(points: Iterable[tuple], voxel: tuple) -> float:
    """Return the Chebyshev distance from a voxel to the nearest point in the same scan."""
    scan_points = (point for point in points if point[0] == voxel[0])
    return min(
        (max(abs(a - b) for a, b in zip(point, voxel)) for point in scan_points),
        default=np.inf,
    )


def neighbours(point: tuple, points: set[tuple]) -> list[tuple]:
    *scan_key, z, r, c = point
    candidates = (
        (*scan_key, z + d_z, r + d_r, c + d_c)
        for d_z, d_r, d_c in product((-1, 0, 1), repeat=3)
    )
    return [
        candidate
        for candidate in candidates
        if candidate in points and candidate != point
    ]


def reference_components(points: set[tuple]) -> dict[tuple, tuple]:
    """Map each point to the minimum point of its connected component using flood fill."""
    root_by_point: dict[tuple, tuple] = {}
    for start in sorted(points):
        stack = [start]
        while stack:
            point = stack.pop()
            if point not in root_by_point:
                root_by_point[point] = start
                stack += neighbours(point, points)
    return root_by_point
