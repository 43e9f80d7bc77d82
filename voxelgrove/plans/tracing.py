"""The tracing job: extract axon centre lines from whole scans and build their graph."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voxelgrove.models.scoring import TreeScorer
from voxelgrove.operators.graphs import UNIT_SPACING, NerveGraph, Spacing
from voxelgrove.operators.morphology import build_rooted_trees, to_swc_lines
from voxelgrove.operators.neighbourhoods import classify_strips
from voxelgrove.operators.proofreading import compare_traces
from voxelgrove.operators.skeleton import MAX_GAP, MIN_AXON_VOXELS, centre_lines
from voxelgrove.operators.strips import VOXEL_KEY, pack_scans, explode_mask
from voxelgrove.runtime import materialize, run_concurrently, write_and_read
from voxelgrove.sources.storage import Location, require_absent
from voxelgrove.sources.text import write_named_files

# About 700 MB of SWC lines. Larger files are written by multiple tasks and left as ordered part files.
_MAX_POINTS_PER_FILE = 20_000_000


class TraceTables(NamedTuple):
    """The output tables of the tracing job, each written to a folder named after its field."""

    centre_lines: DataFrame
    edges: DataFrame
    nodes: DataFrame


def foreground_voxels(classified: DataFrame) -> DataFrame:
    """Return the voxels of classified strips that all models predict as foreground."""
    return explode_mask(classified, col("foreground")).select(*VOXEL_KEY)


def export_trees(skeleton: DataFrame, output_path: str) -> DataFrame:
    """Write a skeleton to a new folder as one SWC file of rooted trees per scan, and return the trees."""
    require_absent([Location(skeleton.sparkSession, output_path)])
    trees = materialize(build_rooted_trees(skeleton.select(*VOXEL_KEY)))
    write_named_files(to_swc_lines(trees), output_path, _MAX_POINTS_PER_FILE)
    return trees


def auto_trace(
    voxels: DataFrame,
    scorer: TreeScorer,
    output_path: str,
    max_gap: int = MAX_GAP,
    min_voxels: int = MIN_AXON_VOXELS,
    spacing: Spacing = UNIT_SPACING,
) -> TraceTables:
    """Classify scans, skeletonize the foreground, and write the centre lines and their graph."""
    spark = voxels.sparkSession
    folders = [Location(spark, output_path) / name for name in TraceTables._fields]
    require_absent(folders)
    skeleton_path, edges_path, nodes_path = (folder.path for folder in folders)

    foreground = foreground_voxels(classify_strips(pack_scans(voxels), scorer))
    skeleton = write_and_read(
        centre_lines(foreground, max_gap, min_voxels), skeleton_path
    )
    graph = NerveGraph(skeleton)
    edges, nodes = run_concurrently(
        spark,
        lambda: write_and_read(graph.measured_edges(spacing), edges_path),
        lambda: write_and_read(graph.nodes(), nodes_path),
    )
    return TraceTables(skeleton, edges, nodes)


def evaluate_tracing(
    voxels: DataFrame,
    manual_trace: DataFrame,
    scorer: TreeScorer,
    max_gap: int = MAX_GAP,
    min_voxels: int = MIN_AXON_VOXELS,
) -> DataFrame:
    """Compute the per-scan precision and recall of automatic tracing against `manual_trace`."""
    classified = materialize(classify_strips(pack_scans(voxels), scorer))
    skeleton = materialize(
        centre_lines(foreground_voxels(classified), max_gap, min_voxels)
    )
    return compare_traces(skeleton, manual_trace, classified)
