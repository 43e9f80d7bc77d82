"""Axon-level queries: connected components, graphs and proofreading of the manual trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxelgrove.operators import proofreading, skeleton
from voxelgrove.operators.components import AXES, component_sizes, label_components
from voxelgrove.operators.graphs import NerveGraph
from voxelgrove.operators.strips import VOXEL_KEY
from voxelgrove.plans import tracing
from voxelgrove.queries import sql_parts as sql
from voxelgrove.queries.inputs import (
    load_classified_strips,
    load_manual_trace,
    resolve_output_folder,
    load_ensemble,
    load_scan_strips,
)
from voxelgrove.sources.tables import read_table

_LEAST_VOXEL = "scan_id, component[1] AS z, component[2] AS r, component[3] AS c"
_EXTENT = """
    max(here[1]) - min(here[1]) + 1 AS depth, max(here[2]) - min(here[2]) + 1 AS height,
    max(here[3]) - min(here[3]) + 1 AS width"""
_PREDICTED_COMPONENTS = sql.find_connected_components(
    f"(SELECT * FROM {sql.VOXEL_VOTES} WHERE vote = 1)"
)


def traced_axon_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the manual trace, each with its minimum voxel key, size and extent."""
    return component_sizes(label_components(load_manual_trace(spark, data_dir)))


TRACED_AXON_COMPONENTS_SQL = f"""
SELECT {_LEAST_VOXEL}, count(*) AS n_voxels, {_EXTENT} FROM {sql.find_connected_components(sql.TRACED_VOXELS)} GROUP BY scan_id, component
"""


def predicted_axon_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate axons: the connected components of the saved ensemble's predicted foreground."""
    foreground = tracing.foreground_voxels(load_classified_strips(spark, data_dir))
    return component_sizes(label_components(foreground)).select(*VOXEL_KEY, "n_voxels")


PREDICTED_AXON_COMPONENTS_SQL = f"""
SELECT {_LEAST_VOXEL}, count(*) AS n_voxels FROM {_PREDICTED_COMPONENTS} GROUP BY scan_id, component
"""


def untraced_axon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predicted axons missing from the manual trace. Until traced, they count as background in training."""
    return proofreading.find_untraced_components(
        load_classified_strips(spark, data_dir), load_manual_trace(spark, data_dir)
    )


UNTRACED_AXON_CANDIDATES_SQL = f"""
SELECT {_LEAST_VOXEL}, count(*) AS n_voxels, {_EXTENT}
FROM {_PREDICTED_COMPONENTS}
LEFT JOIN (SELECT scan_id, [z, r, c] AS here, distance FROM {sql.TRACE_DISTANCES}) USING (scan_id, here)
GROUP BY scan_id, component HAVING count(distance) = 0 AND count(*) >= 4
"""


def doubtful_trace_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traced voxels that are outside the image, dark or isolated, and may be incorrect training labels."""
    return proofreading.find_suspect_marks(
        load_scan_strips(spark, data_dir), load_manual_trace(spark, data_dir)
    )


_NEIGHBOUR_COUNTS = f"""
contacts AS MATERIALIZED {sql.find_adjacent_pairs(sql.TRACED_VOXELS)},
counted AS MATERIALIZED (
    SELECT t.scan_id, z, r, c, [z, r, c] AS here, count(there) AS n_neighbours
    FROM {sql.TRACED_VOXELS} AS t LEFT JOIN contacts AS k ON k.scan_id = t.scan_id AND k.here = [z, r, c] GROUP BY ALL)"""

DOUBTFUL_TRACE_MARKS_SQL = f"""
WITH {_NEIGHBOUR_COUNTS}
SELECT scan_id, z, r, c, seen IS NULL AS off_image, coalesce(intensity <= 20, false) AS dark,
       n_neighbours = 0 AS isolated
FROM counted LEFT JOIN (SELECT *, true AS seen FROM {sql.VOXELS}) USING (scan_id, z, r, c)
WHERE off_image OR dark OR isolated
"""


def trace_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely axon breaks: pairs of endpoints in the manual trace with at most three voxels between them."""
    target_cols = (col("other")[axis].alias(f"to_{axis}") for axis in AXES)
    return skeleton.find_mutual_nearest_endpoints(
        load_manual_trace(spark, data_dir)
    ).select("scan_id", "end.*", *target_cols, "n_missing")


TRACE_GAPS_SQL = f"""
WITH {_NEIGHBOUR_COUNTS},
ends AS MATERIALIZED (
    SELECT * FROM counted JOIN {sql.find_connected_components(sql.TRACED_VOXELS)} USING (scan_id, here) WHERE n_neighbours <= 1),
nearest AS MATERIALIZED (
    SELECT scan_id, a.here, b.here AS there, greatest(abs(a.z - b.z), abs(a.r - b.r), abs(a.c - b.c)) - 1 AS n_missing
    FROM ends AS a JOIN ends AS b USING (scan_id) WHERE a.component != b.component AND n_missing <= 3
    QUALIFY row_number() OVER (
        PARTITION BY scan_id, a.here ORDER BY (a.z - b.z) ^ 2 + (a.r - b.r) ^ 2 + (a.c - b.c) ^ 2, b.here) = 1)
SELECT scan_id, here[1] AS z, here[2] AS r, here[3] AS c, there[1] AS to_z, there[2] AS to_r, there[3] AS to_c,
       n_missing
FROM nearest SEMI JOIN (SELECT scan_id, there AS here, here AS there FROM nearest) USING (scan_id, here, there)
WHERE here < there
"""


def nerve_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the manual trace graph: one row per segment between endpoints or junctions."""
    return NerveGraph(load_manual_trace(spark, data_dir)).edges()


_GRAPH = f"""
WITH {_NEIGHBOUR_COUNTS},
edges AS {sql.find_connected_components("(SELECT * FROM counted WHERE n_neighbours = 2)")},
nodes AS (SELECT scan_id, here AS there, component AS node
          FROM {sql.find_connected_components("(SELECT * FROM counted WHERE n_neighbours != 2)")})"""
_EDGE_COLUMNS = """
    scan_id, array_to_string(component, ':') AS edge, array_to_string(min(node), ':') AS from_node,
    array_to_string(max(node), ':') AS to_node, count(DISTINCT here) AS n_voxels"""
_BY_EDGE = """
FROM edges JOIN contacts USING (scan_id, here) LEFT JOIN nodes USING (scan_id, there) GROUP BY scan_id, component"""

NERVE_GRAPH_SQL = f"{_GRAPH} SELECT {_EDGE_COLUMNS} {_BY_EDGE}"


def nerve_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the manual trace graph, with their degree and kind (isolated, end, bend or junction)."""
    return NerveGraph(load_manual_trace(spark, data_dir)).nodes()


NERVE_NODES_SQL = f"""{_GRAPH}
SELECT scan_id, array_to_string(nodes.node, ':') AS node, count(DISTINCT there) AS n_voxels, count(here) AS degree,
       coalesce(['isolated', 'end', 'bend'][degree + 1], 'junction') AS kind
FROM nodes LEFT JOIN (SELECT * FROM edges JOIN contacts USING (scan_id, here)) USING (scan_id, there)
GROUP BY scan_id, nodes.node
"""


def axon_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length (in voxel widths) and tortuosity of each edge of the manual trace graph."""
    return NerveGraph(load_manual_trace(spark, data_dir)).measured_edges()


AXON_LENGTHS_SQL = f"""{_GRAPH}
SELECT {_EDGE_COLUMNS}, sum(list_distance(here::DOUBLE[], there::DOUBLE[]) * if(node IS NULL, 0.5, 1)) AS length,
       list_distance((min(there) FILTER (node IS NOT NULL))::DOUBLE[], max(there) FILTER (node IS NOT NULL)) AS span,
       {sql.safe_divide("length", "span")} AS tortuosity
{_BY_EDGE}
"""


def auto_trace_axons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trace each scan's axons with the saved ensemble and return the edges in the `axon_lengths` schema."""
    voxels = read_table(spark, data_dir, "scan_voxels")
    path = resolve_output_folder(spark, output, "trace").path
    return tracing.auto_trace(voxels, load_ensemble(spark, data_dir), path).edges


def score_auto_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-scan precision and recall of the automatic trace against the manual trace."""
    voxels = read_table(spark, data_dir, "scan_voxels")
    return tracing.evaluate_tracing(
        voxels, load_manual_trace(spark, data_dir), load_ensemble(spark, data_dir)
    )


def export_axon_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export manually traced axons to SWC files as rooted trees, and return each voxel's parent and depth."""
    return tracing.export_trees(
        load_manual_trace(spark, data_dir),
        resolve_output_folder(spark, output, "trees").path,
    )


EXPORT_AXON_TREES_SQL = f"""
WITH RECURSIVE {_NEIGHBOUR_COUNTS},
roots AS MATERIALIZED (
    SELECT scan_id, first(here ORDER BY n_neighbours <> 1, here) AS root, count(*) AS size
    FROM {sql.find_connected_components(sql.TRACED_VOXELS)} JOIN counted USING (scan_id, here) GROUP BY scan_id, component),
walks AS (
    SELECT scan_id, root, size, root AS here, 0::BIGINT AS n_steps FROM roots
    UNION
    SELECT scan_id, root, size, there, n_steps + 1 FROM walks JOIN contacts USING (scan_id, here) WHERE n_steps < size),
points AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY root, n_steps, here) AS point_no
    FROM (SELECT scan_id, root, here, min(n_steps) AS n_steps FROM walks GROUP BY ALL))
SELECT p.scan_id, p.here[1] AS z, p.here[2] AS r, p.here[3] AS c, p.point_no,
       coalesce(min(above.point_no), -1) AS parent_no, p.n_steps
FROM points AS p LEFT JOIN contacts AS k ON k.scan_id = p.scan_id AND k.here = p.here
LEFT JOIN points AS above ON above.scan_id = p.scan_id AND above.here = k.there AND above.n_steps = p.n_steps - 1
GROUP BY ALL
"""
