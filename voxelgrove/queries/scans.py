"""Queries for ingesting, inspecting, labeling and classifying whole scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxelgrove.operators import neighbourhoods, scan_reports, traces
from voxelgrove.operators.strips import VOXEL_KEY
from voxelgrove.plans import scans
from voxelgrove.queries import sql_parts as sql
from voxelgrove.queries.inputs import (
    load_classified_strips,
    load_manual_trace,
    resolve_output_folder,
    load_ensemble,
    load_scan_strips,
)
from voxelgrove.sources.tables import read_table


def _load_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_voxels")


def ingest_scans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw voxels into a cleaned table that supports per-scan reads, and report missing and duplicate voxels."""
    return scans.ingest_scans(
        _load_voxels(spark, data_dir),
        resolve_output_folder(spark, output, "scans").path,
    )


INGEST_SCANS_SQL = """
SELECT scan_id, max(z) - min(z) + 1 AS depth, max(r) - min(r) + 1 AS height, max(c) - min(c) + 1 AS width,
       count(DISTINCT (z, r, c)) AS n_voxels, count(*) - n_voxels AS n_repeated,
       count(DISTINCT (z, r, c)) FILTER (intensity IS NULL) AS n_dead,
       depth * height * width - n_voxels AS n_missing, depth - count(DISTINCT z) AS n_missing_slices
FROM scan_voxels GROUP BY scan_id
"""


def project_scans_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scan's XY maximum intensity projection and flag pixels that overlap the manual trace."""
    return scan_reports.project_xy(
        _load_voxels(spark, data_dir), load_manual_trace(spark, data_dir)
    )


PROJECT_SCANS_XY_SQL = f"""
SELECT *, EXISTS (SELECT * FROM {sql.TRACED_VOXELS} AS t WHERE t.scan_id = p.scan_id AND t.r = p.r AND t.c = p.c) AS traced
FROM (SELECT scan_id, r, c, intensity, if(intensity IS NULL, NULL, z) AS brightest_z FROM scan_voxels
      QUALIFY row_number() OVER (PARTITION BY scan_id, r, c ORDER BY intensity DESC NULLS LAST, z) = 1) AS p
"""


def approx_scan_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper intensity quantiles per scan, to check whether one intensity threshold suits all."""
    return scan_reports.intensity_quantiles(load_scan_strips(spark, data_dir))


APPROX_SCAN_INTENSITY_QUANTILES_SQL = f"""
SELECT scan_id, per_mille, len(sorted) AS n, sorted[(per_mille * n + 999) // 1000] AS intensity
FROM (SELECT scan_id, list_sort(list(intensity)) AS sorted FROM {sql.VOXELS} WHERE intensity IS NOT NULL GROUP BY ALL),
     (SELECT unnest([500, 950, 990, 999]) AS per_mille)
"""


def uncertainty_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voxels at distance 1 or 2 from the manual trace, which are neither axon nor confident background."""
    return traces.uncertainty_zone(
        _load_voxels(spark, data_dir), load_manual_trace(spark, data_dir)
    )


UNCERTAINTY_ZONE_SQL = f"""
SELECT * FROM {sql.TRACE_DISTANCES} SEMI JOIN scan_voxels USING (scan_id, z, r, c) WHERE distance > 0
"""


def intensity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts for traced voxels versus confident background at each intensity threshold."""
    return scan_reports.threshold_sweep(
        load_scan_strips(spark, data_dir), load_manual_trace(spark, data_dir)
    )


INTENSITY_THRESHOLD_SWEEP_SQL = f"""
SELECT threshold::INT AS threshold, {sql.CONFUSION_AGGREGATES}
FROM (SELECT threshold, label, (intensity > threshold)::INT AS prediction
      FROM range(256) AS t(threshold) LEFT JOIN {sql.label_confident_voxels(sql.VOXELS)} ON true)
GROUP BY threshold
"""


def sample_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample training centres with complete patches: all traced voxels and one eighth of the confident background."""
    return neighbourhoods.sample_centres(
        load_scan_strips(spark, data_dir), load_manual_trace(spark, data_dir)
    )


def extract_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract complete patches around the selected centres, labeled by whether the centre is traced."""
    centres_df = read_table(spark, data_dir, "centres")
    trace_df = load_manual_trace(spark, data_dir)
    patches_df = neighbourhoods.extract_patches(
        load_scan_strips(spark, data_dir), centres_df, trace_df, zone_width=0
    )
    return patches_df.select(
        "centre_id", "scan_id", col("voxels").cast("array<double>"), "label"
    )


EXTRACT_PATCHES_SQL = f"""
SELECT centre_id, scan_id, voxels, (mark_id IS NOT NULL)::DOUBLE AS label
FROM {sql.CENTRE_PATCHES} LEFT JOIN {sql.TRACED_VOXELS} USING (scan_id, z, r, c)
"""


def build_labeled_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write record files for the selected centres from the scans and manual trace, and return the records."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("scan_voxels", "trace_marks", "centres")
    )
    return scans.build_labeled_records(
        *tables, resolve_output_folder(spark, output, "labeled").path
    )


BUILD_LABELED_RECORDS_SQL = f"""
SELECT centre_id, scan_id, label, array_to_string(list_append(voxels::INT[], label), ',') AS record
FROM {sql.label_confident_voxels(sql.CENTRE_PATCHES)}
"""


def classify_scans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the saved ensemble's votes for all voxels with a complete patch, and read them back."""
    path = resolve_output_folder(spark, output, "volume").path
    return scans.classify_scans(
        _load_voxels(spark, data_dir), load_ensemble(spark, data_dir), path
    ).select(*VOXEL_KEY, "vote")


CLASSIFY_SCANS_SQL = (
    f"SELECT scan_id, z, r, c, vote::INT AS vote FROM {sql.VOXEL_VOTES}"
)


def score_scans_against_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ensemble's confusion counts per scan, using the manual trace as ground truth."""
    return scan_reports.confusion_against_trace(
        load_classified_strips(spark, data_dir), load_manual_trace(spark, data_dir)
    )


SCORE_SCANS_AGAINST_TRACE_SQL = f"""
SELECT scan_id, {sql.CONFUSION_AGGREGATES}
FROM (SELECT *, vote AS prediction FROM {sql.label_confident_voxels(sql.VOXEL_VOTES)}) GROUP BY scan_id
"""
