"""Input loaders and output path helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voxelgrove.models.scoring import TreeScorer
from voxelgrove.operators.neighbourhoods import classify_strips
from voxelgrove.operators.records import parse_valid_records
from voxelgrove.operators.strips import pack_scans
from voxelgrove.operators.traces import traced_voxels
from voxelgrove.runtime import new_scratch_path, create_scratch_folder
from voxelgrove.settings import MODELS
from voxelgrove.sources.storage import Location
from voxelgrove.sources.tables import read_table
from voxelgrove.sources.text import write_named_files


def resolve_output_folder(
    spark: SparkSession, output: str | None, purpose: str
) -> Location:
    """Return the `output` location, defaulting to a new folder in the shared scratch space."""
    return Location(spark, output or new_scratch_path(spark, purpose))


def load_labeled_records(
    spark: SparkSession, data_dir: str, table_name: str, as_text: bool = False
) -> DataFrame:
    """Load the valid records from a table of labeled lines."""
    return parse_valid_records(read_table(spark, data_dir, table_name), as_text=as_text)


def load_ensemble(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> TreeScorer:
    """Build a scorer for the ensemble stored in the `model_nodes` table."""
    return TreeScorer(read_table(spark, data_dir, "model_nodes"), models)


def load_scan_strips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all scans, packed into strips."""
    return pack_scans(read_table(spark, data_dir, "scan_voxels"))


def load_classified_strips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all scans as strips and classify them with the saved ensemble."""
    return classify_strips(
        load_scan_strips(spark, data_dir), load_ensemble(spark, data_dir)
    )


def load_manual_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually traced voxels."""
    return traced_voxels(read_table(spark, data_dir, "trace_marks"))


def export_record_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a table of lines unchanged as text files for the file-based jobs, and return the folder path."""
    folder = (create_scratch_folder(spark, "files") / table_name).path
    write_named_files(read_table(spark, data_dir, table_name), folder)
    return folder
