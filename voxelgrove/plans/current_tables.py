"""Upsert tables that store the latest state of a log. Batches can be merged in any order."""

from __future__ import annotations

from pyspark.sql import SparkSession

from voxelgrove.operators.strips import VOXEL_KEY
from voxelgrove.operators.traces import latest_marks
from voxelgrove.operators.voting import latest_predictions
from voxelgrove.sources.commits import UpsertTable
from voxelgrove.sources.tables import SCHEMAS


def prediction_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the latest valid prediction per record and model."""
    return UpsertTable(
        spark, path, SCHEMAS["stored_predictions"], latest_predictions, ["row_id"]
    )


def trace_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the latest mark per voxel. Apply `traces.filter_painted` to get the current trace."""
    return UpsertTable(spark, path, SCHEMAS["trace_marks"], latest_marks, VOXEL_KEY)
