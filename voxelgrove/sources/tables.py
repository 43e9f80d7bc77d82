"""Schemas and readers for the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelgrove.sources.storage import Location

LINES_SCHEMA = "file_name string, line_no bigint, scan_id bigint, line string"

SCHEMAS = {
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "unlabeled_lines": LINES_SCHEMA,
    "patches": "row_id bigint, scan_id bigint, voxels array<double>, label double",
    "scan_voxels": "scan_id bigint, z bigint, r bigint, c bigint, intensity int",
    "trace_marks": (
        "mark_id bigint, scan_id bigint, z bigint, r bigint, c bigint, label int, traced_at timestamp"
    ),
    "centres": "centre_id bigint, scan_id bigint, z bigint, r bigint, c bigint",
    "model_nodes": (
        "model string, tree_no bigint, node_no bigint, tree_weight double, prediction double, "
        "feature int, threshold double, left_no bigint, right_no bigint, gain double"
    ),
    "stored_predictions": "row_id bigint, model string, prediction double, scored_at timestamp",
    "true_labels": "row_id bigint, scan_id bigint, label double",
    "prediction_lines": "run_id bigint, model string, file_no bigint, line_no bigint, line string",
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_parquet(
        spark, (Location(spark, data_dir) / f"{table_name}.parquet").path, table_name
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files arriving anywhere under `input_dir`, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(input_dir)
