"""Queries for reading, validating and profiling record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxelgrove.operators import augmentation, features, profiles, records, sampling
from voxelgrove.operators.numbering import number_rows
from voxelgrove.operators.records import LINE_KEY
from voxelgrove.plans.record_sets import RecordTable, write_training_sets
from voxelgrove.queries import sql_parts as sql
from voxelgrove.queries.inputs import (
    export_record_files,
    load_labeled_records,
    resolve_output_folder,
)
from voxelgrove.sources.tables import read_table
from voxelgrove.sources.text import read_lines


def _validate_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = {
        source: read_table(spark, data_dir, f"{source}_lines")
        for source in ("train", "test")
    }
    return records.validate_lines(sampling.union_sources(sources))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training files as text and return each line's fields and its index within the file."""
    lines_df = records.split_lines(
        read_lines(spark, export_record_files(spark, data_dir, "train_lines"))
    )
    return lines_df.select(
        "file_name", col("line_no").alias("line_index"), "n_fields", "fields"
    )


READ_RECORDS_SQL = """
SELECT file_name, line_index, len(fields)::INT AS n_fields, fields FROM (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS line_index,
           if(regexp_full_match(line, ',+'), [], string_split(rtrim(line, ','), ',')) AS fields
    FROM train_lines)
"""


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all-numeric training lines into arrays of doubles, regardless of field count."""
    return records.parse_numeric(read_table(spark, data_dir, "train_lines")).select(
        *LINE_KEY, "numbers"
    )


PARSE_NUMERIC_SQL = f"SELECT file_name, line_no, numbers FROM {sql.split_lines('train_lines')} WHERE all_numbers"


def dense_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split training lines of any patch size into dense features and a trailing label. Neither is validated."""
    dense_df = features.dense_features(parse_numeric(spark, data_dir))
    return dense_df.select(*LINE_KEY, "label", "n_features", "features")


DENSE_FEATURES_SQL = f"""
SELECT file_name, line_no, numbers[-1] AS label, (len(numbers) - 1)::INT AS n_features, numbers[:-2] AS features
FROM ({PARSE_NUMERIC_SQL}) WHERE len(numbers) > 1
"""


def ingest_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the training lines into the typed record table, quarantining invalid lines, and read it back."""
    table = RecordTable(spark, resolve_output_folder(spark, output, "records").path)
    table.load(read_table(spark, data_dir, "train_lines"), source=data_dir)
    return table.records().drop("file_path")


INGEST_RECORDS_SQL = f"SELECT * FROM {sql.TRAIN_RECORDS}"


def validate_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strict validation failures by reason for each training and test file, and report its first invalid line."""
    return records.count_defects(
        _validate_train_and_test(spark, data_dir), ["source", "file_name"]
    )


_BOTH_INPUTS = "(SELECT 'train' AS source, * FROM train_lines UNION ALL SELECT 'test', * FROM test_lines)"

VALIDATE_RECORD_FILES_SQL = f"""
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (kind = 'valid') AS n_valid,
       count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'length') AS n_wrong_length,
       count(*) FILTER (kind = 'number') AS n_not_number, count(*) FILTER (kind = 'label') AS n_bad_label,
       min(line_no) FILTER (kind != 'valid') AS first_bad_line
FROM (
    SELECT *, CASE WHEN trim(body, ' ') = '' THEN 'blank' WHEN len(fields) != 1324 THEN 'length'
                   WHEN NOT all_numbers THEN 'number' WHEN numbers[-1] NOT IN (0, 1) THEN 'label'
                   ELSE 'valid' END AS kind
    FROM {sql.split_lines(_BOTH_INPUTS)})
GROUP BY source, file_name
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each label within the training and test sets."""
    return profiles.class_balance(
        records.filter_accepted(_validate_train_and_test(spark, data_dir)), ["source"]
    )


CLASS_BALANCE_SQL = f"""
SELECT source, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (SELECT 'train' AS source, label FROM {sql.TRAIN_RECORDS}
      UNION ALL SELECT 'test', label FROM {sql.TEST_RECORDS})
GROUP BY source, label
"""


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test line a stable, zero-based row ID, ordered by file name and line number."""
    return number_rows(
        read_table(spark, data_dir, "test_lines").select(*LINE_KEY), LINE_KEY, "row_id"
    )


ASSIGN_ROW_IDS_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id FROM test_lines
"""


def union_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid training records with all parsed patches, without deduplicating."""
    sources = {
        "train_lines": load_labeled_records(spark, data_dir, "train_lines"),
        "patches": read_table(spark, data_dir, "patches"),
    }
    return sampling.union_sources(
        {name: df.select("scan_id", "voxels", "label") for name, df in sources.items()}
    )


UNION_RECORDS_SQL = f"""
SELECT 'train_lines' AS source, scan_id, voxels, label FROM {sql.TRAIN_RECORDS}
UNION ALL SELECT 'patches', scan_id, voxels, label FROM patches
"""


def augment_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training records as sparse bright-voxel features, with foreground augmented to all eight orientations."""
    augmented_df = augmentation.augment_foreground(
        load_labeled_records(spark, data_dir, "train_lines")
    )
    return features.sparse_features(augmented_df).select(
        *LINE_KEY, "variant", "label", "indices", "intensities"
    )


AUGMENT_SPARSE_SQL = f"""
SELECT file_name, line_no, variant, label, {sql.SPARSE_COLUMNS} FROM {sql.augment_records(sql.TRAIN_RECORDS)}
"""


def prepare_training_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three models' augmented training sets as record files, and list the records written."""
    lines_df = read_table(spark, data_dir, "train_lines")
    return write_training_sets(
        lines_df, resolve_output_folder(spark, output, "training-sets").path
    )


def mean_patch_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean intensity and bright-voxel count per label and patch position."""
    return profiles.mean_patch(load_labeled_records(spark, data_dir, "train_lines"))


MEAN_PATCH_BY_LABEL_SQL = f"""
SELECT label, feature::INT AS feature, count(*) FILTER (NOT isnan(value)) AS n,
       avg(value) FILTER (NOT isnan(value)) AS mean_intensity, count(*) FILTER {sql.is_bright("value")} AS n_bright
FROM (SELECT label, unnest(range(1323)) AS feature, unnest(voxels) AS value FROM {sql.TRAIN_RECORDS})
GROUP BY ALL
"""


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate tree splits as the boundaries between 32 quantile bins of each feature's bright values."""
    return profiles.feature_bins(load_labeled_records(spark, data_dir, "train_lines"))
