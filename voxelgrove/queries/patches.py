"""Queries that normalize, filter, sample, rotate and mirror parsed patches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from voxelgrove.operators import augmentation, features, sampling
from voxelgrove.plans.record_sets import write_partitioned_by_class
from voxelgrove.queries import sql_parts as sql
from voxelgrove.queries.inputs import resolve_output_folder
from voxelgrove.sources.tables import read_table

_KEY = ("row_id",)


def _patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patches").select("row_id", "label", "voxels")


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each patch by dividing its 8-bit intensities by 255."""
    return features.normalized_features(_patches(spark, data_dir))


NORMALIZED_FEATURES_SQL = "SELECT row_id, label, list_transform(voxels, lambda v: v / 255) AS features FROM patches"


def sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patch in sparse form: the indices and values of its intensities above 20."""
    return features.sparse_features(_patches(spark, data_dir).dropna(subset="voxels"))


SPARSE_FEATURES_SQL = f"""
SELECT row_id, label, len(voxels)::INT AS n_features, {sql.SPARSE_COLUMNS} FROM patches WHERE voxels IS NOT NULL
"""


def filter_by_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write background and foreground patches to separate partitions, and read both back."""
    written = write_partitioned_by_class(
        _patches(spark, data_dir), resolve_output_folder(spark, output, "classes").path
    )
    return written.select("row_id", "class_name", "voxels")


FILTER_BY_LABEL_SQL = """
SELECT row_id, if(label = 1, 'foreground', 'background') AS class_name, voxels FROM patches WHERE label IN (0, 1)
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each patch to one model's training split, numbered 0 to 2."""
    return sampling.random_split(
        read_table(spark, data_dir, "patches").select("row_id", "label"), _KEY
    )


def undersample_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all foreground patches and a random one-eighth sample of the background."""
    sampled = sampling.undersample_background(
        read_table(spark, data_dir, "patches"), _KEY
    )
    return sampled.select("row_id", "label", "voxels")


def _load_oriented_patches(
    spark: SparkSession, data_dir: str, variant: str
) -> DataFrame:
    return augmentation.orient(_patches(spark, data_dir), [variant]).drop("variant")


def rotate_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the slices of each complete patch 90 degrees clockwise."""
    return _load_oriented_patches(spark, data_dir, "rot90")


ROTATE_90_SQL = (
    f"SELECT row_id, label, voxels FROM {sql.orient_patches('patches', ('rot90',))}"
)


def rotate_180(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the slices of each complete patch 180 degrees."""
    return _load_oriented_patches(spark, data_dir, "rot180")


ROTATE_180_SQL = (
    f"SELECT row_id, label, voxels FROM {sql.orient_patches('patches', ('rot180',))}"
)


def rotate_270(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the slices of each complete patch 270 degrees clockwise."""
    return _load_oriented_patches(spark, data_dir, "rot270")


ROTATE_270_SQL = (
    f"SELECT row_id, label, voxels FROM {sql.orient_patches('patches', ('rot270',))}"
)


def mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror each complete patch by reversing the row order of its slices."""
    return _load_oriented_patches(spark, data_dir, "mirror")


MIRROR_SQL = (
    f"SELECT row_id, label, voxels FROM {sql.orient_patches('patches', ('mirror',))}"
)

_MIRRORED_TURNS = ("mirror_rot90", "mirror_rot180", "mirror_rot270")


def mirror_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror each complete patch, then rotate it clockwise by 90, 180 and 270 degrees."""
    rotated = augmentation.orient(_patches(spark, data_dir), _MIRRORED_TURNS)
    degrees = substring_index("variant", "_rot", -1).cast("int")
    return rotated.select("row_id", degrees.alias("degrees"), "label", "voxels")


MIRROR_ROTATE_SQL = f"""
SELECT row_id, replace(variant, 'mirror_rot', '')::INT AS degrees, label, voxels
FROM {sql.orient_patches("patches", _MIRRORED_TURNS)}
"""


def augment_foreground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all patches, plus the seven other orientations of each complete foreground patch."""
    variants = augmentation.augment_foreground(_patches(spark, data_dir))
    return variants.select("row_id", "variant", "label", "voxels")


AUGMENT_FOREGROUND_SQL = (
    f"SELECT row_id, variant, label, voxels FROM {sql.augment_records('patches')}"
)
