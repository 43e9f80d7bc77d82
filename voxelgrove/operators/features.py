"""Feature representations of a record: dense, normalized, sparse, and Spark ML vectors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    inline,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    unwrap_udt,
    when,
)

from voxelgrove.functions import intensities
from voxelgrove.runtime import create_scratch_folder
from voxelgrove.settings import DARK_THRESHOLD, FULL_SCALE, STANDARD_PATCH, PatchShape

Preparation = Callable[[Column], Column]

PREPARATIONS: dict[str, Preparation] = {
    "dense": intensities.finite,
    "normalized": lambda voxels: intensities.normalize_voxels(
        intensities.finite(voxels)
    ),
    "sparse": intensities.thresholded,
}


def dense_features(parsed_records: DataFrame) -> DataFrame:
    """Split `numbers` into `features` and a trailing `label`, dropping rows with fewer than two values."""
    n_features = size("numbers") - 1
    example = struct(
        try_element_at("numbers", lit(-1)).alias("label"),
        n_features.alias("n_features"),
        F.slice("numbers", 1, n_features).alias("features"),
    )
    # Avoid a filter on the length: predicate pushdown would evaluate the parsing expression again.
    return parsed_records.select(
        "*", inline(when(n_features > 0, array(example)))
    ).drop("numbers")


def normalized_features(
    records: DataFrame, full_scale: float = FULL_SCALE
) -> DataFrame:
    """Replace `voxels` with `features`, scaled so that `full_scale` maps to 1."""
    return records.withColumn(
        "features", intensities.normalize_voxels(col("voxels"), full_scale)
    ).drop("voxels")


def sparse_features(
    records: DataFrame, dark_limit: float = DARK_THRESHOLD
) -> DataFrame:
    """Replace `voxels` with `n_features` and the `indices` and `intensities` of the bright voxels."""
    voxels = col("voxels")
    indexed = records.withColumns(
        {
            "n_features": size(voxels),
            "indices": intensities.bright_indices(voxels, dark_limit),
        }
    )
    return indexed.withColumn(
        "intensities", transform("indices", lambda index: voxels[index])
    ).drop("voxels")


def feature_vectors(
    records: DataFrame,
    shape: PatchShape = STANDARD_PATCH,
    preprocess: Preparation = intensities.thresholded,
) -> DataFrame:
    """Replace `voxels` with a `features` vector, using the sparse format when it is smaller.

    Rows with null voxels get an all-zero vector, so that rejected lines can pass through.
    """
    size_metadata = {"ml_attr": {"num_attrs": shape.size}}
    values = coalesce(preprocess(col("voxels")), array_repeat(lit(0.0), shape.size))
    passthrough_cols = [name for name in records.columns if name != "voxels"]
    dense = records.select(
        *passthrough_cols,
        array_to_vector(values).alias("_dense", metadata=size_metadata),
    )
    compressed = VectorAssembler(inputCols=["_dense"], outputCol="features").transform(
        dense
    )
    return compressed.select(
        *passthrough_cols, col("features").alias("features", metadata=size_metadata)
    )


def materialize_prepared_features(
    examples: DataFrame, preprocess: Preparation
) -> DataFrame:
    """Apply `preprocess`, which must map 0 to 0, to the `features` vectors and materialize the result.

    Only a vector's stored values are transformed, so sparse vectors are never densified.
    """
    spark = examples.sparkSession
    vector = unwrap_udt("features")
    path = (create_scratch_folder(spark, "features") / "rows").path
    examples.withColumn(
        "features", vector.withField("values", preprocess(vector["values"]))
    ).write.parquet(path)
    # This struct is the storage format of VectorUDT, so the original schema reads it back as a vector.
    return spark.read.schema(examples.schema).parquet(path)


def count_nonzero(examples: DataFrame) -> int:
    """Count the nonzero values across all `features` vectors."""
    values = unwrap_udt("features")["values"]
    return examples.agg(F.sum(size(array_remove(values, 0.0)))).first()[0] or 0


def features_to_voxels(examples: DataFrame) -> DataFrame:
    """Replace the `features` vector with a `voxels` array, so that it can be reoriented or preprocessed again."""
    return examples.withColumn("voxels", vector_to_array(col("features"))).drop(
        "features"
    )
