"""Summary statistics for profiling a set of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnan,
    lit,
    map_from_entries,
    nanvl,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
)

from voxelgrove.functions.intensities import is_bright
from voxelgrove.settings import DARK_THRESHOLD, STANDARD_PATCH, PatchShape


def class_balance(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the record count `n` for each label and its `share` of the group."""
    counts = records.groupBy(*by, "label").agg(count("*").alias("n"))
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*by))
    )


def _explode_by_position(records: DataFrame, values: Column) -> DataFrame:
    # With plain posexplode, Spark would infer an empty-array filter that parses each record a second time.
    return records.select("label", posexplode_outer(values).alias("feature", "value"))


def mean_patch(
    records: DataFrame,
    shape: PatchShape = STANDARD_PATCH,
    dark_threshold: float = DARK_THRESHOLD,
) -> DataFrame:
    """Compute the non-NaN count, mean intensity and bright count per label and position.

    Zeros make up most of an image and are not aggregated. A sentinel appended to each patch counts the records.
    """
    value = col("value")
    exploded = _explode_by_position(records, concat("voxels", array(lit(1.0))))
    sums = (
        exploded.filter((value != 0) | is_bright(value, dark_threshold))
        .groupBy("label", "feature")
        .agg(
            count_if(isnan(value)).alias("n_nan"),
            F.sum(nanvl(value, lit(0.0))).alias("total"),
            count_if(is_bright(value, dark_threshold)).alias("n_bright"),
        )
    )
    sums_by_feature = map_from_entries(
        collect_list(struct("feature", struct("n_nan", "total", "n_bright")))
    )
    positions = sums.groupBy("label").agg(sums_by_feature.alias("sums"))
    positions = positions.withColumn(
        "feature", explode(sequence(lit(0), lit(shape.size - 1)))
    )
    return positions.selectExpr(
        "label",
        "feature",
        f"bigint(sums[{shape.size}].total) - coalesce(sums[feature].n_nan, 0) AS n",
        "try_divide(coalesce(sums[feature].total, 0), n) AS mean_intensity",
        "coalesce(sums[feature].n_bright, 0) AS n_bright",
    )


def feature_bins(
    records: DataFrame,
    n_bins: int = 32,
    rank_error: float = 0.002,
    dark_threshold: float = DARK_THRESHOLD,
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for the `n` bright values at each position.

    Each task builds its own quantile sketches, so only one small sketch per position and task is shuffled.
    """
    quantiles = [cut_no / n_bins for cut_no in range(1, n_bins)]
    bin_edges = percentile_approx("value", quantiles, int(1 / rank_error)).alias("cuts")
    bright_values = _explode_by_position(records, col("voxels")).filter(
        is_bright(col("value"), dark_threshold)
    )
    edges_by_feature = bright_values.groupBy("feature").agg(
        count("*").alias("n"), bin_edges
    )
    exploded = edges_by_feature.select(
        "feature", "n", posexplode("cuts").alias("cut_no", "cut")
    )
    return exploded.select("feature", (col("cut_no") + 1).alias("cut_no"), "n", "cut")
