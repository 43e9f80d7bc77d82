"""Filter, split, undersample and union sets of records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from voxelgrove.functions.draws import uniform_draw
from voxelgrove.functions.rates import is_binary_label
from voxelgrove.runtime import union_all
from voxelgrove.settings import (
    BACKGROUND,
    BACKGROUND_FRACTION,
    FOREGROUND,
    SEED,
    SPLIT_WEIGHTS,
)


def with_class_name(records: DataFrame) -> DataFrame:
    """Keep the records labeled 0 or 1 and add `class_name`, background or foreground."""
    class_name = when(col("label") == FOREGROUND, "foreground").otherwise("background")
    return records.filter(is_binary_label(col("label"))).withColumn(
        "class_name", class_name
    )


def random_split(
    records: DataFrame,
    key: Sequence[str],
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each `key` a random `split_no` with probability proportional to `weights`. No rows are dropped."""
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"weights must not be negative and must have a positive sum, got {weights}"
        )
    random_value = uniform_draw(key, "split", seed)
    boundaries = [
        cumulative_weight / sum(weights)
        for cumulative_weight in accumulate(weights[:-1])
    ]
    return records.withColumn(
        "split_no",
        sum(
            ((random_value >= boundary).cast("int") for boundary in boundaries), lit(0)
        ),
    )


def undersampling_filter(
    key: Sequence[str], fraction: float = BACKGROUND_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that keeps all foreground, and each background `key` with probability `fraction`."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    is_sampled = uniform_draw(key, "undersample", seed) < fraction
    return (col("label") == FOREGROUND) | ((col("label") == BACKGROUND) & is_sampled)


def undersample_background(
    records: DataFrame,
    key: Sequence[str],
    fraction: float = BACKGROUND_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Keep all foreground and a random `fraction` of the background. Other labels are dropped."""
    return records.filter(undersampling_filter(key, fraction, seed))


def split_training_sets(
    records: DataFrame,
    key: Sequence[str],
    background_fraction: float,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Split records into one training set per model and undersample the background in the last split."""
    in_last_split = col("split_no") == len(weights) - 1
    splits = random_split(records, key, weights, seed)
    return splits.filter(
        ~in_last_split | undersampling_filter(key, background_fraction, seed)
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames without deduplicating, adding each one's name as `source`."""
    return union_all(
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    )
