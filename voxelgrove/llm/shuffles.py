"""Prefix sum, join and checkpoint helpers that keep tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from voxelgrove.functions.draws import uniform_draw
from voxelgrove.operators.joins import salted_join
from voxelgrove.runtime import (
    MAX_BROADCAST_ROWS,
    default_settings,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_task_count,
    write_and_read,
)

MAX_TIES = 100_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MIN_ROWS_PER_SALT = 100
_TIE_SALT_BUCKETS = 1 << 16


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch folder, clean up its shuffle files, and read it back."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def checkpoint_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of `step` and delete its intermediate scratch data."""
    path = (create_scratch_folder(spark, "result") / "rows").path
    with scratch_scope(), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return write_and_read(step(), path)


def skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, n_rows: int
) -> DataFrame:
    """Left-join `n_rows` rows to a lookup with unique keys, salting hot keys that would fill half a task."""
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, n_rows // (2 * get_task_count(df.sparkSession))
    )
    return salted_join(df, lookup, [join_key], [salt_by], "left", rows_per_salt)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add `<name>_before`, the exclusive prefix sum within each group, for each of `value_columns`.

    The first of `keys` identifies the group, and the rest split it into nested blocks; none may be null. Rows
    are ordered by block and then by `order_by`. A task sums either the rows of one innermost block or the
    block totals within one parent block, so groups can be arbitrarily large.
    """
    keys = list(keys)
    types = {name: df.schema[name].dataType for name in value_columns}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        f"{name}_before": coalesce(F.sum(name).over(preceding_window), lit(0)).cast(
            types[name]
        )
        for name in value_columns
    }
    summed = df.repartition(*keys).withColumns(local_sums)
    if len(keys) == 1:
        return summed

    block_totals = df.groupBy(*keys).agg(
        *(F.sum(name).cast(types[name]).alias(name) for name in value_columns)
    )
    block_offsets = with_prefix_sums(
        block_totals, keys[:-1], keys[-1:], value_columns
    ).select(*keys, struct(*local_sums).alias("_start"))
    prefix_sums = {
        f"{name}_before": (col(f"{name}_before") + col(f"_start.{name}_before")).cast(
            types[name]
        )
        for name in value_columns
    }
    return (
        summed.join(block_offsets.hint("merge"), keys)
        .withColumns(prefix_sums)
        .drop("_start")
    )


def with_random_draws(
    df: DataFrame, key: Column, purpose: str, seed: int, max_ties: int = MAX_TIES
) -> DataFrame:
    """Add `draw`, a uniform value in [0, 1) for ordering rows randomly and splitting them into balanced blocks.

    The value is derived from `key`. If more than `max_ties` rows share a key, including null, they are numbered
    and the row number is hashed in too. The numbering is arbitrary, but stable across retries.
    """
    with_draws = df.withColumn("draw", uniform_draw([key], purpose, seed))
    skewed_draws = checkpoint_to_scratch(
        with_draws.groupBy("draw")
        .count()
        .filter(col("count") > max_ties)
        .select("draw")
    )
    if not (n_skewed := skewed_draws.count()):
        return with_draws

    skewed_draws = skewed_draws.hint(
        "broadcast" if n_skewed <= MAX_BROADCAST_ROWS else "merge"
    )
    tied = checkpoint_to_scratch(
        with_draws.join(skewed_draws, "draw", "left_semi").withColumn(
            "_place", monotonically_increasing_id()
        )
    )
    salted = tied.withColumns(
        {
            "_share": xxhash64("_place") % _TIE_SALT_BUCKETS,
            "_ties": lit(1).cast("bigint"),
        }
    )
    numbered = with_prefix_sums(salted, ["draw", "_share"], ["_place"], ["_ties"])
    redrawn = numbered.withColumn(
        "draw", uniform_draw(["draw", "_ties_before"], purpose, seed)
    )
    return with_draws.join(skewed_draws, "draw", "left_anti").unionByName(
        redrawn.select(with_draws.columns)
    )
