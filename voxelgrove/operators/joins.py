"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from voxelgrove.runtime import (
    MAX_BROADCAST_ROWS,
    materialize_lookup,
    repartition_by_keys,
    collect_if_small,
    broadcast_if_small,
)

SALT_COLUMN = "_share"

_MAX_RANGES = 32
_MAX_CELLS = 100_000
_CELL_GROWTH_BITS = 12


def salt_hot_keys(
    df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    rows_per_share: int,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both DataFrames, to be used alongside the join key `on`.

    A key with more than `rows_per_share` rows in `df` is split into salt buckets by hashing the `spread_by`
    columns, and its `other_df` rows are replicated to each bucket. All other keys get a single bucket.
    """
    on = list(on)
    bucket_counts = df.groupBy(*on).agg(
        ceil(count("*") / rows_per_share).alias("_n_shares")
    )
    hot_keys = broadcast_if_small(bucket_counts.filter(col("_n_shares") > 1))
    n_buckets = coalesce("_n_shares", lit(1))
    row_salt = pmod(xxhash64(*spread_by), n_buckets)
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    return (
        df.join(hot_keys, on, "left").select(*df.columns, row_salt.alias(SALT_COLUMN)),
        other_df.join(hot_keys, on, "left").select(
            *other_df.columns, all_salts.alias(SALT_COLUMN)
        ),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_share: int = 1_000_000,
) -> DataFrame:
    """Join `df` to a `lookup` of any size with unique keys, salting hot keys to distribute them across tasks."""
    df, lookup = salt_hot_keys(df, lookup, on, spread_by, rows_per_share)
    join_keys = [*on, SALT_COLUMN]
    return (
        repartition_by_keys(df, *join_keys)
        .join(repartition_by_keys(lookup, *join_keys).hint("merge"), join_keys, how)
        .drop(SALT_COLUMN)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` to a narrow `lookup`, using a broadcast join if the lookup is small and a salted join otherwise."""
    lookup, is_small = materialize_lookup(lookup, max_broadcast_rows)
    if is_small:
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, spread_by, how)


def build_range_predicate(keys: DataFrame, key_col: str) -> Column:
    """Build a Parquet pushdown predicate from a few ranges that cover all values of the integer column `key_col`.

    Values are grouped into progressively wider buckets until few enough remain, then the widest gaps are excluded.
    """
    for shift in range(0, 64, _CELL_GROWTH_BITS):
        buckets = keys.filter(isnotnull(key_col)).groupBy(shiftright(key_col, shift))
        bounds = collect_if_small(
            buckets.agg(F.min(key_col).alias("low"), F.max(key_col).alias("high")),
            _MAX_CELLS,
        )
        if bounds is not None:
            break
    if not len(bounds):
        return lit(False)
    lows, highs = (sorted(bounds[name].to_pylist()) for name in ("low", "high"))
    split_indices = nlargest(
        _MAX_RANGES - 1, range(1, len(lows)), key=lambda i: lows[i] - highs[i - 1]
    )
    ranges = pairwise(
        [0, *sorted(i for i in split_indices if lows[i] > highs[i - 1] + 1), len(lows)]
    )
    return expr(
        " OR ".join(
            f"{key_col} >= {lows[start]}L AND {key_col} <= {highs[stop - 1]}L"
            for start, stop in ranges
        )
    )


def build_key_filter(keys: DataFrame, key_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the rows whose integer `key_col` value occurs in `keys`.

    Predicate pushdown skips data outside the key ranges. The input is shuffled only if the keys cannot be broadcast.
    """
    distinct_keys = broadcast_if_small(keys.select(key_col).distinct())
    in_range = build_range_predicate(keys, key_col)
    return lambda df: df.filter(in_range).join(distinct_keys, key_col, "left_semi")
