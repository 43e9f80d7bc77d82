"""Assign consecutive row numbers without moving a whole table or group into one partition.

Rows are numbered within ordered blocks that are already local to a task. Each block's starting offset
is then the cumulative sum of the preceding blocks' row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from voxelgrove.runtime import materialize, broadcast_if_small

BLOCK_COLUMN = "_block"
_SEQUENCE_COLUMN = "_sequence"

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33

# A block is at least one input split, and Spark already lists those on the driver. This many cover over 100 TB.
_MAX_BROADCAST_BLOCKS = 4_000_000


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return _extract_row_index(monotonically_increasing_id())


def _extract_row_index(monotonic_id: Column) -> Column:
    return monotonic_id.bitwiseAND((1 << _ROW_BITS) - 1)


def block_index_columns(block_id: Column) -> list[Column]:
    """Return columns for a row's block and its position within it. Valid only if partitioning is fixed."""
    return [
        block_id.alias(BLOCK_COLUMN),
        monotonically_increasing_id().alias(_SEQUENCE_COLUMN),
    ]


def number_rows_from_blocks(
    indexed: DataFrame,
    source_keys: Sequence[str],
    block_window: WindowSpec,
    output_column: str,
    *block_columns: Column,
) -> DataFrame:
    """Replace the block index columns with a zero-based row number. Partitioning must be fixed.

    A block is identified by `source_keys` and `BLOCK_COLUMN`. `block_window`, a window over those, defines which
    blocks are numbered together and in what order. `block_columns` are computed once per block and added.
    """
    blocks = indexed.groupBy(*source_keys, BLOCK_COLUMN).agg(
        count("*").alias("n"), F.min(_SEQUENCE_COLUMN).alias("first")
    )
    start = F.sum("n").over(block_window) - col("n")
    offsets = blocks.select(
        *source_keys,
        BLOCK_COLUMN,
        (start - col("first")).alias("_shift"),
        *block_columns,
    )
    joined = indexed.join(
        broadcast_if_small(offsets, _MAX_BROADCAST_BLOCKS), [*source_keys, BLOCK_COLUMN]
    )
    return joined.withColumn(output_column, col(_SEQUENCE_COLUMN) + col("_shift")).drop(
        BLOCK_COLUMN, _SEQUENCE_COLUMN, "_shift"
    )


def number_rows_within_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a zero-based row number within each group. Groups may be any size, but their keys must not be null."""
    block_window = Window.partitionBy(*group_keys).orderBy(BLOCK_COLUMN)
    return number_rows_from_blocks(
        _sort_into_blocks(df, [*group_keys, *order_by]),
        group_keys,
        block_window,
        output_column,
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number across the whole table."""
    indexed = _sort_into_blocks(df, order_by)
    # Collects only one count per shuffle partition, regardless of table size.
    block_sizes = dict(indexed.groupBy(BLOCK_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (
                block_sizes.get(block_id, 0)
                for block_id in range(max(block_sizes, default=0))
            ),
            initial=0,
        )
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(BLOCK_COLUMN)]
    return indexed.withColumn(
        output_column, offset + _extract_row_index(col(_SEQUENCE_COLUMN))
    ).drop(BLOCK_COLUMN, _SEQUENCE_COLUMN)


def _sort_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.select("*", *block_index_columns(spark_partition_id()))
    )
