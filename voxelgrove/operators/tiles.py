"""Partition scans into overlapping fixed-size tiles, so that a task holds at most one tile in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxelgrove.runtime import repartition_by_keys, broadcast_if_small

TILE = ("tile_z", "tile_r", "tile_c")
TILE_KEY = ["scan_id", *TILE]

_SMALL_BOX_SIDE = 32

Extent = tuple[int, int, int]


@dataclass(frozen=True)
class Tiling:
    """A grid over three integer columns. Each tile has a core of `size`, padded by `halo` on every side."""

    axes: tuple[str, str, str]
    size: Extent
    halo: Extent

    def home(self) -> list[Column]:
        """Return the index columns of the tile whose core contains the row.

        Cores start one halo before each multiple of the size, so a scan that starts at 0 is not
        replicated to tiles that have none of its voxels in their core.
        """
        return [
            F.expr(index_expr).alias(name)
            for name, index_expr in zip(TILE, self._tiles_at(halos=1))
        ]

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every tile covering it, adding `in_core` and `on_seam` (in multiple tiles)."""
        first_tiles, core_tiles, last_tiles = (
            self._tiles_at(halos) for halos in range(3)
        )
        for name, first, last in zip(TILE, first_tiles, last_tiles):
            df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
        in_core = " AND ".join(
            f"{name} = {core_tile}" for name, core_tile in zip(TILE, core_tiles)
        )
        on_seam = " OR ".join(
            f"{first} != {last}" for first, last in zip(first_tiles, last_tiles)
        )
        return df.selectExpr("*", f"{in_core} AS in_core", f"{on_seam} AS on_seam")

    def seeing(self, df: DataFrame) -> DataFrame:
        """Return the distinct `TILE_KEY` of every tile whose core or halo contains a row of `df`."""
        return self.spread(df).select(TILE_KEY).distinct()

    def spread_around(self, df: DataFrame, changed: DataFrame) -> DataFrame:
        """Replicate rows to their tiles, keeping only the tiles that cover a row of `changed`."""
        return self.spread(df).join(
            broadcast_if_small(self.seeing(changed)), TILE_KEY, "left_semi"
        )

    def _tiles_at(self, halos: int) -> list[str]:
        shifted = (
            f"{axis} + {halos * halo}" for axis, halo in zip(self.axes, self.halo)
        )
        return [_floor_div(expr, size) for expr, size in zip(shifted, self.size)]


def repartition_by_box(voxels: DataFrame) -> DataFrame:
    """Repartition voxels by small box, so that rows emitted for shared neighbours are combined map-side."""
    return repartition_by_keys(
        voxels,
        "scan_id",
        *(floor_div(axis, _SMALL_BOX_SIDE) for axis in ("z", "r", "c")),
    )


def floor_div(column: str, divisor: int) -> Column:
    """Divide an integer column by `divisor`, rounding towards negative infinity."""
    return F.expr(_floor_div(column, divisor))


def _floor_div(expr: str, divisor: int) -> str:
    if divisor.bit_count() == 1:
        return f"shiftright({expr}, {divisor.bit_length() - 1})"
    return f"(({expr} - pmod({expr}, {divisor})) div {divisor})"


def map_tiles(
    tiled: DataFrame,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType | str,
    group_cols: Sequence[str] = ("scan_id",),
) -> DataFrame:
    """Apply `func` to all rows of each tile, skipping tiles with an empty core. Rows must be distinct."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        if tile["in_core"].chunk(0).true_count:
            for table in func(tile):
                yield from table.to_batches()

    return (
        repartition_by_keys(tiled, *group_cols, *TILE)
        .groupBy(*group_cols, *TILE)
        .applyInArrow(process_tile, schema)
    )
