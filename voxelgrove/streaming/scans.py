"""Streaming jobs that incrementally process scan voxels: `(scan_id, z, r, c, intensity)`.

Voxels may arrive out of order and arbitrarily late, so all are persisted as strips. Tables are sorted by
`slab`, a numeric key for each layer of tiles in each scan. A micro-batch reads only its neighbouring slabs
and shuffles only the strips of the affected tiles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, explode, sequence, shiftleft, shiftright
from pyspark.sql.streaming import StreamingQuery

from voxelgrove.models.scoring import TreeScorer
from voxelgrove.operators.joins import build_range_predicate
from voxelgrove.operators.neighbourhoods import (
    TILE_SIZE,
    classify_strips,
    cut_patches,
    strip_tiling,
    voxel_votes,
)
from voxelgrove.operators.strips import (
    STRIP_KEY,
    STRIP_SCHEMA,
    VOXEL_KEY,
    join_strips,
    merge_strips,
    pack_scans,
    with_lane,
)
from voxelgrove.operators.tiles import TILE, TILE_KEY, Extent, Tiling
from voxelgrove.runtime import broadcast_if_small
from voxelgrove.settings import STANDARD_PATCH, PatchShape
from voxelgrove.sources.commits import UpsertTable
from voxelgrove.streaming.sinks import StreamJob

# A slab spans 2**4 slices, with 2**24 slab keys per scan. Key collisions between scans only cause extra reads.
_SLICE_BITS = 4
_SLAB_BITS = 24

_SLAB_STRIP_KEYS = ("slab", *STRIP_KEY)


def _build_slab_key(layer: Column) -> Column:
    return shiftleft("scan_id", _SLAB_BITS).bitwiseXOR(layer).alias("slab")


def _with_slab(df: DataFrame) -> DataFrame:
    return df.withColumn("slab", _build_slab_key(shiftright("z", _SLICE_BITS)))


def _build_slab_filter(tiles: DataFrame, tiling: Tiling) -> Column:
    """Build a predicate on `slab` that covers the given tiles and their halos."""
    depth, halo = tiling.size[0], tiling.halo[0]
    z_bounds = (col("tile_z") * depth + offset for offset in (-2 * halo, depth - 1))
    layers = explode(sequence(*(shiftright(bound, _SLICE_BITS) for bound in z_bounds)))
    return build_range_predicate(
        tiles.withColumn("layer", layers).select(_build_slab_key(col("layer"))), "slab"
    )


class _ScanJob(StreamJob):
    def _on_touched_tiles(
        self,
        voxels: DataFrame,
        tiling: Tiling,
        handler: Callable[[DataFrame, DataFrame, Column], None],
    ) -> StreamingQuery:
        """Upsert each micro-batch into the strips table, then call `handler`.

        `handler` receives the strips of every patch the batch may have completed, the affected tiles and
        a predicate on their slabs.
        """
        path = (self.root / "strips").path
        schema = f"{STRIP_SCHEMA}, intensities array<int>, slab bigint"
        strips_table = UpsertTable(
            self.spark,
            path,
            schema,
            lambda strips: _with_slab(merge_strips(strips)),
            _SLAB_STRIP_KEYS,
        )

        def process_batch(batch: DataFrame, _: int) -> None:
            affected_tiles = broadcast_if_small(
                tiling.seeing(strips_table.merge(pack_scans(batch)))
            )
            slab_filter = _build_slab_filter(affected_tiles, tiling)
            tile_strips = tiling.spread(
                strips_table.versions().filter(slab_filter)
            ).join(affected_tiles, TILE_KEY, "left_semi")
            handler(merge_strips(tile_strips), affected_tiles, slab_filter)

        return self._for_each_batch(voxels, process_batch)


class PatchExtractor(_ScanJob):
    """Appends each centre's patch to a table in the micro-batch that completes it.

    If the centres are stored sorted by `scan_id`, each batch reads only the centres for its own scans.
    """

    def start(
        self,
        voxels: DataFrame,
        centres: DataFrame,
        shape: PatchShape = STANDARD_PATCH,
        tile_size: Extent = TILE_SIZE,
    ) -> StreamingQuery:
        patches_table = self._patches()
        tiling = strip_tiling(shape, tile_size)
        tiled_centres = with_lane(centres).select(
            "centre_id", *VOXEL_KEY, *tiling.home()
        )

        def append_patches(
            strips: DataFrame, tiles: DataFrame, slab_filter: Column
        ) -> None:
            affected_centres = tiled_centres.filter(
                build_range_predicate(tiles, "scan_id")
            ).join(tiles, TILE_KEY, "left_semi")
            pending_centres = affected_centres.join(
                patches_table.versions().filter(slab_filter), "centre_id", "left_anti"
            )
            new_patches = _with_slab(
                cut_patches(strips, pending_centres.drop(*TILE), shape, tile_size)
            )
            patches_table.merge(
                new_patches.select(
                    "centre_id", "scan_id", col("voxels").cast("array<double>"), "slab"
                )
            )

        return self._on_touched_tiles(voxels, tiling, append_patches)

    def read(self) -> DataFrame:
        """Return the patches completed so far, one row per centre."""
        return self._patches().read().drop("slab")

    def _patches(self) -> UpsertTable:
        schema = "centre_id bigint, scan_id bigint, voxels array<double>, slab bigint"
        return UpsertTable(
            self.spark,
            (self.root / "patches").path,
            schema,
            lambda df: df,
            ["slab", "centre_id"],
        )


class ScanClassifier(_ScanJob):
    """Classifies each voxel once with a saved ensemble, as soon as its patch is complete."""

    def start(
        self, voxels: DataFrame, scorer: TreeScorer, tile_size: Extent = TILE_SIZE
    ) -> StreamingQuery:
        votes_table = self._votes()

        def classify_and_upsert(
            strips: DataFrame, _: DataFrame, slab_filter: Column
        ) -> None:
            classified_masks = (
                votes_table.versions()
                .filter(slab_filter)
                .groupBy(*STRIP_KEY)
                .agg(bit_or("complete").alias("settled"))
            )
            votes_table.merge(
                classify_strips(
                    join_strips(strips, classified_masks, "left"), scorer, tile_size
                )
            )

        return self._on_touched_tiles(
            voxels, strip_tiling(scorer.shape, tile_size), classify_and_upsert
        )

    def read(self) -> DataFrame:
        """Return the `vote` for each voxel whose patch is complete so far."""
        return voxel_votes(self._votes().read()).select(*VOXEL_KEY, "vote")

    def _votes(self) -> UpsertTable:
        def merge_masks(classified_strips: DataFrame) -> DataFrame:
            """Merge each strip's masks with bitwise OR. Complete patches never change, so bits are never cleared."""
            masks = (bit_or(mask).alias(mask) for mask in ("complete", "foreground"))
            return _with_slab(classified_strips.groupBy(*STRIP_KEY).agg(*masks))

        schema = f"{STRIP_SCHEMA}, complete int, foreground int, slab bigint"
        return UpsertTable(
            self.spark,
            (self.root / "votes").path,
            schema,
            merge_masks,
            _SLAB_STRIP_KEYS,
        )
