"""Crash-safe Parquet tables with atomic commits.

Each commit writes new directories, `<part>/commit=<n>`, followed by an empty marker, `commits/<n>`. Readers see
only commits with a marker. Nothing is overwritten or deleted, and each table supports a single writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voxelgrove.operators.joins import lookup_join
from voxelgrove.runtime import create_local_dataframe, write_and_read
from voxelgrove.sources.storage import Location

_ROWS = "rows"
_SUMMARY = "summary"


class CommitLog:
    """A log of sequentially numbered commits under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def finished(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        return sorted(int(name) for name in (self.root / "commits").names())

    def is_finished(self, commit_id: int) -> bool:
        return (self.root / "commits" / str(commit_id)).exists()

    def having(self, part: str) -> list[int]:
        """Return the IDs of completed commits that wrote `part`."""
        commit_ids = (
            int(name.removeprefix("commit=")) for name in (self.root / part).names()
        )
        return sorted(filter(self.is_finished, commit_ids))

    def latest(self, part: str | None = None) -> list[int]:
        """Return `[id]` of the last completed commit (that wrote `part`, if given) or `[]`, without listing files."""
        for commit_id in range(self._n_attempts(), 0, -1):
            if self.is_finished(commit_id) and (
                part is None
                or Location(self.spark, self.folder(part, commit_id)).exists()
            ):
                return [commit_id]
        return []

    def note(self, commit_id: int) -> str:
        """Return the metadata recorded when the commit was started."""
        return (self.root / "attempts" / str(commit_id)).read_text()

    def folder(self, part: str, commit_id: int) -> str:
        return (self.root / part / f"commit={commit_id}").path

    @contextmanager
    def step(self, metadata: str = "") -> Iterator[int]:
        """Allocate a new commit ID and write its commit marker if the block succeeds."""
        commit_id = self._n_attempts() + 1
        (self.root / "attempts" / str(commit_id)).write_text(metadata)
        yield commit_id
        (self.root / "commits" / str(commit_id)).write_text("")

    def _n_attempts(self) -> int:
        """Count attempts by exponential search, relying on IDs being contiguous from 1."""

        def is_unused(commit_id: int) -> bool:
            return not (self.root / "attempts" / str(commit_id)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def read(self, part: str, commit_ids: Sequence[int], schema: str) -> DataFrame:
        """Read the rows that the given commits wrote to `part`, with the commit ID in the `commit` column."""
        reader = self.spark.read.schema(f"{schema}, commit int")
        if not commit_ids:
            return create_local_dataframe(self.spark, [], f"{schema}, commit int")
        paths = [self.folder(part, commit_id) for commit_id in commit_ids]
        return reader.option("basePath", (self.root / part).path).parquet(*paths)


class UpsertTable:
    """A table of the current row per key, upserted from batches that may overlap, be replayed or arrive late.

    `resolve` deduplicates rows by key and must be idempotent. Each batch is deduplicated and stored as a
    tier 0 segment (one directory), and `fan_in` segments of the same tier are compacted into one segment of
    the next tier. With the default, a million batches leave fewer than fifty segments to read.
    Files are sorted by `sort_columns`, so filters on those columns can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        sort_columns: Sequence[str],
        fan_in: int = 8,
    ):
        self.commits = CommitLog(spark, path)
        self._schema = schema
        self._resolve = resolve
        self._order = sort_columns
        self._fan_in = fan_in

    def merge(
        self, batch_df: DataFrame, **derived: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert a batch and return its deduplicated rows as stored.

        Each function in `derived` receives those rows before they are visible to readers. Its result is written
        under its keyword name in the same commit, so all outputs become visible atomically.
        """
        with self.commits.step(json.dumps([self._live(), 0])) as commit_id:
            deduped_df = self._resolve(batch_df).sortWithinPartitions(*self._order)
            deduped_df = write_and_read(
                deduped_df, self.commits.folder(_ROWS, commit_id)
            )
            for part, derive in derived.items():
                derive(deduped_df).write.parquet(self.commits.folder(part, commit_id))
        while (
            len(segments := self._live()) >= self._fan_in
            and segments[-self._fan_in][1] == segments[-1][1]
        ):
            self._fold(segments, self._fan_in, segments[-1][1] + 1)
        return deduped_df

    def compact(self) -> None:
        """Compact all active segments into one."""
        if segments := self._live():
            self._fold(segments, len(segments), segments[0][1] + 1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self.versions())

    def versions(self) -> DataFrame:
        """Return all row versions in the active segments without deduplicating, which avoids a shuffle."""
        return self._rows_of(self._live())

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction. They are safe to delete once no query is reading them."""
        active_segments = dict(self._live())
        return [
            self.commits.folder(_ROWS, commit_id)
            for commit_id in self.commits.finished()
            if commit_id not in active_segments
        ]

    def _live(self) -> list[list[int]]:
        """Return `[commit_id, tier]` for each active segment, oldest first.

        Each commit's metadata records the segments it retains and its own tier.
        """
        for commit_id in self.commits.latest():
            retained_segments, tier = json.loads(self.commits.note(commit_id))
            return [*retained_segments, [commit_id, tier]]
        return []

    def _rows_of(self, segments: list[list[int]]) -> DataFrame:
        return self.commits.read(
            _ROWS, [commit_id for commit_id, _ in segments], self._schema
        ).drop("commit")

    def _fold(self, segments: list[list[int]], n_to_compact: int, tier: int) -> None:
        deduped_df = self._resolve(
            self._rows_of(segments[-n_to_compact:])
        ).repartitionByRange(*self._order)
        with self.commits.step(
            json.dumps([segments[:-n_to_compact], tier])
        ) as commit_id:
            deduped_df.sortWithinPartitions(*self._order).write.parquet(
                self.commits.folder(_ROWS, commit_id)
            )


class ReloadableTable:
    """A table loaded in whole units, such as files or scans. Reloading a unit replaces its rows.

    Each load also writes a summary with one row per unit, which tracks the units that have been loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        unit: str,
        schema: str,
        summary_schema: str,
        partition_by: str,
    ):
        self.commits = CommitLog(spark, path)
        self._unit = unit
        self._schema = schema
        self._summary_schema = summary_schema
        self._partition_by = partition_by

    def load(
        self, df: DataFrame, summary: DataFrame | Callable[[DataFrame], DataFrame]
    ) -> None:
        """Commit `df` and its summary, given either as a DataFrame or as a function of the written rows."""
        with self.commits.step() as commit_id:
            df.write.partitionBy(self._partition_by).parquet(
                self.commits.folder(_ROWS, commit_id)
            )
            if not isinstance(summary, DataFrame):
                summary = summary(self.commits.read(_ROWS, [commit_id], self._schema))
            summary.write.parquet(self.commits.folder(_SUMMARY, commit_id))

    def read(self) -> DataFrame:
        """Return the rows from each unit's latest load."""
        commit_ids = self.commits.finished()
        df = self.commits.read(_ROWS, commit_ids, self._schema)
        if len(commit_ids) > 1:
            superseded_df = (
                self._summaries(commit_ids)
                .filter(~col("latest"))
                .select(self._unit, "commit")
            )
            df = lookup_join(
                df,
                superseded_df,
                superseded_df.columns,
                spread_by=df.columns,
                how="left_anti",
            )
        return df.drop("commit")

    def summary(self) -> DataFrame:
        """Return the summary row from each unit's latest load."""
        return (
            self._summaries(self.commits.finished())
            .filter("latest")
            .drop("latest", "commit")
        )

    def _summaries(self, commit_ids: Sequence[int]) -> DataFrame:
        is_latest = col("commit") == F.max("commit").over(
            Window.partitionBy(self._unit)
        )
        return self.commits.read(_SUMMARY, commit_ids, self._summary_schema).withColumn(
            "latest", is_latest
        )
