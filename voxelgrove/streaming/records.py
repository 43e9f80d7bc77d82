"""Stateless, shuffle-free streaming jobs over record lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from voxelgrove.models.scoring import TreeScorer
from voxelgrove.operators.records import (
    ACCEPTED,
    LINE_KEY,
    QUARANTINED,
    parse_lines,
    parse_with_quarantine,
    with_outcome,
)
from voxelgrove.settings import STANDARD_PATCH, UNANIMOUS_VOTE_COUNT, PatchShape
from voxelgrove.sources.commits import CommitLog
from voxelgrove.sources.tables import LINES_SCHEMA
from voxelgrove.streaming.sinks import StreamJob


class _LineJob(StreamJob):
    """Atomically appends each micro-batch's results and quarantined lines to a table partitioned by `outcome`."""

    result_schema: str

    def read(self) -> DataFrame:
        """Return one row per processed line, with its `outcome`."""
        table = self._table()
        schema = f"{LINES_SCHEMA}, reason string, {self.result_schema}, outcome string"
        return table.read("rows", table.finished(), schema).drop("commit")

    def results(self) -> DataFrame:
        """Return the accepted records with the job's result columns."""
        return (
            self.read()
            .filter(col("outcome") == ACCEPTED)
            .drop("line", "reason", "outcome")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their raw text and rejection `reason`."""
        return (
            self.read()
            .filter(col("outcome") == QUARANTINED)
            .select(*LINE_KEY, "line", "reason")
        )

    def _table(self) -> CommitLog:
        return CommitLog(self.spark, (self.root / "table").path)

    def _append(
        self, lines: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        table = self._table()

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            if all(
                int(table.note(last_commit_id)) < batch_id
                for last_commit_id in table.latest()
            ):
                with table.step(str(batch_id)) as commit_id:
                    transform(batch).write.partitionBy("outcome").parquet(
                        table.folder("rows", commit_id)
                    )

        return self._for_each_batch(lines, append_batch)


class RecordIngest(_LineJob):
    """Parses labeled lines into the training table as they arrive."""

    result_schema = "voxels array<double>, label double"

    def start(
        self, lines: DataFrame, shape: PatchShape = STANDARD_PATCH
    ) -> StreamingQuery:
        return self._append(lines, lambda batch: parse_with_quarantine(batch, shape))


class RecordClassifier(_LineJob):
    """Classifies unlabeled lines with a saved ensemble as they arrive."""

    result_schema = "rf1 double, bt1 double, bt2 double, vote double"

    def start(
        self,
        lines: DataFrame,
        scorer: TreeScorer,
        min_votes: int = UNANIMOUS_VOTE_COUNT,
    ) -> StreamingQuery:
        def classify_batch(batch: DataFrame) -> DataFrame:
            parsed = parse_lines(batch, scorer.shape, labeled=False, as_text=True)
            return with_outcome(scorer.classify(parsed, min_votes))

        return self._append(lines, classify_batch)
