"""Streaming jobs over prediction log entries: `(row_id, model, prediction, scored_at)`."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from voxelgrove.functions.rates import CONFUSION_CELLS
from voxelgrove.operators.joins import build_key_filter
from voxelgrove.operators.metrics import update_confusion_counts
from voxelgrove.operators.voting import (
    attach_labels,
    join_predictions,
    prediction_changes,
    filter_valid_predictions,
    with_vote,
)
from voxelgrove.plans.current_tables import prediction_table
from voxelgrove.settings import FOREGROUND, UNANIMOUS_VOTE_COUNT
from voxelgrove.sources.commits import UpsertTable
from voxelgrove.streaming.sinks import AggregateJob, StreamJob


class CurrentVotes(AggregateJob):
    """Computes a record's ensemble vote once all three models have scored it, and updates it on each rescore.

    A record can be rescored at any time, so its state (three numbers) is never evicted.
    """

    key = ("row_id",)
    schema = "row_id bigint, vote double, decided_at timestamp"

    def start(
        self, prediction_log: DataFrame, min_votes: int = UNANIMOUS_VOTE_COUNT
    ) -> StreamingQuery:
        return self._mirror(
            with_vote(join_predictions(prediction_log), min_votes).select(
                "row_id", "vote", "decided_at"
            )
        )


class HourlyForegroundRate(AggregateJob):
    """Computes each model's foreground prediction rate per UTC hour over deduplicated log entries."""

    key = ("model", "hour_start")
    schema = "model string, hour_start timestamp, n bigint, n_foreground bigint, share double"

    def start(
        self, prediction_log: DataFrame, max_lateness: str | None = None
    ) -> StreamingQuery:
        """Start the query. All late data counts unless a `max_lateness` watermark (e.g. "7 days") bounds the state."""
        is_foreground = (col("prediction") == FOREGROUND).alias("is_foreground")
        entries = _deduplicate_within_partitions(
            filter_valid_predictions(prediction_log).select(
                "row_id", "model", "scored_at", is_foreground
            )
        )
        if max_lateness:
            entries = entries.withWatermark("scored_at", max_lateness)
        hourly_groups = entries.dropDuplicates().groupBy(
            "model", window("scored_at", "1 hour")
        )
        counts = hourly_groups.agg(
            count("*").alias("n"), count_if("is_foreground").alias("n_foreground")
        )
        return self._mirror(
            counts.selectExpr(
                "model",
                "window.start AS hour_start",
                "n",
                "n_foreground",
                "n_foreground / n AS share",
            )
        )


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch to reduce skew before the shuffle.

    Streaming deduplication has no map-side step, so every copy of an entry would otherwise go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


class CurrentConfusion(StreamJob):
    """Maintains each model's confusion matrix over its latest predictions. Rescoring retracts the previous count.

    Each micro-batch is compared only with the stored predictions for its own records. If the labels are stored
    sorted by `row_id`, only nearby labels are read. The updated counts are committed atomically with the
    batch, so replaying a batch is idempotent.
    """

    def start(self, prediction_log: DataFrame, labels: DataFrame) -> StreamingQuery:
        table = self._predictions()

        def compute_updated_counts(new_predictions: DataFrame) -> DataFrame:
            filter_to_batch_keys = build_key_filter(new_predictions, "row_id")
            changes = prediction_changes(
                filter_to_batch_keys(table.versions()), new_predictions
            )
            return update_confusion_counts(
                self.read(), attach_labels(changes, filter_to_batch_keys(labels))
            )

        return self._for_each_batch(
            prediction_log,
            lambda batch, _: table.merge(batch, counts=compute_updated_counts),
        )

    def read(self) -> DataFrame:
        """Return the confusion counts as of the last committed batch."""
        commits = self._predictions().commits
        schema = ", ".join(
            ["model string", *(f"{cell} bigint" for cell in CONFUSION_CELLS)]
        )
        return commits.read("counts", commits.latest("counts"), schema).drop("commit")

    def _predictions(self) -> UpsertTable:
        return prediction_table(self.spark, (self.root / "table").path)
