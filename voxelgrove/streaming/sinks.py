"""Shared sinks for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from voxelgrove.runtime import default_settings, scratch_scope
from voxelgrove.sources.commits import UpsertTable
from voxelgrove.sources.storage import Location

# State grows with the number of records, so it is stored off-heap in RocksDB. A query copies these settings at startup.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


class StreamJob:
    """Base class for streaming jobs that store their output and checkpoint under `path`.

    With `until_caught_up`, the query uses the `availableNow` trigger and stops after processing all available data.
    """

    def __init__(self, spark: SparkSession, path: str, until_caught_up: bool = False):
        self.spark = spark
        self.root = Location(spark, path)
        self._until_caught_up = until_caught_up

    def _for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query. `handler` must be idempotent, as a restart may replay the last batch with the same ID."""

        def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(
            process_batch_with_cleanup
        )
        if self._until_caught_up:
            writer = writer.trigger(availableNow=True)
        with _query_start_lock, default_settings(stream.sparkSession, _STATE_SETTINGS):
            return writer.start(checkpointLocation=(self.root / "checkpoint").path)


class AggregateJob(StreamJob):
    """Materializes a streaming aggregation as a table, upserting only the groups changed by each micro-batch."""

    key: Sequence[str]
    schema: str

    def read(self) -> DataFrame:
        """Return the latest row for each group."""
        return self._table().read().drop("batch_id")

    def _mirror(self, aggregated: DataFrame) -> StreamingQuery:
        table = self._table()

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            table.merge(updates.withColumn("batch_id", lit(batch_id).cast("bigint")))

        return self._for_each_batch(aggregated, upsert_batch, "update")

    def _table(self) -> UpsertTable:
        schema = f"{self.schema}, batch_id bigint"
        return UpsertTable(
            self.spark, (self.root / "table").path, schema, self._newest, self.key
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, "batch_id").alias(name)
            for name in df.columns
            if name not in self.key
        )
        return df.groupBy(*self.key).agg(*latest_values)
