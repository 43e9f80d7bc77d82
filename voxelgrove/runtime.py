"""Shared job utilities: scratch storage, materialization, size checks and concurrent Spark actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxelgrove.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MOUNTED_SETTING = "spark.voxelgrove.scratchIsMounted"
MAX_BROADCAST_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 8

# Rows embedded in a query plan are copied in every planning phase.
_MAX_ROWS_IN_PLAN = 20_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_mounted_roots: set[tuple[str, str]] = set()


def get_scratch_root(spark: SparkSession) -> Location:
    """The scratch folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on one machine may leave the setting out, and gets a folder that goes when it ends. On a
    cluster, a `file:` path is tried out first, unless it is declared to be mounted everywhere. The folder also
    becomes the context's checkpoint folder, which lets Spark ML cut the lineage of long fits.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        if not root:
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if (
            Location(spark, root).qualified().startswith("file:")
            and spark.conf.get(MOUNTED_SETTING, None) != "true"
        ):
            _require_mounted(Location(spark, root))
    elif not root:
        root = (
            Location(spark, f"file:{Path(tempfile.gettempdir()).as_posix()}")
            .application_folder("voxelgrove")
            .path
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return Location(spark, root)


def _require_mounted(root: Location) -> None:
    """Raise unless the driver can see the probe files written to `root` by one task per core. Cached per application.

    The path alone cannot distinguish a shared mount from node-local disk, which would cause silent data loss.
    """
    sc = root.spark.sparkContext
    if (cache_key := (sc.applicationId, root.path)) in _mounted_roots:
        return
    n_tasks = sc.defaultParallelism
    with root.temporary_folder("voxelgrove-probe") as probe_dir:
        root.spark.range(0, n_tasks, numPartitions=n_tasks).write.parquet(
            (probe_dir / "rows").path
        )
        n_visible = len((probe_dir / "rows").names())
    if n_visible < n_tasks:
        raise RuntimeError(
            f"{root.path} is local to each machine: the files of only {n_visible} of {n_tasks} tasks arrived; "
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    _mounted_roots.add(cache_key)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return (get_scratch_root(spark) / f"voxelgrove-{purpose}-{uuid.uuid4().hex}").path


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a shared directory for intermediate files, deleted when the `scratch_scope` or application exits."""
    root = get_scratch_root(spark)
    prefix = f"voxelgrove-{purpose}"
    scope = _scope.get()
    return (
        scope.enter_context(root.temporary_folder(prefix))
        if scope
        else root.application_folder(prefix)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    Long-running jobs wrap each step in a scope. DataFrames created in the block must not be read after it exits.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage.

    The result is stable: losing an executor cannot trigger a recomputation that might produce different rows.
    """
    return write_and_read(
        df, (create_scratch_folder(df.sparkSession, "step") / "rows").path
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, avoiding the Python tasks a plain list would launch."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary on the driver for reuse. Its row count must be bounded, e.g. one row per model."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect a narrow DataFrame as an Arrow table, or return None if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def materialize_lookup(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, bool]:
    """Materialize a narrow lookup table for reuse. Return it along with whether it has at most `max_rows` rows."""
    table = collect_if_small(lookup_df, min(max_rows, _MAX_ROWS_IN_PLAN))
    if table is not None:
        return lookup_df.sparkSession.createDataFrame(table, lookup_df.schema), True
    materialized_df = materialize(lookup_df)
    return materialized_df, materialized_df.count() <= max_rows


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow lookup table and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    lookup_df, is_small = materialize_lookup(lookup_df, max_rows)
    return broadcast(lookup_df) if is_small else lookup_df.hint("merge")


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for expensive stages: the shuffle partition count, but at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` before a stage that is compute-heavy relative to its shuffle size.

    The explicit partition count prevents adaptive query execution from coalescing the stage into a few tasks.
    """
    return df.repartition(get_task_count(df.sparkSession), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run an independent Spark job per item on up to `max_workers` threads and return the results in input order."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
