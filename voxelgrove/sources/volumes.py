"""Storage layout for voxel tables that allows reading a single scan without reading the whole table.

Partitioning by scan would create millions of small files when there are many scans, and a skewed write task
when one scan is very large. Instead, scans are hashed into a fixed number of buckets and sorted within them.
This gives evenly sized files, and a scan is located by partition pruning and Parquet statistics on `scan_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from voxelgrove.operators.strips import STRIP_KEY
from voxelgrove.runtime import get_task_count

SCAN_BUCKET = "scan_bucket"

# Part of the storage format: filtering by scan requires the same bucket count the table was written with.
_N_BUCKETS = 32


def _get_scan_bucket(scan_id: Column) -> Column:
    return pmod(F.hash(scan_id.cast("bigint")), lit(_N_BUCKETS))


def bucket_by_scan(strips_df: DataFrame) -> DataFrame:
    """Add the `SCAN_BUCKET` partition column, then range-partition and sort strips by bucket and image order."""
    sort_columns = [SCAN_BUCKET, *STRIP_KEY]
    bucketed_df = strips_df.withColumn(SCAN_BUCKET, _get_scan_bucket(col("scan_id")))
    return bucketed_df.repartitionByRange(
        get_task_count(strips_df.sparkSession), *sort_columns
    ).sortWithinPartitions(*sort_columns)


def filter_by_scan(df: DataFrame, scan_id: int) -> DataFrame:
    """Return the rows for one scan from a table partitioned by `SCAN_BUCKET`."""
    bucket_df = df.filter(col(SCAN_BUCKET) == _get_scan_bucket(lit(scan_id)))
    return bucket_df.filter(col("scan_id") == scan_id).drop(SCAN_BUCKET)
