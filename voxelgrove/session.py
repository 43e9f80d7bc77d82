"""SparkSession setup tuned for these jobs. The tuning does not affect their results."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Images are mostly zeros, so a voxel compresses to a quarter of a byte and Spark's default 128 MB split would
# hold half a billion voxels.
RECORD_SPLIT_SIZE = "32m"
VOXEL_SPLIT_SIZE = "8m"

_TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scans and records compress by 10x or more, so even small files and shuffles are worth splitting.
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A patch is about 10 kB, so the default batches of thousands of rows are unnecessarily large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# These can only be set at startup. Tree training caches its records and shuffles histograms as JVM objects.
_STARTUP_CONFIG = {
    "spark.app.name": "voxelgrove",
    "spark.driver.memory": "4g",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.ui.enabled": "false",
}


def start_session(
    settings: Mapping[str, str] | None = None, split_size: str = RECORD_SPLIT_SIZE
) -> SparkSession:
    """Get or create a session. Settings passed here or to `spark-submit` override the tuning defaults."""
    is_started = (
        SparkSession.getActiveSession() is not None
        or "PYSPARK_GATEWAY_PORT" in os.environ
    )
    spark = SparkSession.builder.config(
        map={**({} if is_started else _STARTUP_CONFIG), **(settings or {})}
    ).getOrCreate()
    existing_config = spark.conf.getAll
    for key, value in {
        **_TUNING_CONFIG,
        "spark.sql.files.maxPartitionBytes": split_size,
    }.items():
        if key not in existing_config:
            spark.conf.set(key, value)
    return spark
