"""Synthetic test tables with one straight axon and decision stumps that split on a patch's centre voxel."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.support import timestamp_at_minute, create_df, format_record_line
from voxelgrove.settings import MODELS, PatchShape

N_RECORDS = 90


def _make_stump(model: str) -> list[tuple]:
    return [
        (model, 0, 1, 1.0, 0.0, PatchShape().size // 2, 100.0, 2, 3, 1.0),
        (model, 0, 2, 1.0, 0.0 if model == "RF1" else -1.0, *[None] * 5),
        (model, 0, 3, 1.0, 1.0, *[None] * 5),
    ]


def write_small_tables(spark: SparkSession, output_dir: Path) -> str:
    """Write all tables as Parquet. Records span three scans and alternate between background and bright foreground."""
    records = [
        (row_id, row_id % 3, [200 * (row_id % 2)] * PatchShape().size, row_id % 2)
        for row_id in range(N_RECORDS)
    ]
    lines = [
        (f"{scan_id}.csv", row_id // 3, scan_id, format_record_line(voxels, label))
        for row_id, scan_id, voxels, label in records
    ]
    votes = [
        (row_id, model, float(row_id >> bit & 1))
        for row_id in range(8)
        for bit, model in enumerate(MODELS)
    ]
    tables = {
        "train_lines": lines,
        "test_lines": lines[:12],
        "unlabeled_lines": [
            (*key, line.rpartition(",")[0]) for *key, line in lines[:12]
        ],
        "patches": records[:12],
        "scan_voxels": [
            (1, z, r, c, 200 * ((z, r) == (1, 11)))
            for z, r, c in product(range(3), range(23), range(40))
        ],
        "trace_marks": [
            (c, 1, 1, 11, c, 1, timestamp_at_minute(c)) for c in range(10, 30)
        ],
        "centres": [(1, 1, 1, 11, 15), (2, 1, 1, 12, 20)],
        "model_nodes": [node for model in MODELS for node in _make_stump(model)],
        "stored_predictions": [
            (*vote, timestamp_at_minute(minute)) for minute, vote in enumerate(votes)
        ],
        "true_labels": [(row_id, 1, row_id % 2) for row_id in range(8)],
        "prediction_lines": [
            (1, model, row_id // 4, row_id % 4, f"(1.0,{vote})")
            for row_id, model, vote in votes
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_df(spark, rows, name).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
