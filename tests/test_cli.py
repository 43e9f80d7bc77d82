"""Test the ingestion, scan and streaming CLI commands on small synthetic inputs."""

from __future__ import annotations

from itertools import product

import pytest

from tests.comparison import get_data_dir
from tests.support import (
    SMALL_PATCH,
    timestamp_at_minute,
    create_df,
    read_output_lines,
    format_record_line,
    collect_sorted,
    write_files,
)
from voxelgrove.cli import main
from voxelgrove.models.store import ModelStore
from voxelgrove.plans.current_tables import prediction_table, trace_table
from voxelgrove.plans.record_sets import RecordTable
from voxelgrove.settings import MODELS
from voxelgrove.streaming.predictions import (
    CurrentConfusion,
    CurrentVotes,
    HourlyForegroundRate,
)
from voxelgrove.streaming.records import RecordClassifier, RecordIngest
from voxelgrove.streaming.scans import PatchExtractor, ScanClassifier

SMALL_PATCH_ARGS = ("--depth", 3, "--width", 3)
TEXTS = [format_record_line([99] * 27, 1), format_record_line([0] * 27, 0), "1,2,3"]

# One scan of 3 x 9 x 12 voxels, with a bright line along row 1 of its middle slice.
TABLES = {
    "scan_voxels": [
        (1, z, r, c, 99 * (z == r == 1))
        for z, r, c in product(range(3), range(9), range(12))
    ],
    "trace_marks": [(c, 1, 1, 1, c, 1, timestamp_at_minute(0)) for c in range(12)],
    "centres": [(1, 1, 1, 1, 5), (2, 1, 1, 7, 5)],
    "train_lines": [
        ("a.csv", line_no, None, text) for line_no, text in enumerate(TEXTS)
    ],
    "stored_predictions": [(1, model, 1.0, timestamp_at_minute(0)) for model in MODELS],
    "true_labels": [(1, 1, 1.0)],
}

# Each model is a single decision stump that splits on the intensity of the patch's centre voxel.
STUMP = [
    (1, 1.0, 0.0, 13, 50.0, 2, 3, None),
    (2, 1.0, 0.0, *[None] * 5),
    (3, 1.0, 1.0, *[None] * 5),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, rows in TABLES.items():
        create_df(spark, rows, name).coalesce(1).write.parquet(str(input_dir / name))
    nodes = [(model, 0, *node) for model in MODELS for node in STUMP]
    ModelStore(spark, str(input_dir / "models")).save_nodes(
        create_df(spark, nodes, "model_nodes"), SMALL_PATCH
    )
    write_files(input_dir / "records", {"a.csv": TEXTS})
    return input_dir


def run(*args: object) -> None:
    main([str(arg) for arg in args])


def test_validates_ingests_and_prepares_record_files(spark, inputs, tmp_path):
    run(
        "validate", inputs / "records", "--save", tmp_path / "report", *SMALL_PATCH_ARGS
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "report"))) == [
        ("a.csv", 3, 2, 0, 1, 0, 0, 2)
    ]
    run("ingest-records", inputs / "records", tmp_path / "table", *SMALL_PATCH_ARGS)
    files_df = RecordTable(spark, str(tmp_path / "table"), SMALL_PATCH).files()
    assert collect_sorted(files_df.drop("file_path")) == [("a.csv", 1, 1, 1)]
    run(
        "prepare",
        inputs / "records",
        tmp_path / "sets",
        "--background-fraction",
        1,
        *SMALL_PATCH_ARGS,
    )
    assert (
        collect_sorted(spark.read.text(str(tmp_path / "sets")), "value")
        == [(TEXTS[1],)] + [(TEXTS[0],)] * 8
    )


def test_builds_records_from_sampled_centres(spark, inputs, tmp_path):
    input_paths = (inputs / "scan_voxels", inputs / "trace_marks")
    run(
        "sample-centres",
        *input_paths,
        tmp_path / "centres",
        "--fraction",
        1,
        *SMALL_PATCH_ARGS,
    )
    unambiguous_coords = product([1, 4, 5, 6, 7], range(1, 11))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "centres"))) == [
        (index, 1, 1, *rc) for index, rc in enumerate(unambiguous_coords)
    ]
    run(
        "build-records",
        *input_paths,
        tmp_path / "centres",
        tmp_path / "built",
        *SMALL_PATCH_ARGS,
    )
    assert (
        sorted(line[-1] for line in read_output_lines(tmp_path / "built" / "records"))
        == ["0"] * 40 + ["1"] * 10
    )


def test_scan_ingestion_patch_extraction_classification_and_tracing(
    spark, inputs, tmp_path, capsys
):
    voxels_path = inputs / "scan_voxels"
    models_path = inputs / "models"
    run("ingest-scans", voxels_path, tmp_path / "scans")
    assert "324" in capsys.readouterr().out
    run(
        "build-records",
        voxels_path,
        inputs / "trace_marks",
        inputs / "centres",
        tmp_path / "built",
        *SMALL_PATCH_ARGS,
    )
    assert sorted(
        line[-1] for line in read_output_lines(tmp_path / "built" / "records")
    ) == ["0", "1"]
    run(
        "classify-scans",
        models_path,
        tmp_path / "volume",
        voxels_path,
        *SMALL_PATCH_ARGS,
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "volume")).groupBy("vote").count()
    ) == [(0, 60), (1, 10)]
    run(
        "trace",
        models_path,
        tmp_path / "trace",
        voxels_path,
        "--spacing",
        4,
        1,
        0.5,
        *SMALL_PATCH_ARGS,
    )
    edges_df, nodes_df = (
        spark.read.parquet(str(tmp_path / "trace" / name))
        for name in ("edges", "nodes")
    )
    assert collect_sorted(edges_df) == [
        (1, "1:1:2", "1:1:1", "1:1:10", 8, 4.5, 4.5, 1.0)
    ]
    assert collect_sorted(nodes_df, "node", "kind") == [
        ("1:1:1", "end"),
        ("1:1:10", "end"),
    ]


@pytest.mark.parametrize(
    ("command", "source", "table"),
    [
        ("merge-predictions", "stored_predictions", prediction_table),
        ("merge-marks", "trace_marks", trace_table),
    ],
)
def test_merge_commands_are_idempotent(spark, inputs, tmp_path, command, source, table):
    for _ in range(2):
        run(command, inputs / source, tmp_path)
    assert table(spark, str(tmp_path)).read().count() == len(TABLES[source])


@pytest.mark.parametrize(
    ("command", "source", "at_rest", "options", "job", "n_rows"),
    [
        ("stream-records", "train_lines", [], SMALL_PATCH_ARGS, RecordIngest, 3),
        (
            "stream-predict",
            "train_lines",
            ["models"],
            SMALL_PATCH_ARGS,
            RecordClassifier,
            3,
        ),
        ("stream-votes", "stored_predictions", [], (), CurrentVotes, 1),
        (
            "stream-confusion",
            "stored_predictions",
            ["true_labels"],
            (),
            CurrentConfusion,
            3,
        ),
        ("stream-rates", "stored_predictions", [], (), HourlyForegroundRate, 3),
        (
            "stream-patches",
            "scan_voxels",
            ["centres"],
            SMALL_PATCH_ARGS,
            PatchExtractor,
            2,
        ),
        (
            "stream-scans",
            "scan_voxels",
            ["models"],
            SMALL_PATCH_ARGS,
            ScanClassifier,
            70,
        ),
    ],
)
def test_streams_process_available_data_and_stop(
    spark, inputs, tmp_path, command, source, at_rest, options, job, n_rows
):
    run(
        command,
        inputs / source,
        tmp_path,
        *(inputs / name for name in at_rest),
        "--once",
        *options,
    )
    assert job(spark, str(tmp_path)).read().count() == n_rows


def test_query_command_prints_results(spark, capsys):
    run("query", "vote_patterns", get_data_dir("sf0.001"))
    assert "n_foreground" in capsys.readouterr().out
