"""Command-line interface with one subcommand per job. Each command's docstring is used as its help text."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voxelgrove.errors import InvalidRecordError, ModelError
from voxelgrove.functions.rates import metric_columns
from voxelgrove.models.scoring import TreeScorer
from voxelgrove.operators.graphs import UNIT_SPACING
from voxelgrove.operators.skeleton import MAX_GAP, MIN_AXON_VOXELS
from voxelgrove.operators.traces import traced_voxels
from voxelgrove.plans import (
    current_tables,
    prediction,
    record_sets,
    scans,
    tracing,
    training,
)
from voxelgrove.queries.catalogue import discover_queries
from voxelgrove.session import RECORD_SPLIT_SIZE, VOXEL_SPLIT_SIZE, start_session
from voxelgrove.settings import (
    BACKGROUND_FRACTION,
    STANDARD_ENSEMBLE,
    STANDARD_PATCH,
    UNANIMOUS_VOTE_COUNT,
    BoostingSettings,
    EnsembleSettings,
    ForestSettings,
    PatchShape,
)
from voxelgrove.sources.results import ResultFolder, report_order
from voxelgrove.sources.tables import read_parquet_stream, read_parquet
from voxelgrove.sources.text import read_lines
from voxelgrove.streaming.predictions import (
    CurrentConfusion,
    CurrentVotes,
    HourlyForegroundRate,
)
from voxelgrove.streaming.records import RecordClassifier, RecordIngest
from voxelgrove.streaming.scans import PatchExtractor, ScanClassifier

Command = Callable[[SparkSession, Namespace], None]

_DEFAULT_FOREST = STANDARD_ENSEMBLE.rf1
_DEFAULT_TREE_COUNTS = [
    _DEFAULT_FOREST.n_trees,
    STANDARD_ENSEMBLE.bt1.n_trees,
    STANDARD_ENSEMBLE.bt2.n_trees,
]
_SHAPE_ARGS = ("--depth", "--width")
_SAMPLING_ARGS = ("--augment", "--background-fraction", "--max-records")
_TRAINING_ARGS = (
    *_SAMPLING_ARGS,
    "--trees",
    "--forest-depth",
    "--forest-bins",
    "--forest-leaf",
)

_ARGUMENTS = {
    "train": dict(help="folder, file or glob of labeled training records"),
    "test": dict(help="folder, file or glob of labeled test records"),
    "input": dict(help="the record files to read"),
    "models": dict(help="folder of the models RF1, BT1 and BT2"),
    "output": dict(help="folder for the results, which must not exist yet"),
    "table": dict(help="folder of the stored table, new or from an earlier run"),
    "inbox": dict(help="folder in which Parquet files arrive"),
    "voxels": dict(help="Parquet table of (scan_id, z, r, c, intensity)"),
    "marks": dict(
        help="Parquet table of (mark_id, scan_id, z, r, c, label, traced_at)"
    ),
    "centres": dict(help="Parquet table of (centre_id, scan_id, z, r, c)"),
    "predictions": dict(help="Parquet table of (row_id, model, prediction, scored_at)"),
    "labels": dict(help="Parquet table of (row_id, scan_id, label)"),
    "name": dict(
        choices=sorted(discover_queries()), metavar="name", help="one of: %(choices)s"
    ),
    "data": dict(help="folder with one <table>.parquet per table"),
    "--depth": dict(type=int, default=STANDARD_PATCH.depth, help="slices in a patch"),
    "--width": dict(
        type=int, default=STANDARD_PATCH.width, help="side of a patch's slices"
    ),
    "--min-votes": dict(
        type=int,
        choices=(1, 2, 3),
        default=UNANIMOUS_VOTE_COUNT,
        help="models that must predict foreground",
    ),
    "--strict": dict(
        action="store_true", help="fail on an invalid line instead of quarantining it"
    ),
    "--resume": dict(
        action="store_true", help="keep the models that an earlier run finished"
    ),
    "--augment": dict(action="store_true", help="add turned and mirrored foreground"),
    "--background-fraction": dict(
        type=float, default=1.0, help="share of BT2's background to keep"
    ),
    "--max-records": dict(
        type=int,
        default=STANDARD_ENSEMBLE.max_records,
        help="most records to fit one model on",
    ),
    "--fraction": dict(
        type=float,
        default=BACKGROUND_FRACTION,
        help="share of the background to choose",
    ),
    "--trees": dict(
        type=int,
        nargs=3,
        default=_DEFAULT_TREE_COUNTS,
        metavar=("RF1", "BT1", "BT2"),
        help="trees per model",
    ),
    "--forest-depth": dict(
        type=int,
        default=_DEFAULT_FOREST.max_depth,
        help="greatest depth of the forest's trees",
    ),
    "--forest-bins": dict(
        type=int,
        default=_DEFAULT_FOREST.max_bins,
        help="bins per feature in the forest",
    ),
    "--forest-leaf": dict(
        type=int,
        default=_DEFAULT_FOREST.min_leaf_records,
        help="fewest records in a forest leaf",
    ),
    "--unlabeled": dict(
        action="store_true", help="lines have no label, or a placeholder"
    ),
    "--parts": dict(action="store_true", help="leave the labels in ordered part files"),
    "--files-per-step": dict(type=int, default=1000, help="files that finish together"),
    "--max-gap": dict(type=int, default=MAX_GAP, help="most missing voxels to bridge"),
    "--min-voxels": dict(
        type=int, default=MIN_AXON_VOXELS, help="shortest line to keep"
    ),
    "--spacing": dict(
        type=float,
        nargs=3,
        default=UNIT_SPACING,
        metavar=("Z", "R", "C"),
        help="size of a voxel",
    ),
    "--once": dict(
        action="store_true", help="stop when all that has arrived is processed"
    ),
    "--max-lateness": dict(
        metavar="INTERVAL", help='ignore entries later than this, such as "7 days"'
    ),
    "--save": dict(
        metavar="PATH", help="write the result as Parquet instead of showing its start"
    ),
}

_COMMANDS: list[tuple[Command, Sequence[str], dict]] = []


def _command(*arguments: str, **defaults: object) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, arguments, defaults))
        return handler

    return register


def _shape(args: Namespace) -> PatchShape:
    return PatchShape(args.depth, args.width)


def _load_scorer(spark: SparkSession, args: Namespace) -> TreeScorer:
    return prediction.load_scorer(spark, args.models, _shape(args))


def _read_voxels(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.voxels, "scan_voxels")


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show()


def _report_quarantine(spark: SparkSession, args: Namespace, *sources: str) -> None:
    """Print quarantined line counts by source and reason. An incorrect patch size quarantines every line."""
    for source in sources:
        quarantined = ResultFolder(spark, args.output).read_quarantine(source)
        for reason, count in sorted(quarantined.groupBy("reason").count().collect()):
            print(f"quarantined {source} lines, {reason}: {count}")


@_command(
    "train",
    "output",
    "test",
    "models",
    *_SHAPE_ARGS,
    "--min-votes",
    "--strict",
    "--resume",
    *_TRAINING_ARGS,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the ensemble on record files, save it and evaluate it."""
    rf1_trees, bt1_trees, bt2_trees = args.trees
    settings = EnsembleSettings(
        rf1=ForestSettings(
            rf1_trees,
            args.forest_depth,
            args.forest_bins,
            min_leaf_records=args.forest_leaf,
        ),
        bt1=BoostingSettings(bt1_trees),
        bt2=BoostingSettings(bt2_trees),
        background_fraction=args.background_fraction,
        augment=args.augment,
        shape=_shape(args),
        max_records=args.max_records,
    )
    paths = (args.train, args.output, args.test, args.models)
    counts = training.train_and_evaluate(
        spark, *paths, settings, args.min_votes, args.strict, args.resume
    )
    counts.select(
        "*", *metric_columns("accuracy", "precision", "recall", "f1")
    ).orderBy(report_order()).show()
    _report_quarantine(spark, args, "train", "test")


@_command(
    "models",
    "output",
    "input",
    *_SHAPE_ARGS,
    "--min-votes",
    "--strict",
    "--unlabeled",
    "--parts",
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Classify record files with a saved ensemble and export the labels in input order."""
    prediction.load_and_predict(
        spark,
        args.models,
        args.output,
        args.input,
        labeled=not args.unlabeled,
        shape=_shape(args),
        min_votes=args.min_votes,
        strict=args.strict,
        single_file=not args.parts,
    )
    _report_quarantine(spark, args, "input")


@_command("models", "table", "input", *_SHAPE_ARGS, "--min-votes", "--files-per-step")
def score_files(spark: SparkSession, args: Namespace) -> None:
    """Score unlabeled record files into a table, skipping those that are finished."""
    scorer = _load_scorer(spark, args)
    files_per_step = args.files_per_step
    for file_names in prediction.score_pending_files(
        spark, scorer, args.input, args.table, files_per_step, args.min_votes
    ):
        print(f"finished {len(file_names)} files, up to {file_names[-1]}")


@_command("input", *_SHAPE_ARGS, "--save")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Count the lines of each labeled record file that are invalid, by reason."""
    _save_or_show(record_sets.validate_files(spark, args.input, _shape(args)), args)


@_command("input", "table", *_SHAPE_ARGS)
def ingest_records(spark: SparkSession, args: Namespace) -> None:
    """Load labeled record files into a typed table, replacing any that were loaded before."""
    record_sets.RecordTable(spark, args.table, _shape(args)).load_files(args.input)


@_command(
    "input",
    "output",
    *_SHAPE_ARGS,
    "--background-fraction",
    background_fraction=BACKGROUND_FRACTION,
)
def prepare(spark: SparkSession, args: Namespace) -> None:
    """Split labeled record files into three augmented training sets."""
    record_sets.write_training_sets(
        read_lines(spark, args.input),
        args.output,
        _shape(args),
        args.background_fraction,
    )


@_command("voxels", "table", "--save")
def ingest_scans(spark: SparkSession, args: Namespace) -> None:
    """Load scans into a table that has each voxel once, and report their holes and repeats."""
    _save_or_show(scans.ingest_scans(_read_voxels(spark, args), args.table), args)


@_command("voxels", "marks", "output", *_SHAPE_ARGS, "--fraction")
def sample_centres(spark: SparkSession, args: Namespace) -> None:
    """Choose the voxels to make records of: all traced ones, and a random part of the sure background."""
    scans.choose_centres(
        _read_voxels(spark, args),
        spark.read.parquet(args.marks),
        args.output,
        args.fraction,
        _shape(args),
    )


@_command("voxels", "marks", "centres", "output", *_SHAPE_ARGS)
def build_records(spark: SparkSession, args: Namespace) -> None:
    """Make labeled record files from scans, their hand trace and chosen centres."""
    marks = spark.read.parquet(args.marks)
    centres = spark.read.parquet(args.centres)
    scans.build_labeled_records(
        _read_voxels(spark, args), marks, centres, args.output, _shape(args)
    )


@_command("models", "output", "voxels", *_SHAPE_ARGS)
def classify_scans(spark: SparkSession, args: Namespace) -> None:
    """Label every voxel of whole scans with a saved ensemble."""
    scans.classify_scans(
        _read_voxels(spark, args), _load_scorer(spark, args), args.output
    )


@_command(
    "models", "output", "voxels", *_SHAPE_ARGS, "--max-gap", "--min-voxels", "--spacing"
)
def trace(spark: SparkSession, args: Namespace) -> None:
    """Trace the axons of whole scans into centre lines and a nerve graph."""
    voxels = _read_voxels(spark, args)
    tracing.auto_trace(
        voxels,
        _load_scorer(spark, args),
        args.output,
        args.max_gap,
        args.min_voxels,
        tuple(args.spacing),
    )


@_command("marks", "output")
def export_trees(spark: SparkSession, args: Namespace) -> None:
    """Export the hand trace as rooted trees, one SWC file for each scan."""
    tracing.export_trees(traced_voxels(spark.read.parquet(args.marks)), args.output)


@_command("predictions", "table")
def merge_predictions(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of predictions into the table of current ones."""
    current_tables.prediction_table(spark, args.table).merge(
        spark.read.parquet(args.predictions)
    )


@_command("marks", "table")
def merge_marks(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of paint and erase edits into the current hand trace."""
    current_tables.trace_table(spark, args.table).merge(spark.read.parquet(args.marks))


def _run_streaming_job(
    spark: SparkSession,
    args: Namespace,
    job_class: type,
    source_table: str,
    *job_args: object,
) -> None:
    """Run a streaming job on Parquet files arriving in `args.inbox`, using the schema of `source_table`."""
    job_class(spark, args.table, args.once).start(
        read_parquet_stream(spark, args.inbox, source_table), *job_args
    ).awaitTermination()


@_command("inbox", "table", *_SHAPE_ARGS, "--once")
def stream_records(spark: SparkSession, args: Namespace) -> None:
    """Parse labeled lines into the training table as they arrive."""
    _run_streaming_job(spark, args, RecordIngest, "train_lines", _shape(args))


@_command("inbox", "table", "models", *_SHAPE_ARGS, "--min-votes", "--once")
def stream_predict(spark: SparkSession, args: Namespace) -> None:
    """Classify unlabeled lines as they arrive."""
    _run_streaming_job(
        spark,
        args,
        RecordClassifier,
        "unlabeled_lines",
        _load_scorer(spark, args),
        args.min_votes,
    )


@_command("inbox", "table", "--min-votes", "--once")
def stream_votes(spark: SparkSession, args: Namespace) -> None:
    """Keep each record's vote current as the models' predictions arrive."""
    _run_streaming_job(spark, args, CurrentVotes, "stored_predictions", args.min_votes)


@_command("inbox", "table", "labels", "--once")
def stream_confusion(spark: SparkSession, args: Namespace) -> None:
    """Keep each model's confusion counts current as its predictions arrive."""
    _run_streaming_job(
        spark,
        args,
        CurrentConfusion,
        "stored_predictions",
        spark.read.parquet(args.labels),
    )


@_command("inbox", "table", "--max-lateness", "--once")
def stream_rates(spark: SparkSession, args: Namespace) -> None:
    """Keep each model's hourly share of foreground predictions current."""
    _run_streaming_job(
        spark, args, HourlyForegroundRate, "stored_predictions", args.max_lateness
    )


@_command(
    "inbox", "table", "centres", *_SHAPE_ARGS, "--once", split_size=VOXEL_SPLIT_SIZE
)
def stream_patches(spark: SparkSession, args: Namespace) -> None:
    """Cut out the patches of chosen centres while scans arrive."""
    _run_streaming_job(
        spark,
        args,
        PatchExtractor,
        "scan_voxels",
        spark.read.parquet(args.centres),
        _shape(args),
    )


@_command(
    "inbox", "table", "models", *_SHAPE_ARGS, "--once", split_size=VOXEL_SPLIT_SIZE
)
def stream_scans(spark: SparkSession, args: Namespace) -> None:
    """Classify the voxels of scans while they arrive."""
    _run_streaming_job(
        spark, args, ScanClassifier, "scan_voxels", _load_scorer(spark, args)
    )


@_command("name", "data", "--save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _save_or_show(discover_queries()[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="voxelgrove", description="Find axons in large 3-D scans."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments, defaults in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
        split_size = VOXEL_SPLIT_SIZE if "voxels" in arguments else RECORD_SPLIT_SIZE
        subparser.set_defaults(**{"run": handler, "split_size": split_size, **defaults})
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On input errors, exit with a message instead of a traceback."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voxelgrove").setLevel(logging.INFO)
    try:
        args.run(start_session(split_size=args.split_size), args)
    except (FileExistsError, FileNotFoundError, InvalidRecordError, ModelError) as exc:
        raise SystemExit(f"voxelgrove: {exc}") from exc
