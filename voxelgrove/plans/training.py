"""The training job: fit models on folders of record files, then save and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelgrove.models.ensemble import fit_ensemble
from voxelgrove.models.store import ModelStore
from voxelgrove.operators.features import feature_vectors
from voxelgrove.operators.metrics import ensemble_confusion
from voxelgrove.operators.numbering import number_rows
from voxelgrove.operators.records import (
    LINE_KEY,
    filter_accepted,
    validate_lines,
    parse_lines,
    require_no_rejected_lines,
    with_voxels,
)
from voxelgrove.plans.prediction import classify_files, load_scorer
from voxelgrove.runtime import materialize, materialize_summary, run_concurrently
from voxelgrove.settings import (
    REPORTED_MODELS,
    STANDARD_ENSEMBLE,
    UNANIMOUS_VOTE_COUNT,
    EnsembleSettings,
)
from voxelgrove.sources.results import (
    ACCURACY,
    CONFUSION,
    KEYED_VOTES,
    QUARANTINE,
    ResultFolder,
)
from voxelgrove.sources.storage import Location
from voxelgrove.sources.text import read_lines


def train_and_evaluate(
    spark: SparkSession,
    train_path: str,
    output_path: str,
    test_path: str,
    model_path: str,
    settings: EnsembleSettings = STANDARD_ENSEMBLE,
    min_votes: int = UNANIMOUS_VOTE_COUNT,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Fit the ensemble on the training files, save it, and evaluate it on the test files.

    Saves models to `model_path`. Writes the per-model and ensemble predictions, the keyed votes, both
    reports and the quarantined lines to `output_path`. With `strict`, an invalid line in either input fails
    the job before fitting starts. With `resume`, models completed by a previous run are reused.
    Returns the confusion counts of each model and of the ensemble vote.
    """
    results = ResultFolder(spark, output_path)
    model_store = ModelStore(spark, model_path)
    shape = settings.shape
    if results.root.absolute() == model_store.root.absolute():
        raise ValueError(
            "predictions and models use the same folder names and need different paths"
        )
    results.require_unwritten(
        [*REPORTED_MODELS, KEYED_VOTES, ACCURACY, CONFUSION, QUARANTINE]
    )
    if not resume:
        model_store.require_unwritten()
    Location(spark, test_path).require_match()

    lines = validate_lines(read_lines(spark, train_path), shape)
    train_df = materialize(with_voxels(lines, shape).drop("voxels"))
    if strict:
        require_no_rejected_lines(train_df)
        require_no_rejected_lines(
            read_lines(
                spark, test_path, lambda lines: parse_lines(lines, shape).drop("voxels")
            )
        )
    examples = feature_vectors(filter_accepted(with_voxels(lines, shape)), shape)
    fit_ensemble(
        examples,
        LINE_KEY,
        settings,
        model_store,
        resume=resume,
        census=filter_accepted(train_df),
    )

    test_df = classify_files(
        spark, load_scorer(spark, model_path, shape), test_path, min_votes=min_votes
    )
    scored = filter_accepted(number_rows(test_df, LINE_KEY, "row_id"))
    confusion_counts = materialize_summary(ensemble_confusion(scored))
    run_concurrently(
        spark,
        lambda: results.write_predictions(scored),
        lambda: results.write_keyed_votes(scored),
        lambda: results.write_reports(confusion_counts),
        lambda: results.write_quarantine(train_df, "train"),
        lambda: results.write_quarantine(test_df, "test"),
    )
    return confusion_counts
