"""Queries for ensemble voting, evaluation and export of predictions stored by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxelgrove.functions.rates import is_binary_label, metric_columns
from voxelgrove.operators import metrics, voting
from voxelgrove.queries import sql_parts as sql
from voxelgrove.queries.inputs import resolve_output_folder
from voxelgrove.runtime import materialize, materialize_summary, write_and_read
from voxelgrove.sources.results import ResultFolder
from voxelgrove.sources.tables import read_table


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = voting.join_predictions(
        read_table(spark, data_dir, "stored_predictions")
    )
    return voting.with_vote(predictions_df.drop("decided_at"))


def _load_labeled_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = read_table(spark, data_dir, "true_labels").filter(
        is_binary_label(col("label"))
    )
    return voting.attach_labels(_votes(spark, data_dir), labels_df)


def _get_result_folder(spark: SparkSession, output: str | None) -> ResultFolder:
    return ResultFolder(spark, resolve_output_folder(spark, output, "results").path)


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest prediction as a column, for records scored by all three models."""
    return _votes(spark, data_dir).select("row_id", *voting.PREDICTION_COLUMNS)


JOIN_PREDICTIONS_SQL = f"SELECT row_id, rf1, bt1, bt2 FROM {sql.STORED_VOTES_BY_ROW}"


def ensemble_vote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the unanimous voting rule, write the keyed votes, and return each vote with its output line."""
    result_folder = _get_result_folder(spark, output)
    votes_df = materialize(_votes(spark, data_dir).select("row_id", "n_votes", "vote"))
    result_folder.write_keyed_votes(votes_df)
    return votes_df.join(result_folder.read_keyed_votes(), "row_id")


ENSEMBLE_VOTE_SQL = f"""
SELECT row_id, (rf1 + bt1 + bt2)::INT AS n_votes, vote, printf('(%d,%.1f)', row_id, vote) AS line
FROM {sql.STORED_VOTES_BY_ROW}
"""


def write_keyed_votes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the votes as `(id,vote)` lines and read them back from the output files."""
    result_folder = _get_result_folder(spark, output)
    result_folder.write_keyed_votes(_votes(spark, data_dir))
    return result_folder.read_keyed_votes()


WRITE_KEYED_VOTES_SQL = f"SELECT row_id, line FROM ({ENSEMBLE_VOTE_SQL})"


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record's vote to its ground-truth label, without validating the label."""
    labeled_df = voting.attach_labels(
        _votes(spark, data_dir), read_table(spark, data_dir, "true_labels")
    )
    return labeled_df.select("row_id", "label", "vote")


ATTACH_LABELS_SQL = f"SELECT row_id, label, vote FROM {sql.STORED_VOTES_BY_ROW} JOIN true_labels USING (row_id)"


def unmatched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records excluded from evaluation, with flags showing which predictions or labels are missing."""
    predictions_df, labels_df = (
        read_table(spark, data_dir, name)
        for name in ("stored_predictions", "true_labels")
    )
    return voting.find_unmatched_records(predictions_df, labels_df)


UNMATCHED_PREDICTIONS_SQL = f"""
SELECT * FROM (
    SELECT row_id,
           row_id IN (SELECT row_id FROM {sql.VALID_PREDICTIONS} WHERE model = 'RF1') AS has_rf1,
           row_id IN (SELECT row_id FROM {sql.VALID_PREDICTIONS} WHERE model = 'BT1') AS has_bt1,
           row_id IN (SELECT row_id FROM {sql.VALID_PREDICTIONS} WHERE model = 'BT2') AS has_bt2,
           row_id IN (SELECT row_id FROM true_labels WHERE label IN (0, 1)) AS has_label
    FROM (SELECT row_id FROM stored_predictions UNION SELECT row_id FROM true_labels))
WHERE NOT (has_rf1 AND has_bt1 AND has_bt2 AND has_label)
"""


def align_by_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align unkeyed predictions by position and vote. Runs with mismatched line counts go to `refused_runs`."""
    lines_df = read_table(spark, data_dir, "prediction_lines")
    report_folder = resolve_output_folder(spark, output, "aligned") / "refused_runs"
    misaligned_runs_df = write_and_read(
        voting.find_misaligned_runs(lines_df), report_folder.path
    )
    return voting.with_vote(
        voting.align_by_position(lines_df, misaligned_runs_df)
    ).drop("n_votes")


_PAIRS = r"""(
    SELECT *, regexp_full_match(line, '\([01]\.0,[01]\.0\)') AS readable,
           if(readable, try_cast(line[2] AS DOUBLE), NULL) AS label,
           if(readable, try_cast(line[6] AS DOUBLE), NULL) AS prediction
    FROM prediction_lines)"""

ALIGN_BY_POSITION_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY file_no, line_no) - 1 AS line_index,
           count(*) OVER (PARTITION BY run_id, model) AS n_lines
    FROM {_PAIRS})
SELECT run_id, line_index, a.label, a.prediction AS rf1, b.prediction AS bt1, c.prediction AS bt2,
       rf1 * bt1 * bt2 AS vote
FROM numbered AS a
JOIN numbered AS b USING (run_id, line_index, n_lines) JOIN numbered AS c USING (run_id, line_index, n_lines)
WHERE a.model = 'RF1' AND b.model = 'BT1' AND c.model = 'BT2'
"""

_COUNTS = sql.ensemble_confusion(sql.LABELED_VOTES)


def accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-model and ensemble accuracy to a single file and read it back."""
    result_folder = _get_result_folder(spark, output)
    result_folder.write_accuracy(
        metrics.ensemble_confusion(_load_labeled_votes(spark, data_dir))
    )
    return result_folder.read_accuracy()


ACCURACY_SQL = f"""
SELECT model, tn + fp + fn + tp AS n, tn + tp AS n_correct, {sql.safe_divide("n_correct", "n")} AS accuracy
FROM {_COUNTS}
"""


def confusion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-model and ensemble confusion matrices to a single file and read it back."""
    result_folder = _get_result_folder(spark, output)
    result_folder.write_confusion(
        metrics.ensemble_confusion(_load_labeled_votes(spark, data_dir))
    )
    return result_folder.read_confusion()


CONFUSION_MATRIX_SQL = f"""
SELECT model, unnest([0, 0, 1, 1])::DOUBLE AS label, unnest([0, 1, 0, 1])::DOUBLE AS prediction,
       unnest([tn, fp, fn, tp]) AS n
FROM {_COUNTS}
"""


def write_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the confusion and accuracy reports from one pass over the records, and return them joined on model."""
    result_folder = _get_result_folder(spark, output)
    result_folder.write_reports(
        materialize_summary(
            metrics.ensemble_confusion(_load_labeled_votes(spark, data_dir))
        )
    )
    return result_folder.read_confusion().join(
        result_folder.read_accuracy().select("model", "accuracy"), "model"
    )


WRITE_METRICS_SQL = f"""
SELECT * FROM ({CONFUSION_MATRIX_SQL}) JOIN (SELECT model, accuracy FROM ({ACCURACY_SQL})) USING (model)
"""


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export `(label,prediction)` lines to a folder per model and one for the ensemble, and read them back."""
    result_folder = _get_result_folder(spark, output)
    scored_df = _load_labeled_votes(spark, data_dir).select(
        "label", *voting.PREDICTION_COLUMNS, "vote"
    )
    result_folder.write_predictions(materialize(scored_df))
    return result_folder.read_predictions()


WRITE_PREDICTIONS_SQL = f"""
SELECT unnest(['RF1', 'BT1', 'BT2', 'VOTE']) AS folder,
       printf('(%.1f,%.1f)', label, unnest([rf1, bt1, bt2, vote])) AS line
FROM {sql.LABELED_VOTES}
"""


def write_label_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the votes to a single file, one digit per record ordered by `row_id`, and read it back."""
    result_folder = _get_result_folder(spark, output)
    result_folder.write_label_file(_votes(spark, data_dir), ["row_id"])
    return result_folder.read_label_file()


WRITE_LABEL_FILE_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS line_index, vote::INT::VARCHAR AS line FROM {sql.STORED_VOTES_BY_ROW}
"""


def compare_vote_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models and voting rules with an all-background baseline, using metrics suited to class imbalance."""
    confusion_df = metrics.vote_rule_confusion(_load_labeled_votes(spark, data_dir))
    return confusion_df.select(
        "*", *metric_columns("accuracy", "precision", "recall", "f1")
    )


_RULES = "unnest(['RF1', 'BT1', 'BT2', 'any', 'majority', 'unanimous', 'background']) AS rule"
_ACCURACY = f"{sql.safe_divide('tn + tp', 'tn + fp + fn + tp')} AS accuracy"
_F1 = f"{sql.safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1"

COMPARE_VOTE_RULES_SQL = f"""
SELECT rule, {sql.CONFUSION_AGGREGATES}, {_ACCURACY}, {sql.safe_divide("tp", "tp + fp")} AS "precision",
       {sql.safe_divide("tp", "tp + fn")} AS recall, {_F1}
FROM (SELECT {_RULES}) LEFT JOIN (
    SELECT label, {_RULES},
           unnest([rf1, bt1, bt2, greatest(rf1, bt1, bt2), (rf1 + bt1 + bt2 >= 2)::DOUBLE, vote, 0]) AS prediction
    FROM {sql.LABELED_VOTES}) USING (rule)
GROUP BY rule
"""


def vote_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, background and foreground records for each combination of model predictions."""
    labels_df = read_table(spark, data_dir, "true_labels")
    return metrics.vote_patterns(
        _votes(spark, data_dir).join(labels_df, "row_id", "left")
    )


VOTE_PATTERNS_SQL = f"""
SELECT rf1, bt1, bt2, count(row_id) AS n, count(*) FILTER (label = 0) AS n_background,
       count(*) FILTER (label = 1) AS n_foreground
FROM (SELECT (i // 4)::DOUBLE AS rf1, (i // 2 % 2)::DOUBLE AS bt1, (i % 2)::DOUBLE AS bt2 FROM range(8) AS t(i))
LEFT JOIN (SELECT * FROM {sql.STORED_VOTES_BY_ROW} LEFT JOIN true_labels USING (row_id)) USING (rf1, bt1, bt2)
GROUP BY rf1, bt1, bt2
"""


def errors_by_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble's confusion counts, error rate and recall per scan."""
    confusion_df = metrics.confusion_by(
        _load_labeled_votes(spark, data_dir), ["scan_id"]
    )
    return confusion_df.select("*", *metric_columns("error_rate", "recall"))


ERRORS_BY_SCAN_SQL = f"""
SELECT scan_id, {sql.CONFUSION_AGGREGATES}, (fp + fn) / count(*) AS error_rate, {sql.safe_divide("tp", "tp + fn")} AS recall
FROM (SELECT *, vote AS prediction FROM {sql.LABELED_VOTES}) GROUP BY scan_id
"""


def compare_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute per-model metrics for earlier runs from their text output."""
    confusion_df = metrics.stored_run_confusion(
        read_table(spark, data_dir, "prediction_lines")
    )
    return confusion_df.select("*", *metric_columns("accuracy", "f1"))


COMPARE_STORED_RUNS_SQL = f"""
SELECT run_id, model, count(*) FILTER (NOT readable) AS n_unreadable, {sql.CONFUSION_AGGREGATES}, {_ACCURACY}, {_F1}
FROM {_PAIRS} GROUP BY run_id, model
"""


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-model and ensemble F1 (0 where undefined) with a 95% bootstrap confidence interval."""
    intervals_df = metrics.bootstrap_f1(
        metrics.ensemble_confusion(_load_labeled_votes(spark, data_dir))
    )
    return intervals_df.select(
        "model", *metric_columns("n", "f1"), "f1_low", "f1_high"
    ).fillna(0.0, ["f1"])
