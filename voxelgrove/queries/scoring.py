"""Queries for scoring records with the saved ensemble and computing model diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from voxelgrove.functions.rates import CONFUSION_CELLS, metric_columns
from voxelgrove.models import diagnostics
from voxelgrove.models.store import ModelStore
from voxelgrove.operators import metrics, records
from voxelgrove.operators.numbering import number_rows
from voxelgrove.operators.records import LINE_KEY
from voxelgrove.operators.sampling import undersampling_filter
from voxelgrove.operators.voting import PREDICTION_COLUMNS
from voxelgrove.plans import prediction
from voxelgrove.queries import sql_parts as sql
from voxelgrove.queries.inputs import (
    export_record_files,
    load_labeled_records,
    resolve_output_folder,
    load_ensemble,
)
from voxelgrove.runtime import materialize_summary, run_concurrently
from voxelgrove.settings import (
    BACKGROUND_FRACTION,
    BOOSTED,
    FOREST,
    MODELS,
    STANDARD_PATCH,
    get_prediction_column,
    score_column_of,
)
from voxelgrove.sources.results import ResultFolder
from voxelgrove.sources.tables import read_table


def _load_test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labeled_records(spark, data_dir, "test_lines", as_text=True)


def _export_models(spark: SparkSession, data_dir: str, model_path: str) -> None:
    ModelStore(spark, model_path).save_nodes(
        read_table(spark, data_dir, "model_nodes"), STANDARD_PATCH
    )


def load_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ensemble to model folders, reload it from the path alone, and classify the test records."""
    model_path = resolve_output_folder(spark, output, "models").path
    _export_models(spark, data_dir, model_path)
    classified_df = prediction.load_scorer(spark, model_path).classify(
        _load_test_records(spark, data_dir)
    )
    return classified_df.select(*LINE_KEY, "label", *PREDICTION_COLUMNS, "vote")


LOAD_MODELS_SQL = f"SELECT * FROM {sql.TEST_VOTES}"


def _run_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None, labeled: bool
) -> DataFrame:
    """Run the file-based scoring job and join each record to its `vote` from the label file on `out_line`."""
    output_folder = resolve_output_folder(spark, output, "scoring")
    model_path = (output_folder / "models").path
    result_path = (output_folder / "results").path
    input_path, _ = run_concurrently(
        spark,
        lambda: export_record_files(
            spark, data_dir, "test_lines" if labeled else "unlabeled_lines"
        ),
        lambda: _export_models(spark, data_dir, model_path),
    )
    classified_df = prediction.load_and_predict(
        spark, model_path, result_path, input_path, labeled
    )
    label_lines_df = ResultFolder(spark, result_path).read_label_file()
    votes_df = label_lines_df.select(
        col("line_index").alias("out_line"), col("line").cast("int").alias("vote")
    )
    return number_rows(classified_df.drop("vote"), LINE_KEY, "out_line").join(
        votes_df, "out_line"
    )


def load_and_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the scoring job on the test files and return each record's predictions and exported label."""
    predictions_df = _run_scoring_job(spark, data_dir, output, labeled=True)
    return predictions_df.select(
        "out_line", "file_name", "label", *PREDICTION_COLUMNS, "vote"
    )


_OUT_LINE = "row_number() OVER (ORDER BY file_name, line_no) - 1 AS out_line"

LOAD_AND_PREDICT_SQL = f"SELECT {_OUT_LINE}, file_name, label, rf1, bt1, bt2, vote::INT AS vote FROM {sql.TEST_VOTES}"


def predict_unlabeled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the scoring job on the unlabeled files and return the exported labels."""
    return _run_scoring_job(spark, data_dir, output, labeled=False).select(
        "out_line", "file_name", "vote"
    )


PREDICT_UNLABELED_SQL = (
    f"SELECT {_OUT_LINE}, file_name, vote::INT AS vote FROM {sql.UNLABELED_VOTES}"
)


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute accuracy and confusion counts for each saved model and the ensemble, and write both reports."""
    classified_df = load_ensemble(spark, data_dir).classify(
        _load_test_records(spark, data_dir)
    )
    confusion_df = materialize_summary(metrics.ensemble_confusion(classified_df))
    ResultFolder(
        spark, resolve_output_folder(spark, output, "results").path
    ).write_reports(confusion_df)
    return confusion_df.select(
        "model", *metric_columns("n"), *CONFUSION_CELLS, *metric_columns("accuracy")
    )


EVALUATE_SAVED_MODELS_SQL = f"""
SELECT model, tn + fp + fn + tp AS n, tn, fp, fn, tp, {sql.safe_divide("tn + tp", "n")} AS accuracy
FROM {sql.ensemble_confusion(sql.TEST_VOTES)}
"""


def approx_confusion_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confusion counts cheaply by parsing and scoring all foreground but only one eighth of the background."""
    valid_df = records.validate_lines(read_table(spark, data_dir, "test_lines")).filter(
        col("reason").isNull()
    )
    sampled_df = valid_df.withColumn(
        "line", when(undersampling_filter(LINE_KEY), col("line"))
    )
    classified_df = load_ensemble(spark, data_dir).classify(
        records.with_voxels(sampled_df, as_text=True)
    )
    return metrics.sampled_confusion(classified_df, BACKGROUND_FRACTION)


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's foreground vote count and majority prediction for each test record."""
    scored_df = load_ensemble(spark, data_dir, [FOREST]).score(
        _load_test_records(spark, data_dir)
    )
    tree_votes = col(score_column_of(FOREST)).cast("int").alias("tree_votes")
    return scored_df.select(
        *LINE_KEY,
        "label",
        tree_votes,
        col(get_prediction_column(FOREST)).alias("prediction"),
    )


SCORE_FOREST_SQL = f"""
SELECT file_name, line_no, label, score::INT AS tree_votes, prediction FROM {sql.TEST_SCORES} WHERE model = 'RF1'
"""


def score_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin and the prediction derived from its sign for each test record and boosted model."""
    scored_df = load_ensemble(spark, data_dir, BOOSTED).score(
        _load_test_records(spark, data_dir)
    )
    model_structs = (
        struct(
            lit(model).alias("model"),
            "label",
            col(score_column_of(model)).alias("margin"),
            col(get_prediction_column(model)).alias("prediction"),
        )
        for model in BOOSTED
    )
    return scored_df.select(*LINE_KEY, inline(array(*model_structs)))


SCORE_BOOSTED_SQL = f"""
SELECT file_name, line_no, model, label, score AS margin, prediction FROM {sql.TEST_SCORES}
WHERE model IN ('BT1', 'BT2')
"""


def forest_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's precision and recall at each threshold on the number of tree votes."""
    forest_scorer = load_ensemble(spark, data_dir, [FOREST])
    scored_df = forest_scorer.score(_load_test_records(spark, data_dir))
    curve_df = metrics.cutoff_curve(
        scored_df, col(score_column_of(FOREST)), 0, forest_scorer.trees.n_trees[FOREST]
    )
    return curve_df.select(
        col("cutoff").alias("min_trees"),
        *CONFUSION_CELLS,
        *metric_columns("precision", "recall"),
    )


FOREST_THRESHOLD_CURVE_SQL = f"""
SELECT min_trees::INT AS min_trees, {sql.CONFUSION_AGGREGATES}, {sql.safe_divide("tp", "tp + fp")} AS "precision",
       {sql.safe_divide("tp", "tp + fn")} AS recall
FROM (SELECT min_trees, label, (tree_votes >= min_trees)::INT AS prediction
      FROM (SELECT unnest(range(count(DISTINCT tree_no) + 1)) AS min_trees FROM model_nodes WHERE model = 'RF1')
      LEFT JOIN ({SCORE_FOREST_SQL}) ON true)
GROUP BY min_trees
"""


def model_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's area under the ROC curve (AUC) on the test records."""
    scored_df = load_ensemble(spark, data_dir).score(
        _load_test_records(spark, data_dir)
    )
    return metrics.roc_area(
        scored_df, {model: col(score_column_of(model)) for model in MODELS}
    )


MODEL_ROC_AREA_SQL = f"""
WITH ranked AS MATERIALIZED (SELECT model, label, round(score, 9) AS score FROM {sql.TEST_SCORES})
SELECT model,
       (SELECT count(*) FROM ranked WHERE model = m.model AND label = 1) AS n_foreground,
       (SELECT count(*) FROM ranked WHERE model = m.model AND label = 0) AS n_background,
       (SELECT avg((sign(f.score - b.score) + 1) / 2) FROM ranked AS f JOIN ranked AS b USING (model)
        WHERE model = m.model AND f.label = 1 AND b.label = 0) AS roc_area
FROM (SELECT unnest(['RF1', 'BT1', 'BT2']) AS model) AS m
"""


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boosted model's test confusion counts and loss after every boosting round."""
    boosted_scorer = load_ensemble(spark, data_dir, BOOSTED)
    staged_margins_df = diagnostics.staged_margins(
        boosted_scorer, _load_test_records(spark, data_dir)
    )
    return metrics.boosting_curve(staged_margins_df, boosted_scorer.trees.n_trees)


BOOSTING_ROUND_CURVE_SQL = f"""
SELECT model, n_rounds::INT AS n_rounds, {sql.CONFUSION_AGGREGATES}, avg(2 * ln(1 + exp(-2 * (2 * label - 1) * margin))) AS loss
FROM (SELECT DISTINCT model, tree_no + 1 AS n_rounds FROM model_nodes WHERE model IN ('BT1', 'BT2'))
LEFT JOIN (
    SELECT *, (margin > 0)::INT AS prediction FROM (
        SELECT model, tree_no + 1 AS n_rounds, subject.label,
               sum(tree_weight * prediction) OVER (PARTITION BY subject, model ORDER BY tree_no) AS margin
        FROM {sql.TEST_VISITS} WHERE is_leaf)) USING (model, n_rounds)
GROUP BY model, n_rounds
"""


def score_all_orientations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test record's ensemble vote and how many of its eight orientations are classified as foreground."""
    votes_df = diagnostics.vote_in_all_orientations(
        load_ensemble(spark, data_dir), _load_test_records(spark, data_dir)
    )
    n_orientations = size(array_remove("votes", 0.0)).alias("n_orientations")
    return votes_df.select(
        *LINE_KEY, "label", col("votes")[0].alias("vote"), n_orientations
    )


SCORE_ALL_ORIENTATIONS_SQL = f"""
SELECT file_name, line_no, label, max(vote) FILTER (variant = 'original') AS vote, sum(vote)::INT AS n_orientations
FROM {sql.ensemble_votes(sql.record_visits(sql.orient_patches(sql.TEST_RECORDS), "file_name, line_no, label, variant"))}
GROUP BY file_name, line_no, label
"""


def voxel_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance per model as each feature's share of the gain at splits visited by test records."""
    models = [
        row.model
        for row in read_table(spark, data_dir, "model_nodes")
        .select("model")
        .distinct()
        .collect()
    ]
    visits_df = diagnostics.count_feature_visits(
        load_ensemble(spark, data_dir, models), _load_test_records(spark, data_dir)
    )
    importance = try_divide("gain", F.sum("gain").over(Window.partitionBy("model")))
    return visits_df.select(
        "model", "feature", "n_visits", importance.alias("importance")
    )


VOXEL_IMPORTANCE_SQL = f"""
SELECT model, feature, n_visits, {sql.safe_divide("gain", "sum(gain) OVER (PARTITION BY model)")} AS importance
FROM (SELECT model, feature, count(*) AS n_visits, sum(coalesce(gain, 0)) AS gain
      FROM {sql.TEST_VISITS} WHERE NOT is_leaf GROUP BY model, feature)
"""
