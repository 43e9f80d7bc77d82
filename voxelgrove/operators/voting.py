"""Join the predictions of the three models and compute the ensemble vote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

from voxelgrove.functions.pairs import parse_pair_label, parse_pair_prediction
from voxelgrove.functions.rates import is_binary_label
from voxelgrove.operators.joins import lookup_join
from voxelgrove.operators.numbering import number_rows_within_group
from voxelgrove.settings import (
    FOREST,
    MODELS,
    UNANIMOUS_VOTE_COUNT,
    get_prediction_column,
)

PREDICTION_COLUMNS = tuple(get_prediction_column(model) for model in MODELS)


def vote_count() -> Column:
    """Count the models that predict foreground. The result is null if any prediction is null."""
    return sum(col(name) for name in PREDICTION_COLUMNS).cast("int")


def with_vote(
    predictions: DataFrame, min_votes: int = UNANIMOUS_VOTE_COUNT
) -> DataFrame:
    """Add `n_votes` and `vote`, which is 1 if at least `min_votes` models predict foreground, else 0."""
    if not 1 <= min_votes <= UNANIMOUS_VOTE_COUNT:
        raise ValueError(
            f"min_votes must lie between 1 and {UNANIMOUS_VOTE_COUNT}, got {min_votes}"
        )
    n_votes = vote_count()
    return predictions.withColumns(
        {"n_votes": n_votes, "vote": (n_votes >= min_votes).cast("double")}
    )


def filter_valid_predictions(log: DataFrame) -> DataFrame:
    """Return the prediction log entries that have a known model and a prediction of 0 or 1."""
    return log.filter(col("model").isin(*MODELS) & is_binary_label(col("prediction")))


def _encode_recency() -> Column:
    """Encode an entry as one integer that sorts by timestamp, then by prediction, so 1 wins ties.

    Taking the maximum of a numeric column uses hash aggregation, which deduplicates before the shuffle.
    """
    return unix_micros("scored_at") * 2 + col("prediction").cast("bigint")


def _decode_prediction(recency: Column) -> Column:
    return recency.bitwiseAND(1).cast("double")


def _decode_timestamp(recency: Column) -> Column:
    return timestamp_micros(shiftright(recency, 1))


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest valid entry per `row_id` and `model`. The result is itself a prediction log."""
    latest = F.max(_encode_recency())
    grouped = filter_valid_predictions(log).groupBy("row_id", "model")
    return grouped.agg(
        _decode_prediction(latest).alias("prediction"),
        _decode_timestamp(latest).alias("scored_at"),
    )


def prediction_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `before` and `after` predictions of each `row_id` and `model` changed by `updates`."""
    entries = existing.withColumn("is_earlier", lit(True)).unionByName(
        updates, allowMissingColumns=True
    )
    before = F.max(when(col("is_earlier"), _encode_recency()))
    after = F.max(_encode_recency())
    grouped = filter_valid_predictions(entries).groupBy("row_id", "model")
    compared = grouped.agg(
        _decode_prediction(before).alias("before"),
        _decode_prediction(after).alias("after"),
    )
    return compared.filter(~col("before").eqNullSafe(col("after")))


def join_predictions(log: DataFrame) -> DataFrame:
    """Return one row per record scored by all models, with their latest predictions and the latest timestamp.

    Uses a single aggregation instead of a three-way join, and supports both batch and streaming input.
    """
    entries = filter_valid_predictions(log).select(
        "row_id", "model", _encode_recency().alias("recency")
    )
    latest = entries.groupBy("row_id").agg(*_pivot_by_model(col("recency")))
    return latest.dropna().select(
        "row_id",
        *(_decode_prediction(col(name)).alias(name) for name in PREDICTION_COLUMNS),
        _decode_timestamp(greatest(*PREDICTION_COLUMNS)).alias("decided_at"),
    )


def _pivot_by_model(value: Column) -> list[Column]:
    return [
        F.max(when(col("model") == model, value)).alias(get_prediction_column(model))
        for model in MODELS
    ]


def attach_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join predictions to `labels` on `row_id`."""
    return predictions.join(labels, "row_id")


def find_unmatched_records(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the records in either table that lack a model's prediction or a label, with a presence flag for each."""
    model_by_flag = {f"has_{get_prediction_column(model)}": model for model in MODELS}
    predicted = log.select(
        "row_id", when(is_binary_label(col("prediction")), col("model")).alias("model")
    )
    labeled = labels.select("row_id", is_binary_label(col("label")).alias("labeled"))
    flags = (
        predicted.unionByName(labeled, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            *(
                (count_if(col("model") == model) > 0).alias(flag)
                for flag, model in model_by_flag.items()
            ),
            (count_if("labeled") > 0).alias("has_label"),
        )
    )
    return flags.filter(~least(*model_by_flag, "has_label"))


def count_lines_per_run(lines: DataFrame) -> DataFrame:
    """Count each model's lines per `run_id`, and flag the run as `aligned` if all counts are equal."""
    count_cols = [f"n_{get_prediction_column(model)}" for model in MODELS]
    counts = (
        count_if(col("model") == model).alias(name)
        for model, name in zip(MODELS, count_cols)
    )
    return (
        lines.groupBy("run_id")
        .agg(*counts)
        .withColumn("aligned", least(*count_cols) == greatest(*count_cols))
    )


def find_misaligned_runs(lines: DataFrame) -> DataFrame:
    """Return the runs whose line counts differ between models, so records cannot be matched by position."""
    return count_lines_per_run(lines).filter(~col("aligned")).drop("aligned")


def align_by_position(
    lines: DataFrame, misaligned_runs: DataFrame | None = None
) -> DataFrame:
    """Match the models' `(label,prediction)` lines by position within each run, excluding misaligned runs.

    A malformed line keeps its position and yields nulls. The label is taken from the forest's line. Pass
    `misaligned_runs` if the result of `find_misaligned_runs` is already materialized.
    """
    entries = lines.filter(col("model").isin(*MODELS)).select(
        "run_id",
        "model",
        "file_no",
        "line_no",
        when(col("model") == FOREST, parse_pair_label(col("line"))).alias("label"),
        parse_pair_prediction(col("line")).alias("prediction"),
    )
    numbered = number_rows_within_group(
        entries, ["run_id", "model"], ["file_no", "line_no"], "line_index"
    )
    misaligned_runs = (
        find_misaligned_runs(lines) if misaligned_runs is None else misaligned_runs
    ).select("run_id")
    aligned = lookup_join(
        numbered, misaligned_runs, ["run_id"], spread_by=["line_index"], how="left_anti"
    )
    grouped = aligned.groupBy("run_id", "line_index")
    return grouped.agg(
        F.max("label").alias("label"), *_pivot_by_model(col("prediction"))
    )
