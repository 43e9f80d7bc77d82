"""Classification metrics. Records are aggregated to counts before any shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pandas_udf,
    sequence,
    struct,
    try_divide,
    when,
)

from voxelgrove.functions.pairs import parse_pair_label, parse_pair_prediction
from voxelgrove.functions.rates import (
    CONFUSION_CELLS,
    confusion_aggregates,
    is_binary_label,
    log_loss,
)
from voxelgrove.operators.voting import PREDICTION_COLUMNS, vote_count
from voxelgrove.runtime import create_local_dataframe
from voxelgrove.settings import (
    BACKGROUND,
    FOREGROUND,
    MODELS,
    REPORTED_MODELS,
    SEED,
    get_prediction_column,
)

VOTE_RULES = {"any": 1, "majority": 2, "unanimous": 3}

# Scores are rounded to this many decimals for ranking, limiting each band to 100,000 distinct scores.
_SCORE_DECIMALS = 9
_BANDS_PER_UNIT = 10_000


def confusion_by(
    scored: DataFrame, by: Sequence[str], prediction_column: str = "vote"
) -> DataFrame:
    """Compute confusion counts of one prediction column for each group that has labeled records."""
    labeled = scored.where(is_binary_label(col("label")))
    return labeled.groupBy(*by).agg(
        *confusion_aggregates(col("label"), col(prediction_column))
    )


def confusion_counts(
    scored: DataFrame, predictors: Mapping[str, Column], name: str = "model"
) -> DataFrame:
    """Compute one row of confusion counts per predictor in a single pass, even for empty input."""
    return _group_by_predictor(scored, predictors, name).agg(
        *confusion_aggregates(col("label"), col("prediction"))
    )


def _group_by_predictor(
    scored: DataFrame, predictors: Mapping[str, Column], name: str
) -> GroupedData:
    """Unpivot to `(label, prediction)` rows grouped by predictor. A null padding row ensures every group exists."""
    aliases = {key: f"_prediction_{index}" for index, key in enumerate(predictors)}
    records = scored.select(
        "label", *(value.alias(aliases[key]) for key, value in predictors.items())
    )
    padded = records.unionByName(
        scored.sparkSession.range(1, numPartitions=1), allowMissingColumns=True
    )
    pairs = (
        struct(lit(key).alias(name), col(column).alias("prediction"))
        for key, column in aliases.items()
    )
    return padded.select("label", inline(array(*pairs))).groupBy(name)


def _ensemble_predictors(models: Sequence[str]) -> dict[str, Column]:
    return {model: col(get_prediction_column(model)) for model in models}


def ensemble_confusion(
    scored: DataFrame, models: Sequence[str] = REPORTED_MODELS
) -> DataFrame:
    """Compute confusion counts for each model and for the ensemble vote."""
    return confusion_counts(scored, _ensemble_predictors(models))


def update_confusion_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Update confusion counts by `model` for labeled records whose prediction changed from `before` to `after`."""
    cell_counts = zip(
        CONFUSION_CELLS,
        confusion_aggregates(col("label"), col("after")),
        confusion_aggregates(col("label"), col("before")),
    )
    delta_columns = (
        (after - before).alias(cell) for cell, after, before in cell_counts
    )
    deltas = (
        changes.where(is_binary_label(col("label")))
        .groupBy("model")
        .agg(*delta_columns)
    )
    return (
        counts.unionByName(deltas)
        .groupBy("model")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
    )


def sampled_confusion(scored: DataFrame, background_fraction: float) -> DataFrame:
    """Compute exact `tp` and `fn` per model and vote, and extrapolate `fp_estimate` from a background sample.

    `scored` must contain all records, with null predictions for background records outside the sample.
    """
    _, fp, fn, tp = confusion_aggregates(col("label"), col("prediction"))
    n_background = count_if(col("label") == BACKGROUND).alias("n_background")
    fp_estimate = F.round(fp / background_fraction).cast("bigint").alias("fp_estimate")
    return _group_by_predictor(
        scored, _ensemble_predictors(REPORTED_MODELS), "model"
    ).agg(tp, fn, n_background, fp_estimate)


def confusion_cells(counts: DataFrame) -> DataFrame:
    """Unpivot confusion counts to `(model, label, prediction, n)`, including zero-count cells."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(cell).alias("n"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return counts.select("model", inline(array(*cells)))


def vote_rule_confusion(scored: DataFrame) -> DataFrame:
    """Compute confusion counts for each model, each vote rule, and an always-background baseline."""
    rules = {model: col(get_prediction_column(model)) for model in MODELS}
    rules |= {
        rule: (vote_count() >= min_votes).cast("double")
        for rule, min_votes in VOTE_RULES.items()
    }
    return confusion_counts(
        scored, rules | {"background": lit(BACKGROUND)}, name="rule"
    )


def vote_patterns(scored: DataFrame) -> DataFrame:
    """Count records, in total and per label, for each combination of predictions."""
    label = col("label")
    counts = scored.groupBy(*PREDICTION_COLUMNS).agg(
        F.count("*").alias("n"),
        count_if(label == BACKGROUND).alias("n_background"),
        count_if(label == FOREGROUND).alias("n_foreground"),
    )
    patterns = product((BACKGROUND, FOREGROUND), repeat=len(PREDICTION_COLUMNS))
    return _with_empty_groups(counts, PREDICTION_COLUMNS, list(patterns))


def _with_empty_groups(
    sums: DataFrame, by: Sequence[str], groups: Sequence[tuple]
) -> DataFrame:
    """Add a row of zeros for each of `groups` missing from a small table of sums."""
    keys = create_local_dataframe(sums.sparkSession, groups, sums.select(*by).schema)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in sums.columns
        if name not in by
    ]
    return sums.unionByName(keys, allowMissingColumns=True).groupBy(*by).agg(*totals)


def stored_run_confusion(lines: DataFrame) -> DataFrame:
    """Compute confusion counts and `n_unreadable` per run and model from `(label,prediction)` lines."""
    label = parse_pair_label(col("line"))
    prediction = parse_pair_prediction(col("line"))
    n_unreadable = count_if(label.isNull()).alias("n_unreadable")
    return lines.groupBy("run_id", "model").agg(
        n_unreadable, *confusion_aggregates(label, prediction)
    )


def cutoff_curve(
    labeled: DataFrame, level: Column, min_cutoff: int, max_cutoff: int
) -> DataFrame:
    """Compute confusion counts of `level >= cutoff` for every integer `cutoff` in an inclusive range.

    Out-of-range levels are clamped to bound the size of the underlying histogram. Records with a null
    level are ignored.
    """
    clamped = (
        when(level < min_cutoff, min_cutoff - 1)
        .when(level > max_cutoff, max_cutoff)
        .otherwise(level)
    )
    histogram = labeled.groupBy(clamped.alias("level"), "label").count()
    buckets = histogram.agg(
        collect_list(struct("level", "label", "count")).alias("bars")
    )
    cutoffs = buckets.withColumn(
        "cutoff", explode(sequence(lit(min_cutoff), lit(max_cutoff)))
    )

    def count_outcome(label: float, prediction: float) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            is_match = (bucket.label == label) & (
                (bucket.level >= col("cutoff")) == (prediction == FOREGROUND)
            )
            return acc + when(is_match, bucket["count"]).otherwise(0)

        return aggregate("bars", lit(0).cast("bigint"), add_bucket)

    return cutoffs.select(
        "cutoff",
        *(
            count_outcome(*outcome).alias(cell)
            for cell, outcome in CONFUSION_CELLS.items()
        ),
    )


def roc_area(scored: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Compute ROC AUC per named score: the fraction of foreground-background pairs ranked correctly.

    Ties count as half. Pairs are counted from cumulative sums and never materialized. There can be as many
    distinct scores as records, so sums are computed within narrow score bands and then across bands.
    """
    entries = [
        struct(
            lit(model).alias("model"), F.round(score, _SCORE_DECIMALS).alias("score")
        )
        for model, score in scores.items()
    ]
    counts_by_score = (
        scored.select("label", inline(array(*entries)))
        .groupBy("model", "score")
        .agg(
            count_if(col("label") == FOREGROUND).alias("n_foreground"),
            count_if(col("label") == BACKGROUND).alias("n_background"),
        )
        .withColumns(
            {
                "band": floor(col("score") * _BANDS_PER_UNIT),
                "wins": col("n_foreground") / 2 * col("n_background"),
            }
        )
    )
    totals = _merge_ranks(
        _merge_ranks(counts_by_score, ["model", "band"], "score"), ["model"], "band"
    )
    totals = _with_empty_groups(totals, ["model"], [(model,) for model in scores])
    n_pairs = col("n_foreground").cast("double") * col("n_background")
    return totals.withColumn("roc_area", try_divide("wins", n_pairs)).drop("wins")


def _merge_ranks(
    partial_counts: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge ordered partial counts, adding pairs of foreground and lower-ranked background records to `wins`."""
    preceding_rows = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_background_below = coalesce(
        F.sum("n_background").over(preceding_rows), lit(0)
    ).cast("double")
    ranked = partial_counts.withColumn(
        "wins", col("wins") + col("n_foreground") * n_background_below
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_foreground", "n_background", "wins")
    )
    return ranked.groupBy(*by).agg(*sums)


def boosting_curve(staged_margins: DataFrame, n_trees: Mapping[str, int]) -> DataFrame:
    """Compute confusion counts and mean `loss` per `model` and `n_rounds` from each record's staged `margin`."""
    label, margin = col("label"), col("margin")
    sums = staged_margins.groupBy("model", "n_rounds").agg(
        *confusion_aggregates(label, (margin > 0).cast("double")),
        F.sum(log_loss(label, margin)).alias("loss"),
    )
    stages = [
        (model, stage + 1) for model, count in n_trees.items() for stage in range(count)
    ]
    sums = _with_empty_groups(sums, ["model", "n_rounds"], stages)
    return sums.withColumn(
        "loss", try_divide("loss", sum(col(cell) for cell in CONFUSION_CELLS))
    )


def bootstrap_f1(
    counts: DataFrame,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Add a bootstrap confidence interval, `f1_low` and `f1_high`, to rows of confusion counts.

    Sampling n records with replacement yields multinomial confusion counts with the observed
    proportions. Resampling the counts is therefore equivalent to resampling the records, at a fixed cost.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(cells: np.ndarray) -> np.ndarray:
        n = cells.sum()
        _, fp, fn, tp = (
            np.random.default_rng(seed).multinomial(n, cells / max(n, 1), n_resamples).T
        )
        return np.quantile(2 * tp / np.maximum(2 * tp + fp + fn, 1), quantiles)

    @pandas_udf("array<double>")
    def compute_intervals(cells: pd.Series) -> pd.Series:
        return cells.map(compute_interval)

    with_interval = counts.withColumn(
        "_interval", compute_intervals(array(*CONFUSION_CELLS))
    )
    bounds = {"f1_low": col("_interval")[0], "f1_high": col("_interval")[1]}
    return with_interval.withColumns(bounds).drop("_interval")
