"""Tests for classification metrics, compared with naive reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import get_data_dir
from tests.support import create_df, collect_sorted
from voxelgrove.functions.rates import metric_columns
from voxelgrove.operators import metrics
from voxelgrove.queries import predictions as prediction_queries

COUNTS_SCHEMA = "model string, tn bigint, fp bigint, fn bigint, tp bigint"


def test_confusion_counts_have_labels_as_rows(spark):
    pairs = (
        [(0.0, 0.0)] * 5
        + [(0.0, 1.0)]
        + [(1.0, 0.0)] * 2
        + [(1.0, 1.0)] * 3
        + [(2.0, 1.0), (None, 0.0)]
    )
    scored_df = create_df(spark, pairs, "label double, guess double")
    counts_df = metrics.confusion_counts(
        scored_df, {"guess": col("guess"), "never": lit(0.0)}
    )
    assert collect_sorted(
        counts_df.select("*", *metric_columns("accuracy", "precision", "recall", "f1"))
    ) == [
        ("guess", 5, 1, 2, 3, 8 / 11, 3 / 4, 3 / 5, 6 / 9),
        ("never", 6, 0, 5, 0, 6 / 11, None, 0.0, 0.0),
    ]
    assert collect_sorted(
        metrics.confusion_cells(counts_df).filter("model = 'never'"),
        "label",
        "prediction",
        "n",
    ) == [
        (0.0, 0.0, 6),
        (0.0, 1.0, 0),
        (1.0, 0.0, 5),
        (1.0, 1.0, 0),
    ]


def test_cutoff_curve_counts_out_of_range_levels(spark):
    rng = random.Random(4)
    rows = [
        (float(rng.random() < 0.3), rng.choice([None, -50, 0, 1, 2, 3, 6, 7, 900]))
        for _ in range(400)
    ]
    curve_df = metrics.cutoff_curve(
        create_df(spark, rows, "label double, level int"), col("level"), 1, 6
    )
    non_null_rows = [(label, level) for label, level in rows if level is not None]
    assert collect_sorted(curve_df) == [
        (
            cutoff,
            *(
                sum(
                    (label, level >= cutoff) == (a, b) for label, level in non_null_rows
                )
                for a in (0, 1)
                for b in (0, 1)
            ),
        )
        for cutoff in range(1, 7)
    ]


def test_roc_auc_equals_fraction_of_concordant_pairs(spark):
    rng = np.random.default_rng(6)
    labels = (rng.random(900) < 0.2).astype(float)
    scores = {
        "tied": np.round(labels + rng.normal(size=900)),
        "crowded": np.round((labels + rng.normal(size=900)) * 1e-4, 8),
        "constant": np.full(900, 0.25) + rng.random(900) * 1e-12,
    }
    rows = np.column_stack([labels, *scores.values()]).tolist()
    scored_df = create_df(
        spark, rows, "label double, tied double, crowded double, constant double"
    )
    auc_rows = metrics.roc_area(
        scored_df, {name: col(name) for name in scores}
    ).collect()
    assert len(auc_rows) == 3
    for row in auc_rows:
        model_scores = np.round(scores[row.model], 9)
        signs = np.sign(model_scores[labels == 1][:, None] - model_scores[labels == 0])
        assert (row.n_foreground, row.n_background) == signs.shape
        assert row.roc_area == pytest.approx((signs.mean() + 1) / 2, rel=1e-12)
    assert (
        metrics.roc_area(scored_df.filter("label = 0"), {"tied": col("tied")})
        .first()
        .roc_area
        is None
    )


def test_loss_stays_finite_for_extreme_margins(spark):
    margins = [("BT1", 1, 0.0, 1000.0), ("BT1", 1, 1.0, 1000.0)]
    margins_df = create_df(
        spark, margins, "model string, n_rounds int, label double, margin double"
    )
    expected = [("BT1", 1, 0, 1, 0, 1, 2000.0), ("BT1", 2, 0, 0, 0, 0, None)]
    assert collect_sorted(metrics.boosting_curve(margins_df, {"BT1": 2})) == expected


def test_bootstrap_f1_matches_record_level_resampling(spark):
    counts_by_model = {
        "few": (900, 4, 7, 12),
        "many": (2000, 150, 90, 400),
        "none": (50, 0, 0, 0),
        "empty": (0, 0, 0, 0),
    }
    intervals_df = metrics.bootstrap_f1(
        create_df(
            spark,
            [(name, *counts) for name, counts in counts_by_model.items()],
            COUNTS_SCHEMA,
        )
    )
    rng = np.random.default_rng(8)
    for row in intervals_df.collect():
        records = np.repeat(np.arange(4), counts_by_model[row.model])
        _, fp, fn, tp = np.array(
            [
                np.bincount(rng.choice(records, len(records)), minlength=4)
                for _ in range(8000)
            ]
        ).T
        f1 = 2 * tp / np.maximum(2 * tp + fp + fn, 1)
        assert np.quantile(f1, 0.005) <= row.f1_low <= np.quantile(f1, 0.06)
        assert np.quantile(f1, 0.94) <= row.f1_high <= np.quantile(f1, 0.995)


def test_bootstrap_intervals_contain_f1_of_stored_predictions(spark):
    data_dir = get_data_dir("sf0.01")
    f1_by_rule = dict(
        collect_sorted(
            prediction_queries.compare_vote_rules(spark, data_dir), "rule", "f1"
        )
    )
    intervals = prediction_queries.bootstrap_metric_intervals(spark, data_dir).collect()
    assert {row.model for row in intervals} == {"RF1", "BT1", "BT2", "VOTE"}
    for row in intervals:
        assert (
            row.f1 - 0.1
            < row.f1_low
            < row.f1
            == f1_by_rule.get(row.model, f1_by_rule["unanimous"])
            < row.f1_high
            < row.f1 + 0.1
        )
