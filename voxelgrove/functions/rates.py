"""Confusion matrix counts and derived metrics, with foreground as the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, exp, expr, greatest, lit, log1p

from voxelgrove.settings import BACKGROUND, FOREGROUND

# Confusion matrix cell -> (true label, prediction).
CONFUSION_CELLS = {
    "tn": (BACKGROUND, BACKGROUND),
    "fp": (BACKGROUND, FOREGROUND),
    "fn": (FOREGROUND, BACKGROUND),
    "tp": (FOREGROUND, FOREGROUND),
}

_METRIC_EXPRESSIONS = {
    "n": "tn + fp + fn + tp",
    "n_foreground": "fn + tp",
    "n_correct": "tn + tp",
    "accuracy": "try_divide(tn + tp, tn + fp + fn + tp)",
    "error_rate": "try_divide(fp + fn, tn + fp + fn + tp)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}


def is_binary_label(value: Column) -> Column:
    """Check whether a label or prediction is 0 or 1."""
    return value.isin(BACKGROUND, FOREGROUND)


def confusion_aggregates(label: Column, prediction: Column) -> list[Column]:
    """Build the `tn`, `fp`, `fn` and `tp` aggregates, ignoring rows with a non-binary label or prediction."""
    return [
        count_if((label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def metric_columns(*names: str) -> list[Column]:
    """Compute the named metrics from the four confusion columns. A rate is null when its denominator is 0."""
    return [expr(_METRIC_EXPRESSIONS[name]).alias(name) for name in names]


def log_loss(label: Column, margin: Column) -> Column:
    """Compute the boosting log loss, `2 ln(1 + exp(-2 y margin))`, in a form that avoids overflow."""
    exponent = -2 * (2 * label - 1) * margin
    return 2 * (greatest(exponent, lit(0.0)) + log1p(exp(-F.abs(exponent))))
