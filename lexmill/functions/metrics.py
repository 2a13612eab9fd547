"""Confusion matrix counts and derived classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOMES = ("tp", "fp", "tn", "fn")


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Count ``tp``, ``fp``, ``tn`` and ``fn``, ignoring rows where either input is null."""
    return [
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(~actual & ~predicted).alias("tn"),
        F.count_if(actual & ~predicted).alias("fn"),
    ]


def ratios(*names: str) -> list[Column]:
    """Return the named metrics (default: ``accuracy``, ``precision``, ``recall`` and ``f1``).

    Requires the columns produced by :func:`confusion_counts`. Undefined metrics are null.
    """
    tp, fp, tn, fn = map(F.col, OUTCOMES)
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    metrics = {
        "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
        "precision": precision,
        "recall": recall,
        "f1": F.try_divide(2 * precision * recall, precision + recall),
    }
    return [metrics[name].alias(name) for name in names or metrics]
