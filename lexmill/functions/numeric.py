"""Deterministic arithmetic that is independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000

_COARSE_GRID = 2.0**20
_FINE_GRID = 2.0**54


def to_millionths(score: Column) -> Column:
    """Round a score to six decimal places and return it as an integer number of millionths.

    Scores are compared in this form so that floating-point error does not break ties.
    """
    return F.floor(score * MILLION + 0.5)


def ranking_order(score_col: str, tie_breaker_col: str) -> list[Column]:
    """Return the ranking sort keys: score (six decimal places) descending, then a unique key."""
    return [to_millionths(F.col(score_col)).desc(), F.col(tie_breaker_col).asc()]


def stable_sum(value: Column) -> Column:
    """Return an aggregate sum that is bitwise reproducible regardless of row order.

    Each value is split into a coarse and a fine part on fixed binary grids, where additions are
    exact for groups of up to a million rows. Larger groups are subject to floating-point rounding.
    """
    coarse = F.rint(value * _COARSE_GRID) / _COARSE_GRID
    fine = F.rint((value - coarse) * _FINE_GRID) / _FINE_GRID
    return F.sum(coarse) + F.sum(fine)


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
