"""Threshold bucketing, e.g. a track's duration into low / medium / high."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_bucket(col: Column | str, thresholds: Sequence[float], labels: Sequence[str],
                     null_label: str | None = None) -> Column:
    """Label ``col`` by the first threshold it is strictly below.

    ``labels`` has one more entry than ``thresholds``: the last label is for
    values at or above the last threshold.  A NULL value takes ``null_label``
    when given, else the last label (the silver track recipe labels an unknown
    duration ``high``).
    """
    if len(labels) != len(thresholds) + 1:
        raise ValueError("need exactly one more label than thresholds")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for limit, label in zip(thresholds, labels):
        cond = c < F.lit(limit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if null_label is not None:
        expr = expr.when(c.isNull(), F.lit(null_label))
    return expr.otherwise(F.lit(labels[-1]))


# Duration flag of the silver track recipe: below 150 s is low, below 300 s medium, else high.
DURATION_THRESHOLDS = (150, 300)
DURATION_LABELS = ("low", "medium", "high")


def duration_flag(col: Column | str = "duration_sec") -> Column:
    return threshold_bucket(col, DURATION_THRESHOLDS, DURATION_LABELS)
