"""Grading expressions: value ranges and flags to labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln import contracts


def bucket_ranges(
    col: Column,
    ranges: Sequence[tuple[float, float, str]] = contracts.BATCH_LEVEL_RANGES,
    default: str = contracts.BATCH_LEVEL_DEFAULT,
) -> Column:
    """Label of the first inclusive ``(low, high, label)`` range holding the
    value; ``default`` for anything else, null included."""
    expr = None
    for low, high, label in ranges:
        cond = col.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def bucket_thresholds(
    col: Column,
    cuts: Sequence[float] = contracts.MERGE_LEVEL_CUTS,
    labels: Sequence[str] = contracts.MERGE_LEVEL_LABELS,
) -> Column:
    """Label of the first cut the value is below, else the last label.

    ``labels`` has one more entry than ``cuts``. Null stays null.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("labels must have one more entry than cuts")
    expr = None
    for cut, label in zip(cuts, labels):
        cond = col < cut
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(col.isNotNull(), F.lit(labels[-1]))


def label_flag(
    col: Column,
    low: str = contracts.DEFECT_LOW,
    high: str = contracts.DEFECT_HIGH,
    undefined: str = contracts.DEFECT_UNDEFINED,
) -> Column:
    """False (or 0) to ``low``, true (or 1) to ``high``, null to ``undefined``."""
    flag = col.cast("boolean")
    return F.when(~flag, F.lit(low)).when(flag, F.lit(high)).otherwise(F.lit(undefined))


def level_sort_key(col: Column, order: Sequence[str] = contracts.LEVEL_ORDER) -> Column:
    """Position of a label in ``order``; null for other labels (sort last)."""
    expr = None
    for i, label in enumerate(order):
        cond = col == label
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
