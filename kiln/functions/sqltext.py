"""Pieces of DuckDB SQL text used by the reference queries that test the
operators (see the ``*_SQL`` constants beside each operator).

DuckDB divides decimals in double precision, so an exact "round half away
from zero to two places" of ``num / den`` is written with integer division.
"""

from __future__ import annotations


def exact_round2(num: str, den: str, scale: int) -> str:
    """SQL for ``num / den`` rounded half away from zero to 2 places.

    ``num`` is a decimal (or integer) expression with ``scale`` fraction
    digits; ``den`` is a count. Null when ``den`` is 0 or either is null.
    """
    unit = 10**scale
    return (
        f"(CASE WHEN ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"sign({num}) * ((abs({num}) * {unit})::HUGEINT * 200 + ({den})::HUGEINT * {unit}) "
        f"// (({den})::HUGEINT * {2 * unit}) / 100.0 END)"
    )


def nan_null(col: str) -> str:
    """SQL turning a NaN double into null."""
    return f"(CASE WHEN lower(CAST({col} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {col} END)"
