"""Comparing two versions of a table (for example a stored Gold table and its
maintained twin): by key, or by whole rows where there is none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed between ``old`` and ``new``.

    Rows match on ``keys`` with null equal to null. A key present on both
    sides is 'changed' when any other column differs (null equal to null,
    values otherwise compared exactly). Returns the keys, ``change`` and
    ``old_<c>``/``new_<c>`` for every other column. One full outer join.
    """
    measures = [c for c in old.columns if c not in keys]
    o = old.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(c).alias(f"old_{c}") for c in measures], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(k).alias(f"_j{i}") for i, k in enumerate(keys)], *[F.col(c).alias(f"new_{c}") for c in measures], F.lit(True).alias("_in_new"))
    cond = None
    for i in range(len(keys)):
        c = o[f"_k{i}"].eqNullSafe(n[f"_j{i}"])
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full")
    differs = None
    for c in measures:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    out = joined.withColumn("change", change).where(F.col("change").isNotNull())
    key_cols = [F.coalesce(F.col(f"_k{i}"), F.col(f"_j{i}")).alias(k) for i, k in enumerate(keys)]
    paired = [col for c in measures for col in (F.col(f"old_{c}"), F.col(f"new_{c}"))]
    return out.select(*key_cols, "change", *paired)


def count_row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``removed_rows`` that only ``old`` holds and ``added_rows`` that only
    ``new`` does, copies counted. Null equals null and NaN equals NaN.

    Rows that both tables share may be left out of both beforehand."""
    sides = new.select("*", F.lit(1).alias("_side")).unionByName(old.select("*", F.lit(-1).alias("_side")))
    surplus = sides.groupBy(*old.columns).agg(F.sum("_side").alias("_more"))
    total = lambda c: F.coalesce(F.sum(F.greatest(c, F.lit(0))), F.lit(0)).cast("long")
    return surplus.agg(total(-F.col("_more")).alias("removed_rows"), total(F.col("_more")).alias("added_rows"))
