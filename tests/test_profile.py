"""Profiling jobs against their reference SQL, plus hand-made edge cases
and brute-force checks of the approximate and text-driven jobs."""

from __future__ import annotations

import math

import pytest
from table_checks import assert_same_rows, data_dir, duck_rows, spark_rows
from pyspark.sql import functions as F

from kiln.operators import profile, types
from kiln.plans import profile as jobs

PAIRS = [
    ("column_info", jobs.COLUMN_INFO_SQL),
    ("distinct_counts", jobs.DISTINCT_COUNTS_SQL),
    ("key_candidates", jobs.KEY_CANDIDATES_SQL),
    ("inspect_categoricals", jobs.INSPECT_CATEGORICALS_SQL),
    ("describe_numeric", jobs.DESCRIBE_NUMERIC_SQL),
    ("describe_all", jobs.DESCRIBE_ALL_SQL),
    ("defect_class_balance", jobs.DEFECT_CLASS_BALANCE_SQL),
    ("status_category_counts", jobs.STATUS_CATEGORY_COUNTS_SQL),
    ("status_category_crosstab", jobs.STATUS_CATEGORY_CROSSTAB_SQL),
    ("missing_counts", jobs.MISSING_COUNTS_SQL),
    ("missingness_by_status", jobs.MISSINGNESS_BY_STATUS_SQL),
    ("zero_shares", jobs.ZERO_SHARES_SQL),
    ("range_violations", jobs.RANGE_VIOLATIONS_SQL),
    ("box_stats", jobs.BOX_STATS_SQL),
    ("defect_class_mean_difference", jobs.DEFECT_CLASS_MEAN_DIFFERENCE_SQL),
    ("duplicate_rows", jobs.DUPLICATE_ROWS_SQL),
    ("correlation_matrix", jobs.CORRELATION_MATRIX_SQL),
    ("defect_target_correlation", jobs.DEFECT_TARGET_CORRELATION_SQL),
    ("distinct_preview", jobs.DISTINCT_PREVIEW_SQL),
    ("value_preview", jobs.VALUE_PREVIEW_SQL),
    ("profile_table", jobs.PROFILE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, folder, name, sql):
    root = data_dir(folder)
    got = spark_rows(getattr(jobs, name)(spark, root))
    assert_same_rows(got, duck_rows(root, sql), tol=1e-7)


def test_histograms_cover_all_values(spark, odd):
    hist = jobs.histograms(spark, odd).collect()
    desc = {r.column_name: r for r in jobs.describe_numeric(spark, odd).collect()}
    by_col = {}
    for r in hist:
        by_col.setdefault(r.column_name, []).append(r)
    for col, rows in by_col.items():
        rows.sort(key=lambda r: r.bin)
        assert sum(r["count"] for r in rows) == desc[col]["count"]
        assert rows[0].bin_low == desc[col].min and rows[-1].bin_high == desc[col].max
        assert [r.bin for r in rows] == list(range(1, len(rows) + 1)) and len(rows) in (1, 10)


def test_histogram_edges_brute_force(spark):
    values = [0.0, 0.1, 0.2, 0.3, 0.7, 1.0, 1.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.bin: r["count"] for r in profile.histograms(df, ["x"]).collect()}
    expected = {b: 0 for b in range(1, 11)}
    for v in values:
        if v is None or math.isnan(v):
            continue
        b = min(int((v - 0.0) / 0.1) + 1, 10)
        while b > 1 and v < (b - 1) * 0.1:
            b -= 1
        while b < 10 and v >= b * 0.1:
            b += 1
        expected[b] += 1
    assert got == expected


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None), (5.0, None)], "c double, e double")
    hist = profile.histograms(df, ["c", "e"]).collect()
    assert [(r.column_name, r.bin, r.bin_low, r.bin_high, r["count"]) for r in hist] == [("c", 1, 5.0, 5.0, 3)]
    corr = {(r.column_a, r.column_b): r.correlation for r in profile.correlation_matrix(df, ["c", "e"]).collect()}
    assert corr == {("c", "c"): None, ("c", "e"): None, ("e", "c"): None, ("e", "e"): None}


def test_approx_distinct_within_bound(spark, sf001):
    approx = {r.column_name: r.approx_distinct for r in jobs.approx_distinct_counts(spark, sf001).collect()}
    exact = {
        r.column_name: r.distinct_count
        for r in jobs.distinct_counts(spark, sf001).where(F.col("table_name") == "jobs_raw").collect()
    }
    assert set(approx) == set(exact)
    for c, n in exact.items():
        if n <= 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c


def test_approx_quantiles_rank_bound(spark, sf001):
    rows = jobs.approx_quantiles(spark, sf001).collect()
    prod = spark.read.parquet(f"{sf001}/production_raw.parquet")
    assert len(rows) == 16 * 5
    for r in rows[:20]:
        vals = sorted(
            float(x[0]) for x in prod.select(r.column_name).collect()
            if x[0] is not None and not (isinstance(x[0], float) and math.isnan(x[0]))
        )
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks, (r.column_name, r.value)
        target = r.quantile * n
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _types_brute_force(values):
    import re

    vals = [v for v in values if v not in (None, "")]
    if not vals:
        return "VARCHAR(1)"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals):
        return "NUMBER(38,0)"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "FLOAT"
    if all(v.lower() in ("true", "false") for v in vals):
        return "BOOLEAN"
    return f"VARCHAR({max(len(v) for v in vals)})"


def test_recommend_types_rules(spark):
    cols = {
        "a": ["1", "-2", None, ""],
        "b": ["1", "2.5", "1e3"],
        "c": ["True", "false"],
        "d": ["2026-01-01 10:00:00", "2026-02-28 23:59:59.5"],
        "e": ["2026-02-30 10:00:00", "x"],
        "f": [None, ""],
    }
    n = max(len(v) for v in cols.values())
    rows = [tuple(cols[c][i] if i < len(cols[c]) else None for c in cols) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.column_name: r.recommended_type for r in types.recommend_types(df, list(cols)).collect()}
    assert got["d"] == "TIMESTAMP_NTZ"
    for c in ("a", "b", "c", "e", "f"):
        assert got[c] == _types_brute_force(cols[c]), c


def test_type_mismatch_families(spark, sf001):
    rows = {r.column_name: r for r in jobs.type_mismatches(spark, sf001).collect()}
    assert len(rows) == 13
    assert rows["Job_ID"].contract_type == "VARCHAR(10)"
    assert not rows["Material_Used"].type_differs or rows["Material_Used"].recommended_type.startswith("VARCHAR")


def test_exact_quantiles_brute_force(spark):
    import numpy as np

    # A hot value holding a third of the rows, ties, a one-value group, nulls.
    rows = [("a", 7.0)] * 300 + [("a", float(i % 97)) for i in range(600)] + [("b", 3.5), ("c", None)]
    long = spark.createDataFrame(rows, "column_name string, value double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.column_name: r.q for r in profile.exact_quantiles(long, ["column_name"], qs, partitions=7).collect()}
    assert set(got) == {"a", "b"}
    for name in ("a", "b"):
        vals = np.array([v for c, v in rows if c == name and v is not None])
        expected = np.quantile(vals, qs, method="linear")
        assert np.allclose(got[name], expected, rtol=1e-12, atol=1e-12), name
