"""Profiles and frequent values by load against plain counts of all rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kiln.functions.text import render_text
from kiln.operators import load_summaries
from kiln.plans import profile as jobs

number = lambda v: v is not None and not math.isnan(float(v))
at_most = lambda values, x: sum(v <= x for v in values) / len(values)


def _check_profiles(found, rows, columns):
    loads = sorted({r.src_time for r in rows})
    assert len(found) == len(loads) * len(columns)
    for r in found:
        so_far = [x[r.column_name] for x in rows if x.src_time <= r.src_time]
        values = sorted(float(v) for v in so_far if number(v))
        assert (r.value_count, r.missing_count) == (len(values), len(so_far) - len(values))
        if not values:
            assert r.minimum is r.mean is r.p50 is r.drift is None
            continue
        assert (r.minimum, r.maximum) == (values[0], values[-1])
        assert math.isclose(r["mean"], sum(values) / len(values), rel_tol=1e-9)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            near, slack = q * len(values), 0.01 * len(values) + 1
            assert v in values and values.index(v) + 1 - slack <= near <= sum(x <= v for x in values) + slack
        own = [float(x[r.column_name]) for x in rows if x.src_time == r.src_time and number(x[r.column_name])]
        earlier = [float(x[r.column_name]) for x in rows if x.src_time < r.src_time and number(x[r.column_name])]
        if own and earlier:
            assert abs(r.drift - max(abs(at_most(own, x) - at_most(earlier, x)) for x in {*own, *earlier})) <= 0.02
        else:
            assert r.drift is None


def test_profile_of_each_load(spark, odd):
    rows = spark.read.parquet(f"{odd}/production_raw.parquet").collect()
    _check_profiles(jobs.profile_each_load(spark, odd).collect(), rows, jobs.MEASURES)


def test_loads_without_values_and_shifted_loads(spark, tmp_path):
    loads = {1: [None, float("nan")], 2: [0.0] * 300 + [1.0], 3: [float(i) for i in range(5000)], 4: [None], 5: [-7.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in loads.items() for v in vs], "src_time int, x double")
    summarize = lambda new, before: load_summaries.profile_loads(new, ["x"], "src_time", before)
    earlier = {}
    for last in (1, 3, 3, 5):  # the third call brings nothing new
        found = load_summaries.take_new_loads(rows.where(F.col("src_time") <= last), "src_time", f"{tmp_path}/x", summarize).collect()
        _check_profiles(found, [r for r in rows.collect() if r.src_time <= last], ["x"])
        now = {r.src_time: tuple(r) for r in found}
        assert earlier.items() <= now.items()
        earlier = now


def _check_frequent(found, rows, columns):
    got = {(r.src_time, r.column_name, r.value): (r.value_count, r.total_rows) for r in found}
    assert len(got) == len(found)
    for load in {r.src_time for r in rows}:
        so_far = [r for r in rows if r.src_time <= load]
        for c in columns:
            counts = Counter(r[c] for r in so_far)
            for value, n in counts.items():
                listed = got.pop((load, c, value), None)
                assert listed or n < 0.01 * len(so_far)
                if listed:
                    assert n >= 0.009 * len(so_far)
                    assert listed[1] == len(so_far) and 0 <= n - listed[0] <= 0.001 * len(so_far)
    assert not got


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_frequent_values_of_each_load(spark, folder, request):
    root = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{root}/jobs_raw.parquet")
    types = {f.name: f.dataType for f in table.schema.fields}
    texts = table.select("src_time", *[render_text(F.col(c), types[c]).alias(c) for c in jobs.JOB_PROFILE_COLUMNS])
    _check_frequent(jobs.track_frequent_values(spark, root).collect(), texts.collect(), jobs.JOB_PROFILE_COLUMNS)


def test_values_that_stop_and_return(spark):
    loads = [["a"] * 50 + ["b"] * 50, ["c"] * 900, ["c"] * 5000, ["a"] * 100 + [None] * 200]
    rows = spark.createDataFrame([(i, v) for i, vs in enumerate(loads) for v in vs], "src_time int, x string")
    counts = load_summaries.count_load_values(rows, ["x"], "src_time")
    _check_frequent(load_summaries.frequent_values(counts, "src_time").collect(), rows.collect(), ["x"])


def test_values_are_counted_a_column_at_a_time(spark):
    rows = spark.range(3000).selectExpr("0 AS src_time", "cast(id AS string) AS x", "id % 2 AS y")
    counts = load_summaries.count_load_values(rows, ["x", "y"], "src_time")
    assert "Generate" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in counts.collect()} == {(0, None, None, 3000), (0, "y", "0", 1500), (0, "y", "1", 1500)}
