"""Machine load per day against a minute-by-minute count of made-up jobs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from kiln.operators.machine_load import machine_daily_load

START = dt.datetime(1969, 12, 30, 22)
MINUTE = dt.timedelta(minutes=1)


def test_load_equals_a_count_of_minutes(spark):
    # (machine, job, first minute, last minute); jobs repeat, touch, nest and pass midnight
    spans = [("A", f"J{i % 7}", i * 97 % 3000, i * 97 % 3000 + i * 31 % 400) for i in range(60)]
    spans += [("B", "J1", 0, 120), ("B", "J1", 0, 120), ("B", "J2", 120, 4000), ("C", "J3", 50, 50), ("D", "J4", None, 9)]
    at = lambda m: None if m is None else START + m * MINUTE
    rows = [(m, j, at(a), at(b)) for m, j, a, b in spans]
    table = spark.createDataFrame(rows, "machine_id string, job_id string, actual_start_ts timestamp_ntz, actual_end_ts timestamp_ntz")

    jobs = defaultdict(lambda: defaultdict(set))
    for machine, job, a, b in spans:
        for minute in range(a or 0, b if a is not None else 0):
            time = at(minute)
            jobs[machine, time.date()][time].add(job)
    expected = {}
    for key, by_time in jobs.items():
        peak = max(map(len, by_time.values()))
        first = min(t for t, found in by_time.items() if len(found) == peak)
        expected[key] = (len(set().union(*by_time.values())), float(len(by_time)), peak, first)

    found = machine_daily_load(table).collect()
    assert {(r.machine_id, r.day): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
    assert machine_daily_load(table.where(F.lit(False))).count() == 0
