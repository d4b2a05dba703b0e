"""The daily KPI trend against merging the feed anew up to each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from table_checks import assert_same_rows, spark_rows

from kiln.operators import changes, kpi
from kiln.plans.batch import silver_jobs
from kiln.plans.common import raw, staged

START = dt.datetime(2026, 1, 1)


def test_trend_equals_a_merge_per_day(spark, odd):
    silver = staged(silver_jobs(spark, odd), "trend_jobs")
    # The feed's half year in five days, of which the third has no batch.
    passed = F.timestamp_diff("SECOND", F.lit(dt.datetime(2026, 1, 5)).cast("timestamp_ntz"), F.col("_captured_at"))
    at = F.timestamp_add("SECOND", (passed / 45).cast("int"), F.lit(START).cast("timestamp_ntz"))
    feed = raw(spark, odd, "job_changes").withColumn("_captured_at", at)
    feed = staged(feed.where(F.dayofmonth("_captured_at") != 3), "trend_feed")
    first, last = feed.agg(F.to_date(F.min("_captured_at")), F.to_date(F.max("_captured_at"))).first()
    assert (last - first).days >= 3

    trend = staged(kpi.job_status_trend(changes.job_history(silver, feed)[0], first, last), "trend")
    assert trend.select("day").distinct().count() == (last - first).days + 1
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        merged = changes.merge_jobs(silver, feed.where(F.to_date("_captured_at") <= day))[0]
        assert_same_rows(spark_rows(trend.where(F.col("day") == day).drop("day")), spark_rows(kpi.job_status_summary(merged)))


def test_no_days(spark, odd):
    silver = silver_jobs(spark, odd)
    history = silver.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("valid_from", "valid_to")})
    assert kpi.job_status_trend(history, None, None).isEmpty()
