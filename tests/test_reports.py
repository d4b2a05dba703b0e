"""Reports over the stored tables, and the current version of a stored table."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kiln import contracts
from kiln.operators import governance
from kiln.plans import batch, changes, common, profile
from kiln.plans import governance as governance_jobs


def test_findings_match_the_counts(spark, odd):
    found = profile.trace_missing_and_zero_values(spark, odd).groupBy("table_name", "column_name", "finding").count().collect()
    counts = {(r[0], r[1], r[2]): r[3] for r in found}
    for r in profile.missing_counts(spark, odd).collect():
        assert counts.get(("jobs_raw", r.column_name, "missing"), 0) == r.missing_count
    for r in profile.zero_shares(spark, odd).collect():
        assert counts.get(("production_raw", r.column_name, "zero"), 0) == r.zero_count


def test_gold_report_order(spark, odd):
    rows = batch.gold_report(spark, odd).where("report = 'machine_summary' AND measure = 'operation_ratio_percent'")
    rows = rows.orderBy("position").collect()
    last = "\U0010ffff"
    key = lambda r: (r.group_1 or last, -(r.value if r.value is not None else float("inf")), r.group_2 or last)
    assert rows and rows == sorted(rows, key=key)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_shown_values_match_the_governed_view(spark, odd):
    silver = batch.silver_jobs(spark, odd)
    report = {(r.role, r.column_name): r for r in governance.shown_values(silver, contracts.SILVER_JOB_TAGS).collect()}
    assert len(report) == len(contracts.ROLES) * len(silver.columns)
    for role in ("STRATEGIC_PLANNING_TEAM", "QUALITY_MANAGEMENT_TEAM", "TEST_USER"):
        view = governance.governed_read(silver, contracts.SILVER_JOB_TAGS, role).collect()
        for c in ("machine_id", "scheduled_start_ts", "job_status"):
            row = report[role, c]
            assert row.visible_rows == len(view)
            assert row.distinct_shown == len({r[c] for r in view} - {None})


def test_shown_values_are_grouped_in_their_own_type(spark):
    rows = [("QUALITY", 0.0, "x"), ("PRODUCTION", -0.0, "x"), ("PRODUCTION", float("nan"), None), (None, 7.0, "y")]
    table = spark.createDataFrame(rows, "dept_tag string, v double, t string")
    report = governance.shown_values(table, {"v": "HIGH"})
    found = {(r.role, r.column_name): (r.visible_rows, r.altered_rows, r.distinct_shown) for r in report.collect()}
    assert found["ACCOUNTADMIN", "v"] == (4, 0, 3) and found["ACCOUNTADMIN", "t"] == (4, 0, 2)
    assert found["STRATEGIC_PLANNING_TEAM", "v"] == (4, 1, 3)
    assert found["PRODUCTION_MANAGEMENT_TEAM", "v"] == (2, 0, 2) and found["TEST_USER", "v"] == (0, 0, 0)
    assert "as string" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_role_views_cover_all_tables(spark, odd):
    report = governance_jobs.role_view_report(spark, odd).collect()
    assert len({r.table_name for r in report}) == 7
    assert spark.table("governed_machine_summary_test_user").count() == 0


def test_reader_gets_the_last_version_only(spark):
    common.publish(spark.range(3), "gold", "versions_test")
    common.publish(spark.range(5), "gold", "versions_test")
    assert common.current(spark, "gold", "versions_test").count() == 5


def test_captured_changes_hold_all_actions(spark, sf001):
    found = changes.capture_table_changes(spark, sf001).select("_action", F.col("row_values").isNull().alias("empty")).collect()
    actions = Counter(r[0] for r in found)
    assert {"INSERT", "DELETE"} <= set(actions) and not any(r.empty for r in found)
