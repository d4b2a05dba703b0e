"""Lasting role views against the policies applied directly."""

from __future__ import annotations

from table_checks import assert_same_rows, spark_rows

from kiln import contracts
from kiln.operators import governance, role_views
from kiln.plans import governance as jobs


def test_later_session_reads_current_tables_by_role(spark, odd):
    report = {(r.table_name, r.role): (r.visible_rows, r.masked_rows) for r in jobs.keep_role_views(spark, odd).collect()}
    assert len(report) == 56
    later = spark.newSession()
    for name, tags in jobs.VIEW_TAGS.items():
        table = spark.table(f"{role_views.DATABASE}.{name}")
        stored = [tuple(r) for r in table.collect()]
        for role in contracts.ROLES:
            seen = spark_rows(role_views.read_as(later, name, role))
            if role in ("ACCOUNTADMIN", "STRATEGIC_PLANNING_TEAM", "QUALITY_ENGINEERING_TEAM"):
                assert_same_rows(seen, spark_rows(governance.governed_read(table, tags, role)))
            masked = len(stored) if role in contracts.MASKED_ROLES and tags and name != "bronze_production" else 0
            if name != "bronze_production" or role not in contracts.MASKED_ROLES:
                assert report[name, role] == (len(seen), masked)


def test_views_follow_the_table_and_the_rules(spark, tmp_path):
    rows = [("a", 4.4999999999999996, "QUALITY"), (None, float("nan"), None), ("b", 0.0, "it's")]
    for version in (1, 2):
        df = spark.createDataFrame(rows * version, "name string, x double, dept_tag string")
        df.write.parquet(f"{tmp_path}/{version}")
        role_views.store_rules(spark, "rules_test")
        role_views.point_at(df, f"{tmp_path}/{version}", "t", "rules_test")
        if version == 1:
            role_views.publish_views(spark, "t", {"x": "HIGH"}, database="rules_test")
        report = {r.role: (r.visible_rows, r.masked_rows) for r in role_views.views_report(spark, ["t"], contracts.ROLES, "rules_test").collect()}
        assert report["ACCOUNTADMIN"] == (3 * version, 0)
        assert report["STRATEGIC_PLANNING_TEAM"] == (3 * version, version)  # NaN and 0 stay as they are
        assert report["QUALITY_ENGINEERING_TEAM"] == (version, 0)
        seen = role_views.read_as(spark, "t", "STRATEGIC_PLANNING_TEAM", "rules_test")
        assert_same_rows(spark_rows(seen), spark_rows(governance.governed_read(df, {"x": "HIGH"}, "STRATEGIC_PLANNING_TEAM")))
