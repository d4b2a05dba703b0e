"""Governed reads and row policy audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import contracts
from kiln.operators import governance, kpi, role_views
from kiln.plans import batch
from kiln.plans.batch import silver_jobs, silver_production
from kiln.plans.changes import merge_job_changes, merge_production_changes
from kiln.plans.common import current_path, publish, raw, staged
from kiln.session import apply_runtime_conf, fresh_dir, materialize
from kiln.sources.tables import table_path


def publish_role_views(df: DataFrame, tags, name: str) -> None:
    """Register one governed view per role, ``governed_<name>_<role>``.

    Views are lazy: each is a filter and projection over the table that
    runs when a role queries it, with the role folded in as a constant.
    """
    for role in contracts.ROLES:
        governance.governed_read(df, tags, role).createOrReplaceTempView(f"governed_{name}_{role.lower()}")


def governed_read_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Silver jobs as every role sees it, with a ``role`` column."""
    silver = governance.tag_columns(silver_jobs(spark, root), contracts.SILVER_JOB_TAGS)
    publish_role_views(silver, contracts.SILVER_JOB_TAGS, "silver_jobs")
    return governance.governed_read_all_roles(silver, contracts.SILVER_JOB_TAGS)


def governed_read_production(spark: SparkSession, root: str) -> DataFrame:
    """Silver production as every role sees it, with a ``role`` column."""
    silver = governance.tag_columns(silver_production(spark, root), contracts.SILVER_PRODUCTION_TAGS)
    publish_role_views(silver, contracts.SILVER_PRODUCTION_TAGS, "silver_production")
    return governance.governed_read_all_roles(silver, contracts.SILVER_PRODUCTION_TAGS)


def role_row_visibility(spark: SparkSession, root: str) -> DataFrame:
    """Rows each role can see of Bronze and Silver jobs and production."""
    tables = [
        ("bronze_jobs", raw(spark, root, "jobs_raw")),
        ("silver_jobs", silver_jobs(spark, root)),
        ("bronze_production", raw(spark, root, "production_raw")),
        ("silver_production", silver_production(spark, root)),
    ]
    out = None
    for name, df in tables:
        part = governance.role_visibility(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def role_view_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the Bronze, Silver and Gold tables as each role sees them, and
    report per role and column how much is shown and altered."""
    jobs, production = silver_jobs(spark, root), silver_production(spark, root)
    gold = {
        "job_status_summary": kpi.job_status_summary(jobs),
        "machine_summary": kpi.machine_summary(jobs),
        "operation_summary": kpi.operation_summary(production),
    }
    tables = {
        "bronze_jobs": (raw(spark, root, "jobs_raw"), contracts.BRONZE_JOB_TAGS),
        "bronze_production": (raw(spark, root, "production_raw"), contracts.BRONZE_PRODUCTION_TAGS),
        "silver_jobs": (jobs, contracts.SILVER_JOB_TAGS),
        "silver_production": (production, contracts.SILVER_PRODUCTION_TAGS),
        **{name: (df.withColumn("dept_tag", F.lit(contracts.GOLD_DEPT)), {}) for name, df in gold.items()},
    }
    out = None
    for name, (df, tags) in tables.items():
        publish_role_views(governance.tag_columns(df, tags), tags, name)
        # The report reads a table several times; Gold is computed once for that.
        report = governance.shown_values(staged(df, name) if name in gold else df, tags).select("role", F.lit(name).alias("table_name"), "column_name", "visible_rows", "altered_rows", "distinct_shown")
        out = report if out is None else out.unionByName(report)
    return out


VIEW_TAGS = {
    "bronze_jobs": contracts.BRONZE_JOB_TAGS,
    "bronze_production": contracts.BRONZE_PRODUCTION_TAGS,
    "silver_jobs": contracts.SILVER_JOB_TAGS,
    "silver_production": contracts.SILVER_PRODUCTION_TAGS,
    "job_status_summary": {},
    "machine_summary": {},
    "operation_summary": {},
}


def show_current_gold(jobs: DataFrame, production: DataFrame) -> None:
    """Compute the Gold tables of these Silver tables and let the role views show them."""
    gold = {
        "job_status_summary": kpi.job_status_summary(jobs),
        "machine_summary": kpi.machine_summary(jobs),
        "operation_summary": kpi.operation_summary(production),
    }
    for name, df in gold.items():
        table = publish(df, "gold", name)
        role_views.point_at(table, current_path(df.sparkSession, "gold", name), name, dept=contracts.GOLD_DEPT)


def keep_role_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish lasting views of all tables for every role, bring Silver and Gold up to
    date by the change feeds, and report what a later session reads through the views."""
    role_views.store_rules(spark)
    for name, table in (("bronze_jobs", "jobs_raw"), ("bronze_production", "production_raw")):
        role_views.point_at(raw(spark, root, table), table_path(root, table), name)
    jobs, production = batch.clean_jobs_silver(spark, root), batch.clean_production_silver(spark, root)
    role_views.point_at(jobs, current_path(spark, "silver", "jobs"), "silver_jobs")
    role_views.point_at(production, current_path(spark, "silver", "production"), "silver_production")
    show_current_gold(jobs, production)
    for name, tags in VIEW_TAGS.items():
        role_views.publish_views(spark, name, tags)

    jobs, production = merge_job_changes(spark, root), merge_production_changes(spark, root)
    role_views.point_at(jobs, current_path(spark, "silver", "jobs_merged"), "silver_jobs")
    role_views.point_at(production, current_path(spark, "silver", "production_merged"), "silver_production")
    show_current_gold(jobs, production)

    later = spark.newSession()
    apply_runtime_conf(later)
    path = fresh_dir(spark, "role-view-report")
    materialize(role_views.views_report(later, list(VIEW_TAGS), contracts.ROLES), path)
    return spark.read.parquet(path)
