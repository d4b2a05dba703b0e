"""Change feed jobs: reduce, merge, inspect and capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import contracts
from kiln.operators import changes, kpi
from kiln.plans.batch import silver_jobs, silver_production
from kiln.plans.common import publish, raw, staged


def latest_change_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One surviving job change per capture batch and job key."""
    return changes.latest_job_changes(raw(spark, root, "job_changes"))


def merge_job_changes(spark: SparkSession, root: str) -> DataFrame:
    """Silver jobs after applying the whole job change feed; stores the
    merged table and the quarantine of rejected changes."""
    merged, rejected = changes.merge_jobs(
        silver_jobs(spark, root), raw(spark, root, "job_changes"), stage=lambda df: staged(df, "job_survivors")
    )
    publish(rejected, "quarantine", "job_changes")
    return publish(merged, "silver", "jobs_merged")


def job_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each Silver job with the time span it held; stores the
    history and the quarantine of rejected changes."""
    history, rejected = changes.job_history(
        silver_jobs(spark, root), raw(spark, root, "job_changes"), stage=lambda df: staged(df, "job_history_survivors")
    )
    publish(rejected, "quarantine", "job_history_changes")
    return publish(history, "silver", "job_history")


def job_status_trend(spark: SparkSession, root: str) -> DataFrame:
    """The job status KPI at the end of every day of the change feed, as Silver
    stood once that day's capture batches were merged; stores the trend."""
    feed = raw(spark, root, "job_changes")
    history, _ = changes.job_history(silver_jobs(spark, root), feed, stage=lambda df: staged(df, "job_trend_survivors"))
    first, last = feed.agg(F.to_date(F.min("_captured_at")), F.to_date(F.max("_captured_at"))).first()
    return publish(kpi.job_status_trend(history, first, last), "gold", "job_status_trend")


def merge_production_changes(spark: SparkSession, root: str) -> DataFrame:
    """Silver production after applying the whole production change feed."""
    merged, _ = changes.merge_production(
        silver_production(spark, root), raw(spark, root, "production_changes"), stage=lambda df: staged(df, "production_survivors")
    )
    return publish(merged, "silver", "production_merged")


def inspect_pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pending rows of both change feeds by action and update flag."""
    jobs = changes.pending_summary(raw(spark, root, "job_changes"), "job_changes", "job_id")
    prod = changes.pending_summary(raw(spark, root, "production_changes"), "production_changes", "production_id")
    return jobs.unionByName(prod)


def capture_repeated_row_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes between Silver jobs before and after the merge, copies counted.
    Stores them, and checks that replaying them gives the merged table."""
    old, new = staged(silver_jobs(spark, root), "jobs_before"), merge_job_changes(spark, root)
    captured = publish(changes.capture_row_changes(old, new, "job_id"), "changes", "job_rows")
    if not changes.capture_row_changes(changes.replay_row_changes(old, captured), new, "job_id").isEmpty():
        raise RuntimeError("replaying the captured changes doesn't give the new snapshot")
    return captured


def _snapshot_changes(bronze: DataFrame, table_name: str, key: str, value_cols) -> DataFrame:
    """Changes between two snapshots of a Bronze table that keeps its files for
    three quarters of the whole landing period: one taken when that time had
    passed, and one at the end, when the oldest files had expired."""
    first, last = bronze.agg(F.min("src_time"), F.max("src_time")).first()
    quarter = (last - first) / 4 if first else None
    at = lambda time: F.lit(time).cast("timestamp_ntz")
    order = ["src_time", "src_file", "src_line"]
    old_rows = bronze.where(F.col("src_time") <= at(last - quarter)) if first else bronze
    new_rows = bronze.where(F.col("src_time") >= at(first + quarter)) if first else bronze
    old, new = (changes.latest_rows(rows, key, order, value_cols) for rows in (old_rows, new_rows))
    captured = changes.capture_changes(old, new, key, value_cols)
    return captured.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key"),
        "_action",
        "_is_update",
        F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"}).alias("row_values"),
    )


def capture_table_changes(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and delete rows that turn one snapshot of Bronze jobs and
    production into the next, by business key. ``row_values`` holds the new
    values as JSON, those of the lost row for a delete."""
    jobs = _snapshot_changes(
        raw(spark, root, "jobs_raw"), "jobs_raw", "job_id", [*contracts.JOB_COLUMNS[1:], "dept_tag"]
    )
    production = _snapshot_changes(
        raw(spark, root, "production_raw"), "production_raw", "production_id", [*contracts.PRODUCTION_COLUMNS[1:], "dept_tag"]
    )
    return jobs.unionByName(production)
