"""Batch jobs: landing files to Bronze, Silver and Gold.

Every job takes the session and the folder holding the raw tables, and
returns a DataFrame. Jobs that own a stored table write it (replacing the
previous version) under the shared warehouse and return what they wrote.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import contracts
from kiln.functions.grading import level_sort_key
from kiln.operators import clean, kpi, machine_load
from kiln.plans.common import publish, raw, staged, staged_by
from kiln.sources import inferred, landing, table_designs


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under both landing folders: latest version and line count."""
    return landing.list_landing_files(raw(spark, root, "landing_lines"))


def _staged_load(lines: DataFrame, stage: str, pattern: str, fields, dept: str, name: str):
    """(Bronze rows, rejected lines, per-file audit) of one landing folder.

    The chosen file versions are split and typed once into a staging table;
    the three outputs are cheap projections of it."""
    chosen = landing.read_versions(lines, landing.earliest_versions(lines, stage, pattern))
    typed = staged(landing.type_lines(chosen, fields), f"{name}_lines")
    loaded, rejected = landing.split_loaded(typed, fields, dept)
    return loaded, rejected, landing.load_audit(chosen, typed)


def _staged_jobs(lines: DataFrame, name: str = "jobs"):
    return _staged_load(
        lines, contracts.JOB_STAGE, contracts.JOB_PATH_PATTERN, contracts.JOB_FIELDS, contracts.JOB_DEPT, name
    )


def _staged_production(lines: DataFrame, name: str = "production"):
    return _staged_load(
        lines,
        contracts.PRODUCTION_STAGE,
        contracts.PRODUCTION_PATH_PATTERN,
        contracts.PRODUCTION_FIELDS,
        contracts.PRODUCTION_DEPT,
        name,
    )


def _load_folder(spark: SparkSession, root: str, load, name: str) -> DataFrame:
    """Write the quarantine, the per-file counts and the Bronze rows of one
    landing folder; return the Bronze rows."""
    loaded, rejected, audit = load(raw(spark, root, "landing_lines"))
    publish(rejected, "quarantine", f"{name}_lines")
    publish(audit, "audit", f"{name}_files")
    return publish(loaded, "bronze", name)


def load_jobs_landing(spark: SparkSession, root: str) -> DataFrame:
    """Typed Bronze jobs from the hybrid landing folder (``.csv`` in any
    case, any subfolder, first version of each path).

    Writes the Bronze table, the quarantine of rejected lines with their
    reasons and the per-file row counts; returns the Bronze rows.
    """
    return _load_folder(spark, root, _staged_jobs, "jobs")


def load_production_landing(spark: SparkSession, root: str) -> DataFrame:
    """Typed Bronze production from the ingest subfolder of the defect landing folder."""
    return _load_folder(spark, root, _staged_production, "production")


def landing_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded landing file: data lines, loaded rows and rejected lines."""
    lines = raw(spark, root, "landing_lines")
    jobs = landing.load_jobs(lines)[2]
    production = landing.load_production(lines)[2]
    return jobs.unionByName(production)


def landing_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per landing folder and reason code: rejected lines and the files they
    come from, over the file versions the two landing loads read."""
    lines = raw(spark, root, "landing_lines")
    rejected = landing.load_jobs(lines)[1].unionByName(landing.load_production(lines)[1])
    return (
        rejected.select("stage", "path", F.explode("reasons").alias("reason"))
        .groupBy("stage", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_lines"), F.count_distinct("path").alias("files"))
    )


def find_stale_loads(spark: SparkSession, root: str) -> DataFrame:
    """Files rewritten after their one load, with the rows that Bronze lacks or
    still holds because of it."""
    lines = raw(spark, root, "landing_lines")
    jobs = landing.stale_loads(lines, contracts.JOB_STAGE, contracts.JOB_PATH_PATTERN, contracts.JOB_FIELDS)
    production = landing.stale_loads(
        lines, contracts.PRODUCTION_STAGE, contracts.PRODUCTION_PATH_PATTERN, contracts.PRODUCTION_FIELDS
    )
    return jobs.unionByName(production)


def infer_file_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of every CSV file in its latest version, read from the
    files themselves; stores their rows under these names and types."""
    lines = raw(spark, root, "landing_lines")
    files = staged(inferred.split_files(lines), "inferred_lines")
    schemas = publish(inferred.file_schemas(files), "audit", "inferred_schemas")
    publish(inferred.typed_rows(files, schemas), "bronze", "inferred_rows")
    return schemas


def design_landing_tables(spark: SparkSession, root: str) -> DataFrame:
    """Designs for the tables that undescribed CSV files could become, one row per
    column. Stores each table with the types of its design, and a numbered key
    where no column could be one."""
    files = staged(inferred.split_files(raw(spark, root, "landing_lines")), "design_lines")
    datasets = staged(table_designs.find_datasets(files), "designed_files")
    folder = lambda path: F.sha2(F.concat_ws("\n", "stage", path), 256)
    rows = table_designs.dataset_rows(files, datasets).withColumn("folder", folder("dataset"))
    rows = staged_by(rows, "designed_rows", "folder")
    designs = publish(table_designs.design_tables(datasets, rows), "audit", "table_designs")
    # One write per table, since each has columns of its own. It reads that table's
    # folder of rows only.
    tables = defaultdict(list)
    for column in designs.withColumn("folder", folder("path")).orderBy("position").collect():
        tables[column.folder].append(column)
    for name, columns in tables.items():
        table = table_designs.designed_table(rows.where(F.col("folder") == name), columns)
        publish(table, "bronze", table_designs.table_name(columns[0].stage, columns[0].path))
    return designs


def validate_jobs_contract(spark: SparkSession, root: str) -> DataFrame:
    """Bronze job rows failing the Silver contract, with all their reasons."""
    return clean.validate_jobs(raw(spark, root, "jobs_raw"))


def silver_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Silver jobs computed from the raw Bronze jobs (not stored)."""
    return clean.clean_jobs(raw(spark, root, "jobs_raw"))[0]


def silver_production(spark: SparkSession, root: str) -> DataFrame:
    """Silver production computed from the raw Bronze production (not stored)."""
    return clean.clean_production(raw(spark, root, "production_raw"))[0]


def clean_jobs_silver(spark: SparkSession, root: str) -> DataFrame:
    """Store Silver jobs and the quarantine of rows failing the contract."""
    silver, rejected = clean.clean_jobs(raw(spark, root, "jobs_raw"))
    publish(rejected, "quarantine", "jobs_rows")
    return publish(silver, "silver", "jobs")


def clean_production_silver(spark: SparkSession, root: str) -> DataFrame:
    """Store Silver production and the quarantine of rows without a key."""
    silver, rejected = clean.clean_production(raw(spark, root, "production_raw"))
    publish(rejected, "quarantine", "production_rows")
    return publish(silver, "silver", "production")


def job_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold job status KPI over Silver jobs, stored and returned."""
    return publish(kpi.job_status_summary(silver_jobs(spark, root)), "gold", "job_status_summary")


def machine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold machine KPI over Silver jobs, stored and returned."""
    return publish(kpi.machine_summary(silver_jobs(spark, root)), "gold", "machine_summary")


def machine_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Busy time and peak of every machine and day over Silver jobs, stored and returned."""
    return publish(machine_load.machine_daily_load(silver_jobs(spark, root)), "gold", "machine_daily_load")


def operation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold operation KPI over Silver production, stored and returned."""
    return publish(kpi.operation_summary(silver_production(spark, root)), "gold", "operation_summary")


def gold_report(spark: SparkSession, root: str) -> DataFrame:
    """The three Gold tables in their report order as one long table."""
    up = lambda c: F.col(c).asc_nulls_last()
    down = lambda c: F.col(c).desc_nulls_first()
    jobs = silver_jobs(spark, root)
    status = kpi.report_rows(
        kpi.job_status_summary(jobs),
        "job_status_summary",
        ["job_status", "optimization_category"],
        [up("job_status"), down("category_ratio_percent"), up("optimization_category")],
    )
    machines = kpi.report_rows(
        kpi.machine_summary(jobs),
        "machine_summary",
        ["machine_id", "operation_type"],
        [up("machine_id"), down("operation_ratio_percent"), up("operation_type")],
    )
    levels = [level_sort_key(F.col("output_level")).asc_nulls_last(), up("output_level")]
    operations = kpi.report_rows(kpi.operation_summary(silver_production(spark, root)), "operation_summary", ["output_level"], levels)
    return status.unionByName(machines).unionByName(operations)


def batch_files_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch flow, landing files to the three Gold tables.

    Each layer is stored and read back before the next one runs, so the
    later stages start from stored data. Returns one row per written table
    with its row count.
    """
    lines = raw(spark, root, "landing_lines")
    jobs_loaded, jobs_rejected, jobs_audit = _staged_jobs(lines, "flow_jobs")
    prod_loaded, prod_rejected, prod_audit = _staged_production(lines, "flow_production")
    publish(jobs_rejected, "quarantine", "flow_jobs_lines")
    publish(prod_rejected, "quarantine", "flow_production_lines")
    publish(jobs_audit.unionByName(prod_audit), "audit", "flow_files")
    bronze_jobs = publish(jobs_loaded.drop("path", "line_no"), "bronze", "flow_jobs")
    bronze_prod = publish(prod_loaded.drop("path", "line_no"), "bronze", "flow_production")

    s_jobs, s_jobs_rejected = clean.clean_jobs(bronze_jobs)
    s_prod, s_prod_rejected = clean.clean_production(bronze_prod)
    publish(s_jobs_rejected, "quarantine", "flow_jobs_rows")
    publish(s_prod_rejected, "quarantine", "flow_production_rows")
    silver_j = publish(s_jobs, "silver", "flow_jobs")
    silver_p = publish(s_prod, "silver", "flow_production")

    written = [
        ("bronze", "jobs", bronze_jobs),
        ("bronze", "production", bronze_prod),
        ("silver", "jobs", silver_j),
        ("silver", "production", silver_p),
        ("gold", "job_status_summary", publish(kpi.job_status_summary(silver_j), "gold", "flow_job_status")),
        ("gold", "machine_summary", publish(kpi.machine_summary(silver_j), "gold", "flow_machine")),
        ("gold", "operation_summary", publish(kpi.operation_summary(silver_p), "gold", "flow_operation")),
    ]
    counts = None
    for layer, name, df in written:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts
