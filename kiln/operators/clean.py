"""Bronze to Silver: contract checks, renames and grading.

Cleaning is row-local (filters and projections only), so it never shuffles
and Catalyst pushes the key filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln import contracts
from kiln.functions.grading import bucket_ranges, label_flag


def job_contract_reasons(df: DataFrame, time_suffix: str = "") -> Column:
    """Sorted reason codes for which a job row breaks the Silver contract.

    Nulls in the key columns and strings over their length limits (counted
    in Unicode characters, spaces included). Empty when the row is valid.
    """
    checks = [
        ("job_id_null", F.col("job_id").isNull()),
        ("job_id_too_long", F.char_length("job_id") > 10),
        ("job_status_too_long", F.char_length("job_status") > 100),
        ("machine_id_null", F.col("machine_id").isNull()),
        ("machine_id_too_long", F.char_length("machine_id") > 10),
        ("operation_type_too_long", F.char_length("operation_type") > 100),
        ("optimization_category_too_long", F.char_length("optimization_category") > 100),
    ]
    checks.sort()
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def job_contract_ok() -> Column:
    """The Silver contract as a plain conjunction (no reason has fired).

    Written as simple predicates so that Catalyst pushes the key null checks
    into the Parquet scan; equivalent to an empty :func:`job_contract_reasons`.
    """
    def fits(col: str, limit: int) -> Column:
        return F.col(col).isNull() | (F.char_length(col) <= limit)

    return (
        F.col("job_id").isNotNull()
        & F.col("machine_id").isNotNull()
        & (F.char_length("job_id") <= 10)
        & (F.char_length("machine_id") <= 10)
        & fits("operation_type", 100)
        & fits("job_status", 100)
        & fits("optimization_category", 100)
    )


def validate_jobs(bronze: DataFrame) -> DataFrame:
    """Each Bronze job row failing the Silver contract, with its reasons."""
    return bronze.select(
        "job_id", "machine_id", "src_file", "src_line", job_contract_reasons(bronze).alias("reasons")
    ).where(F.size("reasons") > 0)


def silver_jobs_projection() -> list[Column]:
    """Bronze job columns under their Silver names, values unchanged."""
    cols = [F.col(c).alias(contracts.JOB_TIME_RENAMES.get(c, c)) for c in contracts.JOB_COLUMNS]
    return cols + [F.col("dept_tag")]


def clean_jobs(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Silver jobs, rejected Bronze rows with reasons).

    Valid rows are copied unchanged with the times renamed; repeated rows and
    repeated keys are kept.
    """
    silver = bronze.where(job_contract_ok()).select(*silver_jobs_projection())
    rejected = bronze.where(~job_contract_ok()).withColumn("reasons", job_contract_reasons(bronze))
    return silver, rejected


def silver_production_projection(level: Callable[[Column], Column] = bucket_ranges) -> list[Column]:
    """Bronze production columns under Silver names, with the output level and
    the defect label derived."""
    cols = [F.col("production_id"), level(F.col("production_volume")).alias("output_level")]
    for c in contracts.PRODUCTION_COLUMNS[1:]:
        if c == "defect_status":
            cols.append(label_flag(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).alias(contracts.PRODUCTION_RENAMES.get(c, c)))
    return cols + [F.col("dept_tag")]


def clean_production(
    bronze: DataFrame, level: Callable[[Column], Column] = bucket_ranges
) -> tuple[DataFrame, DataFrame]:
    """(Silver production, rejected rows with a null key).

    ``level`` grades the volume; the batch load uses inclusive ranges.
    NaN stays NaN; repeats are kept.
    """
    keyed = F.col("production_id").isNotNull()
    silver = bronze.where(keyed).select(*silver_production_projection(level))
    rejected = bronze.where(~keyed).withColumn("reasons", F.array(F.lit("production_id_null")))
    return silver, rejected


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) stating what the operators above return; the tests compare them.

SILVER_JOBS_SQL = """
SELECT job_id, machine_id, operation_type, material_used, processing_time, energy_consumption,
       machine_availability, scheduled_start AS scheduled_start_ts, scheduled_end AS scheduled_end_ts,
       actual_start AS actual_start_ts, actual_end AS actual_end_ts, job_status, optimization_category, dept_tag
FROM jobs_raw
WHERE job_id IS NOT NULL AND machine_id IS NOT NULL
  AND length(job_id) <= 10 AND length(machine_id) <= 10
  AND coalesce(length(operation_type), 0) <= 100
  AND coalesce(length(job_status), 0) <= 100
  AND coalesce(length(optimization_category), 0) <= 100
"""

VALIDATE_JOBS_SQL = """
SELECT job_id, machine_id, src_file, src_line, reasons FROM (
  SELECT job_id, machine_id, src_file, src_line,
         list_filter([
           CASE WHEN job_id IS NULL THEN 'job_id_null' END,
           CASE WHEN length(job_id) > 10 THEN 'job_id_too_long' END,
           CASE WHEN length(job_status) > 100 THEN 'job_status_too_long' END,
           CASE WHEN machine_id IS NULL THEN 'machine_id_null' END,
           CASE WHEN length(machine_id) > 10 THEN 'machine_id_too_long' END,
           CASE WHEN length(operation_type) > 100 THEN 'operation_type_too_long' END,
           CASE WHEN length(optimization_category) > 100 THEN 'optimization_category_too_long' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM jobs_raw)
WHERE len(reasons) > 0
"""

SILVER_PRODUCTION_SQL = """
SELECT production_id,
  CASE WHEN production_volume BETWEEN 100 AND 324 THEN 'LOW'
       WHEN production_volume BETWEEN 325 AND 549 THEN 'MID_LOW'
       WHEN production_volume BETWEEN 550 AND 774 THEN 'MID_HIGH'
       WHEN production_volume BETWEEN 775 AND 999 THEN 'HIGH' ELSE 'UNKNOWN' END AS output_level,
  production_volume, production_cost AS production_cost_usd, supplier_quality AS supplier_quality_percent,
  delivery_delay AS delivery_delay_days, defect_rate AS defect_rate_percent,
  quality_score AS quality_score_percent, maintenance_hours, downtime_percentage AS downtime_percent,
  inventory_turnover AS inventory_turnover_ratio, stockout_rate AS stockout_rate_percent,
  worker_productivity AS worker_productivity_percent, safety_incidents AS safety_incident_count,
  energy_consumption AS energy_consumption_kwh, energy_efficiency AS energy_efficiency_ratio,
  additive_process_time AS additive_process_hours, additive_material_cost AS additive_material_cost_usd,
  CASE WHEN defect_status = false THEN '낮음' WHEN defect_status = true THEN '높음' ELSE 'Undefined' END AS defect_status,
  dept_tag
FROM production_raw
WHERE production_id IS NOT NULL
"""
