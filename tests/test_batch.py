"""Batch Bronze to Gold: Silver cleaning and the three KPI tables against
their reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from table_checks import assert_same_rows, duck_rows, spark_rows

from kiln.operators import clean, kpi
from kiln.plans import batch


def test_silver_jobs_matches_sql(spark, sf001):
    got = spark_rows(batch.silver_jobs(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, clean.SILVER_JOBS_SQL))


def test_validate_jobs_matches_sql(spark, sf001):
    got = spark_rows(batch.validate_jobs_contract(spark, sf001))
    assert got, "the tables hold rows that break the contract"
    assert_same_rows(got, duck_rows(sf001, clean.VALIDATE_JOBS_SQL))


def test_silver_production_matches_sql(spark, sf001):
    got = spark_rows(batch.silver_production(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, clean.SILVER_PRODUCTION_SQL))


def test_job_status_summary_matches_sql(spark, sf001):
    got = spark_rows(batch.job_status_summary(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, kpi.JOB_STATUS_SUMMARY_SQL))


def test_machine_summary_matches_sql(spark, sf001):
    got = spark_rows(batch.machine_summary(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, kpi.MACHINE_SUMMARY_SQL))


def test_operation_summary_matches_sql(spark, sf001):
    got = spark_rows(batch.operation_summary(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, kpi.OPERATION_SUMMARY_SQL), tol=1e-12)


def test_kpis_on_odd_rows(spark, odd):
    assert_same_rows(spark_rows(batch.job_status_summary(spark, odd)), duck_rows(odd, kpi.JOB_STATUS_SUMMARY_SQL))
    assert_same_rows(spark_rows(batch.machine_summary(spark, odd)), duck_rows(odd, kpi.MACHINE_SUMMARY_SQL))


def _job(job_id, status, category, end, actual_end, pt=10):
    t = dt.datetime(2026, 1, 1, 9, 0)
    return (
        job_id, "M01", "Lathe", Decimal("1.00"), Decimal(pt), Decimal("2.00"), Decimal(90),
        t, end, t, actual_end, status, category, "PRODUCTION",
    )


JOB_SCHEMA = (
    "job_id string, machine_id string, operation_type string, material_used decimal(10,2), "
    "processing_time decimal(10,0), energy_consumption decimal(10,2), machine_availability decimal(10,0), "
    "scheduled_start_ts timestamp_ntz, scheduled_end_ts timestamp_ntz, actual_start_ts timestamp_ntz, "
    "actual_end_ts timestamp_ntz, job_status string, optimization_category string, dept_tag string"
)


def test_job_status_edge_cases(spark):
    end = dt.datetime(2026, 1, 1, 10, 0, 59)
    rows = [
        # A null status with two categories collapses into one row.
        _job("J1", None, "Low Efficiency", end, end),
        _job("J2", None, "High Efficiency", end, end),
        # 10:00:59 to 10:01:00 crosses one minute boundary.
        _job("J3", "Completed", "Low Efficiency", end, dt.datetime(2026, 1, 1, 10, 1, 0)),
        # A null category still counts in the status total.
        _job("J4", "Completed", None, end, None),
    ]
    df = spark.createDataFrame(rows, JOB_SCHEMA)
    got = {(r.job_status, r.optimization_category): r for r in kpi.job_status_summary(df).collect()}
    assert set(got) == {(None, None), ("Completed", "Low Efficiency"), ("Completed", None)}
    assert got[(None, None)].total_count is None and got[(None, None)].category_ratio_percent is None
    assert got[("Completed", "Low Efficiency")].delay_min_avg == 1.0
    assert got[("Completed", "Low Efficiency")].category_ratio_percent == 50.0
    assert got[("Completed", None)].delay_min_avg is None
    assert got[("Completed", None)].total_count == 2


def test_mean_is_rounded_once(spark):
    # 1/201 is 0.004975..., which rounds to 0.00; rounding a 4-place mean first would give 0.01.
    end = dt.datetime(2026, 1, 1, 10, 0)
    rows = [_job(f"J{i}", "Completed", "Low Efficiency", end, end, pt=1 if i == 0 else 0) for i in range(201)]
    df = spark.createDataFrame(rows, JOB_SCHEMA)
    (row,) = kpi.job_status_summary(df).collect()
    assert row.processing_time_avg == 0.0


def test_machine_means_are_machine_wide(spark):
    end = dt.datetime(2026, 1, 1, 10, 0)
    a = _job("J1", "Completed", "Low Efficiency", end, end)
    b = _job("J2", "Completed", "Low Efficiency", end, end)
    rows = [a, b[:2] + ("Milling",) + b[3:], b[:2] + (None,) + b[3:]]
    df = spark.createDataFrame(rows, JOB_SCHEMA)
    got = {r.operation_type: r for r in kpi.machine_summary(df).collect()}
    assert set(got) == {"Lathe", "Milling", None}
    assert {r.operation_ratio_percent for r in got.values()} == {33.33}
    assert {r.material_used_avg for r in got.values()} == {1.0}


def test_batch_flow_counts(spark, sf001):
    got = {(r.layer, r.table_name): r.row_count for r in batch.batch_files_to_gold(spark, sf001).collect()}
    assert len(got) == 7
    assert got[("bronze", "jobs")] >= got[("silver", "jobs")] > 0
    assert got[("gold", "operation_summary")] <= 5


def test_operation_summary_edge_cases(spark):
    from kiln import contracts

    cols = list(contracts.SILVER_PRODUCTION_COLUMNS)
    types = {
        "production_volume": "decimal(10,0)", "delivery_delay_days": "decimal(3,0)",
        "maintenance_hours": "decimal(3,0)", "safety_incident_count": "decimal(3,0)",
    }
    schema = ", ".join(
        f"{c} {types.get(c, 'string' if c in ('production_id', 'output_level', 'defect_status', 'dept_tag') else 'double')}"
        for c in cols
    )

    def row(level, flag, cost):
        values = {c: None for c in cols}
        values.update(production_id="P1", output_level=level, defect_status=flag, production_cost_usd=cost)
        return tuple(values[c] for c in cols)

    assert kpi.operation_summary(spark.createDataFrame([], schema)).count() == 0
    rows = [row("MID", "높음", 10.0), row("MID", "Undefined", float("nan")), row(None, "낮음", None)]
    got = {r.output_level: r for r in kpi.operation_summary(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"MID", None}
    assert got["MID"].defect_high_percent == 50.0 and got["MID"].defect_low_percent == 0.0
    assert got["MID"].production_cost_usd_avg == 10.0
    assert got[None].defect_low_percent == 100.0 and got[None].production_cost_usd_avg is None


def test_means_of_very_large_values(spark):
    schema = ", ".join(["output_level string", "defect_status string", *[f"{m} double" for m in kpi.OPERATION_MEASURES]])
    columns = [[5e17, 2e18], [5e17, 10.0], [1e300, None], [float("inf"), 1.0], [-5e17, -5e17], [1.0, 2.0], [None, None]]
    table = spark.createDataFrame([("LOW", None, *row) for row in zip(*columns)], schema)
    got = kpi.operation_summary(table).first()
    expected = [1.25e18, 2.5e17 + 5, 1e300, float("inf"), -5e17, 1.5, None]
    assert [got[f"{m}_avg"] for m in kpi.OPERATION_MEASURES] == expected
