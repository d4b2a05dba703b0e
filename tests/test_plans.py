"""Plan shape: Gold KPIs scan their input once, core jobs stay in the JVM,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from kiln.operators import kpi
from kiln.plans import batch, changes, governance


def scans(text: str) -> int:
    """Parquet scan nodes of a formatted plan (each has one detail header)."""
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["job_status_summary", "machine_summary"])
def test_job_kpis_scan_once(spark, sf001, name):
    text = plan_text(getattr(kpi, name)(batch.silver_jobs(spark, sf001)))
    assert scans(text) == 1
    assert "PushedFilters: [IsNotNull(job_id), IsNotNull(machine_id)" in text
    assert "src_file" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_operation_kpi_scans_once(spark, sf001):
    text = plan_text(kpi.operation_summary(batch.silver_production(spark, sf001)))
    assert scans(text) == 1


@pytest.mark.parametrize(
    "job",
    [
        batch.landing_load_audit,
        batch.validate_jobs_contract,
        changes.latest_change_per_key,
        governance.governed_read_jobs,
        governance.role_row_visibility,
    ],
)
def test_core_jobs_have_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
