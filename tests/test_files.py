"""File listing, report order of output levels, and the landing listing."""

from __future__ import annotations

import os
import tempfile

from table_checks import assert_same_rows, duck_rows, spark_rows

from kiln.operators import kpi
from kiln.plans import batch
from kiln.sources import landing


def test_list_landing_files_matches_sql(spark, odd):
    assert_same_rows(spark_rows(batch.list_landing_files(spark, odd)), duck_rows(odd, landing.LIST_LANDING_FILES_SQL))


def test_operation_levels_in_report_order(spark, odd):
    gold = kpi.operation_summary(batch.silver_production(spark, odd))
    levels = [r.output_level for r in kpi.sort_operation_summary(gold).collect()]
    known = [lv for lv in ["LOW", "MID_LOW", "MID_HIGH", "HIGH"] if lv in levels]
    assert levels[: len(known)] == known
    assert set(levels[len(known):]) <= {"UNKNOWN", "MID", None}
