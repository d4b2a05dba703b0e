"""Repairing loads that read a file before it was rewritten.

Loads read each landing file once, so a later version never reaches Bronze. The
repair replaces the Bronze rows of such files by those of their latest version
and carries the correction on to Silver and Gold. What changed is counted from
the rewritten files alone, since all other rows are the same before and after.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import contracts
from kiln.contracts import Field
from kiln.operators import clean, kpi
from kiln.operators.compare import count_row_changes
from kiln.plans.common import publish, raw, staged
from kiln.sources import landing

Tables = dict[tuple[str, str], DataFrame]


@dataclass(frozen=True)
class Flow:
    """One landing folder and the tables that follow from it."""

    name: str
    stage: str
    path_pattern: str
    fields: tuple[Field, ...]
    dept: str
    clean: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    golds: Mapping[str, Callable[[DataFrame], DataFrame]]


FLOWS = (
    Flow(
        "jobs", contracts.JOB_STAGE, contracts.JOB_PATH_PATTERN, tuple(contracts.JOB_FIELDS), contracts.JOB_DEPT,
        clean.clean_jobs, {"job_status_summary": kpi.job_status_summary, "machine_summary": kpi.machine_summary},
    ),
    Flow(
        "production", contracts.PRODUCTION_STAGE, contracts.PRODUCTION_PATH_PATTERN, tuple(contracts.PRODUCTION_FIELDS),
        contracts.PRODUCTION_DEPT, clean.clean_production, {"operation_summary": kpi.operation_summary},
    ),
)


def _load(flow: Flow, lines: DataFrame, versions: DataFrame, quarantine: str) -> DataFrame:
    """Bronze rows of the chosen file versions; their rejected lines are stored."""
    typed = staged(landing.type_lines(landing.read_versions(lines, versions), flow.fields), f"{quarantine}_typed")
    loaded, rejected = landing.split_loaded(typed, flow.fields, flow.dept)
    publish(rejected, "quarantine", quarantine)
    return loaded


def _follow(flow: Flow, bronze: DataFrame) -> Tables:
    """Store Bronze and the Silver and Gold tables made from it."""
    bronze = publish(bronze, "bronze", f"repaired_{flow.name}")
    silver, rejected = flow.clean(bronze)
    publish(rejected, "quarantine", f"repaired_{flow.name}_rows")
    silver = publish(silver, "silver", f"repaired_{flow.name}")
    golds = {("gold", name): publish(make(silver), "gold", f"repaired_{name}") for name, make in flow.golds.items()}
    return {("bronze", flow.name): bronze, ("silver", flow.name): silver, **golds}


def first_loads(flow: Flow, lines: DataFrame) -> Tables:
    """The tables of ``flow`` as loaded from each file's first version."""
    versions = landing.earliest_versions(lines, flow.stage, flow.path_pattern)
    return _follow(flow, _load(flow, lines, versions, f"first_{flow.name}_lines"))


def repair(flow: Flow, lines: DataFrame, tables: Tables) -> tuple[Tables, DataFrame]:
    """(``tables`` after the repair, one row per table with what changed).

    Rows of files that weren't rewritten stay as they are. Without any rewritten
    file, no table is written. Repeating a repair changes nothing.
    """
    rewritten = staged(landing.rewritten_files(lines, flow.stage, flow.path_pattern), f"rewritten_{flow.name}")
    if rewritten.isEmpty():
        return tables, _report(tables, {})
    versions = rewritten.select("stage", "path", F.col("current_modified").alias("modified"))
    current = _load(flow, lines, versions, f"repaired_{flow.name}_lines")
    bronze = tables["bronze", flow.name]
    paths = rewritten.select("path")
    obsolete = bronze.join(paths, "path", "left_semi")
    repaired = _follow(flow, bronze.join(paths, "path", "left_anti").unionByName(current))
    changes = {
        ("bronze", flow.name): count_row_changes(obsolete.drop("line_no"), current.drop("line_no")),
        ("silver", flow.name): count_row_changes(flow.clean(obsolete)[0], flow.clean(current)[0]),
        **{("gold", g): count_row_changes(tables["gold", g], repaired["gold", g]) for g in flow.golds},
    }
    return repaired, _report(repaired, changes)


def _report(tables: Tables, changes: Tables) -> DataFrame:
    def row(key: tuple[str, str], table: DataFrame) -> DataFrame:
        counted = table.agg(F.count(F.lit(1)).alias("row_count"))
        none = counted.select(F.lit(0).cast("long").alias("removed_rows"), F.lit(0).cast("long").alias("added_rows"))
        layer, name = (F.lit(part) for part in key)
        # Both sides are aggregates of one row.
        return counted.crossJoin(changes.get(key, none)).select(
            layer.alias("layer"), name.alias("table_name"), "row_count", "removed_rows", "added_rows"
        )

    return reduce(DataFrame.unionByName, [row(key, table) for key, table in tables.items()])


def repair_stale_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load the landing files, repair the loads of those rewritten since, and
    report per Bronze, Silver and Gold table how its rows changed."""
    lines = raw(spark, root, "landing_lines")
    reports = [repair(flow, lines, first_loads(flow, lines))[1] for flow in FLOWS]
    return publish(reduce(DataFrame.unionByName, reports), "audit", "repaired_loads")
