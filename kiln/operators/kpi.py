"""Gold KPI tables.

Each KPI is split into a *partial* aggregate (row counts, sums and non-null
counts per group, optionally per extra key) and a
*finish* step that combines partials and derives shares and means. Batch
Gold is ``finish(partial(silver))``: one scan of Silver and one shuffle of
partial aggregates. Maintained Gold keeps the partials up to date by differences
and re-runs only ``finish`` over them (see :mod:`kiln.streaming.merge`).

Means are ``sum / count`` on exact decimals where the input is decimal, and
rounded once, half away from zero, to two places.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln import contracts
from kiln.functions.grading import level_sort_key
from kiln.functions.metrics import minutes_between, no_nan, percent, rounded_ratio
from kiln.functions.sqltext import exact_round2 as _r2
from kiln.functions.sqltext import nan_null as _nn
from kiln.operators.clean import SILVER_JOBS_SQL as _SJ
from kiln.operators.clean import SILVER_PRODUCTION_SQL as _SP


def _sum_count(col, name: str) -> list:
    return [F.sum(col).alias(f"{name}_sum"), F.count(col).alias(f"{name}_n")]


def _resum(name: str) -> list:
    return [F.sum(f"{name}_sum").alias(f"{name}_sum"), F.sum(f"{name}_n").alias(f"{name}_n")]


def _mean(name: str, sum_col=None, n_col=None):
    s = F.col(f"{name}_sum") if sum_col is None else sum_col
    n = F.col(f"{name}_n") if n_col is None else n_col
    return rounded_ratio(s, n)


def _mean_with_far(name: str) -> Column:
    """Mean where some values are too large for the decimal sum."""
    n = F.col(f"{name}_n") + F.col(f"{name}_far_n")
    total = F.coalesce(F.col(f"{name}_sum").cast("double"), F.lit(0.0)) + F.col(f"{name}_far")
    return F.when(F.col(f"{name}_far_n") > 0, F.round(total / n, 2)).otherwise(_mean(name))


# ---------------------------------------------------------------- job status

JOB_STATUS_MEASURES = ("delay", "processing_time", "energy_consumption", "machine_availability")


def job_status_partial(silver_jobs: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Partial aggregates of the job status KPI per (status, category).

    A row without a status counts under a null category too, so all such rows
    form one group whatever their category.
    """
    status = F.col("job_status")
    category = F.when(status.isNotNull(), F.col("optimization_category"))
    delay = minutes_between(F.col("scheduled_end_ts"), F.col("actual_end_ts"))
    return (
        silver_jobs.select(
            *extra_keys,
            status.alias("job_status"),
            category.alias("optimization_category"),
            delay.cast("decimal(20,0)").alias("delay"),
            "processing_time",
            "energy_consumption",
            "machine_availability",
        )
        .groupBy(*extra_keys, "job_status", "optimization_category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[e for m in JOB_STATUS_MEASURES for e in _sum_count(F.col(m), m)],
        )
    )


def job_status_finish(
    partial: DataFrame, delay_name: str = "delay_min_avg", extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Combine partials into the job status KPI rows, apart for each of ``extra_keys``.

    The status total is a window sum over the (small) grouped result.
    """
    groups = partial.groupBy(*extra_keys, "job_status", "optimization_category").agg(
        F.sum("rows").alias("rows"), *[e for m in JOB_STATUS_MEASURES for e in _resum(m)]
    ).where(F.col("rows") > 0)
    total = F.when(
        F.col("job_status").isNotNull(), F.sum("rows").over(Window.partitionBy(*extra_keys, "job_status"))
    )
    out = groups.withColumn("total_count", total)
    ratio = F.when(
        F.col("optimization_category").isNotNull(), percent(F.col("rows"), F.col("total_count"))
    )
    return out.select(
        *extra_keys,
        "job_status",
        F.col("total_count").cast("bigint").alias("total_count"),
        "optimization_category",
        ratio.alias("category_ratio_percent"),
        _mean("delay").alias(delay_name),
        _mean("processing_time").alias("processing_time_avg"),
        _mean("energy_consumption").alias("energy_consumption_avg"),
        _mean("machine_availability").alias("machine_availability_avg"),
    )


def job_status_summary(silver_jobs: DataFrame) -> DataFrame:
    """Per job outcome and efficiency category: the outcome's total, the
    category's share of it, and the mean delay (minutes), processing time,
    energy use and machine availability."""
    return job_status_finish(job_status_partial(silver_jobs))


def job_status_trend(history: DataFrame, first: date | None, last: date | None) -> DataFrame:
    """The job status KPI as it stood at the end of each day from ``first`` to ``last``.

    ``history`` holds Silver job versions with ``valid_from`` (null: from before
    the first day) and ``valid_to`` (null: still current). A version adds to the
    sums of its group on the day it starts and takes off on the day it ends, so
    each version is read once, however many days it lasts. Without days the
    result is empty.
    """
    ends = F.array(
        F.struct(F.coalesce(F.to_date("valid_from"), F.lit(first).cast("date")).alias("day"), F.lit(False).alias("_ends")),
        F.struct(F.to_date("valid_to").alias("day"), F.lit(True).alias("_ends")),
    )
    moves = job_status_partial(history.select("*", F.inline(ends)).where("day IS NOT NULL"), ("day", "_ends"))
    group = ["job_status", "optimization_category"]
    sums = [c for c in moves.columns if c not in ("day", "_ends", *group)]
    signed = lambda c: F.when(F.col("_ends"), -F.col(c)).otherwise(F.col(c))
    daily = moves.groupBy("day", *group).agg(*[F.sum(signed(c)).alias(c) for c in sums])
    # At most one row per day in each group.
    by_day = Window.partitionBy(*group).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last).cast("date"))
    states = daily.select(*group, F.sequence("day", until).alias("days"), *[F.sum(c).over(so_far).alias(c) for c in sums])
    return job_status_finish(states.withColumn("day", F.explode("days")), extra_keys=("day",))


# ------------------------------------------------------------------ machines

MACHINE_MEASURES = ("machine_availability", "energy_consumption", "material_used")


def machine_partial(silver_jobs: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Partial aggregates of the machine KPI per (machine, operation type)."""
    return silver_jobs.groupBy(*extra_keys, "machine_id", "operation_type").agg(
        F.count(F.lit(1)).alias("rows"),
        *[e for m in MACHINE_MEASURES for e in _sum_count(F.col(m), m)],
    )


def machine_finish(partial: DataFrame) -> DataFrame:
    """Operation share of each machine's jobs and machine-wide means.

    Machine-wide means are a sum of sums over a sum of counts (never a mean
    of means), taken with a window over the grouped result.
    """
    groups = partial.groupBy("machine_id", "operation_type").agg(
        F.sum("rows").alias("rows"), *[e for m in MACHINE_MEASURES for e in _resum(m)]
    ).where(F.col("rows") > 0)
    w = Window.partitionBy("machine_id")
    cols = [
        "machine_id",
        "operation_type",
        percent(F.col("rows"), F.sum("rows").over(w)).alias("operation_ratio_percent"),
    ]
    for m in MACHINE_MEASURES:
        cols.append(_mean(m, F.sum(f"{m}_sum").over(w), F.sum(f"{m}_n").over(w)).alias(f"{m}_avg"))
    return groups.select(*cols)


def machine_summary(silver_jobs: DataFrame) -> DataFrame:
    """Per machine and operation type: the operation's share of the
    machine's jobs and the machine's mean availability, energy and material."""
    return machine_finish(machine_partial(silver_jobs))


# ---------------------------------------------------------------- operations

OPERATION_MEASURES = (
    "production_cost_usd",
    "maintenance_hours",
    "energy_consumption_kwh",
    "additive_process_hours",
    "inventory_turnover_ratio",
    "stockout_rate_percent",
    "additive_material_cost_usd",
)


def operation_partial(silver_production: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Partial aggregates of the operation KPI per output level.

    NaN is treated as missing. Measures are summed as decimals, so the order of
    rows doesn't matter. Values from 10^18 on, where a double holds whole numbers
    only, have a sum and a count of their own.
    """
    types = dict(silver_production.dtypes)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("defect_status") == contracts.DEFECT_HIGH).alias("high_rows"),
        F.count_if(F.col("defect_status") == contracts.DEFECT_LOW).alias("low_rows"),
    ]
    for m in OPERATION_MEASURES:
        col = F.col(m)
        if types[m] in ("double", "float"):
            value = no_nan(col)
            col = value.try_cast("decimal(30,12)")
            far = F.when(col.isNull(), value)
            aggs += [F.coalesce(F.sum(far), F.lit(0.0)).alias(f"{m}_far"), F.count(far).alias(f"{m}_far_n")]
        aggs += _sum_count(col, m)
    return silver_production.groupBy(*extra_keys, "output_level").agg(*aggs)


def operation_finish(partial: DataFrame) -> DataFrame:
    """Means per output level and the high and low defect percentages."""
    far = [m for m in OPERATION_MEASURES if f"{m}_far" in partial.columns]
    mean = lambda m: _mean_with_far(m) if m in far else _mean(m)
    groups = partial.groupBy("output_level").agg(
        F.sum("rows").alias("rows"),
        F.sum("high_rows").alias("high_rows"),
        F.sum("low_rows").alias("low_rows"),
        *[e for m in OPERATION_MEASURES for e in _resum(m)],
        *[F.sum(f"{m}_{part}").alias(f"{m}_{part}") for m in far for part in ("far", "far_n")],
    ).where(F.col("rows") > 0)
    return groups.select(
        "output_level",
        *[mean(m).alias(f"{m}_avg") for m in OPERATION_MEASURES],
        percent(F.col("high_rows"), F.col("rows")).alias("defect_high_percent"),
        percent(F.col("low_rows"), F.col("rows")).alias("defect_low_percent"),
    )


def operation_summary(silver_production: DataFrame) -> DataFrame:
    """Per output level: seven cost, maintenance, energy, process and
    inventory means, and the high and low defect percentages."""
    return operation_finish(operation_partial(silver_production))


def sort_operation_summary(gold: DataFrame) -> DataFrame:
    """Report order: LOW, MID_LOW, MID_HIGH, HIGH, then other levels."""
    return gold.orderBy(level_sort_key(F.col("output_level")).asc_nulls_last(), "output_level")


def report_rows(gold: DataFrame, report: str, groups: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """A Gold table in report order, one row per measure. The order is drawn up
    in one task: a Gold table has a row per group, not per job."""
    first, second = F.col(groups[0]), F.col(groups[1]) if len(groups) > 1 else F.lit(None).cast("string")
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in gold.columns if c not in groups]
    placed = gold.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return placed.select(F.lit(report).alias("report"), "position", first.alias("group_1"), second.alias("group_2"), F.inline(F.array(*measures))).select(
        "report", "position", "measure", "group_1", "group_2", "value"
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements stating each KPI in the join form of the original
# warehouse queries (aggregates joined back to groups), so the tests check
# the single-pass rewrite above against an independent formulation.

def job_status_summary_sql(silver_sql: str, delay_name: str = "delay_min_avg") -> str:
    """DuckDB SQL of the job status KPI over the Silver jobs of ``silver_sql``."""
    return f"""
WITH silver AS ({silver_sql}),
base AS (
  SELECT job_status,
         CASE WHEN job_status IS NOT NULL THEN optimization_category END AS optimization_category,
         date_diff('minute', scheduled_end_ts, actual_end_ts) AS delay,
         processing_time, energy_consumption, machine_availability
  FROM silver),
grp AS (
  SELECT job_status, optimization_category, count(*) AS n,
         sum(delay) AS d_s, count(delay) AS d_n,
         sum(processing_time) AS p_s, count(processing_time) AS p_n,
         sum(energy_consumption) AS e_s, count(energy_consumption) AS e_n,
         sum(machine_availability) AS a_s, count(machine_availability) AS a_n
  FROM base GROUP BY job_status, optimization_category),
tot AS (SELECT job_status, count(*) AS total FROM silver WHERE job_status IS NOT NULL GROUP BY job_status)
SELECT g.job_status, t.total AS total_count, g.optimization_category,
  CASE WHEN g.optimization_category IS NOT NULL THEN {_r2('g.n * 100', 't.total', 0)} END AS category_ratio_percent,
  {_r2('g.d_s', 'g.d_n', 0)} AS {delay_name},
  {_r2('g.p_s', 'g.p_n', 0)} AS processing_time_avg,
  {_r2('g.e_s', 'g.e_n', 2)} AS energy_consumption_avg,
  {_r2('g.a_s', 'g.a_n', 0)} AS machine_availability_avg
FROM grp g LEFT JOIN tot t ON g.job_status = t.job_status
"""


def machine_summary_sql(silver_sql: str) -> str:
    """DuckDB SQL of the machine KPI over the Silver jobs of ``silver_sql``."""
    return f"""
WITH silver AS ({silver_sql}),
grp AS (SELECT machine_id, operation_type, count(*) AS n FROM silver GROUP BY machine_id, operation_type),
mac AS (
  SELECT machine_id, count(*) AS mn,
         sum(machine_availability) AS a_s, count(machine_availability) AS a_n,
         sum(energy_consumption) AS e_s, count(energy_consumption) AS e_n,
         sum(material_used) AS m_s, count(material_used) AS m_n
  FROM silver GROUP BY machine_id)
SELECT g.machine_id, g.operation_type,
  {_r2('g.n * 100', 'm.mn', 0)} AS operation_ratio_percent,
  {_r2('m.a_s', 'm.a_n', 0)} AS machine_availability_avg,
  {_r2('m.e_s', 'm.e_n', 2)} AS energy_consumption_avg,
  {_r2('m.m_s', 'm.m_n', 2)} AS material_used_avg
FROM grp g LEFT JOIN mac m ON g.machine_id = m.machine_id
"""


def operation_summary_sql(silver_sql: str) -> str:
    """DuckDB SQL of the operation KPI over the Silver production of ``silver_sql``."""
    return f"""
WITH silver AS ({silver_sql})
SELECT output_level,
  round(avg({_nn('production_cost_usd')}), 2) AS production_cost_usd_avg,
  {_r2('sum(maintenance_hours)', 'count(maintenance_hours)', 0)} AS maintenance_hours_avg,
  round(avg({_nn('energy_consumption_kwh')}), 2) AS energy_consumption_kwh_avg,
  round(avg({_nn('additive_process_hours')}), 2) AS additive_process_hours_avg,
  round(avg({_nn('inventory_turnover_ratio')}), 2) AS inventory_turnover_ratio_avg,
  round(avg({_nn('stockout_rate_percent')}), 2) AS stockout_rate_percent_avg,
  round(avg({_nn('additive_material_cost_usd')}), 2) AS additive_material_cost_usd_avg,
  {_r2("count(*) FILTER (WHERE defect_status = '높음') * 100", 'count(*)', 0)} AS defect_high_percent,
  {_r2("count(*) FILTER (WHERE defect_status = '낮음') * 100", 'count(*)', 0)} AS defect_low_percent
FROM silver GROUP BY output_level
"""


JOB_STATUS_SUMMARY_SQL = job_status_summary_sql(_SJ)
MACHINE_SUMMARY_SQL = machine_summary_sql(_SJ)
OPERATION_SUMMARY_SQL = operation_summary_sql(_SP)
