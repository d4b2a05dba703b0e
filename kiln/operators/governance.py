"""Governance: column tags, masking policies and row policies by role.

A policy is a column expression over the value and the active role. With the
role given as a literal, Catalyst folds the role tests away and a governed
read is one filter and one projection over the scan. For a report over all
roles, each row is expanded once into the roles allowed to see it (a
generator, not a join), and masks are chosen per row by role.

Masks never change a column's type. The tag map is the source of truth;
tags are also written into the column metadata of a published table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, StringType, TimestampNTZType, TimestampType

from kiln import contracts
from kiln.functions.metrics import truncate_day
from kiln.operators.clean import SILVER_JOBS_SQL, SILVER_PRODUCTION_SQL


def _tenth() -> Column:
    return F.lit("0.1").cast("decimal(2,1)")


def masked_value(col: Column, data_type: DataType) -> Column:
    """The masked form of a tagged value (what a masked role sees).

    Text: ``**No permission**``, even for null. Numbers: ``x * 0.1`` rounded
    half away from zero to 2 places in exact decimal arithmetic (``x`` to one
    place, then a tenth of it, so that nothing is rounded twice), then back to
    the column's type (so decimal(3,0) 7 gives 1). NaN stays NaN. Times:
    midnight of the same day. Other types: null.
    """
    if isinstance(data_type, StringType):
        return F.lit(contracts.NO_PERMISSION)
    if isinstance(data_type, (DoubleType, FloatType)):
        exact = F.round(col.try_cast("decimal(38,18)"), 1) * _tenth()
        # From 10^20 on a double has no fraction left to round.
        return F.when(F.isnan(col), col).otherwise(F.coalesce(exact.cast(data_type), (col * 0.1).cast(data_type)))
    if isinstance(data_type, DecimalType):
        scaled = F.round(col, 1) * _tenth()
        return F.round(scaled, data_type.scale).cast(data_type)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return truncate_day(col).cast(data_type)
    return F.lit(None).cast(data_type)


def mask_column(col: Column, data_type: DataType, role: Column) -> Column:
    """Tagged value as ``role`` sees it: clear, masked or null."""
    clear = role.isin(*contracts.CLEAR_ROLES)
    masked = role.isin(*contracts.MASKED_ROLES)
    return F.when(clear, col).when(masked, masked_value(col, data_type)).otherwise(F.lit(None).cast(data_type))


def row_visible(dept: Column, role: Column) -> Column:
    """Row policy: whether ``role`` may see a row of department ``dept``."""
    expr = None
    for r, depts in contracts.ROW_POLICY.items():
        if depts is None:
            allowed = F.lit(True)
        elif not depts:
            allowed = F.lit(False)
        else:
            allowed = F.coalesce(dept.isin(*depts), F.lit(False))
        expr = F.when(role == r, allowed) if expr is None else expr.when(role == r, allowed)
    return expr.otherwise(F.lit(False))


def visible_roles(dept: Column, roles: Sequence[str] = contracts.ROLES) -> Column:
    """Array of the roles that may see a row of department ``dept``."""
    return F.array_compact(F.array(*[F.when(row_visible(dept, F.lit(r)), F.lit(r)) for r in roles]))


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Write each tag into its column's metadata (``sensitivity``)."""
    return df.select(
        *[
            F.col(c).alias(c, metadata={"sensitivity": tags[c]}) if c in tags else F.col(c)
            for c in df.columns
        ]
    )


def governed_read(df: DataFrame, tags: Mapping[str, str], role: str, dept_col: str = "dept_tag") -> DataFrame:
    """The table as ``role`` sees it: row policy on true values, then masks."""
    role_lit = F.lit(role)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    visible = df.where(row_visible(F.col(dept_col), role_lit))
    return tag_columns(
        visible.select(
            *[mask_column(F.col(c), types[c], role_lit).alias(c) if c in tags else F.col(c) for c in df.columns]
        ),
        tags,
    )


def shown_values(df: DataFrame, tags: Mapping[str, str], roles: Sequence[str] = contracts.ROLES) -> DataFrame:
    """Per role and column of ``df``: the rows the role sees, those whose value
    it sees altered, and the distinct values it sees.

    Each row carries the set of roles that see it, one bit per role. A value is
    grouped once, in its own type, with the roles of all its rows; masked forms are
    made of tagged columns only. What is spread over the roles are counts per set.
    """
    if len(roles) > 63:  # bits of a long
        return shown_values(df, tags, roles[:63]).unionByName(shown_values(df, tags, roles[63:]))
    fields = list(enumerate(df.schema.fields))
    seers = F.lit(0).cast("long")
    for i, role in enumerate(roles):
        seers = seers.bitwiseOR(row_visible(F.col("dept_tag"), F.lit(role)).cast("long") * F.lit(1 << i))
    tagged = [i for i, f in fields if f.name in tags]
    rows = df.select(
        seers.alias("seers"),
        *[F.col(f.name).alias(f"clear{i}") for i, f in fields],
        *[masked_value(F.col(f.name), f.dataType).alias(f"masked{i}") for i, f in fields if i in tagged],
    ).where("seers <> 0")

    # Per set of roles and column: rows, those that masking changes, and those with a value.
    sums = [f"count_if(NOT (masked{i} <=> clear{i})) AS changed{i}" for i in tagged] + [f"count(clear{i}) AS filled{i}" for i in tagged]
    own = lambda name, i: f"{name}{i}" if i in tagged else "0L"
    sizes = ", ".join(f"named_struct('at', {i}, 'changed', {own('changed', i)}, 'filled', {own('filled', i)})" for i, _ in fields)
    counts = rows.groupBy("seers").agg(F.expr("count(1) AS n"), *map(F.expr, sums))
    counts = counts.selectExpr("seers", "n", f"inline(array({sizes})) AS (at, changed, filled)", "0L AS clear", "0L AS masked")
    for kind in dict.fromkeys(f.dataType for _, f in fields):
        alike = [i for i, f in fields if f.dataType == kind]
        forms = [(i, "clear") for i in alike] + [(i, "masked") for i in alike if i in tagged]
        forms = ", ".join(f"named_struct('at', {i}, 'masked', {form == 'masked'}, 'value', {form}{i})" for i, form in forms)
        values = rows.selectExpr("seers", f"inline(array({forms})) AS (at, masked, value)").where("value IS NOT NULL")
        values = values.groupBy("at", "masked", "value").agg(F.bit_or("seers").alias("seers"))
        distinct = values.groupBy("seers", "at").agg(F.expr("count_if(NOT masked) AS clear"), F.expr("count_if(masked) AS masked"))
        counts = counts.unionAll(distinct.selectExpr("seers", "0L", "at", "0L", "0L", "clear", "masked"))

    names = lambda values: F.posexplode(F.array(*map(F.lit, values)))
    grid = df.sparkSession.range(1).select(names(roles).alias("bit", "role")).select("*", names(df.columns).alias("at", "column_name"))
    clear = ~F.col("column_name").isin(*tags) | F.col("role").isin(*contracts.CLEAR_ROLES)
    masked = F.col("role").isin(*contracts.MASKED_ROLES)
    shown = lambda in_clear, in_masked, hidden: F.sum(F.when(clear, in_clear).when(masked, in_masked).otherwise(hidden))
    found = counts.groupBy("seers", "at").agg(*[F.sum(c).alias(c) for c in ("n", "changed", "filled", "clear", "masked")])
    return (
        grid.join(F.broadcast(found), (grid["at"] == found["at"]) & F.expr("shiftright(seers, bit) & 1 = 1"), "left")
        .groupBy("role", "column_name")
        .agg(
            F.sum("n").alias("visible_rows"),
            shown(F.lit(0), F.col("changed"), F.col("filled")).alias("altered_rows"),
            shown(F.col("clear"), F.col("masked"), F.lit(0)).alias("distinct_shown"),
        )
        .fillna(0)
    )


def governed_read_all_roles(
    df: DataFrame, tags: Mapping[str, str], roles: Sequence[str] = contracts.ROLES, dept_col: str = "dept_tag"
) -> DataFrame:
    """Every role's view in one pass: a ``role`` column, then the table.

    Each row is expanded into the roles allowed to see it, and tagged
    columns are masked per row by that role.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    expanded = df.select(F.explode(visible_roles(F.col(dept_col), roles)).alias("role"), *df.columns)
    role = F.col("role")
    return expanded.select(
        "role",
        *[mask_column(F.col(c), types[c], role).alias(c) if c in tags else F.col(c) for c in df.columns],
    )


def role_visibility(df: DataFrame, table_name: str, roles: Sequence[str] = contracts.ROLES, dept_col: str = "dept_tag") -> DataFrame:
    """Rows each role sees of ``df``, with the table's total, one row per role.

    The table is first reduced to row counts per department, so the role
    rules run over a handful of rows.
    """
    per_dept = df.groupBy(dept_col).agg(F.count(F.lit(1)).alias("n"))
    role_rows = per_dept.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("role"), row_visible(F.col(dept_col), F.lit(r)).alias("ok")) for r in roles])).alias("x"),
        "n",
    )
    counts = role_rows.groupBy(F.col("x.role").alias("role")).agg(
        F.sum(F.when(F.col("x.ok"), F.col("n")).otherwise(0)).alias("visible_rows"),
        F.sum("n").alias("total_rows"),
    )
    all_roles = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(r) for r in roles])).alias("role"))
    return all_roles.join(counts, "role", "left").select(
        "role",
        F.lit(table_name).alias("table_name"),
        F.coalesce("visible_rows", F.lit(0)).cast("bigint").alias("visible_rows"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements for the governed reads and the row policy audit.

_ROLES_SQL = "roles(role) AS (VALUES " + ", ".join(f"('{r}')" for r in contracts.ROLES) + ")"


def _visible_sql(dept: str) -> str:
    parts = []
    for role, depts in contracts.ROW_POLICY.items():
        if depts is None:
            parts.append(f"r.role = '{role}'")
        elif depts:
            allowed = ", ".join(f"'{d}'" for d in depts)
            parts.append(f"(r.role = '{role}' AND {dept} IN ({allowed}))")
    return "(" + " OR ".join(parts) + ")"


def _governed_sql(silver_sql: str, columns, masks: dict) -> str:
    cols = ", ".join(
        f"CASE WHEN r.role = 'STRATEGIC_PLANNING_TEAM' THEN {masks[c]} ELSE s.{c} END AS {c}" if c in masks else f"s.{c}"
        for c in columns
    )
    return (
        f"WITH silver AS ({silver_sql}), {_ROLES_SQL}\n"
        f"SELECT r.role, {cols}\nFROM silver s JOIN roles r ON {_visible_sql('s.dept_tag')}"
    )


def _tenth_sql(c: str) -> str:
    return f"CASE WHEN lower(CAST(s.{c} AS VARCHAR)) LIKE '%nan' THEN s.{c} ELSE round(CAST(s.{c} AS DECIMAL(38,12)) * 0.1, 2)::DOUBLE END"


def _governed_jobs_sql() -> str:
    masks = {
        "machine_id": f"'{contracts.NO_PERMISSION}'",
        "scheduled_start_ts": "CAST(CAST(s.scheduled_start_ts AS DATE) AS TIMESTAMP)",
        "scheduled_end_ts": "CAST(CAST(s.scheduled_end_ts AS DATE) AS TIMESTAMP)",
    }
    return _governed_sql(SILVER_JOBS_SQL, contracts.SILVER_JOB_COLUMNS, masks)


def _governed_production_sql() -> str:
    masks = {
        "output_level": f"'{contracts.NO_PERMISSION}'",
        "supplier_quality_percent": _tenth_sql("supplier_quality_percent"),
        "defect_rate_percent": _tenth_sql("defect_rate_percent"),
        "quality_score_percent": _tenth_sql("quality_score_percent"),
        "worker_productivity_percent": _tenth_sql("worker_productivity_percent"),
        "safety_incident_count": "round(round(s.safety_incident_count * 0.1, 2), 0)::DECIMAL(3,0)",
    }
    return _governed_sql(SILVER_PRODUCTION_SQL, contracts.SILVER_PRODUCTION_COLUMNS, masks)


GOVERNED_READ_JOBS_SQL = _governed_jobs_sql()
GOVERNED_READ_PRODUCTION_SQL = _governed_production_sql()


def _visibility_sql() -> str:
    tables = [
        ("bronze_jobs", "SELECT dept_tag FROM jobs_raw"),
        ("silver_jobs", f"SELECT dept_tag FROM ({SILVER_JOBS_SQL})"),
        ("bronze_production", "SELECT dept_tag FROM production_raw"),
        ("silver_production", f"SELECT dept_tag FROM ({SILVER_PRODUCTION_SQL})"),
    ]
    parts = [
        f"SELECT r.role, '{name}' AS table_name,"
        f" (SELECT count(*) FROM ({body}) s WHERE {_visible_sql('s.dept_tag')}) AS visible_rows,"
        f" (SELECT count(*) FROM ({body})) AS total_rows FROM roles r"
        for name, body in tables
    ]
    return f"WITH {_ROLES_SQL}\n" + "\nUNION ALL\n".join(parts)


ROLE_ROW_VISIBILITY_SQL = _visibility_sql()
