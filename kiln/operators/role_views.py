"""Role rules and governed views that outlast the session that makes them.

The rules are SQL functions of the catalog, and each role has a view per table
that calls them. A view reads the table's current version through a view of its
own, so it shows new data as soon as that one is pointed at them, and a changed
rule holds in all views at once. With the role as a literal, a governed read is
planned as one filter and one projection over the scan.

Views last as long as the catalog: with a metastore for good, otherwise until the
application ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, StringType, TimestampNTZType, TimestampType

from kiln import contracts

DATABASE = "governed"


def _texts(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def _name(*parts: str) -> str:
    return ".".join(f"`{p}`" for p in parts)


def store_rules(spark: SparkSession, database: str = DATABASE) -> None:
    """Write the row policy and the masks into the catalog as SQL functions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(database)}")
    allowed = " ".join(
        f"WHEN {_texts([role])} THEN " + ("true" if depts is None else f"coalesce(dept IN ({_texts(depts)}), false)" if depts else "false")
        for role, depts in contracts.ROW_POLICY.items()
    )
    rules = {
        "sees_row(role STRING, dept STRING) RETURNS BOOLEAN": f"CASE role {allowed} ELSE false END",
        "sees_clear(role STRING) RETURNS BOOLEAN": f"coalesce(role IN ({_texts(contracts.CLEAR_ROLES)}), false)",
        "sees_masked(role STRING) RETURNS BOOLEAN": f"coalesce(role IN ({_texts(contracts.MASKED_ROLES)}), false)",
        "mask_text(value STRING) RETURNS STRING": _texts([contracts.NO_PERMISSION]),
        "mask_decimal(value DECIMAL(38, 18)) RETURNS DECIMAL(38, 18)": "round(value, 1) * 0.1",
        # From 10^20 on a double has no fraction left to round.
        "mask_double(value DOUBLE) RETURNS DOUBLE": "CASE WHEN isnan(value) THEN value ELSE "
        "coalesce(CAST(round(try_cast(value AS DECIMAL(38, 18)), 1) * 0.1 AS DOUBLE), value * 0.1D) END",
        "mask_time(value TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ": "CAST(CAST(value AS DATE) AS TIMESTAMP_NTZ)",
    }
    for signature, body in rules.items():
        name, rest = signature.split("(", 1)
        spark.sql(f"CREATE OR REPLACE FUNCTION {_name(database, name)}({rest} RETURN {body}")


def _masked(column: str, kind: DataType, database: str) -> str:
    """SQL of a column's masked form, in the column's own type."""
    value, call = _name(column), lambda function, x: f"{_name(database, function)}({x})"
    if isinstance(kind, StringType):
        return call("mask_text", value)
    if isinstance(kind, (DoubleType, FloatType)):
        return f"CAST({call('mask_double', value)} AS {kind.simpleString()})"
    if isinstance(kind, DecimalType):
        return f"CAST(round({call('mask_decimal', value)}, {kind.scale}) AS {kind.simpleString()})"
    if isinstance(kind, (TimestampNTZType, TimestampType)):
        return f"CAST({call('mask_time', value)} AS {kind.simpleString()})"
    return f"CAST(NULL AS {kind.simpleString()})"


def point_at(table: DataFrame, path: str, name: str, database: str = DATABASE, dept: str | None = None) -> None:
    """Let ``name`` show the Parquet table at ``path``, whose schema ``table`` has.
    ``dept`` adds the department of a table that has none.

    A view over the path rather than a table moved to it: sessions keep a table's
    list of files, and would go on reading the old version."""
    columns = [_name(c) for c in table.columns] + ([f"{_texts([dept])} AS dept_tag"] if dept else [])
    source = f"parquet.{_name(path)}"
    spark = table.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_name(database, name)} AS SELECT {', '.join(columns)} FROM {source}")


def view_name(name: str, role: str) -> str:
    return f"{name}_as_{role.lower()}"


def publish_views(
    spark: SparkSession, name: str, tags: Mapping[str, str], roles: Sequence[str] = contracts.ROLES, database: str = DATABASE
) -> None:
    """One lasting view of table ``name`` per role, and ``<name>_masking``: per role,
    the rows in which it sees at least one altered value."""
    fields = spark.table(_name(database, name)).schema.fields
    masked = {f.name: _masked(f.name, f.dataType, database) for f in fields if f.name in tags}
    shown = lambda column, role: (
        f"CASE WHEN {_name(database, 'sees_clear')}({role}) THEN {_name(column)} "
        f"WHEN {_name(database, 'sees_masked')}({role}) THEN {masked[column]} END"
    )
    visible = lambda role: f"{_name(database, 'sees_row')}({role}, dept_tag)"
    for role in roles:
        literal = _texts([role])
        columns = [f"{shown(f.name, literal)} AS {_name(f.name)}" if f.name in masked else _name(f.name) for f in fields]
        spark.sql(
            f"CREATE OR REPLACE VIEW {_name(database, view_name(name, role))} AS "
            f"SELECT {', '.join(columns)} FROM {_name(database, name)} WHERE {visible(literal)}"
        )
    counts = []
    for role in roles:
        altered = " OR ".join(f"NOT ({shown(c, _texts([role]))} <=> {_name(c)})" for c in masked) or "false"
        counts.append(f"named_struct('role', {_texts([role])}, 'n', count_if({visible(_texts([role]))} AND ({altered})))")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_name(database, name + '_masking')} AS SELECT inline(counts) AS (role, masked_rows) "
        f"FROM (SELECT array({', '.join(counts)}) AS counts FROM {_name(database, name)})"
    )


def read_as(spark: SparkSession, name: str, role: str, database: str = DATABASE) -> DataFrame:
    """Table ``name`` as ``role`` sees it, by the rules that the catalog holds."""
    return spark.table(_name(database, view_name(name, role)))


def views_report(spark: SparkSession, names: Sequence[str], roles: Sequence[str], database: str = DATABASE) -> DataFrame:
    """Per role and table, the rows its view gives and those with altered values."""
    out = None
    for name in names:
        rows = None
        for role in roles:
            seen = read_as(spark, name, role, database).agg(F.count(F.lit(1)).alias("visible_rows"))
            seen = seen.select(F.lit(role).alias("role"), F.lit(name).alias("table_name"), "visible_rows")
            rows = seen if rows is None else rows.unionByName(seen)
        part = rows.join(spark.table(_name(database, name + "_masking")), "role")
        out = part if out is None else out.unionByName(part)
    return out
