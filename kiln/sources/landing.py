"""Landing files given as text lines: listing, version choice and typed loads.

A landing folder ("stage") holds CSV files that may be written more than once
under the same path. The table of lines has one row per (stage, path,
modified, line_no). Loads read each matching path once, from its earliest
version, skip the header, split each line into CSV fields and type them
against a Bronze contract. A line that breaks the format or a type is
rejected with its reasons instead of failing the load.

Everything is expressed with built-in column expressions (regular
expressions, ``try_cast``), so the parsing runs on the executors inside
generated code; the only shuffles are the small per-file aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln import contracts
from kiln.contracts import Field
from kiln.functions.text import csv_fields, csv_value, csv_well_formed, strip_line_end

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
TRUE_WORDS = ("1", "true", "t", "yes", "y", "on")
FALSE_WORDS = ("0", "false", "f", "no", "n", "off")

VERSION_KEYS = ["stage", "path", "modified"]


def file_versions(lines: DataFrame) -> DataFrame:
    """One row per written file version with its line count."""
    return lines.groupBy(*VERSION_KEYS).agg(F.count(F.lit(1)).alias("line_count"))


def list_landing_files(lines: DataFrame) -> DataFrame:
    """Every path present now: its latest version and that version's lines.

    Pure aggregation (no window), so a folder with a huge file or many
    versions of one path is combined map-side before the shuffle.
    """
    latest = file_versions(lines).groupBy("stage", "path").agg(
        F.max(F.struct("modified", "line_count")).alias("v")
    )
    return latest.select(
        "stage",
        "path",
        F.col("v.modified").alias("modified"),
        F.col("v.line_count").cast("bigint").alias("line_count"),
    )


def earliest_versions(lines: DataFrame, stage: str, path_pattern: str) -> DataFrame:
    """(stage, path, modified) of the first version of each matching path."""
    return (
        lines.where((F.col("stage") == stage) & F.col("path").rlike(path_pattern))
        .groupBy("stage", "path")
        .agg(F.min("modified").alias("modified"))
    )


def read_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """The lines of the chosen file versions (a semi join on the version key)."""
    return lines.join(versions.select(*VERSION_KEYS), VERSION_KEYS, "left_semi")


def typed_expr(value: Column, f: Field) -> Column:
    """The value typed under its contract; null when it does not convert."""
    if f.kind == "string":
        return value
    if f.kind == "decimal":
        return F.when(value.rlike(DECIMAL_TEXT), value.try_cast(f.spark_type))
    if f.kind == "double":
        return F.when(value.rlike(NUMBER_TEXT) | (value == "NaN"), value.try_cast("double"))
    if f.kind == "timestamp":
        return F.when(value.rlike(TIMESTAMP_TEXT), value.try_cast("timestamp_ntz"))
    if f.kind == "boolean":
        low = F.lower(value)
        return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
    raise ValueError(f"unknown field kind {f.kind}")


_REASON_SUFFIX = {
    "decimal": "not_decimal",
    "double": "not_number",
    "timestamp": "not_timestamp",
    "boolean": "not_boolean",
}


def reason_expr(value: Column, typed: Column, f: Field) -> Column:
    """The reason code when a present value breaks its contract, else null."""
    if f.kind == "string":
        if f.max_length is None:
            return F.lit(None).cast("string")
        return F.when(value.isNotNull() & (F.char_length(value) > f.max_length), F.lit(f"{f.name}_too_long"))
    return F.when(value.isNotNull() & typed.isNull(), F.lit(f"{f.name}_{_REASON_SUFFIX[f.kind]}"))


def typed_value(value: Column, f: Field) -> tuple[Column, Column]:
    """(typed value, reason or null) for one field value under its contract."""
    typed = typed_expr(value, f)
    return typed, reason_expr(value, typed, f)


def _once(*cols: Column) -> Column:
    """Evaluate ``cols`` once per row as generator output.

    A one-element ``inline`` turns the expressions into attributes of a
    Generate node, which predicates are not pushed below, so later filters
    on the results never re-evaluate (and duplicate) the expensive parsing.
    """
    return F.inline(F.array(F.struct(*cols)))


def _split(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Data lines (line_no > 1) with their raw CSV fields, split once."""
    text = strip_line_end(F.col("line"))
    return lines.where(F.col("line_no") > 1).select(
        *keep, _once(csv_fields(text).alias("_raw"), csv_well_formed(text).alias("_ok"))
    )


def type_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Split and type every data line (line_no > 1) of ``lines``.

    Returns the version key, ``line_no``, ``line``, the typed columns of
    ``fields`` (null where rejected) and ``reasons``, the sorted reason codes
    (empty for a line that loads). Each step (split, field text, typed value,
    reasons) is evaluated once per line.
    """
    keys = [*VERSION_KEYS, "line_no", "line"]
    n = len(fields)
    body = _split(lines, keys)
    texts = body.select(
        *keys,
        "_ok",
        F.size("_raw").alias("_n"),
        _once(*[csv_value(F.get(F.col("_raw"), i)).alias(f"_v{i}") for i in range(n)]),
    )
    typed = texts.select(
        *keys,
        "_ok",
        "_n",
        *[f"_v{i}" for i in range(n)],
        _once(*[typed_expr(F.col(f"_v{i}"), f).cast(f.spark_type).alias(f"_t{i}") for i, f in enumerate(fields)]),
    )
    shape = [F.when(~F.col("_ok"), F.lit("malformed_quotes")), F.when(F.col("_n") != n, F.lit("field_count"))]
    values = [reason_expr(F.col(f"_v{i}"), F.col(f"_t{i}"), f) for i, f in enumerate(fields)]
    shaped = F.col("_ok") & (F.col("_n") == n)
    reasons = F.when(shaped, F.array_sort(F.array_compact(F.array(*shape, *values)))).otherwise(
        F.array_compact(F.array(*shape))
    )
    return typed.select(
        *keys,
        *[F.when(shaped, F.col(f"_t{i}")).alias(f.name) for i, f in enumerate(fields)],
        reasons.alias("reasons"),
    )


def field_texts(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Field values as text (before typing) of the data lines that split into
    exactly ``len(fields)`` fields, named by the fields' header names."""
    body = _split(lines, ["path", "line_no"])
    shaped = body.where(F.col("_ok") & (F.size("_raw") == len(fields)))
    return shaped.select(
        "path", "line_no", *[csv_value(F.get(F.col("_raw"), i)).alias(f.header) for i, f in enumerate(fields)]
    )


def split_loaded(typed: DataFrame, fields: Sequence[Field], dept: str) -> tuple[DataFrame, DataFrame]:
    """(loaded Bronze rows, rejected lines) from :func:`type_lines` output."""
    ok = F.size("reasons") == 0
    loaded = typed.where(ok).select(
        "path",
        "line_no",
        *[f.name for f in fields],
        F.lit(dept).alias("dept_tag"),
    )
    rejected = typed.where(~ok).select(*VERSION_KEYS, "line_no", "line", "reasons")
    return loaded, rejected


def load_audit(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Per read file version: data lines, loaded rows and rejected lines.

    ``lines`` are the lines of the read versions, header included, so a
    header-only file still appears (with zeros).
    """
    per_file = lines.groupBy(*VERSION_KEYS).agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    loaded = typed.groupBy(*VERSION_KEYS).agg(F.count_if(F.size("reasons") == 0).alias("loaded_rows"))
    return (
        per_file.join(loaded, VERSION_KEYS, "left")
        .select(
            "stage",
            "path",
            "modified",
            F.col("data_lines").cast("bigint").alias("data_lines"),
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        )
        .withColumn("rejected_lines", F.col("data_lines") - F.col("loaded_rows"))
    )


def load_stage(
    lines: DataFrame,
    stage: str,
    path_pattern: str,
    fields: Sequence[Field],
    dept: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(Bronze rows, rejected lines, per-file audit) of one landing folder."""
    chosen = read_versions(lines, earliest_versions(lines, stage, path_pattern))
    typed = type_lines(chosen, fields)
    loaded, rejected = split_loaded(typed, fields, dept)
    return loaded, rejected, load_audit(chosen, typed)


def load_jobs(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Job files of the hybrid folder: ``.csv`` in any case, any subfolder."""
    return load_stage(
        lines, contracts.JOB_STAGE, contracts.JOB_PATH_PATTERN, contracts.JOB_FIELDS, contracts.JOB_DEPT
    )


def load_production(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Production files of the defect folder's ingest subfolder, ``.csv`` exactly."""
    return load_stage(
        lines,
        contracts.PRODUCTION_STAGE,
        contracts.PRODUCTION_PATH_PATTERN,
        contracts.PRODUCTION_FIELDS,
        contracts.PRODUCTION_DEPT,
    )


def rewritten_files(lines: DataFrame, stage: str, path_pattern: str) -> DataFrame:
    """Matching paths with more than one version: the first, which loads read, and
    the latest."""
    return (
        lines.where((F.col("stage") == stage) & F.col("path").rlike(path_pattern))
        .groupBy("stage", "path")
        .agg(F.min("modified").alias("loaded_modified"), F.max("modified").alias("current_modified"))
        .where(F.col("loaded_modified") < F.col("current_modified"))
    )


def stale_loads(lines: DataFrame, stage: str, path_pattern: str, fields: Sequence[Field]) -> DataFrame:
    """Files of one folder that were rewritten after their load.

    Compares the rows that load from the first version of a path with those of
    its latest one, repeats counted: ``missing_rows`` never reached Bronze,
    ``obsolete_rows`` are there but no longer in the file.
    """
    rewritten = rewritten_files(lines, stage, path_pattern)
    ends = rewritten.select(
        "stage",
        "path",
        F.inline(
            F.array(
                F.struct(F.col("loaded_modified").alias("modified"), F.lit(-1).alias("side")),
                F.struct(F.col("current_modified").alias("modified"), F.lit(1).alias("side")),
            )
        ),
    )
    loaded = type_lines(read_versions(lines, ends), fields).where(F.size("reasons") == 0)
    surplus = (
        loaded.join(ends, VERSION_KEYS)
        .groupBy("stage", "path", *[f.name for f in fields])
        .agg(F.sum("side").alias("surplus"))
        .groupBy("stage", "path")
        .agg(
            F.sum(F.greatest(F.col("surplus"), F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("obsolete_rows"),
        )
    )
    # A file whose versions both load nothing has no rows to compare.
    return rewritten.join(surplus, ["stage", "path"], "left").fillna(0, ["missing_rows", "obsolete_rows"])


# ------------------------------------------------------------ reference SQL

LIST_LANDING_FILES_SQL = """
WITH v AS (SELECT stage, path, modified, count(*) AS line_count FROM landing_lines GROUP BY ALL)
SELECT stage, path, modified, line_count FROM (
  SELECT *, row_number() OVER (PARTITION BY stage, path ORDER BY modified DESC) AS rn FROM v)
WHERE rn = 1
"""
