"""Landing loads against a character-by-character Python reading of the same
lines: version choice, CSV quoting rules, typing and rejection."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from table_checks import assert_same_rows, data_dir, spark_rows

from kiln import contracts
from kiln.plans import batch


def split_csv(line):
    """Fields of one line, or None when the quoting is broken. Unquoted empty
    is None, a quoted field is unquoted with doubled quotes collapsed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j] if j > i else None)
            i = j
        if i >= n:
            return fields
        if line[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(None)
            return fields


def to_decimal(v, p, s):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v):
        return None
    try:
        d = Decimal(v).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** (p - s) else None


def to_double(v):
    if v == "NaN":
        return float("nan")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return None
    return float(v)


def to_timestamp(v):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]+))?", v)
    if not m:
        return None
    frac = (m.group(8) or "0")[:6].ljust(6, "0")
    try:
        return dt.datetime(*[int(m.group(k)) for k in range(1, 7)], int(frac))
    except ValueError:
        return None


def to_bool(v):
    low = v.lower()
    if low in ("1", "true", "t", "yes", "y", "on"):
        return True
    if low in ("0", "false", "f", "no", "n", "off"):
        return False
    return None


def convert(v, f):
    """(ok, typed value) of one field text under its contract."""
    if v is None:
        return True, None
    if f.kind == "string":
        return (f.max_length is None or len(v) <= f.max_length), v
    t = {
        "decimal": lambda x: to_decimal(x, f.precision, f.scale),
        "double": to_double,
        "timestamp": to_timestamp,
        "boolean": to_bool,
    }[f.kind](v)
    return t is not None, t


def brute_load(rows, stage, pattern, fields, dept):
    first = {}
    for r in rows:
        if r["stage"] == stage and re.search(pattern, r["path"]):
            first[r["path"]] = min(first.get(r["path"], r["modified"]), r["modified"])
    out = []
    for r in rows:
        if r["stage"] != stage or first.get(r["path"]) != r["modified"] or r["line_no"] <= 1:
            continue
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        vals = split_csv(line)
        if vals is None or len(vals) != len(fields):
            continue
        typed = [convert(v, f) for v, f in zip(vals, fields)]
        if all(ok for ok, _ in typed):
            out.append((r["path"], r["line_no"], *[t for _, t in typed], dept))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_load_matches_python(spark, folder):
    root = data_dir(folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/landing_lines.parquet").collect()]
    expected = brute_load(rows, contracts.JOB_STAGE, contracts.JOB_PATH_PATTERN, contracts.JOB_FIELDS, "PRODUCTION")
    assert_same_rows(spark_rows(batch.load_jobs_landing(spark, root)), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_production_load_matches_python(spark, folder):
    root = data_dir(folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/landing_lines.parquet").collect()]
    expected = brute_load(
        rows, contracts.PRODUCTION_STAGE, contracts.PRODUCTION_PATH_PATTERN, contracts.PRODUCTION_FIELDS, "QUALITY"
    )
    assert_same_rows(spark_rows(batch.load_production_landing(spark, root)), expected)


def test_csv_rules_on_made_up_lines(spark):
    # Made-up landing lines covering the quoting rules.
    lines = [
        'a,"b,c","say ""hi""",,""',
        '"x"y,z',
        'a,b"c',
        "trailing,",
        ",lead",
    ]
    from pyspark.sql import functions as F

    from kiln.functions.text import csv_fields, csv_value, csv_well_formed

    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select(
        csv_well_formed(F.col("line")).alias("ok"),
        F.transform(csv_fields(F.col("line")), csv_value).alias("v"),
    ).collect()
    for line, row in zip(lines, got):
        expected = split_csv(line)
        assert row.ok == (expected is not None), line
        if expected is not None:
            assert list(row.v) == expected, line


def test_numbers_and_times_are_the_whole_value(spark):
    from pyspark.sql import functions as F

    from kiln.sources.landing import typed_expr

    fields = {f.name: f for f in contracts.JOB_FIELDS}
    for name, text in (("material_used", "1.5"), ("scheduled_start", "2026-01-02 03:04:05")):
        values = spark.createDataFrame([(text,), (text + "\r",), (text + "\n",), (" " + text,)], "v string")
        typed = values.select(typed_expr(F.col("v"), fields[name]).isNotNull()).collect()
        assert [r[0] for r in typed] == [True, False, False, False]
