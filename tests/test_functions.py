"""Column functions at their boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kiln.functions import (
    bucket_ranges,
    bucket_thresholds,
    fractional_part,
    increment_key,
    label_flag,
    minutes_between,
    next_key,
    truncate_day,
)
from kiln.functions import metrics, text
from kiln.operators import governance


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_batch_grading_boundaries(spark):
    values = [None, 99, 100, 324, 325, 549, 550, 774, 775, 999, 1000]
    got = _one(spark, [None if v is None else Decimal(v) for v in values], "x decimal(10,0)", bucket_ranges)
    assert got == [
        "UNKNOWN", "UNKNOWN", "LOW", "LOW", "MID_LOW", "MID_LOW", "MID_HIGH", "MID_HIGH", "HIGH", "HIGH", "UNKNOWN",
    ]


def test_merge_grading_boundaries(spark):
    values = [None, 99, 100, 299, 300, 599, 600, 899, 900]
    got = _one(spark, [None if v is None else Decimal(v) for v in values], "x decimal(10,0)", bucket_thresholds)
    assert got == [None, "LOW", "MID_LOW", "MID_LOW", "MID", "MID", "MID_HIGH", "MID_HIGH", "HIGH"]


def test_flag_labels(spark):
    assert _one(spark, [False, True, None], "x boolean", label_flag) == ["낮음", "높음", "Undefined"]
    assert _one(spark, [0, 1, None], "x int", label_flag) == ["낮음", "높음", "Undefined"]


def test_next_key_keeps_width(spark):
    got = _one(spark, ["J009", "J999", "J1000", "P0006000", "bad", None], "x string", next_key)
    assert got == ["J010", "J1000", "J1001", "P0006001", None, None]
    df = spark.createDataFrame([("J", 999, 3)], "p string, n bigint, w int")
    assert df.select(increment_key(F.col("p"), F.col("n"), F.col("w"), 2)).first()[0] == "J1001"


def test_minutes_count_boundaries(spark):
    rows = [
        (dt.datetime(2026, 1, 1, 10, 0, 59), dt.datetime(2026, 1, 1, 10, 1, 0)),
        (dt.datetime(2026, 1, 1, 10, 1, 0), dt.datetime(2026, 1, 1, 10, 0, 59)),
        (dt.datetime(2026, 1, 1, 10, 0, 0), dt.datetime(2026, 1, 1, 10, 0, 59)),
        (dt.datetime(2026, 1, 1, 23, 59, 0), dt.datetime(2026, 1, 2, 0, 1, 0)),
        (None, dt.datetime(2026, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between(F.col("a"), F.col("b"))).collect()] == [1, -1, 0, 2, None]


def test_day_mask_and_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 4, 17, 45, 1, 5),)], "t timestamp_ntz")
    row = df.select(
        truncate_day(F.col("t")).alias("d"),
        governance.masked_value(F.col("t"), df.schema["t"].dataType).alias("m"),
    ).first()
    assert row.d == row.m == dt.datetime(2026, 3, 4)
    assert _one(spark, [2.5, -2.5, 3.0], "x double", fractional_part) == [0.5, 0.5, 0.0]


def test_text_mask_even_for_null(spark):
    df = spark.createDataFrame([("M01",), (None,)], "x string")
    role = F.lit("STRATEGIC_PLANNING_TEAM")
    got = [r[0] for r in df.select(governance.mask_column(F.col("x"), df.schema["x"].dataType, role)).collect()]
    assert got == ["**No permission**", "**No permission**"]
    other = [r[0] for r in df.select(governance.mask_column(F.col("x"), df.schema["x"].dataType, F.lit("TEST_USER"))).collect()]
    assert other == [None, None]


def test_means_are_rounded_once_from_the_exact_value(spark):
    rows = [(Decimal("50.00"), 10_001), (Decimal("14.74"), 4), (Decimal("-0.05"), 10), (Decimal("0.00"), 0), (None, 3)]
    df = spark.createDataFrame(rows, "total decimal(20,2), n long")
    got = [r[0] for r in df.select(metrics.rounded_ratio(F.col("total"), F.col("n"))).collect()]
    assert got == [0.0, 3.69, -0.01, None, None]


def test_minutes_count_boundaries_before_1970(spark):
    sql = "SELECT TIMESTAMP_NTZ'1969-12-31 23:58:30' a, TIMESTAMP_NTZ'1969-12-31 23:59:00' b, TIMESTAMP_NTZ'1970-01-01 00:01:00' c"
    row = spark.sql(sql).select(*[metrics.minutes_between(F.col(x), F.col(y)) for x, y in ("ab", "bc", "ca")]).first()
    assert tuple(row) == (1, 2, -3)


def test_long_quoted_fields_and_line_ends(spark):
    long = '"' + "x" * 1_000_000 + '"'
    df = spark.createDataFrame([(long,), ("," * 100_000,), ('a,"b""c,d"',), ('a"b',), ("a\r\r",)], "line string")
    ok = [r[0] for r in df.select(text.csv_well_formed(F.col("line"))).collect()]
    assert ok == [True, True, True, False, True]
    assert df.select(text.strip_line_end(F.col("line"))).collect()[4][0] == "a\r"
