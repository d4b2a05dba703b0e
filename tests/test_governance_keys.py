"""Governed reads and keys: reference SQL, masks and key properties."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from table_checks import assert_same_rows, duck_rows, spark_rows
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kiln import contracts
from kiln.operators import governance, keys
from kiln.plans import batch
from kiln.plans import governance as gov_jobs


def test_governed_jobs_matches_sql(spark, sf001):
    got = spark_rows(gov_jobs.governed_read_jobs(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, governance.GOVERNED_READ_JOBS_SQL))


def test_governed_production_matches_sql(spark, sf001):
    got = spark_rows(gov_jobs.governed_read_production(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, governance.GOVERNED_READ_PRODUCTION_SQL))


def test_role_visibility_matches_sql(spark, odd):
    got = spark_rows(gov_jobs.role_row_visibility(spark, odd))
    assert len(got) == 32
    assert_same_rows(got, duck_rows(odd, governance.ROLE_ROW_VISIBILITY_SQL))


def test_number_mask_keeps_type(spark):
    df = spark.createDataFrame(
        [(Decimal(4), 89.45), (Decimal(5), float("nan")), (Decimal(7), None)], "n decimal(3,0), x double"
    )
    out = df.select(
        governance.masked_value(F.col("n"), df.schema["n"].dataType).alias("n"),
        governance.masked_value(F.col("x"), df.schema["x"].dataType).alias("x"),
    )
    assert dict(out.dtypes) == {"n": "decimal(3,0)", "x": "double"}
    rows = out.collect()
    assert [r.n for r in rows] == [Decimal(0), Decimal(1), Decimal(1)]
    assert rows[0].x == 8.95 and rows[1].x != rows[1].x and rows[2].x is None


def test_single_role_view_folds_role(spark, sf001):
    silver = batch.silver_jobs(spark, sf001)
    view = governance.governed_read(silver, contracts.SILVER_JOB_TAGS, "TEST_USER")
    assert view.count() == 0
    planner = governance.governed_read(silver, contracts.SILVER_JOB_TAGS, "STRATEGIC_PLANNING_TEAM")
    assert {r.machine_id for r in planner.collect()} == {contracts.NO_PERMISSION}
    assert planner.schema["machine_id"].metadata == {"sensitivity": "MEDIUM"}


def test_next_key_widths(spark):
    df = spark.createDataFrame([("J009",), ("J999",), ("J1000",), ("J0999",)], "k string")
    assert keys.max_key(df.limit(1), "k", "t").first().next_key == "J010"
    assert keys.max_key(df.where("k = 'J999'"), "k", "t").first().next_key == "J1000"
    assert keys.max_key(df, "k", "t").first().max_key == "J1000"


def test_index_rows_gapless(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("a"), (F.col("id") % 3).alias("b"))
    pos = [r._pos for r in keys.index_rows(df, ["a"], partitions=5).collect()]
    assert sorted(pos) == list(range(1000))


def test_copies_of_a_row_are_drawn_independently(spark):
    rows = spark.createDataFrame([("J1", "a"), ("J1", "a"), ("J2", "b")], "job_id string, v string").coalesce(1)
    path = tempfile.mkdtemp(prefix="kiln-draw-") + "/rows"
    rows.write.parquet(path)
    table = spark.read.parquet(path)
    drawn = [keys.sample_rows(table, 1, seed).first().v for seed in range(60)]
    assert 10 <= drawn.count("b") <= 30  # a third of the draws
    assert keys.sample_rows(rows.withColumn("w", F.lit(1)), 5, 1).count() == 3
    assert keys.resample_rows(table, "job_id", 20, 1).count() == 20


def test_key_with_a_line_end_is_no_key(spark):
    table = spark.createDataFrame([("J999\n",), ("J12",)], "job_id string")
    assert keys.max_key(table, "job_id", "t").first().max_key == "J12"


def test_masked_numbers_are_rounded_once(spark):
    values = [0.44999999999999996, 0.45, -0.45, 7.0]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    masked = [r[0] for r in table.select(governance.masked_value(F.col("v"), DoubleType())).collect()]
    assert masked == [0.04, 0.05, -0.05, 0.7]
