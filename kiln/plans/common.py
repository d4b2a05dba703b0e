"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import apply_runtime_conf, fresh_dir, materialize, shared_dir
from kiln.sources.tables import read_table


def warehouse(spark: SparkSession, *parts: str) -> str:
    """Location of a stored table: ``<shared>/warehouse/<layer>/<name>``."""
    return shared_dir(spark, "warehouse", *parts)


def new_version(spark: SparkSession, *parts: str) -> str:
    """A new folder ``<warehouse>/<parts>/version=<time>-<id>`` for one run's
    output. Earlier versions are left in place."""
    version = f"version={time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    return warehouse(spark, *parts, version)


def publish(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Store ``df`` as the current version of the table ``layer/name``, read it back.

    The version counts from when it is recorded, after all its rows are written,
    so a reader never meets a half-written table."""
    spark = df.sparkSession
    path = new_version(spark, layer, name)
    table = materialize(df, path)
    record = spark.range(1).select(F.lit(time.time_ns()).alias("written"), F.lit(path).alias("path"))
    record.write.mode("append").parquet(warehouse(spark, "versions", layer, name))
    return table


def current_path(spark: SparkSession, layer: str, name: str) -> str:
    """Where the table ``layer/name`` lies as last published."""
    versions = spark.read.parquet(warehouse(spark, "versions", layer, name))
    return versions.agg(F.max_by("path", F.struct("written", "path"))).first()[0]


def current(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """The table ``layer/name`` as last published."""
    return spark.read.parquet(current_path(spark, layer, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored for the steps of this run that read it several times."""
    return materialize(df, fresh_dir(df.sparkSession, "staging", name))


def staged_by(df: DataFrame, name: str, column: str) -> DataFrame:
    """As :func:`staged`, in a folder for each value of ``column``, so that a filter on
    it reads those rows only."""
    path = fresh_dir(df.sparkSession, "staging", name)
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw input table under ``root``, with the session set up for the jobs."""
    apply_runtime_conf(spark)
    return read_table(spark, root, name)
