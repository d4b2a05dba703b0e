"""Append-only, exactly-once outputs of streaming micro-batches.

``foreachBatch`` may run a micro-batch again after a failure. Instead of
overwriting earlier output, every run of a batch (an *attempt*) writes to its
own folder, ``<table>/_batch=<id>/_attempt=<uuid>/``, and the batch becomes
visible only when its commit row is appended to the ``commits`` table, as the
last step of the attempt. Readers see, per batch, one committed attempt;
output of an attempt that failed before committing is never read. Nothing is
ever deleted. Which attempts count is a join with the commit table, whatever
the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kiln.session import materialize

BATCH = "_batch"
ATTEMPT = "_attempt"

COMMIT_SCHEMA = StructType([StructField("batch_id", LongType()), StructField("attempt", StringType())])


def new_attempt() -> str:
    return uuid.uuid4().hex


def folder(path: str, batch_id: int, attempt: str) -> str:
    return f"{path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"


def write_attempt(df: DataFrame, path: str, batch_id: int, attempt: str) -> DataFrame:
    """Write one attempt's rows of the table at ``path`` and read them back."""
    return materialize(df, folder(path, batch_id, attempt))


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Make an attempt's outputs visible (append its commit row)."""
    row = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def committed(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The committed attempt of each batch, of those before ``before`` if given.

    A batch replayed after its commit can hold two committed attempts with the
    same content; every reader picks the same one.
    """
    rows = _read_or_empty(spark, f"{root}/commits", COMMIT_SCHEMA)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return rows.groupBy(F.col("batch_id").alias(BATCH)).agg(F.max("attempt").alias(ATTEMPT))


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Batch and attempt of the latest commit, if there is one."""
    last = committed(spark, root, before).agg(F.max(F.struct(BATCH, ATTEMPT)).alias("last")).first()["last"]
    return tuple(last) if last else None


def read_attempts(spark: SparkSession, path: str, schema: StructType, attempts: DataFrame) -> DataFrame:
    """Rows of ``path`` written by ``attempts``, with their batch and attempt."""
    full = StructType([*schema.fields, StructField(BATCH, LongType()), StructField(ATTEMPT, StringType())])
    return _read_or_empty(spark, path, full).join(attempts, [BATCH, ATTEMPT], "left_semi").select(*full.names)


def read_committed(spark: SparkSession, root: str, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All committed rows of ``root/table``, with their batch and attempt."""
    return read_attempts(spark, f"{root}/{table}", schema, committed(spark, root, before))
