"""Keys that last: a stored register of the keys issued to records that arrive
without one.

A record is a combination of values. Its first delivery decides its number, and
the register keeps it: later loads continue after the last number, and a record
delivered again gets the key it has. Each take of loads appends to the register
and counts once it is committed (:mod:`kiln.streaming.batches`), so a take that
failed half way issues nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from kiln.functions.keys import increment_key
from kiln.operators.keys import index_rows
from kiln.streaming import batches

TABLE = "register"


def _schema(loads: StructType, values: Sequence[str], time: str) -> StructType:
    kept = [StructField(c, loads[c].dataType) for c in (*values, time)]
    return StructType([*kept, StructField("number", LongType()), StructField("width", IntegerType()), StructField("deliveries", LongType())])


def take_loads(loads: DataFrame, root: str, values: Sequence[str], order: Sequence[str]) -> None:
    """Issue keys to the new records of ``loads`` and count all deliveries.

    ``order`` is the order of delivery and starts with the time of the load. Loads
    are taken whole and in order of time, one or several at once: the keys are the
    same. Null equals null, NaN equals NaN and 0 equals -0. The first load's number
    of records sets how many digits a key has at least.
    """
    spark, time = loads.sparkSession, order[0]
    schema = _schema(loads.schema, values, time)
    last = batches.last_committed(spark, root)
    take, attempt = (last[0] + 1 if last else 0), batches.new_attempt()
    issued = batches.read_committed(spark, root, TABLE, schema)
    known = issued.agg(F.coalesce(F.max("number"), F.lit(0)).alias("number"), F.max("width").alias("width")).first()

    delivered = loads.groupBy(*values).agg(F.min(F.struct(*order)).alias("first"), F.count(F.lit(1)).alias("deliveries"))
    none = F.lit(None).cast(delivered.schema["first"].dataType)
    both = delivered.withColumn("number", F.lit(None).cast("long")).unionByName(
        issued.select(*values, none.alias("first"), F.lit(0).cast("long").alias("deliveries"), "number")
    )
    records = both.groupBy(*values).agg(F.min("first").alias("first"), F.sum("deliveries").alias("deliveries"), F.max("number").alias("number"))
    records = records.where("deliveries > 0")
    new = index_rows(records.where("number IS NULL").select("first", *values, "deliveries"), ["first"])
    width = known["width"]
    if width is None:
        start = new.agg(F.min(f"first.{time}")).first()[0]
        width = len(str(new.where(F.col(f"first.{time}") == F.lit(start).cast(schema[time].dataType)).count()))
    new = new.withColumn("number", F.col("_pos") + known["number"] + 1).drop("_pos", "_total")
    rows = new.unionByName(records.where("number IS NOT NULL")).withColumns({time: F.col(f"first.{time}"), "width": F.lit(width)})
    batches.write_attempt(rows.select(*schema.names), f"{root}/{TABLE}", take, attempt)
    batches.commit(spark, root, take, attempt)


def issued_keys(spark: SparkSession, loads: StructType, root: str, key: str, prefix: str, values: Sequence[str], time: str) -> DataFrame:
    """One row per record: its key, its values, when it was first loaded and how
    often it was delivered. ``loads`` is the schema of the loads."""
    rows = batches.read_committed(spark, root, TABLE, _schema(loads, values, time))
    records = rows.groupBy("number", "width").agg(
        F.min_by(F.struct(*values), batches.BATCH).alias("v"), F.min(time).alias("first_loaded"), F.sum("deliveries").alias("deliveries")
    )
    name = increment_key(F.lit(prefix), F.col("number"), F.col("width"), 0)
    return records.select(name.alias(key), "v.*", "first_loaded", "deliveries")
