"""Business keys and row positions: largest key, fresh keys, gapless
surrogate keys, resampling and seeded sampling.

Gapless positions over a distributed table (:func:`index_rows`) avoid both a
single-task global ``row_number`` and the gaps of
``monotonically_increasing_id``: rows are range-partitioned and sorted on the
order (with every column as a final tie-break, so the numbering does not
depend on which task produced a row) and stored, which fixes the bounds of the
ranges; each partition's offset is a running sum over its small count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import fresh_dir, materialize
from kiln.functions.keys import increment_key, key_digits, key_number, key_prefix


def index_rows(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_pos``: the 0-based position in ``order`` (gapless).

    Rows tying on ``order`` are ordered by their other columns; identical
    rows are interchangeable. Returns a DataFrame with all columns plus
    ``_pos`` and ``_total`` (the row count).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order) + [c for c in df.columns if c not in order]
    sort_cols = [F.col(c).asc_nulls_first() for c in keys]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = materialize(tagged, fresh_dir(spark, "ranged"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition: a broadcast whose size is bounded by ``n``.
    joined = tagged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return joined.select(*df.columns, (F.col("_offset") + local).alias("_pos"), "_total")


def key_stats(df: DataFrame, key: str) -> DataFrame:
    """One row: the largest well-formed key by number (ties: shortest, then
    smallest text), its number and its digit count."""
    ok = df.where(key_number(F.col(key)).isNotNull())
    best = ok.agg(
        F.min(
            F.struct(
                (-key_number(F.col(key))).alias("neg"),
                F.length(F.col(key)).alias("len"),
                F.col(key).alias("key"),
            )
        ).alias("b")
    )
    k = F.col("b.key")
    return best.select(
        k.alias("max_key"),
        key_number(k).alias("max_number"),
        key_prefix(k).alias("prefix"),
        F.length(key_digits(k)).alias("width"),
    )


def max_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """The largest key by numeric part and the next key to issue."""
    stats = key_stats(df, key)
    return stats.select(
        F.lit(table_name).alias("table_name"),
        "max_key",
        "max_number",
        F.when(F.col("max_key").isNotNull(), increment_key(F.col("prefix"), F.col("max_number"), F.col("width"))).alias(
            "next_key"
        ),
    )


def resample_append(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``df`` plus the rows of :func:`resample_rows`."""
    return df.unionByName(resample_rows(df, key, n, seed))


def resample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` rows drawn uniformly with replacement from ``df``, each with a
    fresh key continuing after the largest key (see :func:`max_key`).

    Each draw picks one of as many boxes as there are rows. The boxes picked
    get the rows of :func:`sample_rows`, a random choice, one each. The table is
    not sorted; the ``n`` rows wanted are ranked in one task.
    """
    spark = df.sparkSession
    stats = key_stats(df, key).first()
    if stats is None or stats["max_key"] is None:
        raise ValueError(f"{key} holds no well-formed key to continue from")
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("_i"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(df.count())).alias("_box")
    )
    draws = draws.withColumn("_rank", F.dense_rank().over(Window.orderBy("_box")))
    rank = F.row_number().over(Window.orderBy("_draw"))
    picked = _drawn(df, n, seed).withColumn("_rank", rank).join(draws, "_rank")
    new_key = increment_key(F.lit(stats["prefix"]), F.lit(stats["max_number"]), F.lit(stats["width"]), F.col("_i"))
    return picked.select(*[new_key.alias(c) if c == key else F.col(c) for c in df.columns])


def ensure_key(df: DataFrame, key: str, prefix: str, order: Sequence[str]) -> DataFrame:
    """Prepend a gapless surrogate key: ``prefix`` + the 1-based position in
    ``order``, zero-padded to the digit count of the row count."""
    indexed = index_rows(df, order)
    width = F.length(F.col("_total").cast("string"))
    surrogate = F.concat(F.lit(prefix), F.lpad((F.col("_pos") + 1).cast("string"), width, "0"))
    return indexed.select(surrogate.alias(key), *df.columns)


def _with_position(df: DataFrame) -> DataFrame:
    """``df`` with the place of each row: its file and its number in that file.

    Spark gives these for rows read from Parquet, also behind filters; any other
    table is stored first."""
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return df.select("*", *place)
    except AnalysisException:
        return materialize(df, fresh_dir(df.sparkSession, "sampled")).select("*", *place)


def _drawn(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows by the smallest seeded hash of their place, with ``_draw``, their order."""
    name = F.element_at(F.split("_file", "/"), -1)
    draw = F.struct(F.xxhash64(F.lit(seed), name, "_row").alias("hash"), "_file", "_row")
    return _with_position(df).withColumn("_draw", draw).orderBy("_draw").limit(n).drop("_file", "_row")


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows drawn without replacement, every position equally
    likely, the same rows for the same seed and input.

    Each position gets a seeded hash and the ``n`` smallest are kept; Spark keeps
    only ``n`` rows per task while doing so (a top-k, not a sort). Copies of a
    row have a position each, so they are drawn independently.
    """
    return _drawn(df, n, seed).select(*df.columns)


# ------------------------------------------------------------ reference SQL

MAX_KEY_SQL = """
WITH k AS (
  SELECT 'jobs_raw' AS table_name, job_id AS key FROM jobs_raw
  UNION ALL SELECT 'production_raw', production_id FROM production_raw),
w AS (
  SELECT table_name, key, regexp_extract(key, '^([A-Za-z]+)([0-9]+)$', 1) AS prefix,
         regexp_extract(key, '^([A-Za-z]+)([0-9]+)$', 2) AS digits
  FROM k WHERE regexp_full_match(key, '^[A-Za-z]+[0-9]+$')),
r AS (
  SELECT *, CAST(digits AS BIGINT) AS num,
         row_number() OVER (PARTITION BY table_name ORDER BY CAST(digits AS BIGINT) DESC, length(key), key) AS rn
  FROM w)
SELECT table_name, key AS max_key, num AS max_number,
       prefix || lpad(CAST(num + 1 AS VARCHAR), CAST(greatest(length(digits), length(CAST(num + 1 AS VARCHAR))) AS INTEGER), '0') AS next_key
FROM r WHERE rn = 1
"""
