"""Distributed profiling and exploratory statistics.

Every operator returns a *long* table (one row per column, or per column and
value) computed with one aggregate or one unpivot over the input, so the
number of scans does not grow with the number of columns. NaN counts as
missing throughout. Quantiles are exact (``percentile``, linear
interpolation at position ``(n - 1) q``); :func:`approx_quantiles` is the
bounded-memory alternative for very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from kiln.functions.metrics import fractional_part, no_nan
from kiln.functions.text import render_text
from kiln.session import fresh_dir, materialize


def _types(df: DataFrame) -> dict[str, DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _present(col: Column, data_type: DataType) -> Column:
    """The value with NaN turned into null."""
    return no_nan(col, data_type)


def _long(df: DataFrame, cols: Sequence[str], value: str = "value", cast: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (``column_name``, ``value``) with one type.

    Implemented as a generator over an array of structs, so it is one pass
    over the input; NaN becomes null.
    """
    types = _types(df)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), _present(F.col(c), types[c]).cast(cast).alias(value))
            for c in cols
        ]
    )
    return df.select(*keep, F.inline(pairs))


def _stack_agg(row: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Reshape one wide aggregate row (``<field>__<i>`` columns) into one row
    per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{i}").alias(f) for f in fields])
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*structs)))


# ------------------------------------------------------------------- columns

def column_info(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: 1-based position, Spark type, non-missing count, rows."""
    types = _types(df)
    cols = df.columns
    aggs = [F.count(_present(F.col(c), types[c])).alias(f"nn__{i}") for i, c in enumerate(cols)]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(types[c].simpleString()).alias("data_type"),
            F.col(f"nn__{i}").alias("non_null_count"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*structs)), F.col("rows").alias("row_count"))


def _exact_text(df: DataFrame, col: str) -> Column:
    """The value as text that is equal for equal values only; NaN is null."""
    kind = _types(df)[col]
    value = _present(F.col(col), kind)
    if isinstance(kind, (DoubleType, FloatType)):
        value = value + F.lit(0.0)  # -0.0 equals 0.0
    return value.cast("string")


def _distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name`` and ``distinct_count`` of every column.

    One table of column and value is grouped once, so a row isn't copied at full
    width for each column. A null value keeps a column without values in it.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _exact_text(df, c).alias("value")) for c in cols])))
    none = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"), F.lit(None).cast("string").alias("value"))
    values = long.unionByName(none).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("column_name").agg(F.count("value").alias("distinct_count"))


def distinct_counts(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-missing values per column (strings compared exactly)."""
    return _distinct(df, list(cols or df.columns)).select(F.lit(table_name).alias("table_name"), "column_name", "distinct_count")


def key_candidates(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Unique ratio per column and whether it could be a primary key.

    A numeric column holding any value with a fractional part is continuous
    and never a key candidate, even with ratio 1.
    """
    types = _types(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        v = _present(F.col(c), types[c])
        if isinstance(types[c], NumericType):
            aggs.append(F.coalesce(F.max(fractional_part(v) != 0), F.lit(False)).alias(f"c__{i}"))
        else:
            aggs.append(F.lit(False).alias(f"c__{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c__{i}").alias("c"))
        for i, c in enumerate(cols)
    ]
    distinct = _distinct(df, cols).withColumnRenamed("distinct_count", "u")
    long = row.select("rows", F.inline(F.array(*structs))).join(distinct, "column_name")
    ratio = F.try_divide(F.col("u").cast("double"), F.col("rows").cast("double"))
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("u").cast("bigint").alias("n_unique"),
        F.col("rows").cast("bigint").alias("total_rows"),
        ratio.alias("unique_ratio"),
        F.col("c").alias("is_continuous"),
        ((ratio == 1.0) & ~F.col("c")).alias("is_key_candidate"),
    )


def inspect_categoricals(df: DataFrame, cols: Sequence[str], top_n: int = 10) -> DataFrame:
    """Per categorical column: totals, nulls, distinct count and the ``top_n``
    most frequent values (null is a value; ties by value, null last)."""
    long = _long(df, cols, cast="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    per_column = counts.groupBy("column_name").agg(
        F.sum("value_count").alias("total_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("value_count")).otherwise(0)).alias("non_null_count"),
        F.count("value").alias("distinct_count"),
    )
    # One row per column: a broadcast bounded by the number of columns.
    totals = counts.join(F.broadcast(per_column), "column_name")
    w = Window.partitionBy("column_name").orderBy(F.desc("value_count"), F.asc_nulls_last("value"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select(
        "column_name",
        F.col("rank").cast("int").alias("rank"),
        "value",
        F.col("value_count").cast("bigint").alias("value_count"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("non_null_count").cast("bigint").alias("non_null_count"),
        (F.col("total_rows") - F.col("non_null_count")).cast("bigint").alias("null_count"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
    )


# ------------------------------------------------------------------ numbers

QUARTILES = [0.25, 0.5, 0.75]


def exact_quantiles(
    long: DataFrame, keys: Sequence[str], qs: Sequence[float], value: str = "value", partitions: int | None = None
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``, without gathering
    a group in one task.

    The value at 0-based position ``(n - 1) q`` of the sorted non-null
    values, interpolated linearly between neighbours. Steps: distinct values
    with their counts (combined map-side, so a value repeated a billion
    times is one row); a range-partitioned sort of those; running counts
    within each partition; per-partition offsets from a small table
    (partitions x groups rows); finally the values at the needed ranks.
    Returns ``keys`` and ``q``, an array with one entry per ``qs``; groups
    without values are absent.
    """
    spark = long.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    counts = long.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    order = [*keys, value]
    ranged = counts.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    running = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # Stored, because the ranges would get other bounds if they were drawn again.
    run = materialize(tagged.withColumn("_run", F.sum("_c").over(running)), fresh_dir(spark, "ranged"))
    part_tot = run.groupBy("_pid", *keys).agg(F.max("_run").alias("_tot"))
    offsets = part_tot.select(
        "_pid",
        *keys,
        (F.sum("_tot").over(Window.partitionBy(*keys).orderBy("_pid")) - F.col("_tot")).alias("_off"),
        F.sum("_tot").over(Window.partitionBy(*keys)).alias("_n"),
    )
    # At most partitions x groups rows: a bounded broadcast.
    ranked = run.join(F.broadcast(offsets), ["_pid", *keys]).select(
        *keys, value, (F.col("_off") + F.col("_run") - F.col("_c")).alias("_start"), (F.col("_off") + F.col("_run")).alias("_end")
    )
    sizes = offsets.select(*keys, "_n").distinct()
    wanted = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("qi"),
                    ((F.col("_n") - 1) * F.lit(q)).alias("pos"),
                )
                for i, q in enumerate(qs)
            ]
        )
    )
    targets = sizes.select(*keys, wanted.alias("t")).select(
        *keys,
        F.col("t.qi").alias("qi"),
        F.col("t.pos").alias("pos"),
        F.floor(F.col("t.pos")).alias("lo"),
        F.ceil(F.col("t.pos")).alias("hi"),
    )
    # Groups x quantiles rows: a bounded broadcast; each value row matches
    # only the few targets whose rank it covers.
    hit = ranked.join(
        F.broadcast(targets),
        [ranked[k].eqNullSafe(targets[k]) for k in keys]
        + [
            ((targets["lo"] >= ranked["_start"]) & (targets["lo"] < ranked["_end"]))
            | ((targets["hi"] >= ranked["_start"]) & (targets["hi"] < ranked["_end"]))
        ],
    ).select(
        *[ranked[k] for k in keys],
        targets["qi"],
        targets["pos"],
        targets["lo"],
        targets["hi"],
        ranked[value].alias("_v"),
        ranked["_start"],
        ranked["_end"],
    )

    def covers(rank: str) -> Column:
        return (F.col(rank) >= F.col("_start")) & (F.col(rank) < F.col("_end"))

    per_q = hit.groupBy(*keys, "qi", "pos", "lo").agg(
        F.max(F.when(covers("lo"), F.col("_v"))).alias("_lv"),
        F.max(F.when(covers("hi"), F.col("_v"))).alias("_hv"),
    )
    interp = F.col("_lv") + (F.col("_hv") - F.col("_lv")) * (F.col("pos") - F.col("lo"))
    per_q = per_q.select(*keys, "qi", F.when(F.col("pos") == F.col("lo"), F.col("_lv")).otherwise(interp).alias("v"))
    grouped = per_q.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("qi", "v"))).alias("_qs"))
    return grouped.select(*keys, F.transform("_qs", lambda x: x["v"]).alias("q"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per
    column, over values that are neither null nor NaN."""
    long = _long(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    stats = moments.join(exact_quantiles(long, ["column_name"], QUARTILES), "column_name", "left")
    return stats.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def text_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, unique, top (ties to the smallest text) and freq per column,
    with values as text (flags as 'true'/'false')."""
    counts = _long(df, cols, cast="string").groupBy("column_name", "value").agg(F.count("value").alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count("value").alias("unique"),
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))).alias("top"),
    )
    return per_col.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        F.col("unique").cast("bigint").alias("unique"),
        F.col("top.value").alias("top"),
        (-F.col("top.neg")).cast("bigint").alias("freq"),
    )


def describe_all(df: DataFrame, measures: Sequence[str], others: Sequence[str]) -> DataFrame:
    """:func:`describe_numeric` for ``measures`` and :func:`text_summary`
    for ``others``, in one table (absent statistics are null). Every column
    has a row, also where it or the whole table holds no value."""
    numeric = describe_numeric(df, measures)
    text = text_summary(df, others)
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in [*measures, *others]])).alias("column_name"))
    full = names.join(numeric.unionByName(text, allowMissingColumns=True), "column_name", "left")
    full = full.withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))
    full = full.withColumn(
        "unique", F.when(F.col("column_name").isin(*others), F.coalesce("unique", F.lit(0).cast("bigint")))
    )
    return full.select(
        "column_name", "count", "unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value and their share of non-null rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(col, F.col("row_count").cast("bigint"), (F.col("row_count") / total).alias("share"))


def grouped_counts(df: DataFrame, keys: Sequence[str], drop_nulls: bool = True) -> DataFrame:
    """Rows per combination of ``keys``; rows with a null key are left out
    when ``drop_nulls``."""
    if drop_nulls:
        src = df.where(F.lit(True) if not keys else _all_present(keys))
    else:
        src = df
    return src.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def cross_tab(df: DataFrame, row: str, col: str, values: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Wide count table of ``row`` against the listed ``values`` of ``col``;
    empty cells are 0 and rows with a null on either side are left out."""
    src = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    aggs = [F.count_if(F.col(col) == v).cast("bigint").alias(n) for v, n in zip(values, names)]
    return src.groupBy(row).agg(*aggs)


def missing_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null and non-null rows per column."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"m__{i}") for i, c in enumerate(cols)]
    )
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m__{i}").alias("m")) for i, c in enumerate(cols)]
    long = row.select("rows", F.inline(F.array(*structs)))
    return long.select(
        "column_name",
        F.col("m").cast("bigint").alias("missing_count"),
        (F.col("rows") - F.col("m")).cast("bigint").alias("present_count"),
    )


def zero_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zeros per column (NaN and null are not zero) and their percentage of
    all rows, unrounded."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c) == 0).alias(f"z__{i}") for i, c in enumerate(cols)]
    )
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"z__{i}").alias("z")) for i, c in enumerate(cols)]
    long = row.select("rows", F.inline(F.array(*structs)))
    return long.select(
        "column_name",
        F.col("z").cast("bigint").alias("zero_count"),
        F.try_divide(F.col("z") * 100.0, F.col("rows").cast("double")).alias("zero_percent"),
    )


def missing_and_zero_rows(df: DataFrame, key: str, cols: Sequence[str], lineage: Sequence[str]) -> DataFrame:
    """One row per row and column of ``df`` whose value is missing (null or NaN)
    or zero, with the row's key and where it came from."""
    types = _types(df)
    found = []
    for c in cols:
        value = _present(F.col(c), types[c])
        zero = F.when(value == 0, "zero") if isinstance(types[c], NumericType) else F.lit(None).cast("string")
        found.append(F.struct(F.lit(c).alias("column_name"), F.when(value.isNull(), "missing").otherwise(zero).alias("finding")))
    rows = df.select(F.col(key).alias("record_key"), F.inline(F.array(*found)), *lineage)
    return rows.where(F.col("finding").isNotNull())


def range_violations(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Values below and above each column's documented inclusive range, and
    missing values (null or NaN). Reports only; no row changes."""
    types = _types(df)
    cols = list(ranges)
    aggs = []
    for i, c in enumerate(cols):
        lo, hi = ranges[c]
        v = _present(F.col(c), types[c])
        aggs += [
            F.count_if(v < lo).alias(f"b__{i}"),
            F.count_if(v > hi).alias(f"a__{i}"),
            F.count_if(v.isNull()).alias(f"m__{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(ranges[c][0])).alias("range_low"),
            F.lit(float(ranges[c][1])).alias("range_high"),
            F.col(f"b__{i}").cast("bigint").alias("below_count"),
            F.col(f"a__{i}").cast("bigint").alias("above_count"),
            F.col(f"m__{i}").cast("bigint").alias("missing_count"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*structs)))


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max per column, the last bin closed;
    empty bins included; a constant column has one bin."""
    long = _long(df, cols).where(F.col("value").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    nbins = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))
    width = (F.col("hi") - F.col("lo")) / bins
    # One row per column: broadcast, bounded by the number of columns.
    b = F.broadcast(bounds)
    guess = F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    binned = long.join(b, "column_name").withColumn(
        "bin", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(guess)
    )
    # Keep the bin consistent with its edges despite floating rounding.
    low_edge = F.col("lo") + (F.col("bin") - 1) * width
    high_edge = F.col("lo") + F.col("bin") * width
    binned = binned.withColumn(
        "bin",
        F.when((F.col("lo") != F.col("hi")) & (F.col("value") < low_edge) & (F.col("bin") > 1), F.col("bin") - 1)
        .when((F.col("lo") != F.col("hi")) & (F.col("value") >= high_edge) & (F.col("bin") < bins), F.col("bin") + 1)
        .otherwise(F.col("bin")),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left")
    last = F.col("bin") == nbins
    return out.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(last, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def box_stats(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier counts
    per column and value of ``by`` (rows with a null ``by`` left out)."""
    long = _long(df.where(F.col(by).isNotNull()), cols, keep=[by])
    groups = long.select("column_name", by).distinct()
    quart = groups.join(exact_quantiles(long, ["column_name", by], QUARTILES), ["column_name", by], "left")
    fences = quart.select(
        "column_name",
        by,
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # One row per column and group value: broadcast, bounded by columns x groups.
    joined = long.join(F.broadcast(fences), ["column_name", by])
    v = F.col("value")
    stats = joined.groupBy("column_name", by, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).cast("bigint").alias("outlier_count"),
    )
    return stats.select(
        "column_name", by, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outlier_count"
    )


def _comoment_partials(cols: Sequence[str], centers: dict[str, float]):
    """A ``mapInPandas`` function: per batch of rows, the co-moments of every
    column pair over rows where both are present, as one long row per pair.

    Values are centred on a first-pass mean, so the sums of squares stay
    well conditioned. Masks make each pair use only its pairwise-present rows.
    """
    import numpy as np
    import pandas as pd

    k = len(cols)
    shift = np.array([centers.get(c) or 0.0 for c in cols], dtype="float64")
    ii, jj = np.triu_indices(k)

    def run(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype="float64", na_value=np.nan) - shift
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
            for i in range(k):  # range of column i over the rows where each other column is present
                both = (m > 0) & (m[:, [i]] > 0)
                low[i] = np.minimum(low[i], np.where(both, x[:, [i]], np.inf).min(axis=0, initial=np.inf))
                high[i] = np.maximum(high[i], np.where(both, x[:, [i]], -np.inf).max(axis=0, initial=-np.inf))
        yield pd.DataFrame(
            {
                "a": ii.astype("int32"),
                "b": jj.astype("int32"),
                "n": n[ii, jj],
                "sa": sx[ii, jj],
                "sb": sx.T[ii, jj],
                "saa": sxx[ii, jj],
                "sbb": sxx.T[ii, jj],
                "sab": sxy[ii, jj],
                "la": low[ii, jj],
                "ha": high[ii, jj],
                "lb": low.T[ii, jj],
                "hb": high.T[ii, jj],
            }
        )

    return run


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair (a, b) with a <= b in ``cols`` over
    rows where both are present; null when fewer than two such rows or a
    side is constant over them.

    One cheap aggregate gives the column means; then each task folds its rows
    into k x k co-moment matrices (numpy), and Spark sums the per-task
    matrices by pair, so the state per task is independent of the row count.
    """
    types = _types(df)
    values = df.select(*[_present(F.col(c), types[c]).cast("double").alias(c) for c in cols])
    means = values.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    schema = "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double, la double, ha double, lb double, hb double"
    partials = values.mapInPandas(_comoment_partials(cols, means), schema)
    sums = partials.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        *[F.min(c).alias(c) for c in ("la", "lb")],
        *[F.max(c).alias(c) for c in ("ha", "hb")],
    )
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    defined = (n >= 2) & (F.col("la") < F.col("ha")) & (F.col("lb") < F.col("hb")) & (var_a > 0) & (var_b > 0)
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b)))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(
        F.element_at(names, F.col("a") + 1).alias("column_a"),
        F.element_at(names, F.col("b") + 1).alias("column_b"),
        F.when(defined, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(r)).alias("correlation"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All ordered pairs, diagonal included; each unordered pair is computed
    once and mirrored."""
    half = correlation_pairs(df, cols)
    mirror = half.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "correlation"
    )
    return half.unionByName(mirror)


def _rank_desc(value: str, name: str = "column_name") -> Column:
    w = Window.orderBy(F.desc_nulls_last(value), F.asc(name))
    return F.row_number().over(w).cast("int")


def target_correlation(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Correlation of each column with ``target``, ranked (greatest signed
    first, nulls last, ties by name). The window runs over one row per
    column."""
    pairs = correlation_pairs(df, list(cols) + [target])
    corr = pairs.where((F.col("column_b") == target) & (F.col("column_a") != target)).select(
        F.col("column_a").alias("column_name"), "correlation"
    )
    return corr.withColumn("rank", _rank_desc("correlation"))


def class_mean_difference(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Mean among ``target`` true minus mean among false, per column, ranked."""
    types = _types(df)
    t = F.col(target).cast("boolean")
    aggs = []
    for i, c in enumerate(cols):
        v = _present(F.col(c), types[c]).cast("double")
        aggs += [F.avg(F.when(t, v)).alias(f"h__{i}"), F.avg(F.when(~t, v)).alias(f"l__{i}")]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"h__{i}").alias("mean_high"),
            F.col(f"l__{i}").alias("mean_low"),
            (F.col(f"h__{i}") - F.col(f"l__{i}")).alias("difference"),
        )
        for i, c in enumerate(cols)
    ]
    out = row.select(F.inline(F.array(*structs)))
    return out.withColumn("rank", _rank_desc("difference"))


# ------------------------------------------------------------------ previews

PREVIEW_SLOTS = 1024


def _long_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    types = _types(df)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), render_text(F.col(c), types[c]).alias("value")) for c in cols]
    )
    return df.select(*keep, F.inline(pairs)).where(F.col("value").isNotNull())


def distinct_preview(df: DataFrame, cols: Sequence[str], order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` distinct non-null values of each column by first
    appearance in ``order``, rendered as text.

    A first pass spreads the values over a fixed number of slots and finds when
    each slot begins. Slots hold different values, so once ``n`` slots have
    begun, at least ``n`` distinct values have appeared; only rows up to that
    time are rendered and grouped by value.
    """
    types, time = _types(df), order[0]
    pairs = lambda name, value: F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias(name)) for c in cols]))
    slot = lambda c: F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(c), F.lit(PREVIEW_SLOTS)))
    begun = df.select(time, pairs("slot", slot)).where("slot IS NOT NULL").groupBy("column_name", "slot").agg(F.min(time).alias("begin"))
    by_begin = Window.partitionBy("column_name").orderBy("begin")
    last = begun.withColumn("n", F.row_number().over(by_begin)).where(F.col("n") == n)
    until = last.agg(F.map_from_entries(F.collect_list(F.struct("column_name", "begin"))))  # an entry per column at most
    # Columns with fewer slots have few values, and are read to the end.
    text = lambda c: F.when(F.coalesce(F.col(time) <= F.col("_until")[c], F.lit(True)), render_text(F.col(c), types[c]))
    early = df.withColumn("_until", until.scalar()).select(*order, pairs("value", text)).where("value IS NOT NULL")
    first = early.groupBy("column_name", "value").agg(F.min(F.struct(*order)).alias("_first"))
    w = Window.partitionBy("column_name").orderBy("_first", "value")
    ranked = first.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select("column_name", F.col("position").cast("int"), "value")


def value_preview(df: DataFrame, cols: Sequence[str], order: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` non-null values of each column in ``order``, repeats
    kept, rendered as text. The ranking keeps only ``n`` rows per column in
    each task before the shuffle."""
    long = _long_text(df, cols, order)
    w = Window.partitionBy("column_name").orderBy(*order, "value")
    ranked = long.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select("column_name", F.col("position").cast("int"), "value")


def duplicate_rows(df: DataFrame, key: str, lineage: Sequence[str]) -> DataFrame:
    """Whole rows occurring more than once ('row'), and non-null keys held by
    more than one row ('key')."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    by_row = rows.select(F.lit("row").alias("kind"), key, *lineage, F.col("occurrences").cast("bigint"))
    keys = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    types = _types(df)
    by_key = keys.select(
        F.lit("key").alias("kind"),
        key,
        *[F.lit(None).cast(types[c]).alias(c) for c in lineage],
        F.col("occurrences").cast("bigint"),
    )
    return by_row.unionByName(by_key)


# -------------------------------------------------------- table profile

def is_numeric(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType)


def profile_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: type, kind (number, id, category), missing, distinct, zero
    and outlier counts (1.5 IQR fences on exact quartiles)."""
    types = _types(df)
    numeric = [c for c in cols if is_numeric(types[c])]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        v = _present(F.col(c), types[c])
        aggs.append(F.count_if(v.isNull()).alias(f"m__{i}"))
        aggs.append(F.count_if(v == 0).alias(f"z__{i}") if c in numeric else F.lit(None).cast("bigint").alias(f"z__{i}"))
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        t = types[c]
        kind = "number" if is_numeric(t) else "text" if isinstance(t, StringType) else "category"
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(t.simpleString()).alias("data_type"),
                F.lit(kind).alias("kind"),
                F.col(f"m__{i}").cast("bigint").alias("missing_count"),
                F.col(f"z__{i}").cast("bigint").alias("zero_count"),
            )
        )
    base = row.select("rows", F.inline(F.array(*structs))).join(_distinct(df, cols), "column_name")
    unique = F.when(F.col("distinct_count") == F.col("rows") - F.col("missing_count"), "id").otherwise("category")
    base = base.withColumn("kind", F.when(F.col("kind") == "text", unique).otherwise(F.col("kind")))
    outliers = _outlier_counts(df, numeric)
    return base.join(outliers, "column_name", "left").select(
        "column_name", "data_type", "kind", "missing_count", "distinct_count", "zero_count", "outlier_count"
    )


def _outlier_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = _long(df, cols)
    groups = long.select("column_name").distinct()
    quart = groups.join(exact_quantiles(long, ["column_name"], [0.25, 0.75]), "column_name", "left")
    fences = quart.select(
        "column_name",
        (F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("lo"),
        (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("hi"),
    )
    joined = long.join(F.broadcast(fences), "column_name")
    v = F.col("value")
    return joined.groupBy("column_name").agg(F.count_if((v < F.col("lo")) | (v > F.col("hi"))).cast("bigint").alias("outlier_count"))


# ---------------------------------------------------- approximate statistics

def approx_distinct_counts(df: DataFrame, cols: Sequence[str], log2_size: int = 14) -> DataFrame:
    """Distinct estimates from one HyperLogLog sketch per column, in one pass.

    The relative error is about ``1 / sqrt(2 ** log2_size)``; small counts are
    exact, since a sketch keeps its first values as they are.
    """
    cols = list(cols)
    sketches = [F.hll_sketch_agg(_exact_text(df, c), log2_size) for c in cols]
    row = df.agg(*[F.coalesce(F.hll_sketch_estimate(x), F.lit(0)).alias(f"e__{i}") for i, x in enumerate(sketches)])
    return _stack_agg(row, cols, ["e"]).select("column_name", F.col("e").cast("bigint").alias("approx_distinct"))


APPROX_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_quantiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per column (rank error at most
    ``n / accuracy``), in bounded memory per task."""
    long = _long(df, cols)
    q = long.groupBy("column_name").agg(
        F.percentile_approx("value", F.array(*[F.lit(x) for x in APPROX_QUANTILES]), accuracy).alias("v")
    )
    none = F.array_repeat(F.lit(None).cast("double"), len(APPROX_QUANTILES))
    values = F.coalesce(F.col("v"), none)
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in APPROX_QUANTILES]).alias("quantile"), values.alias("value"))
    return q.select("column_name", F.inline(pairs))
