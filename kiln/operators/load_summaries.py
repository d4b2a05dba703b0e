"""Profiles and frequent values that grow with each load.

Each load is read when it arrives and leaves a small summary. What holds for all loads so
far comes from the summaries, so earlier rows aren't read again, and a later load
never changes what was said of an earlier one. Loads are taken up in order; null
load times come first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from kiln.functions.text import render_text

# Quantile sketches of this size give ranks within 0.2% of the number of values.
SKETCH_SIZE = 2048
STEPS = 250  # quantiles that stand for a distribution when two are compared
QUARTILES = (0.25, 0.5, 0.75)

# Values below this share of a load are left out of its summary, so a count over
# all loads is short by no more than this share of all rows.
LEAST_SHARE = 0.0005


def take_new_loads(rows: DataFrame, load: str, store: str, summarize: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """Add to the table at ``store`` what ``summarize`` makes of the loads in ``rows``
    that are later than those it holds; return the whole table.

    ``summarize`` gets the new rows and the stored table, or None at first."""
    spark = rows.sparkSession
    try:
        before = spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        before = None
    else:
        last = before.agg(F.max(load)).first()[0]
        later = F.col(load).isNotNull() if last is None else F.col(load) > F.lit(last).cast(rows.schema[load].dataType)
        rows = rows.where(later)
    summarize(rows, before).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def _quantiles(sketch: str, shares: Sequence[float]) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(float(q)) for q in shares]))


def _greatest_gap(a: Column, b: Column) -> Column:
    """Greatest difference between the shares of two distributions, given by
    evenly spaced quantiles, that lie at or below a number."""
    share = lambda values, x: F.size(F.filter(values, lambda v: v <= x)) / F.lit(float(STEPS))
    return F.array_max(F.transform(F.array_distinct(F.concat(a, b)), lambda x: F.abs(share(a, x) - share(b, x))))


def profile_loads(rows: DataFrame, columns: Sequence[str], load: str, before: DataFrame | None = None) -> DataFrame:
    """Profile each load in ``rows`` together with all earlier ones.

    ``before`` holds the profiles of the loads taken up so far, as this function
    returned them. One row per load and column: counts, minimum, maximum, sum and a
    quantile sketch (``sketch``) over all loads up to this one, the quartiles, and
    ``drift``, the greatest difference between this load's distribution and that of
    all earlier ones (null if either has no values). NaN counts as missing.
    """
    number = lambda c: F.col(c).cast("double")
    pairs = [F.struct(F.lit(c).alias("column_name"), F.when(~F.isnan(number(c)), number(c)).alias("value")) for c in columns]
    own = (
        rows.select(load, F.inline(F.array(*pairs)))
        .groupBy(load, "column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.count_if(F.col("value").isNull()).alias("missing_count"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            F.sum("value").alias("total"),
            F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
        )
    )
    loads = own.withColumn("new", F.lit(True))
    if before is not None:
        summary = F.struct(*[c for c in own.columns if c != "column_name"])
        last = before.groupBy("column_name").agg(F.max_by(summary, F.struct(load)).alias("last"))
        loads = loads.unionByName(last.select("column_name", "last.*", F.lit(False).alias("new")))
    # One row per load and column, not one per value.
    order = Window.partitionBy("column_name").orderBy("new", load)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        "value_count": F.sum("value_count"),
        "missing_count": F.sum("missing_count"),
        "minimum": F.min("minimum"),
        "maximum": F.max("maximum"),
        "total": F.sum("total"),
        "sketch": F.kll_merge_agg_double("sketch"),
    }
    grown = loads.select(
        load,
        "column_name",
        "new",
        F.col("value_count").alias("own_count"),
        F.col("sketch").alias("own_sketch"),
        *[total.over(so_far).alias(name) for name, total in totals.items()],
    )
    grown = grown.withColumns({"earlier_count": F.lag("value_count").over(order), "earlier_sketch": F.lag("sketch").over(order)})
    steps = [(i + 0.5) / STEPS for i in range(STEPS)]
    both = (F.col("own_count") > 0) & (F.col("earlier_count") > 0)
    return (
        grown.where("new")
        .withColumn("q", F.when(F.col("value_count") > 0, _quantiles("sketch", QUARTILES)))
        .withColumn("own_steps", F.when(both, _quantiles("own_sketch", steps)))
        .withColumn("earlier_steps", F.when(both, _quantiles("earlier_sketch", steps)))
        .select(
            load,
            "column_name",
            "value_count",
            "missing_count",
            "minimum",
            "maximum",
            (F.col("total") / F.when(F.col("value_count") > 0, F.col("value_count"))).alias("mean"),
            *[F.col("q")[i].alias(f"p{round(100 * share)}") for i, share in enumerate(QUARTILES)],
            _greatest_gap(F.col("own_steps"), F.col("earlier_steps")).alias("drift"),
            "total",
            "sketch",
        )
    )


def count_load_values(rows: DataFrame, columns: Sequence[str], load: str) -> DataFrame:
    """Summary of each load: its rows (under a null column name), and how many hold
    each value that is not rare in it. Null counts as a value."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    sizes = rows.groupBy(load).agg(F.count(F.lit(1)).alias("n"))
    counts = None
    # A column at a time, so that a task never holds the values of all columns at once.
    for c in columns:
        value = render_text(F.col(c), types[c]) if isinstance(types[c], (DoubleType, FloatType)) else F.col(c)  # -0.0 stays apart
        own = rows.groupBy(F.col(load).alias("_load"), value.alias("value")).agg(F.count(F.lit(1)).alias("_n"))
        own = own.select("_load", F.lit(c).alias("column_name"), render_text(F.col("value"), own.schema["value"].dataType).alias("value"), "_n")
        counts = own if counts is None else counts.unionAll(own)
    total = sizes.select(load, F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"), "n")
    frequent = counts.join(F.broadcast(sizes), F.col(load).eqNullSafe(F.col("_load"))).where(F.col("_n") >= LEAST_SHARE * F.col("n"))
    return total.unionAll(frequent.select(load, "column_name", "value", F.col("_n").alias("n")))


def frequent_values(summaries: DataFrame, load: str, share: float = 0.01) -> DataFrame:
    """After each load, the values held by at least ``share`` of all rows so far.

    ``summaries`` is what ``count_load_values`` gave for all loads. Counts are short
    by at most LEAST_SHARE of all rows, so values are listed from that much below
    ``share`` on.
    """
    least = share - LEAST_SHARE
    # A row per load.
    in_order = Window.orderBy(load)
    totals = summaries.where("column_name IS NULL").select(
        F.col(load).alias("_load"),
        F.row_number().over(in_order).alias("at"),
        F.sum("n").over(in_order).alias("total_rows"),
        F.col("n").alias("size"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("last"),
    )
    of_value = Window.partitionBy("column_name", "value").orderBy("at")
    counts = summaries.where("column_name IS NOT NULL").join(totals, F.col(load).eqNullSafe(F.col("_load")))
    # A value that reaches a share of all rows reaches it in one load at least.
    reached = counts.where(F.col("n") >= least * F.col("size")).select(F.col("column_name").alias("_column"), F.col("value").alias("_value")).distinct()
    running = (
        counts.join(reached, (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left_semi")
        .select(
            "column_name",
            "value",
            "at",
            "last",
            "total_rows",
            F.sum("n").over(of_value).alias("value_count"),
            F.lead("at").over(of_value).alias("next"),
        )
    )
    # A count holds until the value's next one; one too low now stays too low until then.
    held = running.where(F.col("value_count") >= least * F.col("total_rows")).select(
        "column_name", "value", "value_count", F.explode(F.sequence("at", F.coalesce(F.col("next") - 1, "last"))).alias("at")
    )
    return (
        held.join(totals, "at")
        .where(F.col("value_count") >= least * F.col("total_rows"))
        .select(F.col("_load").alias(load), "column_name", "value", "value_count", "total_rows")
    )
