"""Warehouse type recommendation from text values, and contract checks.

Rules, tested on every value (not a sample), in this order: all whole
numbers (optional sign and digits) give ``NUMBER(38,0)``; all decimal or
exponent numbers give ``FLOAT``; all ``true``/``false`` in any case give
``BOOLEAN``; all valid ``YYYY-MM-DD HH:MM:SS[.f]`` timestamps give
``TIMESTAMP_NTZ``; anything else ``VARCHAR(n)`` with ``n`` the longest value.
Null and empty values are not considered. One aggregate covers all columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.contracts import Field
from kiln.sources.landing import INTEGER_TEXT, NUMBER_TEXT, TIMESTAMP_TEXT, typed_value


def _is_timestamp(v: Column) -> Column:
    return v.rlike(TIMESTAMP_TEXT) & v.try_cast("timestamp_ntz").isNotNull()


def recommend_types(texts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Recommended type, values considered and longest length per column."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        considered = v.isNotNull() & (v != "")
        aggs += [
            F.count_if(considered).alias(f"n__{i}"),
            F.count_if(considered & ~v.rlike(INTEGER_TEXT)).alias(f"i__{i}"),
            F.count_if(considered & ~v.rlike(NUMBER_TEXT)).alias(f"f__{i}"),
            F.count_if(considered & ~F.lower(v).isin("true", "false")).alias(f"b__{i}"),
            F.count_if(considered & ~_is_timestamp(v)).alias(f"t__{i}"),
            F.max(F.when(considered, F.char_length(v))).alias(f"l__{i}"),
        ]
    row = texts.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        n, longest = F.col(f"n__{i}"), F.coalesce(F.col(f"l__{i}"), F.lit(0))
        kind = (
            F.when(n == 0, F.lit("VARCHAR(1)"))
            .when(F.col(f"i__{i}") == 0, F.lit("NUMBER(38,0)"))
            .when(F.col(f"f__{i}") == 0, F.lit("FLOAT"))
            .when(F.col(f"b__{i}") == 0, F.lit("BOOLEAN"))
            .when(F.col(f"t__{i}") == 0, F.lit("TIMESTAMP_NTZ"))
            .otherwise(F.concat(F.lit("VARCHAR("), longest.cast("string"), F.lit(")")))
        )
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                kind.alias("recommended_type"),
                n.cast("bigint").alias("value_count"),
                longest.cast("int").alias("max_length"),
            )
        )
    return row.select(F.inline(F.array(*structs)))


def type_family(sql_type: Column) -> Column:
    """text, whole, fractional, boolean or timestamp for a warehouse type."""
    t = F.upper(sql_type)
    scale = F.regexp_extract(t, r"^NUMBER\(\s*[0-9]+\s*,\s*([0-9]+)\s*\)$", 1)
    return (
        F.when(t.startswith("VARCHAR"), F.lit("text"))
        .when(t.startswith("NUMBER") & ((scale == "") | (scale == "0")), F.lit("whole"))
        .when(t.startswith("NUMBER") | (t == "FLOAT"), F.lit("fractional"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("TIMESTAMP"), F.lit("timestamp"))
    )


def failing_counts(texts: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Per field: non-null values that would not load under its contract
    (an empty string fails for numbers and times)."""
    aggs = []
    for i, f in enumerate(fields):
        _, reason = typed_value(F.col(f.header), f)
        aggs.append(F.count_if(reason.isNotNull()).alias(f"x__{i}"))
    row = texts.agg(*aggs)
    structs = [
        F.struct(F.lit(f.header).alias("column_name"), F.col(f"x__{i}").cast("bigint").alias("failing_values"))
        for i, f in enumerate(fields)
    ]
    return row.select(F.inline(F.array(*structs)))


def type_mismatches(texts: DataFrame, fields: Sequence[Field], contract: Mapping[str, str]) -> DataFrame:
    """Recommended against contract type per field, with failing values."""
    cols = [f.header for f in fields]
    rec = recommend_types(texts, cols)
    fails = failing_counts(texts, fields)
    contract_rows = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(contract[c]).alias("contract_type")) for c in cols])
    )
    types = texts.sparkSession.range(1).select(contract_rows)
    out = types.join(rec, "column_name").join(fails, "column_name")
    return out.select(
        "column_name",
        "contract_type",
        "recommended_type",
        "failing_values",
        (type_family(F.col("contract_type")) != type_family(F.col("recommended_type"))).alias("type_differs"),
    )
