"""Profiling jobs over the raw job and production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import contracts
from kiln.operators import load_summaries, profile, types
from kiln.plans.common import raw
from kiln.session import fresh_dir
from kiln.sources import landing

ARRIVAL_ORDER = ["src_time", "src_file", "src_line"]
JOB_PROFILE_COLUMNS = list(contracts.JOB_COLUMNS) + ["dept_tag"]
JOB_CATEGORICALS = ["machine_id", "operation_type", "job_status", "optimization_category", "dept_tag"]
MEASURES = list(contracts.PRODUCTION_MEASURES)
PRODUCTION_PROFILE_COLUMNS = list(contracts.PRODUCTION_COLUMNS) + ["dept_tag"]


def _both(spark: SparkSession, root: str):
    return [("jobs_raw", raw(spark, root, "jobs_raw")), ("production_raw", raw(spark, root, "production_raw"))]


def _union(parts) -> DataFrame:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def _production_with_flag(spark: SparkSession, root: str) -> DataFrame:
    """Production with the defect flag read as 1/0, to count as numeric."""
    prod = raw(spark, root, "production_raw")
    return prod.withColumn("defect_status", F.col("defect_status").cast("int"))


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-missing count of every column of both Bronze tables."""
    return _union(profile.column_info(df, name) for name, df in _both(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values per column of both Bronze tables."""
    return _union(profile.distinct_counts(df, name) for name, df in _both(spark, root))


def key_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Primary key candidates of both Bronze tables by unique ratio."""
    parts = []
    for name, df in _both(spark, root):
        cols = [c for c in df.columns if c not in contracts.LINEAGE_COLUMNS]
        parts.append(profile.key_candidates(df, name, cols))
    return _union(parts)


def inspect_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """Totals and the ten most frequent values of each categorical job column."""
    return profile.inspect_categoricals(raw(spark, root, "jobs_raw"), JOB_CATEGORICALS)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the 16 production measures."""
    return profile.describe_numeric(raw(spark, root, "production_raw"), MEASURES)


def describe_all(spark: SparkSession, root: str) -> DataFrame:
    """Statistics for measures, and count/unique/top/freq for text and flags."""
    prod = raw(spark, root, "production_raw")
    return profile.describe_all(prod, MEASURES, ["production_id", "dept_tag", "defect_status"])


def defect_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of each known defect flag value."""
    return profile.value_shares(raw(spark, root, "production_raw"), "defect_status")


def status_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per outcome and efficiency category (rows missing either left out)."""
    return profile.grouped_counts(raw(spark, root, "jobs_raw"), ["job_status", "optimization_category"])


def status_category_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Job outcomes against the four efficiency categories, wide."""
    names = [c.lower().replace(" ", "_") for c in contracts.EFFICIENCY_CATEGORIES]
    return profile.cross_tab(
        raw(spark, root, "jobs_raw"), "job_status", "optimization_category", contracts.EFFICIENCY_CATEGORIES, names
    )


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing and present counts of every job column."""
    return profile.missing_counts(raw(spark, root, "jobs_raw"), JOB_PROFILE_COLUMNS)


def missingness_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes and categories of jobs with and without an actual start."""
    jobs = raw(spark, root, "jobs_raw").withColumn("actual_start_missing", F.col("actual_start").isNull())
    return profile.grouped_counts(
        jobs, ["actual_start_missing", "job_status", "optimization_category"], drop_nulls=False
    )


def trace_missing_and_zero_values(spark: SparkSession, root: str) -> DataFrame:
    """The rows behind the missing and zero counts of jobs and production, each
    with the file line it came from."""
    out = None
    for table, key in (("jobs_raw", "job_id"), ("production_raw", "production_id")):
        df = raw(spark, root, table)
        lineage = ["src_file", "src_time", "src_line"]
        rows = profile.missing_and_zero_rows(df, key, [c for c in df.columns if c not in lineage], lineage)
        rows = rows.select(F.lit(table).alias("table_name"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def zero_shares(spark: SparkSession, root: str) -> DataFrame:
    """Zeros per production measure, count and percentage of all rows."""
    return profile.zero_shares(raw(spark, root, "production_raw"), MEASURES)


def histograms(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins per production measure."""
    return profile.histograms(raw(spark, root, "production_raw"), MEASURES)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box plot numbers per production measure and defect flag."""
    return profile.box_stats(raw(spark, root, "production_raw"), MEASURES, "defect_status")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of measures and the defect flag."""
    return profile.correlation_matrix(_production_with_flag(spark, root), MEASURES + ["defect_status"])


def defect_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Measures ranked by correlation with the defect flag."""
    return profile.target_correlation(_production_with_flag(spark, root), MEASURES, "defect_status")


def defect_class_mean_difference(spark: SparkSession, root: str) -> DataFrame:
    """Mean among high-defect minus mean among low-defect records, ranked."""
    return profile.class_mean_difference(raw(spark, root, "production_raw"), MEASURES, "defect_status")


def distinct_preview(spark: SparkSession, root: str) -> DataFrame:
    """First twenty distinct values of each job column in arrival order."""
    return profile.distinct_preview(raw(spark, root, "jobs_raw"), JOB_PROFILE_COLUMNS, ARRIVAL_ORDER, 20)


def value_preview(spark: SparkSession, root: str) -> DataFrame:
    """First ten non-null values of each job column in arrival order."""
    return profile.value_preview(raw(spark, root, "jobs_raw"), JOB_PROFILE_COLUMNS, ARRIVAL_ORDER, 10)


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeated whole rows and repeated keys of Bronze jobs."""
    return profile.duplicate_rows(raw(spark, root, "jobs_raw"), "job_id", ["src_file", "src_line"])


def _job_field_texts(spark: SparkSession, root: str) -> DataFrame:
    lines = raw(spark, root, "landing_lines")
    chosen = landing.read_versions(
        lines, landing.earliest_versions(lines, contracts.JOB_STAGE, contracts.JOB_PATH_PATTERN)
    )
    return landing.field_texts(chosen, contracts.JOB_FIELDS)


def recommend_types(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse type of each landing job field from all its values."""
    return types.recommend_types(_job_field_texts(spark, root), [f.header for f in contracts.JOB_FIELDS])


def type_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Recommended against contract types, with values that would not load."""
    return types.type_mismatches(_job_field_texts(spark, root), contracts.JOB_FIELDS, contracts.JOB_WAREHOUSE_TYPES)


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Production values outside their documented ranges (reporting only)."""
    return profile.range_violations(raw(spark, root, "production_raw"), contracts.PRODUCTION_RANGES)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per production column."""
    return profile.profile_table(raw(spark, root, "production_raw"), PRODUCTION_PROFILE_COLUMNS)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every job column."""
    jobs = raw(spark, root, "jobs_raw")
    return profile.approx_distinct_counts(jobs, jobs.columns)


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of each production measure."""
    return profile.approx_quantiles(raw(spark, root, "production_raw"), MEASURES)


def _earlier_loads(rows: DataFrame) -> DataFrame:
    """All loads but the latest."""
    latest = F.lit(rows.agg(F.max("src_time")).first()[0]).cast("timestamp_ntz")
    return rows.where(F.col("src_time").isNull() | (F.col("src_time") < latest))


def profile_each_load(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the production measures after each load, and how far the load
    departs from all earlier ones. The latest load is taken up by itself, beside the
    stored profiles of the others."""
    rows, store = raw(spark, root, "production_raw"), fresh_dir(spark, "load-profiles")
    summarize = lambda new, before: load_summaries.profile_loads(new, MEASURES, "src_time", before)
    for arrived in (_earlier_loads(rows), rows):
        profiles = load_summaries.take_new_loads(arrived, "src_time", store, summarize)
    return profiles.drop("total", "sketch")


def track_frequent_values(spark: SparkSession, root: str) -> DataFrame:
    """Values that at least 1% of the job rows hold, after each load. The latest load
    is counted by itself, beside the stored counts of the others."""
    rows, store = raw(spark, root, "jobs_raw"), fresh_dir(spark, "load-values")
    summarize = lambda new, before: load_summaries.count_load_values(new, JOB_PROFILE_COLUMNS, "src_time")
    for arrived in (_earlier_loads(rows), rows):
        counts = load_summaries.take_new_loads(arrived, "src_time", store, summarize)
    return load_summaries.frequent_values(counts, "src_time")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables stating what the jobs above return;
# built from the column lists so they cover every column.

_DOUBLES = {f.name for f in contracts.PRODUCTION_FIELDS if f.kind == "double"}
_JOB_TYPES = [(f.name, f.spark_type) for f in contracts.JOB_FIELDS] + [
    ("dept_tag", "string"), ("src_file", "string"), ("src_time", "timestamp_ntz"), ("src_line", "int")
]
_PROD_TYPES = [(f.name, f.spark_type) for f in contracts.PRODUCTION_FIELDS] + [
    ("dept_tag", "string"), ("src_file", "string"), ("src_time", "timestamp_ntz"), ("src_line", "int")
]


def _v(c: str) -> str:
    """A column with NaN read as null (doubles only)."""
    return f"(CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END)" if c in _DOUBLES else c


def _union_sql(parts) -> str:
    return "\nUNION ALL\n".join(parts)


COLUMN_INFO_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS ordinal, '{ty}' AS data_type, "
    f"count({_v(c) if t == 'production_raw' else c}) AS non_null_count, count(*) AS row_count FROM {t}"
    for t, cols in (("jobs_raw", _JOB_TYPES), ("production_raw", _PROD_TYPES))
    for i, (c, ty) in enumerate(cols)
)

DISTINCT_COUNTS_SQL = _union_sql(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {_v(c) if t == 'production_raw' else c}) "
    f"AS distinct_count FROM {t}"
    for t, cols in (("jobs_raw", _JOB_TYPES), ("production_raw", _PROD_TYPES))
    for c, _ in cols
)

_NUMERIC = {"decimal(10,2)", "decimal(10,0)", "decimal(3,0)", "double", "int"}


def _key_candidate_sql(t: str, c: str, ty: str) -> str:
    v = _v(c) if t == "production_raw" else c
    cont = f"coalesce(bool_or(({v}) % 1 <> 0), false)" if ty in _NUMERIC else "false"
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {v}) AS n_unique, count(*) AS total_rows, "
        f"count(DISTINCT {v}) / count(*) AS unique_ratio, {cont} AS is_continuous, "
        f"(count(DISTINCT {v}) = count(*) AND NOT {cont}) AS is_key_candidate FROM {t}"
    )


KEY_CANDIDATES_SQL = _union_sql(
    _key_candidate_sql(t, c, ty)
    for t, cols in (("jobs_raw", _JOB_TYPES), ("production_raw", _PROD_TYPES))
    for c, ty in cols
    if c not in contracts.LINEAGE_COLUMNS
)

INSPECT_CATEGORICALS_SQL = "WITH v AS (" + _union_sql(
    f"SELECT '{c}' AS column_name, {c} AS value FROM jobs_raw" for c in JOB_CATEGORICALS
) + """),
c AS (SELECT column_name, value, count(*) AS value_count FROM v GROUP BY ALL),
t AS (SELECT column_name, sum(value_count) AS total_rows,
             sum(value_count) FILTER (WHERE value IS NOT NULL) AS non_null_count,
             count(value) AS distinct_count FROM c GROUP BY column_name),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value ASC NULLS LAST) AS rank
      FROM c)
SELECT r.column_name, r.rank, r.value, r.value_count, t.total_rows, coalesce(t.non_null_count, 0) AS non_null_count,
       t.total_rows - coalesce(t.non_null_count, 0) AS null_count, t.distinct_count
FROM r JOIN t USING (column_name) WHERE r.rank <= 10
"""


def _describe_sql(c: str) -> str:
    v = f"CAST({_v(c)} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
        f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM production_raw"
    )


DESCRIBE_NUMERIC_SQL = _union_sql(_describe_sql(c) for c in MEASURES)


def _text_sql(c: str) -> str:
    v = f"CAST({c} AS VARCHAR)"
    return (
        f"SELECT '{c}' AS column_name, sum(n) AS count, count(*) AS \"unique\", "
        f"arg_min(value, (-n, value)) AS top, max(n) AS freq, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, "
        f"NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max "
        f"FROM (SELECT {v} AS value, count(*) AS n FROM production_raw WHERE {c} IS NOT NULL GROUP BY 1)"
    )


DESCRIBE_ALL_SQL = _union_sql(
    [
        f"SELECT column_name, count, NULL::BIGINT AS \"unique\", NULL::VARCHAR AS top, NULL::BIGINT AS freq, "
        f"mean, std, min, p25, p50, p75, max FROM ({_describe_sql(c)})"
        for c in MEASURES
    ]
    + [_text_sql(c) for c in ("production_id", "dept_tag", "defect_status")]
)

DEFECT_CLASS_BALANCE_SQL = """
SELECT defect_status, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM production_raw WHERE defect_status IS NOT NULL GROUP BY defect_status
"""

STATUS_CATEGORY_COUNTS_SQL = """
SELECT job_status, optimization_category, count(*) AS row_count FROM jobs_raw
WHERE job_status IS NOT NULL AND optimization_category IS NOT NULL GROUP BY ALL
"""

STATUS_CATEGORY_CROSSTAB_SQL = "SELECT job_status, " + ", ".join(
    f"count(*) FILTER (WHERE optimization_category = '{v}') AS {v.lower().replace(' ', '_')}"
    for v in contracts.EFFICIENCY_CATEGORIES
) + " FROM jobs_raw WHERE job_status IS NOT NULL AND optimization_category IS NOT NULL GROUP BY job_status"

MISSING_COUNTS_SQL = _union_sql(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL) AS present_count FROM jobs_raw"
    for c in JOB_PROFILE_COLUMNS
)

MISSINGNESS_BY_STATUS_SQL = """
SELECT actual_start IS NULL AS actual_start_missing, job_status, optimization_category, count(*) AS row_count
FROM jobs_raw GROUP BY ALL
"""

ZERO_SHARES_SQL = _union_sql(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS zero_count, "
    f"100.0 * count(*) FILTER (WHERE {c} = 0) / count(*) AS zero_percent FROM production_raw"
    for c in MEASURES
)

RANGE_VIOLATIONS_SQL = _union_sql(
    f"SELECT '{c}' AS column_name, {float(lo)}::DOUBLE AS range_low, {float(hi)}::DOUBLE AS range_high, "
    f"count(*) FILTER (WHERE {_v(c)} < {lo}) AS below_count, count(*) FILTER (WHERE {_v(c)} > {hi}) AS above_count, "
    f"count(*) FILTER (WHERE {_v(c)} IS NULL) AS missing_count FROM production_raw"
    for c, (lo, hi) in contracts.PRODUCTION_RANGES.items()
)


def _box_sql(c: str) -> str:
    v = f"CAST({_v(c)} AS DOUBLE)"
    return f"""
SELECT '{c}' AS column_name, p.defect_status, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min({v}) FILTER (WHERE {v} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max({v}) FILTER (WHERE {v} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE {v} < q.q1 - 1.5 * (q.q3 - q.q1) OR {v} > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM production_raw p JOIN (
  SELECT defect_status, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median,
         quantile_cont({v}, 0.75) AS q3
  FROM production_raw WHERE defect_status IS NOT NULL GROUP BY defect_status) q
ON p.defect_status = q.defect_status
GROUP BY p.defect_status, q.q1, q.median, q.q3"""


BOX_STATS_SQL = _union_sql(_box_sql(c) for c in MEASURES)


def _mean_diff_sql(c: str) -> str:
    v = f"CAST({_v(c)} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, avg({v}) FILTER (WHERE defect_status) AS mean_high, "
        f"avg({v}) FILTER (WHERE NOT defect_status) AS mean_low FROM production_raw"
    )


DEFECT_CLASS_MEAN_DIFFERENCE_SQL = (
    "SELECT column_name, mean_high, mean_low, mean_high - mean_low AS difference, "
    "CAST(row_number() OVER (ORDER BY mean_high - mean_low DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM ("
    + _union_sql(_mean_diff_sql(c) for c in MEASURES)
    + ")"
)

DUPLICATE_ROWS_SQL = f"""
SELECT 'row' AS kind, job_id, src_file, src_line, count(*) AS occurrences FROM jobs_raw
GROUP BY {", ".join(c for c, _ in _JOB_TYPES)} HAVING count(*) > 1
UNION ALL
SELECT 'key', job_id, NULL, NULL, count(*) FROM jobs_raw WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1
"""


def _corr_sql(a: str, b: str) -> str:
    x = f"CAST({_v(a)} AS DOUBLE)" if a != "defect_status" else "CAST(defect_status AS INTEGER)::DOUBLE"
    y = f"CAST({_v(b)} AS DOUBLE)" if b != "defect_status" else "CAST(defect_status AS INTEGER)::DOUBLE"
    ok = f"regr_count({y}, {x}) >= 2 AND var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 " \
         f"AND var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0"
    value = "1.0" if a == b else f"corr({y}, {x})"
    return f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN {ok} THEN {value} END AS correlation FROM production_raw"


_CORR_COLUMNS = MEASURES + ["defect_status"]
CORRELATION_MATRIX_SQL = _union_sql(_corr_sql(a, b) for a in _CORR_COLUMNS for b in _CORR_COLUMNS)

DEFECT_TARGET_CORRELATION_SQL = (
    "SELECT column_a AS column_name, correlation, "
    "CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_a) AS INTEGER) AS rank FROM ("
    + _union_sql(_corr_sql(c, "defect_status") for c in MEASURES)
    + ")"
)


def _text_of(c: str, ty: str) -> str:
    if ty == "timestamp_ntz":
        return (
            f"CASE WHEN {c} IS NULL THEN NULL WHEN epoch_us({c}) % 1000000 = 0 THEN strftime({c}, '%Y-%m-%d %H:%M:%S') "
            f"ELSE strftime({c}, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(epoch_us({c}) % 1000000 AS VARCHAR), 6, '0') END"
        )
    return f"CAST({c} AS VARCHAR)"


_JOB_TEXT = "WITH v AS (" + _union_sql(
    f"SELECT '{c}' AS column_name, {_text_of(c, ty)} AS value, src_time, src_file, src_line FROM jobs_raw"
    for c, ty in _JOB_TYPES
    if c in JOB_PROFILE_COLUMNS
) + ")"

DISTINCT_PREVIEW_SQL = _JOB_TEXT + """,
f AS (SELECT column_name, value, min((src_time, src_file, src_line)) AS first FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first, value) AS position FROM f)
SELECT column_name, CAST(position AS INTEGER) AS position, value FROM r WHERE position <= 20
"""

VALUE_PREVIEW_SQL = _JOB_TEXT + """,
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY src_time, src_file, src_line, value) AS position
      FROM v WHERE value IS NOT NULL)
SELECT column_name, CAST(position AS INTEGER) AS position, value FROM r WHERE position <= 10
"""


def _profile_sql(c: str, ty: str) -> str:
    v = _v(c)
    if ty in _NUMERIC:
        kind = "'number'"
        zero = f"count(*) FILTER (WHERE {v} = 0)"
        d = f"CAST({v} AS DOUBLE)"
        outl = (
            f"(SELECT count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) FROM "
            f"(SELECT {d} AS x FROM production_raw), (SELECT quantile_cont({d}, 0.25) AS q1, "
            f"quantile_cont({d}, 0.75) AS q3 FROM production_raw))"
        )
    elif ty == "string":
        kind = f"CASE WHEN count(DISTINCT {c}) = count({c}) THEN 'id' ELSE 'category' END"
        zero, outl = "NULL::BIGINT", "NULL::BIGINT"
    else:
        kind, zero, outl = "'category'", "NULL::BIGINT", "NULL::BIGINT"
    return (
        f"SELECT '{c}' AS column_name, '{ty}' AS data_type, {kind} AS kind, count(*) FILTER (WHERE {v} IS NULL) "
        f"AS missing_count, count(DISTINCT {v}) AS distinct_count, {zero} AS zero_count, {outl} AS outlier_count "
        f"FROM production_raw"
    )


PROFILE_TABLE_SQL = _union_sql(_profile_sql(c, ty) for c, ty in _PROD_TYPES if c in PRODUCTION_PROFILE_COLUMNS)
