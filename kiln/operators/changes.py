"""Change feeds: reduce, merge and capture keyed changes.

A change row is a table row plus ``_action`` (INSERT, UPDATE, DELETE),
``_is_update``, ``_seq`` (higher is later) and ``_captured_at`` (one capture
run is one batch). Batches apply in ascending ``_captured_at``:

* UPDATE of a key present in the target replaces the values of every target
  row with that key (nulls included; ``dept_tag`` stays);
* INSERT of an absent key adds one row;
* INSERT of a present key, UPDATE of an absent key and every DELETE are
  ignored; no row is ever removed.

Because presence only grows, the state of a key after all batches has a
closed form: for a key already in the target, the last UPDATE wins; for a new
key, its first INSERT adds it and the last UPDATE after that insert wins.
:func:`merge_changes` computes that with aggregations per key, so the whole
feed is applied in one distributed pass, a replayed batch changes nothing,
and a key with very many changes is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln import contracts
from kiln.functions.grading import bucket_thresholds, label_flag
from kiln.operators.clean import SILVER_JOBS_SQL, SILVER_PRODUCTION_SQL

# Preference among changes tied on _seq: UPDATE, then INSERT, then DELETE.
ACTION_RANK = {"UPDATE": 3, "INSERT": 2, "DELETE": 1}


def _action_rank(col: Column) -> Column:
    expr = None
    for action, rank in ACTION_RANK.items():
        expr = F.when(col == action, rank) if expr is None else expr.when(col == action, rank)
    return expr.otherwise(0)


def normalize_actions(changes: DataFrame, key: str) -> DataFrame:
    """Drop null keys and flagged DELETEs; a flagged INSERT becomes an UPDATE.

    An update sent as a DELETE and INSERT pair (both flagged ``_is_update``)
    thus becomes one UPDATE.
    """
    flagged = F.coalesce(F.col("_is_update"), F.lit(False))
    return changes.where(
        F.col(key).isNotNull() & ~((F.col("_action") == "DELETE") & flagged)
    ).withColumn(
        "_action", F.when((F.col("_action") == "INSERT") & flagged, F.lit("UPDATE")).otherwise(F.col("_action"))
    )


def latest_change_per_key(changes: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """One surviving change per (``_captured_at``, key).

    The survivor has the highest ``_seq``; ties prefer UPDATE, then INSERT,
    then DELETE, then the greatest values compared in table order (nulls
    lowest). Identical rows count once. Computed as a ``max`` of a struct, an
    aggregate that is combined map-side, so a hot key never gathers its rows
    in one task.
    """
    normalized = normalize_actions(changes, key)
    best = F.max(
        F.struct(
            F.col("_seq").alias("_seq"),
            _action_rank(F.col("_action")).alias("_rank"),
            *[F.col(c) for c in value_cols],
            F.col("_action").alias("_action"),
        )
    ).alias("_best")
    reduced = normalized.groupBy("_captured_at", key).agg(best)
    return reduced.select(
        "_captured_at",
        key,
        F.col("_best._action").alias("_action"),
        F.col("_best._seq").alias("_seq"),
        *[F.col(f"_best.{c}").alias(c) for c in value_cols],
    )


def _applied_changes(
    target: DataFrame,
    survivors: DataFrame,
    key: str,
    value_cols: Sequence[str],
    rejected: Column | None,
    stage: Callable[[DataFrame], DataFrame] | None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(first INSERT per new key, UPDATEs that find their key, rejected changes).

    Which changed keys the target already holds is found with a semi join of
    the target's keys against the changed keys: the changed side is small
    next to the target, so the target is scanned rather than shuffled when
    the planner broadcasts it.
    """
    bad = F.lit(False) if rejected is None else F.coalesce(rejected, F.lit(False))
    flagged = survivors.withColumn("_rejected", bad)
    changed = flagged.select(key).distinct()
    present = (
        target.select(key).join(changed, key, "left_semi").distinct().withColumn("_in_base", F.lit(True))
    )
    tagged = flagged.join(present, key, "left").withColumn("_in_base", F.coalesce("_in_base", F.lit(False)))
    if stage is not None:
        tagged = stage(tagged)
    live = F.col("_action") != "DELETE"
    quarantine = tagged.where(F.col("_rejected") & live).drop("_rejected", "_in_base")
    applied = tagged.where(~F.col("_rejected") & live)

    change = F.struct(F.col("_captured_at").alias("at"), F.struct(*[F.col(c) for c in value_cols]).alias("v"))
    # First INSERT of each key absent from the target.
    inserts = (
        applied.where(~F.col("_in_base") & (F.col("_action") == "INSERT")).groupBy(key).agg(F.min(change).alias("_ins"))
    )
    # UPDATEs that find the key present: any for target keys, those after the
    # first insert for new keys.
    updates = (
        applied.where(F.col("_action") == "UPDATE")
        .join(inserts, key, "left")
        .where(F.col("_in_base") | (F.col("_ins").isNotNull() & (F.col("_captured_at") > F.col("_ins.at"))))
        .select(key, "_in_base", change.alias("_upd"))
    )
    return inserts, updates, quarantine


def merge_changes(
    target: DataFrame,
    survivors: DataFrame,
    key: str,
    value_cols: Sequence[str],
    to_target: Callable[[str], list[Column]],
    insert_dept: str,
    rejected: Column | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply surviving changes to ``target``; returns (merged, rejected).

    ``survivors`` come from :func:`latest_change_per_key` (one row per batch
    and key). ``to_target(prefix)`` maps the change's values, read from the
    struct ``prefix``, to the target's non-key columns in order, without
    ``dept_tag``. ``rejected`` marks survivors that must not be applied.
    ``stage`` may store the survivors with their key presence (a table the
    size of the feed, read by several branches) and return it read back.
    """
    inserts, updates, quarantine = _applied_changes(target, survivors, key, value_cols, rejected, stage)
    updates = updates.groupBy(key).agg(F.max("_upd").alias("_upd"))

    upd_cols = to_target("_upd.v")
    kept = target.join(updates, key, "left")
    target_cols = [c for c in target.columns if c not in (key, "dept_tag")]
    merged_existing = kept.select(
        key,
        *[F.when(F.col("_upd").isNotNull(), u).otherwise(F.col(c)).alias(c) for c, u in zip(target_cols, upd_cols)],
        "dept_tag",
    )
    new_rows = inserts.join(updates, key, "left").withColumn(
        "_new", F.coalesce(F.col("_upd.v"), F.col("_ins.v"))
    )
    inserted = new_rows.select(
        key,
        *[c.alias(name) for c, name in zip(to_target("_new"), target_cols)],
        F.lit(insert_dept).alias("dept_tag"),
    )
    merged = merged_existing.unionByName(inserted).select(*target.columns)
    return merged, quarantine


def change_history(
    target: DataFrame,
    survivors: DataFrame,
    key: str,
    value_cols: Sequence[str],
    to_target: Callable[[str], list[Column]],
    insert_dept: str,
    rejected: Column | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Every version that the rows of ``target`` go through; (history, rejected).

    Takes what :func:`merge_changes` takes. ``valid_from`` is null for rows as
    they were before the first batch, ``valid_to`` for current versions, so the
    current versions are the merged table. Each applied change starts a version
    of every target row with its key.
    """
    inserts, updates, quarantine = _applied_changes(target, survivors, key, value_cols, rejected, stage)
    steps = updates.select(key, "_in_base", "_upd").unionByName(
        inserts.select(key, F.lit(False).alias("_in_base"), F.col("_ins").alias("_upd"))
    )
    # A key has at most one change per capture batch.
    following = Window.partitionBy(key).orderBy("_upd.at")
    steps = steps.withColumns({"valid_from": F.col("_upd.at"), "valid_to": F.lead("_upd.at").over(following)})
    first = steps.where("_in_base").groupBy(key).agg(F.min("valid_from").alias("valid_to"))
    before = target.join(first, key, "left").withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))

    changed = target.select(key, "dept_tag").join(steps.where("_in_base").drop("_in_base"), key)
    added = steps.where("NOT _in_base").drop("_in_base").withColumn("dept_tag", F.lit(insert_dept))
    target_cols = [c for c in target.columns if c not in (key, "dept_tag")]
    after = changed.unionByName(added).select(
        key, *[c.alias(name) for c, name in zip(to_target("_upd.v"), target_cols)], "dept_tag", "valid_from", "valid_to"
    )
    return before.unionByName(after).select(*target.columns, "valid_from", "valid_to"), quarantine


def change_effects(target: DataFrame, survivors: DataFrame, key: str, rejected: Column | None = None) -> DataFrame:
    """What merging each surviving change does to ``target`` (see :func:`merge_changes`).

    Returns ``_captured_at``, the key, ``_action``, ``_seq``, ``effect`` and
    ``target_rows``, the rows it updates or inserts. Effects: ``rejected``,
    ``updated``, ``inserted`` (the first INSERT of a key that ``target`` lacks) and
    ``ignored`` (a DELETE, an UPDATE without its key, an INSERT of a present key).
    """
    changed = survivors.select(key).distinct()
    held = target.select(key).join(changed, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("_held"))
    bad = F.lit(False) if rejected is None else F.coalesce(rejected, F.lit(False))
    rows = survivors.select("_captured_at", key, "_action", "_seq", bad.alias("_bad")).join(held, key, "left").fillna(0, ["_held"])
    new = (F.col("_action") == "INSERT") & (F.col("_held") == 0) & ~F.col("_bad")
    # A key has at most one change per capture batch.
    rows = rows.withColumn("_since", F.min(F.when(new, F.col("_captured_at"))).over(Window.partitionBy(key)))
    finds = (F.col("_held") > 0) | (F.col("_captured_at") > F.col("_since"))
    effect = (
        F.when(F.col("_bad"), "rejected")
        .when((F.col("_action") == "UPDATE") & finds, "updated")
        .when(new & (F.col("_captured_at") == F.col("_since")), "inserted")
        .otherwise("ignored")
    )
    touched = F.when(F.col("effect") == "updated", F.greatest("_held", F.lit(1))).when(F.col("effect") == "inserted", 1).otherwise(0)
    return rows.withColumn("effect", effect).select("_captured_at", key, "_action", "_seq", "effect", touched.cast("long").alias("target_rows"))


# -------------------------------------------------------------- jobs feed

JOB_VALUE_COLUMNS = contracts.JOB_COLUMNS[1:]


def _job_values(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}.{c}") for c in JOB_VALUE_COLUMNS]


def job_change_rejected() -> Column:
    """A job change that would break Silver: null machine or too-long text."""
    return (
        F.col("machine_id").isNull()
        | (F.char_length("job_id") > 10)
        | (F.char_length("machine_id") > 10)
        | (F.char_length("operation_type") > 100)
        | (F.char_length("job_status") > 100)
        | (F.char_length("optimization_category") > 100)
    )


def latest_job_changes(job_changes: DataFrame) -> DataFrame:
    return latest_change_per_key(job_changes, "job_id", JOB_VALUE_COLUMNS)


def merge_jobs(
    silver_jobs: DataFrame, job_changes: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Silver jobs after the whole job change feed; (merged, rejected)."""
    return merge_changes(
        silver_jobs,
        latest_job_changes(job_changes),
        "job_id",
        JOB_VALUE_COLUMNS,
        _job_values,
        contracts.JOB_DEPT,
        job_change_rejected(),
        stage,
    )


def job_change_effects(silver_jobs: DataFrame, job_changes: DataFrame) -> DataFrame:
    """What merging each surviving job change does to Silver jobs."""
    return change_effects(silver_jobs, latest_job_changes(job_changes), "job_id", job_change_rejected())


def job_history(
    silver_jobs: DataFrame, job_changes: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Every version of the Silver jobs under the job change feed; (history, rejected)."""
    return change_history(
        silver_jobs,
        latest_job_changes(job_changes),
        "job_id",
        JOB_VALUE_COLUMNS,
        _job_values,
        contracts.JOB_DEPT,
        job_change_rejected(),
        stage,
    )


# --------------------------------------------------------- production feed

PRODUCTION_VALUE_COLUMNS = contracts.PRODUCTION_COLUMNS[1:]


def _production_values(prefix: str, level: Callable[[Column], Column] = bucket_thresholds) -> list[Column]:
    """Change values under Silver names: regraded level, labelled flag."""
    cols = [level(F.col(f"{prefix}.production_volume"))]
    for c in PRODUCTION_VALUE_COLUMNS:
        v = F.col(f"{prefix}.{c}")
        cols.append(label_flag(v) if c == "defect_status" else v)
    return cols


def latest_production_changes(production_changes: DataFrame) -> DataFrame:
    return latest_change_per_key(production_changes, "production_id", PRODUCTION_VALUE_COLUMNS)


def merge_production(
    silver_production: DataFrame,
    production_changes: DataFrame,
    level: Callable[[Column], Column] = bucket_thresholds,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Silver production after the whole production change feed.

    Changed rows are graded with ``level`` (the merge thresholds by default).
    """
    return merge_changes(
        silver_production,
        latest_production_changes(production_changes),
        "production_id",
        PRODUCTION_VALUE_COLUMNS,
        lambda prefix: _production_values(prefix, level),
        contracts.PRODUCTION_DEPT,
        stage=stage,
    )


def production_change_effects(silver_production: DataFrame, production_changes: DataFrame) -> DataFrame:
    """What merging each surviving production change does to Silver production."""
    return change_effects(silver_production, latest_production_changes(production_changes), "production_id")


# ---------------------------------------------------------------- inspect

def pending_summary(changes: DataFrame, table_name: str, key: str) -> DataFrame:
    """Pending change rows by action and update flag: rows, distinct keys,
    null keys, sequence and capture range. Reading moves no stream."""
    return changes.groupBy("_action", "_is_update").agg(
        F.count(F.lit(1)).alias("change_rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_key_rows"),
        F.min("_seq").alias("min_seq"),
        F.max("_seq").alias("max_seq"),
        F.min("_captured_at").alias("first_captured_at"),
        F.max("_captured_at").alias("last_captured_at"),
    ).select(F.lit(table_name).alias("table_name"), "*")


# ---------------------------------------------------------------- capture

def capture_row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Changes between two snapshots that may hold repeated rows, copies counted.

    One row per distinct row that the snapshots hold in different numbers:
    ``_action`` (INSERT: ``new`` has more), ``_is_update`` (the key also has a
    change the other way), ``copies`` (the difference) and the row's values. Null
    equals null. Both snapshots are counted in one grouping, so a row with many
    copies is combined before it moves.
    """
    sides = new.select("*", F.lit(1).alias("_side")).unionByName(old.select("*", F.lit(-1).alias("_side")))
    counted = sides.groupBy(*old.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0")
    signs = counted.groupBy(key).agg((F.max("_more") > 0).alias("_gains"), (F.min("_more") < 0).alias("_loses"))
    signs = signs.select(F.col(key).alias("_key"), (F.col("_gains") & F.col("_loses")).alias("_is_update"))
    return counted.join(signs, F.col(key).eqNullSafe(F.col("_key"))).select(
        F.when(F.col("_more") > 0, "INSERT").otherwise("DELETE").alias("_action"),
        "_is_update",
        F.abs("_more").alias("copies"),
        *old.columns,
    )


def replay_row_changes(old: DataFrame, captured: DataFrame) -> DataFrame:
    """``old`` after the changes of :func:`capture_row_changes`, repeats included.
    A row deleted more often than it is there raises an error."""
    signed = F.when(F.col("_action") == "INSERT", F.col("copies")).otherwise(-F.col("copies"))
    rows = old.select("*", F.lit(1).cast("long").alias("_n")).unionByName(captured.select(*old.columns, signed.alias("_n")))
    left = rows.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    missing = F.raise_error(F.lit("a deleted row is missing from the old snapshot")).cast("array<int>")
    copies = F.when(F.col("_n") > 0, F.expr("sequence(1, cast(greatest(_n, 1) AS int))")).otherwise(missing)
    return left.select(*old.columns, F.explode(copies).alias("_copy")).drop("_copy")


def latest_rows(df: DataFrame, key: str, order: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """The latest row per key by ``order`` (then values), as an aggregate."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in value_cols])).alias("_r")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in value_cols]
    )


def capture_changes(old: DataFrame, new: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Change rows turning snapshot ``old`` into ``new`` (one row per key).

    Keys only in ``new`` are INSERTs, keys only in ``old`` DELETEs (with the
    old values), keys whose values differ (null equal to null) UPDATEs.
    Both snapshots must have one row per key (see :func:`latest_rows`).
    """
    o = old.select(key, F.struct(*value_cols).alias("_o"))
    n = new.select(key, F.struct(*value_cols).alias("_n"))
    j = o.join(n, key, "full")
    action = (
        F.when(F.col("_o").isNull(), F.lit("INSERT"))
        .when(F.col("_n").isNull(), F.lit("DELETE"))
        .when(~F.col("_o").eqNullSafe(F.col("_n")), F.lit("UPDATE"))
    )
    out = j.withColumn("_action", action).where(F.col("_action").isNotNull())
    vals = F.coalesce(F.col("_n"), F.col("_o"))
    return out.select(
        key,
        *[vals[c].alias(c) for c in value_cols],
        "_action",
        (F.col("_action") == "UPDATE").alias("_is_update"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements for the change operators over the raw tables.

_JOB_VALUES_SQL = ", ".join(JOB_VALUE_COLUMNS)

LATEST_JOB_CHANGE_SQL = f"""
WITH n AS (
  SELECT * REPLACE (CASE WHEN _action = 'INSERT' AND _is_update THEN 'UPDATE' ELSE _action END AS _action)
  FROM job_changes
  WHERE job_id IS NOT NULL AND NOT (_action = 'DELETE' AND coalesce(_is_update, false))),
r AS (
  SELECT *, row_number() OVER (PARTITION BY _captured_at, job_id ORDER BY _seq DESC,
    CASE _action WHEN 'UPDATE' THEN 3 WHEN 'INSERT' THEN 2 ELSE 1 END DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in JOB_VALUE_COLUMNS)}) AS rn
  FROM n)
SELECT _captured_at, job_id, _action, _seq, {_JOB_VALUES_SQL} FROM r WHERE rn = 1
"""

INSPECT_PENDING_CHANGES_SQL = """
SELECT 'job_changes' AS table_name, _action, _is_update, count(*) AS change_rows,
       count(DISTINCT job_id) AS distinct_keys, count(*) FILTER (WHERE job_id IS NULL) AS null_key_rows,
       min(_seq) AS min_seq, max(_seq) AS max_seq, min(_captured_at) AS first_captured_at,
       max(_captured_at) AS last_captured_at
FROM job_changes GROUP BY _action, _is_update
UNION ALL
SELECT 'production_changes', _action, _is_update, count(*), count(DISTINCT production_id),
       count(*) FILTER (WHERE production_id IS NULL), min(_seq), max(_seq), min(_captured_at), max(_captured_at)
FROM production_changes GROUP BY _action, _is_update
"""


def _merge_sql(silver_sql: str, feed: str, key: str, value_cols, target_exprs, reject_sql: str, dept: str) -> str:
    """DuckDB SQL of the merge, written with window functions and batch
    order (an independent statement of the rules above).

    ``target_exprs`` lists (target column, SQL over a change alias ``{a}``).
    """
    order = ", ".join(f"{c} DESC NULLS LAST" for c in value_cols)
    existing = ", ".join(
        f"CASE WHEN lu.{key} IS NOT NULL THEN {expr.format(a='lu')} ELSE b.{col} END AS {col}"
        for col, expr in target_exprs
    )
    inserted = ", ".join(
        f"CASE WHEN lu.{key} IS NOT NULL THEN {expr.format(a='lu')} ELSE {expr.format(a='fi')} END AS {col}"
        for col, expr in target_exprs
    )
    return f"""
WITH silver AS ({silver_sql}),
n AS (
  SELECT * REPLACE (CASE WHEN _action = 'INSERT' AND coalesce(_is_update, false) THEN 'UPDATE' ELSE _action END AS _action)
  FROM {feed}
  WHERE {key} IS NOT NULL AND NOT (_action = 'DELETE' AND coalesce(_is_update, false))),
r AS (
  SELECT *, row_number() OVER (PARTITION BY _captured_at, {key} ORDER BY _seq DESC,
    CASE _action WHEN 'UPDATE' THEN 3 WHEN 'INSERT' THEN 2 WHEN 'DELETE' THEN 1 ELSE 0 END DESC, {order}) AS rn
  FROM n),
s AS (SELECT * FROM r WHERE rn = 1 AND _action <> 'DELETE' AND NOT ({reject_sql})),
t AS (SELECT s.*, EXISTS (SELECT 1 FROM silver x WHERE x.{key} = s.{key}) AS in_base FROM s),
ins AS (SELECT {key}, min(_captured_at) AS ins_at FROM t WHERE NOT in_base AND _action = 'INSERT' GROUP BY {key}),
u AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.{key} ORDER BY t._captured_at DESC) AS un
  FROM t LEFT JOIN ins ON t.{key} = ins.{key}
  WHERE t._action = 'UPDATE' AND (t.in_base OR (ins.ins_at IS NOT NULL AND t._captured_at > ins.ins_at))),
lu AS (SELECT * FROM u WHERE un = 1),
fi AS (
  SELECT t.* FROM t JOIN ins ON t.{key} = ins.{key} AND t._captured_at = ins.ins_at
  WHERE t._action = 'INSERT' AND NOT t.in_base)
SELECT b.{key}, {existing}, b.dept_tag FROM silver b LEFT JOIN lu ON b.{key} = lu.{key}
UNION ALL
SELECT fi.{key}, {inserted}, '{dept}' AS dept_tag FROM fi LEFT JOIN lu ON fi.{key} = lu.{key}
"""


def _job_merge_sql() -> str:
    exprs = [(contracts.JOB_TIME_RENAMES.get(c, c), "{a}." + c) for c in JOB_VALUE_COLUMNS]
    limits = [("job_id", 10), ("machine_id", 10), ("operation_type", 100), ("job_status", 100), ("optimization_category", 100)]
    reject = "machine_id IS NULL OR " + " OR ".join(f"coalesce(length({c}), 0) > {n}" for c, n in limits)
    return _merge_sql(SILVER_JOBS_SQL, "job_changes", "job_id", JOB_VALUE_COLUMNS, exprs, reject, contracts.JOB_DEPT)


def _production_merge_sql() -> str:
    cuts = " ".join(
        f"WHEN {{a}}.production_volume < {cut} THEN '{label}'"
        for cut, label in zip(contracts.MERGE_LEVEL_CUTS, contracts.MERGE_LEVEL_LABELS)
    )
    level = f"CASE {cuts} WHEN {{a}}.production_volume IS NOT NULL THEN '{contracts.MERGE_LEVEL_LABELS[-1]}' END"
    label = (
        f"CASE WHEN {{a}}.defect_status = false THEN '{contracts.DEFECT_LOW}' "
        f"WHEN {{a}}.defect_status = true THEN '{contracts.DEFECT_HIGH}' ELSE '{contracts.DEFECT_UNDEFINED}' END"
    )
    exprs = [("output_level", level)] + [
        (contracts.PRODUCTION_RENAMES.get(c, c), label if c == "defect_status" else "{a}." + c)
        for c in PRODUCTION_VALUE_COLUMNS
    ]
    return _merge_sql(
        SILVER_PRODUCTION_SQL, "production_changes", "production_id", PRODUCTION_VALUE_COLUMNS, exprs, "false",
        contracts.PRODUCTION_DEPT,
    )


MERGE_JOB_CHANGES_SQL = _job_merge_sql()
MERGE_PRODUCTION_CHANGES_SQL = _production_merge_sql()
