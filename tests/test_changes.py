"""Change feeds: survivor choice against SQL, and the closed-form merge
against a brute-force merge that applies capture batches one by one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from table_checks import assert_same_rows, duck_rows, spark_rows

from kiln import contracts
from kiln.operators import changes
from kiln.plans import batch
from kiln.plans import changes as change_jobs


def _sort_key(v):
    return (0,) if v is None else (1, v)


def brute_force_merge(target, feed, key, value_cols, to_target, dept, rejected=lambda r: False):
    """Apply capture batches in order, one key at a time, as plain Python."""
    rows = [dict(r) for r in target]
    feed = [dict(r) for r in feed if r[key] is not None]
    feed = [r for r in feed if not (r["_action"] == "DELETE" and r["_is_update"])]
    for r in feed:
        if r["_action"] == "INSERT" and r["_is_update"]:
            r["_action"] = "UPDATE"
    rank = {"UPDATE": 3, "INSERT": 2, "DELETE": 1}
    for at in sorted({r["_captured_at"] for r in feed}):
        best = {}
        for r in feed:
            if r["_captured_at"] != at:
                continue
            sk = (r["_seq"], rank[r["_action"]], *[_sort_key(r[c]) for c in value_cols])
            if r[key] not in best or sk > best[r[key]][0]:
                best[r[key]] = (sk, r)
        for k, (_, r) in best.items():
            if rejected(r) or r["_action"] == "DELETE":
                continue
            present = [t for t in rows if t[key] == k]
            if r["_action"] == "UPDATE" and present:
                for t in present:
                    t.update(to_target(r))
            elif r["_action"] == "INSERT" and not present:
                rows.append({key: k, **to_target(r), "dept_tag": dept})
    return rows


def _job_to_target(r):
    return {contracts.JOB_TIME_RENAMES.get(c, c): r[c] for c in changes.JOB_VALUE_COLUMNS}


def _job_rejected(r):
    too_long = any(
        r[c] is not None and len(r[c]) > n
        for c, n in [("job_id", 10), ("machine_id", 10), ("operation_type", 100), ("job_status", 100), ("optimization_category", 100)]
    )
    return r["machine_id"] is None or too_long


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_jobs_equals_brute_force(spark, folder):
    from table_checks import data_dir

    root = data_dir(folder)
    silver = batch.silver_jobs(spark, root)
    feed = spark.read.parquet(f"{root}/job_changes.parquet")
    merged, _ = changes.merge_jobs(silver, feed)
    expected = brute_force_merge(
        [r.asDict() for r in silver.collect()],
        [r.asDict() for r in feed.collect()],
        "job_id",
        changes.JOB_VALUE_COLUMNS,
        _job_to_target,
        "PRODUCTION",
        _job_rejected,
    )
    cols = list(contracts.SILVER_JOB_COLUMNS)
    assert_same_rows(spark_rows(merged.select(*cols)), [tuple(r[c] for c in cols) for r in expected])


def _level(v):
    if v is None:
        return None
    for cut, label in zip(contracts.MERGE_LEVEL_CUTS, contracts.MERGE_LEVEL_LABELS):
        if v < cut:
            return label
    return contracts.MERGE_LEVEL_LABELS[-1]


def _prod_to_target(r):
    out = {"output_level": _level(r["production_volume"])}
    for c in changes.PRODUCTION_VALUE_COLUMNS:
        v = r[c]
        if c == "defect_status":
            v = "Undefined" if v is None else ("높음" if v else "낮음")
        out[contracts.PRODUCTION_RENAMES.get(c, c)] = v
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_production_equals_brute_force(spark, folder):
    from table_checks import data_dir

    root = data_dir(folder)
    silver = batch.silver_production(spark, root)
    feed = spark.read.parquet(f"{root}/production_changes.parquet")
    merged, _ = changes.merge_production(silver, feed)
    expected = brute_force_merge(
        [r.asDict() for r in silver.collect()],
        [r.asDict() for r in feed.collect()],
        "production_id",
        changes.PRODUCTION_VALUE_COLUMNS,
        _prod_to_target,
        "QUALITY",
    )
    cols = list(contracts.SILVER_PRODUCTION_COLUMNS)
    assert_same_rows(spark_rows(merged.select(*cols)), [tuple(r[c] for c in cols) for r in expected])


def test_replayed_feed_changes_nothing(spark):
    from table_checks import data_dir

    root = data_dir("sf0.001")
    silver = batch.silver_jobs(spark, root)
    feed = spark.read.parquet(f"{root}/job_changes.parquet")
    once, _ = changes.merge_jobs(silver, feed)
    twice, _ = changes.merge_jobs(silver, feed.unionByName(feed))
    assert_same_rows(spark_rows(once), spark_rows(twice))


def test_latest_change_matches_sql(spark, sf001):
    got = spark_rows(change_jobs.latest_change_per_key(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, changes.LATEST_JOB_CHANGE_SQL))


def test_inspect_pending_matches_sql(spark, sf001):
    got = spark_rows(change_jobs.inspect_pending_changes(spark, sf001))
    assert_same_rows(got, duck_rows(sf001, changes.INSPECT_PENDING_CHANGES_SQL))


SILVER = (
    "job_id string, machine_id string, operation_type string, material_used decimal(10,2), "
    "processing_time decimal(10,0), energy_consumption decimal(10,2), machine_availability decimal(10,0), "
    "scheduled_start_ts timestamp_ntz, scheduled_end_ts timestamp_ntz, actual_start_ts timestamp_ntz, "
    "actual_end_ts timestamp_ntz, job_status string, optimization_category string, dept_tag string"
)
FEED = (
    "job_id string, machine_id string, operation_type string, material_used decimal(10,2), "
    "processing_time decimal(10,0), energy_consumption decimal(10,2), machine_availability decimal(10,0), "
    "scheduled_start timestamp_ntz, scheduled_end timestamp_ntz, actual_start timestamp_ntz, "
    "actual_end timestamp_ntz, job_status string, optimization_category string, "
    "_action string, _is_update boolean, _seq bigint, _captured_at timestamp_ntz"
)


def test_six_merge_cells(spark):
    t = dt.datetime(2026, 1, 1)
    b1, b2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)

    def target(k, status):
        return (k, "M01", "Lathe", Decimal("1.00"), Decimal(5), None, None, t, t, None, None, status, None, "QUALITY")

    def change(k, status, action, seq, at, flagged=False, machine="M01"):
        return (k, machine, "Lathe", Decimal("1.00"), Decimal(5), None, None, t, t, None, None, status, None,
                action, flagged, seq, at)

    silver = spark.createDataFrame(
        [target("J1", "Completed"), target("J2", "Completed"), target("J3", "Completed"), target("J1", "Completed")],
        SILVER,
    )
    feed = spark.createDataFrame(
        [
            change("J1", "Ignored", "INSERT", 1, b1),       # insert of a present key: ignored
            change("J2", "Delayed", "UPDATE", 2, b1),       # update of a present key: both rows change
            change("J3", None, "DELETE", 3, b1),            # delete: ignored, the row stays
            change("J4", "New", "INSERT", 4, b1),           # insert of a new key: added
            change("J5", "Ghost", "UPDATE", 5, b1),         # update of an absent key: ignored
            change("J6", None, "DELETE", 6, b1),            # delete of an absent key: ignored
            change("J4", "Later", "UPDATE", 7, b2),         # update after the insert: applies
            change("J2", None, "DELETE", 8, b2, True),      # flagged delete of a pair: dropped
            change("J2", "Failed", "INSERT", 8, b2, True),  # flagged insert of a pair: an update
            change("J1", "Bad", "UPDATE", 9, b2, machine=None),  # rejected: null machine
        ],
        FEED,
    )
    merged, rejected = changes.merge_jobs(silver, feed)
    got = sorted((r.job_id, r.job_status, r.dept_tag) for r in merged.collect())
    assert got == [
        ("J1", "Completed", "QUALITY"),
        ("J1", "Completed", "QUALITY"),
        ("J2", "Failed", "QUALITY"),
        ("J3", "Completed", "QUALITY"),
        ("J4", "Later", "PRODUCTION"),
    ]
    assert [r.job_id for r in rejected.collect()] == ["J1"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merges_match_sql(spark, folder):
    from table_checks import data_dir

    root = data_dir(folder)
    jobs = change_jobs.merge_job_changes(spark, root)
    assert_same_rows(spark_rows(jobs), duck_rows(root, changes.MERGE_JOB_CHANGES_SQL))
    prod = change_jobs.merge_production_changes(spark, root)
    assert_same_rows(spark_rows(prod), duck_rows(root, changes.MERGE_PRODUCTION_CHANGES_SQL))


def test_capture_changes_between_snapshots(spark):
    old = spark.createDataFrame(
        [("K1", "a", 1), ("K2", "b", None), ("K3", "c", 3), ("K4", None, 4)], "k string, s string, n int"
    )
    new = spark.createDataFrame(
        [("K1", "a", 1), ("K2", "b", 2), ("K4", None, 4), ("K5", "e", 5)], "k string, s string, n int"
    )
    got = sorted(
        (r.k, r._action, r._is_update, r.s, r.n) for r in changes.capture_changes(old, new, "k", ["s", "n"]).collect()
    )
    # Unchanged rows (nulls equal) give nothing; a delete carries the old values.
    assert got == [
        ("K2", "UPDATE", True, "b", 2),
        ("K3", "DELETE", False, "c", 3),
        ("K5", "INSERT", False, "e", 5),
    ]
    latest = changes.latest_rows(
        spark.createDataFrame([("K1", 1, "x"), ("K1", 2, "y"), (None, 3, "z")], "k string, t int, v string"),
        "k", ["t"], ["v"],
    )
    assert [(r.k, r.v) for r in latest.collect()] == [("K1", "y")]


def history_rows(target, feed):
    """Versions of every job row, applying capture batches one at a time."""
    times = sorted({r["_captured_at"] for r in feed})
    merge = lambda rows, part: brute_force_merge(rows, part, "job_id", changes.JOB_VALUE_COLUMNS, _job_to_target, "PRODUCTION", _job_rejected)
    current, done = [dict(r, valid_from=None) for r in target], []
    for at in times:
        batch_rows = [r for r in feed if r["_captured_at"] == at]
        survivors = {r["job_id"] for r in batch_rows if r["job_id"] is not None}
        present = {r["job_id"] for r in current}
        # An update changes rows in place and replaces the mark of those it meets.
        before = current
        marked = [dict(r, machine_id=("unmet",)) if r["job_id"] in survivors else r for r in before]
        after = merge(marked, batch_rows)
        current = []
        for old, new in zip(before, after):
            if old["job_id"] in survivors and new["machine_id"] != ("unmet",):
                done.append(dict(old, valid_to=at))
                current.append(dict(new, valid_from=at))
            else:
                current.append(old)
        current += [dict(r, valid_from=at) for r in after[len(before) :] if r["job_id"] not in present]
    return done + [dict(r, valid_to=None) for r in current]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_history_keeps_every_version(spark, request, folder):
    root = request.getfixturevalue(folder)
    silver = batch.silver_jobs(spark, root)
    feed = spark.read.parquet(f"{root}/job_changes.parquet")
    # The keys with most changes, and some that have none.
    keys = feed.groupBy("job_id").count().orderBy("count", ascending=False).limit(300).select("job_id")
    target, part = silver.join(keys, "job_id", "left_semi"), feed.join(keys, "job_id", "left_semi")
    history = changes.job_history(target, part)[0]
    expected = history_rows([r.asDict() for r in target.collect()], [r.asDict() for r in part.collect()])
    assert_same_rows(spark_rows(history), [tuple(r[c] for c in history.columns) for r in expected])

    whole = change_jobs.job_history(spark, root)
    spans = ["valid_from", "valid_to"]
    assert_same_rows(spark_rows(whole.where("valid_to IS NULL").drop(*spans)), spark_rows(change_jobs.merge_job_changes(spark, root)))
    assert_same_rows(spark_rows(whole.where("valid_from IS NULL").drop(*spans)), spark_rows(silver))


def test_row_changes_count_copies(spark):
    row = "job_id string, v double"
    old = [("J1", 1.0)] * 3 + [("J2", None)] * 2 + [(None, 5.0), ("J4", 4.0)]
    new = [("J1", 1.0), ("J1", 2.0)] + [("J2", None)] * 4 + [("J3", 3.0), ("J4", 4.0)]
    a, b = spark.createDataFrame(old, row), spark.createDataFrame(new, row)
    captured = changes.capture_row_changes(a, b, "job_id")
    assert sorted(map(tuple, captured.collect()), key=str) == sorted(
        [
            ("DELETE", True, 2, "J1", 1.0),
            ("INSERT", True, 1, "J1", 2.0),
            ("INSERT", False, 2, "J2", None),
            ("DELETE", False, 1, None, 5.0),
            ("INSERT", False, 1, "J3", 3.0),
        ],
        key=str,
    )
    assert_same_rows(spark_rows(changes.replay_row_changes(a, captured)), new)
    assert changes.capture_row_changes(a, a, "job_id").isEmpty()


def test_merged_jobs_replay_from_their_row_changes(spark, odd):
    captured = change_jobs.capture_repeated_row_changes(spark, odd)
    assert {r[0] for r in captured.select("_action").distinct().collect()} == {"INSERT", "DELETE"}
    assert captured.where("copies > 1").count() > 0
