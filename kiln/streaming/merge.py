"""Streaming change merge into Silver, with maintained Gold tables.

Storage layout under one root (all on shared storage, append-only):

* ``base``      the Silver table before any change;
* ``log``       every change received, per micro-batch;
* ``changed``   per micro-batch, the rows of the keys that it changed;
* ``partials/<gold>``  KPI sums and counts per group after each batch;
* ``gold/<gold>``      the maintained Gold tables after each batch;
* ``quarantine``       rejected changes;
* ``refreshes``        how long each Gold table took to follow each capture batch;
* ``commits``          one row per committed micro-batch (the table version);
* ``checkpoint``       the stream's own checkpoint (source position).

A micro-batch writes no more than the rows of the keys it brings. These are the
closed-form merge of their base rows and all their changes so far (see
:mod:`kiln.operators.changes`), so a replayed micro-batch produces the same
rows, and a capture batch split across micro-batches still reduces correctly.
The current table holds, for each key, the rows of the last batch that changed
it, or else those of the base.

Maintained Gold tables follow by differences: the sums of the new rows are
added to those of the last batch, and the sums of the rows they replace are
taken off. A group whose rows all leave disappears.

Every attempt of a batch writes its own folders and becomes visible on commit
(:mod:`kiln.streaming.batches`). Base, log and changed rows are stored in key
order, and a micro-batch reads them only near its own keys: Parquet skips the row
groups outside these ranges. :func:`start_over` begins a new root from the current
table now and then, so that the log doesn't grow for ever.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from kiln.streaming import batches

BASE_BATCH = -1
KEY_RANGES = 64  # ranges of keys that a micro-batch looks for in stored tables

REFRESH_SCHEMA = StructType(
    [StructField("gold_table", StringType()), StructField("_captured_at", TimestampNTZType()), StructField("lag_seconds", DoubleType())]
)


@dataclass(frozen=True)
class GoldSpec:
    """A maintained KPI: sums and counts per group of ``keys``, and its finish."""

    name: str
    keys: Sequence[str]
    partial: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeSpec:
    """How one keyed Silver table takes changes."""

    key: str
    change_schema: StructType
    # (silver, changes, stage) -> (merged, rejected); see changes.merge_changes.
    merge: Callable[..., tuple[DataFrame, DataFrame]]
    # (silver, changes) -> surviving changes and their effects; see changes.change_effects.
    effects: Callable[[DataFrame, DataFrame], DataFrame]
    golds: Sequence[GoldSpec] = field(default_factory=tuple)


@dataclass(frozen=True)
class MergeTarget:
    """Where a merged table lives, and where its stream keeps its position."""

    root: str
    checkpoint: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def position(self) -> str:
        return self.checkpoint or self.path("checkpoint")


def prepare(spark: SparkSession, silver: DataFrame, spec: MergeSpec, target: MergeTarget) -> None:
    """Store the base Silver rows and their Gold tables, once.

    Does nothing when the target was prepared before (a restart). The commit
    comes last, so a prepare that failed half way is done again in new folders.
    """
    if batches.last_committed(spark, target.root):
        return
    attempt = batches.new_attempt()
    base = batches.write_attempt(_by_key(silver, spec.key), target.path("base"), BASE_BATCH, attempt)
    for gold in spec.golds:
        _write_gold(gold, gold.partial(base), target, BASE_BATCH, attempt)
    batches.commit(spark, target.root, BASE_BATCH, attempt)


def _by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` in files and row groups that each hold a range of keys."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def _near(keys: DataFrame, key: str) -> Column:
    """A filter that Parquet can apply to whole row groups: the ranges that the
    micro-batch's keys fall into."""
    ranges = keys.repartitionByRange(KEY_RANGES, key).groupBy(F.spark_partition_id()).agg(F.min(key), F.max(key))
    near = F.lit(False)
    for _, low, high in ranges.collect():  # KEY_RANGES rows at most
        near = near | F.col(key).between(low, high)
    return near


def _write_gold(gold: GoldSpec, partial: DataFrame, target: MergeTarget, batch_id: int, attempt: str) -> None:
    sums = batches.write_attempt(partial, target.path("partials", gold.name), batch_id, attempt)
    batches.write_attempt(gold.finish(sums), target.path("gold", gold.name), batch_id, attempt)


def _difference(gold: GoldSpec, sums: DataFrame, new: DataFrame, old: DataFrame) -> DataFrame:
    """``sums`` after the rows ``old`` were replaced by ``new``."""
    measures = [f for f in sums.schema.fields if f.name not in gold.keys]
    left = gold.partial(old).select(*gold.keys, *[(-F.col(f.name)).alias(f.name) for f in measures])
    parts = sums.unionByName(gold.partial(new)).unionByName(left)
    # An infinite value that leaves makes the sum NaN; what it hid was not summed.
    total_of = lambda f: F.nanvl(F.sum(f.name), F.lit(0.0)) if isinstance(f.dataType, DoubleType) else F.sum(f.name)
    total = parts.groupBy(*gold.keys).agg(*[total_of(f).cast(f.dataType).alias(f.name) for f in measures])
    return total.where(F.col("rows") > 0)


def _base(spark: SparkSession, target: MergeTarget) -> DataFrame:
    _, attempt = batches.last_committed(spark, target.root, before=BASE_BATCH + 1)
    return spark.read.parquet(batches.folder(target.path("base"), BASE_BATCH, attempt))


def _overlaid(base: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``base`` with the rows of each changed key as its last batch left them."""
    last = changed.groupBy(key).agg(F.max(batches.BATCH).alias(batches.BATCH))
    latest = changed.join(last, [key, batches.BATCH], "left_semi").select(*base.columns)
    return base.join(last, key, "left_anti").unionByName(latest)


def merge_batch(changes: DataFrame, batch_id: int, spec: MergeSpec, target: MergeTarget) -> None:
    """Apply one micro-batch of changes (see the module notes)."""
    spark, key = changes.sparkSession, spec.key
    attempt = batches.new_attempt()

    def write(df: DataFrame, table: str) -> DataFrame:
        return batches.write_attempt(df, target.path(table), batch_id, attempt)

    def earlier(table: str, schema: StructType) -> DataFrame:
        stored = batches.read_committed(spark, target.root, table, schema, before=batch_id)
        return stored.where(near).join(keys, key, "left_semi")

    names = spec.change_schema.names
    received = write(_by_key(changes.select(*names), key), "log")
    keys = received.where(F.col(key).isNotNull()).select(key).distinct()
    near = _near(keys, key)
    base = write(_base(spark, target).where(near).join(keys, key, "left_semi"), "touched")
    history = earlier("log", spec.change_schema).select(*names).unionByName(received)
    merged, rejected = spec.merge(base, history, lambda df: write(df, "staging"))
    new = write(_by_key(merged, key), "changed")
    silver_at = time.monotonic()
    # Changes rejected in earlier batches are in quarantine already.
    mine = received.select(F.col(key).alias("_key"), F.col("_captured_at").alias("_at")).distinct()
    now = (F.col(key) == F.col("_key")) & F.col("_captured_at").eqNullSafe(F.col("_at"))
    write(rejected.join(mine, now, "left_semi"), "quarantine")

    if spec.golds:
        old = write(_overlaid(base, earlier("changed", base.schema), key), "replaced")
        last = batches.last_committed(spark, target.root, before=batch_id)
        lags = []
        for gold in spec.golds:
            sums = spark.read.parquet(batches.folder(target.path("partials", gold.name), *last))
            _write_gold(gold, _difference(gold, sums, new, old), target, batch_id, attempt)
            lags.append(F.struct(F.lit(gold.name).alias("gold_table"), F.lit(time.monotonic() - silver_at).alias("lag_seconds")))
        captured = received.select("_captured_at").distinct().select("_captured_at", F.inline(F.array(*lags)))
        write(captured.select(*REFRESH_SCHEMA.names), "refreshes")
    batches.commit(spark, target.root, batch_id, attempt)


def stream_merge(
    spark: SparkSession,
    source: str,
    spec: MergeSpec,
    target: MergeTarget,
    available_now: bool = False,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the merge stream over a folder of change files.

    The target must be :func:`prepare`-d. With ``available_now`` the stream
    processes what is there and stops; otherwise it triggers every
    ``interval`` (one minute by default, the merge cadence).
    """
    reader = spark.readStream.schema(spec.change_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return merge_stream(reader.parquet(source), spec, target, available_now, interval)


def merge_stream(
    stream: DataFrame,
    spec: MergeSpec,
    target: MergeTarget,
    available_now: bool = False,
    interval: str = "1 minute",
    to_changes: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start merging an already defined stream.

    ``to_changes`` turns each micro-batch into change rows first (for
    example, commit records of an upstream stream into the rows they made
    visible); by default the stream already holds change rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(to_changes(batch) if to_changes else batch, batch_id, spec, target)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", target.position)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_table(spark: SparkSession, target: MergeTarget, key: str) -> DataFrame:
    """The current Silver table kept by the stream."""
    base = _base(spark, target)
    return _overlaid(base, batches.read_committed(spark, target.root, "changed", base.schema), key)


def gold_table(spark: SparkSession, target: MergeTarget, name: str) -> DataFrame:
    """A maintained Gold table as of the latest committed batch."""
    return spark.read.parquet(batches.folder(target.path("gold", name), *batches.last_committed(spark, target.root)))


def gold_lags(spark: SparkSession, target: MergeTarget) -> DataFrame:
    """Per Gold table and capture batch, the seconds from when Silver's rows were
    stored until the Gold table with them was. A capture batch that came in several
    micro-batches has the longest of their times."""
    refreshes = batches.read_committed(spark, target.root, "refreshes", REFRESH_SCHEMA)
    return refreshes.groupBy("gold_table", "_captured_at").agg(F.max("lag_seconds").alias("lag_seconds"))


def received_changes(spark: SparkSession, spec: MergeSpec, target: MergeTarget) -> DataFrame:
    """All changes that the stream has committed since the target was prepared."""
    return batches.read_committed(spark, target.root, "log", spec.change_schema).select(*spec.change_schema.names)


def change_effects(spark: SparkSession, spec: MergeSpec, target: MergeTarget, coming: DataFrame | None = None) -> DataFrame:
    """What each surviving change did to Silver, or will do if it is among the
    ``coming`` ones (see :func:`kiln.operators.changes.change_effects`)."""
    history = received_changes(spark, spec, target)
    return spec.effects(_base(spark, target), history if coming is None else history.unionByName(coming))


def pending_effects(spark: SparkSession, feed: DataFrame, spec: MergeSpec, target: MergeTarget) -> DataFrame:
    """The changes of ``feed`` that the stream hasn't committed yet, each with what
    merging it will do. Neither Silver nor the stream's position moves.

    Changes already committed are left out, exact repeats of them too.
    """
    coming = feed.select(*spec.change_schema.names).subtract(received_changes(spark, spec, target))
    own = coming.select("_captured_at", spec.key).distinct()
    return change_effects(spark, spec, target, coming).join(own, ["_captured_at", spec.key], "left_semi")


def start_over(spark: SparkSession, spec: MergeSpec, target: MergeTarget, root: str) -> MergeTarget:
    """A new target under ``root`` that starts from the current table and goes on
    from the same position in the source, free of the old log.

    Call it while the stream is stopped and no capture batch is half way in:
    changes of one capture batch are reduced together, and those merged before
    are part of the new base. The old root stays as it is.
    """
    fresh = MergeTarget(root, target.position)
    prepare(spark, current_table(spark, target, spec.key), spec, fresh)
    return fresh
