"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a key: the hash of the text, then that of the id, so equal
texts are neighbours. Exact bytes and rows are counted between candidate key
boundaries; only the intervals that still matter are divided further, until
each shard boundary is within tolerance and no interval is too heavy for one
task. The rows then move once, to the interval they belong to. Since the rows
below each interval are known, positions within a shard follow without
gathering a shard in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import beside_other_columns, literal_table, stored
from kiln.sources.tables import read_table

TOLERANCE = 0.002  # of a shard's bytes
WHOLE = 0.05  # bytes of a shard that a boundary may give up to keep equal texts together
INTERVAL_BYTES = 128 << 20
MAX_INTERVALS = 1 << 16

SPLIT = "node: bigint, on_id: boolean, low: bigint, width: bigint, first: bigint"
PLACE = "node: bigint, shard: int, below: bigint"


@dataclass
class Interval:
    """A run of the key order with its exact counts and key bounds."""

    node: int
    rows: int
    bytes: int
    low: tuple[int, int]
    high: tuple[int, int]

    @property
    def on_id(self) -> bool:
        return self.low[0] == self.high[0]

    def parts(self, n: int) -> tuple[int, int]:
        """Start and width of ``n`` equal parts of the interval's key range."""
        low, high = (self.low[1], self.high[1]) if self.on_id else (self.low[0], self.high[0])
        return low, (high - low) // n + 1

    @property
    def divisible(self) -> bool:
        return self.low != self.high and (not self.on_id or self.low[1] < self.high[1])


def _locate(rows: DataFrame, levels: list[list[dict]]) -> DataFrame:
    """Add ``node``, the interval of each row, by following all divisions."""
    if not levels:
        return rows.withColumn("node", F.lit(0).cast("bigint"))
    part = "{first} + ((CASE WHEN {on_id} THEN _k2 ELSE _k1 END) - {low}) div {width}"
    rows = rows.withColumn("node", F.expr(part.format(**levels[0][0])))  # all rows are in the first interval
    for level in levels[1:]:
        # Rows of intervals that aren't divided stay where they are.
        rows = (
            rows.join(F.broadcast(literal_table(rows.sparkSession, level, SPLIT)), "node", "left")
            .withColumn("node", F.coalesce(F.expr(part.format(first="first", on_id="on_id", low="low", width="width")), "node"))
            .drop("on_id", "low", "width", "first")
        )
    return rows


def _count(rows: DataFrame) -> list[Interval]:
    found = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("size").alias("bytes"),
        F.min(F.struct("_k1", "_k2")).alias("low"),
        F.max(F.struct("_k1", "_k2")).alias("high"),
        F.min("_k2").alias("low2"),
        F.max("_k2").alias("high2"),
    )
    return sorted(
        (
            Interval(r.node, r["rows"], r["bytes"], (r.low[0], r.low2 if r.low[0] == r.high[0] else r.low[1]), (r.high[0], r.high2 if r.low[0] == r.high[0] else r.high[1]))
            for r in found.collect()  # at most one row per interval, which are bounded
        ),
        key=lambda x: x.node,
    )


def _to_divide(intervals: list[Interval], n_shards: int, heavy: float) -> dict[int, int]:
    """Nodes to divide further, with the number of parts."""
    total = sum(x.bytes for x in intervals)
    shard, below, out = total / n_shards, 0, {}
    for x in intervals:
        if x.divisible:
            target = (int(below / shard) + 1) * shard  # the first boundary above the interval's start
            inside = target < below + x.bytes
            near = min(target - below, below + x.bytes - target) <= TOLERANCE * shard
            start_near = below - (target - shard) <= TOLERANCE * shard and below > 0
            if x.bytes > 2 * heavy or inside and not near and not (start_near and x.bytes < shard):
                out[x.node] = 16 + int(x.bytes / heavy)
        below += x.bytes
    return out


def _boundaries(intervals: list[Interval], n_shards: int) -> list[dict]:
    """Shard of each interval and the number of its shard's rows below it.

    The nearest boundary counts; one inside a group of equal texts only if the
    next one outside is further away by WHOLE of a shard.
    """
    total = sum(x.bytes for x in intervals)
    edges, below = [(0, True)], 0
    for x, after in zip(intervals, [*intervals[1:], None]):
        below += x.bytes
        edges.append((below, after is None or x.high[0] != after.low[0]))
    starts, e = [0], 0
    for i in range(1, n_shards):
        target, slack = i * total / n_shards, WHOLE * total / n_shards
        while e + 1 < len(edges) and edges[e + 1][0] < target - slack:
            e += 1
        near = []
        for j in range(e, len(edges)):
            near.append((abs(edges[j][0] - target) + (0 if edges[j][1] else slack), j))
            if edges[j][0] > target + slack:
                break
        starts.append(max(starts[-1], min(near)[1]))
    out, shard, rows = [], 0, 0
    for j, x in enumerate(intervals):
        while shard + 1 < n_shards and starts[shard + 1] <= j:
            shard, rows = shard + 1, 0
        out.append({"node": x.node, "shard": shard, "below": rows})
        rows += x.rows
    return out


@beside_other_columns("doc_id", "text")
def histogram_sort(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to ``docs`` (doc_id, text, ...).

    A row's size is its text's UTF-8 bytes plus 1 (null: no bytes). Shards are
    consecutive parts of the key order with near-equal bytes; slots count from
    0 within a shard without gaps. Equal texts share a shard unless they are
    too heavy for that. Rows equal in text and id can't be parted by a
    boundary. With fewer rows than shards, some shards stay empty.
    """
    spark, columns = docs.sparkSession, docs.columns
    keyed = docs.withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
            # 63 bits each, so that differences don't overflow
            "_k1": F.shiftrightunsigned(F.xxhash64("text"), 1),
            "_k2": F.shiftrightunsigned(F.xxhash64("doc_id"), 1),
        }
    )
    keys = stored(keyed.select("_k1", "_k2", "size"), "shard-keys")
    levels: list[list[dict]] = []
    intervals = _count(_locate(keys, levels))
    heavy = 1.0
    if intervals:
        total = intervals[0].bytes
        heavy = total / max(16 * n_shards, min(MAX_INTERVALS, total // INTERVAL_BYTES))
    next_node = 1
    while divide := _to_divide(intervals, n_shards, heavy):
        rows, order = [], {}
        for x in intervals:
            if x.node in divide:
                low, width = x.parts(divide[x.node])
                rows.append({"node": x.node, "on_id": x.on_id, "low": low, "width": width, "first": next_node})
                order[x.node] = (next_node, next_node + divide[x.node])
                next_node += divide[x.node] + 1
        levels.append(rows)
        new = _count(_locate(keys, levels).filter(F.col("node") >= rows[0]["first"]))
        finer, at = [], 0
        for x in intervals:
            if x.node not in order:
                finer.append(x)
                continue
            while at < len(new) and new[at].node <= order[x.node][1]:
                finer.append(new[at])
                at += 1
        intervals = finer
    places = literal_table(spark, _boundaries(intervals, n_shards), PLACE)
    rank = F.row_number().over(Window.partitionBy("node").orderBy("_k1", "_k2", "size"))
    return (
        _locate(keyed, levels)
        .join(F.broadcast(places), "node")
        .withColumn("slot", F.col("below") + rank - 1)
        .select(*columns, "size", "shard", "slot")
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").withColumn("text_crc32", F.crc32("text"))
    return histogram_sort(docs, 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
