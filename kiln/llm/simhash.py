"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in few bits agree on at least one of a few bands of
bits, so each band's value gathers the fingerprints that may link. Within such
a bucket a table holds the Hamming distance of every fingerprint to many
reference fingerprints. By the triangle inequality two linked fingerprints
can't differ by more than the bit limit in any of these distances; the pairs
left are verified bit by bit. A bucket too large for one task is divided by
further bands of its free bits, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import beside_other_columns, literal_table, stored
from kiln.llm.components import connected
from kiln.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
N_PIVOTS = 16
BUCKET = 2048  # fingerprints compared within one task at a time
PAIRS = 1 << 20  # candidate pairs held at a time
TASK_PAIRS = 1 << 22  # pairs that a task should compare
MAX_TASKS = 50_000
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle;
    one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), PAIRS):
        ones += np.unpackbits(hashes[at : at + PAIRS].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fp``, the fingerprint of ``text``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fp", of("text"))


def bucket_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of a bucket into the same groups as all
    pairs within ``max_bits`` do: each linked one with the first of its group."""
    x = prints.view(np.uint64)
    pivots = np.random.default_rng(SEED).integers(0, 1 << 64, N_PIVOTS, dtype=np.uint64)
    table = np.bitwise_count(x[:, None] ^ pivots[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    x, table = x[order], table[order]
    last = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    count = last - np.arange(len(x)) - 1
    group = np.arange(len(x))
    edges = []
    for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(np.cumsum(count) // PAIRS)) + 1):
        i = np.repeat(part, count[part])
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        for p in range(1, N_PIVOTS):
            near = np.abs(table[i, p] - table[j, p]) <= max_bits
            i, j = i[near], j[near]
        near = np.bitwise_count(x[i] ^ x[j]) <= max_bits
        edges.append((i[near], j[near]))
    i, j = (np.concatenate(e) for e in zip(*edges))
    while True:  # the least index spreads along the links
        low = np.minimum(group[i], group[j])
        after = group.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if (after == group).all():
            break
        group = after
    linked = np.flatnonzero(group != np.arange(len(x)))
    return x[linked].view(np.int64), x[group[linked]].view(np.int64)


def _bands(free: int, n: int) -> list[int]:
    """Split the set bits of ``free`` into ``n`` masks of about equal size."""
    bits = [b for b in range(64) if free >> b & 1]
    return [sum(1 << b for b in bits[i * len(bits) // n : (i + 1) * len(bits) // n]) for i in range(n)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``), enough to
    join all that are within ``max_bits`` of each other."""
    spark = prints.sparkSession

    def link(buckets: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in buckets:
            found = [bucket_links(np.asarray(x, np.int64), max_bits) for x in frame["fps"]]
            if found:
                yield pd.DataFrame({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})

    links, masks = [], {0: _bands(ALL_BITS, max_bits + 1)}
    rows = prints.withColumn("mask", F.lit(0).cast("long"))
    while True:
        # mask: the bits in which the fingerprints of a bucket agree
        finer = [{"mask": _signed(m), "finer": _signed(m | band)} for m, bands in masks.items() for band in bands]
        rows = (
            rows.join(F.broadcast(literal_table(spark, finer, "mask: bigint, finer: bigint")), "mask")
            .select("fp", F.col("finer").alias("mask"))
            .withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        )
        buckets = stored(rows.groupBy("mask", "key").count().filter("count > 1"), "buckets")
        small = rows.join(buckets.filter(F.col("count") <= BUCKET), ["mask", "key"], "left_semi")
        # Work grows with the square of a bucket, which Spark can't tell from its bytes.
        pairs = buckets.agg(F.sum(F.when(F.col("count") <= BUCKET, F.col("count") * F.col("count")))).first()[0] or 0
        small = small.repartition(min(MAX_TASKS, 2 + pairs // TASK_PAIRS), "mask", "key")
        small = small.groupBy("mask", "key").agg(F.collect_list("fp").alias("fps")).select("fps")
        links.append(stored(small.mapInPandas(link, "a long, b long").distinct(), "near"))
        large = buckets.filter(F.col("count") > BUCKET)
        used = [r["mask"] & ALL_BITS for r in large.select("mask").distinct().collect()]  # at most one per combination of bands
        if not used:
            break
        masks = {m: _bands(ALL_BITS & ~m, max_bits + 1) for m in used}
        rows = stored(rows.join(large, ["mask", "key"], "left_semi").select("fp", "mask").distinct(), "crowded")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


@beside_other_columns("doc_id", "fp")
def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` and ``first`` to ``docs`` (doc_id, fp, ...).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the least doc_id reachable over links (null ids only if
    there is no other). ``first`` marks exactly one row of each component, one
    with that doc_id. Repeated rows, and all texts without words, are copies of
    each other. An empty table stays empty.
    """
    marked = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    # Null ids sort last, so that they lead a component only alone.
    lead = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("_row").alias("row")))
    prints = stored(marked.groupBy("fp").agg(lead.alias("lead")), "prints")
    roots = connected(near_links(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    grouped = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    leads = grouped.groupBy("root").agg(F.min("lead").alias("head"))
    heads = stored(grouped.join(leads, "root").select("fp", "head"), "heads")
    return marked.join(heads, "fp").select(
        *docs.columns, F.col("head.doc_id").alias("component_id"), (F.col("_row") == F.col("head.row")).alias("first")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = near_duplicates(with_fingerprint(docs).drop("text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
