"""Mixing sources to target weights with integer block quotas.

The words of a source form one stream of equal blocks. Blocks are allotted to
sources, and within a source to its shards, by highest quotients
(``votes / (2 * seats + 1)``). Each shard then takes its quota as one seeded
run of blocks. Documents lie in seeded random order within a shard, so a run
is a random sample, and only the documents at its two ends are cut.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import SPACE, beside_other_columns, stored, word_count
from kiln.operators.keys import index_rows
from kiln.sources.tables import read_table

BLOCK_WORDS = 32
SHARD_WORDS = 1 << 18
MAX_SHARDS = 4096

CELL = "k string, shard int, words long, full long, run_start long, run_end long, wrap_end long"


def plan_sources(
    totals: DataFrame, weigh: Callable[[Column, Column], Column], share: float, repeats: int, block_words: int
) -> DataFrame:
    """Target, blocks and number of shards of each source in ``totals`` (k, words).

    All words times ``share`` are split by weight. No target exceeds ``repeats``
    times its source, and what such a source can't take goes to the others by
    weight. A source gets a block for each of its quotients ``target / (2k + 1)``
    above half a block. These are the highest of all sources, so the list of
    sources isn't gathered to rank them.
    """
    name = F.when(F.col("k") != "", F.expr("substring(k, 2)"))
    ranked = index_rows(totals.withColumn("unnamed", F.col("k") == ""), ["unnamed", "k"])
    ranked = stored(ranked.select("k", "words", weigh(F.col("_pos"), name).cast("double").alias("weight")), "mix-sources")
    limit = F.col("words") * F.lit(repeats)
    taking = (F.col("weight") > 0) & (F.col("words") > 0)
    unit = 0.0  # words for each unit of weight; rises as more sources reach their limit
    while True:
        full = F.col("weight") * F.lit(unit) > limit
        row = ranked.agg(
            F.sum("words").alias("words"),
            F.sum(F.when(taking & full, limit)).alias("given"),
            F.sum(F.when(taking & ~full, F.col("weight"))).alias("weight"),
        ).first()
        after = (share * row.words - (row.given or 0)) / row.weight if row.weight else math.inf
        if after <= unit * (1 + 1e-12) or after == math.inf:
            unit = max(after, unit)
            break
        unit = after
    target = F.when(taking, F.least(F.col("weight") * F.lit(unit), limit.cast("double"))).otherwise(0.0)
    # By the source's own words, so that each shard holds many full blocks: its
    # last block is short but counts as a full one.
    parts = F.floor(F.col("words") / F.lit(SHARD_WORDS))
    shards = F.when(parts > 0, F.least(F.lit(MAX_SHARDS), F.pow(F.lit(2), F.length(F.bin(parts))))).otherwise(1)
    plan = ranked.select("k", F.col("words").alias("source_size"), target.alias("target"), shards.cast("int").alias("shards"))
    return stored(plan.withColumn("blocks", F.floor(F.col("target") / F.lit(block_words) + 0.5)), "mix-plan")


def highest_quotients(votes: Sequence[float], seats: int, caps: Sequence[int]) -> list[int]:
    """Sainte-Laguë seats: the ``seats`` highest of all ``votes[i] / (2k + 1)``,
    at most ``caps[i]`` for each i; ties go to the lower index.

    A bisected threshold gives all seats but the last few, which are handed out
    one by one, so the cost doesn't follow the number of seats.
    """
    v = np.asarray(votes, dtype=float)
    c = np.where(v > 0, np.asarray(caps, dtype=np.int64), 0)
    seats = int(min(seats, c.sum()))
    if seats <= 0:
        return [0] * len(v)

    def above(threshold: float) -> np.ndarray:
        return np.minimum(np.floor((v / threshold + 1) / 2), c).astype(np.int64)

    low, high = 0.0, float(v.max()) * 2
    for _ in range(200):
        mid = (low + high) / 2
        if mid in (low, high):
            break
        if above(mid).sum() > seats:
            low = mid
        else:
            high = mid
    given = above(high)
    queue = [(-v[i] / (2 * given[i] + 1), i) for i in range(len(v)) if given[i] < c[i]]
    heapq.heapify(queue)
    for _ in range(seats - int(given.sum())):
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < c[i]:
            heapq.heappush(queue, (-v[i] / (2 * given[i] + 1), i))
    return [int(x) for x in given]


def _shard_quotas(block: int, seed: int):
    def quotas(cells: pd.DataFrame) -> pd.DataFrame:
        """Spread the blocks of one source over its shards (at most MAX_SHARDS rows)."""
        cells = cells.sort_values("shard").reset_index(drop=True)
        blocks = -(-cells["words"].to_numpy(np.int64) // block)
        quota = np.array(highest_quotients(blocks, int(cells["blocks"].iloc[0]), blocks * 1_000_000), dtype=np.int64)
        some = np.maximum(blocks, 1)
        full, run = quota // some, quota % some
        rng = np.random.default_rng([seed, len(cells), int(cells["words"].sum())])
        start = (rng.random(len(cells)) * some).astype(np.int64)
        end = start + run
        return pd.DataFrame(
            {
                "k": cells["k"],
                "shard": cells["shard"],
                "words": cells["words"],
                "full": full,
                "run_start": start * block,
                "run_end": np.minimum(end, some) * block,
                "wrap_end": np.maximum(end - some, 0) * block,
            }
        )

    return quotas


@beside_other_columns("doc_id", "source", "text")
def mix_sources(
    docs: DataFrame,
    weigh: Callable[[Column, Column], Column],
    share: float = 1.0,
    repeats: int = 2,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Decide how many words of each document a weighted mix takes.

    ``docs`` has doc_id, source and text. ``weigh`` gets a source's rank
    from 0, in code point order (null last), and its name, and returns its weight;
    the mix holds ``share`` times all words. Adds to the rows of ``docs``:

    * ``size``, ``source_size``: words of the document and of its source;
    * ``target``: words the mix should take from the source;
    * ``taken``: words it takes from the document, repeats counted;
    * ``copies``, ``cuts``: whole copies, and the word ranges of a further,
      partial copy.

    Null and empty texts have size 0 and are never taken. A null source is a
    source of its own. Rows that are equal in doc_id and size are
    interchangeable. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = docs.withColumns(
        {
            "size": word_count(F.col("text")),
            "_k": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
            "_order": F.xxhash64(F.lit(seed), F.col("doc_id")),
        }
    )
    # A shard is a slice of the order, so the number of cells is bounded.
    fine = stored(
        sized.groupBy(F.col("_k").alias("k"), F.pmod(F.col("_order"), F.lit(MAX_SHARDS)).cast("int").alias("slice")).agg(
            F.sum("size").alias("words")
        ),
        "mix-cells",
    )
    # Few sources make small tables, which Spark then broadcasts by itself.
    plan = plan_sources(fine.groupBy("k").agg(F.sum("words").alias("words")), weigh, share, repeats, block_words)
    cells = (
        fine.join(plan, "k")
        .groupBy("k", "blocks", F.pmod("slice", "shards").alias("shard"))
        .agg(F.sum("words").alias("words"))
        .groupBy("k")
        .applyInPandas(_shard_quotas(block_words, seed), CELL)
    )
    cells = stored(cells.join(plan, "k"), "mix-quotas").drop("blocks", "words", "shards")
    cells = cells.withColumnsRenamed({"k": "_k", "shard": "_shard"})

    before = Window.partitionBy("_k", "_shard").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.join(plan.select(F.col("k").alias("_k"), F.col("shards").alias("_shards")), "_k")
        .withColumn("_shard", F.pmod(F.pmod(F.col("_order"), F.lit(MAX_SHARDS)), F.col("_shards")).cast("int"))
        .withColumn("_from", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(cells, ["_k", "_shard"])
    )

    def cut(start, end):
        low = F.greatest(start - F.col("_from"), F.lit(0))
        high = F.least(end - F.col("_from"), F.col("size"))
        return F.struct(low.cast("long").alias("start"), F.greatest(high - low, F.lit(0)).cast("long").alias("words"))

    cuts = F.array(cut(F.lit(0), F.col("wrap_end")), cut(F.col("run_start"), F.col("run_end")))
    return (
        placed.withColumn("cuts", F.filter(cuts, lambda c: c["words"] > 0))
        .withColumn("copies", F.when(F.col("size") > 0, F.col("full")).otherwise(0))
        .withColumn(
            "taken", F.col("copies") * F.col("size") + F.aggregate("cuts", F.lit(0).cast("long"), lambda a, c: a + c["words"])
        )
        .select(*docs.columns, "size", "source_size", "target", "taken", "copies", "cuts")
    )


def mixed_texts(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of the mix itself: each whole copy of a document and each cut
    part as a row of ``columns``, with ``text`` (and ``n_chars``) as taken."""
    word = rf"{SPACE[:-1]}*+{r'[^\x20\x09-\x0D]++'}"
    part = F.aggregate(
        F.transform(
            "cuts",
            lambda c: F.array_join(
                F.slice(F.regexp_extract_all("text", F.lit(word), F.lit(0)), (c["start"] + 1).cast("int"), c["words"].cast("int")), ""
            ),
        ),
        F.lit(""),
        lambda a, x: F.concat(a, x),
    )
    whole = F.aggregate("cuts", F.lit(0).cast("long"), lambda a, c: a + c["words"]) == F.col("size")
    parts = F.when(F.size("cuts") == 0, F.array().cast("array<string>")).otherwise(
        F.array(F.when(whole, F.col("text")).otherwise(part))
    )
    texts = F.concat(F.array_repeat(F.col("text"), F.col("copies").cast("int")), parts)
    out = mixed.filter("taken > 0").withColumn("_t", F.explode(texts)).withColumn("text", F.col("_t"))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast(mixed.schema["n_chars"].dataType))
    return out.select(*columns)


def weigh_by_rank(rank: Column, source: Column) -> Column:
    """Weights 5, 2, 1, repeating along the sources."""
    return F.get(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (rank % 3).cast("int"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The document table mixed to one and a half times its words."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, weigh_by_rank, share=1.5, repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
