"""Benchmark decontamination by Wu-Manber search over words.

Every run of ten consecutive words of a test item is a pattern. A table keyed
by pairs of words tells how far the search may jump before a pattern can end;
where it may not jump, the pair selects the patterns that end in it, and these
are compared with the text directly. Patterns are built for a bounded part of
the benchmark at a time, and each part is searched in all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import stored
from kiln.sources.tables import read_table

WINDOW = 10
PART_BYTES = 8 << 20  # benchmark text searched for at a time

# A-Z become a-z; ASCII characters other than digits and letters part words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"


def search_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Patterns:
    """Word patterns of one length with their shift table and suffix buckets."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ends: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, words: tuple[bytes, ...], items: list[str]) -> None:
        for end in range(self.block, self.length + 1):
            block = words[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.ends[words[-self.block :]].setdefault(words, set()).update(items)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """End position and items of each occurrence in ``words``."""
        m, b, far = self.length, self.block, self.length - self.block + 1
        jump, at, n = self.shift.get, self.length, len(words)
        while at <= n:
            block = tuple(words[at - b : at])
            step = jump(block, far)
            if step:
                at += step
                continue
            items = self.ends[block].get(tuple(words[at - m : at]))
            if items is not None:
                yield at, items
            at += 1


def build_patterns(texts: list[tuple[list[str], str]], window: int = WINDOW) -> list[Patterns]:
    """Patterns of all ``(item ids, text)``, one table for each length."""
    tables: dict[int, Patterns] = {}
    for items, text in texts:
        words = search_words(text)
        if words:
            size = min(window, len(words))
            table = tables.setdefault(size, Patterns(size))
            for i in range(len(words) - size + 1):
                table.add(tuple(words[i : i + size]), items)
    return list(tables.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _search(tables: Broadcast):
    """Function that adds the occurrences of one part's patterns to those found."""

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, spans: pd.Series, names: pd.Series) -> pd.DataFrame:
        rows = []
        for text, old, known in zip(texts, spans, names):
            words = search_words(text)
            hits = [(s["start"], s["end"]) for s in old] if old is not None else []
            ids = set(known) if known is not None else set()
            for table in tables.value:
                for end, items in table.find(words):
                    hits.append((end - table.length, end))
                    ids |= items
            rows.append((len(words), [{"start": a, "end": b} for a, b in merged(hits)], sorted(ids)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def find_test_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``found`` to ``docs``: number of words, the word ranges inside any
    occurrence of a pattern, and the ids of the items that occur.

    ``benchmark`` has item_id and text; an item of fewer than ``window`` words
    is one pattern, one without words is none. Null texts have no words. An
    item without an id marks its words but isn't named. Repeated items count
    once. With an empty benchmark nothing is found.
    """
    spark = docs.sparkSession
    # A text that many items share is searched for once.
    texts = benchmark.filter(F.col("text").isNotNull()).groupBy("text")
    texts = stored(texts.agg(F.collect_set(F.col("item_id").cast("string")).alias("items")), "benchmark-texts")
    n_parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    part = F.pmod(F.xxhash64("text"), F.lit(n_parts))
    out = docs.withColumn("found", F.lit(None).cast(FOUND))
    for k in range(n_parts):
        rows = texts.filter(part == k).select("items", "text").collect()
        tables = spark.sparkContext.broadcast(build_patterns([tuple(r) for r in rows], window))
        out = out.withColumn("found", _search(tables)("text", "found.spans", "found.items"))
        if k + 1 < n_parts:
            out = stored(out, "searched")
    return out


def contamination(found: DataFrame) -> DataFrame:
    """Replace ``found`` by n_words, n_hit, n_items, items_sha256, contaminated."""
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.withColumns(
        {
            "n_words": F.col("found.n_words"),
            "n_hit": hit,
            "n_items": F.size("found.items").cast("long"),
            "items_sha256": F.sha2(F.array_join("found.items", ","), 256),
            "contaminated": hit > 0,
        }
    ).drop("found")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark occurrences in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return contamination(find_test_items(docs, read_table(spark, root, "benchmark")).drop("text"))
