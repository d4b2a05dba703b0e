"""Removing every long string of bytes that a corpus holds more than once.

Two equal strings of ``length`` bytes have the same smallest hash among their
short substrings. Texts are therefore cut into spans of neighbouring windows that
share this smallest hash, and only spans with an equal one can hold equal windows.
Spans that are equal as a whole need no further look. Of the others, each different
one is sent once to the task of its hash. There the suffixes that start in these
spans are sorted by mergesort: prefix polynomial hashes and a binary search find
how far two suffixes agree, and the next byte decides. Neighbours that agree over
the whole length are repeats. The order found is verified on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import beside_other_columns, stored
from kiln.sources.tables import read_table

LENGTH = 200
ANCHOR = 64  # bytes hashed at each position to choose where windows meet
BLOCK = 1 << 20  # positions of a text that are looked at together
MAX_GROUP = 4096  # different spans that one task sorts together; larger groups are counted by window

MULTIPLIER = 0x9E3779B97F4A7C15
#: A number for each byte value, so that the hash doesn't follow the alphabet.
OF_BYTE = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPAN = "at int, n int, a long, s long, copies int"


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base & (1 << 64) - 1, np.uint64)), dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, for hashes of any part of it."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.shift = _powers(pow(MULTIPLIER, -1, 1 << 64), n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(OF_BYTE[text] * _powers(MULTIPLIER, n)[:n], out=self.sums[1:])

    def of(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.shift[at]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        x, reach = np.minimum(x[:-reach], x[reach:]), 2 * reach
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :]) if reach < width else x


def find_spans(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``length`` bytes with one leftmost smallest hash: start,
    number of windows, that hash, and a hash of all bytes of the run."""
    anchor = min(ANCHOR, length)
    data, parts = np.frombuffer(text, np.uint8), []
    for first in range(0, len(data) - length + 1, BLOCK):
        block = data[first : first + BLOCK + length - 1]
        prefix = PrefixHashes(block)
        hashes = _mix(prefix.of(np.arange(len(block) - anchor + 1), anchor))
        least = _sliding_min(hashes, length - anchor + 1)
        moved = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1])
        start = np.append(0, np.flatnonzero(moved) + 1)
        n = np.diff(start, append=len(least))
        whole = _mix(prefix.of(start, n + length - 1)) + n.astype(np.uint64)
        parts.append((start + first, n, least[start], whole))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2


def _runs(at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join windows of ascending runs that touch."""
    new = np.flatnonzero(np.append(True, at[1:] > at[:-1] + n[:-1]))
    ends = np.append(new[1:], len(at)) - 1
    return at[new], at[ends] + n[ends] - at[new]


def _spans_of_documents(length: int):
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each different span of a document. Those that the document itself
        repeats are told apart: their places are rows without hashes."""
        for batch in batches:
            rows, columns = [], []
            for i, text in enumerate(batch.column("text")):
                at, n, a, s = find_spans(text.as_py() or b"", length)
                if not len(at):
                    continue
                _, first, same, copies = np.unique(a * np.uint64(3) + s, return_index=True, return_inverse=True, return_counts=True)
                known = np.ones(len(first), bool)
                if len(first) < len(at):
                    own_at, own_n = _runs(at[copies[same] > 1], n[copies[same] > 1])
                    at, n = np.append(at[first], own_at), np.append(n[first], own_n)
                    a, s, copies = (np.append(x, np.zeros(len(own_at), x.dtype)) for x in (a[first], s[first], copies))
                    known = np.append(known, np.zeros(len(own_at), bool))
                rows.append(np.full(len(at), i))
                columns.append((at, n, a, s, np.minimum(copies, 2), known))
            if rows:
                at, n, a, s, copies, known = (np.concatenate(x) for x in zip(*columns))
                keys = [batch.column(c).take(pa.array(np.concatenate(rows))) for c in ("doc_id", "_text")]
                hashes = [pa.array(x.view(np.int64), mask=~known) for x in (a, s)]
                sizes = [pa.array(x.astype(np.int32)) for x in (at, n, copies)]
                yield pa.RecordBatch.from_arrays([*keys, *sizes[:2], *hashes, sizes[2]], names=["doc_id", "_text", "at", "n", "a", "s", "copies"])

    return spans


class Suffixes:
    """Suffixes of joined texts, compared over their first ``length`` bytes."""

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length, self.prefix = text, length, PrefixHashes(text)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at x and y share, by binary search."""
        low, high = np.zeros(len(x), np.int64), np.full(len(x), self.length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.prefix.of(x, middle) == self.prefix.of(y, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def below(self, x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether x comes before y; ``ties`` decides for equal ones."""
        shared = self.common(x, y)
        at = np.minimum(shared, self.length - 1)
        return np.where(shared == self.length, ties, self.text[x + at] < self.text[y + at])

    def sort(self, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order within ``group`` and the runs that were sorted: by the first bytes,
        then by mergesort within runs that agree in these. All merges of a width
        are done together; each suffix searches its place in the neighbouring block."""
        lead = sum(self.text[at + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(min(8, self.length)))
        order = np.lexsort((lead, group))
        new = np.append(True, (group[order][1:] != group[order][:-1]) | (lead[order][1:] != lead[order][:-1]))
        run = np.cumsum(new) - 1
        start = np.flatnonzero(new)
        size = np.diff(start, append=len(at))
        width = 1
        while (size > width).any():
            i = np.flatnonzero(size[run] > width)  # places in runs that still need merging
            first, end = start[run[i]], (start + size)[run[i]]
            block = (i - first) // width
            left = block % 2 == 0
            low = np.minimum(first + (block ^ 1) * width, end)
            base, high = low, np.minimum(low + width, end)
            own = at[order[i]]
            while (open_ := low < high).any():
                middle = (low + high) // 2
                other = at[order[np.where(open_, middle, i)]]
                after = open_ & self.below(other, own, ~left)
                low, high = np.where(after, middle + 1, low), np.where(open_ & ~after, middle, high)
            place = first + (block - block % 2) * width + (i - first) % width + (low - base)
            order[place] = order[i]
            width *= 2
        return order, run

    def repeated(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Which suffixes share ``length`` bytes with another of their group."""
        order, run = self.sort(at, group)
        found = np.zeros(len(at), bool)
        views = np.lib.stride_tricks.sliding_window_view(self.text, self.length)
        pairs = np.flatnonzero(run[1:] == run[:-1])
        for part in np.array_split(pairs, len(pairs) // 50_000 + 1):
            x, y = views[at[order[part]]], views[at[order[part + 1]]]
            differ = x != y
            where = differ.argmax(axis=1)
            rows = np.arange(len(part))
            equal = ~differ[rows, where]
            if (x[rows, where] > y[rows, where]).any():  # hashes collided: compare the strings themselves
                strings = pd.Series([self.text[i : i + self.length].tobytes() for i in at])
                return pd.DataFrame({"group": group, "string": strings}).duplicated(keep=False).to_numpy()
            found[order[part[equal]]] = found[order[part[equal] + 1]] = True
        return found


def repeated_windows(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """For spans (a, s, n, copies, piece) of whole groups ``a``: the runs of their
    windows that occur elsewhere, as a, s, ``skip`` and ``n``."""
    n = pieces["n"].to_numpy(np.int64)
    sizes = n + length - 1
    text = np.frombuffer(b"".join(pieces["piece"]), np.uint8)
    row = np.repeat(np.arange(len(n)), n)
    skip = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    found = Suffixes(text, length).repeated((np.cumsum(sizes) - sizes)[row] + skip, pieces["a"].to_numpy()[row])
    found |= pieces["copies"].to_numpy()[row] > 1
    row, skip = row[found], skip[found]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (skip[1:] != skip[:-1] + 1))[: len(row)])
    out = pieces[["a", "s"]].iloc[row[new]]
    return out.assign(skip=skip[new].astype(np.int32), n=np.diff(new, append=len(row)).astype(np.int32))


def _sort_groups(length: int):
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come ordered by group; a group may go on in the next batch."""
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = batch["a"] == batch["a"].iloc[-1]
            held = batch[last]
            if not last.all():
                yield repeated_windows(batch[~last], length)
        if held is not None:
            yield repeated_windows(held, length)

    return sort


def _count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """As :func:`repeated_windows`, for groups of any size: each window is a row."""
    window = F.expr(f"transform(sequence(0, n - 1), i -> struct(i AS skip, substring(piece, i + 1, {length}) AS window))")
    windows = pieces.select("a", "s", "copies", F.inline(window))
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("copies")).filter("copies > 1").select("window")
    return windows.join(repeated, "window").select("a", "s", "skip", F.lit(1).alias("n"))


def _cut(length: int):
    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, at: pd.Series, n: pd.Series) -> pd.DataFrame:
        rows = []
        for own, starts, sizes in zip(text, at, n):
            own = own or b""
            if starts is None or not len(starts):
                rows.append((0, 0, own))
                continue
            order = np.argsort(starts, kind="stable")
            starts = starts[order].astype(np.int64)
            ends = np.maximum.accumulate(starts + sizes[order] + length - 1)
            new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
            starts, ends = starts[new], ends[np.append(new[1:], len(ends)) - 1]
            kept = b"".join(own[a:b] for a, b in zip([0, *ends], [*starts, len(own)]))
            rows.append((len(own) - len(kept), len(new), kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return cut


@beside_other_columns("doc_id", "text")
def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts anywhere
    else too, in the same text or another.

    ``docs`` has doc_id and text, read as UTF-8. Adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (binary: a cut may fall into a
    character). All occurrences go, the first too; strings are judged on the input.
    Null texts are empty and texts shorter than ``length`` keep everything. Repeated
    rows repeat each other's strings. An empty table stays empty.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    key = docs.select("doc_id").schema.fields[0].dataType.simpleString()
    source = keyed.filter(F.octet_length("text") >= length).select("doc_id", "_text", F.col("text").cast("binary").alias("text"))
    spans = stored(source.mapInArrow(_spans_of_documents(length), f"doc_id {key}, _text long, {SPAN}"), "windows")

    groups = spans.filter("a IS NOT NULL").groupBy("a").agg(F.sum("copies").alias("_n"), F.min("s").alias("_low"), F.max("s").alias("_high"))
    groups = groups.filter("_n > 1").select("a", (F.col("_low") != F.col("_high")).alias("differ"))
    shared = stored(spans.join(groups, "a"), "shared-windows")

    place = F.struct("doc_id", "_text", "at", "n")
    kinds = shared.filter("differ").groupBy("a", "s").agg(F.sum("copies").alias("copies"), F.min(place).alias("p"))
    kinds = kinds.select("a", "s", "copies", F.col("p.doc_id").alias("_id"), F.col("p._text").alias("_key"), "p.at", "p.n")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    piece = F.expr(f"substring(text, at + 1, n + {length - 1})").alias("piece")
    pieces = stored(source.join(kinds, same).select("a", "s", "copies", "n", piece), "pieces")
    large = stored(pieces.groupBy("a").count().filter(F.col("count") > MAX_GROUP).select("a"), "large-groups")
    ordered = pieces.join(large, "a", "left_anti").repartition("a").sortWithinPartitions("a")
    found = ordered.mapInPandas(_sort_groups(length), "a long, s long, skip int, n int")
    if not large.isEmpty():
        found = found.unionByName(_count_windows(pieces.join(large, "a", "left_semi"), length))
    found = stored(found, "repeated-windows")

    hits = (
        spans.filter("a IS NULL")
        .select("doc_id", "_text", "at", "n")
        .unionByName(shared.filter("NOT differ").select("doc_id", "_text", "at", "n"))
        .unionByName(shared.filter("differ").drop("n").join(found, ["a", "s"]).select("doc_id", "_text", (F.col("at") + F.col("skip")).alias("at"), "n"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_key"))
        .agg(F.collect_list(F.struct("at", "n")).alias("_hits"))  # no more than the text has windows
    )
    cut = _cut(length)(F.col("text").cast("binary"), F.col("_hits.at"), F.col("_hits.n"))
    return (
        keyed.join(hits, same, "left")
        .withColumn("_cut", cut)
        .select(*docs.columns, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "_cut.n_removed", "_cut.n_spans", "_cut.kept")
    )


def remaining_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the strings that occur twice."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
