"""Phrases whose words keep company more than chance explains, by language.

The corpus becomes a weighted de Bruijn graph: its nodes are runs of four words,
its edges runs of five. A position of a text adds one to the longest run of words
that starts there, so it is counted once and not once for each phrase length.
Chains of edges without branches are joined into one path. The count of a shorter
phrase is the flow out of it: that of all edges that begin with it, plus the runs
that end early because their piece of text does.

A phrase can't be frequent if one of its words, or shorter runs of them, is not. Runs
therefore also end at these. What is frequent is counted over the whole corpus, and
reaches the tasks as bit tables of a fixed size. A bit that two runs share at worst
leaves a rare one in, which is then counted as it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.backoff_model import pack, unpack
from kiln.llm.common import stored
from kiln.sources.tables import read_table

LONGEST = 5
CHUNK_TOKENS = 1_000_000
BLOCK = 1 << 22  # bytes of a text that are split into words at a time

BREAK = b"\xff"  # stands for the end of a piece; UTF-8 text never holds it
#: Lower-cases A-Z and turns the marks that end a piece, and line ends, into breaks.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 255 if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))

CHUNK = "lang string, words array<string>, counts array<long>, tokens binary"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PRUNED = 4  # words of the longest runs that are looked up in a bit table
TABLE_BITS = 27  # a table takes 16 MB
PART_BITS, PART_WORDS = 5, 4_000_000  # runs are summed in 32 parts, or more if these would have more words each
HELD_COUNTS, HELD_RUNS = 2_000_000, 500_000  # summed in a task before they are sent


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text with a break after each piece, in parts of whole pieces."""
    data = (text or "").encode().translate(PLAIN) + BREAK
    at = 0
    while at < len(data):
        end = data.rfind(BREAK, at, at + BLOCK) + 1 or data.find(BREAK, at) + 1
        yield data[at:end].replace(BREAK, b" \xff ").split()
        at = end


def _encode(chunk_tokens: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of one language as numbers into its distinct words; 0 is a break."""
        found: dict[str, tuple[defaultdict, list]] = {}

        def chunks() -> pa.RecordBatch:
            rows = []
            while found:
                lang, (ids, parts) = found.popitem()
                tokens = np.concatenate(parts)
                counts = np.bincount(tokens, minlength=len(ids))[1:]
                words = pa.array(list(ids)[1:], pa.binary()).cast(pa.string())
                rows.append((lang, words, pa.array(counts), pack(tokens)))
            lists = lambda arrays: pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), pa.concat_arrays(arrays))
            lang, words, counts, tokens = zip(*rows)
            columns = [pa.array(lang), lists(words), lists(counts), pa.array(tokens, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "counts", "tokens"])

        held = 0
        for batch in batches:
            for lang, text in zip(*map(batch.column, ("lang", "text"))):
                lang = lang.as_py()
                if lang not in found:
                    ids = defaultdict()
                    ids.default_factory = ids.__len__
                    ids[BREAK]
                    found[lang] = (ids, [])
                ids, parts = found[lang]
                for words in split_words(text.as_py()):
                    parts.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
                    held += len(words)
                if held >= chunk_tokens:
                    yield chunks()
                    held = 0
        if found:
            yield chunks()

    return encode


def _short(hashes: np.ndarray) -> np.ndarray:
    """Hashes folded to 32 bits. Runs are counted by these, which take less space; two
    that share one count together, so none counts too little."""
    folded = (hashes ^ (hashes >> np.uint64(32))) & np.uint64(0xFFFFFFFF)
    return (folded.astype(np.int64) - (1 << 31)).astype(np.int32)


def _short_column(hashes: Column) -> Column:
    """:func:`_short` of a column."""
    return (hashes.bitwiseXOR(F.shiftrightunsigned(hashes, 32)).bitwiseAND(F.lit(0xFFFFFFFF)) - F.lit(1 << 31)).cast("int")


def _bit(short: np.ndarray) -> np.ndarray:
    """Place of each short hash in a bit table; ascends with the hashes."""
    return (short.astype(np.int64) + (1 << 31)) >> (32 - TABLE_BITS)


def _frequent_runs(row, tables: list) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A chunk's tokens, the hashes of its runs of ``len(tables) + 1`` words, and for
    each shorter length where a run starts that may be frequent."""
    tokens = unpack(row.tokens, np.int32)
    words = np.append(0, np.asarray(row.hashes, np.int64)).view(np.uint64)[tokens]
    hashes, found = words, []
    for n, table in enumerate(tables, 1):
        table, bit = np.frombuffer(table.value, np.uint8), _bit(_short(hashes))
        set_ = (table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
        found.append(set_ & (found[-1][:-1] & found[-1][1:] if found else tokens != 0))
        hashes = hashes[:-1] * MULTIPLIER + words[n:]
    return tokens, hashes, found


def _total(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order with the sums of their counts."""
    hashes, counts = map(np.concatenate, zip(*counted))
    distinct, at = np.unique(hashes, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def _packed_counts(count: Callable, part_bits: int):
    """``count`` gives hashes and counts of a chunk. They are summed over chunks before
    they are sent, and packed for each part of the bit table: sorted hashes lie close
    to each other, so that their differences take half the space or less."""

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def parts() -> pd.DataFrame:
            hashes, counts = _total(held)
            at = np.searchsorted(_bit(hashes) >> (TABLE_BITS - part_bits), np.arange((1 << part_bits) + 1))
            rows = [(p, pack(hashes[i:j], True), pack(counts[i:j])) for p, (i, j) in enumerate(zip(at, at[1:])) if j > i]
            return pd.DataFrame(rows, columns=["part", "hashes", "counts"])

        for frame in frames:
            for row in frame.itertuples(index=False):
                held.append(count(row))
                size += len(held[-1][0])
                if size >= HELD_COUNTS:
                    yield parts()
                    held, size = [], 0
        if held:
            yield parts()

    return packed


def _count_words(row) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(row.short, np.int32), np.asarray(row.counts, np.int64)


def _count_runs(tables: list):
    def count(row) -> tuple[np.ndarray, np.ndarray]:
        """Runs one word longer than those in ``tables``."""
        _, hashes, found = _frequent_runs(row, tables)
        return np.unique(_short(hashes[found[-1][:-1] & found[-1][1:]]), return_counts=True)

    return count


def _table_part(min_count: int, part_bits: int):
    def part(packed: pd.DataFrame) -> pd.DataFrame:
        """The bits of all hashes of one part that are counted ``min_count`` times."""
        hashes, counts = _total([(unpack(h, np.int32, True), unpack(n, np.int64)) for h, n in zip(packed["hashes"], packed["counts"])])
        bits = np.zeros(1 << (TABLE_BITS - part_bits), bool)
        bits[_bit(hashes[counts >= min_count]) % len(bits)] = True
        return pd.DataFrame({"part": packed["part"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    return part


def _bit_table(chunks: DataFrame, count: Callable, min_count: int, part_bits: int):
    """A broadcast bit table of the hashes that ``count`` finds ``min_count`` times in all chunks."""
    packed = chunks.mapInPandas(_packed_counts(count, part_bits), "part int, hashes binary, counts binary")
    parts = packed.groupBy("part").applyInPandas(_table_part(min_count, part_bits), "part int, bits binary").collect()
    size = 1 << (TABLE_BITS - part_bits - 3)
    table = bytearray(1 << (TABLE_BITS - 3))
    for r in parts:
        table[r.part * size : (r.part + 1) * size] = r.bits
    return chunks.sparkSession.sparkContext.broadcast(bytes(table))


def _chunk_runs(row, tables: list) -> tuple[np.ndarray, np.ndarray]:
    """For each position of a chunk the run of up to LONGEST words that starts there and
    may be frequent in all its parts. Gives the distinct runs, as numbers into the
    chunk's words with 0 after their end, and their counts."""
    tokens, _, found = _frequent_runs(row, tables)
    starts = [np.append(f, np.zeros(len(tokens) + LONGEST - len(f), bool)) for f in found]
    single = np.bincount(tokens[(starts[0] & ~starts[1])[: len(tokens)]])
    own = np.flatnonzero(single)
    at = np.flatnonzero(starts[1][: len(tokens)])
    padded = np.append(tokens, np.zeros(LONGEST, np.int32)).astype(np.int64)
    columns, code, inside = [padded[at]], padded[at], np.ones(len(at), bool)
    for n in range(2, LONGEST + 1):
        last = min(n, PRUNED)  # the run goes on if its last words may be frequent
        inside &= starts[last - 1][at + n - last]
        columns.append(np.where(inside, padded[at + n - 1], 0))
        _, code = np.unique(code * (len(row.words) + 1) + columns[-1], return_inverse=True)
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    runs = np.stack([c[first] for c in columns], 1)
    return np.concatenate([np.pad(own[:, None], ((0, 0), (0, LONGEST - 1))), runs]), np.append(single[own], n)


def _longest_runs(tables: list, part_bits: int):
    def longest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The runs of all chunks, summed over as many chunks as fit, since most have the
        same frequent runs. Sent in packed parts, sorted, for :func:`_sum_runs`."""
        numbers: defaultdict = defaultdict()  # of the words of all languages
        numbers.default_factory = numbers.__len__
        held, size = [], 0

        def total() -> pd.DataFrame:
            return pd.concat(held).groupby(list(range(LONGEST)), as_index=False, sort=False)["n"].sum()

        def parts(runs: pd.DataFrame) -> pd.DataFrame:
            langs, words = zip(*numbers)
            found = defaultdict(list)
            for *ids, n in runs.itertuples(index=False, name=None):
                run = f"{' '.join([words[i] for i in ids if i])}\n{langs[ids[0]]}".encode()  # no word has a line end
                found[crc32(run) >> (32 - part_bits)].append((run, n))
            rows = []
            for part, counted in found.items():
                spelled, n = zip(*sorted(counted))
                rows.append((part, pack(np.frombuffer(BREAK.join(spelled), np.uint8)), pack(np.array(n, np.int64))))
            return pd.DataFrame(rows, columns=["part", "runs", "counts"])

        for frame in frames:
            for row in frame.itertuples(index=False):
                numbers["", ""]  # 0 stands for no word
                runs, n = _chunk_runs(row, tables)
                used = np.unique(runs[runs > 0])
                number = np.zeros(len(row.words) + 1, np.int32)
                number[used] = [numbers[row.lang, word] for word in row.words[used - 1]]
                held.append(pd.DataFrame(number[runs]).assign(n=n))
                size += len(n)
                if size >= HELD_RUNS:
                    held = [total()]
                    size = len(held[0])
                    if size >= HELD_RUNS // 2:
                        yield parts(held[0])
                        held, size = [], 0
                        numbers.clear()
        if size:
            yield parts(total())

    return longest


def _sum_runs(packed: pd.DataFrame) -> pd.DataFrame:
    """The runs of one part with their counts in the whole corpus."""
    runs = [run for p in packed["runs"] for run in unpack(p, np.uint8).tobytes().split(BREAK)]
    counts = pd.Series(np.concatenate([unpack(n, np.int64) for n in packed["counts"]]))
    total = counts.groupby(np.array(runs, object), sort=False).sum()
    phrase, lang = zip(*(run.decode().split("\n", 1) for run in total.index))
    return pd.DataFrame({"lang": lang, "phrase": phrase, "size": [p.count(" ") + 1 for p in phrase], "n": total.to_numpy()})


def longest_runs(docs: DataFrame, min_count: int, chunk_tokens: int = CHUNK_TOKENS) -> tuple[DataFrame, DataFrame]:
    """The weighted runs of all texts (lang, phrase, size, n) and the words of each
    language (lang, words)."""
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    chunks = stored(rows.mapInArrow(_encode(chunk_tokens), CHUNK), "phrase-chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("words"))

    known = chunks.withColumn("hashes", F.transform("words", lambda w: F.xxhash64("lang", w)))
    n_words = totals.agg(F.sum("words")).first()[0] or 0
    part_bits = min(max(PART_BITS, (n_words // PART_WORDS).bit_length()), TABLE_BITS - 3)
    short = known.select(F.transform("hashes", _short_column).alias("short"), "counts")
    tables = [_bit_table(short, _count_words, min_count, part_bits)]
    while len(tables) < PRUNED:
        tables = [*tables, _bit_table(known.select("hashes", "tokens"), _count_runs(tables), min_count, part_bits)]
    runs = known.mapInPandas(_longest_runs(tables, part_bits), "part int, runs binary, counts binary")
    return stored(runs.groupBy("part").applyInPandas(_sum_runs, "lang string, phrase string, size int, n long"), "runs"), totals


def compact_paths(edges: DataFrame) -> DataFrame:
    """Join edges (lang, phrase, n) that follow each other without a branch and with
    equal counts into longer phrases.

    Where a node has one way in and one way out, the path before it takes the path
    after it. Hashes decide in each round which paths take and which are taken,
    so that no path does both. Ends when few are joined any more.
    """
    node = lambda phrase, side: F.substring_index(phrase, " ", side * (LONGEST - 1))
    paths, turn = stored(edges.select("lang", "phrase", "n"), "paths"), 0
    while True:
        turn += 1
        takes = lambda phrase: F.xxhash64(F.lit(turn), "lang", phrase) % 2 == 0
        ends = F.array(
            F.struct(node("phrase", -1).alias("node"), F.col("phrase").alias("before"), F.lit(None).cast("string").alias("after")),
            F.struct(node("phrase", 1).alias("node"), F.lit(None).cast("string").alias("before"), F.col("phrase").alias("after")),
        )
        nodes = paths.select("lang", "n", F.inline(ends)).groupBy("lang", "node")
        nodes = nodes.agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.count, F.max) for c in ("before", "after")], F.min("n").alias("low"), F.max("n").alias("high"))
        links = nodes.filter("count_before = 1 AND count_after = 1 AND low = high AND max_before <> max_after")
        links = links.select("lang", F.col("max_before").alias("phrase"), F.col("max_after").alias("next"), F.length("node").alias("shared"))
        links = stored(links.filter(takes("phrase") & ~takes("next")), "links")
        if links.count() * 20 <= paths.count():
            return paths
        longer = F.concat("phrase", F.coalesce(F.expr("substring(next, shared + 1)"), F.lit("")))
        rest = paths.join(links.select("lang", F.col("next").alias("phrase")), ["lang", "phrase"], "left_anti")
        paths = stored(rest.join(links, ["lang", "phrase"], "left").select("lang", longer.alias("phrase"), "n"), "paths")


def phrase_counts(runs: DataFrame, min_count: int) -> DataFrame:
    """Exact counts (lang, phrase, size, a) of all phrases up to LONGEST words that
    occur ``min_count`` times, from the runs of :func:`longest_runs`."""
    frequent = (F.col("size") == LONGEST) & (F.col("n") >= min_count)
    paths = compact_paths(runs.filter(frequent))
    # A rare edge is in no frequent phrase; without its last word it counts as an early end.
    ends = runs.filter(~frequent).select("lang", F.substring_index("phrase", " ", LONGEST - 1).alias("phrase"), "n")
    edge = f"explode(transform(sequence(1, size(w) - {LONGEST - 1}), i -> slice(w, i, {LONGEST}))) AS w"
    flow = paths.select("lang", "n", F.split("phrase", " ").alias("w")).select("lang", "n", F.expr(edge))
    flow = flow.unionByName(ends.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).select("lang", "n", F.split("phrase", " ").alias("w")))
    start = "inline(transform(sequence(1, size(w)), k -> struct(array_join(slice(w, 1, k), ' ') AS phrase, k AS size)))"
    counts = flow.select("lang", "n", F.expr(start)).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a"))
    return stored(counts.filter(F.col("a") >= min_count), "phrase-counts")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(17,0)")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, covered: int = 100, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) by score.

    Phrases have 2 to 5 words of one piece of text; pieces end at ``.,;:!?`` and at
    line ends; A-Z are lower-cased. A phrase that occurs ``a`` times (``min_count`` at
    least), cut in two parts that occur ``l`` and ``r`` times among the ``n`` words of
    the language, scores floor(1000 a n / (l r)) at its lowest cut. A phrase is left out if a longer frequent
    one around it reaches ``covered`` percent of its count.

    Null texts are empty; a null language is ``und``. Repeated rows count each. An
    empty table gives no phrases. Ties go by count, then by phrase in byte order.
    """
    runs, totals = longest_runs(docs, min_count, chunk_tokens)
    counts = phrase_counts(runs, min_count)
    candidates = counts.filter("size > 1")

    words = candidates.select("*", F.split("phrase", " ").alias("w"))
    part = lambda a, b: f"array_join(slice(w, {a}, {b}), ' ')"
    cuts = words.select("lang", "phrase", "a", F.expr(f"inline(transform(sequence(1, size - 1), k -> struct(k, {part('1', 'k')} AS head, {part('k + 1', 'size - k')} AS tail)))"))
    of = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(of("head", "l"), ["lang", "head"]).join(of("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    score = F.call_function("div", _exact("a") * _exact("words") * F.lit(1000), _exact("l") * _exact("r"))
    scored = cuts.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("words").alias("n"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = f"inline(flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> struct({part('i', 'k')} AS phrase)))))"
    longer = words.filter("size > 2").select("lang", F.col("a").alias("longer"), F.expr(inner)).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return left.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The most telling phrases of each language over all documents."""
    return collocations(read_table(spark, root, "documents"))
