"""Phrases and their scores against counts of all word runs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kiln.llm import collocations


def plain(rows, min_count, top, covered=100):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", low):
            w = re.findall(r"[^ \t]+", piece)
            n[lang] += len(w)
            for i in range(len(w)):
                for k in range(1, min(5, len(w) - i) + 1):
                    f[lang][tuple(w[i : i + k])] += 1
    out = []
    for lang, counts in f.items():
        own = {p: a for p, a in counts.items() if a >= min_count and len(p) > 1}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        found = []
        for p, a in own.items():
            if any(100 * b >= covered * a and inside(p, q) for q, b in own.items()):
                continue
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_texts():
    rng = np.random.default_rng(4)
    words = ["The", "a", "É", "é", "of", "cat", "数据", "x" * 30, "\x00", "-"]
    stock = ["the cat of the house that jack built stands on a hill far away", "no no no no no no no no", "a b a b a b a b a b"]
    rows = [("en", None), (None, ""), ("fr", "only one"), ("und", " \t\n. ,,"), ("en", "of the " * 3000)]
    for i in range(120):
        parts = [str(rng.choice(words)) if rng.random() < 0.8 else str(rng.choice(stock)) for _ in range(rng.integers(1, 40))]
        text = "".join(p + str(rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n"])) for p in parts)
        rows.append((["en", None, "und", ""][i % 4], text))
    return rows + rows[-3:]


@pytest.mark.parametrize("chunk_tokens,top,covered", [(1000, 30, 100), (10**6, 2000, 60)])
def test_equals_counts_of_all_runs(spark, chunk_tokens, top, covered):
    rows = made_up_texts()
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    out = collocations.collocations(table, 8, top, covered, chunk_tokens).collect()
    expected = plain(rows, 8, top, covered)
    assert len(expected) > 50 and sorted(map(tuple, out)) == expected


def test_paths_join_edges_without_branches(spark):
    words = [f"w{i}" for i in range(60)]
    edges = [("en", " ".join(words[i : i + 5]), 9) for i in range(56)] + [("en", "w10 w11 w12 w13 other", 9), ("en", "o o o o o", 3)]
    paths = collocations.compact_paths(spark.createDataFrame(edges, "lang string, phrase string, n long")).collect()
    assert len(paths) < 20
    back = Counter(" ".join(w[i : i + 5]) for w in (p.phrase.split() for p in paths) for i in range(len(w) - 4))
    assert back == Counter(e[1] for e in edges)


def test_long_texts_are_split_between_pieces(monkeypatch):
    text = "One two three, four. " * 50 + "five " * 30
    whole = [w for part in collocations.split_words(text) for w in part]
    monkeypatch.setattr(collocations, "BLOCK", 64)
    parts = list(collocations.split_words(text))
    assert len(parts) > 10 and [w for part in parts for w in part] == whole


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_words_are_counted_by_short_hashes(spark):
    rows = spark.range(1000).select(F.xxhash64("id").alias("h"))
    rows = rows.select("h", collocations._short_column(F.col("h")).alias("short"))
    assert dict(rows.dtypes)["short"] == "int"
    found = rows.toPandas()
    assert (collocations._short(found["h"].to_numpy().view(np.uint64)) == found["short"]).all()


@pytest.mark.parametrize("held", [collocations.HELD_RUNS, 8])
def test_runs_of_many_chunks_are_summed_before_they_are_sent(monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD_RUNS", held)
    texts = ["one two three four five six, one two", "two\tthree"] * 200
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "a\nb"] * 200, "text": texts})
    chunks = pa.Table.from_batches(collocations._encode(40)([batch])).to_pandas()
    chunks["hashes"] = [np.arange(len(w)) for w in chunks["words"]]
    assert len(chunks) > 50
    all_frequent = [SimpleNamespace(value=b"\xff" * (1 << (collocations.TABLE_BITS - 3)))] * collocations.PRUNED
    sent = pd.concat(collocations._longest_runs(all_frequent, 2)([chunks[:30], chunks[30:]]))
    assert (len(sent) <= 4 and sent["part"].is_unique) == (held > 8)
    runs = pd.concat(collocations._sum_runs(part) for _, part in sent.groupby("part"))
    assert dict(zip(zip(runs["lang"], runs["phrase"], runs["size"]), runs["n"])) == {
        ("en", "one two three four five", 5): 200,
        ("en", "two three four five six", 5): 200,
        ("en", "three four five six", 4): 200,
        ("en", "four five six", 3): 200,
        ("en", "five six", 2): 200,
        ("en", "six", 1): 200,
        ("en", "one two", 2): 200,
        ("en", "two", 1): 200,
        ("a\nb", "two three", 2): 200,
        ("a\nb", "three", 1): 200,
    }


def test_counts_of_hashes_take_little_space():
    rng = np.random.default_rng(1)
    rows = [rng.integers(-(1 << 31), 1 << 31, 100_000).astype(np.int32) for _ in range(10)]
    often = rows[0][:50]
    chunks = pd.DataFrame({"short": [np.unique(np.append(r, often)) for r in rows]})
    chunks["counts"] = [np.ones(len(r), np.int64) for r in chunks["short"]]
    sent = pd.concat(collocations._packed_counts(collocations._count_words, 5)([chunks]))
    assert sent["hashes"].map(len).sum() + sent["counts"].map(len).sum() < 3 * 10**6
    parts = [collocations._table_part(10, 5)(part) for _, part in sent.groupby("part")]
    bits = np.concatenate([np.unpackbits(np.frombuffer(p["bits"].iloc[0], np.uint8)) for p in parts])
    assert np.flatnonzero(bits).tolist() == np.unique(collocations._bit(often)).tolist()
