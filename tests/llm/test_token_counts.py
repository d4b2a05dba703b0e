"""Token counts against the encoder applied to whole texts."""

from __future__ import annotations

import base64
import os

import tiktoken

from kiln.llm import token_counts


def test_counts_equal_the_encoder(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS)
    with open(path, "rb") as f:
        ranks = f.read()
    merges = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=token_counts.PATTERN, mergeable_ranks=merges, special_tokens={})
    gaps = [" ", " " * 999, " " * 1000, "\n" * 1500, " \n" * 700 + "\t", "　" * 1100, "\x1c" * 1200]
    texts = ["", "one two", *[a + gap + b for gap in gaps for a in ("", "word", "5.") for b in ("", "word", "7", "...", "'s")]]
    texts.append("a".join(gaps) * 2)
    rows = [(i, t) for i, t in enumerate([None, *texts])]
    counted = token_counts.with_token_count(spark.createDataFrame(rows, "id int, text string"), path).collect()
    assert {r.id: r.n_tokens for r in counted} == {i: len(plain.encode_ordinary(t or "")) for i, t in rows}


def test_ten_million_spaces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS), "rb") as f:
        ranks = f.read()
    small, large = (token_counts.token_count("a" + " " * n + "b", ranks) for n in (1_000_001, 10_000_001))
    assert abs(large / small - 10) < 0.01
