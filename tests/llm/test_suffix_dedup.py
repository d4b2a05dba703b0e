"""Removed repeats against a plain search of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from kiln.llm import suffix_dedup


def plain(texts, length):
    """What is left of each text, and how many runs were removed."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((bytes(b for b, g in zip(t, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return out


def made_up_texts(seed):
    """Texts with passages in common, some changed in places, and odd ones."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abé"), rng.integers(1, 6)))
    passages = [" ".join(word() for _ in range(rng.integers(5, 60))) for _ in range(6)]
    texts = [None, "", "x", "ab" * 150, "z" * 400, "z" * 39, "z" * 40]
    for _ in range(40):
        parts = []
        for _ in range(rng.integers(1, 5)):
            p = passages[rng.integers(6)]
            if rng.random() < 0.5:
                at = rng.integers(len(p))
                p = p[:at] + word() + p[at + 1 :]
            parts += [word(), p]
        texts.append(" ".join(parts))
    return [*texts, texts[-1], texts[-1]]


@pytest.mark.parametrize("group_size", [suffix_dedup.MAX_GROUP, 2])  # 2: nearly all groups are too large to sort
def test_equals_a_search_of_all_windows(spark, monkeypatch, group_size):
    monkeypatch.setattr(suffix_dedup, "MAX_GROUP", group_size)
    texts = made_up_texts(3)
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    rows[-1] = rows[-2]  # one row twice
    # "at" clashes with a name that the operator uses itself
    table = spark.createDataFrame(rows, "doc_id long, text string, at string")
    out = suffix_dedup.drop_repeated_strings(table, 90).collect()
    expected = plain([r[1] for r in rows], 90)
    assert len(out) == len(rows) and sum(r.n_removed for r in out) > 1000
    for r in out:
        kept, runs = expected[r.doc_id]
        assert (bytes(r.kept), r.n_spans, r.n_bytes - r.n_removed, r.at) == (kept, runs, len(kept), "kept"), r.doc_id


def test_sorted_suffixes_and_collisions(monkeypatch):
    rng = np.random.default_rng(2)
    text = np.concatenate([rng.integers(97, 99, 3000), np.tile(rng.integers(97, 99, 50), 5)]).astype(np.uint8)
    at = np.arange(len(text) - 30)
    group = at % 3
    strings = [text[i : i + 30].tobytes() for i in at]
    count = Counter(zip(group, strings))
    expected = [count[k] > 1 for k in zip(group, strings)]
    order, _ = suffix_dedup.Suffixes(text, 30).sort(at, group)
    assert [(group[i], strings[i]) for i in order] == sorted(zip(group, strings))
    assert suffix_dedup.Suffixes(text, 30).repeated(at, group).tolist() == expected
    monkeypatch.setattr(suffix_dedup, "OF_BYTE", np.ones(256, np.uint64))  # all hashes collide
    assert suffix_dedup.Suffixes(text, 30).repeated(at, group).tolist() == expected


def test_spans_of_a_long_text_cover_each_window_once(monkeypatch):
    text = made_up_texts(5)[-1].encode() * 20
    monkeypatch.setattr(suffix_dedup, "BLOCK", 700)
    at, n, _, _ = suffix_dedup.find_spans(text, 90)
    assert np.repeat(at, n).tolist() != [] and at[0] == 0 and (at[1:] == at[:-1] + n[:-1]).all() and at[-1] + n[-1] == len(text) - 89


def test_empty_table(spark):
    assert suffix_dedup.drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
