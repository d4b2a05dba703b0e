"""Training-data operators against plain computations on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import backoff_model, decontaminate, line_dedup, mixing, preferences, quality, sharding, simhash, span_dedup, token_counts

LONG = " ".join(f"w{i % 977}" for i in range(30_000))
# Made up for the tests: nulls, blanks, repeats, ties and one very long text.
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "The cat sat. The dog ran. A bird flew over the house. It was late.",
    "Intro here. The cat sat. The dog ran. A bird flew over the house. End.",
    "the CAT sat. The dog ran. A bird flew over the house. It was late.",
    "a b c d e a b c d e f a b c d e",
    "# $ % & x\nline two\nline two\n\nline two",
    LONG,
    LONG,
    "naïve café 数据 words ÀÉ over the house",
]
ROWS = [(i, t, [None, "a", "b"][i % 3], f"extra{i}") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "b", "again")]


@pytest.fixture(scope="module")
def docs(spark):
    # "size" and "_k" clash with names that operators use themselves
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string, size string").withColumn("_k", F.lit(1))


def words(text):
    return (text or "").split()


def test_token_histogram(spark, docs):
    counted = spark.createDataFrame([(n,) for n in (0, 0, 3, 5, 5, 9000)], "n_tokens long")
    rows = {r.n_tokens: r for r in token_counts.length_histogram(counted).collect()}
    for limit, r in rows.items():
        lengths = [0, 0, 3, 5, 5, 9000]
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert r.docs_over == sum(n > limit for n in lengths)
        assert math.isclose(r.share_within, sum(n <= limit for n in lengths) / 6)
    assert token_counts.length_histogram(counted.limit(0)).count() == 0


def test_highest_quotients_equal_one_by_one_allocation():
    rng = np.random.default_rng(1)
    for _ in range(50):
        votes, caps = rng.integers(0, 50, 6).tolist(), rng.integers(0, 30, 6).tolist()
        seats, given = int(rng.integers(0, 60)), [0] * 6
        for _ in range(seats):
            open_ = [i for i in range(6) if votes[i] and given[i] < caps[i]]
            if open_:
                given[max(open_, key=lambda i: (votes[i] / (2 * given[i] + 1), -i))] += 1
        assert mixing.highest_quotients(votes, seats, caps) == given


def test_mixing(docs):
    mixed = mixing.mix_sources(docs, mixing.weigh_by_rank, share=1.5, block_words=8)
    rows = mixed.collect()
    assert mixed.columns.count("size") == 1 and len(rows) == len(ROWS)
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    texts = mixing.mixed_texts(mixed, ["doc_id", "text"]).collect()
    assert sum(len(words(r.text)) for r in texts) == sum(r.taken for r in rows)
    assert mixing.mix_sources(docs.limit(0), mixing.weigh_by_rank).count() == 0


def test_small_source_meets_its_target_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1 << 12)
    text = F.when(F.col("id") < 3000, F.repeat(F.lit("a "), F.lit(20))).otherwise(F.repeat(F.lit("b "), F.lit(2000)))
    rows = spark.range(3600).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "small").otherwise("large").alias("source"), text.alias("text"))
    mixed = mixing.mix_sources(rows, lambda rank, source: F.when(source == "large", 1_200_000.0).otherwise(60_000.0))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken / r.target - 1) < 0.01


def test_targets_of_many_sources_equal_sharing_in_turn(spark):
    rng = np.random.default_rng(7)
    sizes = {f"={i}": int(n) for i, n in enumerate(rng.integers(0, 5000, 300) ** 2 // 900)} | {"": 40_000}
    weights = {k: (5, 2, 1)[i % 3] for i, k in enumerate(sorted(sizes, key=lambda k: (k == "", k)))}
    targets, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    free = {k for k in sizes if sizes[k]}
    while free:
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * unit > 2 * sizes[k]}
        for k in full or free:
            targets[k] = 2.0 * sizes[k] if full else weights[k] * unit
        left -= sum(targets[k] for k in full)
        free = free - full if full else set()
    totals = spark.createDataFrame(list(sizes.items()), "k string, words long")
    plan = mixing.plan_sources(totals, mixing.weigh_by_rank, 1.5, 2, 32).collect()
    assert {r.k: r.target for r in plan} == pytest.approx(targets)
    # The blocks are the highest quotients: the last one given tops the next of any other.
    last = min(r.target / (2 * r.blocks - 1) for r in plan if r.blocks)
    assert last >= max(r.target / (2 * r.blocks + 1) for r in plan)


def test_span_dedup(docs):
    rows = {(r.doc_id, r._k): r for r in span_dedup.drop_repeated_spans(docs, chars=0).collect()}
    assert rows[4, 1].text == TEXTS[4] and rows[4, 1].n_removed == 0
    assert rows[5, 1].text == "Intro here. End." and rows[5, 1].n_removed == 3
    assert rows[6, 1].text == "the CAT sat."
    assert rows[0, 1].text is None and rows[1, 1].text == ""


def test_short_runs_long_sentences_and_short_texts_are_passages(spark):
    long = " ".join(f"word{i}" for i in range(60)) + "."
    texts = [
        f"First start. {long} First end.",
        f"Other start. {long} Other end.",
        "Cut here and one whole. Then a second whole. Tail one.",
        "Begins otherwise. Then a second whole. Tail one. More.",
        "A short text",
        " A short text\n",
        "It has A short text. \n",
        "Thanks. \nNew words.",
        "Thanks. \nOld words.",
        " \n",
        " \n",
    ]
    rows = span_dedup.drop_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), chars=0).collect()
    changed = {r.doc_id: r.text for r in rows if r.text != texts[r.doc_id]}
    assert changed == {1: "Other start. Other end.", 3: "Begins otherwise. More.", 5: ""}


def plain_spans(text, span=2, chars=150, most=8):
    """Pieces of a text, and its runs as (key, pieces covered)."""
    pieces = re.findall(r"[^.!?\n]+[.!?\n]*|[.!?\n]+", text or "")
    at = [i for i, p in enumerate(pieces) if p.strip(" \t\n.!?")]
    s = [pieces[i].strip() for i in at]
    begin = lambda i: at[i] if i else 0
    until = lambda j: at[j + 1] - 1 if j + 1 < len(at) else len(pieces) - 1
    long_enough = lambda part: len(part) >= span and (sum(map(len, part)) >= chars or len(part) == most)
    found = []
    for i in range(len(s)):
        ends = [j for j in range(i, min(i + most, len(s))) if long_enough(s[i : j + 1])]
        if ends:
            found.append((("run", *s[i : ends[0] + 1]), range(begin(i), until(ends[0]) + 1)))
    starts = [i for i in range(max(len(s) - most, 0), len(s)) if long_enough(s[i:])]
    if starts:
        found.append((("end", *s[starts[-1] :]), range(begin(starts[-1]), len(pieces))))
    elif s:
        found.append((("whole", *s), range(len(pieces))))
    found += [(("long", x), range(begin(i), until(i) + 1)) for i, x in enumerate(s) if len(x.split()) >= 50]
    return pieces, found


def test_repeated_runs_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    # Made up for the test: sentences of 1 to 60 words, few enough to repeat in runs.
    known = [" ".join(f"w{rng.integers(99)}" for _ in range(n)) + end for n in (1, 2, 5, 9, 14, 20, 33, 60) for end in (".", "! ", "?\n")]
    passages = [[known[k] for k in rng.integers(len(known), size=6)] for _ in range(8)]
    texts = [None, "", "..", "Hi.", "Hi."]
    for _ in range(80):
        parts = [passages[rng.integers(8)][rng.integers(3) :] if rng.random() < 0.5 else [f"new {rng.integers(1 << 40)}. "] for _ in range(5)]
        texts.append(" ".join(x for part in parts for x in part))
    texts += texts[5:9]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        pieces, found = plain_spans(text)
        gone = set()
        for key, covered in sorted(found, key=lambda f: f[1][0]):
            if key in seen:
                gone.update(covered)
            seen.add(key)
        expected[i] = None if text is None else "".join(p for k, p in enumerate(pieces) if k not in gone)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in span_dedup.drop_repeated_spans(rows).collect()} == expected
    assert all(expected[i] == "" for i in range(len(texts) - 4, len(texts)))
    assert span_dedup.drop_repeated_spans(rows.limit(0)).count() == 0


def test_site_lines_equal_plain_shares(spark, monkeypatch):
    rng = np.random.default_rng(6)
    pages = [(h, "\n".join(f"line {x}" for x in rng.integers(40, size=6))) for h, n in (("a", 200), ("b", 20), ("c", 3), (None, 9)) for _ in range(n)]
    pages += [("two", "menu\nfirst"), ("two", "menu\nsecond"), ("copies", "menu\nx"), ("copies", "menu\nx"), ("a", None), ("a", "")]
    expected = []
    for host, text in pages:
        others = [t or "" for h, t in pages if h == host]
        kept = []
        for line in (text or "").split("\n"):
            holding = [t for t in others if line in t.split("\n")]
            if line and ((len(holding) - 1) / (len(others) - 1 + 8) <= 0.1 or len(set(holding)) == 1):
                kept.append(line)
        expected.append((host, None if text is None else "\n".join(kept)))
    table = spark.createDataFrame(pages, "host string, text string")
    for parts in (line_dedup.PARTS, 5):
        monkeypatch.setattr(line_dedup, "PARTS", parts)
        assert Counter((r.host, r.text) for r in line_dedup.drop_site_lines(table).collect()) == Counter(expected)
    assert ("two", "first") in expected and ("copies", "menu\nx") in expected
    assert line_dedup.drop_site_lines(table.limit(0)).count() == 0


def test_site_lines(spark):
    pages = [("h", f"menu\nbody {i}\nmenu") for i in range(5)] + [("small", "menu\nx"), (None, None)]
    rows = line_dedup.drop_site_lines(spark.createDataFrame(pages, "host string, text string")).collect()
    assert Counter(r.text for r in rows) == Counter([*(f"body {i}" for i in range(5)), "menu\nx", None])
    assert sum(r.n_dropped for r in rows) == 10


def test_text_measures(docs):
    for r in quality.measure_texts(docs).collect():
        w = words(r.text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        hit = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(hit))


def test_host_rules(spark):
    clean = " ".join(f"word{i}" for i in range(20))
    noisy = clean + " # # # # #"
    rows = [("bad", noisy)] * 40 + [("bad", clean)] + [("good", clean)] * 40 + [("good", noisy), ("good", "short")]
    judged = quality.judge_by_host(quality.measure_texts(spark.createDataFrame(rows, "source string, text string")))
    kept = Counter((r.source, r.text) for r in judged.filter("kept").collect())
    assert kept == {("bad", clean): 1, ("good", clean): 40, ("good", noisy): 1}


def test_hosts_stand_out_from_others_and_junk_fails_anywhere(spark):
    # Made up for the test: pages of plain words, with some or mostly symbols.
    clean = " ".join(f"word{i}" for i in range(20))
    noisy, junk = clean + " # # # # #", " ".join(f"cell{i} | ###" for i in range(20))
    rows = [(f"site{h}", t) for h in range(30) for t in [clean] * 98 + [noisy, junk]]
    rows += [("worse", clean)] * 80 + [("worse", noisy)] * 20 + [("tiny", noisy)]
    judged = quality.judge_by_host(quality.measure_texts(spark.createDataFrame(rows, "source string, text string")))
    gone = Counter((r.source, r.text) for r in judged.filter("NOT kept").collect())
    assert gone == {("worse", noisy): 20} | {(f"site{h}", junk): 1 for h in range(30)}


def test_histogram_sort(spark, docs):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 1000, "copy").otherwise(F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text")
    )
    rows = sharding.histogram_sort(many, 7).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) < 1.12 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == 3000
    assert sharding.histogram_sort(docs, 4).count() == len(ROWS)
    assert sharding.histogram_sort(docs.limit(0), 4).count() == 0


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 40, dtype=np.uint64).repeat(10)
    for _ in range(2):  # groups whose members are up to a few steps apart
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints), dtype=np.uint64)
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if np.bitwise_count(prints[i] ^ prints[j]) <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = [(i, int(p)) for i, p in enumerate(prints.view(np.int64))]
    table = spark.createDataFrame(rows, "doc_id long, fp long")
    for bucket in (simhash.BUCKET, 4):  # 4: nearly every bucket has to be divided
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        found = simhash.near_duplicates(table).collect()
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
        assert sum(r.first for r in found) == len(set(group))


def test_fingerprint_of_odd_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == simhash.fingerprint("a\tB") != 0


def test_decontamination(spark, docs, monkeypatch):
    items = [(1, "x The cat sat the dog ran a bird flew over the house y"), (2, "data"), (3, None), (4, "over, THE house"), (4, "over, THE house")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    patterns = {}
    for item, text in items:
        w = decontaminate.search_words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            patterns.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    for size in (decontaminate.PART_BYTES, 40):  # 40: searched for in several parts
        monkeypatch.setattr(decontaminate, "PART_BYTES", size)
        for r in decontaminate.contamination(decontaminate.find_test_items(docs, bench)).collect():
            w, hit, found = decontaminate.search_words(r.text), set(), set()
            for p, ids in patterns.items():
                for i in range(len(w) - len(p) + 1):
                    if tuple(w[i : i + len(p)]) == p:
                        hit.update(range(i, i + len(p)))
                        found |= ids
            assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(found), bool(hit))


def test_preferences(spark):
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "Why? <|im_end|>"), ("assistant", None)]
    rows = [(1, True, i, *t) for i, t in enumerate(turns)] + [(1, False, i, *t) for i, t in enumerate(turns[:2])]
    rows += [(1, False, 2, "user", "How?"), (1, False, 2, "user", "How?"), (2, True, 0, "user", "alone")]
    found = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, "pair_id int, chosen boolean, turn int, role string, text string")).collect()}
    assert found[1].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert [s.text for s in found[1].chosen if s.train] == ["<|im_end|>"]
    assert "".join(s.text for s in found[1].rejected) == "<|im_start|>user\nHow?<|im_end|>\n"
    assert found[2].prompt == "" and found[2].rejected == []


def test_long_and_odd_preferences_equal_a_plain_rendering(spark):
    # Made up for the test: conversations that part at different turns.
    told = lambda n, fork, side: [("assistant" if i % 2 else "user", f"turn {i}" + side * (i >= fork)) for i in range(n)]
    pairs = {1: (told(700, 600, "+"), told(650, 600, "-")), 2: (told(3, 0, "+"), told(3, 0, "-")), 3: (told(4, 9, ""), told(4, 9, ""))}
    rows = [(p, chosen, i, *t) for p, sides in pairs.items() for chosen, side in zip((True, False), sides) for i, t in enumerate(side)]
    rows += [(None, True, 0, "user", "lost"), (None, False, 0, "user", "stray")]
    table = spark.createDataFrame(rows, "pair_id int, chosen boolean, turn int, role string, text string")
    found = preferences.format_preferences(table).collect()
    assert sorted(r.pair_id or 0 for r in found) == [0, 0, 1, 2, 3]
    text = lambda turns: "".join(f"<|im_start|>{role}\n{said}<|im_end|>\n" for role, said in turns)
    trained = lambda turns: [f"{said}<|im_end|>" for role, said in turns if role == "assistant"]
    for r in (r for r in found if r.pair_id):
        good, bad = pairs[r.pair_id]
        n = next((i for i, (a, b) in enumerate(zip(good, bad)) if a != b), min(len(good), len(bad)))
        assert (r.prompt_turns, r.prompt) == (n, text(good[:n]))
        for shown, turns in ((r.chosen, good[n:]), (r.rejected, bad[n:])):
            assert "".join(s.text for s in shown) == text(turns) and [s.text for s in shown if s.train] == trained(turns)
    assert preferences.format_preferences(table.limit(0)).count() == 0


def plain_scores(rows):
    """The backoff model computed directly from dictionaries."""
    tokens = {i: [*words(t), ""] for i, t, _ in rows}
    learned = [tokens[i] for i, _, held in rows if not held]
    single = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(["", *t], t))
    one, two = (
        backoff_model.discounts([sum(n == r for n in c.values()) for r in range(1, backoff_model.DISCOUNTED + 2)]) for c in (single, pairs)
    )
    kept = lambda d, n: d[min(n, backoff_model.DISCOUNTED + 1)] * n
    total = sum(single.values()) + backoff_model.RESERVE
    own = {w: kept(one, n) / total for w, n in single.items()}
    own[None] = 1 - sum(own.values())

    def p(w, before):
        w = w if w in single else None
        if before not in single:
            return own[w]
        after = {x: kept(two, n) / (single[before] + backoff_model.RESERVE) for (b, x), n in pairs.items() if b == before}
        return after[w] if w in after else own[w] * (1 - sum(after.values())) / (1 - sum(own[x] for x in after))

    assert all(math.isclose(sum(p(w, b) for w in own), 1) for b in [*single, "never learned"])
    return {i: sum(math.log10(p(w, b)) for b, w in zip(["", *t], t)) for i, t in tokens.items()}


def test_backoff_scores_equal_a_plain_model(spark):
    texts = ["a b a c", "a b b", "c a b", None, "", "b a a a a a a a", "a b a c", "a new b", "c c new new", "b"]
    rows = [(i, t, i >= 7) for i, t in enumerate(texts)]
    expected = plain_scores(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    for chunk in (4, 1000):
        scores = {r.doc_id: r.score for r in backoff_model.score_texts(table, chunk_tokens=chunk).collect()}
        assert scores.keys() == expected.keys()
        assert all(math.isclose(s, expected[i], abs_tol=1e-9) for i, s in scores.items())
    assert backoff_model.score_texts(table.limit(0)).count() == 0
