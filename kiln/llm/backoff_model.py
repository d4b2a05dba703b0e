"""Scoring texts with a Katz backoff model of word pairs.

Counts of words and word pairs are discounted by Good-Turing estimates. What a
history's discounts free goes to the words never seen after it, in proportion
to their own probability, so that each history's distribution sums to one.

Documents are held in chunks of encoded words. A chunk asks for each distinct
word and pair only once: its keys travel, as packed arrays, to the part of the
key range that they belong to, where the counts of all chunks are summed, and
the sums travel back. Neither the vocabulary nor the pairs are ever in one
place, and a frequent key adds one entry per chunk, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import stored
from kiln.sources.tables import read_table

CHUNK_TOKENS = 2_000_000
DISCOUNTED = 5  # counts up to this are discounted
RESERVE = 0.1  # added to a history's count, so that unseen words always keep a share
END = xxhash.xxh64_intdigest(b"")  # ends a text, and precedes its first word
PAIR = np.uint64(0x9E3779B97F4A7C15)

CHUNK = "words binary, tokens binary, sizes binary, doc_ids array<string>, held_out array<boolean>"
REQUEST = "kind int, part int, chunk long, keys binary, a binary, b binary"
REPLY = "kind int, part int, chunk long, a binary, b binary, counts array<long>"
DOC = "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double"

WORDS, PAIRS, HISTORIES, STATE = range(4)


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress an array by byte planes; ascending numbers as differences."""
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, dtype, ascending: bool = False) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, dtype)
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).reshape(-1).view(dtype)
    return np.cumsum(values, dtype=dtype) if ascending else values


def _encode(chunk_tokens: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Chunks of documents: distinct words, and each token as a number into them."""
        hashes, ids, held = [], [], []

        def chunk() -> pd.DataFrame:
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            sizes = np.array([len(h) for h in hashes], np.int32)
            row = (pack(words, True), pack(tokens.astype(np.int32)), pack(sizes), list(ids), list(held))
            return pd.DataFrame([row], columns=["words", "tokens", "sizes", "doc_ids", "held_out"])

        n = 0
        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                found = (text or "").encode().lower().split()
                codes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
                hashes.append(np.append(codes, np.uint64(END)))
                ids.append(doc_id)
                held.append(bool(out))
                n += len(found) + 1
                if n >= chunk_tokens:
                    yield chunk()
                    n = 0
                    for x in (hashes, ids, held):
                        x.clear()
        if hashes:
            yield chunk()

    return encode


class Chunk:
    """An encoded chunk with the history of each token and its distinct pairs."""

    def __init__(self, row):
        self.words = unpack(row.words, np.uint64, True)
        self.tokens = unpack(row.tokens, np.int32)
        self.sizes = unpack(row.sizes, np.int32)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.held_out = np.asarray(row.held_out, bool)
        self.learned = ~self.held_out[self.doc]
        self.history = np.roll(self.tokens, 1)  # the first token follows an end, as all first tokens do
        pairs = self.words[self.history] * PAIR + self.words[self.tokens]
        self.pairs, self.first, self.pair = np.unique(pairs, return_index=True, return_inverse=True)


def _parts(keys: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """Slices of sorted ``keys`` by their upper ``bits``."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
    at = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(p, slice(a, b)) for p, (a, b) in enumerate(zip(at, at[1:])) if b > a]


def _count_requests(bits: int):
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                c = Chunk(row)
                word_n = np.bincount(c.tokens[c.learned], minlength=len(c.words)).astype(np.uint32)
                pair_n = np.bincount(c.pair[c.learned], minlength=len(c.pairs)).astype(np.uint32)
                rows = [
                    (kind, part, row.chunk, pack(keys[s], True), pack(n[s]), b"")
                    for kind, keys, n in ((WORDS, c.words, word_n), (PAIRS, c.pairs, pair_n))
                    for part, s in _parts(keys, bits)
                ]
                yield pd.DataFrame(rows, columns=["kind", "part", "chunk", "keys", "a", "b"])

    return ask


def _sum_counts(group: pd.DataFrame) -> pd.DataFrame:
    """Counts of all chunks for the keys of one part. The reply to each chunk is
    twice the count, plus 1 where the chunk is the one to report the key on."""
    group = group.sort_values("chunk")
    keys = [unpack(k, np.uint64, True) for k in group["keys"]]
    n = np.concatenate([unpack(a, np.uint32) for a in group["a"]]).astype(np.int64)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, weights=n, minlength=len(distinct)).astype(np.int64)
    counted = np.flatnonzero(n)
    reports = np.zeros(len(n), np.int64)
    reports[counted[np.unique(at[counted], return_index=True)[1]]] = 1
    reply = np.split(2 * total[at] + reports, np.cumsum([len(k) for k in keys])[:-1])
    kind, part = int(group["kind"].iloc[0]), int(group["part"].iloc[0])
    rows = [(kind, part, c, pack(r), b"", None) for c, r in zip(group["chunk"], reply)]
    of_counts = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    rows.append((kind, part, -1, b"", b"", [int(total.sum()), int((total > 0).sum()), *of_counts[1 : DISCOUNTED + 2].tolist()]))
    return pd.DataFrame(rows, columns=["kind", "part", "chunk", "a", "b", "counts"])


def discounts(of_counts: list[int]) -> np.ndarray:
    """Good-Turing discount of each count from 0; the last holds for all higher
    counts. ``of_counts[r - 1]`` keys occur r times. Where a small corpus gives
    no estimate between 0 and 1, a count r keeps r / (r + 1)."""
    n = [0, *of_counts]
    d = np.ones(DISCOUNTED + 2)
    tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        value = (ratio - tail) / (1 - tail) if tail < 1 else 0.0
        d[r] = value if 0 < value < 1 else r / (r + 1)
    return d


def _kept(d: np.ndarray, n: np.ndarray) -> np.ndarray:
    return d[np.minimum(n, DISCOUNTED + 1)] * n


def _score(bits: int, words: list[int], pairs: list[int]):
    total, distinct = words[:2]
    d1, d2 = discounts(words[2:]), discounts(pairs[2:])
    r = np.arange(1, DISCOUNTED + 1)
    freed = float(((1 - d1[r]) * r * np.array(words[2 : 2 + DISCOUNTED])).sum())
    unseen = (freed + RESERVE) / (total + RESERVE)  # probability of a word never learned

    def score(chunks: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        """Scores without backoff weights, and what is needed to weigh them."""
        row = next(chunks.itertuples(index=False))
        c = Chunk(row)
        replies = replies.sort_values(["kind", "part"])
        word_n, pair_n = (np.concatenate([unpack(a, np.int64) for a in replies["a"][replies["kind"] == k]]) for k in (WORDS, PAIRS))
        reports, word_n, pair_n = pair_n % 2 == 1, word_n // 2, pair_n // 2

        own = np.where(word_n > 0, _kept(d1, word_n) / (total + RESERVE), unseen)
        n, before = pair_n[c.pair], word_n[c.history]
        seen = n > 0
        p = np.where(seen, _kept(d2, n) / (before + RESERVE), own[c.tokens])
        n_docs = len(c.sizes)
        known = word_n[c.tokens] > 0
        base = np.log10((word_n[c.tokens] + 0.5) / (total + 0.5 * (distinct + 1)))
        docs = pd.DataFrame(
            {
                "doc_id": row.doc_ids,
                "held_out": c.held_out,
                "n_tokens": c.sizes.astype(np.int64),
                "n_known": np.bincount(c.doc, known, n_docs).astype(np.int64),
                "base_score": np.bincount(c.doc, base, n_docs),
                "score": np.bincount(c.doc, np.log10(p), n_docs),
            }
        )
        # Tokens that back off from a known history, and sums for all histories.
        off = np.flatnonzero(~seen & (before > 0))
        lead, follow = c.history[c.first[reports]], c.tokens[c.first[reports]]
        kept = np.bincount(lead, _kept(d2, pair_n[reports]), len(c.words))
        taken = np.bincount(lead, own[follow], len(c.words))
        asks = np.zeros(len(c.words), bool)
        asks[c.history[off]] = True
        sent = np.flatnonzero(asks | (kept > 0))
        rank = np.cumsum(asks) - 1
        rows = [
            (HISTORIES, part, row.chunk, pack(c.words[sent[s]], True), pack(np.stack([kept, taken], 1)[sent[s]].reshape(-1)), pack(asks[sent[s]]))
            for part, s in _parts(c.words[sent], bits)
        ]
        state = pack(np.stack([c.doc[off], rank[c.history[off]]]).astype(np.int32).reshape(-1))
        rows.append((STATE, 0, row.chunk, state, pack(word_n[asks]), b""))
        out = pd.DataFrame(rows, columns=["kind", "part", "chunk", "keys", "a", "b"])
        out["docs"] = [None] * (len(out) - 1) + [docs.to_dict("records")]
        return out

    return score


def _sum_histories(group: pd.DataFrame) -> pd.DataFrame:
    """Per history, the discounted counts and the own probabilities of all words
    seen after it, for the chunks that ask."""
    group = group.sort_values("chunk")
    keys = [unpack(k, np.uint64, True) for k in group["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.concatenate([unpack(a, np.float64) for a in group["a"]]).reshape(-1, 2)
    total = np.stack([np.bincount(at, sums[:, i], len(distinct)) for i in (0, 1)], 1)[at]
    edges = np.cumsum([len(k) for k in keys])[:-1]
    part = int(group["part"].iloc[0])
    rows = [
        (HISTORIES, part, c, pack(t[unpack(b, bool)].reshape(-1)), b"", None)
        for c, t, b in zip(group["chunk"], np.split(total, edges), group["b"])
    ]
    return pd.DataFrame(rows, columns=["kind", "part", "chunk", "a", "b", "counts"])


def _weigh(states: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    """Add the backoff weights to a chunk's scores."""
    row = next(states.itertuples(index=False))
    docs = pd.DataFrame([dict(d) if isinstance(d, dict) else d.asDict() for d in row.docs])
    doc, history = unpack(row.keys, np.int32).reshape(2, -1)
    if len(doc):
        sums = np.concatenate([unpack(a, np.float64) for a in replies.sort_values("part")["a"]]).reshape(-1, 2)
        weight = (1 - sums[:, 0] / (unpack(row.a, np.int64) + RESERVE)) / (1 - sums[:, 1])
        docs["score"] += np.bincount(doc, np.log10(weight)[history], len(docs))
    return docs


def score_texts(docs: DataFrame, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out) by a model learned
    from those that are not held out.

    Texts are lower-cased (A-Z) and end with an end token. Returns doc_id,
    held_out, ``n_tokens``, ``n_known`` (tokens learned), ``train_tokens``, and
    two log10 probabilities: ``base_score`` by single words with half a count
    added, and ``score`` by the backoff model. Words never learned share one
    entry of the vocabulary. A null or empty text is an end token only; a null
    ``held_out`` counts as false. Repeated rows are learned and scored each.
    With nothing to learn from, every token is unseen. An empty table stays empty.
    ``chunk_tokens`` bounds the tokens that a task holds at a time.
    """
    kind = docs.schema["doc_id"].dataType
    rows = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    encoded = rows.mapInPandas(_encode(chunk_tokens), CHUNK)
    chunks = stored(encoded.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    n_chunks = chunks.count()
    bits = max(0, n_chunks - 1).bit_length()

    asked = chunks.mapInPandas(_count_requests(bits), REQUEST)
    counts = stored(asked.groupBy("kind", "part").applyInPandas(_sum_counts, REPLY), "counts")
    totals = {
        r["kind"]: r["n"]
        for r in counts.filter("chunk = -1")
        .select("kind", F.posexplode("counts").alias("i", "n"))
        .groupBy("kind", "i")
        .agg(F.sum("n").alias("n"))
        .groupBy("kind")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "n"))), lambda x: x["n"]).alias("n"))
        .collect()
    }
    none = [0] * (DISCOUNTED + 3)
    words, pairs = totals.get(WORDS, none), totals.get(PAIRS, none)

    scored = stored(
        chunks.groupBy("chunk")
        .cogroup(counts.filter("chunk >= 0").groupBy("chunk"))
        .applyInPandas(_score(bits, words, pairs), f"{REQUEST}, docs array<struct<{DOC.replace(' ', ': ').replace(',:', ',')}>>"),
        "scored",
    )
    histories = scored.filter(F.col("kind") == HISTORIES).drop("docs").groupBy("kind", "part").applyInPandas(_sum_histories, REPLY)
    final = scored.filter(F.col("kind") == STATE).groupBy("chunk").cogroup(histories.groupBy("chunk")).applyInPandas(_weigh, DOC)
    return final.select(
        F.col("doc_id").cast(kind).alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(words[0]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; one in five is held out."""
    docs = read_table(spark, root, "documents")
    return score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out")))
