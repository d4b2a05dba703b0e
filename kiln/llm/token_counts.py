"""Exact token lengths of documents and what every context limit would hold."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import stored
from kiln.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
# How byte-level BPE vocabularies of this family split a text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH_BLOCK = 4096
#: White space as the pattern's \s has it, in runs that the pattern can't split by itself.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

_encodings: dict[int, tuple] = {}


def _encodings_of(ranks: bytes) -> tuple:
    """Encoders of a rank file, for texts and for a run of white space that is one
    piece; built once per Python process."""
    key = hash(ranks)
    if key not in _encodings:
        import tiktoken

        merges = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        encoding = lambda pattern: tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
        _encodings[key] = encoding(PATTERN), encoding(r"(?s:.+)")
    return _encodings[key]


def token_count(text: str | None, ranks: bytes) -> int:
    """Encoded length of ``text``.

    Long white space is taken out first: all of a run but its last character,
    which belongs to the word behind it, is one piece to the pattern too.
    """
    texts, piece = _encodings_of(ranks)
    text = text or ""
    at, total = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(texts.encode_ordinary(text[at : run.start()])) + len(piece.encode_ordinary(text[run.start() : end]))
        at = end
    return total + len(texts.encode_ordinary(text[at:]))


def with_token_count(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``n_tokens``, the encoded length of ``text``; a null text has 0.

    ``ranks_path`` is a rank file on the machine of the session; its content (at
    most a few MB) goes to the executors.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([token_count(t, ranks.value) for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))


def length_histogram(counted: DataFrame) -> DataFrame:
    """What each context limit would hold, one row per distinct length.

    ``counted`` has n_tokens. For a limit of ``n_tokens``: ``docs`` of exactly
    this length, ``docs_over`` longer ones, ``share_within`` (the quantile rank
    of this length), ``tokens`` of all documents up to it, and
    ``truncated_tokens`` if longer documents are cut to it. Between two lengths
    the truncated total grows by ``docs_over`` per token. An empty table has no
    lengths.
    """
    lengths = counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("docs"))
    lengths = stored(lengths, "lengths")  # read twice below, but encoded once
    # Suffix sums within blocks of lengths, and then over the blocks.
    block = F.floor(F.col("n_tokens") / LENGTH_BLOCK).alias("block")
    lengths = lengths.withColumn("block", block)
    sums = [F.sum("docs").alias("b_docs"), F.sum(F.col("docs") * F.col("n_tokens")).alias("b_tokens")]
    over = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    blocks = lengths.groupBy("block").agg(*sums)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("b_docs").over(over), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("b_tokens").over(over), F.lit(0)).alias("tokens_above"),
        F.sum("b_docs").over(everything).alias("all_docs"),
        F.sum("b_tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    docs_over = F.coalesce(F.sum("docs").over(longer), F.lit(0)) + F.col("docs_above")
    tokens_over = F.coalesce(F.sum(F.col("docs") * F.col("n_tokens")).over(longer), F.lit(0)) + F.col("tokens_above")
    return (
        lengths.join(blocks, "block")
        .withColumns({"docs_over": docs_over, "tokens": F.col("all_tokens") - tokens_over})
        .withColumn("truncated_tokens", F.col("tokens") + F.col("n_tokens") * F.col("docs_over"))
        .withColumn("share_within", 1 - F.col("docs_over") / F.col("all_docs"))
        .select("n_tokens", "docs", "docs_over", "share_within", "tokens", "truncated_tokens")
    )


def document_lengths(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Length histogram of all documents; ``tokenizers`` is the folder of the
    rank file, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    return length_histogram(with_token_count(read_table(spark, root, "documents").select("text"), path))
