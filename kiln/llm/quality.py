"""Quality rules judged per document and per host.

Each document fails or passes a few rules. How often a host's documents fail a
rule is shrunk towards the rate of all hosts by a beta prior fitted to them,
so that a host with few documents isn't judged by chance. A document goes if
it fails a base rule, a rule that its host fails habitually, or any rule by far.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import SPACE, SPACE_CHARS, WORD, beside_other_columns, let, stored
from kiln.sources.tables import read_table

WINDOW = 5
POSITION = (1 << 24) - 1  # low bits of a number that holds a hash and a word's position
HABIT = 0.3  # shrunk failure rate above which a host fails a rule, however common that is
OUTLIER = 2  # standard deviations of the prior above its mean from which a host stands out
MAX_PRIOR = 1e6  # documents that the prior may weigh, where hosts don't differ

# Rules that count only against documents of a host that fails them habitually.
HOST_RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "repeated_words": "10 * n_repeat_words > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
}
# Far past these limits a document fails by itself. Repeated words have a base
# rule; long words don't count, as scripts without spaces have them in good text.
FAR_RULES = {
    "symbols": "n_symbols > 0.25 * n_words",
    "repeated_lines": "n_dup_lines > 0.6 * n_lines",
    "word_length": "word_chars < 1.5 * n_words",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows of WINDOW words that occur more than once."""

    def covered(positions: Column) -> Column:
        step = lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last"))
        return F.aggregate(positions, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), step)["n"]

    def neighbours(s: Column, key) -> Column:
        """Elements of a sorted array that have a neighbour with the same key."""
        n = F.size(s)
        return F.filter(
            s,
            lambda x, i: F.when(i > 0, key(F.get(s, i - 1)) == key(x)).otherwise(False)
            | F.when(i < n - 1, key(F.get(s, i + 1)) == key(x)).otherwise(False),
        )

    def of_windows(windows: Column) -> Column:
        # Equal windows are found among those that share the upper bits of their
        # hash; plain numbers that also hold the position sort fastest.
        short = lambda h: h.bitwiseAND(F.lit(~POSITION))
        packed = F.sort_array(F.transform(windows, lambda h, i: short(h).bitwiseOR(i.cast("long"))))
        alike = F.transform(let(packed, lambda s: neighbours(s, short)), lambda x: x.bitwiseAND(F.lit(POSITION)).cast("int"))
        alike = F.when(F.size(windows) <= POSITION, alike).otherwise(F.transform(windows, lambda h, i: i))
        placed = F.sort_array(F.transform(alike, lambda i: F.struct(F.get(windows, i).alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: neighbours(s, lambda x: x["h"]))
        repeated = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeated, covered(F.sort_array(F.transform(twice, lambda x: x["i"])))).otherwise(0)

    return let(
        hashes,
        lambda h: let(
            F.transform(
                F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
                lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]),
            ),
            of_windows,
        ),
    )


def _without_space(text: Column) -> Column:
    for c in SPACE_CHARS:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


@beside_other_columns("text")
def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the text measures that the rules use; a null text measures 0.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words inside repeated five-word windows).
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    hashes = F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, SPACE), lambda w: F.xxhash64(w))
    )
    words = let(hashes, lambda h: F.struct(F.size(h).alias("n"), _repeat_words(h).alias("r")))
    lines = let(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
        lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")),
    )
    return (
        docs.withColumns({"_w": words, "_l": lines})
        .withColumns(
            {
                "n_words": F.col("_w.n").cast("long"),
                "word_chars": F.length(_without_space(text)).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_lines": F.col("_l.n").cast("long"),
                "n_dup_lines": (F.col("_l.n") - F.col("_l.d")).cast("long"),
                "n_repeat_words": F.col("_w.r").cast("long"),
            }
        )
        .drop("_w", "_l")
    )


def _priors(hosts: DataFrame) -> dict[str, tuple[float, float]]:
    """Per rule, the failure rate of all documents and the number of documents
    it weighs: the beta distribution with that mean and the variance of the
    hosts' rates, less what their limited numbers of documents add to it."""
    n = F.col("docs")
    row = hosts.agg(
        F.count(n).alias("hosts"),
        F.sum(n).alias("docs"),
        F.sum(n.cast("double") * n).alias("squares"),
        *[F.sum(r).alias(r) for r in HOST_RULES],
        *[F.sum(F.col(r).cast("double") * F.col(r) / n).alias(f"{r}_squares") for r in HOST_RULES],
    ).first()
    out = {}
    for r in HOST_RULES:
        docs = row["docs"] or 1
        mean = (row[r] or 0) / docs
        spread = mean * (1 - mean)
        chance = max(row["hosts"] - 1, 0) / docs  # share of the spread if hosts don't differ
        most = 1 - (row["squares"] or 0.0) / docs**2  # share of it if each host fails always or never
        alike = 0.0
        if spread > 0 and most > chance:
            alike = ((row[f"{r}_squares"] / docs - mean**2) / spread - chance) / (most - chance)
        weight = 1 / alike - 1 if alike > 0 else MAX_PRIOR
        out[r] = (mean, min(max(weight, 1.0), MAX_PRIOR))
    return out


def _habit(mean: float, weight: float) -> float:
    """Shrunk failure rate above which a host fails a rule habitually."""
    return min(HABIT, mean + OUTLIER * math.sqrt(mean * (1 - mean) / (weight + 1)))


@beside_other_columns("source", *MEASURES)
def judge_by_host(measured: DataFrame) -> DataFrame:
    """Judge measured documents, with ``source`` as the host.

    Adds ``base_failed``, ``host_failed`` (names of the rules that
    the host fails habitually), ``far_failed`` (names of the rules that the
    document fails by far) and ``kept``.

    A null host is a host of its own. A host's own number of documents sets how
    far its rates are shrunk; a single host keeps the rates it has. Repeated
    rows count and are judged like any others; an empty table stays empty.
    """
    measured = stored(measured, "measured")
    named = measured.withColumn("_host", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    fails = {r: F.coalesce(F.expr(rule), F.lit(False)) for r, rule in HOST_RULES.items()}
    hosts = named.groupBy("_host").agg(
        F.count(F.lit(1)).alias("docs"), *[F.sum(x.cast("long")).alias(r) for r, x in fails.items()]
    )
    hosts = stored(hosts, "hosts")
    habits = [
        F.when((F.col(r) + mean * weight) / (F.col("docs") + weight) > _habit(mean, weight), F.lit(r))
        for r, (mean, weight) in _priors(hosts).items()
    ]
    verdicts = hosts.select("_host", F.array_compact(F.array(*habits)).alias("host_failed"))
    habitual = F.lit(False)
    for r, x in fails.items():
        habitual = habitual | (x & F.array_contains("host_failed", r))
    return (
        named.join(verdicts, "_host")
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("far_failed", F.array_compact(F.array(*[F.when(F.expr(x), F.lit(r)) for r, x in FAR_RULES.items()])))
        .withColumn("kept", ~F.col("base_failed") & ~habitual & (F.size("far_failed") == 0))
        .select(*measured.columns, "base_failed", "host_failed", "far_failed", "kept")
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    judged = judge_by_host(measure_texts(docs).drop("text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failed",
        "far_failed",
    )
