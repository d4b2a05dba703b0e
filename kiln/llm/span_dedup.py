"""Removing passages that occur before: repeated runs of sentences.

From every sentence on, a run grows until it is long enough to be a passage rather
than a stock phrase. All runs are hashed and joined. Where a run occurs more than
once, its sentences are removed from every occurrence but the first, in order of
document id and position. A long sentence is a run of its own, and so is a whole
text that is shorter than a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import SPACE_CHARS, beside_other_columns, let, stored, word_count
from kiln.sources.tables import read_table

SPAN = 2
SPAN_CHARS = 150  # a run of several sentences holds so many characters,
MOST_SENTENCES = 8  # or so many sentences
LONG_WORDS = 50  # a sentence of so many words is a passage by itself
# Runs with more than this share of all rows are few enough to be broadcast.
HOT_SHARE = 0.001
MARKS = ".!?\n\u3002\uff01\uff1f"

# A sentence with the marks and line ends that close it; the pieces of a text
# put together give the text.
SENTENCE = r"[^.!?\n\x{3002}\x{FF01}\x{FF1F}]++[.!?\n\x{3002}\x{FF01}\x{FF1F}]*+|[.!?\n\x{3002}\x{FF01}\x{FF1F}]++"


def sentences(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0))


def _spans(text: Column, span: int, chars: int) -> Column:
    """Hash and place (first and last piece) of the run that starts at each sentence,
    of the last run of the text, of each long sentence, and of a whole text that is
    no longer than a run. A run has ``span`` sentences or more and ``chars`` characters,
    unless it has MOST_SENTENCES.

    Pieces without anything but marks and space belong to the sentence before.
    """
    plain = lambda s: F.btrim(s, F.lit(SPACE_CHARS))
    # Few sentences have enough characters for so many words, so few are counted.
    long = lambda s: F.when(F.length(s) >= 2 * LONG_WORDS - 1, word_count(s) >= LONG_WORDS).otherwise(False)
    pieces = F.transform(
        sentences(text),
        lambda s, i: F.when(
            F.btrim(s, F.lit(SPACE_CHARS + MARKS)) != "", F.struct(F.xxhash64(plain(s)).alias("h"), i.alias("at"), long(s).alias("long"), F.length(plain(s)).alias("chars"))
        ),
    )

    most = max(span, MOST_SENTENCES)

    def grown(s: Column) -> Column:
        """Hash and length of the shortest run at the start of ``s``."""
        enough = lambda a: (a["n"] >= span) & ((a["chars"] >= chars) | (a["n"] == most))
        step = lambda n, c, h: F.struct(n.cast("int").alias("n"), c.cast("long").alias("chars"), h.alias("h"))
        run = F.aggregate(
            s,
            step(F.lit(0), F.lit(0), F.lit(0).cast("long")),
            lambda a, x: F.when(enough(a), a).otherwise(step(a["n"] + 1, a["chars"] + x["chars"], F.xxhash64(a["h"], x["h"]))),
        )
        return let(run, lambda a: F.when(enough(a), a))

    def runs(all_pieces: Column) -> Column:
        end = F.size(all_pieces) - 1

        def of_sentences(s: Column) -> Column:
            start = lambda x, i: F.when(i == 0, 0).otherwise(x["at"])
            last = lambda i: F.coalesce(F.get(s, i + 1)["at"] - 1, end)
            run = lambda h, at, to: F.struct(h.alias("h"), at.cast("int").alias("at"), to.cast("int").alias("to"))
            found = lambda runs: F.filter(runs, lambda x: x.isNotNull())
            forward = F.transform(
                s,
                lambda x, i: let(
                    grown(F.slice(s, i + 1, F.lit(most))), lambda r: F.when(r.isNotNull(), run(r["h"], start(x, i), last(i + r["n"] - 1)))
                ),
            )
            # The sentences after the last run that fits are covered from the end.
            ending = let(
                grown(F.reverse(F.slice(s, F.greatest(F.size(s) - (most - 1), F.lit(1)), F.lit(most)))),
                lambda r: let(
                    F.size(s) - r["n"], lambda i: F.when(r.isNotNull(), run(F.xxhash64(F.lit("end"), r["h"]), start(F.get(s, i), i), end))
                ),
            )
            several = found(F.concat(forward, F.array(ending)))
            single = F.filter(
                F.transform(s, lambda x, i: F.when(x["long"], run(F.xxhash64(x["h"]), start(x, i), last(i)))), lambda x: x.isNotNull()
            )
            whole = F.array(run(F.xxhash64(F.lit("whole"), F.transform(s, lambda x: x["h"])), F.lit(0), end))
            return let(several, lambda some: F.concat(F.when((F.size(some) == 0) & (F.size(s) > 0), whole).otherwise(some), single))

        return let(F.array_compact(all_pieces), of_sentences)

    return let(pieces, runs)


@beside_other_columns("doc_id", "text")
def drop_repeated_spans(docs: DataFrame, span: int = SPAN, chars: int = SPAN_CHARS) -> DataFrame:
    """Remove sentences covered by a repeated run of at least ``span`` sentences and
    ``chars`` characters or by a repeated long sentence, except at the first occurrence.

    ``docs`` has doc_id and text. Adds ``n_sentences`` and ``n_removed``;
    ``text`` keeps the rest. White space around a sentence doesn't count.
    Null and blank texts stay as they are; a later copy of a whole text becomes
    empty, however short the text is. Repeated rows with
    one id and text count as one document and both keep what it keeps.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    place = F.struct("doc_id", "_text", "at").alias("place")
    spans = keyed.select("doc_id", "_text", F.explode(_spans(F.col("text"), span, chars)).alias("s"))
    spans = stored(spans.select("s.h", "doc_id", "_text", "s.at", "s.to"), "spans")
    repeated = spans.groupBy("h").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
    repeated = stored(repeated.filter("first <> last").select("h", "first", "n"), "repeated-spans")
    hot = F.col("n") > HOT_SHARE * spans.count()
    common, others = F.broadcast(repeated.filter(hot).drop("n")), repeated.filter(~hot).drop("n")
    later = (
        spans.join(common, "h")
        .unionByName(spans.join(common, "h", "left_anti").join(others, "h"))
        .filter(~place.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "_text")
        .agg(F.sort_array(F.collect_set(F.struct("at", "to"))).alias("_runs"))  # no more than the document has sentences
        .withColumnRenamed("doc_id", "_id")
        .withColumnRenamed("_text", "_key")
    )
    joined = keyed.join(later, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left")
    # Runs may overlap; their sentences are taken in order, once each.
    kept = let(
        sentences(F.col("text")),
        lambda s: let(
            F.array_distinct(F.flatten(F.transform("_runs", lambda r: F.sequence(r["at"], r["to"])))),
            lambda gone: F.struct(
                F.size(s).alias("n"),
                F.size(gone).alias("removed"),
                F.aggregate(
                    F.concat(gone, F.array(F.size(s))),
                    F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("parts")),
                    lambda a, g: F.struct(
                        (g + 1).alias("next"),
                        F.when(g > a["next"], F.concat(a["parts"], F.slice(s, a["next"] + 1, g - a["next"])))
                        .otherwise(a["parts"])
                        .alias("parts"),
                    ),
                    lambda a: F.array_join(a["parts"], ""),
                ).alias("text"),
            ),
        ),
    )
    return (
        joined.withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
        .withColumns(
            {
                "n_sentences": F.coalesce("_kept.n", F.size(sentences(F.col("text")))),
                "n_removed": F.coalesce("_kept.removed", F.lit(0)),
                "text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.col("_kept.text")),
            }
        )
        .select(*docs.columns, "n_sentences", "n_removed")
    )


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return drop_repeated_spans(read_table(spark, root, "documents").select("doc_id", "text"))
