"""Localizing nested string arrays through a lookup table.

Every string of ``tag``, ``patterns`` and ``responses`` is exploded with its
position, joined once to the lookup (exact text match), and regrouped by
intent in position order. Null stays null, empty arrays stay empty, and
strings absent from the lookup pass through unchanged. The join lets Spark
broadcast a small lookup after measuring it, or shuffle a large one; a
string repeated very often is handled by the adaptive skew-join split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def localize(intents: DataFrame, lookup: DataFrame, source: str = "source_text", target: str = "target_text") -> DataFrame:
    """``intents`` with every string replaced by its lookup target."""
    empty = F.array().cast("array<string>")

    def elems(field: str):
        return F.transform(
            F.coalesce(F.col(field), empty),
            lambda x, i: F.struct(F.lit(field).alias("field"), i.alias("pos"), x.alias("text")),
        )

    tag_row = F.array(F.struct(F.lit("tag").alias("field"), F.lit(0).alias("pos"), F.col("tag").alias("text")))
    strings = intents.select(
        "doc_id",
        "intent_pos",
        F.col("patterns").isNull().alias("p_null"),
        F.col("responses").isNull().alias("r_null"),
        F.inline(F.concat(tag_row, elems("patterns"), elems("responses"))),
    )
    table = lookup.select(F.col(source).alias("_src"), F.col(target).alias("_dst"))
    translated = strings.join(table, strings["text"] == table["_src"], "left").select(
        "doc_id",
        "intent_pos",
        "p_null",
        "r_null",
        "field",
        "pos",
        F.when(F.col("_src").isNotNull(), F.col("_dst")).otherwise(F.col("text")).alias("text"),
    )

    def rebuilt(field: str):
        items = F.sort_array(F.collect_list(F.when(F.col("field") == field, F.struct("pos", "text"))))
        return F.transform(items, lambda x: x["text"])

    grouped = translated.groupBy("doc_id", "intent_pos").agg(
        F.max(F.when(F.col("field") == "tag", F.col("text"))).alias("tag"),
        F.max("p_null").alias("p_null"),
        F.max("r_null").alias("r_null"),
        rebuilt("patterns").alias("patterns"),
        rebuilt("responses").alias("responses"),
    )
    return grouped.select(
        "doc_id",
        "intent_pos",
        "tag",
        F.when(~F.col("p_null"), F.col("patterns")).alias("patterns"),
        F.when(~F.col("r_null"), F.col("responses")).alias("responses"),
    )


def _loose(text: Column) -> Column:
    """``text`` in lower case (A to Z only), with single spaces between its words."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_replace(F.btrim(text, F.lit(" \t\r\n")), r"[ \t\r\n]+", " ")
    return F.translate(words, upper, upper.lower())


def missing_phrases(intents: DataFrame, lookup: DataFrame, source: str = "source_text", target: str = "target_text") -> DataFrame:
    """Strings of ``intents`` that equal no lookup source, with the number of their
    uses and documents.

    ``suggested_text`` is the target of a source that differs only in the case of A
    to Z or in white space; of several, that of the least source. Blank strings are no
    phrases.
    """
    texts = F.concat(F.array("tag"), *[F.coalesce(F.col(c), F.array().cast("array<string>")) for c in ("patterns", "responses")])
    per_document = (
        intents.select("doc_id", F.explode(texts).alias("phrase"))
        .where(_loose(F.col("phrase")) != "")
        .groupBy("phrase", "doc_id")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    phrases = per_document.groupBy("phrase").agg(F.sum("uses").alias("use_count"), F.count(F.lit(1)).alias("document_count"))
    untranslated = phrases.join(lookup.select(F.col(source).alias("phrase")), "phrase", "left_anti")
    near = lookup.groupBy(_loose(F.col(source)).alias("_loose")).agg(F.min(F.struct(source, target))[target].alias("suggested_text"))
    return untranslated.join(near, _loose(F.col("phrase")) == F.col("_loose"), "left").drop("_loose")
