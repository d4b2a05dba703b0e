"""Chatbot intent documents: JSON bodies to Bronze documents and Silver rows.

A document is ``{"intents": [{"tag": str, "patterns": [str], "responses":
[str]}, ...]}``. Bodies are parsed into Spark's ``VARIANT`` type, which keeps
each document whole and lets the flattening inspect value types (a tag that
is not a string becomes null; a non-string array element becomes its JSON
text). Unparsable bodies go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTENT_FIELDS = ("tag", "patterns", "responses")


def parse_documents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Bronze documents with a ``data`` variant, quarantined bodies)."""
    parsed = files.withColumn("data", F.try_parse_json("body"))
    valid = parsed.where(F.col("data").isNotNull()).drop("body")
    invalid = parsed.where(F.col("data").isNull()).select(
        *[c for c in files.columns], F.lit("invalid_json").alias("reason")
    )
    return valid, invalid


def _text(v: Column) -> Column:
    """A variant value as text: strings as decoded, JSON null as null, any
    other value as its JSON text."""
    return (
        F.when(F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def _strings(v: Column, path: str) -> Column:
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.transform(arr, _text)


def flatten_intents(documents: DataFrame) -> DataFrame:
    """One row per element of each document's ``intents`` array, with its
    0-based position, string tag and string arrays (order and repeats kept)."""
    items = documents.select(
        "doc_id", F.posexplode(F.try_variant_get("data", "$.intents", "array<variant>")).alias("intent_pos", "e")
    )
    tag = F.try_variant_get("e", "$.tag", "variant")
    return items.select(
        "doc_id",
        F.col("intent_pos").cast("int").alias("intent_pos"),
        F.when(F.schema_of_variant(tag) == "STRING", F.try_variant_get(tag, "$", "string")).alias("tag"),
        _strings(F.col("e"), "$.patterns").alias("patterns"),
        _strings(F.col("e"), "$.responses").alias("responses"),
    )


def _elements(field: str) -> Column:
    """(field, position, text) structs of one array column; empty if null."""
    return F.transform(
        F.coalesce(F.col(field), F.array().cast("array<string>")),
        lambda x, i: F.struct(F.lit(field).alias("field"), i.alias("elem_pos"), x.alias("text")),
    )


def explode_strings(intents: DataFrame) -> DataFrame:
    """One row per element of ``patterns`` and ``responses`` with its
    position (null arrays give no rows; null elements a null text)."""
    both = F.concat(_elements("patterns"), _elements("responses"))
    return intents.select("doc_id", "intent_pos", "tag", F.inline(both)).select(
        "doc_id", "intent_pos", "tag", "field", F.col("elem_pos").cast("int").alias("elem_pos"), "text"
    )


def intent_documents(intents: DataFrame) -> DataFrame:
    """Nest intents back into one JSON body per document, ordered by
    ``intent_pos``; nulls are written as JSON null, non-ASCII unescaped."""
    item = F.struct(
        F.col("intent_pos").alias("pos"),
        F.struct("tag", "patterns", "responses").alias("intent"),
    )
    grouped = intents.groupBy("doc_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    doc = F.struct(F.transform("items", lambda x: x["intent"]).alias("intents"))
    return grouped.select("doc_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("body"))
