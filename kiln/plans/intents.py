"""Chatbot intent jobs: load, flatten, explode, localize and write back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import nested
from kiln.plans.common import new_version, publish, raw
from kiln.sources import intents


def _documents(spark: SparkSession, root: str, store: bool = False) -> DataFrame:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    docs, invalid = intents.parse_documents(raw(spark, root, "intent_files"))
    if store:
        publish(invalid, "quarantine", "intent_files")
        return publish(docs, "bronze", "intent_documents")
    return docs


def flatten_intents(spark: SparkSession, root: str) -> DataFrame:
    """One Silver row per intent; stores the Bronze documents, the
    quarantine of unparsable bodies and the Silver intents."""
    flat = intents.flatten_intents(_documents(spark, root, store=True))
    return publish(flat, "silver", "intents")


def explode_intent_strings(spark: SparkSession, root: str) -> DataFrame:
    """One row per pattern and response string with its position."""
    return intents.explode_strings(intents.flatten_intents(_documents(spark, root)))


def localize_intents(spark: SparkSession, root: str) -> DataFrame:
    """Intents with every string translated through the phrase lookup;
    stored as the localized intents table."""
    flat = intents.flatten_intents(_documents(spark, root))
    localized = nested.localize(flat, raw(spark, root, "phrase_lookup"))
    return publish(localized, "silver", "intents_localized")


def list_missing_translations(spark: SparkSession, root: str, folder: str = "chatbot/en/") -> DataFrame:
    """Phrases of the documents under ``folder`` that the lookup doesn't translate,
    with their uses and a translation of nearly the same text."""
    docs = _documents(spark, root)
    flat = intents.flatten_intents(docs.where(F.col("path").startswith(folder)))
    missing = nested.missing_phrases(flat, raw(spark, root, "phrase_lookup"))
    return publish(missing, "gold", "missing_translations")


def write_intent_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per source document from the localized intents;
    each document is also written as its own file."""
    flat = intents.flatten_intents(_documents(spark, root))
    localized = nested.localize(flat, raw(spark, root, "phrase_lookup"))
    docs = publish(intents.intent_documents(localized), "gold", "intent_documents")
    (
        docs.repartition("doc_id")
        .select("doc_id", F.col("body").alias("value"))
        .write.partitionBy("doc_id")
        .text(new_version(spark, "export", "intent_documents"))
    )
    return docs
