"""The corpus pipeline: from raw documents to shards of a training mix.

Each stage takes what its predecessor kept. ``run`` stores every stage's result
in the cluster's shared folder before the next one starts.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from kiln.llm.common import beside_other_columns, stored
from kiln.llm.decontaminate import contamination, find_test_items
from kiln.llm.mixing import mix_sources, mixed_texts, weigh_by_rank
from kiln.llm.quality import judge_by_host, measure_texts
from kiln.llm.sharding import histogram_sort
from kiln.llm.simhash import near_duplicates, with_fingerprint
from kiln.sources.tables import read_table

N_SHARDS = 16


def stage(function):
    """A stage that leaves columns which it doesn't know as they are."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = beside_other_columns("doc_id", "text", "source", "n_chars")
        return own(lambda table: function(spark, table, sf_dir))(docs)

    return run_stage


@stage
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_by_host(measure_texts(docs)).filter("kept").select(*docs.columns)


@stage
def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates(with_fingerprint(docs)).filter("first").select(*docs.columns)


@stage
def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_test_items(docs, read_table(spark, sf_dir, "benchmark"))
    return contamination(found).filter("NOT contaminated").select(*docs.columns)


@stage
def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the mix; repeated texts are repeated rows."""
    return mixed_texts(mix_sources(docs, weigh_by_rank, share=1.5, repeats=2), docs.columns)


@stage
def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and its position there."""
    return histogram_sort(docs, N_SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicate_removal", near_duplicate_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table; returns the sharded mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stored(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
