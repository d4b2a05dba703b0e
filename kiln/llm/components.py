"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import stored


def _follow(parents: DataFrame) -> DataFrame:
    """Replace each parent by its own parent, where it has one."""
    up = parents.select(F.col("root").alias("_next"), F.col("up").alias("_up"))
    return parents.join(up, F.col("up") == F.col("_next"), "left").select("root", F.coalesce("_up", "up").alias("up"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) for the ends of ``links``.

    ``links`` has two columns of the same ordered type. In each round every
    root that has a smaller neighbour joins it, chains are shortened, and the
    links are drawn anew between the roots, until none is left. The number of
    rounds follows the logarithm of the longest chain; nothing is gathered.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high <> low").distinct()
    links = stored(links, "links")
    nodes = links.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    labels = stored(nodes.withColumn("root", F.col("node")), "labels")
    while not links.isEmpty():
        parents = links.groupBy(F.col("high").alias("root")).agg(F.min("low").alias("up"))
        parents = stored(_follow(_follow(stored(parents, "parents"))), "parents")
        labels = stored(labels.join(parents, "root", "left").select("node", F.coalesce("up", "root").alias("root")), "labels")
        of = lambda end: parents.select(F.col("root").alias(end), F.col("up").alias(f"{end}_up"))
        moved = links.join(of("high"), "high").join(of("low"), "low", "left")
        ends = moved.select(F.col("high_up").alias("x"), F.coalesce("low_up", "low").alias("y")).filter("x <> y")
        links = stored(ends.select(F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low")).distinct(), "links")
    return labels
