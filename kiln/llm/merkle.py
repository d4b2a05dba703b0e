"""A manifest of a dataset as a Merkle tree: one digest stands for all rows, and
each row carries the proof that it belongs to that digest.

Rows are leaves, numbered within their group. A pass spreads the children of
each parent into slot columns by conditional aggregates. Joining the columns of
a run and hashing them gives the parent; leaving out a node's own column gives
its siblings. Each pass folds several levels and leaves one row per block of
nodes, so tables shrink quickly and only the first passes move much. Proofs are
then handed down from the roots, block by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import stored
from kiln.operators.keys import index_rows

FANOUT = 2
LEVELS = 3  # tree levels folded by one pass

PROOF = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a record: each value as its UTF-8 length, a colon and its text;
    ``-`` for null. Different records never join to the same text."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, values))


def _fold(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per block of ``fanout ** LEVELS`` nodes: the node above them and,
    for each slot, its siblings on the way there.

    ``nodes`` has tree, pos, node and n (the tree's nodes). A tree that comes down
    to one node within the block stops there.
    """
    width = fanout**LEVELS
    slot = F.pmod("pos", F.lit(width))
    wide = nodes.groupBy("tree", F.expr(f"pos div {width}").alias("block")).agg(
        F.max("n").alias("n"), *[F.max(F.when(slot == s, F.col("node"))).alias(f"c0_{s}") for s in range(width)]
    )
    joined = lambda cols: F.concat(F.lit(""), *[F.coalesce(c, F.lit("")) for c in cols])
    for level in range(LEVELS):
        children = [F.col(f"c{level}_{s}") for s in range(width // fanout**level)]
        runs = [children[i : i + fanout] for i in range(0, len(children), fanout)]
        wide = wide.withColumns({f"c{level + 1}_{i}": F.when(run[0].isNotNull(), digest(joined(run))) for i, run in enumerate(runs)})
    up = sum((F.col("n") > fanout**level).cast("int") for level in range(LEVELS))

    def siblings(s: int, level: int) -> Column:
        own = s // fanout**level
        first = own - own % fanout
        column = lambda i: F.col(f"c{level}_{i}")
        left, right = map(column, range(first, own)), map(column, range(own + 1, first + fanout))
        return F.struct(joined(left).alias("left"), joined(right).alias("right"))

    paths = F.array(*[F.slice(F.array(*[siblings(s, level) for level in range(LEVELS)]), F.lit(1), up) for s in range(width)])
    tops = F.array(*[F.col(f"c{level}_0") for level in range(LEVELS + 1)])
    return wide.select("tree", "block", F.get(tops, up).alias("node"), F.expr(f"(n + {width - 1}) div {width}").alias("n"), paths.alias("paths"))


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all passes, lowest first, and the roots (tree, root)."""
    passes = []
    while True:
        passes.append(stored(_fold(nodes, fanout), "merkle"))
        nodes = passes[-1].select("tree", F.col("block").alias("pos"), "node", "n")
        if passes[-1].filter("n > 1").isEmpty():
            return passes, nodes.select("tree", F.col("node").alias("root"))


def _hand_down(passes: list[DataFrame], proofs: DataFrame, fanout: int) -> DataFrame:
    """The lowest blocks with ``above``, the proof of the node above the block.
    ``proofs`` (tree, above) has that of the roots."""
    width = fanout**LEVELS
    lower = passes[-1].join(proofs, "tree")
    for blocks in reversed(passes[:-1]):
        upper = lower.select(
            "tree", F.col("block").alias("_up"), F.col("paths").alias("_paths"), F.col("above").alias("_above")
        )
        lower = (
            blocks.withColumn("_up", F.expr(f"block div {width}"))
            .join(upper, ["tree", "_up"])
            .withColumn("above", F.concat(F.get("_paths", F.pmod("block", F.lit(width)).cast("int")), "_above"))
            .drop("_up", "_paths", "_above")
        )
    return lower


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their position ``pos`` in their tree, and the tree's rows ``n``."""
    placed = index_rows(rows, ["tree", *order])
    trees = stored(placed.groupBy("tree").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("n")), "trees")
    placed = placed.join(trees, "tree").withColumn("pos", F.col("_pos") - F.col("_first"))
    return placed.drop("_pos", "_total", "_first")


def merkle_proofs(leaves: DataFrame, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves``, which has ``leaf`` (a
    digest), ``group`` and ``order``.

    Each group is a tree of its own over its leaves in ascending ``order`` (ties by
    leaf). While a tree has several nodes, every ``fanout`` neighbours become the
    digest of their joined digests; the last run may be shorter, down to one node.
    The subroots, by group in byte order with null first, are the leaves of the
    tree that ends in ``root``. A lone leaf is its own root.

    ``proof`` lists, level by level up to the root, the joined siblings left and
    right of the node; :func:`fold_proof` recomputes the root from it. Rows with a
    null ``order`` come first. Repeated rows are leaves each. An empty table stays
    empty. All other columns stay as they are.
    """
    others = [c for c in leaves.columns if c not in (group, order, "leaf")]
    width = fanout**LEVELS
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("key"),
        "leaf",
        F.struct(F.col(group).alias("group"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("row"),
    )
    rows = _numbered(stored(rows, "leaves"), ["key", "leaf"])
    passes, roots = _climb(rows.select("tree", "pos", F.col("leaf").alias("node"), "n"), fanout)

    groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("subroot"))
    groups = _numbered(groups, ["name"])
    upper, top = _climb(groups.select("tree", "pos", F.col("subroot").alias("node"), "n"), fanout)
    in_block = lambda table: table.withColumns({"block": F.expr(f"pos div {width}"), "slot": F.pmod("pos", F.lit(width)).cast("int")})
    proof = F.concat(F.get("paths", F.col("slot")), "above")
    top_proof = top.select("tree", F.array().cast(PROOF).alias("above"))
    of_groups = (
        in_block(groups)
        .join(_hand_down(upper, top_proof, fanout).drop("n", "node"), ["tree", "block"])
        .join(top, "tree")
        .select(F.col("name").alias("tree"), "subroot", "root", proof.alias("above"))
    )
    of_groups = stored(of_groups, "subroots")

    blocks = _hand_down(passes, of_groups.select("tree", "above"), fanout).drop("n", "node")
    found = in_block(rows).join(blocks, ["tree", "block"]).join(of_groups.select("tree", "subroot", "root"), "tree")
    source = {group: "row.group", order: "key", "leaf": "leaf"} | {c: f"row.c{i}" for i, c in enumerate(others)}
    return found.select(*[F.col(source[c]).alias(c) for c in leaves.columns], "subroot", "root", proof.alias("proof"))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, level by level, left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""))
