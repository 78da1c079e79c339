"""A manifest of a dataset as a hash tree: one root stands for all documents, and a short proof ties each document to it.

Each source has a tree of its own, and the roots of these are the leaves of
the last one.  A node is the SHA-256 of up to three nodes below it; all
digests are lowercase hex, also where they are hashed again.

Trees are cut into superblocks of some levels, small enough for one task each.
Going up, every superblock is reduced to its top node, which is a leaf of the
next tier.  Going down, each superblock meets the proof of its top node, so
that its own proofs can be finished there.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.ordering import numbered, sorted_parts
from tidemark.sources.tables import materialize, new_run_dir

FAN = 3
NODE = "tree long, place long, n long, digest string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values' lengths in bytes and their contents, so that no two rows read alike; null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], n: int, height: int) -> list[list[str]]:
    """The nodes of one superblock, level by level, up to its top node.

    ``n`` nodes are in the whole tree.  A lone node still gets a parent for
    each level that the rest of its tree has.
    """
    levels = [nodes]
    for _ in range(height):
        if n == 1:
            break
        last, n = levels[-1], -(-n // FAN)
        levels.append([_digest("".join(last[i : i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def _proofs(levels: list[list[str]], outer: str) -> list[str]:
    """Each lowest node's proof, which continues with ``outer``, that of the top node."""
    proofs = [outer]
    for level in reversed(levels[:-1]):
        below = []
        for i, _ in enumerate(level):
            first = i - i % FAN
            step = "".join(level[first:i]) + "*" + "".join(level[i + 1 : first + FAN])
            below.append(f"{step} {proofs[i // FAN]}".rstrip())
        proofs = below
    return proofs


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf leads to.  A proof has one word for each level: the siblings, with a star in the node's own place."""
    for step in proof.split():
        leaf = _digest(step.replace("*", leaf))
    return leaf


def _block(height: int) -> Column:
    return F.floor(F.col("place") / FAN**height).alias("block")


def _tiers(nodes: DataFrame, path: str, height: int) -> list[DataFrame]:
    """``nodes`` (NODE) and the tiers above them, up to one node for each tree."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        n = int(block["n"].iloc[0])
        node = _levels(block.sort_values("place")["digest"].tolist(), n, height)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "n": [-(-n // FAN**height)], "digest": [node]})

    tiers, most = [nodes], None
    while most is None or most > 1:
        last = tiers[-1].select("tree", "place", "n", "digest")
        tiers.append(materialize(last.groupBy("tree", _block(height)).applyInPandas(top, NODE), f"{path}-{len(tiers)}"))
        most = tiers[-1].agg(F.max("n")).first()[0] or 0
    return tiers


def _descend(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """The proofs of ``nodes`` from those of the superblocks' top nodes, ``outer``: tree, place, proof, subroot and root."""

    def finish(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own, above = own.sort_values("place"), above.iloc[0]
        levels = _levels(own["digest"].tolist(), int(own["n"].iloc[0]), height)
        return own[["tree", "place"]].assign(proof=_proofs(levels, above["proof"]), subroot=above["subroot"], root=above["root"])

    blocks = nodes.select("tree", "place", "n", "digest", _block(height)).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "place")).applyInPandas(finish, "tree long, place long, proof string, subroot string, root string")


def manifest(leaves: DataFrame, height: int = 8) -> DataFrame:
    """Build the trees over ``leaves`` (source, doc_id, leaf, shown) and prove every leaf.

    Within a source, leaves stand in the order of doc_id; sources are ordered
    by their bytes; null comes first in both, and rows that share a doc_id are
    ordered by leaf.  ``shown`` is the digest of the row as somebody else has
    it; it is checked against the tree.

    Returns one row per leaf: doc_id, leaf, subroot (of its source), root (of
    all), proof (see ``fold``) and folded_root, to which ``shown`` leads: it
    equals the root only if the row is unchanged.  A superblock has 3 to the
    power of ``height`` leaves.
    """
    run = new_run_dir(leaves.sparkSession, "merkle")
    leaves = materialize(leaves.select("source", "doc_id", "leaf", F.when(F.col("shown") != F.col("leaf"), F.col("shown")).alias("shown")), f"{run}/leaves", "zstd")
    parts = sorted_parts(leaves, f"{run}/sorted", F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"))
    # One row for each sorted stretch and each source in it.
    spans = parts.groupBy("part", "source").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    of_source = Window.partitionBy("source")
    spans = spans.select(
        F.col("part").alias("in_part"),
        F.col("source").alias("in_source"),
        F.min("first").over(of_source).alias("tree"),
        F.sum("n").over(of_source).alias("n"),
        (F.sum("n").over(of_source.orderBy("part")) - F.col("n") - F.col("first")).alias("before"),
    )
    spans = materialize(spans, f"{run}/spans")
    placed = parts.join(spans, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("in_source")))
    placed = placed.select("tree", (F.col("line") + F.col("before")).alias("place"), "n", F.col("leaf").alias("digest"), "shown", "doc_id")

    tiers = _tiers(placed, f"{run}/nodes", height)
    # The sources' trees are named by numbers that rise in the order of the sources.
    subroots = numbered(tiers[-1].select("tree", F.col("digest")), f"{run}/subroots", F.col("tree"))
    n_sources = subroots.count()
    top = materialize(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("number").alias("place"), F.lit(n_sources).cast("long").alias("n"), "digest", F.col("tree").alias("source_tree")), f"{run}/top")
    top_tiers = _tiers(top, f"{run}/top-nodes", height)
    outer = top_tiers[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for i, tier in reversed([*enumerate(top_tiers[:-1])]):
        outer = materialize(_descend(tier, outer, height), f"{run}/top-proofs-{i}")
    zero = F.lit(0).cast("long")
    outer = top.join(outer.select("place", "proof", "root"), "place").select(F.col("source_tree").alias("tree"), zero.alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    for i, tier in reversed([*enumerate(tiers[1:-1], 1)]):
        outer = materialize(_descend(tier, outer, height), f"{run}/proofs-{i}")

    def prove(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own, above = own.sort_values("place"), above.iloc[0]
        levels = _levels(own["digest"].tolist(), int(own["n"].iloc[0]), height)
        proofs = _proofs(levels, above["proof"])
        shown = own["shown"].where(own["shown"].notna(), own["digest"])
        folded = [fold(leaf, proof) for leaf, proof in zip(shown, proofs)]
        return pd.DataFrame({"doc_id": own["doc_id"], "leaf": own["digest"], "subroot": above["subroot"], "root": above["root"], "proof": proofs, "folded_root": folded})

    kind = leaves.schema["doc_id"].dataType.simpleString()
    blocks = placed.withColumn("block", _block(height)).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "place")).applyInPandas(prove, f"doc_id {kind}, leaf string, subroot string, root string, proof string, folded_root string")
