"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize, new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every node in ``links`` (a, b: both long, never null).

    In each round every node moves onto that neighbour, or itself, which comes
    first in an order drawn anew, and links between nodes that have met
    vanish.  The number of nodes falls by a constant share a round, so long
    chains take few rounds too.  Neighbours are only ever aggregated, never
    gathered, and each round's tables are written to the shared folder.

    Returns node and root; two nodes have the same root if links join them.
    """
    run = new_run_dir(links.sparkSession, "components")
    links = materialize(links.filter("a <> b").distinct(), f"{run}/links-0")
    roots, round_no = None, 0
    while not links.isEmpty():
        round_no += 1
        both = links.union(links.select("b", "a"))
        order = F.struct(F.xxhash64(F.lit(round_no), "b").alias("rank"), F.col("b").alias("id"))
        own = F.struct(F.xxhash64(F.lit(round_no), "a").alias("rank"), F.col("a").alias("id"))
        moves = both.groupBy("a").agg(F.min(order).alias("next")).select(F.col("a").alias("node"), F.least("next", own)["id"].alias("root"))
        moves = materialize(moves, f"{run}/moves-{round_no}")
        to_a, to_b = (moves.select(F.col("node").alias(x), F.col("root").alias(f"{x}2")) for x in "ab")
        moved = links.join(to_a, "a").join(to_b, "b").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
        links = materialize(moved.filter("a <> b").distinct(), f"{run}/links-{round_no}")
        if roots is None:
            roots = moves
        else:
            onward = moves.select(F.col("node").alias("root"), F.col("root").alias("root2"))
            roots = materialize(roots.join(onward, "root", "left").select("node", F.coalesce("root2", "root").alias("root")), f"{run}/roots-{round_no}")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
