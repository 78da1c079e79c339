"""Mixing sources to target weights, with a cap on how often a source may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize, new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
#: More sources than this are joined by shuffling instead of sent to every executor.
SENT_SOURCES = 5_000
#: Documents in a cell of a source's seeded order, about.  The last documents of a mix are chosen one by one from two cells.
CELL_DOCS = 256
#: Each level of the search for these cells cuts the cell of the level before into 2^8.
LEVEL_BITS = 8


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A document's place in the seeded order, in 0 .. 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def _cell(bits: str) -> Column:
    """The first ``bits`` bits (an expression) of a document's place; the number of its cell."""
    return F.expr(f"CASE WHEN {bits} = 0 THEN 0L ELSE shiftrightunsigned(draw, 63 - {bits}) END")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, in the order of their code points and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to sources (source_size, weight): shares of the total size by weight, none above its cap.

    Water-filling: sources above ``max_epochs`` times their size are clamped
    there, and what they leave raises the level of the others, until no more
    rise above their caps.  Only the level moves between the rounds.
    """
    cap = F.col("source_size") * float(max_epochs)
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / weight if weight else 0.0, None
    while level != before:
        above = F.col("weight") * level > cap
        clamped, free = sources.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        before, level = level, max(level, (total - (clamped or 0)) / free) if free else level
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 11) -> DataFrame:
    """What the mix takes of each source: source, source_size, target, whole, last_draw, end_draw and picked.

    Every document is taken ``whole`` times.  The rest of the target is a
    fraction of one more repetition: the documents that come first in a seeded
    order, up to ``last_draw``, and of those up to ``end_draw`` the ``picked``
    ones, which are those that still fit, one after another.  So a long
    document that does not fit ends nothing.
    """
    run = new_run_dir(docs.sparkSession, "mixing")
    sizes = materialize(docs.select("source", _draw(seed).alias("draw"), word_count("text").alias("size")), f"{run}/sizes")
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), f"{run}/sources")
    targets = fill_targets(cyclic_weights(totals, weights), max_epochs)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(times)).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    bits = F.floor(F.log2(F.greatest(F.col("n") / CELL_DOCS, F.lit(1.0)))).cast("int")
    targets = materialize(targets.select("source", "source_size", "target", "whole", "rest", bits.alias("bits")), f"{run}/targets")

    near = _last_cells(sizes, targets, run)
    docs_there = sizes.alias("s").join(near.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")))
    docs_there = docs_there.select("l.source", "draw", "size", "bits", "cell", "missing").filter(_cell("bits").between(F.col("cell"), F.col("cell") + 1))
    docs_there = docs_there.groupBy("source", "bits", "cell", "missing", "draw").agg(F.sum("size").alias("size"))
    # Two cells of about CELL_DOCS documents each, however large the source is.
    by_source = docs_there.groupBy("source", "bits", "cell", "missing").agg(F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("docs"))
    start = F.struct(F.col("missing").alias("gap"), F.slice("docs", 1, 0).alias("docs"))
    take = lambda acc, doc: F.struct((acc["gap"] - doc["size"]).alias("gap"), F.concat(acc["docs"], F.array(doc)).alias("docs"))
    picks = by_source.withColumn("fit", F.aggregate("docs", start, lambda acc, doc: F.when(doc["size"] <= acc["gap"], take(acc, doc)).otherwise(acc)))
    picks = picks.withColumn("others", F.filter("docs", lambda doc: ~F.array_contains("fit.docs.draw", doc["draw"])))
    # Add another document, or exchange one of the last for it, if that leaves less missing.
    nothing = F.struct(F.lit(None).cast("long").alias("draw"), F.lit(0).cast("long").alias("size"))
    given = F.concat(F.array(nothing), F.slice("fit.docs", F.greatest(F.size("fit.docs") - 15, F.lit(1)), F.lit(16)))
    miss = lambda old, new: F.struct(F.abs(F.col("fit.gap") + old["size"] - new["size"]).alias("miss"), old["draw"].alias("old"), new["draw"].alias("new"))
    picks = picks.withColumn("swap", F.array_min(F.flatten(F.transform(given, lambda old: F.transform("others", lambda new: miss(old, new))))))
    swapped = F.concat(F.filter("fit.docs.draw", lambda draw: ~draw.eqNullSafe(F.col("swap.old"))), F.array("swap.new"))
    picked = F.when(F.col("swap.miss") < F.col("fit.gap"), swapped).otherwise(F.col("fit.docs.draw"))
    last = F.expr("CASE WHEN bits = 0 THEN -1L ELSE shiftleft(cell, 63 - bits) - 1 END")
    picks = picks.select("source", last.alias("last_draw"), F.array_max("docs")["draw"].alias("end_draw"), picked.alias("picked"))
    plan = targets.alias("t").join(picks.alias("p"), F.col("t.source").eqNullSafe(F.col("p.source")), "left")
    none = F.lit(-1).cast("long")
    plan = plan.select("t.source", "source_size", "target", "whole", F.coalesce("last_draw", none).alias("last_draw"), F.coalesce("end_draw", none).alias("end_draw"), "picked")
    return materialize(plan, f"{run}/plan")


def _last_cells(sizes: DataFrame, targets: DataFrame, run: str) -> DataFrame:
    """The cell of each source's seeded order in which its rest runs out: source, bits, cell and what is ``missing`` before it.

    The search goes down level by level, and looks at 2^LEVEL_BITS cells of a
    source at each, so that their number does not grow with the source.
    """
    near = targets.filter("rest > 0").select("source", "bits", F.lit(0).alias("known"), F.lit(0).cast("long").alias("cell"), F.col("rest").alias("missing"))
    deepest = targets.agg(F.max("bits")).first()[0] or 0
    for level in range(max(1, -(-deepest // LEVEL_BITS))):
        inside = sizes.alias("s").join(near.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")))
        inside = inside.select("l.source", "draw", "size", "bits", "known", "cell", "missing").filter(_cell("known") == F.col("cell"))
        inside = inside.withColumn("known", F.least("bits", F.col("known") + LEVEL_BITS)).withColumn("cell", _cell("known"))
        cells = inside.groupBy("source", "bits", "known", "cell", "missing").agg(F.sum("size").alias("cell_size"))
        filled = F.sum("cell_size").over(Window.partitionBy("source").orderBy("cell"))
        cells = cells.withColumn("filled", filled).withColumn("before", F.col("filled") - F.col("cell_size"))
        cells = cells.filter("before < missing AND filled >= missing")
        near = materialize(cells.select("source", "bits", "known", "cell", (F.col("missing") - F.col("before")).alias("missing")), f"{run}/level-{level}")
    return near


def with_repeats(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each row of ``docs``: record (the row with all its columns), mix (its source's plan) and repeats.

    Sources weigh ``weights`` in turn and share the size, in words, of all
    documents; none is taken more than ``max_epochs`` times.  A null source is
    a source like any other, a null text has no words, rows with one doc_id
    and text are taken together, and the same seed takes the same documents.
    """
    plan = mixing_plan(docs, weights, max_epochs, seed)
    if plan.count() <= SENT_SOURCES:
        plan = F.broadcast(plan)
    rows = docs.select(F.struct("*").alias("record"), F.col("source").alias("own_source"), _draw(seed).alias("draw"))
    mixed = rows.join(plan.select(F.struct("*").alias("mix")), F.col("own_source").eqNullSafe(F.col("mix.source")))
    one_by_one = (F.col("draw") <= F.col("mix.end_draw")) & F.coalesce(F.array_contains("mix.picked", F.col("draw")), F.lit(False))
    once_more = (F.col("draw") <= F.col("mix.last_draw")) | one_by_one
    return mixed.select("record", "mix", (F.col("mix.whole") + once_more.cast("long")).alias("repeats"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 11) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``with_repeats`` says."""
    chosen = with_repeats(docs, weights, max_epochs, seed).filter("repeats > 0")
    return chosen.select("record", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).select("record.*")
