"""Line deduplication: runs of lines that occurred before are deleted, the first copy stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.ordering import numbered, sorted_parts
from tidemark.sources.tables import materialize, new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Larger tables of ranks are joined by shuffling instead of sent to every executor.
SENT_ROWS = 500_000


def _shortest(words: Column, least: int) -> Column:
    """For every line, how many lines from it on hold ``least`` words; null where the text ends before."""

    def grow(run: Column, more: Column) -> Column:
        full = run["words"] >= least
        return F.struct(
            F.when(full, run["words"]).otherwise(run["words"] + more).alias("words"),
            F.when(full, run["lines"]).otherwise(run["lines"] + 1).alias("lines"),
        )

    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
    # Every line here has a word at least, so that ``least`` lines are enough.
    return F.transform(words, lambda _, i: F.aggregate(F.slice(words, i + 1, least), none, grow, lambda r: F.when(r["words"] >= least, r["lines"])))


def _sent(table: DataFrame) -> DataFrame:
    """A small table is sent to every executor, so that the lines of a frequent key stay where they are."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def ranked_suffixes(lines: DataFrame, deepest: int, path: str) -> DataFrame:
    """Rank the suffixes of all documents by their first 1, 2, 4, ... lines, up to ``deepest``.

    ``lines`` has row, i (the line's place among those of its row) and id.
    Returns row, i and ranks, one for each power of two; a rank is null where
    no other suffix begins with the same lines.  Prefix doubling: a suffix's
    rank by 2k lines is the place, in a distributed sort, of its rank by k
    lines together with that of the suffix k lines further on.  Lines that
    occur once in the whole table end every run, so they are left out.
    """
    shared = lines.groupBy("id").count().filter("count > 1").select("id")
    suffixes = materialize(lines.select("row", "i", F.col("id").alias("rank_0")).join(_sent(shared.withColumnRenamed("id", "rank_0")), "rank_0"), f"{path}/suffixes-0")
    levels = deepest.bit_length()
    for k in range(1, levels):
        rank, half = f"rank_{k - 1}", 1 << (k - 1)
        further = F.max(rank).over(Window.partitionBy("row").orderBy("i").rangeBetween(half, half))
        pairs = materialize(suffixes.withColumn("further", further), f"{path}/pairs-{k}")
        found = pairs.dropna(subset=[rank, "further"]).groupBy(rank, "further").count().filter("count > 1").drop("count")
        found = materialize(numbered(found, f"{path}/order-{k}", F.col(rank), F.col("further")).withColumnRenamed("number", f"rank_{k}"), f"{path}/ranks-{k}")
        suffixes = materialize(pairs.join(_sent(found), [rank, "further"], "left").drop("further"), f"{path}/suffixes-{k}")
    return suffixes.select("row", "i", F.array(*[f"rank_{k}" for k in range(levels)]).alias("ranks"))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines to delete: row and removed (line numbers from 0) of each row of ``docs`` (row, doc_id, text) that has any.

    A document is a sequence of line ids, lines without words left out.  The
    suffixes of all documents stand in one sorted array, in which those that
    share their first lines are neighbours; the number of lines that two
    neighbours share is their longest common prefix.  Where it is as deep as
    ``min_words`` words, they belong to an interval: a run with all its
    copies.  The copy that comes first by (doc_id, row, place) stays.

    Overlapping runs add up to the maximal repeated run, which is looked at
    from each of its lines forwards and backwards so that it is covered to
    both ends.
    """
    path = new_run_dir(docs.sparkSession, "line-dedup")
    lines = F.split("text", "\n", -1)
    counted = F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("id"), F.regexp_count(line, F.lit(WORD)).alias("words")))
    rows = docs.filter("text is not null").select("row", "doc_id", F.filter(counted, lambda x: x["words"] > 0).alias("lines"))
    rows = rows.select("row", "doc_id", F.col("lines.at").alias("at"), F.col("lines.id").alias("ids"), F.col("lines.words").alias("words"))
    rows = materialize(rows, f"{path}/lines")

    enough = F.aggregate("words", F.lit(0), lambda a, b: F.least(a + b, F.lit(min_words))) >= min_words
    backwards = F.transform(_shortest(F.reverse("words"), min_words), lambda m, i: F.struct((F.size("words") - i - m).alias("start"), m.alias("depth")))
    forwards = F.transform(_shortest(F.col("words"), min_words), lambda m, i: F.struct(i.alias("start"), m.alias("depth")))
    runs = F.filter(F.array_distinct(F.concat(forwards, backwards)), lambda r: r["depth"].isNotNull())
    runs = materialize(rows.filter(enough).select("row", "doc_id", F.inline(runs)), f"{path}/runs")
    deepest = runs.agg(F.max("depth")).first()[0] or 1

    suffixes = ranked_suffixes(rows.filter(enough).select("row", F.posexplode("ids").alias("i", "id")), deepest, path)
    # The first ``depth`` lines of a suffix are told by two ranks, of which the second ends where they end.
    level = F.length(F.bin("depth")) - 1
    second = (F.col("start") + F.col("depth") - F.pow(F.lit(2), level)).cast("int")
    runs = runs.withColumns({"level": level, "second": second})
    for name, at in (("one", "start"), ("other", "second")):
        ranks = suffixes.select("row", F.col("i").alias(at), F.col("ranks").alias("found"))
        runs = runs.join(ranks, ["row", at]).withColumn(name, F.get("found", F.col("level"))).drop("found").filter(F.col(name).isNotNull())

    order = ["depth", "one", "other", "doc_id", "row", "start"]
    array = sorted_parts(runs.select(*order), f"{path}/suffix-array", *[F.col(c).asc_nulls_first() for c in order])
    in_part = Window.partitionBy("part").orderBy("line")
    place, prefix = F.struct("doc_id", "row", "start"), F.struct("depth", "one", "other")
    # One row for each sorted stretch: what came last before it.
    ends = array.groupBy("part").agg(F.max_by(prefix, "line").alias("last"), F.min_by(prefix, "line").alias("first"))
    before = ends.select("part", F.lag("last").over(Window.orderBy("part")).alias("prefix_before"))
    array = array.join(F.broadcast(before), "part")
    is_first = ~prefix.eqNullSafe(F.coalesce(F.lag(prefix).over(in_part), F.col("prefix_before")))
    array = materialize(array.withColumn("head", F.when(is_first, place)), f"{path}/intervals")
    heads = array.groupBy("part").agg(F.max_by("head", F.when(F.col("head").isNotNull(), F.col("line"))).alias("head"))
    carried = F.last("head", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    array = array.join(F.broadcast(heads.select("part", carried.alias("head_before"))), "part")
    first = F.coalesce(F.last("head", ignorenulls=True).over(in_part), F.col("head_before"))
    later = array.withColumn("first", first).filter((F.col("row") != F.col("first.row")) | (F.col("start") >= F.col("first.start") + F.col("depth")))

    copies = later.groupBy("row").agg(F.collect_set(F.struct("start", "depth")).alias("runs"))
    removed = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.slice("at", r["start"] + 1, r["depth"]))))
    return materialize(copies.join(rows.select("row", "at"), "row").select("row", removed.alias("removed")), f"{path}/removed")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of line runs of ``min_words`` words or more from all texts.

    Returns record (the row of ``docs`` with all its columns), text (what is
    left, lines joined as before) and removed_lines.  A text of which only
    lines without words are left becomes empty.  Null texts stay null and
    shorter texts stay as they are.  Each row is a document, also where rows
    repeat as a whole, share a doc_id or have none; the latter come first.
    """
    run = new_run_dir(docs.sparkSession, "line-dedup")
    # Written once, so that each row keeps its number.
    rows = materialize(docs.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row")), f"{run}/rows", "zstd")
    runs = repeated_runs(rows.select("row", "record.doc_id", "record.text"), min_words)
    # The runs found have no size bound, so they are never sent to every executor.
    joined = rows.join(runs.hint("merge"), "row", "left")
    lines = F.split("record.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    left = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("record.text")).otherwise(F.when(F.regexp_like(left, F.lit(WORD)), left).otherwise(""))
    return joined.select("record", text.alias("text"), F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"))
