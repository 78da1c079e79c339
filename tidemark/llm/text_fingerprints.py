"""I-Match fingerprints: hashes of the terms that are neither too common nor too rare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize, new_run_dir

#: Characters that part terms.
BETWEEN = r"[\s\p{Punct}]+"
#: Randomised subsets of the lexicon at one density, and the densities: one in so many terms is in a given subset.
SUBSETS = 16
DENSITIES = (16, 64, 256, 1024)
#: A larger lexicon is joined by shuffling instead of sent to every executor.
SENT_TERMS = 5_000_000
#: A text with a smaller share of its terms in the band also gets marks from all its terms.
FEW = 0.25


def terms(text: str) -> Column:
    """Distinct terms of a text, as 64-bit hashes."""
    words = F.array_distinct(F.split(F.lower(text), BETWEEN))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def lexicon(texts: DataFrame, least: float = 0.001, most: float = 0.05) -> DataFrame:
    """Terms (term) whose document frequency lies in the band between the shares ``least`` and ``most``.

    It is one of inverse document frequency, too.  Copies say nothing about
    how common a term is, so only distinct ``texts`` (text) count.  The lower
    end bounds the band whatever the number of documents: there are at most
    1 / ``least`` times as many terms in it as a document has on average.
    """
    rows = texts.select(F.xxhash64("text")).distinct().count()
    found = texts.select("text").distinct().select(F.explode(terms("text")).alias("term")).groupBy("term").count()
    return found.filter(F.col("count").between(least * rows, max(1.0, most * rows))).select("term")


def band_terms(texts: DataFrame, band: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and term for all terms of ``texts`` (keys, text) in the lexicon ``band``."""
    sent = F.broadcast(band) if band.count() <= SENT_TERMS else band
    return texts.select(*keys, F.explode(terms("text")).alias("term")).join(sent, "term")


def fingerprints(found: DataFrame, keys: list[str], first: int = 0) -> DataFrame:
    """``keys``, marks and n_terms of every text that has terms in ``found`` (keys, term).

    A term belongs to at most one of the subsets of each density, and to one
    of the first.  A mark is the number of a subset, counted from ``first``
    densities on, and a 16-bit hash of the text's sorted distinct terms in it.
    Subsets of which the text has no term leave no mark.
    """
    subset = [F.pmod(F.xxhash64(F.lit(i), "term"), F.lit(d)) + i * SUBSETS for i, d in enumerate(DENSITIES)]
    subsets = F.filter(F.array(*[F.when(s < (i + 1) * SUBSETS, s) for i, s in enumerate(subset)]), lambda s: s.isNotNull())
    in_subsets = found.select(*keys, "term", F.explode(subsets).alias("subset"))
    hashed = in_subsets.groupBy(*keys, "subset").agg(F.xxhash64(F.sort_array(F.collect_list("term"))).alias("hash"), F.count("*").alias("n"))
    mark = ((F.col("subset") + first * SUBSETS) * 65536 + F.pmod("hash", F.lit(65536))).cast("int")
    return hashed.groupBy(*keys).agg(F.sort_array(F.collect_list(mark)).alias("marks"), F.sum(F.when(F.col("subset") < SUBSETS, F.col("n"))).alias("n_terms"))


def of_versions(marks: DataFrame) -> DataFrame:
    """One row per doc_id, with marks, n_terms, edited_marks and edited_n_terms, from ``marks`` (doc_id, is_edited, marks, n_terms)."""
    columns = [F.max(F.when(F.col("is_edited") == e, F.col(c))).alias(f"edited_{c}" if e else c) for c in ("marks", "n_terms") for e in (False, True)]
    return marks.groupBy("doc_id").agg(*columns)


def as_string(marks: str, text_hash: str) -> Column:
    """The fingerprint in hex digits, six for each mark; a text without terms is known by its own hash alone."""
    digits = F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m), 6, "0")), "")
    return F.lower(F.when(F.size(marks) > 0, digits).otherwise(F.concat(F.lit("x"), F.hex(text_hash))))


def likeness(one: str, other: str) -> Column:
    """How alike two fingerprints are, from 0 to 1: the largest share of equal marks at any density.

    Dense subsets tell short texts apart, sparse ones long texts.  Where a
    density has few marks, a quarter of its subsets counts as the whole.
    Marks from the band and from all terms are compared with their like.
    """
    equal = F.array_intersect(one, other)
    of = lambda marks, i: F.size(F.filter(marks, lambda m: F.shiftright(m, 20) == i))
    shares = [of(equal, i) / F.greatest(of(F.col(one), i), of(F.col(other), i), F.lit(SUBSETS // 4)) for i in range(2 * len(DENSITIES))]
    return F.greatest(*shares)


def followers(ids: DataFrame) -> DataFrame:
    """Add next_id to ``ids`` (doc_id, distinct): the next larger doc_id, and for the last the first of all."""
    run = new_run_dir(ids.sparkSession, "followers")
    ranges = materialize(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), f"{run}/ranges")
    # One row for each range of ids, so their order may be made in one place.
    heads = ranges.groupBy("range").agg(F.min("doc_id").alias("head"))
    first = heads.agg(F.min("head")).first()[0]
    heads = heads.select("range", F.lead("head", 1, first).over(Window.orderBy("range")).alias("next_head"))
    later = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranges.withColumn("later", later).join(heads, "range").select(*ids.columns, F.coalesce("later", "next_head").alias("next_id"))


def edited_likeness(docs: DataFrame, least: float = 0.001, most: float = 0.05) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and see how near they stay.

    The edited text has its last quarter (rounded down) replaced by as many
    first characters of the next document's text, or all of them; documents
    follow each other by doc_id, and the last is followed by the first.

    Returns one row per doc_id: n_chars, edited_sha256, both fingerprints,
    near_edited and near_next, the likeness to the edited text's and to the
    next document's fingerprint.  Texts known by few terms of the band, such
    as near copies in a group so large that their terms are common, have marks
    from all their terms too.  A null text counts as empty.  Of rows that
    share a doc_id, the one with the longest text counts; rows without a
    doc_id have no place in the order and are left out.  Other columns are
    ignored.
    """
    run = new_run_dir(docs.sparkSession, "text-fingerprints")
    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = materialize(lexicon(texts, least, most), f"{run}/lexicon")
    lengths = texts.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n"))
    order = materialize(followers(lengths), f"{run}/order")

    one_each = texts.groupBy("doc_id").agg(F.max(F.struct(F.char_length("text"), "text"))["text"].alias("text"))
    asked = order.select(F.col("doc_id").alias("asked_by"), F.col("next_id").alias("doc_id"), F.floor(F.col("n") / 4).cast("int").alias("wanted"))
    heads = one_each.join(asked, "doc_id").select(F.col("asked_by").alias("doc_id"), F.left("text", F.col("wanted")).alias("head"))
    n = F.char_length("text")
    edited = F.concat(F.left("text", n - F.floor(n / 4).cast("int")), F.col("head"))
    both = one_each.join(heads, "doc_id").select("doc_id", "text", edited.alias("edited"))
    versions = F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))
    keys = ["doc_id", "is_edited"]
    marks = of_versions(fingerprints(band_terms(both.select("doc_id", F.inline(versions)), band, keys), keys))
    facts = both.select("doc_id", "text", "edited", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.xxhash64("text").alias("hash"), F.xxhash64("edited").alias("edited_hash"))
    # Texts with few terms in the band are kept for a second look.
    few = lambda text, n_terms: F.when(F.coalesce(n_terms, F.lit(0)) < FEW * F.size(terms(text)), F.col(text))
    found = facts.join(marks, "doc_id", "left").withColumns({"text": few("text", "n_terms"), "edited": few("edited", "edited_n_terms")})
    found = materialize(found.drop("n_terms", "edited_n_terms"), f"{run}/in-band")
    second = found.filter("text is not null or edited is not null").select("doc_id", F.inline(versions)).filter("text is not null")
    others = fingerprints(second.select(*keys, F.explode(terms("text")).alias("term")), keys, len(DENSITIES))
    others = materialize(of_versions(others), f"{run}/all-terms")
    none = F.array().cast("array<int>")
    both_marks = [F.concat(F.coalesce(found[c], none), F.coalesce(others[c], none)).alias(c) for c in ("marks", "edited_marks")]
    found = found.join(others, "doc_id", "left").select("doc_id", "n_chars", "edited_sha256", "hash", "edited_hash", *both_marks)
    found = materialize(found, f"{run}/fingerprints")

    following = found.select(F.col("doc_id").alias("next_id"), F.col("marks").alias("next_marks"), F.col("hash").alias("next_hash"))
    compared = found.join(order.select("doc_id", "next_id"), "doc_id").join(following, "next_id")
    near = lambda marks, text_hash: F.when(F.col("hash") == F.col(text_hash), F.lit(1.0)).otherwise(likeness("marks", marks))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_string("marks", "hash").alias("fingerprint"),
        as_string("edited_marks", "edited_hash").alias("edited_fingerprint"),
        near("edited_marks", "edited_hash").alias("near_edited"),
        near("next_marks", "next_hash").alias("near_next"),
    )
