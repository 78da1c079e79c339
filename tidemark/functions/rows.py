"""Row comparisons and multiset differences, all as JVM-side expressions.

Two comparison modes appear in the flow:

* *ignoring NULLs*: a column differs only when both sides are non-NULL and
  unequal.  This is how ``<>`` behaves in a merge condition, so a change to or
  from NULL goes unnoticed.
* *null-safe*: NULL equals NULL and differs from every value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import shuffle_after_unions


def any_of(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)



def differs_ignoring_nulls(left: dict[str, Column], right: dict[str, Column], cols: list[str]) -> Column:
    """True when some column differs with both sides non-NULL (never NULL)."""
    return any_of([F.coalesce(left[c] != right[c], F.lit(False)) for c in cols])


def differs_null_safe(left: dict[str, Column], right: dict[str, Column], cols: list[str]) -> Column:
    """True when some column differs, NULL against a value counting as a difference."""
    return any_of([~left[c].eqNullSafe(right[c]) for c in cols])



def fields_of(struct: Column, cols: list[str]) -> dict[str, Column]:
    """References to the fields of a struct column."""
    return {c: struct.getField(c) for c in cols}


def row_struct(cols: list[str], prefix: str | None = None) -> Column:
    """A struct of the given columns; comparing two such structs is null-safe per field."""
    return F.struct(*[F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in cols])


def multiset_difference(before: DataFrame, after: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``after`` not matched by an equal row of ``before`` and the reverse.

    Rows are compared on ``cols`` with NULL equal to NULL, and repeats are
    counted: three equal rows before and one after leave two DELETE images.
    Returns ``cols`` plus ``change_action`` ('INSERT' or 'DELETE'), one row per
    image.

    Both sides are tagged and aggregated together, so one shuffle with a
    map-side partial count does the matching; repeated rows collapse before
    they move, however many copies one row has.
    """
    shuffle_after_unions(before.sparkSession)
    tagged = before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    counted = tagged.groupBy(*cols).agg(F.sum("_b").alias("_nb"), F.sum("_a").alias("_na"))
    surplus = counted.filter(F.col("_nb") != F.col("_na")).select(
        *cols,
        F.when(F.col("_na") > F.col("_nb"), F.lit("INSERT")).otherwise(F.lit("DELETE")).alias("change_action"),
        F.abs(F.col("_na") - F.col("_nb")).alias("_n"),
    )
    # One output row per surplus copy.
    return surplus.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n", "_i")


def flag_keys_with_both_actions(images: DataFrame, key: str) -> DataFrame:
    """Adds ``is_update``: true on every image of a key that has both INSERT and DELETE images.

    The per-key flags come from a grouped aggregate (partial on the map side)
    joined back on the key, so a key with very many images is split by the
    skew-join handling of adaptive execution instead of landing in one task.
    """
    action = F.col("change_action")
    flags = images.groupBy(key).agg(
        (F.max((action == "INSERT").cast("int")) + F.max((action == "DELETE").cast("int")) == 2).alias("is_update")
    )
    return images.join(flags, on=key, how="left")
