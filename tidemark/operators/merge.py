"""Keyed merge of a source into a target, as a warehouse MERGE statement does.

Spark rejects MERGE on plain Parquet tables, so a merge here is a
DataFrame transformation: first the source rows that act on a target row are
found, then the target is joined with these alone, then unmatched source rows
are added.  The result is the whole new table, to be written as a new snapshot.

Clauses are ordered: for a matched target row the first ``when_matched``
clause whose condition holds decides (update or delete); otherwise the row
passes through.  An unmatched source row is inserted by the first
``when_not_matched`` clause whose condition holds.  NULL keys never match.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import differs_ignoring_nulls, differs_null_safe
from tidemark.schema import ATTRIBUTES, CURRENT, KEY, RECORD

Cols = dict[str, Column]


class MergeConflictError(RuntimeError):
    """Several source rows match one target row under the 'error' policy."""


@dataclass
class UpdateClause:
    """WHEN MATCHED [AND condition] THEN UPDATE SET ... (or DELETE)."""

    condition: Callable[[Cols, Cols], Column] | None = None
    set: dict[str, Callable[[Cols, Cols], Column]] = field(default_factory=dict)
    delete: bool = False


@dataclass
class InsertClause:
    """WHEN NOT MATCHED [AND condition] THEN INSERT (...) VALUES (...)."""

    condition: Callable[[Cols], Column] | None = None
    values: dict[str, Callable[[Cols], Column]] = field(default_factory=dict)


def conflicting_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target keys matched by two or more source rows (repeats included)."""
    multi = source.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)
    return multi.join(target.select(*keys).dropna().distinct(), on=keys, how="left_semi")


def _first_true(conditions: list[Column]) -> Column:
    """Number of the first condition that holds, else NULL."""
    return F.coalesce(*[F.when(c, F.lit(i)) for i, c in enumerate(conditions)], F.lit(None).cast("int"))


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    when_matched: list[UpdateClause],
    when_not_matched: list[InsertClause],
    on_conflict: str = "error",
    unique: bool = False,
) -> DataFrame:
    """General keyed merge; returns the new target.

    A source row acts on a target row when their keys match and a matched
    clause holds.  Where several source rows, repeats included, act on one
    target row, ``on_conflict`` 'error' raises :class:`MergeConflictError`,
    and 'any' lets the greatest of them win, so that the pick is repeatable.
    Source rows that match but do nothing never count.

    ``unique`` says that the source is a written table with at most one row
    for each key (see :func:`resolve_matches`).  Then there is no conflict to
    look for, and each table is shuffled once.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    named = [F.col(k).alias(n) for k, n in zip(keys, names)]
    t = target.select(F.struct(*target.columns).alias("t"), *named)
    s = source.select(F.struct(*source.columns).alias("s"), *named)
    tc: Cols = {c: F.col("t")[c] for c in target.columns}
    sc: Cols = {c: F.col("s")[c] for c in source.columns}

    clause = _first_true([F.lit(True) if c.condition is None else c.condition(tc, sc) for c in when_matched])
    if unique:
        kept = t.join(s.dropna(subset=names), on=names, how="left").withColumn("clause", F.when(F.col("s").isNotNull(), clause))
    else:
        # Equal target rows are acted on alike, so each is judged once.
        touched = t.join(s.select(*names), on=names, how="left_semi").distinct()
        acting = touched.join(s, on=names).withColumn("clause", clause).filter(F.col("clause").isNotNull())
        acting = acting.groupBy(*names, F.col("t").alias("acted_on")).agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct("s", "clause")).alias("winner"))
        if on_conflict == "error" and not acting.filter(F.col("rows") > 1).isEmpty():
            raise MergeConflictError(f"several source rows change one target row on {keys}")
        acting = acting.select(*[F.col(n).alias(f"{n}_a") for n in names], "acted_on", "winner.*")
        same = F.col("t").eqNullSafe(F.col("acted_on"))
        for n in names:
            same = same & (F.col(n) == F.col(f"{n}_a"))
        kept = t.join(acting, same, "left")
    for i, c in enumerate(when_matched):
        if c.delete:
            kept = kept.filter(~F.col("clause").eqNullSafe(F.lit(i)))

    def value(column: str) -> Column:
        expr = tc[column]
        for i, c in enumerate(when_matched):
            if column in c.set:
                expr = F.when(F.col("clause") == i, c.set[column](tc, sc)).otherwise(expr)
        return expr.cast(target.schema[column].dataType).alias(column)

    out = kept.select(*[value(c) for c in target.columns])
    if not when_not_matched:
        return out
    clause = _first_true([F.lit(True) if c.condition is None else c.condition(sc) for c in when_not_matched])
    new = s.join(t.select(*names), on=names, how="left_anti")
    if unique:
        # The same source rows as in the join above, which Spark need not shuffle again.
        no_key = reduce(or_, [F.col(n).isNull() for n in names])
        new = s.dropna(subset=names).join(t.select(*names), on=names, how="left_anti").unionByName(s.filter(no_key))
    new = new.withColumn("clause", clause).filter(F.col("clause").isNotNull())

    def inserted(column: str) -> Column:
        parts = [F.when(F.col("clause") == i, c.values[column](sc)) for i, c in enumerate(when_not_matched) if column in c.values]
        return F.coalesce(*parts, F.lit(None)).cast(target.schema[column].dataType).alias(column)

    return out.unionByName(new.select(*[inserted(c) for c in target.columns]))


def scd1_merge(
    current: DataFrame,
    batch: DataFrame,
    key: str = KEY,
    null_safe: bool = False,
    touch: bool = False,
    inserted_at: str = "loaded_at",
) -> DataFrame:
    """Type 1 upsert of one staged batch into the current table.

    A matched row takes the batch's 14 values when some column differs; by
    default a change to or from NULL is not noticed (as ``<>`` in the
    warehouse procedure), with ``null_safe`` it is.  Every unmatched batch
    row, NULL keys included, is inserted with ``update_timestamp`` from the
    ``inserted_at`` column.  ``update_timestamp`` of an updated row stays
    unless ``touch``.  A target row that several batch rows would change raises
    :class:`MergeConflictError` and changes nothing.
    """
    differs = differs_null_safe if null_safe else differs_ignoring_nulls
    update_set = {c: (lambda t, s, c=c: s[c]) for c in ATTRIBUTES}
    if touch:
        update_set["update_timestamp"] = lambda t, s: s[inserted_at]
    insert_values = {c: (lambda s, c=c: s[c]) for c in RECORD}
    insert_values["update_timestamp"] = lambda s: s[inserted_at]
    return merge(
        current.select(*CURRENT, *[c for c in current.columns if c not in CURRENT]),
        batch,
        keys=[key],
        when_matched=[UpdateClause(condition=lambda t, s: differs(t, s, ATTRIBUTES), set=update_set)],
        when_not_matched=[InsertClause(values=insert_values)],
        on_conflict="error",
    )


def resolve_matches(source: DataFrame, keys: list[str], policy: str = "error", order_by: list[str] | None = None) -> DataFrame:
    """Make a merge source safe when several rows share a key.

    ``error`` leaves the source as it is (the merge then fails on a matched
    key); ``any`` and ``latest`` keep one row per non-NULL key: ``latest`` the
    greatest by ``order_by`` (NULL oldest) and then by the whole row, ``any``
    the greatest row, so both picks are repeatable.  Rows with a NULL key
    never match and are all kept.
    """
    if policy == "error":
        return source
    order = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order_by or [])] if policy == "latest" else []
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    # An aggregate, not a window: one key may have any number of rows.
    greatest = F.max(F.struct(*order, F.struct(*source.columns).alias("_row")))["_row"].alias("_row")
    keyed = source.filter(has_key).groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(greatest).select("_row.*")
    return keyed.unionByName(source.filter(~has_key))
