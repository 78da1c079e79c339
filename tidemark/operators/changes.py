"""Change capture: what a table stream on the current table reports.

* :func:`table_changes` diffs two snapshots into INSERT and DELETE row images.
* :func:`net_changes` nets a change log after a consumer's offset into at most
  one DELETE (the key's first old image) and one INSERT (its last new image).
* :func:`label_changes` adds the history task's labels to change rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import (
    differs_null_safe,
    fields_of,
    flag_keys_with_both_actions,
    multiset_difference,
    row_struct,
)
from tidemark.schema import IMAGE, KEY, RECORD


def table_changes(before: DataFrame, after: DataFrame, cols: list[str] = RECORD, key: str = KEY) -> DataFrame:
    """Row images that turn ``before`` into ``after``, as a table stream shows them.

    Rows with a NULL key are ignored.  Per key, rows are matched as multisets
    on ``cols`` (NULL equal to NULL); unmatched ``after`` rows are INSERT
    images, unmatched ``before`` rows DELETE images, and ``is_update`` marks
    every image of a key that has both kinds.
    """
    b = before.filter(F.col(key).isNotNull()).select(*cols)
    a = after.filter(F.col(key).isNotNull()).select(*cols)
    images = flag_keys_with_both_actions(multiset_difference(b, a, cols), key)
    return images.select(*cols, "change_action", F.coalesce("is_update", F.lit(False)).alias("is_update"))


def net_change_per_key(log: DataFrame, image_cols: list[str] = IMAGE, key: str = KEY) -> DataFrame:
    """One row per non-NULL key: the old image of its first commit and the new image of its last.

    ``before`` is the DELETE image in the key's earliest commit (NULL when
    that commit only inserted); ``after`` is the INSERT image in its latest
    commit (NULL when that commit only deleted).  So an insert followed by
    updates nets to one insert, and an update followed by a delete to one
    delete of the original.  ``unchanged``: both present and equal (NULL
    equal to NULL), or neither present (inserted and deleted again).

    Ordering rows by (commit, DELETE before INSERT, image), the first row is
    the earliest commit's DELETE if it has one, and the last row the latest
    commit's INSERT if it has one; repeated or conflicting images within a
    commit resolve to the smallest old and the largest new image.  Both
    picks are ``min_by``/``max_by`` aggregates, which combine partially
    before the shuffle.
    """
    image = row_struct(image_cols)
    is_insert = (F.col("change_action") == "INSERT").cast("int")
    order = F.struct(F.col("change_version"), is_insert, image)
    tagged = F.struct(F.col("change_action").alias("action"), image.alias("image"))
    per_key = (
        log.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(tagged, order).alias("_first"), F.max_by(tagged, order).alias("_last"))
        .select(
            key,
            F.when(F.col("_first.action") == "DELETE", F.col("_first.image")).alias("before"),
            F.when(F.col("_last.action") == "INSERT", F.col("_last.image")).alias("after"),
        )
    )
    same = ~differs_null_safe(fields_of(F.col("before"), image_cols), fields_of(F.col("after"), image_cols), image_cols)
    neither = F.col("before").isNull() & F.col("after").isNull()
    both_equal = F.col("before").isNotNull() & F.col("after").isNotNull() & same
    return per_key.withColumn("unchanged", neither | both_equal)


def net_changes(log: DataFrame, offset: int | None = None, image_cols: list[str] = IMAGE, key: str = KEY) -> DataFrame:
    """Net change per key since ``offset`` (exclusive); ``None`` means from the start.

    Reading does not move any offset.  Output: ``change_action``,
    ``is_update`` and the image columns, one row per image.
    """
    if offset is not None:
        log = log.filter(F.col("change_version") > F.lit(offset))
    per_key = net_change_per_key(log, image_cols, key).filter(~F.col("unchanged"))
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    images = F.filter(
        F.array(
            F.struct(F.lit("DELETE").alias("change_action"), F.col("before").alias("image")),
            F.struct(F.lit("INSERT").alias("change_action"), F.col("after").alias("image")),
        ),
        lambda x: x["image"].isNotNull(),
    )
    exploded = per_key.select(both.alias("is_update"), F.explode(images).alias("_c"))
    return exploded.select(
        *[F.col("_c.image").getField(c).alias(c) for c in image_cols],
        F.col("_c.change_action").alias("change_action"),
        F.col("is_update"),
    )


def label_changes(changes: DataFrame, as_of: dt.datetime | Column, mark_updates: bool = False) -> DataFrame:
    """The history task's change view: adds ``dml_type``, ``start_time``, ``end_time``, ``is_current``.

    INSERT gives 'I' and DELETE 'D', so an update shows as D plus I.  With
    ``mark_updates`` the old image of an update is labelled 'U' instead.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    action = F.col("change_action")
    dml = F.when(action == "INSERT", F.lit("I"))
    if mark_updates:
        dml = dml.when((action == "DELETE") & F.col("is_update"), F.lit("U"))
    dml = dml.when(action == "DELETE", F.lit("D")).otherwise(F.lit("U"))
    return changes.withColumns(
        {
            "dml_type": dml,
            "start_time": as_of_col,
            "end_time": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
        }
    )


def change_feed_summary(log: DataFrame, key: str = KEY) -> DataFrame:
    """Per commit: its time, plain inserts and deletes, updates, and distinct keys."""
    action, upd = F.col("change_action"), F.col("is_update")
    return log.groupBy("change_version").agg(
        F.min("changed_at").alias("changed_at"),
        F.count(F.when((action == "INSERT") & ~upd, 1)).alias("inserts"),
        F.count(F.when((action == "DELETE") & ~upd, 1)).alias("deletes"),
        F.count(F.when((action == "INSERT") & upd, 1)).alias("updates"),
        F.countDistinct(key).alias("keys"),
    )


def change_backlog(log: DataFrame, offset: int | None, as_of: dt.datetime | Column, key: str = KEY) -> DataFrame:
    """How far a consumer at ``offset`` lags: one row of counts and ages."""
    if offset is not None:
        log = log.filter(F.col("change_version") > F.lit(offset))
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    agg = log.agg(
        F.count(F.lit(1)).alias("pending_rows"),
        F.countDistinct("change_version").alias("pending_commits"),
        F.countDistinct(key).alias("pending_keys"),
        F.min("changed_at").alias("oldest_change"),
        F.max("changed_at").alias("newest_change"),
    )
    # Whole seconds between two zone-less timestamps, with no time zone involved.
    age = F.timestamp_diff("SECOND", F.col("oldest_change"), as_of_col).cast("bigint")
    return agg.withColumn("age_seconds", age)
