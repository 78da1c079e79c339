"""Type 2 history: versions of each transaction with the period they were valid.

A history row is the record plus ``start_time``, ``end_time`` (NULL while
open), ``is_current`` and ``dml_type``: 'I' for the open version, 'U' for one
superseded by a newer version, 'D' for one closed by a delete.

Changes reach the history as *version events*, one per key and step:

* an **upsert** closes the key's open versions as 'U' and opens one with the
  new values, unless the key's only open version already holds them;
* a **delete** closes the key's open versions as 'D';
* an **open** (from a type 1 insert) adds an open version and closes nothing;
* a **forced upsert** closes and opens without comparing values.

:func:`apply_version_events` applies any number of events per key in one
pass: a window over each key's events finds which upserts change nothing and
which later event closes each new version.  A key's events are bounded by
the number of times that one transaction changed, so no window holds more
than one transaction's steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.rows import differs_null_safe, fields_of, multiset_difference, row_struct
from tidemark.operators.changes import net_change_per_key
from tidemark.schema import HISTORY, IMAGE, KEY, RECORD

UPSERT, DELETE, OPEN, FORCED = "upsert", "delete", "open", "forced"


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def _same_record(a: Column, b: Column, cols: list[str] = RECORD) -> Column:
    return ~differs_null_safe(fields_of(a, cols), fields_of(b, cols), cols)


def apply_version_events(history: DataFrame, events: DataFrame, key: str = KEY) -> DataFrame:
    """Apply version events to a history; returns the whole new history.

    ``events`` columns: ``key``, ``seq`` (order of a key's events), ``as_of``
    (the step's time), ``kind`` (upsert, delete, open or forced) and ``after``
    (struct of the record columns; NULL for a delete).  Columns that the
    history has besides its own stay with their versions and are NULL in new ones.
    """
    more = [c for c in history.columns if c not in HISTORY]
    history = history.select(*HISTORY, *more)
    # Only open versions of keys with events can change.  Splitting them off
    # by the event keys (a broadcast join when the events are few) leaves
    # every other version untouched and unshuffled.
    # Every branch reads the same columns and rows, so that Spark shuffles each table once.
    events = events.filter(F.col(key).isNotNull())
    event_keys = events.select(key).distinct()
    is_open = F.coalesce(F.col("is_current"), F.lit(False)) & F.col(key).isNotNull()
    open_now = history.filter(F.coalesce(F.col("is_current"), F.lit(False))).filter(F.col(key).isNotNull())
    open_rows = open_now.join(event_keys, on=key, how="left_semi").select(*history.columns)
    resting = history.filter(~is_open).unionByName(open_now.join(event_keys, on=key, how="left_anti").select(*history.columns))
    open_stats = open_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n_open"),
        F.min(row_struct(history.columns)).alias("_one_open"),
    )

    kind = F.col("kind")
    opens = kind.isin(UPSERT, OPEN, FORCED)
    closes = kind.isin(UPSERT, DELETE, FORCED)
    ev = events.select(key, "seq", "as_of", "kind", "after").join(open_stats, on=key, how="left")

    by_key = Window.partitionBy(key).orderBy("seq")
    prev_kind = F.lag("kind").over(by_key)
    prev_after = F.lag("after").over(by_key)
    first = F.lag("seq").over(by_key).isNull()
    # Before an upsert, the state is known exactly in two cases: at the first
    # event (the stored open rows), and after another upsert (one open row
    # holding that upsert's values, whether or not it changed anything).
    unchanged_first = (F.coalesce(F.col("_n_open"), F.lit(0)) == 1) & _same_record(F.col("_one_open"), F.col("after"))
    unchanged_later = (prev_kind == F.lit(UPSERT)) & _same_record(prev_after, F.col("after"))
    noop = (kind == UPSERT) & F.when(first, unchanged_first).otherwise(F.coalesce(unchanged_later, F.lit(False)))
    effective = ev.withColumn("_noop", noop).filter(~F.col("_noop")).drop("_noop", "_n_open", "_one_open")

    closer = F.when(closes, F.struct(F.col("seq").alias("seq"), F.col("as_of").alias("at"), F.when(kind == DELETE, F.lit("D")).otherwise(F.lit("U")).alias("how")))
    # From the last event back, so that each row adds one value to a running minimum.
    later = Window.partitionBy(key).orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    new_rows = effective.withColumn("_next", F.min(closer).over(later)).filter(opens).select(
        *[F.col("after").getField(c).alias(c) for c in RECORD],
        F.col("as_of").alias("start_time"),
        F.col("_next.at").alias("end_time"),
        F.col("_next").isNull().alias("is_current"),
        F.coalesce(F.col("_next.how"), F.lit("I")).alias("dml_type"),
    )

    first_close = effective.groupBy(key).agg(F.min(closer).alias("_close"))
    closed = open_rows.join(first_close, on=key, how="left").select(
        *RECORD,
        "start_time",
        F.coalesce(F.col("_close.at"), F.col("end_time")).alias("end_time"),
        F.when(F.col("_close").isNotNull(), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        F.coalesce(F.col("_close.how"), F.col("dml_type")).alias("dml_type"),
        *more,
    )
    return resting.unionByName(closed).unionByName(new_rows, allowMissingColumns=True)


def commit_events(log: DataFrame, key: str = KEY) -> DataFrame:
    """Version events from a change log, one per key and commit, at the commit's time.

    Within a commit a key's DELETE image is its old row and its INSERT image
    its new row; equal images (NULL equal to NULL) mean nothing changed.
    The log moves once, dealt by key alone, as the history's steps need it.
    """
    # With its time an image has all columns, so that whatever reads the events shares that one shuffle.
    image = row_struct([*IMAGE, "changed_at"])
    action = F.col("change_action")
    per_commit = log.filter(F.col(key).isNotNull()).select(*IMAGE, "change_action", "change_version", "changed_at").repartition(key).groupBy(key, "change_version").agg(
        F.min("changed_at").alias("as_of"),
        F.max(F.when(action == "DELETE", image)).alias("before"),
        F.max(F.when(action == "INSERT", image)).alias("after_image"),
    )
    same = F.col("before").isNotNull() & F.col("after_image").isNotNull() & ~differs_null_safe(
        fields_of(F.col("before"), IMAGE), fields_of(F.col("after_image"), IMAGE), IMAGE
    )
    return per_commit.filter(~same).select(
        key,
        F.col("change_version").alias("seq"),
        "as_of",
        F.when(F.col("after_image").isNotNull(), F.lit(UPSERT)).otherwise(F.lit(DELETE)).alias("kind"),
        F.when(F.col("after_image").isNotNull(), F.struct(*[F.col("after_image").getField(c).alias(c) for c in RECORD])).alias("after"),
    )


def net_events(log: DataFrame, as_of: dt.datetime | Column, key: str = KEY) -> DataFrame:
    """One version event per key: the net change of the whole log, at ``as_of``."""
    per_key = net_change_per_key(log, IMAGE, key).filter(~F.col("unchanged"))
    return per_key.select(
        key,
        F.lit(0).cast("bigint").alias("seq"),
        _ts(as_of).alias("as_of"),
        F.when(F.col("after").isNotNull(), F.lit(UPSERT)).otherwise(F.lit(DELETE)).alias("kind"),
        F.when(F.col("after").isNotNull(), F.struct(*[F.col("after").getField(c).alias(c) for c in RECORD])).alias("after"),
    )


def scd2_merge(history: DataFrame, log: DataFrame, as_of: dt.datetime | Column, key: str = KEY) -> DataFrame:
    """Apply the net change of ``log`` to the history at one time ``as_of``."""
    return apply_version_events(history, net_events(log, as_of, key), key)


def scd2_merge_per_commit(history: DataFrame, log: DataFrame, key: str = KEY) -> DataFrame:
    """Apply ``log`` commit by commit, each at its own ``changed_at``, in one pass."""
    return apply_version_events(history, commit_events(log, key), key)


def scd2_close_deleted(history: DataFrame, log: DataFrame, as_of: dt.datetime | Column, key: str = KEY) -> DataFrame:
    """Close, as 'D', the open versions of keys the net change deletes; add no row."""
    deletes = net_events(log, as_of, key).filter(F.col("kind") == DELETE)
    return apply_version_events(history, deletes, key)


def scd2_merge_as_written(history: DataFrame, labelled: DataFrame) -> DataFrame:
    """The history merge as the warehouse task states it.

    The task matches labelled changes with history rows on key *and*
    ``start_time``.  Labels carry the present time, which is later than every
    stored start, so none can match: nothing closes, deletes are dropped and
    every new image is appended as another open version.
    """
    new = labelled.filter(F.col("dml_type") == "I").select(*HISTORY)
    return history.select(*HISTORY).unionByName(new)


def repair_versions(history: DataFrame, key: str = KEY) -> DataFrame:
    """End every version when the next one of its key starts, for a history whose versions were never closed.

    An end at or before its own start counts as missing.  Rows that another
    version follows are closed, as deleted if they were, else as superseded.
    Of the others, current rows are opened and the rest stays as it is.
    Rows that become equal are one; rows with a NULL key stay unchanged.
    """
    keyed = history.filter(F.col(key).isNotNull()).select(*HISTORY)
    starts = keyed.select(key, "start_time").distinct()
    following = F.lead("start_time").over(Window.partitionBy(key).orderBy("start_time"))
    starts = starts.select(F.col(key).alias("_key"), F.col("start_time").alias("_start"), following.alias("next_start"))
    rows = keyed.join(starts, (F.col(key) == F.col("_key")) & F.col("start_time").eqNullSafe(F.col("_start")))
    ended, is_open = F.col("next_start").isNotNull(), F.col("is_current")
    end = F.when(F.col("end_time") > F.col("start_time"), F.col("end_time"))
    new = {
        "end_time": F.when(ended, F.least(end, "next_start")).when(~is_open, F.col("end_time")),
        "is_current": ~ended & is_open,
        "dml_type": F.when(ended, F.when(F.col("dml_type") == "D", "D").otherwise("U")).when(is_open, "I").otherwise(F.col("dml_type")),
    }
    repaired = rows.select(*[new.get(c, F.col(c)).alias(c) for c in HISTORY]).distinct()
    return repaired.unionByName(history.filter(F.col(key).isNull()).select(*HISTORY))


def snapshot_at(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """The versions valid at ``at``: start at or before it, end after it or never.

    Returns the record columns and ``start_time``; repeats and several valid
    versions of one key are all kept.
    """
    t = _ts(at)
    valid = (F.col("start_time") <= t) & (F.col("end_time").isNull() | (t < F.col("end_time")))
    return history.filter(valid).select(*RECORD, "start_time")


def changes_between(history: DataFrame, start: dt.datetime | Column, end: dt.datetime | Column, key: str = KEY) -> DataFrame:
    """The change feed between two past moments, derived from the history."""
    from tidemark.operators.changes import table_changes

    return table_changes(snapshot_at(history, start), snapshot_at(history, end), RECORD, key)


def closed_versions(history: DataFrame, key_value: str | None = None, key: str = KEY) -> DataFrame:
    """Superseded and deleted versions, optionally of one key (exact text)."""
    out = history.filter(~F.col("is_current"))
    if key_value is not None:
        out = out.filter(F.col(key) == F.lit(key_value))
    return out


def current_from_history(history: DataFrame, key: str = KEY) -> DataFrame:
    """Rebuild the current-state table from the open versions.

    ``update_timestamp`` is the key's first ``start_time`` in the whole
    history, the time the key was first inserted.
    """
    first_start = history.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("start_time").alias("_first"))
    open_rows = history.filter(F.col("is_current"))
    return open_rows.join(first_start, on=key, how="left").select(
        *RECORD, F.coalesce(F.col("_first"), F.col("start_time")).alias("update_timestamp")
    )


def version_order(key: str = KEY) -> Window:
    """A key's versions in time order: start, then end (open last), then status."""
    return Window.partitionBy(key).orderBy(
        F.col("start_time").asc_nulls_last(),
        F.col("end_time").asc_nulls_last(),
        F.col("transaction_status").asc_nulls_last(),
    )


def interval_issues(history: DataFrame, key: str = KEY) -> DataFrame:
    """Every (row, broken rule) of the version rules.

    'open_flags': ``is_current``, ``end_time IS NULL`` and ``dml_type = 'I'``
    disagree; 'many_open': one of several open rows of a key; 'bad_interval':
    the version ends at or before it starts; 'overlap': it ends after the
    next version of its key starts.
    """
    h = history.filter(F.col(key).isNotNull())
    w = version_order(key)
    n_open = F.count(F.when(F.col("is_current"), 1)).over(Window.partitionBy(key))
    flags = [F.coalesce(F.col("is_current"), F.lit(False)), F.col("end_time").isNull(), F.coalesce(F.col("dml_type") == "I", F.lit(False))]
    all_true = flags[0] & flags[1] & flags[2]
    all_false = ~flags[0] & ~flags[1] & ~flags[2]
    checks = h.select(
        key,
        "start_time",
        "end_time",
        F.array(
            F.when(~(all_true | all_false), F.lit("open_flags")),
            F.when(F.col("is_current") & (n_open >= 2), F.lit("many_open")),
            F.when(F.col("end_time") <= F.col("start_time"), F.lit("bad_interval")),
            F.when(F.col("end_time") > F.lead("start_time").over(w), F.lit("overlap")),
        ).alias("_issues"),
    )
    return checks.select(key, "start_time", "end_time", F.explode(F.filter("_issues", lambda x: x.isNotNull())).alias("issue"))


def collapse_repeats(history: DataFrame, key: str = KEY) -> DataFrame:
    """Merge back-to-back versions of a key that hold identical values.

    A run is a maximal sequence of consecutive versions, each equal to the
    next on the record (NULL equal to NULL) and ending exactly where the
    next starts.  A run keeps the first start and the last row's end,
    ``is_current`` and ``dml_type``.  Rows with a NULL key stay as they are.
    """
    h = history.select(*HISTORY)
    keyed = h.filter(F.col(key).isNotNull())
    w = version_order(key)
    rec = row_struct(RECORD)
    prev_rec = F.lag(rec).over(w)
    prev_end = F.lag("end_time").over(w)
    continues = F.coalesce(_same_record(prev_rec, rec) & (prev_end == F.col("start_time")), F.lit(False))
    numbered = keyed.withColumn("_pos", F.row_number().over(w)).withColumn("_starts", F.when(continues, 0).otherwise(1))
    runs = numbered.withColumn("_run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    collapsed = runs.groupBy(key, "_run").agg(
        F.min_by(rec, F.col("_pos")).alias("_rec"),
        F.min_by(F.col("start_time"), F.col("_pos")).alias("start_time"),
        F.max_by(F.struct("end_time", "is_current", "dml_type"), F.col("_pos")).alias("_last"),
    )
    out = collapsed.select(
        *[F.col("_rec").getField(c).alias(c) for c in RECORD],
        "start_time",
        F.col("_last.end_time").alias("end_time"),
        F.col("_last.is_current").alias("is_current"),
        F.col("_last.dml_type").alias("dml_type"),
    )
    return out.unionByName(h.filter(F.col(key).isNull()))


def history_vs_current(expected_open: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """Rows on which open history versions and the current table disagree.

    Multisets per key with NULL equal to NULL: an expected row without an
    equal actual row is 'missing_in_current', the reverse 'missing_in_history'.
    """
    e = expected_open.filter(F.col(key).isNotNull()).select(*RECORD)
    a = current.filter(F.col(key).isNotNull()).select(*RECORD)
    diff = multiset_difference(e, a, RECORD)
    return diff.select(
        *RECORD,
        F.when(F.col("change_action") == "DELETE", F.lit("missing_in_current")).otherwise(F.lit("missing_in_history")).alias("status"),
    )


__all__ = [
    "apply_version_events",
    "commit_events",
    "net_events",
    "scd2_merge",
    "scd2_merge_per_commit",
    "scd2_close_deleted",
    "scd2_merge_as_written",
    "snapshot_at",
    "changes_between",
    "closed_versions",
    "current_from_history",
    "interval_issues",
    "collapse_repeats",
    "history_vs_current",
]
