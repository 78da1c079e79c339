"""Type 2 history jobs: applying changes, time travel, checks and audits.

Each job reads the flow's tables from a root folder and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables of the same names, for checking the jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import audit
from tidemark.operators import history as hist
from tidemark.operators.changes import label_changes
from tidemark.plans.changes import _multiset_diff_sql
from tidemark.plans.common import (
    FLOW_CLOCK_SQL,
    HISTORY_LAST_START_SQL,
    HISTORY_MIDPOINT_SQL,
    RECORD_LIST,
    flow_clock,
    history_last_start,
    history_midpoint,
    table,
    written,
)
from tidemark.plans.state import FlowTables, run_job
from tidemark.schema import ATTRIBUTES, HISTORY, IMAGE, KEY, RECORD

HISTORY_LIST = ", ".join(HISTORY)


def _apply_to_history(flow: FlowTables, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Take the unconsumed changes into the history, rewriting only open versions that share a partition with their keys."""
    new, last = flow.unconsumed()
    if last is not None and last != flow.offset():
        is_open = F.col("is_current") & F.col(KEY).isNotNull()
        flow.change("txn_history", new.select(KEY), lambda versions: merge(versions, new), resting=~F.coalesce(is_open, F.lit(False)), by_key=True)
        flow.advance(last)
    return flow.read("txn_history")


def scd2_apply_changes(spark: SparkSession, root: str, as_of: dt.datetime | None = None, state: str | None = None) -> DataFrame:
    """The history after applying the net unconsumed change of the log at one time, by default the flow's clock.

    The history and the offset it has reached are committed together to the
    state folder; the next run with that folder starts after the offset.
    """
    return run_job(spark, root, state, "scd2_apply", lambda flow: _apply_to_history(flow, lambda versions, new: hist.scd2_merge(versions, new, as_of or flow.clock())))


# Ties within a commit go to the smallest old and the largest new image (NULL lowest).
_IMAGE_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in IMAGE)
_IMAGE_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in IMAGE)


def _net_per_key_sql() -> str:
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in IMAGE)
    return f"""
l AS (SELECT *, min(change_version) OVER (PARTITION BY transaction_id) AS v_first,
              max(change_version) OVER (PARTITION BY transaction_id) AS v_last
       FROM change_log WHERE transaction_id IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_IMAGE_ASC}) AS rn
                     FROM l WHERE change_action = 'DELETE' AND change_version = v_first) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_IMAGE_DESC}) AS rn
                     FROM l WHERE change_action = 'INSERT' AND change_version = v_last) WHERE rn = 1),
net AS (
  SELECT coalesce(b.transaction_id, a.transaction_id) AS k, a.transaction_id IS NOT NULL AS has_after,
         {", ".join(f"a.{c} AS a_{c}" for c in RECORD)}
  FROM b FULL OUTER JOIN a ON b.transaction_id = a.transaction_id
  WHERE NOT (b.transaction_id IS NOT NULL AND a.transaction_id IS NOT NULL AND {same})
)"""


def _apply_net_sql(only_deletes: bool) -> str:
    same_open = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.a_{c}" for c in RECORD)
    return f"""
WITH {_net_per_key_sql()},
clock AS (SELECT {FLOW_CLOCK_SQL} AS t),
opens AS (SELECT transaction_id, count(*) AS n_open FROM txn_history WHERE is_current GROUP BY transaction_id),
act AS (
  SELECT n.*, CASE
    WHEN NOT n.has_after THEN 'D'
    WHEN coalesce(op.n_open, 0) = 1 AND EXISTS (
      SELECT 1 FROM txn_history o WHERE o.is_current AND o.transaction_id = n.k AND {same_open}) THEN 'N'
    ELSE 'U' END AS how
  FROM net n LEFT JOIN opens op ON op.transaction_id = n.k
  {"WHERE NOT n.has_after" if only_deletes else ""}
)
SELECT {", ".join("h." + c for c in RECORD)}, h.start_time,
       CASE WHEN h.is_current AND act.how IN ('U', 'D') THEN (SELECT t FROM clock) ELSE h.end_time END AS end_time,
       CASE WHEN h.is_current AND act.how IN ('U', 'D') THEN FALSE ELSE h.is_current END AS is_current,
       CASE WHEN h.is_current AND act.how IN ('U', 'D') THEN act.how ELSE h.dml_type END AS dml_type
FROM txn_history h LEFT JOIN act ON act.k = h.transaction_id
UNION ALL
SELECT {", ".join("a_" + c for c in RECORD)}, (SELECT t FROM clock), CAST(NULL AS TIMESTAMP), TRUE, 'I'
FROM act WHERE how = 'U'
"""


SCD2_APPLY_CHANGES_SQL = _apply_net_sql(only_deletes=False)


def close_deleted_versions(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Close, as deleted, the open versions of transactions the change log deletes."""
    return hist.scd2_close_deleted(table(spark, root, "txn_history"), table(spark, root, "change_log"), as_of or flow_clock(spark, root))


CLOSE_DELETED_VERSIONS_SQL = _apply_net_sql(only_deletes=True)


def scd2_apply_per_commit(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The history after applying the unconsumed change log commit by commit, each at its own time; committed with its offset."""
    return run_job(spark, root, state, "scd2_per_commit", lambda flow: _apply_to_history(flow, hist.scd2_merge_per_commit))


def scd2_apply_as_written(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The history merge exactly as the warehouse task is written (it only ever appends)."""
    labelled = label_changes(table(spark, root, "change_log"), as_of or flow_clock(spark, root))
    return hist.scd2_merge_as_written(table(spark, root, "txn_history"), labelled)


SCD2_APPLY_AS_WRITTEN_SQL = f"""
SELECT {HISTORY_LIST} FROM txn_history
UNION ALL
SELECT {RECORD_LIST}, {FLOW_CLOCK_SQL} AS start_time, CAST(NULL AS TIMESTAMP) AS end_time, TRUE AS is_current, 'I' AS dml_type
FROM change_log WHERE change_action = 'INSERT'
"""


def history_as_of_snapshot(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """The transactions as they stood at a moment, by default halfway through the history's span."""
    return hist.snapshot_at(table(spark, root, "txn_history"), at or history_midpoint(spark, root))


HISTORY_AS_OF_SNAPSHOT_SQL = f"""
SELECT {RECORD_LIST}, start_time FROM txn_history
WHERE start_time <= {HISTORY_MIDPOINT_SQL} AND (end_time IS NULL OR {HISTORY_MIDPOINT_SQL} < end_time)
"""


def history_changes_between(spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """The change feed between two moments, by default from halfway through the history to its latest version start."""
    return hist.changes_between(
        table(spark, root, "txn_history"), start or history_midpoint(spark, root), end or history_last_start(spark, root)
    )


def _snapshot_sql(at: str) -> str:
    return f"SELECT {RECORD_LIST} FROM txn_history WHERE start_time <= {at} AND (end_time IS NULL OR end_time > {at})"


HISTORY_CHANGES_BETWEEN_SQL = _multiset_diff_sql(_snapshot_sql(HISTORY_MIDPOINT_SQL), _snapshot_sql(HISTORY_LAST_START_SQL))


def history_interval_check(spark: SparkSession, root: str) -> DataFrame:
    """Every history row that breaks a version rule, with the rule."""
    return hist.interval_issues(table(spark, root, "txn_history"))


_ORDER = "start_time ASC NULLS LAST, end_time ASC NULLS LAST, transaction_status ASC NULLS LAST"

HISTORY_INTERVAL_CHECK_SQL = f"""
WITH h AS (
  SELECT *, count(*) FILTER (WHERE is_current) OVER (PARTITION BY transaction_id) AS n_open,
         lead(start_time) OVER (PARTITION BY transaction_id ORDER BY {_ORDER}) AS next_start
  FROM txn_history WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, start_time, end_time, 'open_flags' AS issue FROM h
WHERE NOT ((is_current AND end_time IS NULL AND dml_type = 'I') OR (NOT is_current AND end_time IS NOT NULL AND dml_type <> 'I'))
UNION ALL SELECT transaction_id, start_time, end_time, 'many_open' FROM h WHERE is_current AND n_open >= 2
UNION ALL SELECT transaction_id, start_time, end_time, 'bad_interval' FROM h WHERE end_time <= start_time
UNION ALL SELECT transaction_id, start_time, end_time, 'overlap' FROM h WHERE end_time > next_start
"""


def history_current_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rows where the history plus its unconsumed changes disagrees with the current table."""
    applied = hist.scd2_merge(table(spark, root, "txn_history"), table(spark, root, "change_log"), flow_clock(spark, root))
    return hist.history_vs_current(applied.filter(F.col("is_current")), table(spark, root, "txn_current"))


HISTORY_CURRENT_RECONCILE_SQL = (
    "WITH applied AS ("
    + SCD2_APPLY_CHANGES_SQL
    + f"""),
c AS (
  SELECT {RECORD_LIST}, sum(ne) AS ne, sum(na) AS na FROM (
    SELECT {RECORD_LIST}, 1 AS ne, 0 AS na FROM applied WHERE is_current AND transaction_id IS NOT NULL
    UNION ALL
    SELECT {RECORD_LIST}, 0 AS ne, 1 AS na FROM txn_current WHERE transaction_id IS NOT NULL
  ) GROUP BY ALL
)
SELECT {RECORD_LIST}, CASE WHEN ne > na THEN 'missing_in_current' ELSE 'missing_in_history' END AS status
FROM (SELECT *, unnest(range(CAST(abs(ne - na) AS BIGINT))) AS copy_no FROM c WHERE ne <> na)
"""
)


def current_from_history(spark: SparkSession, root: str) -> DataFrame:
    """The current table rebuilt from the history's open versions."""
    return hist.current_from_history(table(spark, root, "txn_history"))


CURRENT_FROM_HISTORY_SQL = f"""
SELECT {", ".join("h." + c for c in RECORD)}, coalesce(f.first_start, h.start_time) AS update_timestamp
FROM txn_history h
LEFT JOIN (SELECT transaction_id, min(start_time) AS first_start FROM txn_history GROUP BY transaction_id) f
  ON f.transaction_id = h.transaction_id
WHERE h.is_current
"""


def closed_versions(spark: SparkSession, root: str, key_value: str | None = None) -> DataFrame:
    """Superseded and deleted versions, of all transactions or of one."""
    return hist.closed_versions(table(spark, root, "txn_history"), key_value)


CLOSED_VERSIONS_SQL = f"SELECT {HISTORY_LIST} FROM txn_history WHERE NOT is_current"


def lookup_key_default(spark: SparkSession, root: str) -> str:
    """A transaction that the change log touches: the smallest such id."""
    return table(spark, root, "change_log").agg(F.min("transaction_id").alias("k")).first()["k"]


def lookup_transaction(spark: SparkSession, root: str, key_value: str | None = None, state: str | None = None) -> DataFrame:
    """Everything recorded about one transaction id, from every table of the flow.

    With a ``state`` folder, of partitioned tables only the partition that may
    hold the id is read.
    """
    k = key_value if key_value is not None else lookup_key_default(spark, root)
    rows = FlowTables(spark, root, state, "look_up").look_up if state else lambda name, _: table(spark, root, name)
    sources = {
        "current": (rows("txn_current", k), "update_timestamp"),
        "history": (rows("txn_history", k), "start_time"),
        "changes": (rows("change_log", k), "changed_at"),
        "staged": (rows("txn_staged", k), "loaded_at"),
    }
    return audit.lookup_key(sources, k)


LOOKUP_TRANSACTION_SQL = f"""
WITH k AS (SELECT min(transaction_id) AS k FROM change_log)
SELECT {RECORD_LIST}, 'current' AS source, update_timestamp AS recorded_at FROM txn_current WHERE transaction_id = (SELECT k FROM k)
UNION ALL SELECT {RECORD_LIST}, 'history', start_time FROM txn_history WHERE transaction_id = (SELECT k FROM k)
UNION ALL SELECT {RECORD_LIST}, 'changes', changed_at FROM change_log WHERE transaction_id = (SELECT k FROM k)
UNION ALL SELECT {RECORD_LIST}, 'staged', loaded_at FROM txn_staged WHERE transaction_id = (SELECT k FROM k)
"""


def key_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction: versions, open versions, first start, last end, deleted."""
    return audit.key_version_counts(table(spark, root, "txn_history"))


KEY_VERSION_COUNTS_SQL = """
WITH h AS (SELECT *, max(start_time) OVER (PARTITION BY transaction_id) AS last_start
           FROM txn_history WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions,
       min(start_time) AS first_start, max(end_time) AS last_end,
       coalesce(bool_or(dml_type = 'D') FILTER (WHERE start_time = last_start), FALSE) AS deleted
FROM h GROUP BY transaction_id
"""


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How transactions move between statuses across consecutive versions."""
    return audit.status_transitions(table(spark, root, "txn_history"))


STATUS_TRANSITION_COUNTS_SQL = f"""
SELECT from_status, to_status, count(*) AS pairs FROM (
  SELECT lag(transaction_status) OVER w AS from_status, transaction_status AS to_status,
         row_number() OVER w AS pos
  FROM txn_history WHERE transaction_id IS NOT NULL
  WINDOW w AS (PARTITION BY transaction_id ORDER BY {_ORDER})
) WHERE pos > 1 GROUP BY from_status, to_status
"""


def pending_to_final_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, how long it stayed pending before a completed or failed version."""
    return audit.pending_to_final(table(spark, root, "txn_history"))


PENDING_TO_FINAL_LATENCY_SQL = """
WITH h AS (SELECT * FROM txn_history WHERE transaction_id IS NOT NULL),
p AS (SELECT transaction_id, min(start_time) AS pending_since FROM h WHERE transaction_status = 'pending' GROUP BY 1),
f AS (
  SELECT h.transaction_id, p.pending_since, h.start_time AS final_at, h.transaction_status AS final_status,
         row_number() OVER (PARTITION BY h.transaction_id ORDER BY h.start_time, h.transaction_status) AS rn
  FROM h JOIN p ON h.transaction_id = p.transaction_id
  WHERE h.transaction_status IN ('completed', 'failed') AND h.start_time > p.pending_since
)
SELECT transaction_id, pending_since, final_at, final_status,
       CAST(floor((epoch_us(final_at) - epoch_us(pending_since)) / 1000000) AS BIGINT) AS seconds
FROM f WHERE rn = 1
"""


def version_column_changes(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail: each changed column between consecutive versions, old and new."""
    return audit.version_column_changes(table(spark, root, "txn_history"))


def _text_sql(c: str, src: str) -> str:
    from tidemark.schema import RECORD_TYPES

    t = RECORD_TYPES[c].simpleString()
    if t.startswith("timestamp"):
        return f"strftime({src}, '%Y-%m-%d %H:%M:%S')"
    if t == "boolean":
        return f"CASE WHEN {src} THEN 'true' WHEN NOT {src} THEN 'false' END"
    return f"CAST({src} AS VARCHAR)"


VERSION_COLUMN_CHANGES_SQL = (
    f"""
WITH p AS (
  SELECT *, {", ".join(f"lag({c}) OVER w AS p_{c}" for c in ATTRIBUTES)}, row_number() OVER w AS pos
  FROM txn_history WHERE transaction_id IS NOT NULL
  WINDOW w AS (PARTITION BY transaction_id ORDER BY {_ORDER})
)
"""
    + "\nUNION ALL\n".join(
        f"SELECT transaction_id, start_time AS changed_at, '{c}' AS column_name, {_text_sql(c, 'p_' + c)} AS old_value, "
        f"{_text_sql(c, c)} AS new_value FROM p WHERE pos > 1 AND p_{c} IS DISTINCT FROM {c}"
        for c in ATTRIBUTES
    )
)


def collapse_repeated_versions(spark: SparkSession, root: str) -> DataFrame:
    """The history with back-to-back identical versions merged, written as a new snapshot."""
    return written(spark, "collapse", hist.collapse_repeats(table(spark, root, "txn_history")), "txn_history")


def add_column_default_null(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The history widened by a nullable ``review_note`` column, NULL in every existing row.

    No row is rewritten: the table's schema is part of each version, and later
    jobs with the same state folder keep the column and its values.
    """

    def work(flow: FlowTables) -> DataFrame:
        flow.add_columns("txn_history", StructType().add("review_note", "string"))
        return flow.read("txn_history")

    return run_job(spark, root, state, "add_column", work)


ADD_COLUMN_DEFAULT_NULL_SQL = f"SELECT {HISTORY_LIST}, CAST(NULL AS VARCHAR) AS review_note FROM txn_history"


def repair_history(spark: SparkSession, root: str) -> DataFrame:
    """The history with every version ended when the next one starts; also written."""
    return written(spark, "repair_history", hist.repair_versions(table(spark, root, "txn_history")), "txn_history")


REPAIR_HISTORY_SQL = f"""
WITH n AS (
  SELECT *, lead(start_time) OVER (PARTITION BY transaction_id ORDER BY start_time) AS next_start
  FROM (SELECT DISTINCT transaction_id, start_time FROM txn_history WHERE transaction_id IS NOT NULL)
)
SELECT {HISTORY_LIST} FROM txn_history WHERE transaction_id IS NULL
UNION ALL
SELECT DISTINCT {", ".join("h." + c for c in RECORD)}, h.start_time,
  CASE WHEN next_start IS NOT NULL THEN least(CASE WHEN end_time > h.start_time THEN end_time END, next_start)
       WHEN NOT is_current THEN end_time END AS end_time,
  next_start IS NULL AND is_current AS is_current,
  CASE WHEN next_start IS NOT NULL THEN CASE WHEN dml_type = 'D' THEN 'D' ELSE 'U' END
       WHEN is_current THEN 'I' ELSE dml_type END AS dml_type
FROM txn_history h JOIN n ON n.transaction_id = h.transaction_id AND n.start_time = h.start_time
"""
