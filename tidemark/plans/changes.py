"""Change-capture jobs over the current table and its change log.

Each job reads the flow's tables from a root folder and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables of the same names, for checking the jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit
from tidemark.operators import changes as ch
from tidemark.plans.common import FLOW_CLOCK_SQL, RECORD_LIST, flow_clock, table, written
from tidemark.plans.state import FlowTables, run_job
from tidemark.schema import CHANGE_LOG, IMAGE, RECORD

IMAGE_LIST = ", ".join(IMAGE)


def capture_table_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a table stream on the current table shows relative to the history's open versions."""
    before = table(spark, root, "txn_history").filter(F.col("is_current"))
    after = table(spark, root, "txn_current")
    return written(spark, "capture_changes", ch.table_changes(before, after), "changes")


def daily_totals_from_feed(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Daily reporting totals as one more consumer of the change log, with an offset of its own.

    The totals start from the open versions of the history as ``root`` has it;
    each run adds what the log holds since the last one, and commits the new
    totals together with the offset.
    """

    def work(flow: FlowTables) -> DataFrame:
        new, last = flow.unconsumed("daily_totals")
        if flow.offset("daily_totals") is None:
            before = audit.daily_totals(table(spark, root, "txn_history").filter("is_current"), F.lit(1))
        else:
            before = flow.read("daily_totals")
            if last == flow.offset("daily_totals"):
                return before
        sign = F.when(F.col("change_action") == "INSERT", 1).when(F.col("change_action") == "DELETE", -1).otherwise(0)
        flow.advance(last, "daily_totals")
        return flow.write("daily_totals", audit.add_totals(before.unionByName(audit.daily_totals(new, sign))))

    return run_job(spark, root, state, "daily_totals", work)


def _multiset_diff_sql(before: str, after: str) -> str:
    return f"""
WITH b AS ({before}), a AS ({after}),
c AS (
  SELECT {RECORD_LIST}, sum(nb) AS nb, sum(na) AS na FROM (
    SELECT {RECORD_LIST}, 1 AS nb, 0 AS na FROM b WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT {RECORD_LIST}, 0 AS nb, 1 AS na FROM a WHERE transaction_id IS NOT NULL
  ) GROUP BY ALL
),
d AS (
  SELECT {RECORD_LIST}, CASE WHEN na > nb THEN 'INSERT' ELSE 'DELETE' END AS change_action,
         unnest(range(CAST(abs(na - nb) AS BIGINT))) AS copy_no
  FROM c WHERE na <> nb
),
f AS (SELECT transaction_id, count(DISTINCT change_action) > 1 AS is_update FROM d GROUP BY transaction_id)
SELECT {", ".join("d." + c for c in RECORD)}, d.change_action, f.is_update
FROM d JOIN f ON d.transaction_id = f.transaction_id
"""


CAPTURE_TABLE_CHANGES_SQL = _multiset_diff_sql(
    f"SELECT {RECORD_LIST} FROM txn_history WHERE is_current", f"SELECT {RECORD_LIST} FROM txn_current"
)


def net_changes_since_offset(spark: SparkSession, root: str, offset: int | None = None) -> DataFrame:
    """Net change per transaction after ``offset`` (default: the whole log)."""
    return ch.net_changes(table(spark, root, "change_log"), offset)


# Ties within a commit go to the smallest old and the largest new image (NULL lowest).
_IMAGE_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in IMAGE)
_IMAGE_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in IMAGE)
_NULL_SAFE_SAME = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in IMAGE)

NET_CHANGES_SINCE_OFFSET_SQL = f"""
WITH l AS (
  SELECT *, min(change_version) OVER (PARTITION BY transaction_id) AS v_first,
            max(change_version) OVER (PARTITION BY transaction_id) AS v_last
  FROM change_log WHERE transaction_id IS NOT NULL
),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_IMAGE_ASC}) AS rn
                     FROM l WHERE change_action = 'DELETE' AND change_version = v_first) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_IMAGE_DESC}) AS rn
                     FROM l WHERE change_action = 'INSERT' AND change_version = v_last) WHERE rn = 1),
k AS (
  SELECT coalesce(b.transaction_id, a.transaction_id) AS transaction_id,
         b.transaction_id IS NOT NULL AS has_b, a.transaction_id IS NOT NULL AS has_a,
         (b.transaction_id IS NOT NULL AND a.transaction_id IS NOT NULL AND {_NULL_SAFE_SAME}) AS same
  FROM b FULL OUTER JOIN a ON b.transaction_id = a.transaction_id
)
SELECT {", ".join("b." + c for c in IMAGE)}, 'DELETE' AS change_action, k.has_a AS is_update
FROM k JOIN b ON k.transaction_id = b.transaction_id WHERE NOT k.same
UNION ALL
SELECT {", ".join("a." + c for c in IMAGE)}, 'INSERT' AS change_action, k.has_b AS is_update
FROM k JOIN a ON k.transaction_id = a.transaction_id WHERE NOT k.same
"""


def label_change_rows(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The history task's change view over the whole change log, at the flow clock."""
    return ch.label_changes(table(spark, root, "change_log"), as_of or flow_clock(spark, root))


LABEL_CHANGE_ROWS_SQL = f"""
SELECT {", ".join(CHANGE_LOG)},
       CASE change_action WHEN 'INSERT' THEN 'I' WHEN 'DELETE' THEN 'D' ELSE 'U' END AS dml_type,
       {FLOW_CLOCK_SQL} AS start_time, CAST(NULL AS TIMESTAMP) AS end_time, TRUE AS is_current
FROM change_log
"""


def change_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per commit: inserts, deletes, updates and keys touched."""
    return ch.change_feed_summary(table(spark, root, "change_log"))


CHANGE_FEED_SUMMARY_SQL = """
SELECT change_version, min(changed_at) AS changed_at,
       count(*) FILTER (WHERE change_action = 'INSERT' AND NOT is_update) AS inserts,
       count(*) FILTER (WHERE change_action = 'DELETE' AND NOT is_update) AS deletes,
       count(*) FILTER (WHERE change_action = 'INSERT' AND is_update) AS updates,
       count(DISTINCT transaction_id) AS keys
FROM change_log GROUP BY change_version
"""


def change_backlog_age(spark: SparkSession, root: str, offset: int | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """How far the history consumer lags, at the flow clock, for a consumer at ``offset``."""
    return ch.change_backlog(table(spark, root, "change_log"), offset, as_of or flow_clock(spark, root))


CHANGE_BACKLOG_AGE_SQL = f"""
SELECT count(*) AS pending_rows, count(DISTINCT change_version) AS pending_commits,
       count(DISTINCT transaction_id) AS pending_keys, min(changed_at) AS oldest_change,
       max(changed_at) AS newest_change,
       CAST(floor((epoch_us({FLOW_CLOCK_SQL}) - epoch_us(min(changed_at))) / 1000000) AS BIGINT) AS age_seconds
FROM change_log
"""
