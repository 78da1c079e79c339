"""Data-quality and profiling jobs over staging and the current table.

Each job reads the flow's tables from a root folder and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables of the same names, for checking the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import quality as q
from tidemark.operators import sketches
from tidemark.operators.dml import truncate
from tidemark.plans.common import RECORD_LIST, table, written
from tidemark.plans.state import run_job
from tidemark.schema import ATTRIBUTES, CHANGE_LOG, CURRENT, FLOW_TABLES, HISTORY, STAGED

CURRENT_LIST = ", ".join(CURRENT)
STAGED_LIST = ", ".join(STAGED)


def _flow_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: table(spark, root, t) for t in FLOW_TABLES}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every table in the flow."""
    return q.row_counts(_flow_tables(spark, root))


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in FLOW_TABLES)


def column_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in every column of every table in the flow."""
    return q.null_counts(_flow_tables(spark, root))


def column_null_counts_sql(columns: dict[str, list[str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM {t}"
        for t, cols in columns.items()
        for c in cols
    )


COLUMN_NULL_COUNTS_SQL = column_null_counts_sql(
    {
        "txn_staged": STAGED,
        "txn_current": CURRENT,
        "txn_history": HISTORY,
        "change_log": CHANGE_LOG,
        "landed_lines": ["file_name", "line_no", "line", "landed_at"],
        "load_history": ["file_name", "loaded_at", "status", "rows_loaded", "first_error"],
    }
)


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids held by more than one current row."""
    return q.unique_violations(table(spark, root, "txn_current"))


UNIQUE_KEY_VIOLATIONS_SQL = f"""
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT {CURRENT_LIST}, count(*) AS n FROM txn_current WHERE transaction_id IS NOT NULL GROUP BY ALL)
GROUP BY transaction_id HAVING sum(n) >= 2
"""


def dedup_latest_by_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """The current table with one entry per id: latest by transaction time, then by insert time."""
    return written(spark, "dedup_latest", q.dedup_latest(table(spark, root, "txn_current")), "txn_current")


DEDUP_LATEST_BY_TIMESTAMP_SQL = f"""
WITH d AS (SELECT DISTINCT {CURRENT_LIST} FROM txn_current WHERE transaction_id IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY transaction_id ORDER BY timestamp DESC NULLS LAST,
                                      update_timestamp DESC NULLS LAST) AS rk FROM d)
SELECT {CURRENT_LIST} FROM r WHERE rk = 1
UNION ALL
SELECT {CURRENT_LIST} FROM txn_current WHERE transaction_id IS NULL
"""


def null_key_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows without a usable transaction id, written apart from the rows that may be merged."""
    staged = table(spark, root, "txn_staged")
    mergeable = staged.filter(q.has_usable_key())
    return written(spark, "null_key_quarantine", q.missing_key_rows(staged), "quarantine", {"mergeable": mergeable})


NULL_KEY_QUARANTINE_SQL = f"""
SELECT {STAGED_LIST} FROM txn_staged
WHERE transaction_id IS NULL OR regexp_replace(transaction_id, '^\\s+|\\s+$', '', 'g') = ''
"""


def staged_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered into staging more than once, with their number of copies."""
    return q.repeated_rows(table(spark, root, "txn_staged").select(*STAGED))


STAGED_DUPLICATE_ROWS_SQL = f"SELECT {STAGED_LIST}, count(*) AS copies FROM txn_staged GROUP BY ALL HAVING count(*) >= 2"


def domain_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged values outside the record's allowed domains."""
    return q.domain_violations(table(spark, root, "txn_staged"))


DOMAIN_VALUE_CHECK_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM txn_staged "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
        for c, vals in q.DOMAINS.items()
    ]
    + [
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM txn_staged "
        f"WHERE {c} < {lo} OR {c} > {hi} GROUP BY {c}"
        for c, (lo, hi) in q.RANGES.items()
    ]
)


def staged_batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per staged batch: size, repeats, missing and distinct keys, time span."""
    return q.batch_profile(table(spark, root, "txn_staged"))


STAGED_BATCH_PROFILE_SQL = f"""
SELECT batch_id, min(file_name) AS file_name, min(loaded_at) AS loaded_at, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {STAGED_LIST} FROM txn_staged s2 WHERE s2.batch_id = s.batch_id)) AS distinct_rows,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_keys, count(DISTINCT transaction_id) AS distinct_keys,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM txn_staged s GROUP BY batch_id
"""


def near_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staged ids equal to a stored id only after trimming and lower-casing."""
    return q.near_duplicate_keys(table(spark, root, "txn_staged"), table(spark, root, "txn_current"))


NEAR_DUPLICATE_KEYS_SQL = """
SELECT DISTINCT s.batch_id, s.transaction_id AS staged_key, c.transaction_id AS stored_key
FROM txn_staged s JOIN txn_current c
  ON lower(regexp_replace(s.transaction_id, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(c.transaction_id, '^\\s+|\\s+$', '', 'g'))
WHERE s.transaction_id <> c.transaction_id
"""


def matched_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, stored ids matched by several staged rows (a type 1 merge would fail)."""
    return q.matched_key_conflicts(table(spark, root, "txn_staged"), table(spark, root, "txn_current"))


MATCHED_KEY_CONFLICTS_SQL = f"""
SELECT batch_id, transaction_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT batch_id, {RECORD_LIST}, count(*) AS n FROM txn_staged WHERE transaction_id IS NOT NULL GROUP BY ALL)
WHERE transaction_id IN (SELECT transaction_id FROM txn_current)
GROUP BY batch_id, transaction_id HAVING sum(n) >= 2
"""


def row_change_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each staged row against each stored row of its id: whether and where it changes anything."""
    return q.row_change_flags(table(spark, root, "txn_staged"), table(spark, root, "txn_current"))


ROW_CHANGE_FLAGS_SQL = f"""
SELECT s.batch_id, s.transaction_id,
       {" OR ".join(f"coalesce(s.{c} <> c.{c}, FALSE)" for c in ATTRIBUTES)} AS changed,
       {" OR ".join(f"s.{c} IS DISTINCT FROM c.{c}" for c in ATTRIBUTES)} AS changed_null_safe,
       list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in ATTRIBUTES)}], lambda x: x IS NOT NULL) AS changed_columns
FROM txn_staged s JOIN txn_current c ON s.transaction_id = c.transaction_id
"""


def late_update_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows that would overwrite a newer stored transaction."""
    return q.late_updates(table(spark, root, "txn_staged"), table(spark, root, "txn_current"))


LATE_UPDATE_REPORT_SQL = """
SELECT DISTINCT s.batch_id, s.transaction_id, s.timestamp AS staged_timestamp, c.timestamp AS stored_timestamp
FROM txn_staged s JOIN txn_current c ON s.transaction_id = c.transaction_id
WHERE c.timestamp > s.timestamp
"""


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows in the current table's shape, the insert time defaulting to the load time."""
    from tidemark.schema import RECORD_FIELDS

    cols = [(n, t.simpleString()) for n, t in RECORD_FIELDS] + [("update_timestamp", "timestamp_ntz")]
    return q.conform(table(spark, root, "txn_staged"), cols, defaults={"update_timestamp": "loaded_at"})


CONFORM_TO_SCHEMA_SQL = f"SELECT {RECORD_LIST}, loaded_at AS update_timestamp FROM txn_staged"


def truncate_table(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The staging table emptied, its schema kept; later jobs with the same state folder find it empty."""
    return run_job(spark, root, state, "truncate", lambda flow: flow.write("txn_staged", truncate(flow.read("txn_staged"))))


TRUNCATE_TABLE_SQL = f"SELECT {STAGED_LIST} FROM txn_staged LIMIT 0"


def approx_distinct_keys_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct transaction ids per staged batch (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_per_batch(table(spark, root, "txn_staged"))


def approx_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per merchant category."""
    return sketches.amount_percentiles(table(spark, root, "txn_current"))


def staged_key_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Propose a trimmed, lower-cased form of every transaction id, and count the ids it would fold together."""
    return q.normalised_keys(table(spark, root, "txn_staged"), table(spark, root, "txn_current"))


STAGED_KEY_NORMALISE_SQL = f"""
WITH ids AS (
  SELECT transaction_id, CAST(sum(s) AS BIGINT) AS staged_rows, CAST(sum(c) AS BIGINT) AS stored_rows,
         nullif(lower(regexp_replace(transaction_id, '^{q.WHITE_SPACE}+|{q.WHITE_SPACE}+$', '', 'g')), '') AS proposed_key
  FROM (SELECT transaction_id, 1 AS s, 0 AS c FROM txn_staged UNION ALL SELECT transaction_id, 0, 1 FROM txn_current)
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT transaction_id, proposed_key, staged_rows, stored_rows,
       CASE WHEN proposed_key IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY proposed_key) END AS forms
FROM ids
"""
