"""Streaming jobs run to completion over the flow's tables.

Each job starts its stream with an ``availableNow`` trigger, waits until
everything present has been consumed, and returns the resulting table.
``state`` names the folder that holds its tables and offsets: with the
folder of an earlier run, a job takes in only what has arrived since.  By
default each run starts afresh in a new folder under the session's shared
work folder.  To run without end, start the functions of
:mod:`tidemark.streaming.jobs` with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import history as hist
from tidemark.plans.common import table
from tidemark.plans.history import scd2_apply_per_commit
from tidemark.plans.ingest import _GOOD_COLUMNS, _classified_sql, stage_copies
from tidemark.plans.state import FlowTables
from tidemark.plans.upserts import upsert_change_log
from tidemark.schema import HISTORY, change_log_schema, staged_schema
from tidemark.sources import landing
from tidemark.sources.tables import new_run_dir
from tidemark.streaming import jobs
from tidemark.streaming.store import HistoryStore, SnapshotTable

DRAIN = {"availableNow": True}


def _landed_schema(spark: SparkSession, root: str):
    return table(spark, root, "landed_lines").schema


def scd2_scheduled_stream(spark: SparkSession, root: str, state: str | None = None, trigger: dict = DRAIN) -> DataFrame:
    """The history kept up to date by the scheduled type 2 task, which takes in each commit of the change log once.

    ``state`` is a folder that other jobs may use at the same time: the task
    sees the changes that they log there.  A trigger that never ends keeps
    this call waiting; run it in a thread of its own then.
    """
    state = state or new_run_dir(spark, "scd2_stream")
    _versions(spark, root, state, trigger).awaitTermination()
    return FlowTables(spark, root, state, "").read("txn_history")


def history_open_closed_split(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The history as closed versions, which are only ever added to, and one snapshot of the open ones.

    The versions that ``txn_history`` holds as closed stay where they are;
    the state folder takes the open ones and those that this job closes.
    ``appended`` marks the versions closed by this run.
    """
    run = state or new_run_dir(spark, "history_split")
    changes = jobs.stream_table(spark, root, "change_log", change_log_schema())
    given = table(spark, root, "txn_history")
    store = HistoryStore(spark, f"{run}/history")
    before = store.markers.committed()
    jobs.scd2_stream(changes, given.filter("is_current"), run, DRAIN).awaitTermination()
    new = [v for v in store.markers.committed() if v not in before]
    part = lambda rows, name, appended: rows.withColumns({"part": F.lit(name), "appended": F.lit(appended)})
    closed = given.filter("NOT is_current").select(*HISTORY).unionByName(store.closed_rows(given, before))
    return part(closed, "closed", False).unionByName(part(store.closed_rows(given, new), "closed", True)).unionByName(part(store.open_rows(given), "open", False))


def daily_totals_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Daily reporting totals of the current transactions, kept up to date from the change log."""
    run = state or new_run_dir(spark, "daily_totals")
    changes = jobs.stream_table(spark, root, "change_log", change_log_schema())
    jobs.totals_stream(changes, table(spark, root, "txn_history").filter("is_current"), run, DRAIN).awaitTermination()
    return SnapshotTable(spark, f"{run}/totals").read()


DAILY_TOTALS_STREAM_SQL = """
WITH images AS (
  SELECT timestamp, merchant_category, transaction_status, transaction_amount, transaction_fee, 1 AS n FROM txn_history WHERE is_current
  UNION ALL
  SELECT timestamp, merchant_category, transaction_status, transaction_amount, transaction_fee, CASE change_action WHEN 'INSERT' THEN 1 ELSE -1 END FROM change_log)
SELECT CAST(timestamp AS DATE) AS day, merchant_category, transaction_status, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(coalesce(sum(n * transaction_amount), 0) AS DECIMAL(20,2)) AS amount, CAST(coalesce(sum(n * transaction_fee), 0) AS DECIMAL(20,2)) AS fees
FROM images GROUP BY ALL HAVING sum(n) <> 0 OR coalesce(sum(n * transaction_amount), 0) <> 0 OR coalesce(sum(n * transaction_fee), 0) <> 0"""


def scd1_scheduled_stream(spark: SparkSession, root: str, state: str | None = None, trigger: dict = DRAIN) -> DataFrame:
    """The current table kept up to date by the scheduled type 1 task, which empties staging as it applies its batches.

    ``state`` may be shared as for :func:`scd2_scheduled_stream`: the task
    takes batches that other jobs stage there, and logs the changes of each
    batch as a commit of its own, from which the history follows.
    """
    state = state or new_run_dir(spark, "scd1_stream")
    _upserts(spark, root, state, trigger).awaitTermination()
    return FlowTables(spark, root, state, "").read("txn_current")


def _upserts(spark: SparkSession, root: str, state: str, trigger: dict) -> StreamingQuery:
    staged = jobs.stream_table(spark, root, "txn_staged", staged_schema())
    return jobs.whenever_changed(staged, state, lambda: upsert_change_log(spark, root, state), f"{state}/scd1_checkpoint", trigger)


def _versions(spark: SparkSession, root: str, state: str, trigger: dict) -> StreamingQuery:
    changes = jobs.stream_table(spark, root, "change_log", change_log_schema())
    return jobs.whenever_changed(changes, state, lambda: scd2_apply_per_commit(spark, root, state), f"{state}/scd2_checkpoint", trigger)


def scheduled_flow(spark: SparkSession, root: str, state: str | None = None, trigger: dict = DRAIN) -> DataFrame:
    """The history after ingest, type 1 upsert and type 2 history have worked on the same tables at the same time.

    Each is a scheduled task of its own: ingest stages landed file copies, the
    upsert applies what is staged and logs its changes, and the history takes
    in the log.  None waits for another; rows that come while a task works are
    left to its next run.  When all have drained their input,
    the last two run once more for what came after they had ended.
    """
    state = state or new_run_dir(spark, "scheduled_flow")
    landed = jobs.stream_table(spark, root, "landed_lines", _landed_schema(spark, root))
    ingest = jobs.whole_copies(landed, lambda lines: stage_copies(spark, root, state, lines), f"{state}/ingest_stream", trigger)
    for task in (ingest, _upserts(spark, root, state, trigger), _versions(spark, root, state, trigger)):
        task.awaitTermination()
    upsert_change_log(spark, root, state)
    return scd2_apply_per_commit(spark, root, state)


def auto_ingest_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Staging as continuous ingest fills it from the landing area."""
    run = state or new_run_dir(spark, "auto_ingest")
    landed = jobs.stream_table(spark, root, "landed_lines", _landed_schema(spark, root))
    jobs.ingest_stream(landed, table(spark, root, "load_history"), run, DRAIN).awaitTermination()
    staged = jobs.staged_rows(spark, run)
    return landing.good_rows(landing.classify_lines(table(spark, root, "landed_lines").limit(0))) if staged is None else staged


AUTO_INGEST_STREAM_SQL = f"""WITH {_classified_sql()}
SELECT {_GOOD_COLUMNS} FROM cls c
WHERE kind = 'good'
  AND NOT EXISTS (SELECT 1 FROM done d WHERE d.file_name = c.file_name AND d.landed_at = c.landed_at)
  AND NOT EXISTS (SELECT 1 FROM counts n WHERE n.file_name = c.file_name AND n.landed_at = c.landed_at AND n.bad > 0)"""


def ingest_to_history_end_to_end(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The history after the whole flow runs continuously from landed files.

    The history first takes in the unconsumed change log, commit by commit;
    then each newly landed good file copy is staged, upserted into the
    current table and recorded as versions.
    """
    run = state or new_run_dir(spark, "end_to_end")
    history = hist.scd2_merge_per_commit(table(spark, root, "txn_history"), table(spark, root, "change_log"))
    landed = jobs.stream_table(spark, root, "landed_lines", _landed_schema(spark, root))
    jobs.end_to_end_stream(
        landed, table(spark, root, "load_history"), table(spark, root, "txn_current"), history, run, DRAIN
    ).awaitTermination()
    return HistoryStore(spark, f"{run}/history").read(history)
