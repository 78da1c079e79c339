"""Ingest jobs over the landing area: listing, strict parsing, loads and exports.

Each job reads the flow's tables from a root folder and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables of the same names, for checking the jobs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.csvline import DECIMAL_PATTERN, HEADER, TIMESTAMP_PATTERN
from tidemark.plans.common import table
from tidemark.plans.state import FlowTables, run_job
from tidemark.schema import RECORD, RECORD_FIELDS
from tidemark.sources import export, landing
from tidemark.sources.tables import materialize, new_run_dir

logger = logging.getLogger(__name__)


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file copy in the landing area with its arrival time and line count."""
    return landing.list_files(table(spark, root, "landed_lines"))


LIST_LANDING_FILES_SQL = "SELECT file_name, landed_at, count(DISTINCT line_no) AS lines FROM landed_lines GROUP BY file_name, landed_at"


def _sql_value(i: int) -> str:
    raw = f"raw[{i + 1}]"
    inner = f"CASE WHEN {raw} LIKE '\"%' THEN replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"
    return f"nullif({inner}, '')"


def _sql_typed(name: str, t: str, v: str) -> tuple[str, str]:
    if t == "timestamp_ntz":
        typed = f"CASE WHEN regexp_full_match({v}, '{TIMESTAMP_PATTERN[1:-1]}') THEN TRY_CAST({v} AS TIMESTAMP) END"
        return typed, f"({v} IS NULL OR ({typed}) IS NOT NULL)"
    if t == "decimal(10,2)":
        r = f"round(CASE WHEN regexp_full_match({v}, '{DECIMAL_PATTERN[1:-1]}') THEN TRY_CAST({v} AS DECIMAL(38,18)) END, 2)"
        return f"CASE WHEN abs({r}) < 100000000 THEN CAST({r} AS DECIMAL(10,2)) END", f"({v} IS NULL OR coalesce(abs({r}) < 100000000, FALSE))"
    if t == "boolean":
        return f"CASE lower({v}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END", f"({v} IS NULL OR lower({v}) IN ('true', 'false'))"
    return v, ""


# The strict format's fields for an engine without possessive matching, which needs none.
SQL_FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,"]*)'


def _classified_sql() -> str:
    vals, oks = [], []
    for i, (name, dtype) in enumerate(RECORD_FIELDS):
        v = _sql_value(i)
        typed, ok = _sql_typed(name, dtype.simpleString(), v)
        vals.append(f"{typed} AS {name}")
        if ok:
            oks.append((name, ok))
    first_bad = "CASE " + " ".join(f"WHEN NOT {ok} THEN '{n}'" for n, ok in oks) + " END"
    return f"""
copies AS (SELECT file_name, landed_at, line_no, any_value(line) AS line FROM landed_lines GROUP BY ALL),
split AS (SELECT *, regexp_extract_all(',' || line, '{SQL_FIELD_PATTERN}', 1) AS raw FROM copies),
shaped AS (SELECT *, (len(raw) = 15 AND array_to_string(raw, ',') = line) AS fits FROM split),
cls AS (
  SELECT file_name, landed_at, line_no, line,
         CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'blank' WHEN NOT fits THEN 'bad'
              WHEN ({first_bad}) IS NULL THEN 'good' ELSE 'bad' END AS kind,
         CASE WHEN line_no = 1 OR line = '' THEN NULL WHEN NOT fits THEN 'field_count'
              WHEN ({first_bad}) IS NOT NULL THEN 'bad_value' END AS reason,
         CASE WHEN line_no <> 1 AND line <> '' AND fits THEN ({first_bad}) END AS "column",
         {", ".join(f"CASE WHEN fits THEN {v.rsplit(' AS ', 1)[0]} END AS {n}" for v, n in zip(vals, RECORD))}
  FROM shaped
),
counts AS (
  SELECT file_name, landed_at, count(*) FILTER (WHERE kind = 'good') AS good,
         count(*) FILTER (WHERE kind = 'bad') AS bad, count(*) FILTER (WHERE kind = 'blank') AS blank
  FROM cls GROUP BY file_name, landed_at
),
done AS (
  SELECT DISTINCT c.file_name, c.landed_at FROM counts c JOIN load_history h
    ON h.file_name = c.file_name AND h.status IN ('LOADED', 'PARTIALLY_LOADED') AND h.loaded_at >= c.landed_at
)"""


_GOOD_COLUMNS = "file_name, landed_at, line_no, " + ", ".join(RECORD)


def parse_landed_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every good landed line as a typed transaction row, bound by position."""
    return landing.parse_strict(table(spark, root, "landed_lines"), new_run_dir(spark, "parse_landed"))


PARSE_LANDED_STRICT_SQL = f"WITH {_classified_sql()}\nSELECT {_GOOD_COLUMNS} FROM cls WHERE kind = 'good'"


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line that breaks the format, with the reason and the failing column.

    The lines are judged once and written; bad lines and accepted rows go to
    separate tables of the run.
    """
    run = new_run_dir(spark, "quarantine_lines")
    judged = landing.classify_lines(table(spark, root, "landed_lines"))
    judged.write.partitionBy("kind").parquet(f"{run}/judged")
    back = spark.read.schema(judged.schema).parquet(f"{run}/judged")
    return landing.bad_lines(back)


QUARANTINE_BAD_LINES_SQL = f"""WITH {_classified_sql()}
SELECT file_name, landed_at, line_no, line, reason, "column" FROM cls WHERE kind = 'bad'"""


def trial_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Per file copy: lines that would load, fail, or are blank, and the verdict."""
    return landing.trial_load(table(spark, root, "landed_lines"))


TRIAL_LOAD_CHECK_SQL = f"""WITH {_classified_sql()}
SELECT file_name, landed_at, good, bad, blank, CASE WHEN bad = 0 THEN 'ok' ELSE 'reject' END AS verdict FROM counts"""


def header_mismatch_files(spark: SparkSession, root: str) -> DataFrame:
    """File copies whose header line differs from the expected column list."""
    return landing.header_mismatches(table(spark, root, "landed_lines"))


BOM = "\ufeff"
HEADER_MISMATCH_FILES_SQL = f"""
WITH h AS (SELECT file_name, landed_at, any_value(line) AS header FROM landed_lines WHERE line_no = 1 GROUP BY ALL)
SELECT file_name, landed_at, header,
       CASE WHEN regexp_replace(header, '^{BOM}', '') = '{HEADER}' THEN 'bom'
            WHEN lower(header) = lower('{HEADER}') THEN 'case'
            WHEN list_sort(string_split(header, ',')) = list_sort(string_split('{HEADER}', ',')) THEN 'order'
            ELSE 'other' END AS kind
FROM h WHERE header <> '{HEADER}'
"""


def pipe_ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per file copy, what continuous ingest does with it, with good and bad line counts."""
    return landing.copy_status(table(spark, root, "landed_lines"), table(spark, root, "load_history"))


PIPE_INGEST_STATUS_SQL = f"""WITH {_classified_sql()}
SELECT c.file_name, c.landed_at,
       CASE WHEN d.file_name IS NOT NULL THEN 'already_loaded' WHEN c.bad > 0 THEN 'skipped' ELSE 'loaded' END AS status,
       c.good, c.bad
FROM counts c LEFT JOIN done d ON d.file_name = c.file_name AND d.landed_at = c.landed_at"""


def recover_misaligned_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of landed files that a load by position rejects only because their columns stand in another order."""
    return landing.recover_misaligned(table(spark, root, "landed_lines"), new_run_dir(spark, "recover_misaligned"))


def load_history_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed copy of a loaded file: reported rows against good lines now."""
    return landing.load_reconcile(table(spark, root, "landed_lines"), table(spark, root, "load_history"))


LOAD_HISTORY_RECONCILE_SQL = f"""WITH {_classified_sql()},
rep AS (SELECT file_name, arg_max(rows_loaded, loaded_at) AS reported FROM load_history WHERE status = 'LOADED' GROUP BY file_name)
SELECT c.file_name, c.landed_at, r.reported, c.good, r.reported <> c.good AS differs
FROM counts c JOIN rep r ON r.file_name = c.file_name"""


def copy_into_staging(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Bulk load of the copies not loaded before; nothing at all when one of them has a bad line.

    On success the rows are appended to staging and the loaded copies to the
    load history, both in the state folder, where the next load finds them.
    A load that fails leaves its reason there.
    """

    def work(flow: FlowTables) -> DataFrame:
        run = f"{flow.folder}/lines"
        try:
            rows = landing.copy_into(flow.read("landed_lines"), flow.read("load_history"), run)
        except landing.LoadError as error:
            logger.error("bulk load: %s", error)
            flow.fail(str(error))
            return landing.good_rows(spark.read.parquet(f"{run}/_selected")).limit(0)
        if not rows.isEmpty():
            flow.append("txn_staged", landing.as_staged(rows))
            flow.append("load_history", landing.load_record(rows))
        return rows

    return run_job(spark, root, state, "copy_into", work)


COPY_INTO_STAGING_SQL = f"""WITH {_classified_sql()},
sel AS (SELECT c.* FROM cls c WHERE NOT EXISTS (
  SELECT 1 FROM done d WHERE d.file_name = c.file_name AND d.landed_at = c.landed_at))
SELECT {_GOOD_COLUMNS} FROM sel
WHERE kind = 'good' AND NOT EXISTS (SELECT 1 FROM sel WHERE kind = 'bad')"""


INGEST_STATUS = StructType().add("file_name", "string").add("landed_at", "timestamp_ntz").add("status", "string").add("good", "long").add("bad", "long")


def stage_copies(spark: SparkSession, root: str, state: str, lines: DataFrame) -> None:
    """Take whole file copies into the staging table of ``state``, and note there what became of each.

    A copy is 'loaded', or left out as 'already_loaded' (by another loader) or
    for 'bad_lines'.  Its rows, its status and its load record are committed
    together, and a copy with a status is never taken again, so it may be
    handed over once more after a failure.
    """

    def work(flow: FlowTables) -> None:
        known = flow.read("ingest_status", INGEST_STATUS)
        new = lines.join(known.select(*landing.COPY), on=landing.COPY, how="left_anti")
        judged = materialize(landing.classify_lines(new), f"{flow.folder}/judged", "zstd")
        # What this loader loaded says nothing about older copies of the same file that arrive later.
        own = known.filter("status = 'loaded'").select("file_name", F.col("landed_at").alias("loaded_at"))
        others = flow.read("load_history").join(own, on=["file_name", "loaded_at"], how="left_anti")
        rows, skipped = landing.ingestible_rows(new, others, judged)
        counts = landing.copy_counts(judged).join(skipped.select(*landing.COPY, "reason"), on=landing.COPY, how="left")
        status = counts.withColumn("status", F.coalesce("reason", F.lit("loaded"))).select(*INGEST_STATUS.names)
        flow.append("txn_staged", landing.as_staged(rows))
        flow.append("load_history", landing.load_record(rows))
        flow.append("ingest_status", status)

    run_job(spark, root, state, "ingest", work)


def live_ingest_status(spark: SparkSession, root: str, state: str) -> DataFrame:
    """What continuous ingest has done with each landed copy so far; one that it has not taken yet is 'waiting'."""
    known = FlowTables(spark, root, state, "").read("ingest_status", INGEST_STATUS)
    landed = table(spark, root, "landed_lines").select(*landing.COPY).distinct()
    waiting = landed.join(known, on=landing.COPY, how="left_anti").withColumn("status", F.lit("waiting"))
    return known.unionByName(waiting, allowMissingColumns=True)


def csv_export_batch(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """The current table as lines of the strict format, also written as CSV files named by export time."""
    current = table(spark, root, "txn_current")
    lines = export.csv_lines(current)
    export.write_csv_batch(current, new_run_dir(spark, "csv_export"), at or export.export_time(spark, root))
    return lines


def _csv_field_sql(name: str, t: str) -> str:
    if t == "timestamp_ntz":
        return f"coalesce(strftime({name}, '%Y-%m-%d %H:%M:%S'), '')"
    if t == "boolean":
        return f"coalesce(CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END, '')"
    if t.startswith("decimal"):
        return f"coalesce(CAST({name} AS VARCHAR), '')"
    quote = (
        f"({name} = '' OR regexp_matches({name}, '[,\"\\r\\n]') OR starts_with({name}, ' ') OR ends_with({name}, ' '))"
    )
    return f"coalesce(CASE WHEN {quote} THEN '\"' || replace({name}, '\"', '\"\"') || '\"' ELSE {name} END, '')"


CSV_EXPORT_BATCH_SQL = (
    "SELECT transaction_id, "
    + " || ',' || ".join(_csv_field_sql(n, t.simpleString()) for n, t in RECORD_FIELDS)
    + " AS line FROM txn_current"
)


def land_new_files(spark: SparkSession, root: str, landing_dir: str | None = None) -> DataFrame:
    """Deliver each file copy into a landing folder once, line for line; returns the delivered lines.

    With the ``landing_dir`` of earlier runs, only copies that these have not
    delivered are.
    """
    return landing.land_files(table(spark, root, "landed_lines"), landing_dir or new_run_dir(spark, "landing"))


LAND_NEW_FILES_SQL = "SELECT file_name, landed_at, line_no, any_value(line) AS line FROM landed_lines GROUP BY file_name, landed_at, line_no"
