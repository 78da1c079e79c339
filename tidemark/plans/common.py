"""Shared pieces of the named jobs: table access and the flow's clock.

Jobs that need a point in time and are not given one use the *flow clock*:
one second after the latest moment any history or change-log row records,
so that every stored version and change lies before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import RECORD
from tidemark.sources.tables import materialize, new_run_dir, read_table

RECORD_LIST = ", ".join(RECORD)
# Stands for "the latest moment on record" while the tables are empty.
NO_TIME = dt.datetime(1970, 1, 1)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def flow_clock(spark: SparkSession, root: str) -> dt.datetime:
    """One second after the latest start, end or change time on record."""
    h = table(spark, root, "txn_history").agg(F.max("start_time").alias("a"), F.max("end_time").alias("b"))
    c = table(spark, root, "change_log").agg(F.max("changed_at").alias("a"), F.lit(None).cast("timestamp_ntz").alias("b"))
    row = h.unionByName(c).agg(F.greatest(F.max("a"), F.max("b")).alias("t")).first()
    return (row["t"] or NO_TIME) + dt.timedelta(seconds=1)


# The same clock in DuckDB SQL, for the statements that check the jobs.
FLOW_CLOCK_SQL = (
    "(SELECT greatest((SELECT max(start_time) FROM txn_history), (SELECT max(end_time) FROM txn_history),"
    " (SELECT max(changed_at) FROM change_log)) + INTERVAL 1 SECOND)"
)


def history_midpoint(spark: SparkSession, root: str) -> dt.datetime:
    """The moment halfway between the history's first and last version start."""
    r = table(spark, root, "txn_history").agg(F.min("start_time").alias("a"), F.max("start_time").alias("b")).first()
    return r["a"] + (r["b"] - r["a"]) // 2 if r["a"] else NO_TIME


def history_last_start(spark: SparkSession, root: str) -> dt.datetime:
    return table(spark, root, "txn_history").agg(F.max("start_time").alias("t")).first()["t"] or NO_TIME


HISTORY_MIDPOINT_SQL = (
    "(SELECT make_timestamp((epoch_us(min(start_time)) + epoch_us(max(start_time))) // 2) FROM txn_history)"
)
HISTORY_LAST_START_SQL = "(SELECT max(start_time) FROM txn_history)"


def written(spark: SparkSession, job: str, result: DataFrame, name: str, extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write a job's result in a new run folder, then any side tables, such as offsets; return the result as written."""
    run = new_run_dir(spark, job)
    out = materialize(result, f"{run}/{name}")
    for side, df in (extra or {}).items():
        df.write.parquet(f"{run}/{side}")
    return out
