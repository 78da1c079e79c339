"""Questions asked of the history: version counts, status moves, audit trails.

Consecutive versions of a key are paired in time order (start, then end
with open versions last, then status).  A window over one transaction's
versions holds only that transaction's changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.history import version_order
from tidemark.schema import ATTRIBUTES, KEY, RECORD, RECORD_TYPES


def key_version_counts(history: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: versions, open versions, first start, last end, and whether it ended deleted.

    ``deleted`` looks at the versions with the latest start: the maximum of
    (start_time, is 'D') picks the latest start and, among ties, any 'D'.
    """
    h = history.filter(F.col(key).isNotNull())
    latest = F.max(F.struct(F.col("start_time").alias("s"), F.coalesce(F.col("dml_type") == "D", F.lit(False)).alias("d")))
    return h.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current"), 1)).alias("open_versions"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        latest.getField("d").alias("deleted"),
    )


def _pairs(history: DataFrame, key: str) -> DataFrame:
    h = history.filter(F.col(key).isNotNull())
    w = version_order(key)
    prev = F.lag(F.struct(*[F.col(c) for c in RECORD])).over(w)
    return h.withColumn("_prev", prev).filter(F.col("_prev").isNotNull())


def status_transitions(history: DataFrame, key: str = KEY) -> DataFrame:
    """Counts of (from_status, to_status) over consecutive versions, equal moves included."""
    pairs = _pairs(history, key)
    return pairs.groupBy(
        F.col("_prev.transaction_status").alias("from_status"), F.col("transaction_status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("pairs"))


def pending_to_final(history: DataFrame, key: str = KEY) -> DataFrame:
    """Per key, from its first pending version to the first completed or failed one after it."""
    h = history.filter(F.col(key).isNotNull())
    status = F.col("transaction_status")
    pending_since = h.groupBy(key).agg(F.min(F.when(status == "pending", F.col("start_time"))).alias("pending_since")).filter(
        F.col("pending_since").isNotNull()
    )
    finals = h.filter(status.isin("completed", "failed")).join(pending_since, on=key).filter(
        F.col("start_time") > F.col("pending_since")
    )
    first_final = finals.groupBy(key, "pending_since").agg(
        F.min(F.struct(F.col("start_time").alias("at"), status.alias("status"))).alias("_f")
    )
    return first_final.select(
        key,
        "pending_since",
        F.col("_f.at").alias("final_at"),
        F.col("_f.status").alias("final_status"),
        F.timestamp_diff("SECOND", F.col("pending_since"), F.col("_f.at")).cast("bigint").alias("seconds"),
    )


def as_text(col_name: str, c):
    """A record value as text: decimals with 2 places, yyyy-MM-dd HH:mm:ss, true/false."""
    t = RECORD_TYPES[col_name].simpleString()
    if t.startswith("timestamp"):
        return F.substring(c.cast("string"), 1, 19)
    return c.cast("string")


def version_column_changes(history: DataFrame, key: str = KEY) -> DataFrame:
    """For each pair of consecutive versions, every changed column with old and new text."""
    pairs = _pairs(history, key)
    entries = F.array(
        *[
            F.when(
                ~F.col(f"_prev.{c}").eqNullSafe(F.col(c)),
                F.struct(
                    F.lit(c).alias("column_name"),
                    as_text(c, F.col(f"_prev.{c}")).alias("old_value"),
                    as_text(c, F.col(c)).alias("new_value"),
                ),
            )
            for c in ATTRIBUTES
        ]
    )
    return pairs.select(
        key, F.col("start_time").alias("changed_at"), F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("_c")
    ).select(key, "changed_at", "_c.column_name", "_c.old_value", "_c.new_value")


def lookup_key(sources: dict[str, tuple[DataFrame, str]], key_value: str, key: str = KEY) -> DataFrame:
    """Every row of each source whose key equals ``key_value`` exactly.

    ``sources`` maps a label to (table, column holding the row's time).
    The key filter is pushed into each Parquet scan.
    """
    parts = [
        df.filter(F.col(key) == F.lit(key_value)).select(*RECORD, F.lit(label).alias("source"), F.col(ts).alias("recorded_at"))
        for label, (df, ts) in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TOTAL_GROUP = ["day", "merchant_category", "transaction_status"]


def daily_totals(rows: DataFrame, sign: Column) -> DataFrame:
    """Transactions, amounts and fees per day, merchant category and status, each row counted ``sign`` times.

    The day is that of ``timestamp``.  NULL is a group of its own, and a NULL amount adds nothing.
    """
    money = {"amount": "transaction_amount", "fees": "transaction_fee"}
    signed = rows.select(
        F.col("timestamp").cast("date").alias("day"),
        *TOTAL_GROUP[1:],
        sign.cast("long").alias("transactions"),
        *[(F.coalesce(c, F.lit(0)) * sign).cast("decimal(20,2)").alias(name) for name, c in money.items()],
    )
    return add_totals(signed)


def add_totals(totals: DataFrame) -> DataFrame:
    """One row per group of several partial totals; groups in which nothing is left go."""
    money = [F.sum(c).cast("decimal(20,2)").alias(c) for c in ("amount", "fees")]
    added = totals.groupBy(*TOTAL_GROUP).agg(F.sum("transactions").alias("transactions"), *money)
    return added.filter("transactions <> 0 OR amount <> 0 OR fees <> 0")
