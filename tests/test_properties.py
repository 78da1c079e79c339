"""Invariants of change capture and history over random edit sequences (Hypothesis).

Each example is a few steps of inserts, updates and deletes on unique keys
with a rising clock.  Every step's snapshot difference becomes a commit of
a change log; the history is then built once commit by commit and checked.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import changes, history
from tidemark.schema import CURRENT, RECORD, change_log_schema, current_schema, history_schema

STATUSES = ["pending", "completed", "failed", "null"]
T0 = dt.datetime(2026, 1, 1)

step = st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.one_of(st.just("delete"), st.sampled_from(STATUSES)), max_size=4)


def _row(key: str, status, at):
    return {
        "transaction_id": key, "timestamp": T0, "customer_id": "C", "account_id": "A", "transaction_type": "debit",
        "transaction_amount": Decimal("10.00"), "currency": "AUD", "merchant_name": "M", "merchant_category": "retail",
        "transaction_status": status, "fraud_flag": False, "payment_method": "credit_card", "location": "X, Y",
        "foreign_transaction": False, "transaction_fee": Decimal("1.00"), "update_timestamp": at,
    }


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(step, min_size=1, max_size=3))
def test_feeds_and_history_keep_their_invariants(spark, steps):
    # A step maps a key to a new status ("null" for a NULL status) or to "delete".
    state: dict = {}
    snapshots = [dict(state)]
    for edits in steps:
        for k, v in edits.items():
            if v == "delete":
                state.pop(k, None)
            else:
                state[k] = None if v == "null" else v
        snapshots.append(dict(state))
    frames = [
        spark.createDataFrame([_row(k, s, T0) for k, s in snap.items()], current_schema()) for snap in snapshots
    ]
    feeds = []
    for i in range(1, len(frames)):
        at = T0 + dt.timedelta(minutes=i)
        feed = changes.table_changes(frames[i - 1], frames[i], CURRENT)
        # Applying the feed to the old snapshot gives the new one.
        rebuilt = Counter(tuple(r) for r in frames[i - 1].select(*CURRENT).collect())
        for r in feed.collect():
            t = tuple(r[c] for c in CURRENT)
            rebuilt[t] += 1 if r["change_action"] == "INSERT" else -1
        assert +rebuilt == Counter(tuple(r) for r in frames[i].select(*CURRENT).collect())
        feeds.append(feed.withColumns({"change_version": F.lit(i).cast("bigint"), "changed_at": F.lit(at).cast("timestamp_ntz")}))
    log = feeds[0]
    for f in feeds[1:]:
        log = log.unionByName(f)
    log = spark.createDataFrame(log.select(*change_log_schema().names).collect(), change_log_schema())
    # Netting all feeds equals the difference of the first and last snapshots.
    net = Counter((r["transaction_id"], r["transaction_status"], r["change_action"]) for r in changes.net_changes(log).collect())
    direct = Counter(
        (r["transaction_id"], r["transaction_status"], r["change_action"]) for r in changes.table_changes(frames[0], frames[-1], CURRENT).collect()
    )
    assert net == direct
    h = history.scd2_merge_per_commit(spark.createDataFrame([], history_schema()), log).collect()
    open_rows = [r for r in h if r["is_current"]]
    assert Counter((r["transaction_id"], r["transaction_status"]) for r in open_rows) == Counter(snapshots[-1].items())
    for r in h:
        assert r["is_current"] == (r["end_time"] is None) == (r["dml_type"] == "I")
    by_key: dict = {}
    for r in h:
        by_key.setdefault(r["transaction_id"], []).append(r)
    for rows in by_key.values():
        rows.sort(key=lambda r: r["start_time"])
        for a, b in zip(rows, rows[1:]):
            assert a["end_time"] is not None and a["end_time"] <= b["start_time"]
            if a["end_time"] < b["start_time"]:
                assert a["dml_type"] == "D"
    assert RECORD[0] == "transaction_id"
