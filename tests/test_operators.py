"""Operators on small rows built here, including NULLs, repeats and odd keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import csvline
from tidemark.functions.csvline import format_line
from tidemark.operators import changes, history, merge
from tidemark.operators.dml import add_column, delete_where, truncate, update_where
from tidemark.schema import CURRENT, HISTORY, current_schema, history_schema, staged_schema
from tidemark.sources import landing

T0 = dt.datetime(2024, 2, 1, 0, 1, 0)
T1 = dt.datetime(2024, 2, 1, 0, 2, 0)
T2 = dt.datetime(2024, 2, 1, 0, 3, 0)


def rec(key, status="pending", amount="10.00", merchant="Shop", ts=T0):
    return {
        "transaction_id": key,
        "timestamp": ts,
        "customer_id": "C1",
        "account_id": "A1",
        "transaction_type": "debit",
        "transaction_amount": Decimal(amount) if amount is not None else None,
        "currency": "AUD",
        "merchant_name": merchant,
        "merchant_category": "retail",
        "transaction_status": status,
        "fraud_flag": False,
        "payment_method": "credit_card",
        "location": "City, Country",
        "foreign_transaction": False,
        "transaction_fee": Decimal("1.00"),
    }


def current_df(spark, rows):
    return spark.createDataFrame([{**r, "update_timestamp": T0} for r in rows], current_schema())


def staged_df(spark, rows, batch=1, at=T1):
    return spark.createDataFrame([{**r, "batch_id": batch, "file_name": "f.csv", "loaded_at": at} for r in rows], staged_schema())


def test_merge_ignores_change_to_null_unless_null_safe(spark):
    cur = current_df(spark, [rec("k", merchant="x")])
    batch = staged_df(spark, [rec("k", merchant=None)])
    assert merge.scd1_merge(cur, batch).collect()[0]["merchant_name"] == "x"
    assert merge.scd1_merge(cur, batch, null_safe=True).collect()[0]["merchant_name"] is None


def test_merge_of_unique_keys_equals_the_general_one(spark):
    cur = current_df(spark, [rec("a"), rec("a"), rec("b"), rec(None)])
    source = staged_df(spark, [rec("a", status="failed"), rec("c"), rec(None, status="failed")])
    clauses = dict(
        when_matched=[merge.UpdateClause(set={"transaction_status": lambda t, s: s["transaction_status"]})],
        when_not_matched=[merge.InsertClause(values={c: (lambda s, c=c: s[c]) for c in ("transaction_id", "transaction_status")})],
    )
    general, direct = (merge.merge(cur, source, ["transaction_id"], **clauses, unique=u) for u in (False, True))
    found = sorted((r["transaction_id"] or "", r["transaction_status"]) for r in direct.collect())
    assert found == [("", "failed"), ("", "pending"), ("a", "failed"), ("a", "failed"), ("b", "pending"), ("c", "pending")]
    assert general.exceptAll(direct).isEmpty() and direct.exceptAll(general).isEmpty()


def test_merge_real_change_carries_null(spark):
    cur = current_df(spark, [rec("k", amount="1.00", merchant="x")])
    out = merge.scd1_merge(cur, staged_df(spark, [rec("k", amount="2.00", merchant=None)])).collect()
    assert (out[0]["transaction_amount"], out[0]["merchant_name"], out[0]["update_timestamp"]) == (Decimal("2.00"), None, T0)


def test_merge_null_keys_never_match_and_new_duplicates_all_insert(spark):
    cur = current_df(spark, [rec(None)])
    out = merge.scd1_merge(cur, staged_df(spark, [rec(None), rec("n", "a"), rec("n", "b")]))
    assert out.count() == 4


def test_merge_fails_when_a_row_matches_twice(spark):
    cur = current_df(spark, [rec("k")])
    with pytest.raises(merge.MergeConflictError):
        merge.scd1_merge(cur, staged_df(spark, [rec("k", "completed"), rec("k", "completed")]))


def test_late_row_overwrites_in_plain_merge(spark):
    cur = current_df(spark, [rec("k", ts=T2)])
    out = merge.scd1_merge(cur, staged_df(spark, [rec("k", status="failed", ts=T0)])).collect()
    assert out[0]["transaction_status"] == "failed"


def test_update_and_delete_leave_null_condition_rows(spark):
    cur = current_df(spark, [rec("k"), rec(None)])
    up = update_where(cur, F.col("transaction_id") == "k", {"transaction_status": F.lit("completed")})
    assert sorted((r["transaction_id"] or "", r["transaction_status"]) for r in up.collect()) == [("", "pending"), ("k", "completed")]
    assert [r["transaction_id"] for r in delete_where(cur, F.col("transaction_id") == "k").collect()] == [None]
    assert truncate(cur).count() == 0 and truncate(cur).schema == cur.schema
    assert add_column(cur, "note", "string").columns == CURRENT + ["note"]


def test_update_then_delete_flow_into_history(spark):
    """A key inserted, updated, then deleted ends as two closed versions."""
    empty = spark.createDataFrame([], history_schema())
    cur0 = current_df(spark, [])
    cur1 = current_df(spark, [rec("k")])
    cur2 = update_where(cur1, F.col("transaction_id") == "k", {"transaction_status": F.lit("completed")})
    cur3 = delete_where(cur2, F.col("transaction_id") == "k")
    h = empty
    for before, after, at, version in [(cur0, cur1, T0, 1), (cur1, cur2, T1, 2), (cur2, cur3, T2, 3)]:
        feed = changes.table_changes(before, after, CURRENT).withColumns(
            {"change_version": F.lit(version).cast("bigint"), "changed_at": F.lit(at).cast("timestamp_ntz")}
        )
        h = history.scd2_merge(h, feed, at)
    rows = sorted((r["transaction_status"], r["start_time"], r["end_time"], r["is_current"], r["dml_type"]) for r in h.collect())
    assert rows == [("completed", T1, T2, False, "D"), ("pending", T0, T1, False, "U")]


def test_net_change_cancels_insert_then_delete(spark):
    log = spark.createDataFrame(
        [
            {**rec("k"), "update_timestamp": T0, "change_action": "INSERT", "is_update": False, "change_version": 1, "changed_at": T0},
            {**rec("k"), "update_timestamp": T0, "change_action": "DELETE", "is_update": False, "change_version": 2, "changed_at": T1},
        ],
        "transaction_id string, timestamp timestamp_ntz, customer_id string, account_id string, transaction_type string, "
        "transaction_amount decimal(10,2), currency string, merchant_name string, merchant_category string, "
        "transaction_status string, fraud_flag boolean, payment_method string, location string, foreign_transaction boolean, "
        "transaction_fee decimal(10,2), update_timestamp timestamp_ntz, change_action string, is_update boolean, "
        "change_version bigint, changed_at timestamp_ntz",
    )
    assert changes.net_changes(log).count() == 0
    assert changes.net_changes(log, offset=1).collect()[0]["change_action"] == "DELETE"


def test_csv_line_round_trips_through_strict_parser(spark):
    # Made-up merchant names with the characters the format must quote.
    names = ['Shop "7"', " padded ", "a,b", "tab\there", "back\\slash", "Café", "line\nbreak"]
    rows = [rec(f"k{i}", merchant=n) for i, n in enumerate(names)] + [rec("kn", amount=None, merchant=None)]
    df = current_df(spark, rows)
    lines = df.select(F.lit("f").alias("file_name"), F.lit(T0).cast("timestamp_ntz").alias("landed_at"), format_line().alias("line"))
    lines = lines.withColumn("line_no", F.monotonically_increasing_id() + 2)
    back = landing.good_rows(landing.classify_lines(lines)).select(*[c for c in CURRENT if c != "update_timestamp"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.drop("update_timestamp").collect()), key=str)
    # An empty text is written as "" and, like every empty field, reads back as NULL.
    empty = current_df(spark, [rec("e", merchant="")]).select(format_line().alias("line")).collect()[0]["line"]
    assert ',"",' in empty


def test_bad_lines_get_reasons(spark):
    good = "k,2026-01-01 00:00:00,c,a,debit,10.00,AUD,m,retail,pending,True,credit_card,\"x, y\",false,1.00"
    cases = {
        2: (good, None, None),
        3: (good.replace("10.00", '"1,5"'), "bad_value", "transaction_amount"),
        4: (good.replace(",1.00", ""), "field_count", None),
        5: (good.replace("True", "yes"), "bad_value", "fraud_flag"),
        6: (good.replace("2026-01-01 00:00:00", "01/01/2026"), "bad_value", "timestamp"),
        7: (good.replace("10.00", "100000000.00"), "bad_value", "transaction_amount"),
    }
    rows = [("f", T0, 1, "header")] + [("f", T0, n, line) for n, (line, _, _) in cases.items()] + [("f", T0, 8, "")]
    landed = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no bigint, line string")
    out = {r["line_no"]: (r["reason"], r["column"]) for r in landing.classify_lines(landed).collect()}
    assert all(out[n] == (reason, column) for n, (_, reason, column) in cases.items())
    assert landing.trial_load(landed).collect()[0][2:] == (1, 5, 1, "reject")


def test_history_rules_flag_each_problem(spark):
    h = spark.createDataFrame(
        [
            {**rec("k"), "start_time": T0, "end_time": T2, "is_current": False, "dml_type": "U"},
            {**rec("k", "completed"), "start_time": T1, "end_time": None, "is_current": True, "dml_type": "I"},
            {**rec("k", "failed"), "start_time": T2, "end_time": None, "is_current": True, "dml_type": "U"},
        ],
        history_schema(),
    )
    issues = sorted(r["issue"] for r in history.interval_issues(h).collect())
    assert issues == ["many_open", "many_open", "open_flags", "overlap"]
    assert sorted(HISTORY) == sorted(h.columns)


def test_generic_merge_first_true_clause_wins(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z"), (None, 4, "n")], "k string, v int, s string")
    source = spark.createDataFrame([("a", 10, "new"), ("b", 20, "gone"), ("d", 40, "ins"), ("e", None, "skip"), (None, 5, "nk")], "k string, v int, s string")
    out = merge.merge(
        target,
        source,
        keys=["k"],
        when_matched=[
            merge.UpdateClause(condition=lambda t, s: s["s"] == "gone", delete=True),
            merge.UpdateClause(condition=lambda t, s: s["v"] > t["v"], set={"v": lambda t, s: s["v"], "s": lambda t, s: s["s"]}),
            merge.UpdateClause(set={"s": lambda t, s: F.lit("never")}),
        ],
        when_not_matched=[merge.InsertClause(condition=lambda s: s["v"].isNotNull(), values={"k": lambda s: s["k"], "v": lambda s: s["v"], "s": lambda s: s["s"]})],
    )
    rows = sorted(((r["k"] or ""), r["v"], r["s"]) for r in out.collect())
    assert rows == [("", 4, "n"), ("", 5, "nk"), ("a", 10, "new"), ("c", 3, "z"), ("d", 40, "ins")]


def test_generic_merge_any_policy_picks_one_match(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 2), ("a", 3), ("n", 1), ("n", 1)], "k string, v int")
    with pytest.raises(merge.MergeConflictError):
        merge.merge(target, source, ["k"], [merge.UpdateClause(set={"v": lambda t, s: s["v"]})], [])
    out = merge.merge(
        target,
        source,
        ["k"],
        [merge.UpdateClause(set={"v": lambda t, s: s["v"]})],
        [merge.InsertClause(values={"k": lambda s: s["k"], "v": lambda s: s["v"]})],
        on_conflict="any",
    )
    assert sorted(tuple(r) for r in out.collect()) == [("a", 3), ("n", 1), ("n", 1)]


def _log(spark, entries):
    rows = [
        {**rec(k, status), "update_timestamp": T0, "change_action": action, "is_update": upd, "change_version": v, "changed_at": T0}
        for k, status, action, upd, v in entries
    ]
    return spark.createDataFrame(rows, changes_schema())


def changes_schema():
    from tidemark.schema import change_log_schema

    return change_log_schema()


def test_netting_uses_first_commit_old_image_and_last_commit_new_image(spark):
    log = _log(
        spark,
        [
            ("ins_upd", "pending", "INSERT", False, 1),
            ("ins_upd", "pending", "DELETE", True, 2),
            ("ins_upd", "completed", "INSERT", True, 2),
            ("upd_del", "pending", "DELETE", True, 1),
            ("upd_del", "completed", "INSERT", True, 1),
            ("upd_del", "completed", "DELETE", False, 2),
            ("ins_del", "pending", "INSERT", False, 1),
            ("ins_del", "pending", "DELETE", False, 2),
        ],
    )
    out = sorted((r["transaction_id"], r["transaction_status"], r["change_action"], r["is_update"]) for r in changes.net_changes(log).collect())
    assert out == [("ins_upd", "completed", "INSERT", False), ("upd_del", "pending", "DELETE", False)]


def test_merge_ignores_rows_that_match_but_change_nothing(spark):
    target = spark.createDataFrame([("a", 5), ("a", 5), (None, 1)], "k string, v int")
    source = spark.createDataFrame([("a", 9), ("a", 7), ("a", 7), (None, 7)], "k string, v int")
    small = merge.UpdateClause(condition=lambda t, s: s["v"] < 9, set={"v": lambda t, s: s["v"]})
    out = merge.merge(target, source, ["k"], [small], [], on_conflict="any")
    # The greatest source row, 9, satisfies no clause; the update from 7 still counts.
    assert sorted((r["k"] or "", r["v"]) for r in out.collect()) == [("", 1), ("a", 7), ("a", 7)]
    with pytest.raises(merge.MergeConflictError):
        merge.merge(target, source, ["k"], [small], [])
    once = merge.merge(target, source.distinct(), ["k"], [small], [])
    assert sorted((r["k"] or "", r["v"]) for r in once.collect()) == [("", 1), ("a", 7), ("a", 7)]


def test_long_quoted_fields_are_split(spark):
    long, quotes = "x" * 200_000, '""' * 50_000
    lines = spark.createDataFrame([(f'1,"{long}",2',), (f'"{quotes}",,3',), (f'1,"{long}',)], "line string")
    fields = csvline.raw_fields(F.col("line"))
    rows = lines.select(fields.alias("f"), csvline.splits_cleanly(F.col("line"), fields).alias("ok")).collect()
    assert [len(r["f"]) for r in rows[:2]] == [3, 3]
    assert [r["ok"] for r in rows] == [True, True, False]
