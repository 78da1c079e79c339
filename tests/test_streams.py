"""Streaming jobs over several micro-batches, with a failure and restart in the middle.

A micro-batch that fails after writing its data but before committing is
replayed on restart; the final tables must equal an uninterrupted run and
the one-pass batch jobs.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import _norm, scale_dir
from test_operators import T0, T1, rec
from tidemark.functions.csvline import HEADER
from tidemark.operators import history as hist
from tidemark.schema import HISTORY, change_log_schema, history_schema
from tidemark.streaming import jobs
from tidemark.streaming.groups import WholeCopies
from tidemark.streaming.store import HistoryStore, SnapshotTable

DRAIN = {"availableNow": True}


def _counter(df, cols) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def _split(spark, name: str, column: str, parts: int) -> str:
    """A copy of one table as ``parts`` files cut on ``column``, so a stream reads it in steps."""
    src = spark.read.parquet(os.path.join(scale_dir(), f"{name}.parquet"))
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    edges = src.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + edges + [None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col(column) > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col(column) <= bounds[i + 1])
        src.filter(cond).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _cut(name: str, order: str, parts: int) -> str:
    """A copy of one table in the order of ``order``, as files that end in the middle of a group."""
    rows = pq.read_table(os.path.join(scale_dir(), f"{name}.parquet")).sort_by(order)
    root = tempfile.mkdtemp(prefix="tidemark-cut-")
    os.mkdir(os.path.join(root, f"{name}.parquet"))
    groups = rows[order].to_pylist()
    ends = [next(i for i in range(len(groups) * k // parts, len(groups)) if groups[i - 1] == groups[i]) for k in range(1, parts)]
    for i, (start, end) in enumerate(zip([0, *ends], [*ends, len(groups)])):
        path = os.path.join(root, f"{name}.parquet", f"{i}.parquet")
        pq.write_table(rows.slice(start, end - start), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


class FailOnce:
    """Makes one commit fail after its data is written, as a lost driver would."""

    def __init__(self, cls, epoch: int):
        self.cls, self.epoch, self.fired = cls, epoch, False
        self.original = cls.commit

    def __call__(self, store, rows, epoch, *progress):
        if epoch == self.epoch and not self.fired:
            self.fired = True
            rows.write.mode("overwrite").parquet(os.path.join(store.path, f"_partial_{epoch}"))
            raise RuntimeError("made-up failure for the restart test")
        return self.original(store, rows, epoch, *progress)


def test_history_stream_survives_a_failed_epoch(spark, monkeypatch):
    root = _split(spark, "change_log", "change_version", 3)
    initial = spark.read.parquet(os.path.join(scale_dir(), "txn_history.parquet"))
    log = spark.read.parquet(os.path.join(root, "change_log.parquet"))
    expected = _counter(hist.scd2_merge_per_commit(initial, log), HISTORY)

    state = tempfile.mkdtemp(prefix="tidemark-state-")
    fail = FailOnce(HistoryStore, epoch=1)
    monkeypatch.setattr(HistoryStore, "commit", lambda *given: fail(*given))
    stream = jobs.stream_table(spark, root, "change_log", change_log_schema(), max_files_per_trigger=1)
    with pytest.raises(Exception):
        jobs.scd2_stream(stream, initial, state, DRAIN).awaitTermination()
    assert fail.fired
    stream = jobs.stream_table(spark, root, "change_log", change_log_schema(), max_files_per_trigger=1)
    jobs.scd2_stream(stream, initial, state, DRAIN).awaitTermination()
    store = HistoryStore(spark, f"{state}/history")
    assert store.markers.committed() == [-1, 0, 1, 2, 3]
    assert _counter(store.read(initial), HISTORY) == expected


def test_commits_cut_in_the_middle_apply_whole(spark):
    root = _cut("change_log", "change_version", 4)
    initial = spark.read.parquet(os.path.join(scale_dir(), "txn_history.parquet"))
    expected = _counter(hist.scd2_merge_per_commit(initial, spark.read.parquet(f"{root}/change_log.parquet")), HISTORY)
    state = tempfile.mkdtemp(prefix="tidemark-state-")
    stream = jobs.stream_table(spark, root, "change_log", change_log_schema(), max_files_per_trigger=1)
    jobs.scd2_stream(stream, initial, state, DRAIN).awaitTermination()
    assert _counter(HistoryStore(spark, f"{state}/history").read(initial), HISTORY) == expected


def test_a_copy_in_several_files_is_judged_whole(spark):
    root = _landed(spark, [("a.csv", "2026-12-01 08:00:00", "pending")])
    more = [("a.csv", 3, "not a record", "2026-12-01 08:00:00"), ("b.csv", 1, HEADER, "2026-12-02 08:00:00")]
    for row in more:
        table = spark.createDataFrame([row], "file_name string, line_no long, line string, landed_at string")
        table.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(f"{root}/landed_lines.parquet")
    loads = spark.read.parquet(os.path.join(scale_dir(), "load_history.parquet")).limit(0)
    state = tempfile.mkdtemp(prefix="tidemark-state-")
    jobs.ingest_stream(_landed_stream(spark, root), loads, state, DRAIN).awaitTermination()
    assert jobs.staged_rows(spark, state).count() == 0
    assert [(r["file_name"], r["good"], r["bad"]) for r in spark.read.parquet(f"{state}/skipped").collect()] == [("a.csv", 1, 1)]


def test_a_second_run_takes_in_only_what_is_new(spark):
    """The split history: the first run appends what it closes, the next one nothing."""
    from tidemark.plans import history, streams

    root, state = scale_dir(), tempfile.mkdtemp(prefix="tidemark-state-")
    first = streams.history_open_closed_split(spark, root, state)
    assert _counter(first, HISTORY) == _counter(history.scd2_apply_per_commit(spark, root), HISTORY)
    assert first.filter("appended").count() > 0 and first.filter("appended AND part = 'open'").count() == 0
    second = streams.history_open_closed_split(spark, root, state)
    assert _counter(second, HISTORY) == _counter(first, HISTORY)
    assert second.filter("appended").count() == 0


def test_open_versions_are_read_for_missing_ids_only_where_a_file_has_some(spark, tmp_path):
    root, state = str(tmp_path), str(tmp_path / "state")
    version = {"start_time": T0, "end_time": None, "is_current": True, "dml_type": "I"}
    initial = spark.createDataFrame([rec(k) | version for k in ("a", "a", "b", None)], history_schema())
    change = {"update_timestamp": T0, "is_update": False, "changed_at": T1}
    images = [(rec("a", "failed"), "INSERT", 1), (rec("b"), "DELETE", 2), (rec(None), "DELETE", 2), (rec("b", "failed"), "INSERT", None)]
    log = spark.createDataFrame([r | change | {"change_action": action, "change_version": v} for r, action, v in images], change_log_schema())
    log.write.parquet(f"{root}/change_log.parquet")
    jobs.scd2_stream(jobs.stream_table(spark, root, "change_log", change_log_schema()), initial, state, DRAIN).awaitTermination()
    store = HistoryStore(spark, f"{state}/history")
    found = Counter((r["transaction_id"], r["transaction_status"], r["dml_type"], r["is_current"]) for r in store.read(initial).collect())
    assert found == {("a", "pending", "U", False): 2, ("a", "failed", "I", True): 1, ("b", "pending", "D", False): 1, (None, "pending", "I", True): 1}
    assert [(r["transaction_status"], r["reason"]) for r in spark.read.parquet(f"{state}/set_aside").collect()] == [("failed", "no_group")]
    next_step = hist.scd2_merge_per_commit(store.open_rows(initial), log)
    assert "PushedFilters: [IsNull(transaction_id)]" in next_step._jdf.queryExecution().executedPlan().toString()


def test_end_to_end_stream_equals_stepwise_flow(spark):
    """Landed copies → staging → type 1 → history, against the step-by-step rules.

    Each good landed copy is one staged batch, ordered by arrival and loaded
    at its arrival time; the history first takes in the change log.
    """
    import brute
    from tidemark.plans import streams

    root = scale_dir()
    ingested = streams.auto_ingest_stream(spark, root).collect()
    staged = [
        {**{c: r[c] for c in brute.RECORD}, "batch_id": r["landed_at"], "file_name": r["file_name"], "loaded_at": r["landed_at"]}
        for r in ingested
    ]
    def rows(name: str) -> list[dict]:
        return brute.read_rows(os.path.join(root, f"{name}.parquet"))

    expected = brute.replay(rows("txn_history"), rows("change_log"), rows("txn_current"), staged)
    got = streams.ingest_to_history_end_to_end(spark, root)
    assert _counter(got, HISTORY) == Counter(tuple(_norm(r[c]) for c in HISTORY) for r in expected)


def _landed(spark, copies: list[tuple[str, str, str]]) -> str:
    """A landing table with one file for each made-up copy: file name, arrival time and transaction status."""
    root = tempfile.mkdtemp(prefix="tidemark-landed-")
    for name, at, status in copies:
        line = f"id-1,2026-11-01 10:00:00,c,a,debit,10.00,AUD,m,retail,{status},False,wire_transfer,\"x, y\",False,1.00"
        rows = [(name, 1, HEADER, at), (name, 2, line, at)]
        table = spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at string")
        table = table.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).coalesce(1)
        table.write.mode("append").parquet(os.path.join(root, "landed_lines.parquet"))
    return root


def _landed_stream(spark, root: str):
    schema = spark.read.parquet(os.path.join(root, "landed_lines.parquet")).schema
    return jobs.stream_table(spark, root, "landed_lines", schema, max_files_per_trigger=1)


def test_ingest_redoes_an_epoch_that_failed_after_it_recorded_its_loads(spark, monkeypatch):
    root = _landed(spark, [("a.csv", "2026-12-01 08:00:00", "pending")])
    loads = spark.read.parquet(os.path.join(scale_dir(), "load_history.parquet"))
    state = tempfile.mkdtemp(prefix="tidemark-state-")
    fail = FailOnce(SnapshotTable, epoch=0)
    monkeypatch.setattr(SnapshotTable, "commit", lambda *given: fail(*given))
    with pytest.raises(Exception):
        jobs.ingest_stream(_landed_stream(spark, root), loads, state, DRAIN).awaitTermination()
    assert fail.fired
    jobs.ingest_stream(_landed_stream(spark, root), loads, state, DRAIN).awaitTermination()
    assert spark.read.parquet(f"{state}/staging").count() == 1


def test_lines_are_not_matched_with_waiting_ones_if_none_wait(spark, monkeypatch):
    root, plans = _landed(spark, [("a.csv", "2026-12-01 08:00:00", "pending")]), []
    landed = spark.read.parquet(f"{root}/landed_lines.parquet")
    landed.withColumn("file_name", F.lit(None).cast("string")).coalesce(1).write.mode("append").parquet(f"{root}/landed_lines.parquet")
    loads = spark.read.parquet(os.path.join(scale_dir(), "load_history.parquet")).limit(0)
    state, left = tempfile.mkdtemp(prefix="tidemark-state-"), WholeCopies._left

    def seen(*given):
        rows, newest = left(*given)
        plans.append(rows.join(landed, on="file_name", how="left_semi")._jdf.queryExecution().optimizedPlan().toString())
        return rows, newest

    monkeypatch.setattr(WholeCopies, "_left", seen)
    stream = jobs.stream_table(spark, root, "landed_lines", landed.schema)
    jobs.ingest_stream(stream, loads, state, DRAIN).awaitTermination()
    assert "Join" not in plans[0] and "Join" in plans[1]
    assert [r["file_name"] for r in jobs.staged_rows(spark, state).collect()] == ["a.csv"]
    assert [r["reason"] for r in spark.read.parquet(f"{state}/set_aside").collect()] == ["no_group"] * 2


def test_copies_are_loaded_once_in_any_order_of_arrival(spark):
    """A copy of the same file and one of another come after a later one; then all are delivered again."""
    copies = [("a.csv", "2026-12-05 08:00:00", "pending"), ("a.csv", "2026-12-01 08:00:00", "failed"), ("b.csv", "2026-12-02 08:00:00", "completed")]
    loads = spark.read.parquet(os.path.join(scale_dir(), "load_history.parquet")).limit(0)
    state, root = tempfile.mkdtemp(prefix="tidemark-state-"), _landed(spark, copies[:1])
    drain = lambda: jobs.ingest_stream(_landed_stream(spark, root), loads, state, DRAIN).awaitTermination()
    drain()
    for delivered in (copies[1:], copies):
        other = _landed(spark, delivered)
        spark.read.parquet(f"{other}/landed_lines.parquet").write.mode("append").parquet(f"{root}/landed_lines.parquet")
        drain()
        assert Counter(r["transaction_status"] for r in jobs.staged_rows(spark, state).collect()) == {"pending": 1, "failed": 1, "completed": 1}
    assert {r["reason"] for r in spark.read.parquet(f"{state}/skipped").collect()} == {"already_loaded"}


def test_a_repeated_delivery_does_not_restore_old_values(spark):
    first, newer = ("a.csv", "2026-12-01 08:00:00", "pending"), ("a.csv", "2026-12-02 08:00:00", "completed")
    root = _landed(spark, [first, newer])
    table = lambda name: spark.read.parquet(os.path.join(scale_dir(), f"{name}.parquet")).limit(0)
    state = tempfile.mkdtemp(prefix="tidemark-state-")

    def drain():
        jobs.end_to_end_stream(_landed_stream(spark, root), table("load_history"), table("txn_current"), table("txn_history"), state, DRAIN).awaitTermination()
        return [r["transaction_status"] for r in SnapshotTable(spark, f"{state}/current").read().collect()]

    assert drain() == ["completed"]
    again = spark.read.parquet(os.path.join(root, "landed_lines.parquet")).filter(F.col("landed_at") < F.lit("2026-12-02").cast("timestamp_ntz"))
    again.coalesce(1).write.mode("append").parquet(os.path.join(root, "landed_lines.parquet"))
    assert drain() == ["completed"]
