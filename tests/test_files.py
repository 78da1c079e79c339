"""CSV files on disk: export, strict read, trial load, bulk load and the ingest stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from test_operators import current_df, rec
from tidemark.schema import RECORD
from tidemark.sources import export, files
from tidemark.sources.landing import LoadError

HEADER = ",".join(RECORD)
GOOD = 'k9,2026-01-01 00:00:00,c,a,debit,10.00,AUD,"Shop ""9""",retail,pending,True,credit_card,"x, y",false,1.00'


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tidemark-files-")


def test_export_then_strict_read_round_trips(spark, folder):
    # Made-up merchant names with characters the format must quote.
    rows = [rec("k1", merchant='Shop "1"'), rec("k2", merchant=" padded "), rec("k3", merchant="a,b"), rec("k4", amount=None)]
    df = current_df(spark, rows)
    out = export.write_csv_batch(df, folder, dt.datetime(2026, 1, 2, 3, 4, 5))
    assert out.endswith("transaction_data_2026-01-02_03-04-05")
    part_files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert part_files and all(open(os.path.join(out, f), encoding="utf-8").readline().strip() == HEADER for f in part_files)
    good, bad = files.read_csv_strict(spark, out)
    assert bad.count() == 0
    assert sorted(map(tuple, good.select(*RECORD).collect()), key=str) == sorted(map(tuple, df.select(*RECORD).collect()), key=str)


def test_bad_rows_are_judged_and_block_a_bulk_load(spark, folder):
    _write(folder, "a.csv", [HEADER, GOOD])
    _write(folder, "b.csv", [HEADER, GOOD.replace("10.00", '"1,5"'), GOOD.replace(",1.00", ""), GOOD.replace("True", "yes")])
    status = {os.path.basename(r["file_name"]): (r["good"], r["bad"]) for r in files.validate_load(spark, folder).collect()}
    assert status == {"a.csv": (1, 0), "b.csv": (0, 3)}
    _, bad = files.read_csv_strict(spark, folder)
    assert sorted((r["reason"], r["column"]) for r in bad.collect()) == [
        ("bad_value", "fraud_flag"),
        ("bad_value", "transaction_amount"),
        ("field_count", None),
    ]
    none_loaded = spark.createDataFrame([], "file_name string")
    with pytest.raises(LoadError):
        files.copy_files_into(spark, folder, none_loaded, tempfile.mkdtemp(prefix="tidemark-load-"))
    b_loaded = files.list_stage(spark, folder).filter(F.col("path").endswith("b.csv")).select(F.col("path").alias("file_name"))
    rows = files.copy_files_into(spark, folder, b_loaded, tempfile.mkdtemp(prefix="tidemark-load-"))
    assert [r["transaction_id"] for r in rows.collect()] == ["k9"]


def test_auto_ingest_loads_each_file_once_and_sets_bad_files_aside(spark, folder):
    src = os.path.join(folder, "in")
    os.makedirs(src)
    target, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    _write(src, "a.csv", [HEADER, GOOD])
    files.auto_ingest(spark, src, target, ck, {"availableNow": True}).awaitTermination()
    _write(src, "b.csv", [HEADER, GOOD.replace("True", "yes"), GOOD.replace("k9", "k8")])
    _write(src, "c.csv", [HEADER, GOOD.replace("k9", "k7")])
    files.auto_ingest(spark, src, target, ck, {"availableNow": True}).awaitTermination()
    loaded = sorted(r["transaction_id"] for r in spark.read.parquet(f"{target}/rows").collect())
    assert loaded == ["k7", "k9"]
    rejected = spark.read.parquet(f"{target}/rejected").select("file_name").distinct().collect()
    assert [os.path.basename(r["file_name"]) for r in rejected] == ["b.csv"]


def test_landing_delivers_each_copy_once_in_line_order(spark, folder):
    from tidemark.sources import landing

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    # Made-up landed lines: copy A twice (identical rows repeat), a changed later copy of A, and B.
    rows = [("a.csv", t1, 1, HEADER), ("a.csv", t1, 2, GOOD), ("a.csv", t1, 2, GOOD), ("a.csv", t1, 3, "")]
    rows += [("a.csv", t2, 1, HEADER), ("a.csv", t2, 2, GOOD.replace("k9", "k8"))]
    rows += [("b.csv", t1, 2, "second"), ("b.csv", t1, 1, "first")]
    landed = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no bigint, line string")
    first = landing.land_files(landed, folder)
    assert first.count() == 7
    out = os.path.join(folder, "delivery=0", "files")
    copies = sorted(d for d in os.listdir(out) if d.startswith("copy="))
    assert len(copies) == 3
    for d in copies:
        parts = [f for f in os.listdir(os.path.join(out, d)) if f.startswith("part-")]
        assert len(parts) == 1
        text = open(os.path.join(out, d, parts[0]), encoding="utf-8").read().splitlines()
        if d.startswith("copy=b.csv"):
            assert text == ["first", "second"]
    again = landing.land_files(landed, folder)
    assert again.count() == 0


@pytest.mark.parametrize("dies_at", ["materialize", "take_name"])
def test_a_delivery_that_died_is_made_once_by_the_next_run(spark, folder, monkeypatch, dies_at):
    from tidemark.sources import landing

    schema = "file_name string, landed_at timestamp_ntz, line_no bigint, line string"
    landed = spark.createDataFrame([(f"{n}.csv", dt.datetime(2026, 1, 1), i, f"{n}{i}") for n in "ab" for i in (1, 2, 3)], schema)
    landing.land_files(landed.filter("file_name = 'a.csv'"), folder)
    original, calls = getattr(landing, dies_at), []

    def dies(*args):
        calls.append(original(*args) if dies_at == "materialize" else None)
        if len(calls) == (2 if dies_at == "materialize" else 1):
            raise RuntimeError("made-up failure for the restart test")
        return calls[-1]

    monkeypatch.setattr(landing, dies_at, dies)
    with pytest.raises(RuntimeError):
        landing.land_files(landed, folder)
    monkeypatch.undo()
    assert landing.land_files(landed, folder).count() == 3
    files = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if "delivery=" in d and "copy=" in d and f.startswith("part-")]
    assert sorted(line for f in files for line in open(f, encoding="utf-8").read().split()) == ["a1", "a2", "a3", "b1", "b2", "b3"]


def test_bulk_load_of_landed_lines_is_all_or_nothing(spark, folder):
    from tidemark.sources import landing

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    schema = "file_name string, landed_at timestamp_ntz, line_no bigint, line string"
    good = [("a.csv", t1, 1, HEADER), ("a.csv", t1, 2, GOOD), ("b.csv", t2, 1, HEADER), ("b.csv", t2, 2, GOOD.replace("k9", "k8"))]
    # Made-up corrupted line: a yes/no boolean the format does not allow.
    bad = [("c.csv", t2, 1, HEADER), ("c.csv", t2, 2, GOOD.replace("True", "yes"))]
    loads = spark.createDataFrame(
        [("b.csv", t2, "LOADED", 1, None), ("c.csv", t1, "LOAD_FAILED", 0, "x")],
        "file_name string, loaded_at timestamp_ntz, status string, rows_loaded bigint, first_error string",
    )
    rows = landing.copy_into(spark.createDataFrame(good, schema), loads, os.path.join(folder, "one"))
    assert [r["transaction_id"] for r in rows.collect()] == ["k9"]
    with pytest.raises(LoadError):
        landing.copy_into(spark.createDataFrame(good + bad, schema), loads, os.path.join(folder, "two"))
