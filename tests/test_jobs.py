"""Jobs whose written tables feed a later step."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F
from tidemark.operators.changes import table_changes
from tidemark.plans import ingest
from tidemark.schema import  FLOW_TABLES, KEY, RECORD
from test_operators import T0


def _tables(spark, root: str, **given) -> None:
    """All tables of the flow under ``root``; those not given are empty."""
    for name in FLOW_TABLES:
        source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        rows = given.get(name)
        (rows if rows is not None else spark.read.parquet(source).limit(0)).write.parquet(os.path.join(root, f"{name}.parquet"))


def test_files_with_columns_in_another_order_are_recovered(spark, tmp_path):
    values = dict(zip(RECORD, ["id-1", "2026-11-01 10:00:00", "c", "a", "debit", "10.00", "AUD", "m", "retail", "pending", "False", "card", '"x, y"', "False", "1.00"]))
    swapped = [RECORD[1], RECORD[0], *RECORD[2:]]
    alike = [*RECORD[:2], RECORD[3], RECORD[2], *RECORD[4:]]  # good either way, so position stands
    lines = []
    for name, order in [("swapped.csv", swapped), ("alike.csv", alike), ("fixed.csv", RECORD)]:
        lines += [(name, 1, "\ufeff" + ",".join(order).upper()), (name, 2, ",".join(values[c] for c in order)), (name, 3, "not a record")]
    landed = spark.createDataFrame(lines * 2, "file_name string, line_no long, line string").withColumn("landed_at", F.lit(T0).cast("timestamp_ntz"))
    _tables(spark, str(tmp_path), landed_lines=landed)
    found = ingest.recover_misaligned_files(spark, str(tmp_path)).collect()
    assert [(r["file_name"], r["line_no"], r[KEY], r["location"]) for r in found] == [("swapped.csv", 2, "id-1", "x, y")]
