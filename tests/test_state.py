"""One state folder used by several jobs: at once, one after another, and as scheduled tasks."""

from __future__ import annotations

import os
import threading

from conftest import rows_of_spark, scale_dir
from test_operators import current_df, rec
from tidemark.operators.changes import table_changes
from tidemark.plans import changes, streams
from tidemark.schema import CURRENT, KEY


def _files(state: str, table: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(state) for f in names if f.endswith(".parquet") and table in d}


def test_totals_from_the_feed_equal_those_of_the_stream(spark):
    assert rows_of_spark(changes.daily_totals_from_feed(spark, scale_dir())) == rows_of_spark(streams.daily_totals_stream(spark, scale_dir()))


def test_groups_over_a_union_are_whole(spark):
    """Both sides are joined on the key first, so that each is dealt by it."""
    keys = spark.createDataFrame([("k",)], f"{KEY} string")
    sides = [current_df(spark, rows).join(keys, on=KEY, how="left_semi") for rows in ([rec("k")] + [rec(f"x{i}") for i in range(50)], [rec("k", "failed")])]
    assert [r["is_update"] for r in table_changes(*sides, CURRENT).collect()] == [True, True]
