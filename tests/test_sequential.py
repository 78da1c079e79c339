"""One-pass Spark jobs against step-by-step Python versions of the same rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import brute
from conftest import _norm, data_dir
from tidemark.plans import history as history_jobs
from tidemark.schema import HISTORY

SCALES = ["sf0.001", "odd"]


def _root(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def _rows(scale: str, name: str) -> list[dict]:
    return brute.read_rows(os.path.join(_root(scale), f"{name}.parquet"))


def _counter(tuples) -> Counter:
    return Counter(tuple(_norm(v) for v in t) for t in tuples)


def _spark_counter(df, cols) -> Counter:
    return _counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_history_per_commit_matches_stepwise(spark, scale):
    expected = brute.apply_commits(_rows(scale, "txn_history"), _rows(scale, "change_log"))
    got = history_jobs.scd2_apply_per_commit(spark, _root(scale))
    assert _spark_counter(got, HISTORY) == _counter(brute.as_tuples(expected, HISTORY))


@pytest.mark.parametrize("scale", SCALES)
def test_collapse_matches_stepwise(spark, scale):
    expected = brute.collapse(_rows(scale, "txn_history"))
    got = history_jobs.collapse_repeated_versions(spark, _root(scale))
    assert _spark_counter(got, HISTORY) == _counter(brute.as_tuples(expected, HISTORY))


def _moved(df) -> list[str]:
    """The shuffles by key in a query's first plan."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    return [line for line in plan.splitlines() if " Exchange hashpartitioning" in line]
