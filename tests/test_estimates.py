"""Jobs without an exact answer: sketches within their error bounds, the classifier above its bar."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import brute
from conftest import scale_dir
from tidemark.operators import fraud
from tidemark.plans import quality
from tidemark.sources.generate import generate_transactions
from tidemark.operators.merge import resolve_matches
from tidemark.schema import RECORD


def test_distinct_key_estimates_within_five_percent(spark):
    root = scale_dir("sf0.01")
    exact = defaultdict(set)
    for r in brute.read_rows(f"{root}/txn_staged.parquet"):
        if r["transaction_id"] is not None:
            exact[r["batch_id"]].add(r["transaction_id"])
    for r in quality.approx_distinct_keys_per_file(spark, root).collect():
        n = len(exact[r["batch_id"]])
        assert abs(r["approx_keys"] - n) <= 0.05 * n


def test_amount_percentiles_within_one_percent(spark):
    root = scale_dir("sf0.01")
    groups = defaultdict(list)
    for r in brute.read_rows(f"{root}/txn_current.parquet"):
        if r["transaction_amount"] is not None:
            groups[r["merchant_category"]].append(float(r["transaction_amount"]))
    got = {r["merchant_category"]: r for r in quality.approx_amount_percentiles(spark, root).collect()}
    assert set(got) == set(groups)
    for cat, amounts in groups.items():
        amounts.sort()
        assert got[cat]["amounts"] == len(amounts)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = amounts[max(math.ceil(q * len(amounts)) - 1, 0)]
            assert abs(got[cat][col] - exact) <= 0.01 * abs(exact), (cat, col)


def test_fraud_scores_rank_confirmed_fraud_above_the_bar(spark):
    root = scale_dir("sf0.01")
    model = fraud.train(spark.read.parquet(f"{root}/txn_current.parquet"))
    staged = spark.read.parquet(f"{root}/txn_staged.parquet").filter(F.col("transaction_id").isNotNull())
    held_out = staged.withColumn("label", F.col("fraud_flag").cast("double"))
    scored = fraud.score(model, held_out, ["label"]).filter(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(scored)
    assert auc >= 0.65
    assert scored.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0


def test_generator_is_repeatable_and_within_domains(spark):
    at = dt.datetime(2026, 1, 1)
    a = generate_transactions(spark, 2000, 7, at)
    b = generate_transactions(spark, 2000, 7, at).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.columns == RECORD
    stats = a.agg(
        F.countDistinct("transaction_id").alias("keys"),
        F.min("transaction_amount").alias("lo"),
        F.max("transaction_amount").alias("hi"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    ).first()
    assert stats["keys"] == 2000
    assert 10 <= stats["lo"] and stats["hi"] <= 5000
    assert at - dt.timedelta(days=365) <= stats["first"] and stats["last"] < at


def test_resolve_matches_keeps_one_latest_row_per_key(spark):
    rows = [("k", 1, "a"), ("k", 3, "b"), ("k", None, "c"), (None, 1, "x"), (None, 1, "x")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    latest = sorted((r["k"] or "", r["v"]) for r in resolve_matches(df, ["k"], "latest", ["t"]).collect())
    assert latest == [("", "x"), ("", "x"), ("k", "b")]
    assert resolve_matches(df, ["k"], "error").count() == 5
