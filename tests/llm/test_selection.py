"""Importance resampling against a plain Python version, and quality scores of held-out documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import importance, quality
from tidemark.llm.ordering import numbered
from tidemark.sources.tables import new_run_dir

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(UPPER))


def buckets(text: str | None) -> Counter:
    w = words(text)
    return Counter(zlib.crc32(" ".join(w[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1))


def resampled(docs: list[tuple], target: list[str | None]) -> Counter:
    """doc_id, n_features, weight, score and rank of every document."""
    s, t = (sum((buckets(x) for x in texts), Counter()) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for doc_id, text in docs:
        own = buckets(text)
        weight = sum(n * gain(b) for b, n in own.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, own.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text))))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranked = [(*r[:4], i + 1 if i < 5 * len(able) // 100 else None) for i, r in enumerate(able)]
    return Counter(ranked + [(*r[:4], None) for r in rows if r[4] < 20])


def test_resampling(spark, odd_rows):
    rng = random.Random(9)
    pool = ["Straße", "the", "x1", "don't", "and", "of", "naïve", "a", "b", "1234"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choice(pool) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    docs += [(r[0] + 1000, r[1]) for r in odd_rows] + [(None, docs[3][1]), docs[5], docs[5]]
    target = ["the Straße and the naïve", None, "", "a b c " * 30]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("clash")).repartition(4)
    got = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(map(tuple, got)) == resampled(docs, target)
    assert sum(r["rank"] is not None for r in got) >= 5


def test_resampling_of_nothing(spark, no_docs):
    assert importance.resample(no_docs, no_docs).count() == 0


def test_features_of_long_texts_do_not_depend_on_where_they_are_cut(monkeypatch):
    text = "One two, THREE four; " * 40 + "é" * 90 + " end"
    whole = importance.feature_buckets(text)
    monkeypatch.setattr(importance, "STRETCH", re.compile(r".{1,7}[^\x00-\x2F\x3A-\x60\x7B-\x7F]*", re.DOTALL))
    cut = importance.feature_buckets(text)
    assert whole[0] == cut[0] == len(words(text))
    assert Counter(whole[1].tolist()) == Counter(cut[1].tolist()) == buckets(text)


def test_numbers_follow_the_order(spark):
    rows = spark.range(500).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id") % 11).alias("b"))
    got = numbered(rows, new_run_dir(spark, "test-order"), F.col("a").desc(), F.col("b").asc_nulls_first()).orderBy("number").collect()
    assert [r["number"] for r in got] == list(range(500))
    keys = [(-r["a"], -1 if r["b"] is None else r["b"]) for r in got]
    assert keys == sorted(keys)


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up documents: good ones are words, bad ones words with signs attached or one word again and again."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ru", "te"]) for _ in range(rng.randint(1, 3)))
    docs = []
    for i in range(600):
        text = [word() for _ in range(rng.randint(5, 80))]
        if i % 3 == 0:
            text = [w + "#$" for w in text] if i % 2 else [text[0]] * len(text)
        docs.append((i, " ".join(text), int(i % 3 > 0)))
    return docs


def test_quality_of_held_out_documents(spark, judged):
    docs = spark.createDataFrame(judged, "doc_id long, text string, label int")
    labels = docs.select("doc_id", "label").union(spark.createDataFrame([(5000, 1), (3, None), (None, 0)], "doc_id long, label int"))
    model = quality.train(docs, labels, F.col("doc_id") % 5 > 0)
    rows = quality.score(docs.drop("label"), model).filter("record.doc_id % 5 = 0").collect()
    right = [(r["score"] >= 0.5) == bool(judged[r["record"]["doc_id"]][2]) for r in rows]
    assert len(rows) == 120 and sum(right) >= 0.97 * len(right)
    again = quality.train(docs.repartition(7), labels, F.col("doc_id") % 5 > 0)
    assert (model.gains == again.gains).all()


def test_quality_of_odd_rows(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(r[0], i % 2) for i, r in enumerate(odd_rows)], "doc_id long, label int")
    for learnable in (True, False):
        rows = quality.score(odd_docs, quality.train(odd_docs, labels, F.lit(learnable))).collect()
        assert len(rows) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in rows)
        assert len({r["score"] for r in rows if not (r["record"]["text"] or "").strip()}) == 1
    assert quality.score(no_docs, quality.train(no_docs, labels, F.lit(True))).count() == 0


def test_quality_features_of_a_long_text_are_those_of_its_parts(monkeypatch):
    text = "one two three four " * 50
    buckets, shares = quality.features(text)
    monkeypatch.setattr(quality, "STRETCH", len(text) // 5)
    again, parts = quality.features(text)
    assert set(again) <= set(buckets) | set(quality.features("one two three four")[0])
    assert sum(shares) == pytest.approx(1) and sum(parts) == pytest.approx(1)
