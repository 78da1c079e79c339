"""Quality scores: a document is the average of learned vectors of its words, word pairs and character sequences."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import small_batches

BUCKETS = 1 << 18
#: Lengths of character sequences, in bytes; they lie within a word and the spaces around it.
GRAMS = (3, 4, 5)
#: Characters read at once; a word that lies across two such stretches counts as two.
STRETCH = 1 << 20
MIX = np.uint32(2654435761)


def _hashed(values: np.ndarray) -> np.ndarray:
    return (values * MIX) >> np.uint32(32 - (BUCKETS.bit_length() - 1))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text's features and their shares.  Every text has the feature 0, so empty ones can be learned too."""
    counts = np.zeros(BUCKETS, np.int64) if len(text) > STRETCH else None
    found = [np.zeros(1, np.uint32)]
    for at in range(0, len(text), STRETCH):
        words = text[at : at + STRETCH].encode().split()
        if not words:
            continue
        names = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        # Whatever the word, a pair of the same one is one feature: text that repeats itself is alike in that.
        pairs = np.where(names[1:] == names[:-1], np.uint32(1), names[:-1] * np.uint32(31) + names[1:])
        found += [_hashed(names), _hashed(pairs)]
        body = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
        gaps, rolling = np.cumsum(body == 32), body.astype(np.uint32)
        for size in range(2, GRAMS[-1] + 1):
            rolling = rolling[:-1] * np.uint32(65599) + body[size - 1 :]
            if size in GRAMS:
                # No space but at either end.
                inside = gaps[size - 2 : len(body) - 1] == gaps[: len(rolling)]
                found.append(_hashed(rolling[inside] + np.uint32(size)))
        if counts is not None:
            counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
            found = [np.zeros(0, np.uint32)]
    if counts is None:
        buckets, n = np.unique(np.concatenate(found), return_counts=True)
    else:
        buckets = np.flatnonzero(counts)
        n = counts[buckets]
    return buckets.astype(np.int32), (n / n.sum()).astype(np.float32)


class QualityModel:
    """Vectors of all features and a softmax layer over their average, fitted by stochastic gradient descent."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 12, epochs: int = 5, rate: float = 1.0, seed: int = 5):
        """``rows``: features (see ``features``) of each document; ``labels``: 0 or 1."""
        rng = np.random.default_rng(seed)
        vectors = ((rng.random((BUCKETS, size), np.float32) - 0.5) * (2 / size)).astype(np.float32)
        layer = np.zeros((size, 2), np.float32)
        step, steps = 0, epochs * len(rows)
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                buckets, shares = rows[i]
                average = shares @ vectors[buckets]
                chances = np.exp(average @ layer - (average @ layer).max())
                error = -chances / chances.sum()
                error[labels[i]] += 1
                error *= rate * (1 - step / steps)
                vectors[buckets] += shares[:, None] * (layer @ error) * len(buckets) ** 0.5
                layer += average[:, None] * error
                step += 1
        # The average of vectors, times the layer, is the average of one number for each feature.
        self.gains = vectors @ (layer[:, 1] - layer[:, 0])

    def score(self, text: str | None) -> float:
        """Chance of label 1, from 0 to 1."""
        buckets, shares = features(text or "")
        return float(1 / (1 + np.exp(-np.clip(shares @ self.gains[buckets], -50, 50))))


def train(docs: DataFrame, labels: DataFrame, learnable: Column, rows: int = 3000, seed: int = 3) -> QualityModel:
    """Fit a model on a bounded sample of about ``rows`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and label (0 or 1); those for which ``learnable``
    holds count.  Whole texts are turned into features where they are; only
    these go to the driver, at most ``BUCKETS`` of them for each document.
    """
    known = labels.filter(learnable & F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    total = known.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.filter(draw < rows / max(rows, total)).orderBy("doc_id", "label").limit(2 * rows)

    @F.arrow_udf("binary")
    def featured(text: pa.Array) -> pa.Array:
        return pa.array([b"".join(x.tobytes() for x in features(t.as_py() or "")) for t in text], pa.binary())

    # At most twice ``rows`` labels, and one text for each.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", featured("text").alias("features"))
    with small_batches(docs.sparkSession):
        got = chosen.groupBy("doc_id", "label").agg(F.min("features").alias("features")).toArrow()
    order = np.lexsort([got["label"].to_numpy(), got["doc_id"].to_numpy()])
    # Buckets and shares take four bytes each.
    pairs = [np.split(np.frombuffer(got["features"][i].as_buffer(), np.int32), 2) for i in order.tolist()]
    return QualityModel([(buckets, shares.view(np.float32)) for buckets, shares in pairs], got["label"].to_numpy()[order])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: record (the row of ``docs`` with all its columns) and score, the chance of label 1.

    Only the text decides.  A null text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(text: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t.as_py()) for t in text], pa.float64())

    return docs.select(F.struct("*").alias("record"), F.col("text").alias("body")).select("record", chance("body").alias("score"))
