"""Language identification in two steps: first the family, then the language within it."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import small_batches

UNKNOWN = "und"
#: Families of closely related languages by ISO 639-1 code; languages that are not listed form one more family.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr ug uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKETS = 1 << 16
#: Everything that is not a letter becomes a space; bytes of longer UTF-8 characters stay.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _bytes(text: str) -> bytes:
    return b" " + b" ".join(text.lower().encode().translate(LETTERS).split()) + b" "


def _grams(text: bytes) -> np.ndarray:
    """Hash buckets of all sequences of three bytes."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    return ((b[:-2] * 65599 + b[1:-1]) * 65599 + b[2:]) * np.uint32(2654435761) >> np.uint32(16)


def gram_counts(text: str, step: int = 1 << 20) -> np.ndarray:
    """Two rows of 32-bit integers: the buckets of a whole text's sequences of three bytes, and how often each occurs."""
    body, counts = _bytes(text), np.zeros(BUCKETS, np.int64)
    for k in range(0, len(body) - 2, step):
        counts += np.bincount(_grams(body[k : k + step + 2]), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return np.array([at, np.minimum(counts[at], 2**31 - 1)], np.int32)


def linear_svm(rows: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray, epochs: int = 12, penalty: float = 1e-4, seed: int = 5) -> np.ndarray:
    """Weights of a linear support vector machine, by stochastic subgradient steps; ``rows`` are sparse unit vectors."""
    weights, scale, total, step = np.zeros(BUCKETS), 1.0, np.zeros(BUCKETS), 0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            step += 1
            at, values = rows[i]
            rate = 1 / (penalty * (step + 1000))
            inside = sides[i] * scale * (weights[at] @ values) < 1
            scale *= 1 - rate * penalty
            if inside:
                weights[at] += rate * sides[i] * values / scale
        total += weights * scale
    return total / epochs


class Classifier:
    """A family decision, then one-versus-one votes within the family; both by linear support vector machines."""

    def __init__(self, samples: list[tuple[np.ndarray, str]]):
        """``samples``: the counts of a text (see ``gram_counts``) and its language."""
        self.languages = sorted({lang for _, lang in samples})
        family = [FAMILY.get(x, "") for x in self.languages]
        self.groups = [[i for i, f in enumerate(family) if f == name] for name in sorted(set(family))]
        rows, known = [], []
        for (at, n), lang in samples:
            if len(at):
                rows.append((at, n / np.linalg.norm(n)))
                known.append(self.languages.index(lang))
        known = np.array(known, int)
        group_of = np.array([next(g for g, m in enumerate(self.groups) if i in m) for i in range(len(self.languages))], int)
        self.duels: list[tuple[bool, int, int]] = []  # whether of families; the two sides
        machines = []
        for is_family, label, members in [(True, group_of[known] if len(known) else known, range(len(self.groups))), *((False, known, g) for g in self.groups)]:
            for a, b in itertools.combinations(members, 2):
                chosen = np.flatnonzero((label == a) | (label == b))
                machines.append(linear_svm([rows[i] for i in chosen], np.where(label[chosen] == a, 1.0, -1.0)))
                self.duels.append((is_family, a, b))
        self.weights = np.array(machines, np.float32).reshape(len(machines), BUCKETS).T.copy()
        # How far apart the two sides usually are, to turn a margin into a score.
        spread = [np.abs((n / n.sum()) @ self.weights[at]) for at, n in rows]
        self.spread = np.maximum(np.median(spread, axis=0), 1e-12) if machines and spread else np.ones(len(machines))

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        for text in texts:
            body = _bytes(text or "")
            if not self.languages or not any(c.isalpha() for c in text or ""):
                yield UNKNOWN, 0.0
                continue
            margins = np.zeros(len(self.duels))
            for k in range(0, max(1, len(body) - 2), 1 << 18):
                margins += self.weights[_grams(body[k : k + (1 << 18) + 2])].sum(0, dtype=np.float64)
            margins /= max(1, len(body) - 2) * self.spread
            group, sure = self._winner(margins, True, range(len(self.groups)))
            best, surer = self._winner(margins, False, self.groups[group])
            yield self.languages[best], float(min(sure, surer))

    def _winner(self, margins: np.ndarray, is_family: bool, members) -> tuple[int, float]:
        """The member with most votes (of equals, the one with the larger margins), and how sure its closest duel was."""
        votes = {m: [0, 0.0, 1.0] for m in members}
        for (kind, a, b), margin in zip(self.duels, margins.tolist()):
            if kind == is_family and a in votes and b in votes:
                chance = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
                for side, won, p in ((a, margin >= 0, chance), (b, margin < 0, 1 - chance)):
                    votes[side] = [votes[side][0] + won, votes[side][1] + p, min(votes[side][2], p)]
        best = max(votes, key=lambda m: votes[m][:2])
        return best, votes[best][2]


def train(docs: DataFrame, learnable: Column, per_language: int = 600) -> Classifier:
    """Fit a classifier on a bounded sample: about ``per_language`` rows of each language, each with its whole text.

    Only rows for which ``learnable`` holds and whose lang is not null count.
    The sample is drawn by a hash of the text, so equal tables give equal
    models.  Texts are counted where they are; at most ``BUCKETS`` counts of
    each go to the driver.
    """
    rows = docs.filter(learnable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    draw = F.pmod(F.xxhash64(F.lit(3), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in sizes.items()], F.lit(0.0))

    @F.arrow_udf("binary")
    def counted(text: pa.Array) -> pa.Array:
        return pa.array([gram_counts(t.as_py()).tobytes() for t in text], pa.binary())

    sample = rows.withColumn("draw", draw).filter(F.col("draw") < share).select("draw", "lang", counted("text").alias("counts"))
    with small_batches(docs.sparkSession):
        got = sample.orderBy("draw", "lang").limit(2 * per_language * max(1, len(sizes))).collect()
    return Classifier([(np.frombuffer(r["counts"], np.int32).reshape(2, -1), r["lang"]) for r in got])


def identify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Language of every whole text: record (the row of ``docs`` with all its columns), lang_pred and score (0 to 1).

    ``und`` with score 0 stands for texts that are null or have no letter.
    Only the text decides.
    """
    rows = docs.select(F.struct("*").alias("record"), F.col("text").alias("body"))
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("lang string, score double")
    def predict(text: pa.Array) -> pa.Array:
        found = list(model.value(text.to_pylist()))
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

    return rows.withColumn("found", predict("body")).select("record", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
