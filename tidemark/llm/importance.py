"""Importance resampling: documents whose words are distributed like those of a target text collection are drawn more often."""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import small_batches
from tidemark.llm.ordering import numbered
from tidemark.sources.tables import materialize, new_run_dir

#: After lower-casing A to Z, words are runs of digits, these letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A stretch of text that ends where a word does.
STRETCH = re.compile(r".{1,500000}[^\x00-\x2F\x3A-\x60\x7B-\x7F]*", re.DOTALL)
LONGEST = 3
BUCKETS = 10_000


@functools.cache
def word_splitter():
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


#: Windows of up to so many bytes are checksummed all at once.
SHORT = 255


@functools.cache
def byte_shifts() -> np.ndarray:
    """What 0 to ``SHORT`` more bytes do to the four bytes of the CRC-32 of what comes before them."""
    flip = 0xFFFFFFFF
    one = np.array([zlib.crc32(b"\0", i ^ flip) ^ flip for i in range(256)], np.uint32)
    shifts = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, np.uint32)[:, None]]
    for _ in range(SHORT):
        shifts.append(shifts[-1] >> np.uint32(8) ^ one[shifts[-1] & np.uint32(255)])
    return np.concatenate(shifts).ravel()


def checksums(text: bytes, before: np.ndarray, until: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the windows ``starts`` to ``ends`` of a text, from those of all that lies ``before`` and ``until`` them."""
    sizes = ends - starts
    at, found = np.minimum(sizes, SHORT) * 1024, until.copy()
    for k in range(4):
        found ^= byte_shifts()[at + 256 * k + (before >> np.uint32(8 * k) & np.uint32(255))]
    for i in np.flatnonzero(sizes > SHORT).tolist():
        found[i] = zlib.crc32(text[starts[i] : ends[i]])
    return found


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to ``LONGEST`` consecutive words.

    The pre-tokeniser gives the words with their offsets.  Put one space
    apart, they make windows from the start of one word to the end of another;
    a window's bucket is its CRC-32 modulo ``BUCKETS``.  Long texts are read in
    stretches, each with the last words of the one before.
    """
    split, crc, n_words, found, last_words = word_splitter().pre_tokenize_str, zlib.crc32, 0, [], []
    for stretch in STRETCH.findall(text.encode().lower().decode()):
        new = [word for word, _ in split(stretch)]
        if not new:
            continue
        words = last_words + new
        joined = " ".join(words).encode()
        ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
        starts = np.append(0, ends[:-1] + 1)
        before, until, so_far = [], [], 0
        for word in joined.split(b" "):
            before.append(so_far)
            so_far = crc(word, so_far)
            until.append(so_far)
            so_far = crc(b" ", so_far)
        before, until = np.array(before, np.uint32), np.array(until, np.uint32)
        for length in range(1, LONGEST + 1):
            last = max(len(last_words), length - 1)
            first = slice(last - length + 1, len(words) - length + 1)
            found.append((checksums(joined, before[first], until[last:], starts[first], ends[last:]) % BUCKETS).astype(np.uint16))
        n_words += len(new)
        last_words = words[1 - LONGEST :]
    return n_words, np.concatenate(found) if found else np.zeros(0, np.uint16)


def features(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys``, n_words and buckets (unsigned 16-bit integers) of every row of ``texts`` (keys, text); a null text has no words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [feature_buckets(t.as_py() or "") for t in b["text"]]
            made = [pa.array([n for n, _ in rows], pa.int64()), pa.array([x.tobytes() for _, x in rows], pa.binary())]
            yield pa.record_batch([*(b[k] for k in keys), *made], [*keys, "n_words", "buckets"])

    kinds = "".join(f"`{k}` {texts.schema[k].dataType.simpleString()}, " for k in keys)
    return texts.select(*keys, "text").mapInArrow(of, f"{kinds}n_words long, buckets binary")


def histogram(found: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows of ``found`` (buckets); each task adds up its own rows first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for b in batches:
            for x in b["buckets"]:
                sums += np.bincount(np.frombuffer(x.as_buffer(), np.uint16), minlength=BUCKETS)
        at = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(at), pa.array(sums[at])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    # At most BUCKETS rows, whatever the input.
    for bucket, n in found.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a document's weight: how much likelier it is in the target, as a logarithm in thousandths."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def chance(doc_id: str, seed: int = 42) -> Column:
    """Seeded Gumbel noise in thousandths; the highest sums of weight and noise are a draw without replacement by weight."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` per cent of the documents, those like the ``target`` texts (text) more likely.

    Features are runs of up to three words, hashed into buckets.  A document's
    weight is the sum of its features' gains.  Only documents of
    ``least_words`` words or more can be drawn.

    Returns one row per row of ``docs``: doc_id, n_features, weight, score
    (weight and noise) and rank, from 1 for the highest score; ties go to the
    smaller doc_id, one that is null comes first, and rows not drawn have no
    rank.  A null text has no features; repeated rows take a rank each; other
    columns are ignored.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "importance")
    with small_batches(spark):
        found = materialize(features(docs, "doc_id"), f"{run}/features")
        gains = bucket_gains(histogram(found), histogram(features(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [gains[np.frombuffer(x.as_buffer(), np.uint16)] for x in b["buckets"]]
            sums = [pa.array([f(x) for x in rows], pa.int64()) for f in (len, np.sum)]
            yield pa.record_batch([b["doc_id"], b["n_words"], *sums], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = found.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + chance("doc_id", seed)).withColumn("drawable", F.col("n_words") >= least_words)
    with small_batches(spark):
        scored = materialize(scored.drop("n_words"), f"{run}/scores")
    ordered = numbered(scored, f"{run}/order", F.col("drawable").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    drawn = percent * scored.filter("drawable").count() // 100
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(F.col("number") < drawn, F.col("number") + 1).alias("rank"))
