"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.sources.tables import materialize, new_run_dir

BITS = 64


def simhash(text: str, words: int = 4, seed: int = 42) -> int:
    """Fingerprint of one text as a signed 64-bit integer.

    Shingles are ``words`` consecutive words, joined by single spaces, after
    lower-casing A to Z; a shorter text is one shingle, a text without words
    has fingerprint 0.  A bit is set if more than half the shingles' XXH64
    values have it set; repeated shingles count each time.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined, sizes = b" ".join(parts), np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: max(1, len(parts) - words + 1)], ends[min(words, len(parts)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), 1 << 16):
        part = slice(k, k + (1 << 16))
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs``; a null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = pa.array([simhash(t.as_py() or "", words, seed) for t in b["text"]], pa.int64())
            yield pa.record_batch([b["doc_id"], prints], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, fingerprint long")


def segments(max_bits: int) -> list[int]:
    """Masks of ``max_bits`` + 1 consecutive segments of nearly equal width."""
    cuts = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def in_budget(differing: np.ndarray, start: int, masks: list[int]) -> np.ndarray:
    """Whether the chain of segments that begins at ``start`` stays within its budget at every length.

    Put the segments in a ring.  If two fingerprints differ in at most t bits
    over m segments, some segment begins a chain of which the first l segments
    differ in at most l * t / m bits, for every l up to m.  The chain of all m
    segments is the full Hamming check.
    """
    m, sums, good = len(masks), np.zeros(differing.shape, np.int64), np.ones(differing.shape, bool)
    for length in range(1, m + 1):
        sums += np.bitwise_count(differing & np.uint64(masks[(start + length - 1) % m]))
        good &= sums * m <= length * (m - 1)
    return good


def spanning_links(prints: np.ndarray, start: int, masks: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what all links within ``prints`` would connect, without comparing all pairs.

    Fingerprints are compared with all others one after another, those of the
    smallest group so far first.  Once all that are left to compare belong to
    one group, no link between groups can be missing.
    """
    group, left, links = np.arange(len(prints)), np.ones(len(prints), bool), []
    while True:
        names, sizes = np.unique(group[left], return_counts=True)
        if len(names) < 2:
            return links
        at = int(np.argmax(left & (group == names[sizes.argmin()])))
        near = np.flatnonzero(in_budget(prints ^ prints[at], start, masks))
        met, first = np.unique(group[near], return_index=True)
        others = near[first][met != group[at]]
        links.append((np.full(len(others), prints[at]), prints[others]))
        group[np.isin(group, met)] = group[at]
        left[at] = False


def _links_from(start: int, prints: np.ndarray, masks: list[int], small: int = 64) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints whose chain begins at segment ``start``: equal there, at most one bit apart in the next."""
    found, following = [], masks[(start + 1) % len(masks)]
    for bit in range(BITS):
        if not following >> bit & 1:
            continue
        key = prints & np.uint64(masks[start] | following & ~(1 << bit))
        order = np.argsort(key, kind="stable")
        key, ordered = key[order], prints[order]
        cuts = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
        sizes = np.diff(cuts)
        for k in np.flatnonzero(sizes > small):
            found += spanning_links(ordered[cuts[k] : cuts[k + 1]], start, masks)
        few = np.repeat((sizes > 1) & (sizes <= small), sizes)
        key, ordered = key[few], ordered[few]
        for step in range(1, small):
            same = np.flatnonzero(key[step:] == key[:-step])
            if not len(same):
                break
            a, b = ordered[same], ordered[same + step]
            good = in_budget(a ^ b, start, masks)
            found.append((a[good], b[good]))
    return found


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those at most ``max_bits`` bits apart.

    ``prints`` has one row for each distinct fingerprint.  A fingerprint goes
    to one place for each segment, with those that are equal in it; chains of
    segments decide there which pairs get the full check.
    """
    masks = segments(max_bits)
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    places = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("value")) for i, m in enumerate(signed)])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b["start"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches]
        if not got:
            return
        starts, values = np.concatenate([x[0] for x in got]), np.concatenate([x[1] for x in got]).view(np.uint64)
        for i in range(len(masks)):
            for a, b in _links_from(i, values[starts == i], masks):
                a, b = a.view(np.int64), b.view(np.int64)
                if len(a):
                    yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    dealt = prints.select("fingerprint", F.explode(places).alias("place")).select("fingerprint", "place.*").repartition("start", "value")
    return dealt.select("start", "fingerprint").mapInArrow(linked, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, words: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """Fingerprint and group of every row: rows are in one group if links of at most ``max_bits`` bits lead from one to the other.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id
    of the group.  Rows with equal fingerprints are one node of the graph, so
    copies add no links.  Null and empty texts have fingerprint 0 and are
    linked like any other; repeated rows stay repeated; a null doc_id names no
    group unless all its members have none; other columns are ignored.
    """
    run = new_run_dir(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, words, seed), f"{run}/fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{run}/nodes")
    roots = connected_components(near_links(nodes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    names = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest doc_id.

    Texts without words say nothing about being copies; they are one group too.
    Only the texts decide what is a copy: rows that share a doc_id or have
    none are told apart by a number of their own.
    """
    run = new_run_dir(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows, f"{run}/rows", "zstd")
    # A row without a doc_id comes after all that have one.
    name = F.struct(F.col("record.doc_id").isNull().alias("unnamed"), F.col("record.doc_id").alias("doc_id"), "row")
    groups = simhash_groups(rows.select(name.alias("doc_id"), "record.text"), words, max_bits)
    kept = groups.filter("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("record.*")
