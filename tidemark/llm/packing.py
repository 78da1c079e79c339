"""Packing: token sequences of one length, filled with whole documents or their last parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import byte_level_ids


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: the largest first, each into the first bin that has room for it.

    The bins' free room stands in the leaves of a tournament tree whose inner
    nodes hold the larger value of their two children, so the first bin with
    enough room is found by going down once.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer_path: str, room: int = 2048, end_id: int = 1, group_docs: int = 8192, seed: int = 17) -> DataFrame:
    """Pack all documents into sequences of at most ``room`` tokens.

    A document's tokens are its text's ids and then ``end_id``.  Every full
    ``room`` of them is a sequence of its own; what is left is packed with the
    rest of other documents.  Documents are dealt to tasks by a seeded hash,
    and each task packs groups of at most ``group_docs`` of them on their own,
    so memory is bounded whatever the number of documents or copies.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset (its place in the sequence, without gaps).  A null text counts
    as empty, so its document is ``end_id`` alone; repeated rows are packed as
    often as they occur; other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows without an id are told apart by a number, so that they do not all meet in one task.
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    dealt = rows.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", unnamed)).repartition("place").sortWithinPartitions("place", "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.drop("place").mapInArrow(lambda batches: _pack_batches(batches, tokenizer_path, room, end_id, group_docs), f"doc_id {kind}, {PIECES}")


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer_path: str, room: int, end_id: int, group_docs: int) -> Iterator[pa.RecordBatch]:
    encode, end = byte_level_ids(tokenizer_path), np.array([end_id], "<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 40
    doc_type = None

    def table(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces))
        kinds = (doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def packed(rests: list[tuple]) -> pa.RecordBatch:
        nonlocal sequence
        bins, offsets = first_fit_decreasing(np.array([r[2] for r in rests]), room)
        out = table([(*r, sequence + b, o) for r, b, o in zip(rests, bins.tolist(), offsets.tolist())])
        sequence += int(bins.max()) + 1
        return out

    rests: list[tuple] = []
    for batch in batches:
        doc_type = batch.schema.field("doc_id").type
        full: list[tuple] = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
            ids += end
            n = len(ids) // 4
            for start in range(0, n - n % room, room):
                full.append((doc_id, start, room, ids[4 * start : 4 * (start + room)], n, sequence, 0))
                sequence += 1
            if n % room:
                rests.append((doc_id, n - n % room, n % room, ids[4 * (n - n % room) :], n))
            if len(full) >= 2000:
                yield table(full)
                full = []
            if len(rests) >= group_docs:
                yield packed(rests)
                rests = []
        if full:
            yield table(full)
    if rests:
        yield packed(rests)
