"""What the corpus jobs return for the odd rows, column by column, against plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import jobs
from tidemark.llm.tokens import ByteLevelIds, piece_model, tokenizer_file

from .test_dedup import fingerprint


@pytest.fixture(scope="module")
def root(odd_docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    odd_docs.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def test_packed_pieces_have_the_checksum_of_their_ids(spark, root, odd_rows):
    ids_of, whole = ByteLevelIds(tokenizer_file("byte_bpe_50k.json")), {}
    for r in odd_rows:
        whole[r[0]] = np.append(np.frombuffer(next(ids_of([r[1] or ""])), "<u4"), np.uint32(1)).astype("<u4")
    rows = jobs.packed_sequences(spark, root).collect()
    for r in rows:
        ids = whole[r["doc_id"]]
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    assert sum(r["length"] for r in rows) == sum(len(whole[r[0]]) for r in odd_rows)


def test_token_counts_and_limit(spark, root, odd_rows):
    model = piece_model(tokenizer_file("piece_bpe_32k.model"))
    expected = Counter()
    for r in odd_rows:
        n = len(model.encode(r[1] or ""))
        expected[(r[0], len((r[1] or "").encode()), n, n > 4096)] += 1
    assert Counter(map(tuple, jobs.document_token_counts(spark, root).collect())) == expected
    assert any(key[3] for key in expected)


def test_words_taken_by_the_mix(spark, root, odd_rows):
    size = lambda text: len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    sizes, totals = {r[0]: size(r[1]) for r in odd_rows}, Counter()
    for r in odd_rows:
        totals[r[3]] += size(r[1])
    source = {r[0]: r[3] for r in odd_rows}
    rows = jobs.source_mix(spark, root).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], totals[source[r["doc_id"]]])
        assert r["target"] <= 3 * r["source_size"]
        assert r["taken"] in [k * r["size"] for k in range(4)]


def test_shards_tell_sizes_and_checksums(spark, root, odd_rows):
    expected = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode()), "rows") for r in odd_rows)
    rows = jobs.shuffled_shards(spark, root).collect()
    assert Counter(tuple(r)[:4] for r in rows) == expected
    assert {r["shard"] for r in rows} == set(range(16)) and {r["grown_shard"] for r in rows} == {None}


def test_fingerprints_are_sixteen_hex_digits(spark, root, odd_rows):
    expected = Counter((r[0], f"{fingerprint(r[1] or '') & (1 << 64) - 1:016x}") for r in odd_rows)
    assert Counter(tuple(r)[:2] for r in jobs.near_duplicates(spark, root).collect()) == expected


def test_held_out_documents(spark, root, odd_rows):
    got = Counter((r["doc_id"], r["held_out"]) for r in jobs.document_languages(spark, root).collect())
    assert got == Counter((r[0], checksum(r[0]) % 4 == 2) for r in odd_rows)
    labels = spark.createDataFrame([(r[0], i % 2, 0) for i, r in enumerate(odd_rows)], "doc_id long, quality int, toxic int")
    labels.write.mode("ignore").parquet(f"{root}/labels.parquet")
    rows = jobs.document_quality(spark, root).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in rows) == Counter((r[0], checksum(r[0]) % 5 == 0) for r in odd_rows)
    assert all(r["predicted"] == int(r["score"] >= 0.3) for r in rows)
