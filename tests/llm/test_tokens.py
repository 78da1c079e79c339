"""Tokens, counts and packed sequences against the tokenizers' own results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import tokens
from tidemark.llm.packing import first_fit_decreasing, pack
from tidemark.llm.tokens import ByteLevelIds, count_tokens, piece_model, tokenizer_file

TEXTS = st.text(st.sampled_from("ab é\n\t .,'s▁1 <|>") | st.characters(exclude_categories=["Cs"]), max_size=60)


@pytest.fixture(scope="module")
def byte_level():
    return ByteLevelIds(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces():
    return piece_model(tokenizer_file("piece_bpe_32k.model"))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_ids_are_those_of_the_tokenizer(byte_level, text):
    (ids,) = byte_level([text])
    assert np.frombuffer(ids, "<u4").tolist() == byte_level.tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_of_very_long_white_space(byte_level):
    for text in (" " * 2_000_000, "a" + "\n" * 300_000 + " b  c"):
        (ids,) = byte_level([text])
        assert np.frombuffer(ids, "<u4").tolist() == byte_level.tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=6, deadline=None)
@given(st.lists(TEXTS, min_size=200, max_size=400))
def test_counts_are_those_of_the_model(spark, pieces, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert got == {i: len(pieces.encode(t)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("share", [1e-6, 0.01, 1.0])
def test_count_tokens_counts_every_row(odd_docs, odd_rows, no_docs, pieces, monkeypatch, share):
    """Also where only some or none of the pre-tokens are frequent."""
    monkeypatch.setattr(tokens, "SENT_SHARE", share)
    path = tokenizer_file("piece_bpe_32k.model")
    order = lambda rows: sorted(rows, key=str)
    got = order(tuple(r) for r in count_tokens(odd_docs, path).collect())
    assert got == order((r[0], len((r[1] or "").encode()), len(pieces.encode(r[1] or ""))) for r in odd_rows)
    assert count_tokens(no_docs, path).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_first_fit_decreasing(sizes):
    bins, offsets = first_fit_decreasing(np.array(sizes), 20)
    room, expected = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        b = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        room += [20] * (b == len(room))
        expected[i] = (b, 20 - room[b])
        room[b] -= sizes[i]
    assert {i: x for i, x in enumerate(zip(bins.tolist(), offsets.tolist()))} == expected


@pytest.mark.parametrize("group_docs", [3, 1000])
def test_packed_pieces_hold_all_ids_once(odd_docs, odd_rows, byte_level, group_docs):
    room = 64
    rows = pack(odd_docs, tokenizer_file("byte_bpe_50k.json"), room, 1, group_docs).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        docs[r["doc_id"]].append((r["start"], r["ids"], r["doc_tokens"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= room
    expected = defaultdict(list)
    for r in odd_rows:
        expected[r[0]].append(next(byte_level([r[1] or ""])) + b"\x01\0\0\0")
    assert set(docs) == set(expected)
    for doc_id, whole in expected.items():
        n = len(whole)  # how often the row occurs
        parts = sorted(docs[doc_id])
        assert b"".join(ids for _, ids, _ in parts[::n]) == whole[0]
        assert {tokens for *_, tokens in parts} == {len(whole[0]) // 4}


def test_rows_without_ids_are_packed_by_several_tasks(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        rows = pack(spark.createDataFrame([(None, "a b c")] * 400, "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json")).collect()
    finally:
        spark.conf.set(merging, before)
    assert len(rows) == 400 and len({r["sequence_id"] >> 40 for r in rows}) > 1


def test_nothing_to_pack(no_docs):
    assert pack(no_docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
