"""Tokenizers applied word by word: each distinct word is encoded once and then looked up.

Both vocabularies used here never merge symbols across a word's leading space,
so a text may be cut before each single space and its parts encoded alone.

Where ids are wanted, a task keeps those of the words it has met; the store is
emptied when it grows past a set number of characters, so its memory does not
follow the input.  Where only counts are wanted, all texts share one table of
distinct words, which is joined to the words of each text.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize, new_run_dir

KEPT_CHARS = 6_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordStore(dict):
    """Encoded words; ``fill`` encodes those not met before in one call."""

    def __init__(self, encode):
        self.encode, self.chars = encode, 0

    def fill(self, words: set[str]) -> None:
        if self.chars > KEPT_CHARS:
            self.clear()
            self.chars = 0
        new = list(words.difference(self))
        self.update(zip(new, self.encode(new)))
        self.chars += sum(map(len, new))


def blocks(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts, about ``chars`` characters at a time."""
    block, size = [], 0
    for t in texts:
        block.append(t)
        size += len(t)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


@functools.cache
def byte_level_ids(path: str) -> ByteLevelIds:
    """One encoder for all tasks that a Python worker runs, so that they share its store."""
    return ByteLevelIds(path)


#: How byte-level BPE parts a text before it merges bytes.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible Latin-1 signs for themselves, then the rest in order."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelIds:
    """Ids of whole texts by a byte-level BPE tokenizer file, as little-endian unsigned 32-bit integers.

    Such tokenizers split a text before every space that stands between two
    other characters than white space; longer runs of white space stay whole.
    Words are encoded by a faster library with the file's vocabulary, whose
    ids must rise in the order of its merges.  Words that hold one of the
    file's special tokens, or white space too long for the faster library, go
    to the tokenizer itself.
    """

    RUN = re.compile(r"\s\s")
    LONG_RUN = re.compile(r"\s{10000}")
    GAP = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte = byte_of_sign()
        ranks = {bytes(map(byte.get, t)): i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.encoding = Encoding("words", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.first = WordStore(lambda words: map(self._encode, words))
        self.later = WordStore(lambda words: [self._encode(" " + w) for w in words])

    def _encode(self, word: str) -> bytes:
        if any(s in word for s in self.special) or self.LONG_RUN.search(word):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return array("I", self.encoding.encode_ordinary(word)).tobytes()

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        for block in blocks(texts):
            parts = [self.GAP.split(t) if self.RUN.search(t) else t.split(" ") for t in block]
            heads = [p.pop(0) for p in parts]
            self.first.fill(set(heads))
            self.later.fill(set().union(*parts))
            look_up = self.later.__getitem__
            for head, rest in zip(heads, parts):
                yield self.first[head] + b"".join(map(look_up, rest))


#: Pre-tokens that make up this share of all or more are sent to every executor; there are at most a million of them.
SENT_SHARE = 1e-6
#: Longer ones must be more frequent in proportion, so that all of them together have at most a million times so many bytes.
SENT_BYTES = 64
BETWEEN_PRE_TOKENS = re.compile("(?<=[^ ]) (?=.)", re.DOTALL)


@functools.cache
def piece_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def pre_tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All pre-tokens of some texts: for each its text's place and its own place in the last result, the distinct ones.

    Pre-tokens are what a sentence-piece model whose pieces hold spaces only
    at their start encodes on its own: runs of spaces with the characters that
    follow.  A text is cut at single spaces, which are left out, since the
    model puts one before whatever it encodes.
    """
    # U+2581 is the model's own sign for a space.
    text = pc.replace_substring(text, "▁", " ")
    runs = pc.or_(pc.match_substring(text, "  "), pc.or_(pc.starts_with(text, " "), pc.ends_with(text, " ")))
    plain = pc.split_pattern(text.filter(pc.invert(runs)), " ")
    others = pa.array([BETWEEN_PRE_TOKENS.split(t) for t in text.filter(runs).to_pylist()], pa.list_(pa.string()))
    is_run = runs.to_numpy(zero_copy_only=False)
    row = np.concatenate([np.repeat(np.flatnonzero(at), pc.list_value_length(x).to_numpy()) for at, x in ((~is_run, plain), (is_run, others))])
    words = pa.concat_arrays([plain.flatten(), others.flatten()]).dictionary_encode()
    return row, words.indices.to_numpy(), words.dictionary


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, rows) for b in batches for at in range(0, len(b), rows))


def piece_vocabulary(texts: DataFrame, model_path: str) -> DataFrame:
    """Every distinct pre-token of all ``texts`` (text): token, total (how often it occurs) and n_pieces by the model."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            _, word, words = pre_tokens(b["text"])
            yield pa.record_batch([words, pa.array(np.bincount(word, minlength=len(words)))], ["token", "total"])

    def with_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pieces = piece_model(model_path).encode(b["token"].to_pylist(), num_threads=1) if len(b) else []
            yield b.append_column("n_pieces", pa.array(map(len, pieces), pa.int64()))

    totals = texts.select("text").mapInArrow(local, "token string, total long").groupBy("token").agg(F.sum("total").alias("total"))
    return totals.mapInArrow(with_pieces, "token string, total long, n_pieces long")


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokens in every whole text, without making their ids.

    The model sees each distinct pre-token of all texts once.  Its piece
    counts are joined to the pre-token frequencies of each document and added
    up.  Frequent pre-tokens are joined where the documents are, so that only
    rare ones move and none of them is a hot key.

    Returns ``key``, n_bytes (UTF-8) and n_tokens for every row; a null text
    counts as empty and has none of either.  Repeated rows stay repeated, and
    other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "token-counts")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    vocabulary = materialize(piece_vocabulary(rows, model_path), f"{run}/vocabulary", "zstd")
    least = SENT_SHARE * (vocabulary.agg(F.sum("total")).first()[0] or 0)
    frequent = F.col("total") >= least * F.greatest(F.lit(1.0), F.octet_length("token") / SENT_BYTES)
    sent = spark.sparkContext.broadcast(vocabulary.filter(frequent).select("token", "n_pieces").toArrow().combine_chunks())

    def add_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value["token"].combine_chunks()
        # The last place, -1, is for pre-tokens that were not sent.
        pieces = np.append(sent.value["n_pieces"].to_numpy(), 0)
        for b in _slices(batches):
            row, word, words = pre_tokens(b["text"])
            pairs, n = np.unique(row * len(words) + word, return_counts=True)
            row, word = np.divmod(pairs, len(words))
            at = pc.index_in(words, value_set=known).fill_null(-1).to_numpy()[word]
            sums = np.bincount(row, n * pieces[at], len(b)).astype(np.int64)
            rare = at < 0
            ends = np.searchsorted(row[rare], np.arange(len(b) + 1)).astype(np.int32)
            others = pa.StructArray.from_arrays([words.take(pa.array(word[rare])), pa.array(n[rare], pa.int64())], ["token", "n"])
            yield pa.record_batch([b["key"], b["n_bytes"], pa.array(sums), pa.ListArray.from_arrays(pa.array(ends), others)], ["key", "n_bytes", "n_frequent", "rare"])

    kind = rows.schema["key"].dataType.simpleString()
    sized = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    found = sized.mapInArrow(add_frequent, f"key {kind}, n_bytes long, n_frequent long, rare array<struct<token string, n long>>")
    # Written once, so that each row keeps the number it gets here.
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), f"{run}/documents", "zstd")
    rare = found.select("row", F.inline("rare")).join(vocabulary.filter(~frequent).select("token", "n_pieces"), "token")
    rare = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("n_pieces")).alias("n_rare"))
    counted = found.select("row", "key", "n_bytes", "n_frequent").join(rare, "row", "left")
    return counted.select(F.col("key").alias(key), "n_bytes", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_tokens"))
