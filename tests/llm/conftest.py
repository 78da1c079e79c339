"""Small document tables that the tests build themselves."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that operators use inside; a table may have its own columns of these names.
CLASHING = ("record", "size", "draw", "bucket", "shard", "slot", "place", "text_hash", "fingerprint", "digest", "salt", "n", "mix", "key", "removed", "body")


def made_up_text(rng: random.Random, words: int, line: int = 12) -> str:
    parts = ["".join(rng.choice(["ka", "lo", "mi", "ru", "te", "sa", "né", "Po"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(parts[i : i + line]) for i in range(0, len(parts), line))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents with nulls, empty, blank and long texts, copies, and a row that occurs twice."""
    rng = random.Random(4)
    texts = [made_up_text(rng, n) for n in (1, 2, 3, 5, 30, 80, 200, 300, 60, 60, 60, 5000)]
    texts += [texts[6], texts[6].upper(), texts[7] + " more", None, "", " \n\t ", "...!?", "\n" + texts[5] + "\n\n" + texts[8], "x" * 30000, "<|endoftext|> a  b <s>"]
    rows = [(i * 7 % 23, t, ("fr", "en", None)[i % 3], (None, "a", "b", "b", "é")[i % 5], len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[6], rows[15]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows as a table with more columns, whose names clash with those used inside the operators."""
    more = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(*r, *CLASHING) for r in odd_rows], f"{DOCUMENTS}, {more}").repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
