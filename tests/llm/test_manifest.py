"""The hash tree against one that is built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import jobs, merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree, and for each leaf the siblings to its left and right, level by level."""
    proofs, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, at in enumerate(above):
            run, place = runs[at // 3], at % 3
            proofs[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
        above = [at // 3 for at in above]
        nodes = [digest("".join(r)) for r in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> Counter:
    """doc_id, leaf, subroot, root, siblings and the root that the shown leaf leads to, for rows (source, doc_id, leaf, shown)."""
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    sources = sorted({r[0] for r in rows}, key=order)
    members = [sorted((r[1:] for r in rows if r[0] == s), key=lambda r: (order(r[0]), r[1])) for s in sources]
    trees = [tree([leaf for _, leaf, _ in m]) for m in members]
    root, tops = tree([t[0] for t in trees])
    found = []
    for m, (subroot, proofs), top in zip(members, trees, tops):
        for (doc_id, leaf, shown), proof in zip(m, proofs):
            node = shown
            for left, right in proof + top:
                node = digest(left + node + right)
            found.append((doc_id, leaf, subroot, root, "".join(a + b for a, b in proof + top), node))
    return Counter(found)


@pytest.mark.parametrize("height", [1, 2, 8])
@pytest.mark.parametrize("n_sources", [1, 5, 40])
def test_every_leaf_is_proved(spark, height, n_sources):
    rng = random.Random(n_sources)
    sources = [None, "", "é", "z", "Z", *(f"s{i}" for i in range(40))][:n_sources]
    rows = [(rng.choice(sources[: 1 + i % n_sources]), rng.choice([i, i, 7, None]), digest(str(i % 90)), digest(str(i % 90 + i % 2))) for i in range(100)]
    rows += [rows[4]] * 3
    got = merkle.manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string, shown string").repartition(5), height).collect()
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"].replace("*", "").replace(" ", ""), r["folded_root"]) for r in got) == expected(rows)
    assert all(merkle.fold(r["leaf"], r["proof"]) == r["root"] for r in got)


def test_manifest_of_no_leaves(spark):
    assert merkle.manifest(spark.createDataFrame([], "source string, doc_id long, leaf string, shown string")).count() == 0


def test_manifest_of_odd_documents(odd_docs, odd_rows, spark, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda doc_id, text, lang, source, n_chars: digest("".join(map(part, (doc_id, source, lang, n_chars, text))))
    without = lambda r: (r[0], r[1].replace("\n", "") if r[1] and jobs_checksum(r[0]) % 2 == 0 else r[1], *r[2:])
    want = expected([(r[3], r[0], leaf(*r), leaf(*without(r))) for r in odd_rows])
    got = jobs.dataset_manifest(spark, str(tmp_path)).collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter({(*k[:4], digest(k[4]), k[5]): n for k, n in want.items()})
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)
    assert {r["verified"] for r in got} == {True, False}


def jobs_checksum(doc_id: int) -> int:
    import zlib

    return zlib.crc32(str(doc_id).encode())


def test_leaf_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)], "a string, b string")
    assert rows.select(merkle.leaf_digest(F.col("a"), F.col("b"))).distinct().count() == 4
