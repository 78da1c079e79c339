"""Exact, line and near deduplication against versions that compare everything with everything."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tidemark.llm import line_dedup
from tidemark.llm.components import connected_components
from tidemark.llm.exact_dedup import exact_groups
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.simhash import drop_near_duplicates, near_links, segments, simhash, simhash_groups, spanning_links

WORD = re.compile("[^\x20\x09-\x0d]+")
ALL_BITS = (1 << 64) - 1
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def roots(nodes, links) -> dict:
    """Smallest member of each node's component."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_exact_groups(odd_docs, odd_rows, no_docs):
    groups = defaultdict(list)
    for r in odd_rows:
        groups[(r[1] or "").translate(UPPER)].append(r[0])
    rows = exact_groups(odd_docs, salts=2).collect()
    got = sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows)
    assert got == sorted((i, max(ids), len(ids)) for ids in groups.values() for i in ids)
    kept = [r["keep_id"] for r in rows if r["kept"]]
    assert sorted(kept) == sorted(max(ids) for ids in groups.values())
    assert exact_groups(no_docs).count() == 0


def fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def test_simhash_of_single_texts(odd_rows):
    for r in odd_rows:
        assert simhash(r[1] or "") == fingerprint(r[1] or "")


def test_simhash_groups(odd_docs, odd_rows, no_docs):
    prints = {r[0]: fingerprint(r[1] or "") for r in odd_rows}
    near = [(a, b) for a in prints for b in prints if a < b and ((prints[a] ^ prints[b]) & ALL_BITS).bit_count() <= 4]
    expected = roots(prints, near)
    got = [tuple(r) for r in simhash_groups(odd_docs).collect()]
    assert sorted(got) == sorted((r[0], prints[r[0]], expected[r[0]]) for r in odd_rows)
    kept = [r["doc_id"] for r in drop_near_duplicates(odd_docs).collect()]
    assert sorted(kept) == sorted(set(expected.values()))
    assert simhash_groups(no_docs).count() == 0


def test_near_duplicates_with_shared_and_missing_ids(spark):
    rng = random.Random(3)
    texts = [" ".join(str(rng.random()) for _ in range(40)) for _ in range(30)]
    ids = [None] * 10 + [7] * 10 + list(range(10, 20))
    docs = [*zip(ids, texts), (3, texts[0]), (None, texts[1]), (7, texts[29]), (None, texts[28])]
    kept = drop_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    expected = dict(zip(texts, ids)) | {texts[0]: 3, texts[29]: 7}
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert {r["text"]: r["doc_id"] for r in kept} == expected


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_near_links_connect_all_that_are_near(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for centre in rng.sample(sorted(prints), 12):
        for _ in range(25):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    prints = [p - (p >> 63 << 64) for p in prints]
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & ALL_BITS).bit_count() <= max_bits]
    links = [tuple(r) for r in near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits).collect()]
    assert set(links) <= set(near)
    assert roots(prints, links) == roots(prints, near)


def test_spanning_links_of_a_large_group():
    rng = np.random.default_rng(3)
    masks = segments(4)
    # All equal in the first segment; some close together, some far from all others.
    prints = np.array([1 << 40 ^ sum(1 << int(b) for b in rng.choice(np.arange(13, 64), k, replace=False)) for k in [1, 2, 3, 4] * 60 + [20] * 30], np.uint64)
    prints = np.unique(prints)
    pairs = [(int(a), int(b)) for i, a in enumerate(prints) for b in prints[:i] if int((a ^ b) & ALL_BITS).bit_count() <= 4]
    links = [(int(a), int(b)) for part in (p for start in range(5) for p in spanning_links(prints, start, masks)) for a, b in zip(*part)]
    assert len(links) < len(pairs)
    assert roots(prints.tolist(), links) == roots(prints.tolist(), pairs)


def test_components_of_a_chain_a_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(0, i) for i in range(1, 40)]
    links = [*chain, *star, (5, 5), (7, 3), (-9, -8), (-9, -8)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({n for link in links for n in link}, links)
    by_root = defaultdict(set)
    for node, root in got.items():
        by_root[root].add(node)
    assert {min(x): x for x in by_root.values()} == {r: {n for n in expected if expected[n] == r} for r in set(expected.values())}


def without_repeats(docs: list[tuple[int, str]], least: int) -> dict[int, str]:
    """Every run of lines with ``least`` words or more that has an earlier copy is deleted, the runs compared one by one."""
    lines = {i: [(at, x) for at, x in enumerate(t.split("\n")) if WORD.search(x)] for i, t in docs}
    first = {}
    for i in sorted(lines):
        for s in range(len(lines[i])):
            for e in range(s + 1, len(lines[i]) + 1):
                first.setdefault(tuple(x for _, x in lines[i][s:e]), (i, s))
    out = {}
    for i, text in docs:
        gone = set()
        for s in range(len(lines[i])):
            for e in range(s + 1, len(lines[i]) + 1):
                run = tuple(x for _, x in lines[i][s:e])
                doc, start = first[run]
                if sum(len(WORD.findall(x)) for x in run) >= least and (doc != i or s >= start + e - s):
                    gone |= {at for at, _ in lines[i][s:e]}
        left = "\n".join(x for at, x in enumerate(text.split("\n")) if at not in gone)
        out[i] = left if WORD.search(left) or not gone else ""
    return out


@pytest.mark.parametrize("least", [1, 4, 9])
def test_drop_repeated_lines(spark, least):
    rng = random.Random(least)
    pool = ["a", "b c", "d e f", "", "g h i j", "k"]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14)))) for i in range(40)]
    got = {r["record"]["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), least).collect()}
    assert got == without_repeats(docs, least)


def test_drop_repeated_lines_of_odd_rows(odd_docs, odd_rows, no_docs):
    """Each row is a document, also one that occurs twice."""
    rows = drop_repeated_lines(odd_docs).collect()
    ordered = sorted(odd_rows, key=lambda r: r[0])
    short = [(n, r[1] or "") for n, r in enumerate(ordered) if len(r[1] or "") < 20000]
    expected = {n: text for n, text in without_repeats(short, 50).items()}
    got = defaultdict(list)
    for r in rows:
        got[r["record"]["doc_id"]].append(r["text"] or "")
        assert (r["text"] is None) == (r["record"]["text"] is None)
    assert len(rows) == len(odd_rows)
    wanted = defaultdict(list)
    for n, text in expected.items():
        wanted[ordered[n][0]].append(text)
    assert all(sorted(got[i]) == sorted(texts) for i, texts in wanted.items())
    assert drop_repeated_lines(no_docs).count() == 0


def test_equal_texts_without_ids_keep_one_copy(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = drop_repeated_lines(spark.createDataFrame([(None, text)] * 3, "doc_id long, text string").repartition(3)).collect()
    assert sorted(r["text"] for r in rows) == ["", "", text]


@pytest.mark.parametrize("sent", [0, 500_000])
def test_long_runs_of_short_lines(spark, monkeypatch, sent):
    """Runs many lines deep, with the tables of ranks sent or shuffled."""
    monkeypatch.setattr(line_dedup, "SENT_ROWS", sent)
    rng = random.Random(8)
    run = [rng.choice("abcdefg") for _ in range(70)]
    docs = [(i, "\n".join([rng.choice("abc") for _ in range(i % 5)] + run[i % 7 : 40 + i] + [f"own{i}"])) for i in range(30)]
    got = {r["record"]["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 23).collect()}
    assert got == without_repeats(docs, 23)
