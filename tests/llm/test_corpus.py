"""Mixing, sharding, fingerprints, languages and archives against plain Python versions or exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import langid, mixing, sharding, text_fingerprints, warc
from tidemark.sources.tables import new_run_dir

MIXED = "doc_id long, text string, source string"


def shares(sizes: dict, weights: dict, cap: float) -> dict:
    """Targets by moving the excess of one source after another."""
    full, total = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in sizes if s not in full]
        rest = total - sum(full.values())
        over = [s for s in free if rest * weights[s] / sum(weights[x] for x in free) > cap * sizes[s]]
        if not over:
            return full | {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
        full |= {s: cap * sizes[s] for s in over}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(8)
    docs = [(i, "w " * rng.randint(0, 300), rng.choice([None, "a", "b", "b", "b", "b", "c", "é", "zz"])) for i in range(900)]
    docs += [(900 + i, "one two", "B") for i in range(3)]
    table = spark.createDataFrame(docs, MIXED)
    rows = mixing.with_repeats(table).collect()
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(text.split())
    order = [*sorted(s for s in sizes if s is not None), None]
    expected = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    taken = Counter()
    for r in rows:
        assert 0 <= r["repeats"] <= 3
        assert r["mix"]["target"] == pytest.approx(expected[r["record"]["source"]])
        taken[r["record"]["source"]] += r["repeats"] * len(r["record"]["text"].split())
    assert len(rows) == len(docs)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 5
    again = mixing.mix(table.repartition(7)).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in again} == {r["record"]["doc_id"]: r["repeats"] for r in rows if r["repeats"]}


def test_mix_of_many_documents_looks_at_one_cell_only(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") % 4 == 0, "x").otherwise("y").alias("source"))
    rows = mixing.with_repeats(docs).groupBy("mix.target").agg(F.sum(F.col("repeats") * 3).alias("taken")).collect()
    assert len(rows) == 2
    assert all(abs(r["taken"] - r["target"]) <= 3 for r in rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_long_documents_do_not_end_a_mix(spark, seed):
    """Few short documents and two that each hold a third of the source's words; another source without ids."""
    docs = [(i, "w " * (80 + i % 40), "a") for i in range(200)] + [(900 + i, "w " * 20000, "a") for i in range(2)]
    docs += [(None, f"{i} " * (i % 30), "b") for i in range(3000)]
    rows = mixing.with_repeats(spark.createDataFrame(docs, MIXED), weights=(3, 2), seed=seed).select("mix.*", "repeats", mixing.word_count("record.text").alias("size"))
    taken = rows.groupBy("source", "target").agg(F.sum(F.col("repeats") * F.col("size")).alias("taken")).collect()
    assert len(taken) == 2 and all(abs(r["taken"] - r["target"]) <= 120 for r in taken)


def test_the_search_for_the_last_documents_has_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEVEL_BITS", 2)
    monkeypatch.setattr(mixing, "CELL_DOCS", 8)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), (F.col("id") % 50).cast("int")).alias("text"), F.when(F.col("id") % 9 == 0, "x").otherwise("y").alias("source"))
    rows = mixing.with_repeats(docs).groupBy("mix.target").agg(F.sum(F.col("repeats") * (F.col("record.doc_id") % 50)).alias("taken")).collect()
    assert len(rows) == 2 and all(abs(r["taken"] - r["target"]) <= 50 for r in rows)


def test_mix_of_odd_rows(odd_docs, odd_rows, no_docs):
    rows = mixing.with_repeats(odd_docs).collect()
    assert Counter(r["record"]["doc_id"] for r in rows) == Counter(r[0] for r in odd_rows)
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(no_docs).count() == 0


@pytest.mark.parametrize("bucket_bytes", [3000, 1 << 25])
def test_shards_hold_every_row_once(spark, odd_docs, odd_rows, bucket_bytes):
    path = new_run_dir(spark, "test-shards")
    rows = sharding.write_shuffled_shards(odd_docs, path, 5, bucket_bytes).collect()
    assert Counter((r["record"]["doc_id"], r["record"]["text"]) for r in rows) == Counter((r[0], r[1]) for r in odd_rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(odd_rows) // 5, len(odd_rows) // 5 + 1}
    again = sharding.write_shuffled_shards(odd_docs.repartition(3), path + "-again", 5, bucket_bytes).collect()
    place = lambda found: Counter((r["record"]["doc_id"], r["shard"], r["slot"]) for r in found)
    assert place(again) == place(rows)


def test_shards_of_nothing(spark, no_docs):
    assert sharding.write_shuffled_shards(no_docs, new_run_dir(spark, "test-shards")).count() == 0


def test_edited_texts_stay_nearer_than_other_texts(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(4000)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(40, 900))) for _ in range(120)]
    texts[50] = texts[51]
    docs = [(i * 3, t) for i, t in enumerate(texts)]
    rows = {r["doc_id"]: r for r in text_fingerprints.edited_likeness(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), 0.01, 0.4).collect()}
    assert len(rows) == len(docs)
    for i, (doc_id, text) in enumerate(docs):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert rows[doc_id]["n_chars"] == len(text)
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[150]["fingerprint"] == rows[153]["fingerprint"]
    assert rows[150]["near_next"] == 1
    nearer = sum(r["near_edited"] > r["near_next"] for i, r in rows.items() if i != 150)
    assert nearer >= 0.95 * (len(rows) - 1)


def test_large_groups_of_copies_keep_their_marks(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    made_up = lambda: " ".join(rng.choice(vocabulary) for _ in range(200))
    copied = made_up()
    docs = [(i, copied if i % 3 else made_up()) for i in range(240)]
    rows = text_fingerprints.edited_likeness(spark.createDataFrame(docs, "doc_id long, text string"), 0.01, 0.3).collect()
    assert len(rows) == len(docs)
    assert all(r["near_edited"] > 0 and not r["fingerprint"].startswith("x") for r in rows)


def test_near_copies_that_make_up_half_of_a_table_stay_near_their_edits(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    made_up = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    copied = made_up(200)
    docs = [(i, " ".join([*copied[: 100 + i % 3], f"odd{i}", *copied[100 + i % 3 :]] if i % 2 else made_up(200))) for i in range(300)]
    rows = {r["doc_id"]: r for r in text_fingerprints.edited_likeness(spark.createDataFrame(docs, "doc_id long, text string"), 0.01, 0.3).collect()}
    near = [r for i, r in rows.items() if i % 2]
    assert sum(r["near_edited"] > r["near_next"] for r in near) >= 0.95 * len(near)


def test_texts_without_terms_in_the_band_are_known_by_all_their_terms(spark):
    common = [f"common{i}" for i in range(200)]
    docs = [(i, " ".join([*common, f"rare{i}"])) for i in range(200)]
    rows = text_fingerprints.edited_likeness(spark.createDataFrame(docs, "doc_id long, text string"), 0.01, 0.1).collect()
    assert len(rows) == len(docs)
    # Marks are short, so two of them may be equal by chance.
    assert len({r["fingerprint"] for r in rows}) >= len(docs) - 2
    assert all(r["near_edited"] > 0 and r["near_next"] > 0 for r in rows)


def test_fingerprints_of_odd_rows(odd_docs, odd_rows, no_docs):
    rows = text_fingerprints.edited_likeness(odd_docs).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted({r[0] for r in odd_rows})
    by_text = {r[0]: r[1] or "" for r in odd_rows}
    for a in rows:
        assert 0 <= a["near_next"] <= 1 and 0 <= a["near_edited"] <= 1
        for b in rows:
            if by_text[a["doc_id"]] == by_text[b["doc_id"]]:
                assert a["fingerprint"] == b["fingerprint"]
    assert text_fingerprints.edited_likeness(no_docs).count() == 0


WORDS = {
    "en": "the and of that with from this which have were their would there about other",
    "de": "der und die von dass mit aus diese welche haben waren ihre würde dort über andere",
    "fr": "le et les de que avec depuis cette lesquels avoir étaient leur serait là autre",
    "es": "el y los de que con desde esta cuales haber estaban suyo sería allí sobre otro",
}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(8, 60))), lang) for i, lang in enumerate(list(WORDS) * 60)]
    docs += [(1000, None, "en"), (1001, "12 %&", "de"), (1002, "", None), (1003, "the other", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = langid.identify(table, langid.train(table, F.col("doc_id") % 16 > 3)).collect()
    right = [r["lang_pred"] == r["record"]["lang"] for r in found if r["record"]["doc_id"] < 240]
    assert sum(right) >= 0.98 * len(right)
    others = {r["record"]["doc_id"]: (r["lang_pred"], r["score"]) for r in found if r["record"]["doc_id"] >= 1000}
    assert others[1000] == others[1001] == others[1002] == ("und", 0.0)
    assert others[1003][0] == "en"
    assert all(0 <= r["score"] <= 1 for r in found)


def test_languages_of_odd_rows(odd_docs, odd_rows, no_docs):
    found = langid.identify(odd_docs, langid.train(odd_docs, F.lit(True))).collect()
    assert len(found) == len(odd_rows)
    for r in found:
        has_letter = any(c.isalpha() for c in r["record"]["text"] or "")
        assert r["lang_pred"] in (("fr", "en") if has_letter else ("und",))
    assert langid.identify(no_docs, langid.train(no_docs, F.lit(True))).count() == 0
    untrained = langid.identify(odd_docs, langid.train(odd_docs, F.lit(False)))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


LONG, SHORT = b"<p>" + b"long " * 40, b"<p>short"
HTTP = b"HTTP/1.0 200 OK\r\nX-Rank: %d\r\n\r\n"


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """An archive of made-up pages."""
    more = " 200 - - 0 x.arc" if version == 2 else ""
    about = b"%d 0 Test\nURL IP-address Archive-date\n" % version
    records = [("filedesc://x.arc", about), *records]
    return b"".join(f"{url} 1.2.3.4 19990131235958 text/html{more} {len(body)}\n".encode() + body + b"\n" for url, body in records)


def test_archives_become_warc_files(spark, tmp_path):
    first = arc(1, [("http://a/b c", HTTP % 9 + LONG), ("http://a/", HTTP % 4 + SHORT), ("dns:a", LONG)])
    second = gzip.compress(arc(2, [("http://b/", HTTP % 3 + LONG), ("http://c/", HTTP % 5 + SHORT), ("http://d/", HTTP % 6), ("http://e/", HTTP % 7 + "é\r\n\r\nWARC/1.1\r\n".encode())]))
    files = spark.createDataFrame([("one.arc", first), ("two.arc.gz", second), ("none.arc", arc(1, []))], "path string, content binary")
    rank = F.regexp_extract("head", r"X-Rank: (\d+)", 1).cast("int")
    path = new_run_dir(spark, "test-warc")
    rows = {r["target_uri"]: r for r in warc.convert(spark, files, path, rank).collect()}
    assert {u: (r["record_type"], bytes(r["payload"])) for u, r in rows.items()} == {
        "http://a/b c": ("revisit", b""),
        "http://a/": ("response", SHORT),
        "dns:a": ("resource", LONG),
        "http://b/": ("response", LONG),
        "http://c/": ("response", SHORT),
        "http://d/": ("response", b""),
        "http://e/": ("response", "é\r\n\r\nWARC/1.1\r\n".encode()),
    }
    again = rows["http://a/b c"]
    assert again["refers_to"] == rows["http://b/"]["record_id"]
    assert (again["payload_bytes"], again["payload_digest"]) == (len(LONG), hashlib.sha256(LONG).hexdigest())
    assert {r["date"] for r in rows.values()} == {"1999-01-31T23:59:58Z"}
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <x>\r\nWARC-Date: 2001-01-01T00:00:00Z\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"))
    assert [bytes(r["payload"]) for r in warc.read_warc(spark, str(tmp_path)).collect()] == [b"ok"]
    written = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".gz")]
    whole = b"".join(gzip.open(f).read() for f in written)
    assert whole.count(b"WARC/1.1\r\nWARC-Type") == 7 and whole.endswith(b"\r\n\r\n")


def test_a_cut_archive_is_an_error():
    whole = arc(1, [("http://a/", HTTP % 1 + LONG)])
    assert len(list(warc.parse_arc("x", whole))) == 1
    for broken in (whole[:-20], whole.replace(b"1 0 Test", b"7 0 Test"), whole + b"no header\n"):
        with pytest.raises(ValueError):
            list(warc.parse_arc("x", broken))
