"""The corpus jobs: each takes (spark, root) and works on a whole table under ``root``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, importance, langid, line_dedup, merkle, mixing, packing, quality, sharding, simhash, text_fingerprints, tokens, warc
from tidemark.sources.tables import materialize, new_run_dir, read_table


def id_checksum() -> Column:
    """A checksum of doc_id that deals documents into parts of a known share; a row without one counts as 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(1))


def held_out() -> Column:
    """Whether a document is held out from learning languages; a quarter of them are."""
    return id_checksum() % 4 == 2


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048; one row for each piece, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, root, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, with their likeness."""
    return text_fingerprints.edited_likeness(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, with a classifier that learns from those not held out."""
    docs = read_table(spark, root, "documents")
    found = langid.identify(docs, langid.train(docs, ~held_out()))
    return found.select("record.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every document and flag those that have more than 4096."""
    counted = tokens.count_tokens(read_table(spark, root, "documents"), tokens.tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    taken = mixing.with_repeats(read_table(spark, root, "documents"))
    size = mixing.word_count("record.text")
    return taken.select("record.doc_id", size.alias("size"), "mix.source_size", "mix.target", (size * F.col("repeats")).alias("taken"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that occurred before."""
    found = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return found.select("record.doc_id", "text", "removed_lines")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.simhash_groups(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into 16 shards and tell where each one is."""
    written = sharding.write_shuffled_shards(read_table(spark, root, "documents"), new_run_dir(spark, "shards") + "/shards")
    text = F.coalesce("record.text", F.lit(""))
    return written.select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_digests(archives: DataFrame) -> DataFrame:
    """Convert ARC files of pages to WARC, and tell from these how each page was stored.

    ``archives`` has path and content.  The pages' numbers stand in the HTTP
    header X-Page-Id; a page without one comes after all others.
    """
    spark = archives.sparkSession
    page_id = F.regexp_extract("head", r"(?i)\r\nX-Page-Id: (-?\d+)", 1).try_cast("long")
    run = new_run_dir(spark, "warc")
    records = warc.convert(spark, archives, f"{run}/warc", F.coalesce(page_id, F.lit((1 << 63) - 1)))
    records = records.select("record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", page_id.alias("page_id"))
    records = materialize(records, f"{run}/records")
    first = records.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"))
    return records.join(first, "refers_to", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("first_page").alias("refers_to"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document, with a model that learns from four fifths of the labelled ones."""
    docs, held = read_table(spark, root, "documents"), id_checksum() % 5 == 0
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels, ~held)).select("record.doc_id", "score")
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against one hash of them all, and check half of them as copies that lost their line breaks."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    without_breaks = F.when(id_checksum() % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaf, shown = (merkle.leaf_digest(*columns, text) for text in (F.col("text"), without_breaks))
    proved = merkle.manifest(read_table(spark, root, "documents").select("source", "doc_id", leaf.alias("leaf"), shown.alias("shown")))
    siblings = F.translate("proof", "* ", "")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", verified)


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """Draw 5 % of the documents, those whose words are distributed like the benchmark's more likely."""
    return importance.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
