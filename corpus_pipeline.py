"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before has kept, as a DataFrame,
and its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import langid, line_dedup, mixing, packing, simhash, tokens
from tidemark.sources.tables import materialize, new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told, since their text is null or has no letter.

    The same documents go where no label tells the languages apart.
    """
    classifier = langid.train(docs, F.lit(True))
    if not classifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = langid.identify(docs, classifier)
    return found.filter(F.col("lang_pred") != langid.UNKNOWN).select("record.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete line runs that occurred before, and documents of which nothing is left."""
    found = line_dedup.drop_repeated_lines(docs).filter((F.col("removed_lines") == 0) | (F.col("text") != ""))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[new.get(c, F.col("record")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so often that the sources come near their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack(docs, tokens.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{folder}/{name}")
    return docs
