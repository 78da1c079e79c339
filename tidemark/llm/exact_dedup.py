"""Exact deduplication: rows with equal texts become one group, of which one row stays."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.arrow_udf(StringType())
def ascii_lower(text: pa.Array) -> pa.Array:
    """Lower-cases A to Z and nothing else."""
    return pc.ascii_lower(text)


def exact_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Group rows whose texts are equal but for the case of A to Z; a null text counts as empty.

    Copies are combined in three steps, each on the digest and the full text:
    inside a task before anything moves, then per digest and salt (a salt
    stands for some of the tasks), then over the salts.  So a text moves once
    for each task or salt that has it, however many copies there are.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of the
    group), group_size, kept and text_sha256.  Exactly one row of a group is
    kept, also where rows repeat as a whole.  A null doc_id is smaller than
    any other.  Other columns of ``docs`` are ignored.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    per_salt = salted.groupBy("text_sha256", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = per_salt.groupBy("text_sha256", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    # Repeated rows travel as one row with a count, and get their numbers back at the end.
    members = rows.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"))
    return (
        members.join(groups.drop("text"), "text_sha256")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )
