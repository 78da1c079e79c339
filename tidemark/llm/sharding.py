"""Sharding: a global shuffle of all records into shards of equal row counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_shuffled_shards(docs: DataFrame, path: str, shards: int = 16, bucket_bytes: int = 32 << 20, seed: int = 7) -> DataFrame:
    """Shuffle all rows of ``docs`` and write them as ``shards`` shards whose row counts differ by one at most.

    Two passes, as an external shuffle makes them: a seeded hash scatters the
    rows evenly over buckets that fit in memory, then each bucket is shuffled
    on its own (Fisher-Yates).  The buckets one after another are the new
    order of all rows, and each shard is the next stretch of it.

    Writes Parquet under ``path``, one folder for each shard, and returns it
    as read back: record (a row of ``docs`` with all its columns), slot (the
    place in the shard, from 0 without gaps) and shard.  Null ids and texts
    are hashed as they are; rows that repeat as a whole share a bucket.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    dealt = docs.select(F.struct("*").alias("record"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("tie")).withColumn("bucket", F.pmod("tie", F.lit(buckets)))
    counts = np.zeros(buckets, np.int64)
    for row in dealt.groupBy("bucket").count().collect():  # one number for each bucket
        counts[row["bucket"]] = row["count"]
    before, rows = np.cumsum(counts) - counts, int(counts.sum())
    least, longer = divmod(rows, shards)
    ends = np.cumsum([least + (s < longer) for s in range(shards)])

    def shuffle(bucket: pa.Table) -> pa.Table:
        number = bucket["bucket"][0].as_py()
        # The order in which rows arrive is chance; start from one that is not.
        bucket = bucket.take(pc.sort_indices(bucket["tie"]))
        bucket = bucket.take(np.random.default_rng([seed, number]).permutation(len(bucket)))
        place = before[number] + np.arange(len(bucket))
        shard = np.searchsorted(ends, place, side="right")
        slot = place - np.r_[0, ends][shard]
        return pa.table({"record": bucket["record"], "slot": pa.array(slot, pa.int64()), "shard": pa.array(shard, pa.int32())})

    record = dealt.schema["record"].dataType.simpleString()
    shuffled = dealt.groupBy("bucket").applyInArrow(shuffle, f"record {record}, slot long, shard int")
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)
