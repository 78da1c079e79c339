"""Synthetic transactions, generated by Spark for load and scale tests.

Each column is drawn from a hash of (seed, row id, column name), so a row's
values do not depend on how the range is partitioned and the same seed
always gives the same table.  Values follow the record's domains: UUID-shaped
ids, a time in the year before ``as_of`` (whole seconds), amounts of 10 to
5000 and fees of 0.50 to 50 in whole cents, categories from their lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quality import DOMAINS

# Word parts for invented merchant, city and country names.
NAME_PARTS = ["Pax", "Wix", "Tris", "Mol", "Zam", "Den", "Hul", "Kel", "Nel", "Oph", "Vor", "Gar"]
MERCHANT_KINDS = ["Pantry", "Holdings", "Supplies", "Energy", "Co", "Traders"]


def _draw(seed: int, name: str) -> Column:
    """A non-negative 63-bit draw for this row and column."""
    return F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(name))) % F.lit(2**62)


def _uuid(seed: int, name: str) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(seed), F.col("id").cast("string"), F.lit(name)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def _pick(seed: int, name: str, values: list[str]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (_draw(seed, name) % len(values) + 1).cast("int"))


def generate_transactions(spark: SparkSession, n: int, seed: int, as_of: dt.datetime) -> DataFrame:
    """``n`` transactions as a distributed table with the record's 15 columns."""
    year_start = as_of - dt.timedelta(days=365)
    seconds = 365 * 24 * 3600
    def cents(name: str, lo: int, hi: int) -> Column:
        return ((_draw(seed, name) % (hi - lo + 1)) + lo) / F.lit(100)

    df = spark.range(n)
    return df.select(
        _uuid(seed, "transaction_id").alias("transaction_id"),
        F.timestamp_add("SECOND", _draw(seed, "timestamp") % seconds, F.lit(year_start).cast("timestamp_ntz")).alias("timestamp"),
        _uuid(seed, "customer_id").alias("customer_id"),
        _uuid(seed, "account_id").alias("account_id"),
        _pick(seed, "transaction_type", DOMAINS["transaction_type"]).alias("transaction_type"),
        cents("transaction_amount", 1000, 500000).cast("decimal(10,2)").alias("transaction_amount"),
        F.lit("AUD").alias("currency"),
        F.concat_ws(" ", F.concat(_pick(seed, "m1", NAME_PARTS), F.lower(_pick(seed, "m2", NAME_PARTS))), _pick(seed, "m3", MERCHANT_KINDS)).alias("merchant_name"),
        _pick(seed, "merchant_category", DOMAINS["merchant_category"]).alias("merchant_category"),
        _pick(seed, "transaction_status", DOMAINS["transaction_status"]).alias("transaction_status"),
        (_draw(seed, "fraud_flag") % 2 == 1).alias("fraud_flag"),
        _pick(seed, "payment_method", DOMAINS["payment_method"]).alias("payment_method"),
        F.concat_ws(
            ", ",
            F.concat(_pick(seed, "c1", NAME_PARTS), F.lower(_pick(seed, "c2", NAME_PARTS))),
            F.concat(_pick(seed, "k1", NAME_PARTS), F.lower(_pick(seed, "k2", NAME_PARTS)), F.lit("ia")),
        ).alias("location"),
        (_draw(seed, "foreign_transaction") % 2 == 1).alias("foreign_transaction"),
        cents("transaction_fee", 50, 5000).cast("decimal(10,2)").alias("transaction_fee"),
    )
