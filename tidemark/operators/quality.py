"""Data-quality checks on staging and the current table.

All checks are grouped aggregates or key joins.  Repeated rows collapse in
the map-side partial aggregation, so a row delivered very many times costs
no more shuffle than one delivered once, and a hot key or batch is split
across tasks by its partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.rows import differs_ignoring_nulls, differs_null_safe
from tidemark.schema import ATTRIBUTES, CURRENT, KEY, RECORD, STAGED


def strip_space(c):
    """Text without leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows`` (0 for an empty table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table column: NULL count and the table's row count.

    Each table is scanned once: all its columns' NULL counts are one
    aggregate, unpivoted afterwards.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
        )
        parts.append(
            df.agg(*aggs).select(F.lit(name).alias("table_name"), stacked.alias("_c"), F.col("_rows").alias("rows")).select(
                "table_name", "_c.column_name", "_c.nulls", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_violations(df: DataFrame, key: str = KEY, cols: list[str] = CURRENT) -> DataFrame:
    """Keys held by two or more rows: ``rows`` and ``distinct_rows`` (NULL equal to NULL)."""
    per_row = df.filter(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter(F.col("rows") >= 2).select(key, F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def dedup_latest(df: DataFrame, key: str = KEY, order: list[str] = ["timestamp", "update_timestamp"]) -> DataFrame:
    """Per key, keep the rows latest by ``order`` (NULL oldest), repeats once.

    Rows still tied are all kept; rows with a NULL key stay as they are.
    The latest point per key is an aggregate joined back on the key and the
    order columns, so a key with many rows spreads over the join's tasks.
    """
    cols = df.columns
    keyed = df.filter(F.col(key).isNotNull()).distinct()
    best = keyed.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_best"))
    kept = keyed.join(best, on=key).filter(
        F.struct(*[F.col(c) for c in order]).eqNullSafe(F.col("_best"))
    ).select(*cols)
    return kept.unionByName(df.filter(F.col(key).isNull()))


def has_usable_key(key: str = KEY):
    """True when the key is present and not blank after trimming white space."""
    k = F.col(key)
    return k.isNotNull() & (strip_space(k) != "")


def missing_key_rows(staged: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose key is NULL or blank after trimming; repeats kept."""
    return staged.filter(~has_usable_key(key))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Groups of two or more identical rows (NULL equal to NULL), with ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


# Allowed values of the record's categorical columns, compared as exact text.
DOMAINS = {
    "transaction_type": ["debit", "credit", "transfer", "withdrawal", "deposit"],
    "currency": ["AUD"],
    "merchant_category": ["retail", "dining", "groceries", "utilities"],
    "transaction_status": ["pending", "completed", "failed"],
    "payment_method": ["credit_card", "debit_card", "wire_transfer"],
}
# Allowed ranges of the money columns, inclusive.
RANGES = {
    "transaction_amount": ("10.00", "5000.00"),
    "transaction_fee": ("0.50", "50.00"),
}


def domain_violations(df: DataFrame) -> DataFrame:
    """(column_name, value, rows) for every value outside its column's domain; NULLs pass."""
    checks = []
    for c, allowed in DOMAINS.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))))
    for c, (lo, hi) in RANGES.items():
        v = F.col(c)
        bad = v.isNotNull() & ((v < F.lit(lo).cast("decimal(10,2)")) | (v > F.lit(hi).cast("decimal(10,2)")))
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value"))))
    found = df.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_v"))
    return found.groupBy(F.col("_v.column_name").alias("column_name"), F.col("_v.value").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def batch_profile(staged: DataFrame, key: str = KEY) -> DataFrame:
    """Per staged batch: size, distinct rows, missing and distinct keys, time span.

    Distinct rows are counted by a first aggregation on the whole row, whose
    partial step collapses repeats, then summed per batch.
    """
    per_row = staged.groupBy(*STAGED).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("batch_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("loaded_at").alias("loaded_at"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_keys"),
        F.countDistinct(key).alias("distinct_keys"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def near_duplicate_keys(staged: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """Staged keys equal to a stored key only after trimming and lower-casing."""
    def norm(c: str):
        return F.lower(strip_space(F.col(c)))

    s = staged.filter(F.col(key).isNotNull()).select("batch_id", F.col(key).alias("staged_key")).distinct().withColumn("_norm", norm("staged_key"))
    c = current.filter(F.col(key).isNotNull()).select(F.col(key).alias("stored_key")).distinct().withColumn("_norm", norm("stored_key"))
    return s.join(c, on="_norm").filter(F.col("staged_key") != F.col("stored_key")).select("batch_id", "staged_key", "stored_key")


def matched_key_conflicts(staged: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """Per batch, stored keys matched by two or more staged rows."""
    per_row = staged.filter(F.col(key).isNotNull()).groupBy("batch_id", *RECORD).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("batch_id", key).agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    stored = current.filter(F.col(key).isNotNull()).select(key).distinct()
    return per_key.filter(F.col("rows") >= 2).join(stored, on=key, how="left_semi").select("batch_id", key, "rows", "distinct_rows")


def row_change_flags(staged: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """Each staged row against each stored row of its key: what would change."""
    s = staged.filter(F.col(key).isNotNull()).select("batch_id", *RECORD).alias("s")
    c = current.filter(F.col(key).isNotNull()).select(*RECORD).alias("c")
    j = s.join(c, F.col(f"s.{key}") == F.col(f"c.{key}"))
    sc = {a: F.col(f"s.{a}") for a in ATTRIBUTES}
    cc = {a: F.col(f"c.{a}") for a in ATTRIBUTES}
    names = F.filter(
        F.array(*[F.when(~sc[a].eqNullSafe(cc[a]), F.lit(a)) for a in ATTRIBUTES]), lambda x: x.isNotNull()
    )
    return j.select(
        F.col("s.batch_id").alias("batch_id"),
        F.col(f"s.{key}").alias(key),
        differs_ignoring_nulls(cc, sc, ATTRIBUTES).alias("changed"),
        differs_null_safe(cc, sc, ATTRIBUTES).alias("changed_null_safe"),
        names.alias("changed_columns"),
    )


def late_updates(staged: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """Staged rows older than the stored row they would overwrite."""
    s = staged.filter(F.col(key).isNotNull() & F.col("timestamp").isNotNull()).select(
        "batch_id", key, F.col("timestamp").alias("staged_timestamp")
    ).distinct()
    c = current.filter(F.col(key).isNotNull() & F.col("timestamp").isNotNull()).select(
        key, F.col("timestamp").alias("stored_timestamp")
    ).distinct()
    return s.join(c, on=key).filter(F.col("stored_timestamp") > F.col("staged_timestamp")).select(
        "batch_id", key, "staged_timestamp", "stored_timestamp"
    )


def conform(df: DataFrame, columns: list[tuple[str, str]], defaults: dict[str, object] | None = None) -> DataFrame:
    """Give rows a table's shape: its columns in order, cast to their types.

    A column the rows lack is filled from ``defaults`` (a column name of the
    input or a Column); a column they carry keeps its values, NULLs included.
    """
    defaults = defaults or {}
    out = []
    for name, dtype in columns:
        if name in df.columns:
            expr = F.col(name)
        elif name in defaults:
            d = defaults[name]
            expr = F.col(d) if isinstance(d, str) else d
        else:
            expr = F.lit(None)
        out.append(expr.cast(dtype).alias(name))
    return df.select(*out)


__all__ = [
    "row_counts",
    "null_counts",
    "unique_violations",
    "dedup_latest",
    "missing_key_rows",
    "repeated_rows",
    "domain_violations",
    "batch_profile",
    "near_duplicate_keys",
    "matched_key_conflicts",
    "row_change_flags",
    "late_updates",
    "conform",
]


# Every character that Unicode classes as white space.
WHITE_SPACE = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def normalised_keys(staged: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """Every id in use with a trimmed, lower-cased proposal, its rows in both tables, and how many ids share the proposal."""
    used = staged.select(key, F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(current.select(key, F.lit(0).alias("s"), F.lit(1).alias("c")))
    ids = used.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("s").alias("staged_rows"), F.sum("c").alias("stored_rows"))
    trimmed = F.regexp_replace(key, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    ids = ids.withColumn("proposed_key", F.nullif(F.lower(trimmed), F.lit("")))
    forms = ids.filter(F.col("proposed_key").isNotNull()).groupBy("proposed_key").agg(F.count(F.lit(1)).alias("forms"))
    return ids.join(forms, on="proposed_key", how="left").select(
        key, "proposed_key", "staged_rows", "stored_rows", F.coalesce("forms", F.lit(1).cast("long")).alias("forms")
    )
