"""Row-level changes and table shaping, as DataFrame transformations.

Spark rejects UPDATE, DELETE and TRUNCATE on plain Parquet tables, so each
statement here returns the table's new contents, to be written as a new
snapshot; :func:`tidemark.operators.changes.table_changes` between the old
and new snapshot gives the rows the history has to see.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column | Callable[[], Column]]) -> DataFrame:
    """UPDATE ... SET ... WHERE: rows where ``condition`` is TRUE take the assignments.

    Every assignment sees the old row, and rows where the condition is NULL
    are left alone.
    """
    hit = F.coalesce(condition, F.lit(False))
    new = {}
    for c, v in assignments.items():
        value = v() if callable(v) else v
        new[c] = F.when(hit, value).otherwise(F.col(c)).cast(df.schema[c].dataType)
    return df.withColumns(new)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """DELETE ... WHERE: drops rows where ``condition`` is TRUE, keeps those where it is NULL."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def truncate(df: DataFrame) -> DataFrame:
    """TRUNCATE: no rows, same columns and types."""
    return df.limit(0)


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """ADD COLUMN: a new nullable column, NULL in every existing row."""
    return df.withColumn(name, F.lit(None).cast(data_type))
