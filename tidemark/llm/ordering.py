"""Numbering the rows of a table in an order that no single task could sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize


def sorted_parts(rows: DataFrame, path: str, *order: Column) -> DataFrame:
    """Write ``rows`` in ``order`` and read them back with part and line: the sorted stretch a row lies in and a number that rises through all stretches.

    Rows that are equal in ``order`` may take any place among each other, so
    many copies of one row are spread over several stretches.
    """
    spread = rows.withColumn("line", F.monotonically_increasing_id())
    parts = spread.repartitionByRange(*order, "line").sortWithinPartitions(*order, "line")
    return materialize(parts.withColumn("line", F.monotonically_increasing_id()).withColumn("part", F.shiftright("line", 33)), path, "zstd")


def numbered(rows: DataFrame, path: str, *order: Column) -> DataFrame:
    """Add ``number`` to rows: their place in ``order``, from 0 and without gaps.  Uses the folder ``path``."""
    parts = sorted_parts(rows, path, *order)
    # One row for each stretch, so these may be added up in one place.
    starts = parts.groupBy("part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    starts = starts.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("first")).select("part", "before")
    return parts.join(F.broadcast(starts), "part").withColumn("number", F.col("line") + F.col("before")).drop("part", "line", "before")
