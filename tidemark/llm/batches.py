"""How many rows go to a Python worker at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Let jobs that run inside send few rows at a time: batches of long texts else take much memory, and long to build."""
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, rows)
    try:
        yield
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)
