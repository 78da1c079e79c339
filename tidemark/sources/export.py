"""Writing transactions as CSV files in the strict landing format.

Each output line is built by :func:`tidemark.functions.csvline.format_line`,
so quoting follows the format exactly (reading a line back with the strict
parser gives the row).  Spark's text writer then writes the lines as part
files under one directory named ``transaction_data_<yyyy-MM-dd_HH-mm-ss>``;
every part file starts with the header line, so each file loads on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.csvline import HEADER, format_line
from tidemark.schema import KEY, RECORD


def csv_lines(df: DataFrame) -> DataFrame:
    """``transaction_id`` and the row as one line of the strict format; repeats kept."""
    return df.select(F.col(KEY), format_line(RECORD).alias("line"))


def batch_name(at: dt.datetime) -> str:
    return "transaction_data_" + at.strftime("%Y-%m-%d_%H-%M-%S")


def export_time(spark: SparkSession, root: str) -> dt.datetime:
    """The export's name time: the latest insert time in the current table."""
    from tidemark.sources.tables import read_table

    return read_table(spark, root, "txn_current").agg(F.max("update_timestamp").alias("t")).first()["t"] or dt.datetime(1970, 1, 1)


def write_csv_batch(df: DataFrame, folder: str, at: dt.datetime) -> str:
    """Write ``df`` as header-first CSV part files under ``<folder>/transaction_data_<time>``.

    The lines are written with the CSV writer as a single column whose name
    is the header, with quoting and escaping switched off, so the
    preformatted lines pass through unchanged.
    """
    path = f"{folder.rstrip('/')}/{batch_name(at)}"
    (
        df.select(format_line(RECORD).alias(HEADER))
        .write.option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("sep", "\u0001")
        .option("quoteAll", False)
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )
    return path
