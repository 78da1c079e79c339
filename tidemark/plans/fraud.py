"""Fraud scoring job: learn from the current table, score staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import fraud
from tidemark.plans.common import table


def fraud_flag_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Every staged transaction with a key, scored with a fraud probability."""
    return fraud.score_staged(table(spark, root, "txn_current"), table(spark, root, "txn_staged"))
