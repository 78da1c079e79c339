"""Fraud scoring: a logistic regression learnt from labelled current transactions.

Features are built from the record with Spark ML stages, so training and
scoring run distributed: categorical columns (normalised to lower case,
unknown values kept as their own level) are one-hot encoded, and money and
flags become numbers with an indicator for a missing value.  A staged row's
own ``fraud_flag`` is never an input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schema import KEY

CATEGORICAL = ["transaction_type", "payment_method", "merchant_category", "transaction_status", "currency"]


def _features(df: DataFrame) -> DataFrame:
    cols = {f"_c_{c}": F.coalesce(F.lower(F.trim(F.col(c))), F.lit("<null>")) for c in CATEGORICAL}
    amount = F.col("transaction_amount").cast("double")
    fee = F.col("transaction_fee").cast("double")
    cols.update(
        {
            "_amount": F.coalesce(amount / 1000.0, F.lit(0.0)),
            "_amount_high": F.coalesce((amount >= 4000).cast("double"), F.lit(0.0)),
            "_amount_missing": amount.isNull().cast("double"),
            "_fee": F.coalesce(fee / 10.0, F.lit(0.0)),
            "_foreign": F.coalesce(F.col("foreign_transaction").cast("double"), F.lit(0.0)),
            "_foreign_missing": F.col("foreign_transaction").isNull().cast("double"),
        }
    )
    return df.withColumns(cols)


def _pipeline() -> Pipeline:
    indexed = [f"_i_{c}" for c in CATEGORICAL]
    encoded = [f"_o_{c}" for c in CATEGORICAL]
    numeric = ["_amount", "_amount_high", "_amount_missing", "_fee", "_foreign", "_foreign_missing"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=[f"_c_{c}" for c in CATEGORICAL], outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numeric, outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.02),
        ]
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on rows with a known ``fraud_flag``; without any there is nothing to learn from, which is an error."""
    known = labelled.filter(F.col("fraud_flag").isNotNull())
    if known.isEmpty():
        raise ValueError("no row has a fraud_flag to learn from")
    rows = _features(known).withColumn("_label", F.col("fraud_flag").cast("double"))
    return _pipeline().fit(rows)


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``fraud_score``, the modelled probability of fraud."""
    scored = model.transform(_features(rows.drop("fraud_flag")))
    return scored.select(*keep, vector_to_array("probability").getItem(1).alias("fraud_score"))


def score_staged(current: DataFrame, staged: DataFrame) -> DataFrame:
    """Learn from the current table and score every staged row with a key."""
    model = train(current)
    return score(model, staged.filter(F.col(KEY).isNotNull()), ["batch_id", KEY])
