"""Column layouts of the transaction flow.

Every table in the flow shares the same 15-column transaction record, in this
order; the other tables add bookkeeping columns after it.  The operators are
written against these lists, so a different record only needs new lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "transaction_id"

# The transaction record: names and Spark types, in their fixed order.
RECORD_FIELDS = [
    ("transaction_id", T.StringType()),
    ("timestamp", T.TimestampNTZType()),
    ("customer_id", T.StringType()),
    ("account_id", T.StringType()),
    ("transaction_type", T.StringType()),
    ("transaction_amount", T.DecimalType(10, 2)),
    ("currency", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_category", T.StringType()),
    ("transaction_status", T.StringType()),
    ("fraud_flag", T.BooleanType()),
    ("payment_method", T.StringType()),
    ("location", T.StringType()),
    ("foreign_transaction", T.BooleanType()),
    ("transaction_fee", T.DecimalType(10, 2)),
]

RECORD = [name for name, _ in RECORD_FIELDS]
# The 14 attributes that a merge compares and overwrites.
ATTRIBUTES = [c for c in RECORD if c != KEY]
RECORD_TYPES = dict(RECORD_FIELDS)

# Current-state table (type 1): the record plus its insert time.
CURRENT = RECORD + ["update_timestamp"]
# A change-log row image carries the current table's row as it was.
IMAGE = CURRENT
# Type 2 history: the record plus the version's validity.
HISTORY = RECORD + ["start_time", "end_time", "is_current", "dml_type"]
# Staging: the record plus the load that brought it.
STAGED = RECORD + ["batch_id", "file_name", "loaded_at"]
# Change log: a row image plus what happened to it and when.
CHANGE_LOG = IMAGE + ["change_action", "is_update", "change_version", "changed_at"]


def record_schema() -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])


def current_schema() -> T.StructType:
    return record_schema().add("update_timestamp", T.TimestampNTZType(), True)


def history_schema() -> T.StructType:
    return (
        record_schema()
        .add("start_time", T.TimestampNTZType(), True)
        .add("end_time", T.TimestampNTZType(), True)
        .add("is_current", T.BooleanType(), True)
        .add("dml_type", T.StringType(), True)
    )


def staged_schema() -> T.StructType:
    return (
        record_schema()
        .add("batch_id", T.LongType(), True)
        .add("file_name", T.StringType(), True)
        .add("loaded_at", T.TimestampNTZType(), True)
    )


def change_log_schema() -> T.StructType:
    return (
        current_schema()
        .add("change_action", T.StringType(), True)
        .add("is_update", T.BooleanType(), True)
        .add("change_version", T.LongType(), True)
        .add("changed_at", T.TimestampNTZType(), True)
    )


# Tables of the flow, by the names they are stored under.
FLOW_TABLES = ["txn_staged", "txn_current", "txn_history", "change_log", "landed_lines", "load_history"]
