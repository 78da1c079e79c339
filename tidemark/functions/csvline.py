"""The strict landing file format, as Spark column expressions.

Format: fields separated by commas outside double quotes; a field may be
wrapped in double quotes, with ``""`` standing for one quote inside; an
empty field, quoted or not, is NULL; nothing is trimmed.  Timestamps are
``yyyy-MM-dd HH:mm:ss``, money is a plain decimal rounded half up to 2
places with absolute value below 10^8, booleans are true/false in any case.

Splitting uses one regular expression that takes either a quoted field or
a run of characters free of commas and quotes.  Joining the raw fields back
with commas must give the line again; when it does not, the line has a
stray or unbalanced quote and cannot be split into fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import RECORD, RECORD_FIELDS

# One field after its leading comma: quoted (with "" inside) or bare.  Possessive,
# so that a long quoted field needs no room on the stack to go back through.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*)'
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# The expected header: the record's column names in order.
HEADER = ",".join(RECORD)


def raw_fields(line: Column) -> Column:
    """The line's fields as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def splits_cleanly(line: Column, fields: Column) -> Column:
    return F.array_join(fields, ",") == line


def field_value(raw: Column) -> Column:
    """A raw field's value: outer quotes removed, ``""`` made one quote, empty → NULL.

    A field from :func:`raw_fields` is quoted exactly when it starts with a
    quote (a bare field holds none), and a quoted one ends with its closing quote.
    """
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(raw.startswith('"'), inner).otherwise(raw), F.lit(""))


def read_timestamp(v: Column) -> tuple[Column, Column]:
    typed = F.when(v.rlike(TIMESTAMP_PATTERN), v.try_cast("timestamp_ntz"))
    return v.isNull() | typed.isNotNull(), typed


def read_money(v: Column) -> tuple[Column, Column]:
    rounded = F.round(F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("decimal(38,18)")), 2)
    in_range = F.abs(rounded) < F.lit(100_000_000)
    ok = v.isNull() | F.coalesce(in_range, F.lit(False))
    return ok, F.when(in_range, rounded.cast("decimal(10,2)"))


def read_boolean(v: Column) -> tuple[Column, Column]:
    low = F.lower(v)
    ok = v.isNull() | low.isin("true", "false")
    return ok, F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


READERS = {"timestamp_ntz": read_timestamp, "decimal(10,2)": read_money, "boolean": read_boolean}



def format_value(name: str, c: Column) -> Column:
    """One record value as a field of the strict format."""
    t = dict(RECORD_FIELDS)[name].simpleString()
    if t == "timestamp_ntz":
        text = F.substring(c.cast("string"), 1, 19)
    elif t == "boolean":
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif t.startswith("decimal"):
        text = c.cast("string")
    else:
        needs_quotes = (c == "") | c.rlike('[,"\r\n]') | c.startswith(" ") | c.endswith(" ")
        text = F.when(needs_quotes, F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))).otherwise(c)
    return F.coalesce(text, F.lit(""))


def format_line(cols: list[str] = RECORD) -> Column:
    """The record as one line of the strict format."""
    return F.concat_ws(",", *[format_value(c, F.col(c)) for c in cols])
