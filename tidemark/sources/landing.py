"""Landed CSV files: copies, strict parsing, quarantine and trial loads.

The landing area is read as a table of lines (``file_name``, ``landed_at``,
``line_no``, ``line``).  A *file copy* is one (``file_name``, ``landed_at``):
the same name delivered again later is another copy, while repeated
identical line rows are one line.  Line 1 of a copy is its header; binding
of fields is by position whatever the header says.

Every step is a narrow per-line projection except the collapse of repeated
lines and the per-copy counts, which aggregate with map-side combining, so a
copy or a line repeated very many times costs one partial count per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.csvline import HEADER, READERS, field_value, raw_fields, splits_cleanly
from tidemark.schema import RECORD, RECORD_FIELDS, STAGED
from tidemark.sources.commits import take_name
from tidemark.sources.tables import materialize

COPY = ["file_name", "landed_at"]
LINE = COPY + ["line_no"]


def file_copies(landed: DataFrame) -> DataFrame:
    """The landed lines with repeated identical rows collapsed."""
    return landed.select(*LINE, "line").distinct()


def list_files(landed: DataFrame) -> DataFrame:
    """One row per copy: ``file_name``, ``landed_at`` and its number of distinct lines."""
    return landed.groupBy(*COPY).agg(F.countDistinct("line_no").alias("lines"))


def classify_lines(landed: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Every distinct landed line with its verdict under the strict format.

    Fields are bound by position.  With ``bound`` (copy, ``names``), only its
    copies are read, each field as the column that stands in its place in
    ``names``, which must hold every column once.

    Adds ``kind`` ('header', 'blank', 'good' or 'bad'), ``reason``
    ('field_count' or 'bad_value' on bad lines), ``column`` (the leftmost
    field that fails to read) and ``rec`` (the typed record of a good line).

    The work is staged in projections (split, field text, typed values,
    verdict) so each field's expression is built once and the generated
    code stays small.
    """
    lines = file_copies(landed).withColumn("_fields", raw_fields(F.col("line")))
    place = lambda i: F.lit(i)
    if bound is not None:
        lines = lines.join(bound, on=COPY)
        place = lambda i: F.array_position("names", RECORD[i]).cast("int") - 1
    shaped = (F.size("_fields") == len(RECORD)) & splits_cleanly(F.col("line"), F.col("_fields"))
    texts = lines.select(
        *LINE, "line", shaped.alias("_shaped"), *[field_value(F.get(F.col("_fields"), place(i))).alias(f"_t{i}") for i in range(len(RECORD))]
    )
    typed_cols, ok_cols = [], []
    for i, (name, dtype) in enumerate(RECORD_FIELDS):
        reader = READERS.get(dtype.simpleString())
        if reader is None:
            typed_cols.append(F.col(f"_t{i}").alias(name))
            continue
        ok, typed = reader(F.col(f"_t{i}"))
        typed_cols.append(typed.alias(name))
        ok_cols.append((name, ok.alias(f"_ok_{name}")))
    typed = texts.select(*LINE, "line", "_shaped", *typed_cols, *[c for _, c in ok_cols])
    bad_col = None
    for name, _ in reversed(ok_cols):
        flag = F.col(f"_ok_{name}")
        bad_col = F.when(~flag, F.lit(name)) if bad_col is None else F.when(~flag, F.lit(name)).otherwise(bad_col)
    is_body = (F.col("line_no") != 1) & (F.col("line") != "")
    good_shape = F.col("_shaped")
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("line") == "", F.lit("blank"))
        .when(~good_shape, F.lit("bad"))
        .when(F.col("_bad_col").isNull(), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    judged = typed.withColumn("_bad_col", bad_col)
    return judged.select(
        *LINE,
        "line",
        kind.alias("kind"),
        F.when(is_body & ~good_shape, F.lit("field_count")).when(is_body & F.col("_bad_col").isNotNull(), F.lit("bad_value")).alias("reason"),
        F.when(is_body & good_shape, F.col("_bad_col")).alias("column"),
        F.when(is_body & good_shape & F.col("_bad_col").isNull(), F.struct(*[F.col(c) for c in RECORD])).alias("rec"),
    )


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the good lines: copy, line number and the 15 record columns."""
    return classified.filter(F.col("kind") == "good").select(*LINE, *[F.col("rec").getField(c).alias(c) for c in RECORD])


def bad_lines(classified: DataFrame) -> DataFrame:
    """The lines that break the format, with ``reason`` and ``column``."""
    return classified.filter(F.col("kind") == "bad").select(*LINE, "line", "reason", "column")


def parse_strict(landed: DataFrame, work_dir: str) -> DataFrame:
    """Typed rows of all good lines.

    The judged lines are written under ``work_dir`` once.  A filter on them
    would else be pushed down to the scan, and repeat the whole parse for each
    column that it looks at.
    """
    return good_rows(materialize(classify_lines(landed), f"{work_dir.rstrip('/')}/judged"))


def copy_counts(classified: DataFrame) -> DataFrame:
    """Per copy: good, bad and blank lines."""
    k = F.col("kind")
    return classified.groupBy(*COPY).agg(
        F.count(F.when(k == "good", 1)).alias("good"),
        F.count(F.when(k == "bad", 1)).alias("bad"),
        F.count(F.when(k == "blank", 1)).alias("blank"),
    )


def trial_load(landed: DataFrame) -> DataFrame:
    """Per copy, what a load would do: good, bad and blank lines, and 'ok' or 'reject'."""
    counts = copy_counts(classify_lines(landed))
    return counts.withColumn("verdict", F.when(F.col("bad") == 0, F.lit("ok")).otherwise(F.lit("reject")))


def header_mismatches(landed: DataFrame, expected: str = HEADER) -> DataFrame:
    """Copies whose header differs from the expected column list, and how.

    'bom': equal once a leading byte-order mark goes; 'case': equal ignoring
    case; 'order': the same names in another order; else 'other'.
    """
    headers = landed.filter(F.col("line_no") == 1).select(*COPY, F.col("line").alias("header")).dropDuplicates(COPY)
    h = F.col("header")
    names = sorted(expected.split(","))
    kind = (
        F.when(F.regexp_replace(h, "^\ufeff", "") == expected, F.lit("bom"))
        .when(F.lower(h) == expected.lower(), F.lit("case"))
        .when(F.array_sort(F.split(h, ",")) == F.array(*[F.lit(n) for n in names]), F.lit("order"))
        .otherwise(F.lit("other"))
    )
    return headers.filter(h != expected).select(*COPY, "header", kind.alias("kind"))


def recover_misaligned(landed: DataFrame, work_dir: str) -> DataFrame:
    """Typed rows of the copies whose columns stand in the order that their header names, not in the fixed one.

    A header counts if it names each column once, in any case and after any
    byte-order mark.  Its copy is misaligned if more of its lines are good
    when read by the header than by position; on a tie, position stands.
    The lines as read by header are written under ``work_dir`` once.
    """
    headers = landed.filter(F.col("line_no") == 1).select(*COPY, "line").distinct()
    names = F.split(F.lower(F.regexp_replace("line", "^\ufeff", "")), ",")
    fixed = F.array(*[F.lit(c) for c in RECORD])
    named = headers.select(*COPY, names.alias("names")).filter((F.array_sort("names") == F.array_sort(fixed)) & (F.col("names") != fixed))
    by_header = good_rows(materialize(classify_lines(landed, named), f"{work_dir.rstrip('/')}/by_header"))
    by_position = copy_counts(classify_lines(landed.join(named.select(*COPY), on=COPY, how="left_semi"))).select(*COPY, "good")
    better = by_header.groupBy(*COPY).count().join(by_position, on=COPY).filter(F.col("count") > F.col("good"))
    return by_header.join(better.select(*COPY), on=COPY, how="left_semi")


def already_loaded(copies: DataFrame, load_history: DataFrame) -> DataFrame:
    """The copies that an earlier successful load covered.

    A copy counts as loaded when the load history has a LOADED or
    PARTIALLY_LOADED row for its name at or after its arrival.
    """
    loads = load_history.filter(F.col("status").isin("LOADED", "PARTIALLY_LOADED")).groupBy("file_name").agg(
        F.max("loaded_at").alias("_last_load")
    )
    return copies.join(loads, on="file_name").filter(F.col("_last_load") >= F.col("landed_at")).select(*copies.columns)


def copy_status(landed: DataFrame, load_history: DataFrame) -> DataFrame:
    """Per copy: 'already_loaded', 'skipped' (bad lines) or 'loaded', with good and bad counts."""
    counts = copy_counts(classify_lines(landed))
    loaded = already_loaded(counts.select(*COPY), load_history).withColumn("_done", F.lit(True))
    out = counts.join(loaded, on=COPY, how="left")
    status = (
        F.when(F.col("_done").isNotNull(), F.lit("already_loaded"))
        .when(F.col("bad") > 0, F.lit("skipped"))
        .otherwise(F.lit("loaded"))
    )
    return out.select(*COPY, status.alias("status"), "good", "bad")


def load_reconcile(landed: DataFrame, load_history: DataFrame) -> DataFrame:
    """Copies of files with a LOADED record: what the latest such load reported against good lines now."""
    reported = load_history.filter(F.col("status") == "LOADED").groupBy("file_name").agg(
        F.max_by("rows_loaded", "loaded_at").alias("reported")
    )
    counts = copy_counts(classify_lines(landed)).select(*COPY, "good")
    out = counts.join(reported, on="file_name")
    return out.select(*COPY, "reported", "good", (F.col("reported") != F.col("good")).alias("differs"))


class LoadError(RuntimeError):
    """A bulk load found bad lines and loaded nothing."""


def not_loaded(lines: DataFrame, load_history: DataFrame) -> DataFrame:
    """Rows of copies that no earlier successful load covers.

    The load history is reduced to each file's latest successful load, a
    table as small as the number of files, joined on the name.
    """
    loads = load_history.filter(F.col("status").isin("LOADED", "PARTIALLY_LOADED")).groupBy("file_name").agg(
        F.max("loaded_at").alias("_last_load")
    )
    j = lines.join(loads, on="file_name", how="left")
    return j.filter(F.col("_last_load").isNull() | (F.col("_last_load") < F.col("landed_at"))).drop("_last_load")


def copy_into(landed: DataFrame, load_history: DataFrame, work_dir: str) -> DataFrame:
    """Bulk load of the copies not loaded before, all or nothing.

    The selected lines are classified once and written under ``work_dir``;
    the decision reads that result.  Raises :class:`LoadError` when any
    selected copy has a bad line; otherwise returns the good rows, to be
    appended to staging.
    """
    spark = landed.sparkSession
    path = f"{work_dir.rstrip('/')}/_selected"
    not_loaded(classify_lines(landed), load_history).write.parquet(path)
    selected = spark.read.parquet(path)
    if selected.filter(F.col("kind") == "bad").limit(1).count() > 0:
        raise LoadError("a selected file copy holds a line that breaks the format; nothing was loaded")
    return good_rows(selected)


def arrival() -> Column:
    """A copy's arrival time in microseconds; copies that landed at the same moment form one group."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("landed_at"))


def as_staged(rows: DataFrame) -> DataFrame:
    """Loaded rows as staged batches: the copies that landed at one moment are one, as none of them is newer."""
    return rows.withColumns({"batch_id": arrival(), "loaded_at": F.col("landed_at")}).select(*STAGED)


def load_record(rows: DataFrame) -> DataFrame:
    """The load history's rows for copies whose good lines ``rows`` are."""
    loaded = rows.groupBy(*COPY).agg(F.count(F.lit(1)).alias("rows_loaded"))
    return loaded.select("file_name", F.col("landed_at").alias("loaded_at"), F.lit("LOADED").alias("status"), "rows_loaded")


def ingestible_rows(
    landed: DataFrame, load_history: DataFrame, classified: DataFrame | None = None, own: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """What continuous ingest takes from a set of copies: (good rows, skipped copies).

    Copies loaded before and copies with a bad line are skipped; the
    skipped copies come back with ``reason`` ('already_loaded' or
    'bad_lines') and their counts.  ``classified`` may pass lines already
    judged by :func:`classify_lines`, and ``own`` copies that are loaded
    whatever the load history says of their file.
    """
    if classified is None:
        classified = classify_lines(landed)
    counts = copy_counts(classified)
    loaded = already_loaded(counts.select(*COPY), load_history)
    if own is not None:
        loaded = loaded.unionByName(own.select(*COPY)).distinct()
    loaded = loaded.withColumn("_done", F.lit(True))
    verdict = counts.join(loaded, on=COPY, how="left").withColumn(
        "reason",
        F.when(F.col("_done").isNotNull(), F.lit("already_loaded")).when(F.col("bad") > 0, F.lit("bad_lines")),
    )
    take = verdict.filter(F.col("reason").isNull()).select(*COPY)
    # One row for each copy, so the lines need not be shuffled to meet them.
    rows = good_rows(classified.join(F.broadcast(take), on=COPY, how="left_semi"))
    skipped = verdict.filter(F.col("reason").isNotNull()).select(*COPY, "reason", "good", "bad")
    return rows, skipped


def land_files(landed: DataFrame, landing_dir: str) -> DataFrame:
    """Deliver each new file copy into ``landing_dir`` once, its lines as delivered.

    A delivery is made in a folder of its own: the lines as a table, and one
    text file for each copy, in a folder named by its file and arrival time,
    lines in ``line_no`` order.  Then the whole folder takes its place as
    ``delivery=<n>`` in one step.  What a run left that died before this is
    never seen, so the next run delivers it; copies of earlier deliveries are
    not delivered again.  Returns the delivered lines.
    """
    spark = landed.sparkSession
    base = landing_dir.rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    lines = materialize(file_copies(landed), f"{base}/_runs/{uuid.uuid4().hex[:12]}/lines")
    copy_dir = F.concat(
        F.url_encode("file_name"), F.lit("@"), F.regexp_replace(F.col("landed_at").cast("string"), "[ :]", "-")
    )
    while True:
        names = [s.getPath().getName() for s in fs.listStatus(hadoop_path(base))]
        earlier = [n for n in names if n.startswith("delivery=")]
        new, own = lines, f"{base}/_runs/{uuid.uuid4().hex[:12]}"
        if earlier:
            known = spark.read.schema(lines.schema).parquet(*[f"{base}/{n}/lines" for n in earlier])
            new = lines.join(known.select(*COPY).distinct(), on=COPY, how="left_anti")
        delivered = materialize(new, f"{own}/lines")
        if delivered.isEmpty():
            return delivered
        copies = delivered.withColumn("copy", copy_dir).repartition("copy").sortWithinPartitions("copy", "line_no")
        copies.select("copy", "line").write.partitionBy("copy").text(f"{own}/files")
        place = f"{base}/delivery={len(earlier)}"
        if take_name(spark, own, place):
            return spark.read.schema(lines.schema).parquet(f"{place}/lines").select(*LINE, "line")
