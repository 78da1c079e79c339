"""Landing folders of CSV files: listing, strict reads, loads and file streams.

These are the file-level counterparts of :mod:`tidemark.sources.landing`,
for data that arrives as CSV files rather than as a table of lines.
Spark's CSV reader does the splitting (header skipped per file, fields
bound by position, ``""`` inside quotes, empty field as NULL); every field
is read as text and typed by the same strict readers the line parser uses,
so a value like ``"1,5"`` is rejected instead of read as 15.00.  Rows with
too few or too many fields come back in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.csvline import READERS
from tidemark.schema import RECORD, RECORD_FIELDS

CORRUPT = "_corrupt_record"


def text_schema() -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in RECORD]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])


# Reader options matching the strict landing format.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "recursiveFileLookup": "true",
}


def list_stage(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """The files at a location: ``path``, ``length`` and ``modificationTime`` (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def strict_csv_session(spark: SparkSession) -> None:
    """Make the CSV parser check every row's field count.

    With column pruning on (Spark's default) the parser tokenises only the
    columns a query needs and rows with too few or too many fields pass
    unnoticed, so strict reads switch it off for the session.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")


def read_csv_text(spark: SparkSession, paths: str | list[str], glob: str = "*.csv") -> DataFrame:
    """CSV files as text fields, with ``file_name`` and ``landed_at`` from the file's metadata."""
    strict_csv_session(spark)
    reader = spark.read.schema(text_schema()).options(**CSV_OPTIONS).option("pathGlobFilter", glob)
    df = reader.csv(paths)
    return _with_file(df)


def _with_file(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def validate_rows(text_rows: DataFrame) -> DataFrame:
    """Types each text row and judges it: ``ok``, ``reason`` and ``column`` plus the typed record.

    ``reason`` is 'field_count' when the row does not have 15 fields and
    'bad_value' when a field fails to read, ``column`` naming the leftmost.
    """
    typed, oks = [], []
    for name, dtype in RECORD_FIELDS:
        reader = READERS.get(dtype.simpleString())
        if reader is None:
            typed.append(F.col(name).alias(name))
            continue
        ok, value = reader(F.col(name))
        typed.append(value.alias(name))
        oks.append((name, ok.alias(f"_ok_{name}")))
    staged = text_rows.select("file_name", "landed_at", CORRUPT, *typed, *[c for _, c in oks])
    bad_col = None
    for name, _ in reversed(oks):
        flag = F.col(f"_ok_{name}")
        bad_col = F.when(~flag, F.lit(name)) if bad_col is None else F.when(~flag, F.lit(name)).otherwise(bad_col)
    shaped = F.col(CORRUPT).isNull()
    judged = staged.withColumn("column", F.when(shaped, bad_col))
    return judged.select(
        "file_name",
        "landed_at",
        *RECORD,
        (shaped & F.col("column").isNull()).alias("ok"),
        F.when(~shaped, F.lit("field_count")).when(F.col("column").isNotNull(), F.lit("bad_value")).alias("reason"),
        "column",
        F.col(CORRUPT).alias("raw"),
    )


def read_csv_strict(spark: SparkSession, paths: str | list[str], glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Good typed rows and rejected rows (with reason) of strict-format CSV files."""
    judged = validate_rows(read_csv_text(spark, paths, glob))
    good = judged.filter(F.col("ok")).select("file_name", "landed_at", *RECORD)
    bad = judged.filter(~F.col("ok")).select("file_name", "landed_at", "reason", "column", "raw")
    return good, bad


def validate_load(spark: SparkSession, paths: str | list[str], glob: str = "*.csv") -> DataFrame:
    """A trial load: per file, rows that would load and rows that would fail."""
    judged = validate_rows(read_csv_text(spark, paths, glob))
    return judged.groupBy("file_name").agg(
        F.count(F.when(F.col("ok"), 1)).alias("good"), F.count(F.when(~F.col("ok"), 1)).alias("bad")
    )


def unloaded_files(spark: SparkSession, path: str, loaded: DataFrame, glob: str = "*.csv") -> list[str]:
    """Files at ``path`` whose path is not in ``loaded.file_name``.

    The listing is file metadata, which Spark's driver holds for any scan
    of these files anyway.
    """
    files = list_stage(spark, path, glob).select(F.col("path").alias("file_name"))
    new = files.join(loaded.select("file_name").distinct(), on="file_name", how="left_anti")
    return [r["file_name"] for r in new.collect()]


def copy_files_into(spark: SparkSession, path: str, loaded: DataFrame, work_dir: str, glob: str = "*.csv") -> DataFrame:
    """COPY INTO: the good rows of files not loaded before, or nothing if any has a bad row.

    The judged rows are written once under ``work_dir`` and the decision
    reads them; raises :class:`tidemark.sources.landing.LoadError` on a bad row.
    """
    from tidemark.sources.landing import LoadError

    files = unloaded_files(spark, path, loaded, glob)
    if not files:
        return spark.createDataFrame([], _good_schema())
    out = f"{work_dir.rstrip('/')}/_judged"
    validate_rows(read_csv_text(spark, files, glob)).write.parquet(out)
    judged = spark.read.parquet(out)
    if judged.filter(~F.col("ok")).limit(1).count() > 0:
        raise LoadError("a file to load holds a row that breaks the format; nothing was loaded")
    return judged.filter(F.col("ok")).select("file_name", "landed_at", *RECORD)


def _good_schema() -> T.StructType:
    from tidemark.schema import record_schema

    base = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())])
    for f in record_schema().fields:
        base = base.add(f)
    return base


def ingest_status(files: DataFrame, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per listed file: 'loaded', 'rejected' or 'pending', with loaded and rejected row counts."""
    lc = loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
    rc = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    j = files.select(F.col("path").alias("file_name")).join(lc, "file_name", "left").join(rc, "file_name", "left")
    status = (
        F.when(F.col("rows_rejected") > 0, F.lit("rejected")).when(F.col("rows_loaded").isNotNull(), F.lit("loaded")).otherwise(F.lit("pending"))
    )
    return j.select(
        "file_name",
        status.alias("status"),
        F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
    )


def auto_ingest(spark: SparkSession, path: str, target: str, checkpoint: str, trigger: dict, glob: str = "*.csv") -> StreamingQuery:
    """PIPE with auto-ingest: append each new file once; a file with a bad row is set aside whole.

    Good rows go to ``<target>/rows``, set-aside files with their bad rows
    to ``<target>/rejected``, each under the micro-batch's epoch, so a
    replayed micro-batch rewrites only its own output.
    """
    strict_csv_session(spark)
    stream = _with_file(spark.readStream.schema(text_schema()).options(**CSV_OPTIONS).option("pathGlobFilter", glob).csv(path))

    def apply(batch: DataFrame, epoch: int) -> None:
        judged = validate_rows(batch)
        bad_files = judged.filter(~F.col("ok")).select("file_name").distinct()
        judged.join(bad_files, "file_name", "left_semi").filter(~F.col("ok")).write.mode("overwrite").parquet(
            f"{target}/rejected/epoch={epoch}"
        )
        judged.join(bad_files, "file_name", "left_anti").select("file_name", "landed_at", *RECORD).write.mode("overwrite").parquet(
            f"{target}/rows/epoch={epoch}"
        )

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def land_stream(spark: SparkSession, source: str, dest: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Move delivered files' lines into the landing folder once each, as text, through a checkpointed file sink."""
    lines = spark.readStream.format("text").load(source)
    return lines.writeStream.format("text").option("path", dest).option("checkpointLocation", checkpoint).trigger(**trigger).start()
