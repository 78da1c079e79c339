"""Scheduled and continuous jobs as Structured Streaming queries.

Each job reads a table as a file stream and applies the same DataFrame
operators the batch jobs use to the whole batches, commits or file copies
that have arrived (:class:`~tidemark.streaming.groups.WholeGroups`).  State
(the current table, the history, staging) lives in numbered versions
(:mod:`tidemark.streaming.store`): what a micro-batch did counts once its
version is committed, a micro-batch replayed after a failure is skipped or
done again from the version before, and the stream's checkpoint resumes
from the saved offsets.  The trigger decides the cadence:
``{"processingTime": "1 minute"}`` runs as a schedule,
``{"availableNow": True}`` drains what is there and stops.  A job started
again with the same ``state_dir`` goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.operators import audit
from tidemark.operators import history as hist
from tidemark.operators import scd1
from tidemark.schema import KEY, STAGED
from tidemark.sources import landing
from tidemark.sources.commits import CommitLog
from tidemark.streaming.groups import WholeCopies, WholeGroups
from tidemark.streaming.store import HistoryStore, SnapshotTable

SEED = -1
OWN_LOADS = "file_name string, loaded_at timestamp_ntz, status string, rows_loaded long"


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` under ``root`` (a folder of files or one file)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def whenever_changed(source: DataFrame, state: str, task: Callable[[], object], checkpoint: str, trigger: dict) -> StreamingQuery:
    """Run ``task`` on the shared tables of ``state`` at each trigger that finds new rows in ``source`` or new commits of other jobs.

    The stream only tells that there may be something to do.  What has been
    done stands in the tables' own offsets, so a task that is run once more
    after a failure neither repeats nor misses a change.
    """
    spark = source.sparkSession
    signal = F.lit(1).alias("signal")
    folder = CommitLog(spark, state)
    folder._fs.mkdirs(folder._path(folder.folder))
    commits = spark.readStream.text(folder.folder)
    writer = source.select(signal).union(commits.select(signal)).writeStream.foreachBatch(lambda batch, epoch: task())
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` while several writes need them, and let go of them also if one fails."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _seed(store: SnapshotTable, initial: DataFrame) -> None:
    if store.latest_version() is None:
        store.commit(initial, SEED)


def _seed_history(store: HistoryStore, initial: DataFrame) -> None:
    if store.markers.latest_version() is None:
        store.commit(initial, SEED)


def scd2_stream(changes: DataFrame, initial_history: DataFrame, state_dir: str, trigger: dict) -> WholeGroups:
    """Keep a history up to date from a change-log stream, commit by commit at each commit's time.

    Only the open versions are state: each step applies its commits to them
    and writes the still-open and newly closed versions as a new epoch of
    the :class:`HistoryStore`.
    """
    store = HistoryStore(changes.sparkSession, f"{state_dir}/history")
    _seed_history(store, initial_history)

    def apply(commits: DataFrame, version: int, progress: str) -> None:
        store.commit(hist.scd2_merge_per_commit(store.open_rows(initial_history), commits), version, progress)

    return WholeGroups(changes, F.col("change_version"), store.markers, state_dir, apply).start(trigger)


def scd1_stream(staged: DataFrame, initial_current: DataFrame, state_dir: str, trigger: dict, event_time: bool = False) -> WholeGroups:
    """Apply staged batches to the current table in ``batch_id`` order, quarantining bad rows.

    Each step writes the new current table, the quarantined rows and what
    each batch did to each key, all under one version number.
    """
    store = SnapshotTable(staged.sparkSession, f"{state_dir}/current")
    _seed(store, initial_current)

    def apply(batches: DataFrame, version: int, progress: str) -> None:
        with kept(batches.select(*STAGED)) as rows:
            survivors, quarantined = scd1.split_batches(rows, work_dir=f"{state_dir}/fold/epoch={version}")
            quarantined.write.mode("overwrite").parquet(f"{state_dir}/quarantine/epoch={version}")
            table, outcomes = scd1.apply_batches(store.read(), survivors, event_time=event_time, work_dir=f"{state_dir}/fold/epoch={version}")
            outcomes.write.mode("overwrite").parquet(f"{state_dir}/outcomes/epoch={version}")
            store.commit(table, version, progress)

    return WholeGroups(staged, F.col("batch_id"), store, state_dir, apply).start(trigger)


def _own_loads(spark: SparkSession, state_dir: str, version: int) -> DataFrame:
    """Copies that this stream loaded in the versions before ``version``, as a load history.

    What the same version wrote before it failed does not count, so that its
    copies are loaded when it is redone.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/loads")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], OWN_LOADS)
    return spark.read.schema(f"{OWN_LOADS}, epoch long").parquet(f"{state_dir}/loads").filter(F.col("epoch") < version)


def _stage_copies(lines: DataFrame, load_history: DataFrame, state_dir: str, version: int, newer_only: bool) -> DataFrame:
    """Stage the good rows of whole new copies; record the loaded copies, and the skipped ones with the reason.

    With ``newer_only``, a copy is also skipped if this stream has loaded a
    later copy of the same file.
    """
    spark = lines.sparkSession
    columns = ["file_name", "loaded_at", "status"]
    loads, own = load_history.select(*columns), _own_loads(spark, state_dir, version)
    with kept(landing.classify_lines(lines)) as classified:
        if newer_only:
            rows, skipped = landing.ingestible_rows(lines, loads.unionByName(own.select(*columns)), classified)
        else:
            rows, skipped = landing.ingestible_rows(lines, loads, classified, own.withColumnRenamed("loaded_at", "landed_at"))
        rows.write.mode("overwrite").parquet(f"{state_dir}/staging/epoch={version}")
        skipped.write.mode("overwrite").parquet(f"{state_dir}/skipped/epoch={version}")
    staged = spark.read.parquet(f"{state_dir}/staging/epoch={version}")
    landing.load_record(staged).write.mode("overwrite").parquet(f"{state_dir}/loads/epoch={version}")
    return staged


def ingest_stream(landed: DataFrame, load_history: DataFrame, state_dir: str, trigger: dict) -> WholeGroups:
    """Load each newly landed file copy once into staging, skipping copies with a bad line.

    Copies may come in any order of arrival.  Those recorded as loaded, by the
    given load history or by this stream earlier, are skipped too.  Read the
    result with :func:`staged_rows`.
    """
    store = SnapshotTable(landed.sparkSession, f"{state_dir}/_epochs")

    def apply(lines: DataFrame, version: int, progress: str) -> None:
        _stage_copies(lines, load_history, state_dir, version, newer_only=False)
        store.commit(landed.sparkSession.range(0), version, progress)

    return WholeCopies(landed, landing.COPY, store, state_dir, apply).start(trigger)


def whole_copies(landed: DataFrame, take: Callable[[DataFrame], None], state_dir: str, trigger: dict) -> WholeCopies:
    """Hand newly landed file copies to ``take`` once they are whole.

    After a failure ``take`` may get the same copies again and must leave
    those out that it has dealt with.
    """
    store = SnapshotTable(landed.sparkSession, f"{state_dir}/_epochs")

    def apply(lines: DataFrame, version: int, progress: str) -> None:
        take(lines)
        store.mark(version, progress)

    return WholeCopies(landed, landing.COPY, store, state_dir, apply).start(trigger)


def staged_rows(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """All rows that :func:`ingest_stream` has staged and committed; None before the first."""
    done = SnapshotTable(spark, f"{state_dir}/_epochs").committed()
    return spark.read.parquet(*[f"{state_dir}/staging/epoch={v}" for v in done]) if done else None


def end_to_end_stream(
    landed: DataFrame,
    load_history: DataFrame,
    initial_current: DataFrame,
    initial_history: DataFrame,
    state_dir: str,
    trigger: dict,
) -> WholeGroups:
    """Landed files → staging → type 1 upsert → captured changes → type 2 history.

    The good file copies that landed at one moment become one staged batch
    (``batch_id`` from that time, which is also ``loaded_at``), as none of
    them is newer.  Inserted keys open a version and updated keys supersede
    theirs, at the batch's load time.  The current table is committed last,
    after the history, so a replay redoes the whole step from the version
    before.
    """
    spark = landed.sparkSession
    current_store = SnapshotTable(spark, f"{state_dir}/current")
    history_store = HistoryStore(spark, f"{state_dir}/history")
    _seed_history(history_store, initial_history)
    _seed(current_store, initial_current)

    def apply(lines: DataFrame, version: int, progress: str) -> None:
        staged = landing.as_staged(_stage_copies(lines, load_history, state_dir, version, newer_only=True))
        survivors, quarantined = scd1.split_batches(staged, work_dir=f"{state_dir}/fold/epoch={version}")
        quarantined.write.mode("overwrite").parquet(f"{state_dir}/quarantine/epoch={version}")
        table, outcomes = scd1.apply_batches(current_store.read(), survivors, work_dir=f"{state_dir}/fold/epoch={version}")
        outcomes.write.mode("overwrite").parquet(f"{state_dir}/outcomes/epoch={version}")
        events = outcomes.filter(F.col("outcome") != scd1.UNCHANGED).select(
            KEY,
            F.col("batch_id").alias("seq"),
            F.col("loaded_at").alias("as_of"),
            F.when(F.col("outcome") == scd1.INSERTED, F.lit(hist.OPEN)).otherwise(F.lit(hist.FORCED)).alias("kind"),
            "after",
        )
        # A history written before a failure is ahead of the current table; start from the version they share.
        before = history_store.open_rows(initial_history, at=version - 1)
        history_store.commit(hist.apply_version_events(before, events), version, progress)
        current_store.commit(table, version, progress)

    return WholeGroups(landed, landing.arrival(), current_store, state_dir, apply).start(trigger)


def totals_stream(changes: DataFrame, initial_current: DataFrame, state_dir: str, trigger: dict) -> StreamingQuery:
    """Keep daily totals of the current table from its change stream, without counting the table again.

    Row images add to the totals or take away from them, so they may come in
    any order and whole commits need not be waited for.
    """
    store = SnapshotTable(changes.sparkSession, f"{state_dir}/totals")
    _seed(store, audit.daily_totals(initial_current, F.lit(1)))

    def apply(batch: DataFrame, epoch: int) -> None:
        if not store.has(epoch):
            sign = F.when(F.col("change_action") == "INSERT", 1).when(F.col("change_action") == "DELETE", -1).otherwise(0)
            store.commit(audit.add_totals(store.read().unionByName(audit.daily_totals(batch, sign))), epoch)

    return changes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(**trigger).start()
