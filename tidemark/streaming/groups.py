"""Whole groups from a stream: staged batches, commits, or files that landed together.

A group may reach a stream in several micro-batches, but what it does to a
table is only defined for all of its rows.  So the newest group waits until
a later one arrives, or until a run that drains its input has ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.store import SnapshotTable


class WholeGroups:
    """Hands ``apply`` the rows of a stream by whole groups, each group once and in order.

    ``order`` is the group's number, a long.  ``apply(rows, version,
    progress)`` must write everything under ``version`` and end by committing
    it to ``store`` with ``progress``, which holds the micro-batch and the
    smallest group number still to come.  Until then nothing counts, and a
    restart does it again from the version before.

    Under ``state_dir``, ``waiting`` holds the rows of unfinished groups and
    ``set_aside`` those that can no longer be applied, with a reason: 'late'
    if their group was applied before, 'no_group' without a number.
    """

    def __init__(self, stream: DataFrame, order: Column, store: SnapshotTable, state_dir: str, apply: Callable[[DataFrame, int, str], None]):
        self.stream, self.order, self.store, self.state_dir, self.apply = stream, order, store, state_dir, apply
        self.query: StreamingQuery | None = None
        self.drains = False

    def start(self, trigger: dict) -> WholeGroups:
        self.drains = bool(trigger.get("availableNow") or trigger.get("once"))
        writer = self.stream.writeStream.foreachBatch(self._take).option("checkpointLocation", f"{self.state_dir}/_checkpoint")
        self.query = writer.trigger(**trigger).start()
        return self

    def awaitTermination(self) -> None:
        """Wait for the stream to end; if it drained its input, apply the last group too."""
        self.query.awaitTermination()
        if self.drains:
            self._finish()

    def _progress(self) -> tuple[int, int | None]:
        """The last micro-batch whose groups were applied, and the smallest group number still accepted."""
        epoch, _, floor = self.store.progress().partition("_")
        return int(epoch or -1), int(floor) if floor else None

    def _epochs(self) -> list[int]:
        """The micro-batches that have held rows back."""
        folder = self.store._Path(f"{self.state_dir}/waiting")
        names = [s.getPath().getName() for s in self.store._fs.listStatus(folder)] if self.store._fs.exists(folder) else []
        return [int(n.partition("=")[2]) for n in names if n.startswith("epoch=")]

    def _waiting(self, first: int, last: int | None = None) -> tuple[DataFrame, int]:
        """Rows held back by the micro-batches ``first`` to ``last``, and the last one found."""
        epochs = [e for e in self._epochs() if e >= first and (last is None or e <= last)]
        spark = self.stream.sparkSession
        paths = [f"{self.state_dir}/waiting/epoch={e}" for e in epochs]
        # With the limit Spark knows that there are none, and leaves out joins with them.
        rows = spark.read.schema(self.stream.schema).parquet(*paths) if paths else spark.createDataFrame([], self.stream.schema).limit(0)
        return rows, max(epochs, default=first)

    def _open(self, rows: DataFrame, floor: int | None) -> DataFrame:
        return rows.filter(self.order.isNotNull() if floor is None else self.order >= floor)

    def _take(self, batch: DataFrame, epoch: int) -> None:
        done, floor = self._progress()
        if epoch <= done:
            return
        refused = self.order.isNull() if floor is None else self.order.isNull() | (self.order < floor)
        waiting, accepted = self._open(self._waiting(done, epoch - 1)[0], floor), F.when(~refused, self.order)
        first, newest, n_refused = waiting.unionByName(batch).agg(F.min(accepted), F.max(accepted), F.count_if(refused)).first()
        # Mostly none is refused; then the batch is not read for them.
        aside = (batch.filter(refused) if n_refused else batch.limit(0)).withColumn("reason", F.when(self.order.isNull(), "no_group").otherwise("late"))
        aside.write.mode("overwrite").parquet(f"{self.state_dir}/set_aside/epoch={epoch}")
        rows = waiting.unionByName(self._open(batch, floor))
        is_whole = first != newest
        held = (rows if is_whole else self._open(batch, floor)).filter(self.order == F.lit(newest))
        held.write.mode("overwrite").parquet(f"{self.state_dir}/waiting/epoch={epoch}", compression="zstd")
        if is_whole:
            self._apply(rows.filter(self.order < newest), epoch, newest)

    def _finish(self) -> None:
        done, floor = self._progress()
        waiting, epoch = self._waiting(done)
        rows = self._open(waiting, floor)
        newest = rows.agg(F.max(self.order)).first()[0]
        if newest is not None:
            self._apply(rows, epoch, newest + 1)

    def _apply(self, rows: DataFrame, epoch: int, floor: int) -> None:
        last = self.store.latest_version()
        self.apply(rows, 0 if last is None else last + 1, f"{epoch}_{floor}")


class WholeCopies(WholeGroups):
    """Hands over the lines of file copies, each copy once it is whole, in any order of arrival.

    A copy (``columns`` name it) counts as whole when a micro-batch brings no
    more of its lines, or when a run that drains its input has ended.  Each
    micro-batch writes all lines that wait after it; ``progress`` holds the
    micro-batch and whether those lines were handed over too.
    """

    def __init__(self, stream: DataFrame, columns: list[str], store: SnapshotTable, state_dir: str, apply: Callable[[DataFrame, int, str], None]):
        super().__init__(stream, F.lit(None), store, state_dir, apply)
        self.columns = columns

    def _left(self, before: int | None = None) -> tuple[DataFrame, int]:
        """The lines that wait after the newest micro-batch, or after the last one ``before`` another."""
        newest = max([e for e in self._epochs() if before is None or e < before], default=-1)
        rows, _ = self._waiting(newest, newest)
        done, all_of_it = self._progress()
        return (rows.limit(0) if all_of_it and newest <= done else rows), newest

    def _take(self, batch: DataFrame, epoch: int) -> None:
        if epoch <= self._progress()[0]:
            return
        named = F.lit(True)
        for c in self.columns:
            named = named & F.col(c).isNotNull()
        aside = batch.filter(~named).withColumn("reason", F.lit("no_group"))
        aside.write.mode("overwrite").parquet(f"{self.state_dir}/set_aside/epoch={epoch}")
        batch, (waiting, _) = batch.filter(named), self._left(epoch)
        growing = batch.select(*self.columns).distinct()
        held = waiting.join(growing, on=self.columns, how="left_semi").select(*batch.columns).unionByName(batch)
        held.write.mode("overwrite").parquet(f"{self.state_dir}/waiting/epoch={epoch}", compression="zstd")
        whole = waiting.join(growing, on=self.columns, how="left_anti").select(*batch.columns)
        if not whole.isEmpty():
            self._apply(whole, epoch, 0)

    def _finish(self) -> None:
        rows, newest = self._left()
        if not rows.isEmpty():
            self._apply(rows, newest, 1)
