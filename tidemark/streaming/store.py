"""A table kept as numbered snapshots, for exactly-once micro-batch updates.

``foreachBatch`` may run a micro-batch again after a failure.  Each batch
therefore writes a new snapshot under ``v=<version>`` and only then drops a
commit marker, an empty file whose name also tells how far the stream had
come; so data and progress are committed in one step.  Readers take the
newest committed snapshot, and a snapshot being read is never overwritten.
Paths go through Hadoop's FileSystem, so any shared store the cluster can
reach works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import HISTORY


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def markers(self) -> dict[int, str]:
        """Committed versions, and what each was marked with."""
        d = self._Path(f"{self.path}/_committed")
        if not self._fs.exists(d):
            return {}
        names = [s.getPath().getName().partition("_") for s in self._fs.listStatus(d)]
        return {int(version): progress for version, _, progress in names}

    def mark(self, version: int, progress: str = "") -> None:
        self._fs.create(self._Path(f"{self.path}/_committed/{version}_{progress}"), True).close()

    def committed(self) -> list[int]:
        return sorted(self.markers())

    def has(self, version: int) -> bool:
        return version in self.markers()

    def progress(self) -> str:
        """What the newest committed version was marked with."""
        markers = self.markers()
        return markers[max(markers)] if markers else ""

    def latest_version(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame, version: int, progress: str = "") -> None:
        """Write ``df`` as snapshot ``version`` and mark it committed."""
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self.mark(version, progress)


class HistoryStore:
    """A type 2 history kept as per-epoch parts, so closed versions are written once.

    Closed versions never change again.  Each epoch writes only the versions
    that are open after it and the ones it closed, partitioned by
    ``is_current`` under ``epoch=<n>``; the history is the closed part of
    every committed epoch plus the open part of the latest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.markers = SnapshotTable(spark, f"{self.path}/commits")
        self._Path = self.markers._Path
        self._fs = self.markers._fs

    def _part(self, epoch: int, current: bool) -> str:
        return f"{self.path}/epochs/epoch={epoch}/is_current={'true' if current else 'false'}"

    def _read(self, epochs: list[int], current: bool) -> DataFrame | None:
        paths = [p for p in (self._part(e, current) for e in epochs) if self._fs.exists(self._Path(p))]
        if not paths:
            return None
        # The folders tell the flag.  As a constant it settles filters before anything is read.
        return self.spark.read.parquet(*paths).withColumn("is_current", F.lit(current)).select(*HISTORY)

    def has(self, epoch: int) -> bool:
        return self.markers.has(epoch)

    def open_rows(self, like: DataFrame, at: int | None = None) -> DataFrame:
        """The versions that are open after epoch ``at``, by default the latest."""
        epoch = self.markers.latest_version() if at is None else at
        df = None if epoch is None else self._read([epoch], True)
        return df if df is not None else like.select(*HISTORY).limit(0)

    def closed_rows(self, like: DataFrame, epochs: list[int]) -> DataFrame:
        """The versions that these epochs closed."""
        df = self._read(epochs, False)
        return df if df is not None else like.select(*HISTORY).limit(0)

    def read(self, like: DataFrame) -> DataFrame:
        return self.closed_rows(like, self.markers.committed()).unionByName(self.open_rows(like))

    def commit(self, rows: DataFrame, epoch: int, progress: str = "") -> None:
        """Write an epoch's open and newly closed versions, then mark the epoch committed."""
        rows.write.mode("overwrite").partitionBy("is_current").parquet(f"{self.path}/epochs/epoch={epoch}")
        self.markers.mark(epoch, progress)
