"""Exactly-once sinks for micro-batch output written with ``foreachBatch``.

The sinks key every write by the micro-batch id, so a batch that is
replayed after a failure rewrites the same files instead of adding a
second copy; the checkpoint then guarantees each batch is committed once.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langmood.operators.ingest import first_versions
from langmood.schemas import STORED_COLUMNS
from langmood.sources.files import SUCCESS_MARKER, FileSystem
from langmood.sources.store import directory_of

VERSION_PREFIX = "version-"


class VersionedResult:
    """A small keyed result table (an aggregate bounded by its key space)
    kept as one complete version per micro-batch.

    Each batch's updated rows replace their keys in the previous version
    and the merged table is written as version ``batch_id``. Readers take
    the newest committed version, so they never see a half-merged table.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def _versions(self, spark: SparkSession) -> list[int]:
        fs = FileSystem(spark, self.path)
        out = []
        for name in fs.list_dirs(self.path):
            if name.startswith(VERSION_PREFIX) and fs.is_complete(f"{self.path}/{name}"):
                out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def _version_path(self, batch_id: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{batch_id:020d}"

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        earlier = [v for v in self._versions(spark) if v < batch_id]
        updates = updates.persist()  # read twice below
        merged = updates
        if earlier:
            prev = spark.read.parquet(self._version_path(earlier[-1]))
            merged = updates.unionByName(prev.join(updates.select(*self.keys), self.keys, "left_anti"))
        merged.write.mode("overwrite").parquet(self._version_path(batch_id))
        updates.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        versions = self._versions(spark)
        if not versions:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return spark.read.parquet(self._version_path(versions[-1]))


class FirstArrivals:
    """The earliest row of each comment id, one folder per micro-batch.

    A batch's rows are reduced to one per id and compared by id with what
    earlier batches wrote. A replayed batch overwrites its own folder.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, arrivals: DataFrame, batch_id: int) -> None:
        spark = arrivals.sparkSession
        fs = FileSystem(spark, self.path)
        first = first_versions(arrivals)
        folder = f"batch-{batch_id:020d}"
        earlier = [f"{self.path}/{name}" for name in fs.list_dirs(self.path) if name < folder and fs.is_complete(f"{self.path}/{name}")]
        if earlier:
            first = first.join(spark.read.schema("comment_id long").parquet(*earlier), "comment_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{self.path}/{folder}")


class BatchTableDirs:
    """Stored rows appended per micro-batch to ``<root>/<table>/batch-<id>/``.

    A replayed batch overwrites its own batch folders, so every input row
    is stored once however often its batch runs.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, stored: DataFrame, batch_id: int) -> None:
        (
            stored.select(*STORED_COLUMNS, F.col("table_name"))
            .write.mode("overwrite")
            .partitionBy("table_name")
            .parquet(f"{self.root}/_batches/batch-{batch_id:020d}")
        )
        spark = stored.sparkSession
        fs = FileSystem(spark, self.root)
        staged = f"{self.root}/_batches/batch-{batch_id:020d}"
        for status in fs._fs.listStatus(fs._path(staged)):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("table_name=")):
                continue
            table = directory_of(unquote(name.split("=", 1)[1]))
            target = f"{self.root}/{table}/batch-{batch_id:020d}"
            fs.mkdirs(f"{self.root}/{table}")
            if fs.exists(target):
                continue
            fs.rename(f"{staged}/{name}", target)
            fs.touch(f"{self.root}/{table}/{SUCCESS_MARKER}")
        fs.delete_own(staged)
