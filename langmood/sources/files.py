"""Thin helpers over the Hadoop FileSystem API, so the same code works on a
local disk, HDFS or an object store. Only metadata calls are made here
(list, exists, rename, marker files); data always moves through Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def is_complete(self, p: str) -> bool:
        """A directory counts as complete once its success marker exists."""
        return self.exists(f"{p.rstrip('/')}/{SUCCESS_MARKER}")

    def list_dirs(self, p: str) -> list[str]:
        """Names of the visible sub-directories of ``p`` (not '_' or '.')."""
        if not self.exists(p):
            return []
        names = []
        for status in self._fs.listStatus(self._path(p)):
            name = status.getPath().getName()
            if status.isDirectory() and not name.startswith(("_", ".")):
                names.append(name)
        return sorted(names)

    def list_files(self, p: str) -> list[tuple[str, int, int]]:
        """Path, length and modification time of a file or a directory's entries."""
        found = self._fs.listStatus(self._path(p))
        return sorted((str(s.getPath()), int(s.getLen()), int(s.getModificationTime())) for s in found)

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def touch(self, p: str) -> None:
        self._fs.create(self._path(p), True).close()

    def delete_own(self, p: str) -> None:
        """Delete a path this job created itself earlier in the same run."""
        self._fs.delete(self._path(p), True)

    def write_text(self, p: str, text: str) -> None:
        out = self._fs.create(self._path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
