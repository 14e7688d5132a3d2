"""Small-file access on any file system that Spark is configured for."""

from __future__ import annotations

import re
import threading
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.sources.literals import single_row_df

FILE_SCHEMA = "path string, length bigint, modified_at timestamp"

# HDFS rejects a rename if the target exists. Local file systems and object stores do not, so
# renames are serialised across the threads of one application.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(path).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def _entries(self, name: str):
        path = self._path(name)
        return self._fs.listStatus(path) if self._fs.exists(path) else []

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def count_files(self, name: str) -> int:
        """Count the files in a subdirectory recursively, returning 0 if it does not exist."""
        if not self.exists(name):
            return 0
        return self._fs.getContentSummary(self._path(name)).getFileCount()

    def names(self, name: str, prefix: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's entries that start with ``prefix``."""
        entry_names = (entry.getPath().getName() for entry in self._entries(name))
        return sorted(
            entry_name for entry_name in entry_names if entry_name.startswith(prefix)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a file unless the target exists, and return whether it was renamed."""
        target = self._path(new_name)
        self._fs.mkdirs(target.getParent())
        with _RENAME_LOCK:
            return not self._fs.exists(target) and self._fs.rename(
                self._path(name), target
            )

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit. It must not already exist."""
        path = self._path(name)
        if self._fs.exists(path):
            raise FileExistsError(path.toString())
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return path.toString()


def url_decode_path(path_col: str) -> Column:
    """Decode a URL-encoded path or file name from ``_metadata``, preserving literal plus signs."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return each input file's ``path``, ``length`` and ``modified_at`` without opening it."""
    paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(path)) for path in df.inputFiles()
    ]
    if not paths:
        return single_row_df(df.sparkSession, FILE_SCHEMA).limit(0)
    files = df.sparkSession.read.load(paths, format="binaryFile")
    return files.selectExpr("path", "length", "modificationTime AS modified_at")
