"""Tables that change together: every change is a new version, and readers follow a pointer.

Under one root, ``<table>/<unique name>/`` holds data files that are never overwritten, and
``versions/<number>/`` lists the files of every table in one version.  A version counts once
its list is complete, so a stop at any point leaves readers on the version before, with
all of its tables.  Files of older versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators.key_marks import having, lacking

DONE = "_SUCCESS"
_FILE = "__file"


class TableVersions:
    """The tables under ``root``, read in their newest version or in version ``at``."""

    def __init__(self, spark: SparkSession, root: str, at: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.at = at

    def _numbers(self, complete: bool = True) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = [status.getPath() for status in files.listStatus(folder)]
        return sorted(int(path.getName()) for path in found if not complete or files.exists(jvm.org.apache.hadoop.fs.Path(path, DONE)))

    def version(self) -> int | None:
        """The version that is read; NULL before the first."""
        return self.at if self.at is not None else max(self._numbers(), default=None)

    def files(self) -> dict[str, list[str]]:
        """The files of each table, relative to the root."""
        version = self.version()
        if version is None:
            return {}
        rows = self.spark.read.parquet(f"{self.root}/versions/{version}").collect()
        return {row.table_name: list(row.files) for row in rows}

    def read_files(self, files: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.root}/{file}" for file in files))

    def read(self, name: str) -> DataFrame:
        return self.read_files(self.files()[name])

    def write(self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> list[str]:
        """Write new files of a table and list them; nobody reads them before they are published.

        Files are laid out in a folder for each value of the ``partition_by`` columns.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        if partition_by:
            # Rows of a folder are brought together, or every task would write a small file into every folder.
            rows = rows.hint("rebalance", *(F.col(column) for column in partition_by))
        # Most of a table is review text, which this codec keeps much smaller than the default one.
        writer = rows.withColumns({f"{column}_folder": F.col(column) for column in partition_by}).write.option("compression", "zstd")
        writer.partitionBy(*(f"{column}_folder" for column in partition_by)).parquet(f"{self.root}/{folder}")
        return [self._relative(file) for file in self.spark.read.parquet(f"{self.root}/{folder}").inputFiles()]

    def _relative(self, file: str) -> str:
        path, root = unquote(urlparse(file).path), urlparse(self.root).path
        return path[path.index(root) + len(root) :].lstrip("/")

    def replace(self, name: str, old: Column | DataFrame, new: DataFrame | None = None, partition_by: Sequence[str] = ()) -> list[str]:
        """Files of the table without its ``old`` rows and with the ``new`` ones, unpublished.

        ``old`` is a condition, or a table of keys under their column names.  Only files
        that hold old rows are written again; all others are kept as they are.
        """
        files = self.files()[name]
        rows = self.read_files(files)
        if isinstance(old, DataFrame):
            held = having(rows.select(*old.columns, F.col("_metadata.file_path").alias(_FILE)), old, old.columns)
        else:
            held = rows.where(old).select(F.col("_metadata.file_path").alias(_FILE))
        touched = {self._relative(row[0]) for row in held.select(_FILE).distinct().collect()}
        kept = [file for file in files if file not in touched]
        written = new
        if touched:
            rows = self.read_files(sorted(touched))
            rows = lacking(rows, old, old.columns) if isinstance(old, DataFrame) else rows.where(~F.coalesce(old, F.lit(False)))
            written = rows if new is None else rows.unionByName(new)
        return kept if written is None else kept + self.write(name, written, partition_by)

    def publish(self, changed: Mapping[str, Sequence[str]]) -> int:
        """Make the given files the tables' content, all at once; other tables stay as they are."""
        number = max(self._numbers(complete=False), default=-1) + 1
        rows = [(name, list(files)) for name, files in (self.files() | dict(changed)).items()]
        self.spark.createDataFrame(rows, "table_name string, files array<string>").coalesce(1).write.parquet(f"{self.root}/versions/{number}")
        return number
