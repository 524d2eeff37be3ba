"""Intermediate tables in the shared checkpoint folder.

An iterative job writes each step as a table and reads it back.  That cuts the
lineage, and because every executor sees the folder, a lost executor costs
only its running tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from caretrail.session import checkpoint_root


class Workspace:
    """A new folder for the tables of one run of one operator."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Remove a table that this run wrote and nothing reads any more."""
        if name in self._written:
            self._written.remove(name)
            self._delete(f"{self.root}/{name}")

    def ship(self, name: str, content: bytes) -> str:
        """Write a side file once and have every executor fetch it; returns its name there.

        Tasks find it with ``SparkFiles.get``, also on executors that join later.
        """
        unique = f"{name}-{uuid.uuid4().hex[:12]}"
        path, fs = self._resolve(f"{self.root}-files/{unique}")
        out = fs.create(path)
        try:
            out.write(bytearray(content))
        finally:
            out.close()
        self.spark.sparkContext.addFile(path.toString())
        return unique

    def _resolve(self, location: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _delete(self, location: str) -> None:
        path, fs = self._resolve(location)
        fs.delete(path, True)
