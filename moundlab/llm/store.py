"""Intermediate tables of one run, written to the session's shared folder.

Cutting a plan with a written table keeps the work recoverable: a lost executor
costs the tasks it ran, not the steps before them. Tables are Parquet, so later
joins see their real size and can read single columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundlab.session import run_dir


class Workspace:
    """A fresh folder for the tables of one run of ``job``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self._made: list[tuple[DataFrame, str]] = []

    def path(self, name: str) -> str:
        """A path inside this run's folder."""
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back from the table. Each call makes a new table."""
        path = self.path(f"{len(self._made):03d}-{name}")
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``store`` of this workspace returned and that nothing reads any more."""
        path = next(p for t, p in self._made if t is table)
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
