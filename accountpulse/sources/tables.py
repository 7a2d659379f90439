"""Loading the raw tables.

``Tables`` is a lazy, name-addressed set of DataFrames. A job asks for the
tables it needs; each is read with its declared schema the first time it is
asked for, so a job that needs three tables scans three tables.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (unknown tables keep the file's schema)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


class Tables(Mapping):
    """Tables of one extract folder (``<folder>/<name>.parquet``), or DataFrames given directly."""

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self._path(name), name)
        return self._frames[name]

    def __contains__(self, name) -> bool:
        """Whether the table can be read. Asked through Spark's reader, so it holds for any
        storage the cluster reads (object stores, HDFS), not only local folders."""
        if name in self._frames:
            return True
        if self.folder is None:
            return False
        try:
            self[name]
        except AnalysisException:
            return False
        return True

    def __iter__(self):
        """Names of the given tables and of the declared tables present in the folder."""
        return iter(sorted(set(self._frames) | {n for n in SCHEMAS if n not in self._frames and n in self}))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given names are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
