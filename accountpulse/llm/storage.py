"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from accountpulse.session import ensure_checkpoint_dir


def new_folder(spark, name: str) -> str:
    """A path of its own in the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the table to the shared checkpoint folder and read it back.

    What follows starts from files instead of recomputing the plan, and later steps read
    only the columns they use.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
