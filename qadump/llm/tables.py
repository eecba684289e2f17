"""The text tables of a folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ``benchmark``, ``labels``) of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
