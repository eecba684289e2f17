"""Intermediate tables, written once to shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row

from qadump.session import scratch_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a read, not a recomputation.  A staged aggregate
    can also be joined to a skewed table safely, since adaptive execution splits the hot
    partitions of a join only if neither side is still being aggregated.  The folder is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jpath)
    return spark.read.schema(df.schema).parquet(path)


def totals(df: DataFrame, **aggregates: Column) -> Row:
    """One row of aggregates over all of ``df``."""
    return df.agg(*[c.alias(name) for name, c in aggregates.items()]).first()
