"""Catalog table sink that writes only into an absent or empty table.

A rerun of a load must never append to nor overwrite a table that already holds rows.
Tables are Parquet tables at an explicit location.  A location that holds files but is not
registered in the catalog (a new session without a shared metastore) is registered first, so
its rows are seen and protect it; Spark's own ``append`` would otherwise replace them.

The emptiness check and the write are two steps; the sink assumes one writer per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qadump.operators import files

CREATED, WRITTEN, REFUSED = "created", "written", "refused"


@dataclass(frozen=True)
class TableWrite:
    outcome: str
    rows_written: int
    rows_after: int


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog database (namespace) of a dataset if it does not exist."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{clause}")


def register_table(spark: SparkSession, table: str, schema: T.StructType, path: str) -> bool:
    """Register ``table`` as a Parquet table at ``path``; True if it was absent before.

    Returns False when the table was already registered, or when ``path`` already held data
    files (an unregistered table whose rows must count).
    """
    if spark.catalog.tableExists(table):
        return False
    had_files = files.has_data_files(spark, path)
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
    return not had_files


def row_count(spark: SparkSession, table: str) -> int:
    spark.catalog.refreshTable(table)
    return spark.table(table).count()


def is_empty(spark: SparkSession, table: str) -> bool:
    spark.catalog.refreshTable(table)
    return spark.table(table).isEmpty()


def write_table_if_empty(df: DataFrame, table: str, path: str,
                         schema: T.StructType | None = None) -> TableWrite:
    """Write ``df`` into ``table`` only if the table is absent or empty.

    * absent (nothing registered, no files at ``path``): created, then written -> ``created``;
    * registered (or files at ``path``) but empty: written -> ``written``;
    * holding any row: left exactly as it was -> ``refused``.

    ``rows_written`` is counted while writing (no extra pass over the data).
    """
    spark = df.sparkSession
    schema = schema or df.schema
    created = register_table(spark, table, schema, path)
    if not is_empty(spark, table):
        return TableWrite(REFUSED, 0, row_count(spark, table))
    target_cols = [f.name for f in spark.table(table).schema.fields]
    obs = Observation(f"write_{table.replace('.', '_')}")
    observed = df.select(*target_cols).observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.insertInto(table)
    written = int(obs.get.get("rows", 0))
    return TableWrite(CREATED if created else WRITTEN, written, row_count(spark, table))
