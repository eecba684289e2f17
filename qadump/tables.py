"""Typed tables of a dump folder, as the load jobs define them.

Reports and checks read the dump through these helpers.  A typed row comes from each
*fault-free* row line (see :mod:`qadump.operators.validate`); repeated lines, repeated Ids and
dangling references are kept, exactly as a load writes them.  Nothing is written: the typed
rows are derived on the fly from the lines, in one pass that Spark spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qadump.operators.validate import check_lines, typed_rows
from qadump.schemas import table_schema
from qadump.sources.dump import Dump


def checked_lines(spark: SparkSession, dump_dir: str, table: str) -> DataFrame:
    """Parsed and validated row lines of one table (see :func:`check_lines`)."""
    return check_lines(Dump(spark, dump_dir).lines(table), table_schema(table))


def typed_table(spark: SparkSession, dump_dir: str, table: str) -> DataFrame:
    """Typed rows of the fault-free lines of one table, in declared column order."""
    schema = table_schema(table)
    return typed_rows(checked_lines(spark, dump_dir, table), schema)
