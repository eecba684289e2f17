"""Two releases of a table: their differences by Id, and all row versions of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.schemas import COMMENTS
from qadump.sources.dump import Dump
from qadump.sources.jsonl import check_jsonl_lines, jsonl_typed_rows
from qadump.tables import typed_table


def diff_releases(old: DataFrame, new: DataFrame, key: str = "Id") -> DataFrame:
    """``Id, status`` for keys whose set of distinct whole rows differs between releases.

    ``added``: only in ``new``; ``removed``: only in ``old``; ``changed``: in both with
    different row sets.  Rows are compared whole (NULLs equal, exact text, microsecond
    timestamps) by grouping both releases' rows together once, then summarising per key.
    """
    cols = old.columns
    tagged = old.select(*cols, F.lit(1).alias("o"), F.lit(0).alias("n")).unionByName(
        new.select(*cols, F.lit(0).alias("o"), F.lit(1).alias("n")))
    per_row = tagged.groupBy(*cols).agg(F.max("o").alias("o"), F.max("n").alias("n"))
    per_key = per_row.groupBy(key).agg(
        F.max("o").alias("in_old"), F.max("n").alias("in_new"),
        F.min(F.col("o") * F.col("n")).alias("all_shared"))
    status = (
        F.when(F.col("in_old") == 0, "added")
        .when(F.col("in_new") == 0, "removed")
        .when(F.col("all_shared") == 0, "changed")
    )
    return per_key.select(key, status.alias("status")).where(F.col("status").isNotNull())


def merge_releases(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Every distinct row of either release, with ``in_earlier`` and ``in_current``.

    Rows are compared whole, as in :func:`diff_releases`, so versions that share an Id are all kept.
    """
    tagged = earlier.withColumns({"in_earlier": F.lit(True), "in_current": F.lit(False)}).unionByName(
        current.withColumns({"in_earlier": F.lit(False), "in_current": F.lit(True)}))
    return tagged.groupBy(*earlier.columns).agg(F.max("in_earlier").alias("in_earlier"), F.max("in_current").alias("in_current"))


def comment_releases(spark: SparkSession, dump_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed comments of the earlier release's JSON Lines export, and those of this dump."""
    earlier = jsonl_typed_rows(check_jsonl_lines(Dump(spark, dump_dir).jsonl_lines(), COMMENTS), COMMENTS)
    return earlier, typed_table(spark, dump_dir, "Comments")


def comment_release_diff(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Comments added, removed or changed between the earlier JSON Lines export and this dump."""
    return diff_releases(*comment_releases(spark, dump_dir))
