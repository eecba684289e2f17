"""Reports over the typed PostHistory table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.tables import typed_table

# History event codes that carry a post body: initial body, body edit, body rollback.
BODY_EVENTS = (2, 5, 8)


def count_revisions(history: DataFrame) -> DataFrame:
    """``PostId, events, revisions, first_at, last_at`` per post."""
    return history.groupBy("PostId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("RevisionGUID").alias("revisions"),
        F.min("CreationDate").alias("first_at"),
        F.max("CreationDate").alias("last_at"),
    )


def post_revision_counts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """History events and distinct revisions per post, with the first and last event time."""
    return count_revisions(typed_table(spark, dump_dir, "PostHistory"))


def latest_bodies(history: DataFrame) -> DataFrame:
    """``PostId, Id, CreationDate, Text`` of each post's latest dated body revision.

    Latest means greatest CreationDate, then Id, then Text (code point order, NULL lowest).
    ``max`` over a struct applies exactly that order and aggregates partially per task, so a
    post with many revisions never gathers them in one place.
    """
    bodies = history.where(F.col("PostHistoryTypeId").isin(*BODY_EVENTS)
                           & F.col("CreationDate").isNotNull())
    latest = bodies.groupBy("PostId").agg(
        F.max(F.struct("CreationDate", "Id", "Text")).alias("latest"))
    return latest.select("PostId", "latest.Id", "latest.CreationDate", "latest.Text")


def latest_body_revision(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Per post, the text of its most recent body revision."""
    return latest_bodies(typed_table(spark, dump_dir, "PostHistory"))
