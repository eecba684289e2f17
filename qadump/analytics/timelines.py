"""What happened around a post in order of time: answers, comments and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.analytics.posts import ANSWER, QUESTION
from qadump.operators.ordering import number_in_groups, running_max
from qadump.operators.staging import staged
from qadump.tables import typed_table

KINDS = ("question", "answer", "comment")

#: The history event of an edited body.
BODY_EDIT = 5


def _items(rows: DataFrame, kind: str, question: str) -> DataFrame:
    """Items of one kind, with their question in the column ``question``; ``_kind`` sorts them as ``KINDS`` does."""
    return rows.select(F.col(question).alias("QuestionId"), F.lit(KINDS.index(kind)).alias("_kind"), "Id", "CreationDate")


def build_timelines(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``QuestionId, position, kind, Id, CreationDate``: questions, their answers and all comments on both.

    Items are numbered from 1 in each question by date (NULL last), kind and Id.  Items equal in
    question, kind, Id and date count once; what belongs to no question in ``posts`` is left out.
    """
    posts = staged(posts.where(F.col("PostTypeId").isin(QUESTION, ANSWER)).select(
        "Id", "PostTypeId", "ParentId", "CreationDate").distinct(), "posts")
    questions = posts.where(F.col("PostTypeId") == QUESTION)
    known = questions.select(F.col("Id").alias("ParentId")).distinct()
    answers = posts.where(F.col("PostTypeId") == ANSWER).join(known, "ParentId", "left_semi")
    # The question of each post that can be commented on.  It is written out so that a post with
    # very many comments can be split in the join.
    owners = staged(questions.select(F.col("Id").alias("PostId"), F.col("Id").alias("QuestionId")).unionByName(
        answers.select(F.col("Id").alias("PostId"), F.col("ParentId").alias("QuestionId"))).distinct(), "owners")
    remarks = comments.select("PostId", "Id", "CreationDate").join(owners, "PostId")
    items = _items(questions, "question", "Id").unionByName(_items(answers, "answer", "ParentId")).unionByName(
        _items(remarks, "comment", "QuestionId")).distinct().withColumn("_undated", F.col("CreationDate").isNull())
    numbered = number_in_groups(items, ["QuestionId"], ["_undated", "CreationDate", "_kind", "Id"], "position")
    names = F.array(*map(F.lit, KINDS))
    return numbered.select("QuestionId", "position", names[F.col("_kind")].alias("kind"), "Id", "CreationDate")


def question_timelines(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The timelines of all questions in a dump."""
    return build_timelines(typed_table(spark, dump_dir, "Posts"), typed_table(spark, dump_dir, "Comments"))


def comments_before_edits(history: DataFrame, comments: DataFrame) -> DataFrame:
    """``PostId, edit_id, edited_at, comment_id, commented_at, seconds``: the last comment before each body edit.

    Of comments made at one time, the one with the greatest Id counts.  A comment made at the
    very time of an edit is not before it.  Edits without an earlier comment have NULL in the last
    three columns.  Repeated edits count once, and rows without a date are left out.
    """
    edits = history.where((F.col("PostHistoryTypeId") == BODY_EDIT) & F.col("CreationDate").isNotNull()).select(
        "PostId", F.col("CreationDate").alias("at"), F.col("Id").alias("edit_id")).distinct()
    latest = comments.where(F.col("CreationDate").isNotNull()).groupBy("PostId", F.col("CreationDate").alias("at")).agg(
        F.max("Id").alias("id"))
    # Edits come before comments of the same time, so they don't see them.
    events = edits.withColumn("is_comment", F.lit(False)).unionByName(latest.select(
        "PostId", "at", F.lit(True).alias("is_comment"), F.struct("at", "id").alias("comment")), allowMissingColumns=True)
    seen = running_max(events, ["PostId"], ["at", "is_comment", "edit_id"], "comment", "last").where("not is_comment")
    return seen.select(
        "PostId", "edit_id", F.col("at").alias("edited_at"), F.col("last.id").alias("comment_id"),
        F.col("last.at").alias("commented_at"),
        (F.expr("timestampdiff(MICROSECOND, last.at, at)") / F.lit(1e6)).alias("seconds"))


def edits_after_comments(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The last comment before each body edit in a dump."""
    return comments_before_edits(typed_table(spark, dump_dir, "PostHistory"), typed_table(spark, dump_dir, "Comments"))
