"""Who contributes to a site: best answerers, expertise in the network of answers, and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qadump.analytics.posts import ANSWER, QUESTION, split_tags
from qadump.operators.staging import staged, totals
from qadump.tables import typed_table

#: Share of a user's rank that passes on to those who answer them.
DAMPING = 0.85


def rank_answerers(posts: DataFrame, n: int = 10) -> DataFrame:
    """``tag, position, UserId, score, answers``: the ``n`` users with the highest total score for each tag.

    An answer counts for every tag of its question.  Rows equal in Id, ParentId and OwnerUserId
    are one answer, with the greatest of their scores (0 if all are NULL).  Equal totals are
    ordered by UserId.  Answers without an owner or a known question are left out.
    """
    kind = F.col("PostTypeId")
    posts = staged(posts.select("Id", "PostTypeId", "ParentId", "OwnerUserId", "Score", "Tags", "CreationDate"), "posts")
    answers = posts.where((kind == ANSWER) & F.col("OwnerUserId").isNotNull()).groupBy("Id", "ParentId", "OwnerUserId").agg(
        F.coalesce(F.max("Score"), F.lit(0)).alias("score"))
    questions = posts.where(kind == QUESTION).select(F.col("Id").alias("ParentId")).distinct()
    # Written out, so that a question with very many answers can be split in the join.
    tags = staged(split_tags(posts).select(F.col("PostId").alias("ParentId"), "tag").distinct().join(
        questions, "ParentId", "left_semi"), "question-tags")
    earned = answers.join(tags, "ParentId").groupBy("tag", F.col("OwnerUserId").alias("UserId")).agg(
        F.sum("score").alias("score"), F.count(F.lit(1)).alias("answers"))
    best = Window.partitionBy("tag").orderBy(F.desc("score"), "UserId")
    return earned.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n).select(
        "tag", F.col("position").cast("bigint").alias("position"), "UserId", "score", "answers")


def top_answerers_per_tag(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The 10 best answerers of each tag in a dump."""
    return rank_answerers(typed_table(spark, dump_dir, "Posts"))


def answer_links(posts: DataFrame) -> DataFrame:
    """``asker, answerer, answers``: how many distinct answers one user gave to another's questions."""
    kind = F.col("PostTypeId")
    owned = staged(posts.where(kind.isin(QUESTION, ANSWER) & F.col("OwnerUserId").isNotNull()).select(
        "Id", "PostTypeId", "ParentId", "OwnerUserId"), "owned-posts")
    askers = staged(owned.where(kind == QUESTION).select(
        F.col("Id").alias("ParentId"), F.col("OwnerUserId").alias("asker")).distinct(), "askers")
    answers = owned.where(kind == ANSWER).select("Id", "ParentId", F.col("OwnerUserId").alias("answerer"))
    return answers.join(askers, "ParentId").where("asker != answerer").groupBy("asker", "answerer").agg(
        F.count_distinct("Id").alias("answers"))


def rank_experts(links: DataFrame, accuracy: float = 5e-4) -> DataFrame:
    """``UserId, rank`` of all users in ``links`` (as from :func:`answer_links`); the ranks sum to 1.

    The rank is that of a reader who follows links from askers to answerers by their weight,
    and who goes on at any user in 15% of the steps and wherever no link leads on.

    Both kinds of jump reach all users alike.  So it is enough to give every user 1, add what
    links pass on until it settles, and scale the sum to 1 at the end.  Once no user's rank moves by
    more than ``accuracy`` in a step, all that is still to come is at most that share of each rank.
    Links and ranks are written out in each step, so a user with very many links is split.
    """
    links = staged(links, "answer-links")
    given = staged(links.groupBy("asker").agg(F.sum("answers").alias("given")), "given")
    shares = staged(links.join(given, "asker").select(
        "asker", "answerer", (F.col("answers") / F.col("given") * DAMPING).alias("share")), "shares")
    users = links.select(F.explode(F.array("asker", "answerer")).alias("UserId")).distinct()
    ranks, scale = staged(users.withColumn("rank", F.lit(1.0)), "ranks"), 1.0
    while True:
        # What links pass on is first scaled so that its sum is already right, which saves most steps.
        before = ranks.select("UserId", (1 + (F.col("rank") - 1) * scale).alias("before"))
        passed = shares.join(before, F.col("asker") == F.col("UserId")).select(
            F.col("answerer").alias("UserId"), (F.col("share") * F.col("before")).alias("rank"), F.lit(0.0).alias("before"))
        ranks = staged(passed.unionByName(before.withColumn("rank", F.lit(1.0))).groupBy("UserId").agg(
            F.sum("rank").alias("rank"), F.sum("before").alias("before")), "ranks")
        step = totals(ranks, users=F.count(F.lit(1)), move=F.max(F.abs(F.col("rank") - F.col("before"))),
                      rank=F.sum("rank"), before=F.sum("before"))
        if not step.users or step.move <= accuracy:
            return ranks.select("UserId", (F.col("rank") / F.lit(step.rank)).alias("rank"))
        scale = step.users / (step.before - step.rank + step.users)


def expertise_rank(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The expertise of all users who ask or answer in a dump."""
    return rank_experts(answer_links(typed_table(spark, dump_dir, "Posts")))


def follow_cohorts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``cohort, month, active, size``: how many of a month's new contributors contribute in later months.

    A user contributes with each dated post or comment, and belongs to the month of the first.
    Months are given as their first day.  ``size`` counts all users of the cohort.
    """
    month = F.trunc("CreationDate", "month").alias("month")
    contributions = posts.select(F.col("OwnerUserId").alias("UserId"), month).unionByName(
        comments.select("UserId", month)).where("UserId is not null and month is not null")
    # A user has few months, however many posts they wrote.
    users = contributions.groupBy("UserId").agg(F.collect_set("month").alias("months"))
    active = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy(
        "cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("size", size)


def contributor_retention(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The activity of each month's new contributors in a dump."""
    return follow_cohorts(typed_table(spark, dump_dir, "Posts"), typed_table(spark, dump_dir, "Comments"))
