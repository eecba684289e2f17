"""Reports over users and what they own across the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qadump.tables import typed_table


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def summarize_badges(badges: DataFrame) -> DataFrame:
    """``UserId, gold, silver, bronze, badges, tag_based, distinct_names`` per user."""
    return badges.groupBy("UserId").agg(
        _count_if(F.col("Class") == 1).alias("gold"),
        _count_if(F.col("Class") == 2).alias("silver"),
        _count_if(F.col("Class") == 3).alias("bronze"),
        F.count(F.lit(1)).alias("badges"),
        _count_if(F.col("TagBased")).alias("tag_based"),
        F.count_distinct("Name").alias("distinct_names"),
    )


def user_badge_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Each user's badges by class and how many are tag-based."""
    return summarize_badges(typed_table(spark, dump_dir, "Badges"))


ACTIVITY = (("posts", "Posts", "OwnerUserId"), ("comments", "Comments", "UserId"),
            ("badges", "Badges", "UserId"), ("votes_cast", "Votes", "UserId"))


def summarize_activity(users: DataFrame, owned: dict[str, DataFrame]) -> DataFrame:
    """``UserId`` plus one count column per entry of ``owned`` (name -> ``uid`` rows).

    Each source is pre-aggregated to one row per user before anything meets, so the
    housekeeping account and very active users shrink to one row per task; the union of the
    small aggregates is then pivoted in one shuffle and joined once to the user ids.
    """
    parts = [
        df.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
        .select("uid", F.lit(kind).alias("kind"), "n")
        for kind, df in owned.items()
    ]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    pivoted = combined.groupBy("uid").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in owned])
    ids = users.select(F.col("Id").alias("UserId")).distinct()
    joined = ids.join(pivoted, ids["UserId"] == pivoted["uid"], "left")
    return joined.select(
        "UserId", *[F.coalesce(F.col(kind), F.lit(0)).cast("bigint").alias(kind) for kind in owned])


def user_activity_summary(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Each user's posts, comments, badges and cast votes."""
    owned = {
        kind: typed_table(spark, dump_dir, table).select(F.col(col).alias("uid"))
        for kind, table, col in ACTIVITY
    }
    return summarize_activity(typed_table(spark, dump_dir, "Users"), owned)


def rank_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a dense ``rank`` 1..n.

    ``limit`` after ``orderBy`` runs as a per-task top-n and a merge of those small lists, so
    no full sort happens; numbering the at most ``n`` survivors needs no partitioning.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def top_reputation(users: DataFrame, n: int = 100) -> DataFrame:
    """``rank, Id, Reputation, DisplayName`` of the ``n`` highest distinct (Id, Reputation)."""
    pairs = users.groupBy("Id", "Reputation").agg(F.max("DisplayName").alias("DisplayName"))
    return rank_top(pairs, [F.col("Reputation").desc(), F.col("Id").asc()], n)


def top_users_by_reputation(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The 100 users with the highest reputation."""
    return top_reputation(typed_table(spark, dump_dir, "Users"), 100)
