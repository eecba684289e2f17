"""Reports over the typed Votes table.

Votes are the largest table and the most skewed one: a single popular post can draw a tenth
of all votes.  Every report here aggregates with Spark's partial (map-side) aggregation, so a
hot post is reduced to one row per task before the shuffle and never lands whole on one
reducer.  Lookup labels come from the bundled lookup tables, whose size is fixed (a few dozen
rows), so joining them by broadcast is always safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.analytics.oracle_sql import TYPED_VOTES, VOTE_TYPE_VALUES
from qadump.schemas import lookup_table
from qadump.session import ensure_checkpoint_dir
from qadump.tables import typed_table


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def count_votes_by_type(votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """``VoteTypeId, Type, votes``: rows per vote type, NULL type as its own group.

    Types without a label keep a NULL ``Type``.  Counting happens before the join, so the
    join sees one row per type.
    """
    counts = votes.groupBy("VoteTypeId").agg(F.count(F.lit(1)).alias("votes"))
    labels = F.broadcast(vote_types.select(F.col("Id").alias("VoteTypeId"), "Type"))
    return counts.join(labels, "VoteTypeId", "left").select("VoteTypeId", "Type", "votes")


def votes_by_type(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Votes per vote type, labelled from the VoteType lookup, unlabelled types kept."""
    return count_votes_by_type(typed_table(spark, dump_dir, "Votes"), lookup_table(spark, "VoteType"))


def count_votes_per_post(votes: DataFrame) -> DataFrame:
    """``PostId, up_votes, down_votes, votes`` for every non-NULL PostId, dangling ones included."""
    return (
        votes.where(F.col("PostId").isNotNull())
        .groupBy("PostId")
        .agg(
            _count_if(F.col("VoteTypeId") == 2).alias("up_votes"),
            _count_if(F.col("VoteTypeId") == 3).alias("down_votes"),
            F.count(F.lit(1)).alias("votes"),
        )
    )


def votes_per_post_by_type(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Up-votes, down-votes and all votes per post, including posts that no longer exist."""
    return count_votes_per_post(typed_table(spark, dump_dir, "Votes"))


def sum_bounties_per_post(votes: DataFrame) -> DataFrame:
    """``PostId, offered, awarded, bounties`` from bounty start (8) and close (9) votes."""
    bounty = votes.where(F.col("VoteTypeId").isin(8, 9) & F.col("BountyAmount").isNotNull())
    return bounty.groupBy("PostId").agg(
        F.coalesce(F.sum(F.when(F.col("VoteTypeId") == 8, F.col("BountyAmount"))), F.lit(0))
        .cast("bigint").alias("offered"),
        F.coalesce(F.sum(F.when(F.col("VoteTypeId") == 9, F.col("BountyAmount"))), F.lit(0))
        .cast("bigint").alias("awarded"),
        _count_if(F.col("VoteTypeId") == 8).alias("bounties"),
    )


def bounty_totals_per_post(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Bounty amounts offered and awarded per post."""
    return sum_bounties_per_post(typed_table(spark, dump_dir, "Votes"))


def vote_month(creation_date: F.Column) -> F.Column:
    """First day of the month of a wall-clock datetime, with no time-zone shift."""
    return F.trunc(F.to_date(creation_date), "month")


def count_monthly_votes(votes: DataFrame) -> DataFrame:
    """``month, VoteTypeId, votes``; late rows count in their own month."""
    return (
        votes.groupBy(vote_month(F.col("CreationDate")).alias("month"), "VoteTypeId")
        .agg(F.count(F.lit(1)).alias("votes"))
    )


def monthly_vote_counts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Votes per calendar month and vote type."""
    return count_monthly_votes(typed_table(spark, dump_dir, "Votes"))


def heavy_hitter_posts(votes: DataFrame, share: float = 0.01) -> DataFrame:
    """``PostId, votes`` for every post holding at least ``share`` of all vote rows.

    The per-post counts come from one partially aggregated shuffle (exact, so well within any
    error bound) and are checkpointed, one row per post, so the total and the threshold
    filter both read them without parsing the votes again.  The filter keeps at most
    ``1/share`` posts.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    per_post = votes.groupBy("PostId").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = per_post.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return (
        per_post.where(F.col("n") >= F.lit(total * share))
        .select("PostId", F.col("n").cast("double").alias("votes"))
    )


def approx_top_voted_posts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Posts that draw at least 1% of all votes, with their vote counts."""
    return heavy_hitter_posts(typed_table(spark, dump_dir, "Votes"), 0.01)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows with exact repeats removed (all columns equal, NULLs equal); differing rows kept."""
    return df.dropDuplicates()


def deduplicate_votes(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Votes rows with exact repeats removed, keeping rows that share an Id but differ."""
    return distinct_rows(typed_table(spark, dump_dir, "Votes"))


# Reference statements of the vote reports, over the captured Votes line table.
VOTES_BY_TYPE_SQL = f"""
WITH v AS ({TYPED_VOTES}),
     t(Id, Type) AS (VALUES {VOTE_TYPE_VALUES})
SELECT v.VoteTypeId, t.Type, count(*) AS votes FROM v LEFT JOIN t ON v.VoteTypeId = t.Id
GROUP BY v.VoteTypeId, t.Type
"""

VOTES_PER_POST_SQL = f"""
WITH v AS ({TYPED_VOTES})
SELECT PostId, count(*) FILTER (WHERE VoteTypeId = 2) AS up_votes,
       count(*) FILTER (WHERE VoteTypeId = 3) AS down_votes, count(*) AS votes
FROM v WHERE PostId IS NOT NULL GROUP BY PostId
"""

BOUNTY_TOTALS_SQL = f"""
WITH v AS ({TYPED_VOTES})
SELECT PostId,
       CAST(coalesce(sum(BountyAmount) FILTER (WHERE VoteTypeId = 8), 0) AS BIGINT) AS offered,
       CAST(coalesce(sum(BountyAmount) FILTER (WHERE VoteTypeId = 9), 0) AS BIGINT) AS awarded,
       count(*) FILTER (WHERE VoteTypeId = 8) AS bounties
FROM v WHERE VoteTypeId IN (8, 9) AND BountyAmount IS NOT NULL GROUP BY PostId
"""

MONTHLY_VOTES_SQL = f"""
WITH v AS ({TYPED_VOTES})
SELECT CAST(date_trunc('month', CreationDate) AS DATE) AS month, VoteTypeId, count(*) AS votes
FROM v GROUP BY 1, 2
"""

DISTINCT_VOTES_SQL = f"""
WITH v AS ({TYPED_VOTES})
SELECT DISTINCT Id, PostId, VoteTypeId, UserId, CreationDate, BountyAmount FROM v
"""

TOP_VOTED_POSTS_SQL = f"""
WITH v AS ({TYPED_VOTES}),
     c AS (SELECT PostId, count(*) AS n FROM v GROUP BY PostId)
SELECT PostId, CAST(n AS DOUBLE) AS votes FROM c WHERE n >= 0.01 * (SELECT count(*) FROM v)
"""
