"""Reports over the typed Posts table (with Comments and Tags where a report compares them).

Consistency checks compare a stored counter (AnswerCount, CommentCount, Tags.Count) with the
number recomputed from the referring rows.  Each side is aggregated to one row per key first,
so the join that compares them is one-to-one and both inputs arrive hash-partitioned on the
join key by their own aggregation (no further shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.tables import typed_table

QUESTION, ANSWER = 1, 2

# A tag is the text between a '<' and the next '>' in the Tags string, e.g. "<c#><.net>".
TAG_PATTERN = r"<([^>]*)>"


def count_posts_by_type_and_year(posts: DataFrame) -> DataFrame:
    """``year, PostTypeId, posts, deleted, closed``; NULL year and type are groups."""
    return posts.groupBy(F.year("CreationDate").alias("year"), "PostTypeId").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("DeletionDate").alias("deleted"),
        F.count("ClosedDate").alias("closed"),
    )


def posts_by_type_and_year(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Posts per creation year and post type, with how many were deleted or closed."""
    return count_posts_by_type_and_year(typed_table(spark, dump_dir, "Posts"))


def _tagged(df: DataFrame, parts: list[dict]) -> DataFrame:
    """One row per matching part of each input row, in a single scan.

    Each part is ``{"when": condition, "side": n, "key": expression, column: expression, ...}``;
    parts share their column names.  The result is deduplicated by one aggregation whose ``side`` output
    (an aggregate, not a grouping key) lets callers split the rows without Catalyst pushing
    their filters down into the scan, so every consumer reuses the same shuffle.
    """
    names = [k for k in parts[0] if k not in ("when", "side")]
    arr = F.array(*[
        F.struct(F.when(p["when"], F.lit(p["side"])).alias("_side"), *[p[n].alias(n) for n in names])
        for p in parts
    ])
    # Rows without a key can never match; dropping them here also keeps the join's inferred
    # NULL filter from making the consumers' plans differ.
    rows = df.select(F.inline(arr)).where(F.col("_side").isNotNull() & F.col("key").isNotNull())
    return rows.groupBy("_side", *names).agg(F.max("_side").alias("side")).drop("_side")


def find_answer_count_mismatches(posts: DataFrame) -> DataFrame:
    """Questions whose stored AnswerCount (NULL as 0) differs from their distinct answer Ids.

    Posts are scanned once: question versions (Id, AnswerCount) and answers (ParentId, Id)
    come from the same projection and share one deduplicating shuffle.
    """
    kind = F.col("PostTypeId")
    null_long = F.lit(None).cast("bigint")
    tagged = _tagged(posts, [
        {"when": kind == QUESTION, "side": 1, "key": F.col("Id"), "v": F.col("AnswerCount"), "a": null_long},
        {"when": (kind == ANSWER) & F.col("ParentId").isNotNull(), "side": 2,
         "key": F.col("ParentId"), "v": null_long, "a": F.col("Id")},
    ])
    answers = tagged.groupBy("key").agg(F.count(F.when(F.col("side") == 2, 1)).alias("answers"))
    questions = tagged.where(F.col("side") == 1).select("key", "v")
    return (
        questions.join(answers, "key", "left")
        .select(F.col("key").alias("Id"), F.col("v").alias("AnswerCount"),
                F.coalesce("answers", F.lit(0)).alias("answers"))
        .where(F.coalesce("AnswerCount", F.lit(0)) != F.col("answers"))
    )


def answer_count_mismatch(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Questions whose stored AnswerCount differs from the answers that name them as parent."""
    return find_answer_count_mismatches(typed_table(spark, dump_dir, "Posts"))


def find_comment_count_mismatches(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts whose stored CommentCount (NULL as 0) differs from their distinct comment Ids."""
    stored = posts.select("Id", "CommentCount").distinct()
    counted = (
        comments.where(F.col("PostId").isNotNull())
        .groupBy(F.col("PostId").alias("Id"))
        .agg(F.count_distinct("Id").alias("comments"))
    )
    return (
        stored.join(counted, "Id", "left")
        .select("Id", "CommentCount", F.coalesce("comments", F.lit(0)).alias("comments"))
        .where(F.coalesce("CommentCount", F.lit(0)) != F.col("comments"))
    )


def comment_count_mismatch(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Posts whose stored CommentCount differs from the comments that refer to them."""
    return find_comment_count_mismatches(
        typed_table(spark, dump_dir, "Posts"), typed_table(spark, dump_dir, "Comments"))


def check_accepted_answers(posts: DataFrame) -> DataFrame:
    """``Id, AcceptedAnswerId, problem`` for questions with a broken accepted answer.

    ``missing``: no post row has that Id; ``not_answer``: none of those rows is an answer;
    ``other_question``: no answer row among them has the question as parent.  Posts are
    scanned once: each accepted pair and each potential target row is keyed by the accepted
    Id in the same projection, deduplicated in one shuffle, and the two sides meet on it.
    """
    kind = F.col("PostTypeId")
    null_long = F.lit(None).cast("bigint")
    tagged = _tagged(posts, [
        {"when": (kind == QUESTION) & F.col("AcceptedAnswerId").isNotNull(), "side": 1,
         "key": F.col("AcceptedAnswerId"), "qid": F.col("Id"), "type": null_long, "parent": null_long},
        {"when": F.col("Id").isNotNull(), "side": 2,
         "key": F.col("Id"), "qid": null_long, "type": kind, "parent": F.col("ParentId")},
    ])
    accepted = tagged.where(F.col("side") == 1).select("key", "qid")
    targets = tagged.where(F.col("side") == 2).select(
        F.col("key").alias("target_id"), F.col("type").alias("target_type"),
        F.col("parent").alias("target_parent"))
    joined = accepted.join(targets, accepted["key"] == targets["target_id"], "left")
    is_answer = F.col("target_type") == ANSWER
    summary = joined.groupBy("qid", "key").agg(
        F.count("target_id").alias("rows"),
        F.max(F.coalesce(is_answer, F.lit(False))).alias("any_answer"),
        F.max(F.coalesce(is_answer & (F.col("target_parent") == F.col("qid")), F.lit(False)))
        .alias("answers_it"),
    )
    problem = (
        F.when(F.col("rows") == 0, "missing")
        .when(~F.col("any_answer"), "not_answer")
        .when(~F.col("answers_it"), "other_question")
    )
    return summary.select(F.col("qid").alias("Id"), F.col("key").alias("AcceptedAnswerId"),
                          problem.alias("problem")).where(F.col("problem").isNotNull())


def accepted_answer_integrity(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Questions whose accepted answer is missing, is not an answer, or answers another question."""
    return check_accepted_answers(typed_table(spark, dump_dir, "Posts"))


def split_tags(posts: DataFrame) -> DataFrame:
    """``PostId, tag, CreationDate``: one row per tag occurrence of each post row."""
    return (
        posts.where(F.col("Tags").isNotNull())
        .select(F.col("Id").alias("PostId"), "CreationDate",
                F.explode(F.regexp_extract_all("Tags", F.lit(TAG_PATTERN), 1)).alias("tag"))
        .where(F.col("tag") != "")
    )


def post_tag_pairs(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Each post's tag string split into one row per distinct (post, tag)."""
    return split_tags(typed_table(spark, dump_dir, "Posts")).select("PostId", "tag").distinct()


def count_tag_usage(posts: DataFrame) -> DataFrame:
    """``tag, posts, first_used``: distinct posts per tag and the earliest creation among them.

    Aggregates per (tag, post) first, which also reduces repeated rows, then per tag.
    """
    per_post = split_tags(posts).groupBy("tag", "PostId").agg(F.min("CreationDate").alias("first"))
    return per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.min("first").alias("first_used"))


def tag_usage_counts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Number of posts that use each tag, with its first use."""
    return count_tag_usage(typed_table(spark, dump_dir, "Posts"))


def find_tag_count_mismatches(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Tags whose stored Count (NULL as 0) differs from the distinct posts listing them."""
    used = count_tag_usage(posts).select(F.col("tag").alias("TagName"), F.col("posts").alias("used"))
    stored = tags.select("Id", "TagName", "Count").distinct()
    return (
        stored.join(used, "TagName", "left")
        .select("Id", "TagName", "Count", F.coalesce("used", F.lit(0)).alias("used"))
        .where(F.coalesce("Count", F.lit(0)) != F.col("used"))
    )


def tag_count_mismatch(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Tags whose stored Count differs from the number of posts that use them."""
    return find_tag_count_mismatches(
        typed_table(spark, dump_dir, "Tags"), typed_table(spark, dump_dir, "Posts"))


def measure_time_to_first_answer(posts: DataFrame) -> DataFrame:
    """``Id, asked_at, first_answer_at, seconds`` for each question with a dated answer.

    One scan: each dated row is keyed by its question (its own Id for a question, its
    ParentId for an answer) and one aggregation takes both minimums.
    """
    kind = F.col("PostTypeId")
    key = F.when(kind == QUESTION, F.col("Id")).when(kind == ANSWER, F.col("ParentId"))
    keyed = posts.where(F.col("CreationDate").isNotNull()).select(
        key.alias("Id"), kind.alias("kind"), "CreationDate").where(F.col("Id").isNotNull())
    per_question = keyed.groupBy("Id").agg(
        F.min(F.when(F.col("kind") == QUESTION, F.col("CreationDate"))).alias("asked_at"),
        F.min(F.when(F.col("kind") == ANSWER, F.col("CreationDate"))).alias("first_answer_at"),
    ).where(F.col("asked_at").isNotNull() & F.col("first_answer_at").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, asked_at, first_answer_at)")
    return per_question.select("Id", "asked_at", "first_answer_at", (micros / F.lit(1e6)).alias("seconds"))


def time_to_first_answer(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Time from asking to the first answer, for each answered question."""
    return measure_time_to_first_answer(typed_table(spark, dump_dir, "Posts"))


QUANTILES = (0.5, 0.9, 0.99)


def score_quantiles(rows: DataFrame, table: str, accuracy: int = 10000) -> DataFrame:
    """``table, q, score`` for the 50th, 90th and 99th percentile of non-NULL Score.

    ``percentile_approx`` keeps a mergeable sketch per task; with ``accuracy`` 10000 the
    rank error is at most n/10000, far inside a 1% bound.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = rows.where(F.col("Score").isNotNull()).agg(
        F.percentile_approx("Score", qs, accuracy).alias("scores"))
    return est.select(
        F.lit(table).alias("table"),
        F.posexplode("scores").alias("i", "score"),
    ).select("table", qs[F.col("i")].alias("q"), F.col("score").cast("bigint").alias("score"))


def approx_score_quantiles(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of Score for posts and comments."""
    return score_quantiles(typed_table(spark, dump_dir, "Posts"), "Posts").unionByName(
        score_quantiles(typed_table(spark, dump_dir, "Comments"), "Comments"))
