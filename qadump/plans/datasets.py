"""Datasets derived from a dump: tables about posts, the part of one topic, and merged releases.

Each function writes typed tables, and JSON Lines exports where named, into a target of its own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.analytics import blocks, citations, releases, versions
from qadump.analytics.posts import ANSWER, QUESTION, TAG_PATTERN, count_tag_usage
from qadump.operators.export import export_jsonl, record_json
from qadump.operators.staging import staged
from qadump.operators.table import is_empty, register_table, write_table_if_empty
from qadump.plans.ingest import DumpLoadError, Target
from qadump.plans.runs import new_dataset
from qadump.schemas import DUMP_TABLES, table_schema
from qadump.tables import checked_lines, typed_table

#: The tables about posts, in the order in which they are written.
POST_TABLES = {
    "PostVersion": versions.post_version_history,
    "PostVersionDiff": versions.post_version_diff,
    "PostBlock": blocks.post_body_blocks,
    "WebLink": citations.cited_links,
}

#: The columns that name users, in the tables that a topic's users are taken from.
USER_COLUMNS = {"Posts": ["OwnerUserId", "LastEditorUserId"], "Comments": ["UserId"], "PostHistory": ["UserId"], "Votes": ["UserId"]}


def row_json(rows: DataFrame) -> DataFrame:
    """``json``: one object per row, with every value as a string and no key for NULL."""
    strings = F.struct(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    return rows.select(F.to_json(strings, {"ignoreNullFields": "true"}).alias("json"))


def publish_table(rows: DataFrame, json_rows: DataFrame, name: str, target: Target) -> int:
    """Write ``<name>.jsonl`` and then the typed table ``name``; returns the number of its rows.

    If the table already has rows, :class:`DumpLoadError` names it and nothing is written.
    """
    spark, table, path = rows.sparkSession, target.table_name(name), target.table_path(name)
    register_table(spark, table, rows.schema, path)
    if not is_empty(spark, table):
        raise DumpLoadError(f"table {name}: target table already has rows; nothing written")
    export_jsonl(json_rows, target.export_dir(), name, num_shards=1)
    return write_table_if_empty(rows, table, path).rows_written


def publish_post_tables(spark: SparkSession, dump_dir: str, target: Target) -> DataFrame:
    """``table, rows`` of the tables about posts: versions, their differences, blocks and web links.

    They are written one after the other, and the first that already has rows ends the run.
    """
    written = []
    for name, build in POST_TABLES.items():
        rows = staged(build(spark, dump_dir), name)
        written.append((name, publish_table(rows, row_json(rows), name, target)))
    return spark.createDataFrame(written, "table string, rows bigint")


def build_post_dataset(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Write the tables about posts into a new dataset."""
    return publish_post_tables(spark, dump_dir, Target(*new_dataset(spark, "post-dataset")))


def select_topic(spark: SparkSession, dump_dir: str, tag: str | None) -> dict[str, DataFrame]:
    """The rows of all eight tables that belong to the questions with ``tag``, by table.

    These are the questions and their answers; comments, history, votes and links of both; the
    users who own, edited or wrote any of it, with their badges; and all tags of the questions.
    Rows have ``line_no``, the raw record as ``json``, and the typed columns.  All tables but Posts
    are filtered before they are written, so what they take grows with the topic, not with the dump.
    """
    def records(table: str) -> DataFrame:
        return checked_lines(spark, dump_dir, table).where(F.size("faults") == 0).select(
            "line_no", record_json(F.col("names"), F.col("values")).alias("json"), "typed.*")

    def keep(table: str, **wanted: DataFrame) -> DataFrame:
        rows = records(table)
        for column, keys in wanted.items():
            rows = rows.join(keys.toDF(column), column, "left_semi")
        return staged(rows.select("line_no", "json", *table_schema(table).names), table)

    kind = F.col("PostTypeId")
    tags = F.regexp_extract_all("Tags", F.lit(TAG_PATTERN), 1)
    tagged = (kind == QUESTION) & F.array_contains(tags, F.lit(tag).cast("string"))
    posts = staged(records("Posts"), "all-posts")  # read twice, parsed once
    questions = staged(posts.where(tagged).select(F.col("Id").alias("question")).distinct(), "questions")
    asked = posts.withColumn("question", F.when(tagged, F.col("Id")).when(kind == ANSWER, F.col("ParentId")))
    kept = {"Posts": staged(asked.join(questions, "question", "left_semi").drop("question"), "Posts")}
    ids = staged(kept["Posts"].select("Id").distinct(), "post-ids")
    for table in ("Comments", "PostHistory", "Votes"):
        kept[table] = keep(table, PostId=ids)
    kept["PostLinks"] = keep("PostLinks", PostId=ids, RelatedPostId=ids)
    people = [kept[table].select(F.col(c).alias("UserId")) for table, columns in USER_COLUMNS.items() for c in columns]
    kept["Users"] = keep("Users", Id=staged(reduce(DataFrame.unionByName, people).distinct(), "people"))
    kept["Badges"] = keep("Badges", UserId=staged(kept["Users"].select("Id").distinct(), "user-ids"))
    kept["Tags"] = keep("Tags", TagName=kept["Posts"].where(kind == QUESTION).select(F.explode(tags)).distinct())
    return kept


def publish_topic(spark: SparkSession, dump_dir: str, tag: str | None, target: Target) -> DataFrame:
    """Write the typed tables and exports of one topic; returns ``table, line_no`` of every kept row.

    See :func:`select_topic`.  The eight tables are independent, so they are written together.
    """
    kept = select_topic(spark, dump_dir, tag)
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda t: publish_table(
            kept[t.name].select(*t.names), kept[t.name].select("line_no", "json"), t.name, target), DUMP_TABLES))
    return reduce(DataFrame.unionByName, [kept[t.name].select(F.lit(t.name).alias("table"), "line_no") for t in DUMP_TABLES])


def extract_tag_dataset(spark: SparkSession, dump_dir: str, tag: str | None = None) -> DataFrame:
    """Write everything about ``tag`` into a new dataset; without one, the tag that most posts use is taken."""
    if tag is None:
        posts = staged(typed_table(spark, dump_dir, "Posts").select("Id", "Tags", "CreationDate"), "tagged-posts")
        most = count_tag_usage(posts).orderBy(F.desc("posts"), "tag").first()
        tag = most and most.tag
    return publish_topic(spark, dump_dir, tag, Target(*new_dataset(spark, "topic")))


def merge_comment_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed table of all comment versions in the earlier export and this dump, in a new dataset."""
    target = Target(*new_dataset(spark, "comment-versions"))
    merged = releases.merge_releases(*releases.comment_releases(spark, dump_dir))
    write_table_if_empty(merged, target.table_name("CommentVersion"), target.table_path("CommentVersion"))
    return spark.table(target.table_name("CommentVersion"))
