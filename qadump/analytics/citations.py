"""Web links in posts, comments and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.functions.html import link_host, web_links
from qadump.tables import typed_table

#: The fields that may hold links, by table.
LINK_FIELDS = {"Posts": ["Body"], "Comments": ["Text"], "Users": ["AboutMe", "WebsiteUrl"]}


def extract_links(rows: DataFrame, table: str, fields: list[str]) -> DataFrame:
    """``field, Id, url, host`` of every web link in the ``fields`` of ``table``, repeats included."""
    found = F.flatten(F.array(*[F.transform(F.coalesce(web_links(F.col(c)), F.array().cast("array<string>")), lambda url: F.struct(
        F.lit(f"{table}.{c}").alias("field"), url.alias("url"))) for c in fields]))
    return rows.select("Id", F.inline(found)).select("field", "Id", "url", link_host(F.col("url")).alias("host"))


def cited_links(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Every distinct ``field, Id, url`` of a dump, with the link's host."""
    frames = [extract_links(typed_table(spark, dump_dir, table), table, fields) for table, fields in LINK_FIELDS.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).distinct()
