"""Text and code blocks of posts, and what becomes of them from version to version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qadump.analytics.versions import number_bodies
from qadump.functions.html import split_blocks
from qadump.operators.staging import staged
from qadump.tables import typed_table

#: Share of word pairs that an edited block has in common with the block it came from, at least.
ALIKE = 0.5


def body_blocks(posts: DataFrame) -> DataFrame:
    """``PostId, position, kind, content`` of every text and code block in the posts' bodies.

    Posts equal in Id and Body count once.  See :func:`qadump.functions.html.split_blocks`.
    """
    bodies = posts.where("Body != ''").select("Id", "Body").distinct()
    return bodies.select(F.col("Id").alias("PostId"), F.posexplode(split_blocks(F.col("Body")))).select(
        "PostId", (F.col("pos") + 1).cast("bigint").alias("position"), "col.kind", "col.content")


def post_body_blocks(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The blocks of all posts in a dump."""
    return body_blocks(typed_table(spark, dump_dir, "Posts"))


def find_code_origins(posts: DataFrame) -> DataFrame:
    """``code, PostId, first_post_id, posts``: which post had each piece of code first.

    ``code`` is a code block without its white space, so indenting changes nothing; blocks of white
    space only are left out.  A post dates from the earliest row with its Id; posts without a date
    come last, and of equal dates the smallest Id is first.  ``posts`` counts those with the code.
    """
    codes = F.transform(F.filter(split_blocks(F.col("Body")), lambda b: b["kind"] == "code"),
                        lambda b: F.translate(b["content"], " \t\r\n", ""))
    held = staged(posts.select(F.col("Id").alias("PostId"), "CreationDate", F.array_distinct(codes).alias("codes")), "codes")
    dates = held.groupBy("PostId").agg(F.min("CreationDate").alias("at"))
    found = held.select("PostId", F.explode("codes").alias("code")).where("code != ''").distinct()
    # Codes meet by their digest, and the origins are written out: code that very many posts
    # share can be split in the join.
    copies = staged(found.join(dates, "PostId").withColumn("digest", F.sha2("code", 256)), "code-copies")
    origins = staged(copies.groupBy("digest").agg(
        F.min(F.struct(F.col("at").isNull().alias("undated"), "at", "PostId")).alias("first"),
        F.count(F.lit(1)).alias("posts")), "code-origins")
    return copies.join(origins, "digest").select("code", "PostId", F.col("first.PostId").alias("first_post_id"), "posts")


def code_block_origins(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The origins of all code blocks in a dump."""
    return find_code_origins(typed_table(spark, dump_dir, "Posts"))


def word_pairs(content: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words; a single word counts as a pair."""
    words = F.filter(F.split(content, r"[ \t\r\n]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 2, F.lit(0))), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)))))[0]


def block_lineage(history: DataFrame) -> DataFrame:
    """The block that each block of each body version came from.

    Output: ``PostId, version, Id, position, kind, change, from_position, similarity``, where
    ``from_position`` is the place of the earlier block in the version before, and ``change`` is

    * ``first``: a block of a post's first version;
    * ``same``, ``moved``: the content is unchanged; blocks moved if they stand in another order
      among the unchanged ones;
    * ``edited``: the blocks share at least half of the word pairs of the shorter one
      (``similarity``), and no other block has more in common with the earlier one;
    * ``split``: as edited, but another block continues the earlier one;
    * ``new``: it came from no block;
    * ``deleted``: no block came from the earlier one; there is no ``position``.

    Only blocks of one kind are linked.  Of equal contents, the first comes from the first, and so
    on.  Of equally similar blocks the nearest counts, then the first.
    """
    described = F.transform(split_blocks(F.col("Text")), lambda b: F.struct(
        b["kind"].alias("kind"), F.xxhash64(b["content"]).alias("hash"), word_pairs(b["content"]).alias("pairs")))
    versions = staged(number_bodies(history, _blocks=described), "versions")
    body = ["PostId", "version"]
    every = versions.select(*body, "Id", F.posexplode("_blocks")).select(
        *body, "Id", (F.col("pos") + 1).cast("bigint").alias("position"), "col.*")
    copy = F.row_number().over(Window.partitionBy(*body, "kind", "hash").orderBy("position"))
    blocks = staged(every.withColumn("copy", copy), "blocks")
    # Versions without any block have a place in the history too.
    later = versions.where("version > 1").select(*body, F.col("Id").alias("later_id"))
    old = blocks.select("PostId", (F.col("version") + 1).alias("version"), F.col("position").alias("from_position"),
                        "kind", "hash", "copy", "pairs").join(later, body)

    # Unchanged blocks, and those left on either side.
    whole = [*body, "kind", "hash", "copy"]
    met = staged(blocks.drop("pairs").join(old.drop("pairs", "later_id"), whole), "unchanged")
    place, was = (F.row_number().over(Window.partitionBy(*body).orderBy(c)) for c in ("position", "from_position"))
    unchanged = met.select(*body, "Id", "position", "kind", F.when(place == was, "same").otherwise("moved").alias("change"),
                           "from_position", F.lit(1.0).alias("similarity"))
    new_left = staged(blocks.join(met, whole, "left_anti"), "new-left")
    old_left = staged(old.join(met, whole, "left_anti"), "old-left")

    # Of the rest, those that share word pairs.
    a = new_left.select(*body, "kind", "position", F.size("pairs").alias("n"), F.explode("pairs").alias("pair"))
    b = old_left.select(*body, "kind", "from_position", F.size("pairs").alias("m"), F.explode("pairs").alias("pair"))
    shared = a.join(b, [*body, "kind", "pair"]).groupBy(*body, "position", "from_position").agg(
        (F.count(F.lit(1)) / F.least(F.first("n"), F.first("m"))).alias("similarity")).where(F.col("similarity") >= ALIKE)
    likeness = [F.desc("similarity"), F.abs(F.col("position") - F.col("from_position"))]
    best = shared.withColumn("r", F.row_number().over(Window.partitionBy(*body, "position").orderBy(
        *likeness, "from_position"))).where("r = 1")
    heir = F.row_number().over(Window.partitionBy(*body, "from_position").orderBy(*likeness, "position"))
    linked = staged(best.withColumn("change", F.when(heir == 1, "edited").otherwise("split")).drop("r"), "linked")
    changed = new_left.join(linked, [*body, "position"], "left").select(
        *body, "Id", "position", "kind",
        F.coalesce("change", F.when(F.col("version") == 1, "first").otherwise("new")).alias("change"), "from_position", "similarity")
    deleted = old_left.join(linked, [*body, "from_position"], "left_anti").select(
        *body, F.col("later_id").alias("Id"), F.lit(None).cast("bigint").alias("position"), "kind",
        F.lit("deleted").alias("change"), "from_position", F.lit(None).cast("double").alias("similarity"))
    return unchanged.unionByName(changed).unionByName(deleted)


def post_block_lineage(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The lineage of all blocks in a dump's edit log."""
    return block_lineage(typed_table(spark, dump_dir, "PostHistory"))
