"""Reports over the typed PostLinks table: inbound link counts and link clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.analytics.oracle_sql import TYPED_POST_LINKS
from qadump.analytics.users import rank_top
from qadump.operators.components import connected_components
from qadump.operators.staging import staged
from qadump.tables import typed_table

DUPLICATE_LINK = 3


def rank_most_linked(links: DataFrame, n: int = 100) -> DataFrame:
    """``rank, PostId, inbound, duplicates`` for the ``n`` most linked-to posts."""
    inbound = (
        links.where(F.col("RelatedPostId").isNotNull())
        .groupBy(F.col("RelatedPostId").alias("PostId"))
        .agg(F.count(F.lit(1)).alias("inbound"),
             F.count(F.when(F.col("LinkTypeId") == DUPLICATE_LINK, F.lit(1))).alias("duplicates"))
    )
    return rank_top(inbound, [F.col("inbound").desc(), F.col("PostId").asc()], n)


def most_linked_posts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The 100 posts that other posts link to most often."""
    return rank_most_linked(typed_table(spark, dump_dir, "PostLinks"), 100)


def link_clusters(links: DataFrame, src: str = "PostId", dst: str = "RelatedPostId") -> DataFrame:
    """``PostId, component, size`` over the undirected graph of the link rows.

    Vertices are all non-NULL ends; every row with both ends is an edge.  ``component`` is
    the smallest post that can be reached.
    """
    ends = staged(links.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct(), "links")
    linked = staged(connected_components(ends, "a", "b"), "links")
    alone = (ends.select(F.explode(F.array("a", "b")).alias("node")).where(F.col("node").isNotNull()).distinct()
             .join(linked.select("node"), "node", "left_anti"))
    sizes = staged(linked.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "links")
    return linked.join(sizes, "component").select(F.col("node").alias("PostId"), "component", "size").unionByName(
        alone.select(F.col("node").alias("PostId"), F.col("node").alias("component"), F.lit(1).cast("long").alias("size")))


def post_link_components(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Clusters of posts joined by links, labelled by their smallest post id."""
    return link_clusters(typed_table(spark, dump_dir, "PostLinks"))


# Reference statement of the most-linked report, over the captured PostLinks line table.
MOST_LINKED_SQL = f"""
WITH l AS ({TYPED_POST_LINKS}),
     c AS (SELECT RelatedPostId AS PostId, count(*) AS inbound,
                  count(*) FILTER (WHERE LinkTypeId = 3) AS duplicates
           FROM l WHERE RelatedPostId IS NOT NULL GROUP BY RelatedPostId)
SELECT CAST(row_number() OVER (ORDER BY inbound DESC, PostId) AS INTEGER) AS rank, PostId, inbound, duplicates
FROM c ORDER BY inbound DESC, PostId LIMIT 100
"""

# Reference statement of the link clusters: the set of posts reachable from each post, by a
# recursive walk over both link directions (quadratic in cluster size; for checking only).
COMPONENTS_SQL = f"""
WITH RECURSIVE l AS ({TYPED_POST_LINKS}),
     e AS (SELECT PostId AS a, RelatedPostId AS b FROM l WHERE PostId IS NOT NULL AND RelatedPostId IS NOT NULL
           UNION SELECT RelatedPostId, PostId FROM l WHERE PostId IS NOT NULL AND RelatedPostId IS NOT NULL),
     v AS (SELECT PostId AS x FROM l WHERE PostId IS NOT NULL
           UNION SELECT RelatedPostId FROM l WHERE RelatedPostId IS NOT NULL),
     walk(x, y) AS (SELECT x, x FROM v UNION SELECT walk.x, e.b FROM walk JOIN e ON walk.y = e.a),
     comp AS (SELECT x AS PostId, min(y) AS component FROM walk GROUP BY x)
SELECT PostId, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
