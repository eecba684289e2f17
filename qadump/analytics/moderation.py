"""Votes of moderators and users on what happens to posts, from the edit log (the PostHistory table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.operators.ordering import number_in_groups
from qadump.schemas import lookup_table
from qadump.tables import typed_table

#: Events up to this code hold titles, bodies and tags; others may hold a JSON document.
LAST_TEXT_EVENT = 9
#: Events that begin and end a status of a post.
STATUS_EVENTS = {"closed": (10, 11), "deleted": (12, 13), "locked": (14, 15), "protected": (19, 20)}


def voter_ids(document: Column) -> Column:
    """Ids of the voters in a JSON document: ``{"Voters": [{"Id": 12, ...}, ...], ...}``.

    Entries without a whole number as their Id are passed over.  NULL if the text is not exactly
    one JSON object with such a list.
    """
    # Inside brackets, text after the object makes the whole invalid instead of being ignored.
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), document, F.lit("]"))), "$", "array<variant>")
    voters = F.when(F.size(alone) == 1, F.try_variant_get(F.get(alone, F.lit(0)), "$.Voters", "array<variant>"))
    ids = F.transform(voters, lambda v: F.when(
        F.schema_of_variant(F.try_variant_get(v, "$.Id", "variant")) == "BIGINT", F.try_variant_get(v, "$.Id", "bigint")))
    return F.array_compact(ids)


def event_voters(history: DataFrame, event_types: DataFrame) -> DataFrame:
    """``PostId, Id, PostHistoryTypeId, Type, CreationDate, UserId``: each voter of each event, once.

    ``event_types`` labels the event codes (``Id, Type``); a code without a label has a NULL Type.
    """
    events = history.where((F.col("PostHistoryTypeId") > LAST_TEXT_EVENT) | (F.col("PostHistoryTypeId") < 1)).where(
        F.col("Text").contains('"'))
    voters = events.select("PostId", "Id", "PostHistoryTypeId", "CreationDate", F.explode(voter_ids(F.col("Text"))).alias("UserId"))
    labels = event_types.select(F.col("Id").alias("PostHistoryTypeId"), "Type")
    return voters.distinct().join(F.broadcast(labels), "PostHistoryTypeId", "left").select(
        "PostId", "Id", "PostHistoryTypeId", "Type", "CreationDate", "UserId")


def moderation_voters(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Who voted in each moderation event of a dump."""
    return event_voters(typed_table(spark, dump_dir, "PostHistory"), lookup_table(spark, "PostHistoryType"))


def status_periods(history: DataFrame) -> DataFrame:
    """``PostId, status, period, began_at, ended_at``: when posts were closed, deleted, locked or protected.

    Events count by CreationDate, Id and code.  A beginning opens a period unless one is open, and an
    end closes the open one; ``ended_at`` is NULL while a period is open.
    """
    kind = F.col("PostHistoryTypeId")
    status = F.coalesce(*[F.when(kind.isin(*codes), F.lit(name)) for name, codes in STATUS_EVENTS.items()])
    begins = kind.isin(*[begin for begin, _ in STATUS_EVENTS.values()])
    events = history.where("CreationDate is not null").select(
        "PostId", status.alias("status"), "CreationDate", "Id", "PostHistoryTypeId", begins.alias("begins")).where(
            "status is not null").distinct()
    keys = ["PostId", "status"]
    ordered = number_in_groups(events, keys, ["CreationDate", "Id", "PostHistoryTypeId"], "n", previous={"open": "begins"})
    # Only events that change the state matter, and these are beginnings and ends in turn.
    turns = ordered.where(F.col("begins") != F.coalesce("open", F.lit(False)))
    periods = number_in_groups(turns.select(*keys, "n", "begins", "CreationDate"), keys, ["n"], "turn", following={"ended_at": "CreationDate"})
    return periods.where("begins").select(
        *keys, ((F.col("turn") + 1) / 2).cast("bigint").alias("period"), F.col("CreationDate").alias("began_at"), "ended_at")


def post_status_periods(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The status periods of all posts in a dump."""
    return status_periods(typed_table(spark, dump_dir, "PostHistory"))
