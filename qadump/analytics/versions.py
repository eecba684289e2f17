"""Versions of posts, rebuilt from the edit log (the PostHistory table)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from qadump.analytics.history import BODY_EVENTS
from qadump.operators.ordering import number_in_groups
from qadump.operators.staging import staged
from qadump.tables import typed_table

# History event codes of each part of a post: initial, edit, rollback.
PART_EVENTS = {"title": (1, 4, 7), "body": BODY_EVENTS, "tags": (3, 6, 9)}


def version_history(history: DataFrame) -> DataFrame:
    """Every version of each post's title, body and tags, linked to its neighbours.

    Output: ``PostId, part, version, Id, PostHistoryTypeId, CreationDate, previous_id, next_id``.
    Versions are numbered from 1 by CreationDate, Id and PostHistoryTypeId; repeated rows count
    once, and rows without a date or of another kind are no versions.
    """
    kind = F.col("PostHistoryTypeId")
    part = F.coalesce(*[F.when(kind.isin(*events), F.lit(name)) for name, events in PART_EVENTS.items()])
    versions = history.select("PostId", part.alias("part"), "Id", "PostHistoryTypeId", "CreationDate").where(
        "part is not null and CreationDate is not null").distinct()
    numbered = number_in_groups(versions, ["PostId", "part"], ["CreationDate", "Id", "PostHistoryTypeId"], "version",
                                previous={"previous_id": "Id"}, following={"next_id": "Id"})
    return numbered.select("PostId", "part", "version", "Id", "PostHistoryTypeId", "CreationDate", "previous_id", "next_id")


def post_version_history(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The version history of all posts in a dump."""
    return version_history(typed_table(spark, dump_dir, "PostHistory"))


def number_bodies(history: DataFrame, **derived: Column) -> DataFrame:
    """``PostId, version, Id, CreationDate`` of every body version, with columns ``derived`` from ``Text``.

    Versions are numbered from 1 by CreationDate, Id and Text (by code point, NULL first); rows
    equal in all of these count once.  Texts are told apart by a 64-bit hash, and are sorted only
    where post, Id and date are equal, so they never travel with the versions.
    """
    keys = ["PostId", "Id", "CreationDate"]
    bodies = staged(history.where(F.col("PostHistoryTypeId").isin(*BODY_EVENTS) & F.col("CreationDate").isNotNull()).select(
        *keys, F.xxhash64("Text").alias("_text"), "Text", *[c.alias(name) for name, c in derived.items()]), "bodies")
    once = bodies.drop("Text").dropDuplicates([*keys, "_text"])
    tied = once.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    texts = bodies.select(*keys, "_text", "Text").join(tied, keys, "left_semi").dropDuplicates([*keys, "_text"])
    ranks = texts.select(*keys, "_text", F.row_number().over(Window.partitionBy(*keys).orderBy("Text")).alias("_rank"))
    ranked = once.join(ranks, [*keys, "_text"], "left").select(*once.columns, F.coalesce("_rank", F.lit(1)).alias("_rank"))
    numbered = number_in_groups(ranked, ["PostId"], ["CreationDate", "Id", "_rank"], "version")
    return numbered.select("PostId", "version", "Id", "CreationDate", *derived)


def common_subsequence(old: np.ndarray, new: np.ndarray) -> int:
    """Length of the longest common subsequence of two rows of numbers.

    What both begin and end with is part of it, and a number that only one has is not.  For the
    rest, one bit for each remaining number of ``old`` says where the subsequence grows (Hyyrö's
    bit-vector method), so memory grows with the length of the rows and not with its square.
    """
    same = 0
    for _ in range(2):  # from the front, then from the back
        n = min(len(old), len(new))
        different = np.flatnonzero(old[:n] != new[:n])
        equal = int(different[0]) if len(different) else n
        same, old, new = same + equal, old[equal:][::-1], new[equal:][::-1]
    old, new = old[np.isin(old, new)], new[np.isin(new, old)]
    places: dict[int, list[int]] = {}
    for i, line in enumerate(old.tolist()):
        places.setdefault(line, []).append(i)
    every = (1 << len(old)) - 1
    row = every
    for line in new.tolist():
        found = 0
        for i in places[line]:
            found |= 1 << i
        hit = row & found
        row = ((row + hit) | (row - hit)) & every
    return same + len(old) - row.bit_count()


@F.pandas_udf(LongType())
def _kept_lines(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([common_subsequence(np.asarray(a), np.asarray(b)) for a, b in zip(old, new)], dtype="int64")


def version_diff(history: DataFrame) -> DataFrame:
    """Lines that each version of a body added and removed, compared with the version before.

    Output: ``PostId, version, Id, CreationDate, lines, added, removed``.  Lines end at LFs and are
    equal only if every character is.  Those of the longest common subsequence are kept, so a
    moved line counts as removed and added.  A NULL text has no lines.
    """
    hashes = F.coalesce(F.transform(F.split("Text", "\n", -1), lambda line: F.xxhash64(line)), F.array().cast("array<bigint>"))
    versions = staged(number_bodies(history, _lines=hashes), "versions")
    before = versions.select("PostId", (F.col("version") + 1).alias("version"), F.col("_lines").alias("_old"))
    pairs = versions.join(before, ["PostId", "version"], "left").withColumn(
        "_old", F.coalesce("_old", F.array().cast("array<bigint>")))
    lines, kept = F.size("_lines").cast("bigint"), F.col("_kept")
    return pairs.withColumn("_kept", _kept_lines("_old", "_lines")).select(
        "PostId", "version", "Id", "CreationDate", lines.alias("lines"), (lines - kept).alias("added"),
        (F.size("_old") - kept).alias("removed"))


def post_version_diff(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Added and removed lines of every body version in a dump."""
    return version_diff(typed_table(spark, dump_dir, "PostHistory"))
