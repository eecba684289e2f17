"""Shards of near equal size that hold similar rows, by a k-d tree over the rows' metadata.

The table is split at the weighted median of the dimension in which it is widest, then each
half in the same way, until a part has the wanted size.  Medians are found by counting bytes
per interval, so only counts leave the workers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qadump.llm.tables import text_table
from qadump.operators.staging import staged, totals

#: Bits of a split key: the dimension's value, then the text's hash, then the row's hash.
VALUE_BITS, TEXT_BITS, ROW_BITS = 12, 28, 22
#: Intervals that a node is counted in at a time, as bits.
STEP_BITS = 12
#: A split may miss its share of a node by this part of one shard, to keep equal texts together.
TOLERANCE = 0.002
#: Rows that are numbered in one group.
GROUP_ROWS = 50_000


def _cuts(rows: DataFrame, nodes: list[dict]) -> dict[int, int]:
    """For each node the key at which it is split, so that the lower part has ``target`` bytes."""
    spark, cuts = rows.sparkSession, {}
    open_nodes = [n | {"low": 0, "shift": VALUE_BITS + TEXT_BITS + ROW_BITS - STEP_BITS} for n in nodes]
    while open_nodes:
        bounds = spark.createDataFrame(
            [(n["shard"], n["dim"], n["low"], n["shift"], float(n["target"])) for n in open_nodes],
            "shard int, dim int, low long, shift int, target double")
        key = F.get("keys", F.col("dim"))
        interval = F.floor((key - F.col("low")) / F.pow(F.lit(2.0), "shift")).cast("long")
        counted = rows.join(F.broadcast(bounds), "shard").withColumn("interval", interval).where(
            f"interval >= 0 and interval < {2**STEP_BITS}").groupBy("shard", "interval", "target").agg(
            F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("interval"))
        crossing = counted.withColumn("upto", upto).where("upto >= target").groupBy("shard").agg(
            F.min(F.struct("interval", "upto", "bytes")).alias("c")).select("shard", "c.*").collect()
        found = {r.shard: r for r in crossing}
        still = []
        for n in open_nodes:
            r = found.get(n["shard"])
            if r is None:  # rounding: everything is below the target
                cuts[n["shard"]] = n["low"] + 2 ** (n["shift"] + STEP_BITS)
                continue
            below, above = n["target"] - (r.upto - r.bytes), r.upto - n["target"]
            start = n["low"] + r.interval * 2 ** n["shift"]
            if min(below, above) <= n["slack"] or n["shift"] == 0:
                cuts[n["shard"]] = start if below < above else start + 2 ** n["shift"]
            else:
                shift = max(0, n["shift"] - STEP_BITS)
                still.append(n | {"low": start, "shift": shift, "target": below})
        open_nodes = still
    return cuts


def shard_rows(rows: DataFrame, dimensions: list[Column], size: Column, alike: Column, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there, without gaps.

    ``size`` is what the shards get equal sums of, ``dimensions`` are numbers that describe a
    row, NULL counting as the least value, and rows of equal ``alike`` stay in one shard
    unless that would make the shards unequal, as when a third of all rows are alike.  Where
    there are fewer rows than shards, some shards are empty.  ``rows`` should have few, narrow
    columns, since they are written after each level of the tree.
    """
    held = staged(rows.select(F.struct("*").alias("row"), size.cast("long").alias("size"),
                              F.array(*[d.cast("double") for d in dimensions]).alias("at"),
                              F.xxhash64(alike).alias("alike")), "shard-rows")
    ranges = totals(held, **{f"{f.__name__}_{i}": f(F.get("at", F.lit(i))) for i in range(len(dimensions)) for f in (F.min, F.max)})

    def key(i: int) -> Column:
        low, high = ranges[f"min_{i}"] or 0.0, ranges[f"max_{i}"] or 0.0
        share = (F.coalesce(F.get("at", F.lit(i)), F.lit(low)) - low) / ((high - low) or 1.0)
        value = F.floor(share * (2**VALUE_BITS - 1)).cast("long")
        text = F.pmod("alike", F.lit(2**TEXT_BITS))
        own = F.pmod(F.xxhash64("row"), F.lit(2**ROW_BITS))
        return (value * 2**TEXT_BITS + text) * 2**ROW_BITS + own

    held = held.select("row", "size", F.array(*[key(i) for i in range(len(dimensions))]).alias("keys"), F.lit(0).alias("shard"))
    held, leaves = staged(held, "shard-rows"), {0: shards}
    total = totals(held, n=F.count(F.lit(1)), size=F.sum("size"))
    while any(n > 1 for n in leaves.values()) and total.n:
        widths = [F.max(F.get("keys", F.lit(i))) - F.min(F.get("keys", F.lit(i))) for i in range(len(dimensions))]
        wide = held.groupBy("shard").agg(F.sum("size").alias("size"), F.array(*widths).alias("widths")).collect()
        nodes = [{"shard": r.shard, "dim": max(range(len(r.widths)), key=lambda i: r.widths[i]),
                  "target": r.size * (leaves[r.shard] // 2) / leaves[r.shard], "slack": TOLERANCE * total.size / shards}
                 for r in wide if leaves[r.shard] > 1]
        cuts = _cuts(held, nodes)
        splits = held.sparkSession.createDataFrame(
            [(n["shard"], n["dim"], cuts[n["shard"]], leaves[n["shard"]] // 2) for n in nodes],
            "shard int, dim int, cut long, lower int")
        held = staged(held.join(F.broadcast(splits), "shard", "left").select(
            "row", "size", "keys", (F.col("shard") + F.when(F.get("keys", F.col("dim")) >= F.col("cut"), F.col("lower"))
                                    .otherwise(0)).alias("shard")), "shard-rows")
        leaves = {s: n for shard, n in leaves.items() for s, n in (
            ((shard, n // 2), (shard + n // 2, n - n // 2)) if n > 1 else ((shard, n),))}

    # Slots: rows are numbered in groups of bounded size, each after all groups before it.
    groups = math.ceil((total.n or 1) / GROUP_ROWS)
    held = held.select("row", "shard", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("part"))
    sizes = held.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    placed = held.withColumn("place", F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")))
    return placed.join(sizes.select("shard", "part", before.alias("before")), ["shard", "part"]).select(
        "row.*", "shard", (F.col("before") + F.col("place") - 1).cast("long").alias("slot"))


def shard_documents(documents: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents``.

    ``size`` is the text's length in UTF-8 bytes plus 1; a NULL text has no bytes.  Documents
    are described by their language and length.  There are as many shards as it takes for
    ``target_bytes`` each, or the stated number.  Equal texts count as being in one language,
    the first that any of them has, so that they stay together.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("alike"),
        F.when(F.length("lang") > 0, F.ascii("lang") * 256 + F.ascii(F.substring("lang", 2, 1))).alias("language"))
    # The few texts that occur in several languages; NULL is one of them.
    mixed = staged(rows.groupBy("alike").agg(
        F.min("language").alias("first"), F.max("language").alias("last"), F.count("language").alias("known"),
        F.count(F.lit(1)).alias("n")).where("first < last or 0 < known and known < n").select("alike", "first"), "mixed-texts")
    rows = rows.join(mixed, "alike", "left").withColumn("language", F.coalesce("first", "language")).drop("first")
    if shards is None:
        shards = max(1, math.ceil((totals(rows, size=F.sum("size")).size or 0) / target_bytes))
    placed = shard_rows(rows, [F.col("language"), F.log("size")], F.col("size"), F.col("alike"), shards)
    return placed.drop("alike", "language")


def write_shards(documents: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write the texts as Parquet, one folder ``shard=n`` per shard, each document with its slot."""
    where = placed.select("doc_id", "shard", "slot")
    documents.select("doc_id", "text").join(where, "doc_id").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards with nearly equal bytes."""
    placed = shard_documents(text_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
