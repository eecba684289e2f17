"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)``.  ``docs`` is what the stage before it
kept, written as Parquet and read again; ``folder`` holds the other tables.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.decontamination import find_benchmark_items
from qadump.llm.near_dedup import near_duplicates
from qadump.llm.packing import pack_documents
from qadump.llm.quality_rules import judge_documents
from qadump.llm.secrets import redact_secrets, trained_forest
from qadump.llm.tables import text_table
from qadump.operators.staging import staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects; NULL and empty texts are rejected, repeated rows judged alike."""
    return judge_documents(docs, text_table(spark, folder, "labels")).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, by shingles of five words.

    Rows that repeat both id and text have one key, so of those with a kept key one is picked.
    """
    keys = staged(near_duplicates(docs).groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 or not kept"), "row-keys")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    single = keyed.join(keys, "row_key", "left_anti")
    repeated = keyed.join(keys.where("kept"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark, each row judged by its own text.

    NULL and empty texts contain none, and rows that repeat others share their fate.
    """
    leaks = find_benchmark_items(docs, text_table(spark, folder, "benchmark")).select("row_key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(leaks, "row_key", "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with keys and tokens replaced in their texts."""
    return redact_secrets(docs, trained_forest(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, placed in sequences of 1,024 tokens.

    A NULL or empty text is one piece of one token, and repeated rows are packed each time.
    """
    return pack_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns what the last one returns."""
    docs = text_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
