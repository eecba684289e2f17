"""Documents that contain items of a benchmark, by size-partitioned min-hash containment.

A short item and the long document that contains it have a Jaccard index near zero, so banded
sketches of both would need thousands of coordinates to meet.  Here only the items have
sketches.  They are partitioned by size, and the size bound of a partition says how many of
an item's smallest shingle hashes are needed so that a document with the wanted share of its
shingles has at least one of them.  That makes the search complete; all documents it finds
are then verified with the items' full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.shingles import shingle_hashes, split_words, text_chunks
from qadump.llm.tables import text_table
from qadump.operators.staging import staged, totals

SHINGLE_WORDS = 5
#: Item shingles that are searched for in one pass over the documents (8 MB).
BLOCK_SHINGLES = 1_000_000
_FILTER_BITS = 22
_FOUND = "doc_id long, row_key long, shingle long"


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in text_chunks(batch.column(1)):
            words = split_words(data, offsets)
            n_words = np.diff(words.bounds())
            for size in range(1, SHINGLE_WORDS + 1):
                hashes, first = shingle_hashes(words, size)
                text = words.text[first]
                # A short item is one shingle of all its words.
                own = slice(None) if size == SHINGLE_WORDS else n_words[text] == size
                text, hashes = text[own], hashes[own]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + row)), pa.array(np.full(len(text), size, np.int32)),
                     pa.array(hashes.view(np.int64))], ["item_id", "size", "shingle"])


def _contained(value: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in the sorted, non-empty table."""
    return table[np.minimum(np.searchsorted(table, value), len(table) - 1)] == value


def _search(shingles: np.ndarray, sketches: np.ndarray, sizes: list[int]):
    """For each document that has a hash of ``sketches``: all its hashes in ``shingles``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64(2**_FILTER_BITS - 1)
        maybe = np.zeros(2**_FILTER_BITS, bool)
        maybe[sketches & mask] = True
        for batch in batches:
            for row, _, data, offsets in text_chunks(batch.column(2)):
                words = split_words(data, offsets)
                for size in sizes:
                    hashes, first = shingle_hashes(words, size)
                    text = words.text[first]
                    likely = np.flatnonzero(maybe[hashes & mask])
                    hit = np.zeros(words.n_texts, bool)
                    hit[text[likely[_contained(hashes[likely], sketches)]]] = True
                    text, hashes = text[hit[text]], hashes[hit[text]]
                    shared = _contained(hashes, shingles)
                    at = pa.array(text[shared] + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(at), batch.column(1).take(at), pa.array(hashes[shared].view(np.int64))],
                        ["doc_id", "row_key", "shingle"])
    return search


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, row_key, item_id, n_item_shingles, n_shared``: the items that documents contain.

    A document contains an item if it has at least ``percent`` / 100 of the item's distinct
    shingles of five words, with A-Z in lower case.  An item with fewer words is one shingle as a
    whole.  Empty and NULL texts contain nothing and are contained in nothing.  ``row_key`` is
    ``xxhash64(doc_id, text)``, which tells rows with the same or no ``doc_id`` apart; rows that
    repeat both count as one.  Rows that repeat an ``item_id`` are taken together, items without
    one are ignored, and so are other columns.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    shingles = items.mapInArrow(_item_shingles, "item_id long, size int, shingle long").distinct()
    sizes = shingles.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_item_shingles"))
    shingles = staged(shingles.join(sizes, "item_id"), "items")
    # The partition of an item ends at the next power of two above its size.
    bound = F.pow(F.lit(2.0), F.ceil(F.log2("n_item_shingles")))
    needed = F.floor(bound * (100 - percent) / 100) + 1
    total = totals(shingles, n=F.count(F.lit(1)), sizes=F.sort_array(F.collect_set("size")))
    blocks = math.ceil(total.n / BLOCK_SHINGLES)
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    found = spark.createDataFrame([], _FOUND)
    for block in range(blocks):
        part = shingles.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        every = np.unique(_column(part.select("shingle")))
        smallest = part.groupBy("item_id").agg(
            F.slice(F.sort_array(F.collect_list("shingle")), F.lit(1), F.first(needed).cast("int")).alias("s"))
        sketches = np.unique(_column(smallest.select(F.explode("s").alias("shingle"))))
        found = found.unionByName(texts.mapInArrow(_search(every, sketches, total.sizes), _FOUND))
    shared = found.distinct().join(shingles, "shingle").groupBy(
        "doc_id", "row_key", "item_id", "n_item_shingles").agg(
        F.count(F.lit(1)).alias("n_shared"))
    return shared.where(F.col("n_shared") * 100 >= F.col("n_item_shingles") * percent)


def _column(df: DataFrame) -> np.ndarray:
    """The hashes of one block of items, on the driver."""
    return df.toArrow().column(0).to_numpy().view(np.uint64)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that contain a benchmark item, with the item."""
    found = find_benchmark_items(text_table(spark, folder, "documents"), text_table(spark, folder, "benchmark"))
    return found.drop("row_key")
