"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

The similarity of two documents is the Jaccard index of their sets of word shingles.  A fast
similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) throws all shingles of a set into its
coordinates, round after round, until every coordinate holds one; a coordinate agrees in two
sketches with a probability equal to the similarity, at the cost of a few hashes per shingle
instead of one per shingle and coordinate.  Sets that agree on a whole band of coordinates
are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.shingles import Words, mix, shingle_hashes, split_words, text_chunks
from qadump.llm.tables import text_table
from qadump.operators.components import connected_components
from qadump.operators.staging import staged

#: Bands and coordinates per band.  Two sets with a similarity of 0.8 share no band with a
#: probability of (1 - 0.8^5)^32 = 3 in a million; with 0.05 they share one in 1 of 100,000.
BANDS, BAND_ROWS = 32, 5
#: Members of each bucket that all others are compared with.
HUBS = 3
#: Size of the table that tells rare shingles from frequent ones (8 MB).
COUNTERS = 2**20

_SKETCH_SCHEMA = "doc_id long, row_key long, n_shingles long, set_id long, bands array<long>, signature binary"


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle as a whole."""
    hashes, first = shingle_hashes(words, size)
    bounds = words.bounds()
    cut = np.searchsorted(first, bounds)
    for i in range(words.n_texts):
        if cut[i] < cut[i + 1]:
            yield np.unique(hashes[cut[i]:cut[i + 1]])
        elif bounds[i] < bounds[i + 1]:
            short = words.hashes[bounds[i]:bounds[i + 1]]
            yield mix(mix(short + np.arange(len(short), dtype=np.uint64)).sum(keepdims=True))
        else:
            yield np.zeros(0, np.uint64)


def sketch_sets(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketch of each set: an array of ``size`` coordinates per row.

    In each of the first ``size`` rounds every element falls into a coordinate by its hash of
    that round; in the next ``size`` rounds all elements fall into one stated coordinate.  A
    coordinate keeps the least element hash of the first round that reaches it, so after all
    rounds none is empty.  A set leaves as soon as its coordinates are full.
    """
    full = np.uint64(2**64 - 1)
    sketch = np.full(len(sets) * size, full)
    active = np.flatnonzero([len(s) for s in sets])
    for turn in range(2 * size):
        if not len(active):
            break
        lengths = np.array([len(sets[i]) for i in active])
        hashes = mix(np.concatenate([sets[i] for i in active]) ^ mix(np.array([turn], np.uint64)))
        coordinate = hashes % np.uint64(size) if turn < size else np.full(len(hashes), turn - size, np.uint64)
        place = np.repeat(active * size, lengths) + coordinate.astype(np.int64)
        empty = sketch[place] == full
        # A value of a later round must never agree with one of an earlier round.
        np.minimum.at(sketch, place[empty], mix(hashes[empty] + np.uint64(turn)))
        active = active[(sketch.reshape(-1, size)[active] == full).any(axis=1)]
    return sketch.reshape(-1, size)


def _set_id(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(BANDS * BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for row, last, data, offsets in text_chunks(batch.column(1)):
            sets = list(shingle_sets(split_words(data, offsets), size))
            sketches = sketch_sets(sets, BANDS * BAND_ROWS)
            bands = mix((sketches * factors).reshape(len(sets), BANDS, BAND_ROWS).sum(axis=2)).view(np.int64)
            filled = np.array([len(s) > 0 for s in sets])
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, last - row),
                batch.column(2).slice(row, last - row),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(bands[filled].ravel())),
                pa.array([row.tobytes() for row in sketches.astype(np.uint8)], pa.binary()),
            ], ["doc_id", "row_key", "n_shingles", "set_id", "bands", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, data, offsets in text_chunks(batch.column(1)):
            sets = list(shingle_sets(split_words(data, offsets), size))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64))),
            ], ["set_id", "shingles"])


def _similar(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures, one byte per coordinate, may belong to similar sets.

    Of two sets with the stated similarity fewer coordinates agree than here asked for with a
    probability of about 1 in 50 million.
    """
    size, share = BANDS * BAND_ROWS, percent / 100
    least = size * share - 5.5 * math.sqrt(size * share * (1 - share))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, size) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    both = pairs.join(signatures.toDF("a", "x"), "a").join(signatures.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(agree, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets whose full sets have at least the stated similarity."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .where(common * 100 >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """Each member of a bucket with a few members of it, the hubs."""
    hub = [F.min(F.struct(F.xxhash64("set_id", F.lit(i)), "set_id")).getField("set_id") for i in range(HUBS)]
    hubs = staged(buckets.groupBy("bucket").agg(F.array_distinct(F.array(*hub)).alias("hubs")), "hubs")
    return (buckets.join(hubs.select("bucket", F.explode("hubs").alias("hub")), "bucket").where("set_id != hub")
            .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct())


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """In how many sets the shingles of each of ``COUNTERS`` classes occur: a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            shingles = batch.column(0).flatten().to_numpy().view(np.uint64)
            counts += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["class", "n"])

    found = sets.select("shingles").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["class"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, set_id, component, n, place`` of the rarest shingles of each set, rarest first.

    All sets order their shingles alike.  The first shingle that two similar sets share then
    stands so early in both that enough others can follow.  Shingles of one set only are left out.
    """
    counts = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shingles = batch.column(2)[row].values.to_numpy().view(np.uint64)
                n = len(shingles)
                often = counts.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
                place = np.lexsort((shingles, often))[:n - -(-n * percent // 100) + 1]
                keep = np.flatnonzero(often[place] > 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(shingles[place[keep]].view(np.int64)),
                    *[pa.array(np.full(len(keep), batch.column(c)[row].as_py())) for c in (0, 1)],
                    pa.array(np.full(len(keep), n)), pa.array(keep),
                ], ["shingle", "set_id", "component", "n", "place"])

    return sets.select("set_id", "component", "shingles").mapInArrow(
        rarest, "shingle long, set_id long, component long, n long, place long")


def _rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that share a rare shingle, as all similar sets do.

    Most sets with a shingle are often in one component; they are paired with the others only.
    """
    rare = staged(_rare_shingles(sets, percent), "rare")
    parts = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = staged(parts.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                                  F.count(F.lit(1)).alias("parts")).where("parts > 1"), "largest")
    mixed = staged(rare.join(largest.drop("parts"), "shingle"), "mixed")
    others = mixed.where("component != largest").drop("largest")
    x, y = mixed.alias("x"), others.alias("y")
    follow = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                  & ((F.col("x.component") == F.col("x.largest")) | (F.col("x.set_id") < F.col("y.set_id")))
                  & (follow * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)).select(
        F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _link_sets(buckets: DataFrame, signatures: DataFrame, full_sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of the sets that are linked, directly or through others.

    Comparing all members of a bucket with each other would take the square of its size, and a
    document copied with small changes fills whole buckets.  So every member is first compared
    with a few members only, the hubs; what they link needs no further comparison.  Members
    that stay apart differ from the text that the bucket has in common.  If two of them are
    similar, they share some of those differences, so only sets with a rare shingle in common
    are compared after that.
    """
    likely = staged(_similar(staged(_hub_pairs(buckets), "pairs"), signatures, percent), "likely")
    found = staged(_verified(likely, full_sets, percent), "links")
    labels = staged(connected_components(found, "a", "b"), "labels")
    known = staged(buckets.join(labels, buckets["set_id"] == labels["node"], "left").select(
        "bucket", "set_id", F.coalesce("component", "set_id").alias("component")), "known")
    mixed = staged(known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("bucket"), "mixed-buckets")
    apart = known.join(mixed, "bucket", "left_semi").select("set_id", "component").distinct()
    sets = staged(full_sets.join(staged(apart, "apart"), "set_id"), "apart-sets")
    more = _verified(staged(_rare_pairs(sets, percent), "pairs"), full_sets, percent)
    return staged(connected_components(found.unionByName(more), "a", "b"), "labels")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, row_key`` for every row of ``documents``.

    Documents are linked when their shingle sets, with A-Z in lower case, have a Jaccard index
    of at least ``percent`` / 100, and form a component when linked directly or through others.
    ``component_id`` is the smallest ``doc_id`` of the component, and exactly one row with it is
    kept, even if several have that ``doc_id`` or all are NULL.  Equal sets are compared once for all their documents.  A text of fewer words than a
    shingle counts as one shingle; an empty or NULL text has none and is linked with nothing.
    Rows that repeat a ``doc_id`` are compared by their own texts.  A NULL ``doc_id`` is never
    the smallest unless its component has no other.  Other columns are ignored.  ``row_key``
    is ``xxhash64(doc_id, text)``, by which the rows can be found again.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    sketches = staged(texts.mapInArrow(partial(_sketch, size=shingle_words), _SKETCH_SCHEMA).withColumn(
        "row_no", F.monotonically_increasing_id()), "sketches")
    sets = staged(sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "row_no")).alias("first"), F.min("row_key").alias("row_key"), F.min("bands").alias("bands"), F.min("signature").alias("signature")), "sets")
    buckets = sets.select("set_id", F.posexplode("bands").alias("band", "hash")).select(
        "set_id", F.xxhash64("band", "hash").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    buckets = staged(buckets.join(staged(shared, "shared"), "bucket").select("bucket", "set_id"), "buckets")

    # Full sets are made again for one document of each set that shares a bucket.
    compared = sets.join(buckets.select("set_id").distinct(), "set_id", "left_semi").select("row_key")
    full = texts.join(compared, "row_key", "left_semi").select("row_key", "text").mapInArrow(
        partial(_full_sets, size=shingle_words), "set_id long, shingles array<long>")
    labels = _link_sets(buckets, sets.select("set_id", "signature"), staged(full, "full-sets"), percent).toDF("set_id", "component")

    linked = staged(sets.select("set_id", "first").join(labels, "set_id"), "linked")
    smallest = staged(linked.groupBy("component").agg(F.min("first").alias("smallest")), "smallest")
    found = linked.join(smallest, "component").select("set_id", "smallest")
    ids = staged(sets.join(found, "set_id", "left").select(
        "set_id", F.coalesce("smallest", "first").alias("smallest")).select(
        "set_id", F.col("smallest.doc_id").alias("component_id"), F.col("smallest.row_no").alias("kept_row")), "components")
    return sketches.join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"), "row_key", (F.col("set_id").isNull() | (F.col("row_no") == F.col("kept_row"))).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, by shingles of two words."""
    return near_duplicates(text_table(spark, folder, "documents"), shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept")
