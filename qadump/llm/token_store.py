"""Token ids of documents in compressed files that can be searched without decoding them.

Each file holds the ids of neighbouring documents as wavelet matrices.  Such a matrix stores a
row of numbers as one plane of bits per binary digit, the highest first; before each further
plane, the numbers are sorted stably by the bit just stored.  With the ones counted at regular
steps, it gives any single id, the count of an id and all its places, each in a few steps per
plane, at little more than the size of the ids themselves.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qadump.llm.packing import load_encoder
from qadump.llm.tables import text_table
from qadump.session import scratch_dir

#: A matrix ends with the document that brings it to this many ids.
MATRIX_IDS = 1 << 20
#: Bytes of a plane between two counts of its ones.
STEP = 64
#: Places looked up at once, which bounds the working memory.
LOOKUPS = 1 << 15

_FILE_SCHEMA = ("shard int, matrix int, first long, doc_ids array<long>, lengths array<long>, n_planes int, "
                "planes binary, ones binary")


class WaveletMatrix:
    """A row of unsigned integers as bit planes, with access, counts and places of a value."""

    def __init__(self, n: int, planes: np.ndarray, ones: np.ndarray):
        #: ``planes`` has the bits of each plane, padded with zeros to whole steps, and ``ones``
        #: the number of ones before each step and, at the end, in the whole plane.
        self.n, self.planes, self.ones = n, planes, ones
        self.zeros = n - ones[:, -1]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """The matrix of ``values``, with as many planes as the largest one has digits."""
        digits = max(1, int(values.max()).bit_length()) if len(values) else 1
        steps = -(-len(values) // (8 * STEP))
        planes = np.zeros((digits, steps * STEP), np.uint8)
        for plane in range(digits):
            bits = (values >> (digits - 1 - plane)) & 1
            packed = np.packbits(bits.astype(np.uint8))
            planes[plane, :len(packed)] = packed
            values = np.concatenate([values[bits == 0], values[bits == 1]])
        counts = np.bitwise_count(planes).reshape(digits, steps, STEP).sum(axis=2, dtype=np.int64)
        return cls(len(values), planes, np.concatenate([np.zeros((digits, 1), np.int64), np.cumsum(counts, axis=1)], axis=1))

    @classmethod
    def stored(cls, n: int, n_planes: int, planes: bytes, ones: bytes) -> WaveletMatrix:
        """The matrix written as the bytes ``planes`` and ``ones``."""
        return cls(n, np.frombuffer(planes, np.uint8).reshape(n_planes, -1),
                   np.frombuffer(ones, "<u4").reshape(n_planes, -1).astype(np.int64))

    def values(self) -> np.ndarray:
        """All values in order: from the last plane to the first, each sorting is undone."""
        values = np.zeros(self.n, np.uint32)
        for digit, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            one = np.unpackbits(plane, count=self.n).astype(bool)
            before = np.empty_like(values)
            before[~one], before[one] = values[:zeros], values[zeros:] | np.uint32(1 << digit)
            values = before
        return values

    def _ones_before(self, plane: int, place: np.ndarray) -> np.ndarray:
        """How many ones the plane has before each place."""
        step, byte = place // (8 * STEP), place // 8
        inside = np.arange(STEP) < (byte % STEP)[:, None]
        full = np.minimum(step, self.ones.shape[1] - 2) * STEP
        whole = (np.bitwise_count(self.planes[plane][full[:, None] + np.arange(STEP)]) * inside).sum(axis=1, dtype=np.int64)
        last = self.planes[plane][np.minimum(byte, self.planes.shape[1] - 1)].astype(np.int64)
        rest = np.bitwise_count(last >> (8 - place % 8)) * (place % 8 > 0)
        return self.ones[plane][step] + whole + rest

    def access(self, places: np.ndarray) -> np.ndarray:
        """The values at ``places``."""
        at, values = np.asarray(places, np.int64), np.zeros(len(places), np.uint32)
        for plane in range(len(self.planes)):
            bit = (self.planes[plane][at // 8] >> (7 - at % 8)) & 1
            before = self._ones_before(plane, at)
            values = values * 2 + bit
            at = np.where(bit == 1, self.zeros[plane] + before, at - before)
        return values

    def _range(self, value: int) -> tuple[int, int]:
        """Where the value stands after the last plane, as first and last place + 1."""
        if not self.n or value < 0 or value >> len(self.planes):
            return 0, 0
        ends = np.array([0, self.n])
        for plane in range(len(self.planes)):
            before = self._ones_before(plane, ends)
            ends = self.zeros[plane] + before if value >> (len(self.planes) - 1 - plane) & 1 else ends - before
        return int(ends[0]), int(ends[1])

    def count(self, value: int) -> int:
        """How often the value occurs."""
        first, last = self._range(value)
        return last - first

    def places(self, value: int) -> np.ndarray:
        """All places of the value, in ascending order."""
        first, last = self._range(value)
        found = [self._trace(value, np.arange(i, min(i + LOOKUPS, last))) for i in range(first, last, LOOKUPS)]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def _trace(self, value: int, at: np.ndarray) -> np.ndarray:
        """Places in the original order of places after the last plane."""
        for plane in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - plane) & 1
            # The wanted bit is the k-th of its kind: find its step by the counts, then the bit.
            k = at - self.zeros[plane] if one else at
            before = self.ones[plane] if one else np.arange(len(self.ones[plane])) * 8 * STEP - self.ones[plane]
            step = np.minimum(np.searchsorted(before, k, side="right") - 1, len(before) - 2)
            steps, which = np.unique(step, return_inverse=True)
            bits = np.unpackbits(self.planes[plane].reshape(-1, STEP)[steps], axis=1) == one
            # Number the wanted bits of all steps in a row.
            place = np.flatnonzero(bits)
            start = np.searchsorted(place, np.arange(len(steps)) * 8 * STEP)
            at = place[start[which] + k - before[step]] - which * 8 * STEP + step * 8 * STEP
        return at


def _matrices(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """Encode documents in the order given, and pack the ids of whole documents into matrices."""
    encode, shard = load_encoder(tokenizer), TaskContext.get().partitionId()
    doc_ids, ids, first, number, held = [], [], 0, 0, 0

    def matrix() -> pa.RecordBatch:
        stored = WaveletMatrix.of(np.concatenate(ids))
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "matrix": number, "first": first, "doc_ids": doc_ids, "lengths": [len(x) for x in ids],
            "n_planes": len(stored.planes), "planes": stored.planes.tobytes(), "ones": stored.ones.astype("<u4").tobytes(),
        }], schema=pa.schema([("shard", pa.int32()), ("matrix", pa.int32()), ("first", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                              ("n_planes", pa.int32()), ("planes", pa.binary()), ("ones", pa.binary())]))

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            ids.append(np.append(encode(text.as_py() or ""), np.uint32(end)))
            held += len(ids[-1])
            if held >= MATRIX_IDS:
                yield matrix()
                doc_ids, ids, first, number, held = [], [], first + held, number + 1, 0
    if ids:
        yield matrix()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end: int = 2) -> None:
    """Encode all ``documents`` and write their ids to ``folder``, in ascending order of ``doc_id``.

    Every document ends with the id ``end``, which is all that an empty or NULL text has.  Each
    Parquet file holds one shard: a range of documents, as rows of one wavelet matrix each, with
    the documents' ids and lengths beside it.  NULL ids come first, and rows that share an id
    stand in an order that depends on their texts alone.  Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    # The text's hash also divides rows that share one id among several files.
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(lambda batches: _matrices(batches, tokenizer, end), _FILE_SCHEMA).write.parquet(folder)


def _open(batch: pa.RecordBatch) -> Iterator[tuple[dict, WaveletMatrix, np.ndarray]]:
    """Each row of a token file, with its matrix and where its documents begin and end."""
    for row in batch.to_pylist():
        bounds = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int64)
        yield row, WaveletMatrix.stored(int(bounds[-1]), row["n_planes"], row["planes"], row["ones"]), bounds


def _with_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the files in ``folder``, with ``first`` counted over all files."""
    rows = spark.read.schema(_FILE_SCHEMA).parquet(folder)
    sizes = rows.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    # One short row for each file, however long the files are.
    return rows.join(F.broadcast(before), "shard").withColumn("first", F.col("first") + F.col("before")).drop("before")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the token files of ``folder``.

    ``start`` is the number of ids of all documents before it, and ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix, bounds in _open(batch):
                ids = pa.py_buffer(matrix.values().astype("<u4").tobytes())
                ends = pa.py_buffer((bounds * 4).astype(np.int64).tobytes())
                texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, ends, ids])
                whole = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + bounds[:-1]),
                         pa.array(row["lengths"], pa.int64()), texts]
                for i in range(0, len(texts), 4096):
                    columns = [c.slice(i, 4096) for c in whole]
                    yield pa.RecordBatch.from_arrays([*columns[:3], columns[3].cast(pa.binary())],
                                                     ["doc_id", "start", "n_tokens", "ids"])

    return _with_starts(spark, folder).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def count_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """``shard, n``: how often the id ``token`` occurs in each file of ``folder``, nothing being decoded."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row["shard"], matrix.count(token)) for row, matrix, _ in _open(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.int32()),
                                              pa.array([n for _, n in found], pa.int64())], ["shard", "n"])

    rows = spark.read.schema(_FILE_SCHEMA).parquet(folder)
    return rows.mapInArrow(count, "shard int, n long").groupBy("shard").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, folder: str, token: int, around: int = 0) -> DataFrame:
    """``doc_id, place, context``: every place of the id ``token`` in the documents of ``folder``.

    ``place`` counts from 0 in its document.  ``context`` has the ids from ``around`` before it
    to ``around`` after it, as far as the document reaches; only these are decoded.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, matrix, bounds in _open(batch):
                places = matrix.places(token)
                for i in range(0, len(places), LOOKUPS):
                    at = places[i:i + LOOKUPS]
                    doc = np.searchsorted(bounds, at, side="right") - 1
                    low, high = np.maximum(at - around, bounds[doc]), np.minimum(at + around + 1, bounds[doc + 1])
                    ends = np.concatenate([[0], np.cumsum(high - low)])
                    near = np.arange(ends[-1]) - np.repeat(ends[:-1] - low, high - low)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)), pa.array(at - bounds[doc]),
                        pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(matrix.access(near).astype(np.int64))),
                    ], ["doc_id", "place", "context"])

    rows = spark.read.schema(_FILE_SCHEMA).parquet(folder)
    return rows.mapInArrow(find, "doc_id long, place long, context array<long>")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded, written to token files and read back, with a checksum of their ids."""
    files = scratch_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(text_table(spark, folder, "documents"), files, tokenizer)
    return read_documents(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
