"""Passages that repeat anywhere in a corpus: all copies but the first are cut out.

Every run of several consecutive sentences is hashed and the hashes are joined over the whole
corpus.  A sentence goes if any run that covers it occurred earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.shingles import Words, mix, split_words, text_chunks
from qadump.llm.tables import text_table
from qadump.operators.staging import staged

#: A longer sentence is divided into parts of at most this many words, so that a long passage
#: has several parts even if it is one sentence.
PART_WORDS = 16
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


def sentence_starts(words: Words, data: np.ndarray) -> np.ndarray:
    """The number of the first word of each sentence, or part of a long sentence.

    A sentence ends with its text, at a line feed, or after a word that ends in ``.``, ``!``
    or ``?``.  In a long sentence a part also ends after about every eighth word, picked by
    its hash: two long sentences that differ in one place have the same parts elsewhere.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    feeds = np.cumsum(data == 10)
    begins = np.ones(n, bool)
    begins[1:] = ((words.text[1:] != words.text[:-1]) | np.isin(data[words.end[:-1] - 1], [33, 46, 63])
                  | (feeds[words.start[1:]] > feeds[words.end[:-1] - 1]))
    sentence = np.cumsum(begins) - 1
    begins[1:] |= (np.bincount(sentence)[sentence[1:]] > PART_WORDS) & (words.hashes[:-1] % np.uint64(8) == 0)
    place = np.arange(n)
    since = place - np.maximum.accumulate(np.where(begins, place, 0))
    return np.flatnonzero(since % PART_WORDS == 0)


def sentence_runs(words: Words, starts: np.ndarray, min_sentences: int, min_words: int):
    """``first, last, hash`` of the runs of sentences to compare.

    From each sentence on, and up to each sentence, it is the shortest run inside the text
    with at least ``min_sentences`` sentences and ``min_words`` words.
    """
    n = len(starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.append(starts[1:], len(words.hashes))
    text, each = words.text[starts], np.arange(n)
    last = np.maximum(np.searchsorted(ends, starts + min_words), each + min_sentences - 1)
    first = np.minimum(np.searchsorted(starts, ends - min_words, side="right") - 1, each - min_sentences + 1)
    forward, backward = last < n, first >= 0
    forward[forward] = text[last[forward]] == text[forward]
    backward[backward] = text[first[backward]] == text[backward]
    runs = np.unique(np.concatenate([each[forward] * n + last[forward], first[backward] * n + each[backward]]))
    first, last = runs // n, runs % n
    # Hash of words i to j: differences of running sums, in which word k has the factor f^k.
    powers = np.cumprod(np.full(len(words.hashes), _FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(words.hashes), _INVERSE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers)])
    i, j = starts[first], ends[last]
    return first, last, mix((sums[j] - sums[i]) * inverse[i] + (j - i).astype(np.uint64))


def _runs(batches: Iterator[pa.RecordBatch], min_sentences: int, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last_row, data, offsets in text_chunks(batch.column(2)):
            words = split_words(data, offsets)
            starts = sentence_starts(words, data[offsets[0]:offsets[-1]])
            first, last, hashes = sentence_runs(words, starts, min_sentences, min_words)
            text = words.text[starts[first]]
            before = np.searchsorted(words.text[starts], np.arange(words.n_texts))[text]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, last_row - row).take(pa.array(text)),
                batch.column(1).slice(row, last_row - row).take(pa.array(text)),
                pa.array((first - before).astype(np.int32)), pa.array((last - before).astype(np.int32)),
                pa.array(hashes.view(np.int64)),
            ], ["doc_id", "row_key", "first", "last", "run"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, covered = batch.column(0), batch.column(1), batch.column(2)
        for row, last_row, data, offsets in text_chunks(texts):
            words = split_words(data, offsets)
            chunk = data[offsets[0]:offsets[-1]]
            starts = sentence_starts(words, chunk)
            bounds = np.searchsorted(words.text[starts], np.arange(words.n_texts + 1))
            edges = offsets - offsets[0]
            out, removed = [], []
            for i in range(words.n_texts):
                runs, a, b = covered[row + i].as_py() or [], bounds[i], bounds[i + 1]
                if not runs:
                    out.append(texts[row + i].as_py() or "")
                    removed.append(0)
                    continue
                gone = np.zeros(b - a + 1, np.int64)
                for run in runs:
                    gone[run["first"]] += 1
                    gone[run["last"] + 1] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                at = np.append(words.start[starts[a:b]], edges[i + 1])
                kept = [chunk[edges[i]:at[0]]] + [chunk[x:y] for x, y, g in zip(at[:-1], at[1:], gone) if not g]
                out.append(np.concatenate(kept).tobytes().decode())
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([
                ids.slice(row, last_row - row), pa.array(out, pa.string()),
                pa.array((bounds[1:] - bounds[:-1]).astype(np.int64)), pa.array(removed, pa.int64()),
            ], ["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeated_passages(documents: DataFrame, min_sentences: int = 3, min_words: int = 20) -> DataFrame:
    """``doc_id, text, n_sentences, n_removed``: every document without its repeated passages.

    A passage is a run of at least ``min_sentences`` sentences and ``min_words`` words that is
    found more than once, in one document or in several; letters A-Z match in either case.
    Its first occurrence, by ``doc_id`` and then by position, stays; the sentences of all
    others are cut out with the white space after them.  A document that only repeats others
    is returned with an empty text, as is one whose text is NULL.  A NULL ``doc_id`` comes
    first.  Rows that repeat both id and text count as one document, and other columns are
    ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    runs = staged(texts.mapInArrow(partial(_runs, min_sentences=min_sentences, min_words=min_words),
                                   "doc_id long, row_key long, first int, last int, run long"), "runs")
    repeated = staged(runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run"), "repeated")
    copies = staged(runs.join(repeated, "run"), "copies")
    place = F.struct("doc_id", "row_key", "first")
    earliest = staged(copies.groupBy("run").agg(F.min(place).alias("earliest")), "earliest")
    later = copies.join(earliest, "run").where(place != F.col("earliest"))
    covered = staged(later.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("covered")), "covered")
    return texts.join(covered, "row_key", "left").select("doc_id", "text", "covered").mapInArrow(
        _cut, "doc_id long, text string, n_sentences long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with later copies of shared passages cut out."""
    return remove_repeated_passages(text_table(spark, folder, "documents"))
