"""The best documents for each query text, found through bit-sliced Bloom signatures.

Documents are held in groups.  A group has one bitmap per bit of its Bloom filters, with a bit
for each document, so that one look at a few bitmaps tells which documents of the group may
hold a term.  Filters never miss a term, so the sum of the terms' weights over such bitmaps is
an upper bound of each document's score.  Only documents whose bound reaches the score that is
needed for a place in the result are read again and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qadump.llm.shingles import mix, split_words, text_chunks
from qadump.llm.tables import text_table
from qadump.operators.staging import staged, totals

#: A term goes into the filter once for each of these numbers of occurrences that it reaches.
LEVELS = (1, 2, 3, 5, 9)
#: Bitmaps that each key sets, and bits of filter for each key: about 1 in 1,000 is found by mistake.
HASHES, BITS_PER_KEY = 4, 16
#: Keys and documents in one group of documents of like length, at most (the last document may exceed it).
GROUP_KEYS, GROUP_DOCUMENTS = 1 << 20, 4096
#: Documents whose bounds are computed at once.
SLICE = 512
#: Distinct terms of queries that are searched for in one pass over the signatures.
BLOCK_TERMS = 20_000

_IS_BREAK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_INDEX_SCHEMA = ("row_keys array<long>, n_terms array<long>, terms array<long>, document_counts array<long>, "
                 "n_bits long, slices binary")


def term_counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``first row, last row + 1, text, term, count``: the distinct terms of each text, in order of text.

    A term is a longest run of ASCII letters, digits and all other characters beyond ASCII.
    """
    for row, last, data, offsets in text_chunks(column):
        words = split_words(data, offsets, breaks=_IS_BREAK)
        order = np.lexsort((words.hashes, words.text))
        text, term = words.text[order], words.hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
        first = np.flatnonzero(new)
        yield row, last, text[first], term[first], np.diff(np.append(first, len(text)))


def _level_keys(terms: np.ndarray, level: int) -> np.ndarray:
    return mix(terms + np.uint64(level))


def _filter_bits(keys: np.ndarray, n_bits: int) -> np.ndarray:
    """The bitmaps that belong to each key, one row per hash function."""
    return np.stack([mix(keys ^ np.uint64(i << 32)) % np.uint64(n_bits) for i in range(HASHES)]).astype(np.int64)


class _Group:
    """Documents of like length that wait for their signatures."""

    def __init__(self):
        self.row_keys, self.n_terms, self.terms, self.keys, self.held = [], [], [], [], 0

    def add(self, row_key: int, n_terms: int, terms: np.ndarray, keys: np.ndarray) -> None:
        self.row_keys.append(row_key)
        self.n_terms.append(n_terms)
        self.terms.append(terms)
        self.keys.append(keys)
        self.held += len(keys)

    def is_full(self) -> bool:
        return self.held >= GROUP_KEYS or len(self.row_keys) >= GROUP_DOCUMENTS

    def signatures(self) -> dict:
        n_bits = min(BITS_PER_KEY * max(map(len, self.keys)), BITS_PER_KEY * GROUP_KEYS)
        n_bytes = -(-len(self.keys) // 8)
        slices = np.zeros(n_bits * n_bytes, np.uint8)
        document = np.repeat(np.arange(len(self.keys)), list(map(len, self.keys)))
        for bitmap in _filter_bits(np.concatenate(self.keys), n_bits):
            # Documents that share a byte are set one after the other, so none is lost.
            for bit in range(8):
                mine = document % 8 == bit
                slices[bitmap[mine] * n_bytes + document[mine] // 8] |= np.uint8(128 >> bit)
        terms, counts = np.unique(np.concatenate(self.terms), return_counts=True)
        return {"row_keys": self.row_keys, "n_terms": self.n_terms, "terms": terms.view(np.int64),
                "document_counts": counts, "n_bits": n_bits, "slices": slices.tobytes()}


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*((name, pa.list_(pa.int64())) for name in ("row_keys", "n_terms", "terms", "document_counts")),
                        ("n_bits", pa.int64()), ("slices", pa.binary())])
    groups: dict[int, _Group] = {}
    for batch in batches:
        for row, last, text, term, count in term_counts(batch.column(1)):
            levels = [count >= least for least in LEVELS]
            keys = np.concatenate([_level_keys(term[at], i) for i, at in enumerate(levels)])
            order = np.argsort(np.concatenate([text[at] for at in levels]), kind="stable")
            keys = keys[order]
            n_keys = np.bincount(text, sum(levels), last - row).astype(np.int64)
            n_terms = np.bincount(text, count, last - row).astype(np.int64)
            ends, key_ends = np.searchsorted(text, np.arange(last - row + 1)), np.append(0, np.cumsum(n_keys))
            for i in np.flatnonzero(n_terms):
                kind = int(n_keys[i]).bit_length()
                group = groups.setdefault(kind, _Group())
                group.add(batch.column(0)[row + int(i)].as_py(), int(n_terms[i]), term[ends[i]:ends[i + 1]],
                          keys[key_ends[i]:key_ends[i + 1]])
                if group.is_full():
                    yield pa.RecordBatch.from_pylist([groups.pop(kind).signatures()], schema=schema)
    for group in groups.values():
        yield pa.RecordBatch.from_pylist([group.signatures()], schema=schema)


def _row_key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def sign_documents(documents: DataFrame) -> DataFrame:
    """The signatures of ``documents``, one row per group; to be written once and searched often.

    Texts without a term, NULL or empty ones among them, are in no group.  Other columns than
    ``doc_id`` and ``text`` are ignored.
    """
    return documents.select(_row_key().alias("row_key"), "text").mapInArrow(_sign, _INDEX_SCHEMA)


@dataclass
class Queries:
    """A block of query texts as numbers of terms, with what the corpus says of these terms."""

    item_ids: list[int]
    terms: np.ndarray
    #: For each item, its distinct terms as places in ``terms``, and how often it has each.
    places: list[np.ndarray]
    repeats: list[np.ndarray]
    weights: np.ndarray
    documents: int
    total_terms: int

    def length_factor(self, n_terms: int) -> int:
        """How much a document of this length must repeat a term, in percent of the usual."""
        return 100 - 25 + 25 * n_terms * self.documents // self.total_terms


def _query_terms(benchmark: DataFrame) -> DataFrame:
    """``item_id, term, n`` of all items; rows that repeat an ``item_id`` are taken together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, text, term, n in term_counts(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text + row)), pa.array(term.view(np.int64)),
                                                  pa.array(n)], ["item_id", "term", "n"])

    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    return items.mapInArrow(count, "item_id long, term long, n long").groupBy("item_id", "term").agg(F.sum("n").alias("n"))


def _prepare(block: DataFrame, index: DataFrame, documents: int, total_terms: int) -> Queries:
    """One block of items on the driver, with the number of documents that hold each of its terms."""
    rows = block.orderBy("item_id", "term").toArrow()
    item, term, n = (rows.column(c).to_numpy() for c in ("item_id", "term", "n"))
    terms = np.unique(term.view(np.uint64))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = batch.column(0).flatten(), batch.column(1).flatten()
            wanted = np.isin(found.to_numpy().view(np.uint64), terms)
            yield pa.RecordBatch.from_arrays([found.filter(pa.array(wanted)), counts.filter(pa.array(wanted))], ["term", "n"])

    counted = index.select("terms", "document_counts").mapInArrow(held, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(terms), np.int64)
    frequency[np.searchsorted(terms, counted.column(0).to_numpy().view(np.uint64))] = counted.column(1).to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    ids, first = np.unique(item, return_index=True)
    places = np.split(np.searchsorted(terms, term.view(np.uint64)), first[1:])
    return Queries(ids.tolist(), terms, places, np.split(n, first[1:]), weights, documents, total_terms)


def _bounds(row: dict, queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Upper bounds of all items' scores, for one slice of a group's documents after the other."""
    n_documents = len(row["row_keys"])
    slices = np.frombuffer(row["slices"], np.uint8).reshape(row["n_bits"], -1)
    row_keys, n_terms = np.array(row["row_keys"]), np.array(row["n_terms"])
    factor = np.array([queries.length_factor(int(n)) for n in row["n_terms"]], float)
    bitmaps = [_filter_bits(_level_keys(queries.terms, level), row["n_bits"]) for level in range(len(LEVELS))]
    for start in range(0, n_documents, SLICE):
        part = slice(start, min(start + SLICE, n_documents))
        n = part.stop - start
        bounds, known = np.zeros((len(queries.item_ids), n)), np.zeros(n)
        for level, at in enumerate(bitmaps):
            found = slices[at[0], start // 8:-(-part.stop // 8)]
            for i in range(1, HASHES):
                found = found & slices[at[i], start // 8:-(-part.stop // 8)]
            some = np.flatnonzero(found.any(axis=1))
            if not len(some):
                break
            # A document that reaches this level may have as many occurrences as end it.
            most = LEVELS[level + 1] - 1.0 if level + 1 < len(LEVELS) else n_terms[part].astype(float)
            value = 1e9 * most / (1000 * most + 12 * factor[part])
            row_of = np.full(len(queries.terms), len(some))
            row_of[some] = np.arange(len(some))
            present = np.zeros((len(some) + 1, n))
            present[:-1] = np.unpackbits(found[some], axis=1, count=n) * queries.weights[some, None]
            gain = value - known
            for i, (places, repeats) in enumerate(zip(queries.places, queries.repeats)):
                rows = row_of[places]
                bounds[i] += (repeats @ present[rows]) * gain
            known = value
        # A little is added for what the additions may have lost by rounding.
        yield row_keys[part], bounds * (1 + 1e-9)


def _best_bounds(queries: Queries, top: int):
    """For each item, the documents of each group with the highest bounds."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = list(_bounds(row, queries))
                keys, bounds = np.concatenate([k for k, _ in parts]), np.concatenate([b for _, b in parts], axis=1)
                picked = np.argsort(-bounds, axis=1, kind="stable")[:, :top]
                item = np.repeat(np.arange(len(bounds)), picked.shape[1])
                yield _candidates(item, keys[picked.ravel()], bounds[item, picked.ravel()], queries)
    return find


def _all_above(queries: Queries, needed: np.ndarray):
    """For each item, all documents whose bound reaches the score that is needed."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for keys, bounds in _bounds(row, queries):
                    item, at = np.nonzero(bounds >= needed[:, None])
                    yield _candidates(item, keys[at], bounds[item, at], queries)
    return find


_CANDIDATES = "item_id long, row_key long, bound double"


def _candidates(item: np.ndarray, keys: np.ndarray, bounds: np.ndarray, queries: Queries) -> pa.RecordBatch:
    some = bounds > 0
    return pa.RecordBatch.from_arrays([pa.array(np.array(queries.item_ids, np.int64)[item[some]]), pa.array(keys[some]),
                                       pa.array(bounds[some])], ["item_id", "row_key", "bound"])


def _score(documents: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """``item_id, doc_id, score`` above 0 of the candidate pairs, computed from the whole texts."""
    number = {item: i for i, item in enumerate(queries.item_ids)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, last, text, term, count in term_counts(batch.column(1)):
                ends = np.searchsorted(text, np.arange(last - row + 1))
                for i in range(last - row):
                    mine = slice(ends[i], ends[i + 1])
                    factor = queries.length_factor(int(count[mine].sum()))
                    at = np.searchsorted(queries.terms, term[mine])
                    known = at < len(queries.terms)
                    known[known] = queries.terms[at[known]] == term[mine][known]
                    times = count[mine][known].astype(np.int64)
                    values = dict(zip(at[known].tolist(), (1_000_000_000 * times // (1000 * times + 12 * factor)).tolist()))
                    for item in batch.column(2)[row + i].as_py():
                        n = number[item]
                        total = sum(int(r) * int(queries.weights[p]) * values[p]
                                    for p, r in zip(queries.places[n].tolist(), queries.repeats[n]) if p in values)
                        out.append((item, batch.column(0)[row + i].as_py(), total))
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    wanted = staged(candidates.groupBy("row_key").agg(F.collect_set("item_id").alias("items")), "candidates")
    rows = documents.select(F.col("doc_id").cast("long"), "text", _row_key().alias("row_key"))
    texts = rows.join(wanted, "row_key").select("doc_id", "text", "items")
    return texts.mapInArrow(score, "item_id long, doc_id long, score long").where("score > 0")


def _first(scored: DataFrame, order: list, top: int) -> DataFrame:
    """The first ``top`` rows of each item, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top)


def search_documents(documents: DataFrame, index: DataFrame, benchmark: DataFrame, top: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest score for each item.

    ``index`` has the signatures of the same ``documents``.  A term counts the more, the fewer
    documents hold it, the more often it occurs and the shorter the document is (BM25 in whole
    numbers).  Equal scores are ranked by ``doc_id``, NULL first; items without a term or
    without a document that shares one have no rows.  Rows of ``documents`` that repeat others
    are ranked one by one.
    """
    size = totals(index, n=F.sum(F.size("row_keys")), terms=F.sum(F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b)))
    items = staged(_query_terms(benchmark), "items")
    empty = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if not size.n:
        return empty
    blocks = math.ceil(totals(items, n=F.count(F.lit(1))).n / BLOCK_TERMS)
    found = empty
    for block in range(blocks):
        queries = _prepare(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), index, size.n, size.terms)
        if not queries.item_ids:
            continue
        likely = _first(index.mapInArrow(_best_bounds(queries, top), _CANDIDATES), [F.desc("bound"), "row_key"], top)
        # The scores of any `top` documents show what a place in the result takes at least.
        scored = _first(_score(documents, likely, queries), [F.desc("score")], top)
        least = {r.item_id: r.score for r in scored.where(F.col("rank") == top).select("item_id", "score").collect()}
        needed = np.array([least.get(item, 1) for item in queries.item_ids], float)
        candidates = index.mapInArrow(_all_above(queries, needed), _CANDIDATES)
        best = _first(_score(documents, candidates, queries), [F.desc("score"), "doc_id"], top)
        found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best of all documents for each benchmark item."""
    documents = text_table(spark, folder, "documents")
    return search_documents(documents, staged(sign_documents(documents), "signatures"), text_table(spark, folder, "benchmark"))
