"""Ranked search and spelling variants against plain versions that compare everything."""

import collections
import math
import os
import random
import re

import pytest

from qadump.llm import ranked_search, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return collections.Counter(TERM.findall((text or "").translate(LOWER)))


def plain_search(rows, items, top):
    """All scores of all documents, in the order of the result."""
    counts = [(doc_id, terms(text)) for doc_id, text in rows]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    frequency = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            factor = 75 + 25 * sum(c.values()) * n // total
            score = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * factor)) for t, r in terms(text).items() if t in c)
            if score:
                scores.append((-score, doc_id))
        out += [(item, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents with frequent and rare terms, copies, and odd rows."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(300)], k=rng.randint(1, 400)))) for i in range(500)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]
    return rows + [(2000, None), (2001, ""), (2002, " .,- "), (2003, "Übung übung ÜBUNG"), (2004, "w1," * 5000)]


@pytest.mark.parametrize("top,group_documents", [(20, 4096), (3, 16)])
def test_search_finds_what_scoring_all_documents_finds(spark, corpus, monkeypatch, top, group_documents):
    monkeypatch.setattr(ranked_search, "GROUP_DOCUMENTS", group_documents)
    items = [(1, "W0 w5 w250 w250"), (2, "w299"), (3, "nothing here"), (4, None), (5, "Übung"), (6, corpus[7][1]), (7, "...")]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in corpus], "doc_id long, text string, score string").repartition(3)
    index = ranked_search.sign_documents(frame)
    benchmark = spark.createDataFrame(items + [items[0], (None, "w1")], "item_id long, text string")
    got = ranked_search.search_documents(frame, index, benchmark, top)
    assert sorted(map(tuple, got.collect())) == plain_search(corpus, items, top)


def test_search_in_blocks_of_items(spark, corpus, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 5)
    items = [(i, f"w{i} w{2 * i} w{3 * i}") for i in range(6)]
    frame = spark.createDataFrame(corpus[:60], "doc_id long, text string")
    got = ranked_search.search_documents(frame, ranked_search.sign_documents(frame),
                                         spark.createDataFrame(items, "item_id long, text string"), 5)
    assert sorted(map(tuple, got.collect())) == plain_search(corpus[:60], items, 5)


def test_search_without_documents_or_items(spark, corpus):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_search.search_documents(nothing, ranked_search.sign_documents(nothing), items).count() == 0
    some = spark.createDataFrame(corpus[:3], "doc_id long, text string")
    assert ranked_search.search_documents(some, ranked_search.sign_documents(some), items.limit(0)).count() == 0


def test_ranked_documents_of_a_folder(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows, items = (list(map(tuple, spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()))
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, ranked_search.ranked_documents(spark, folder).collect())) == plain_search(rows, items, 20)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_all_pairs_of_words(spark):
    rng = random.Random(2)
    # Made-up words over a few letters, so that many are near each other.
    counts = {"".join(rng.choices("aeoßéty", k=rng.randint(3, 6))): int(5 ** rng.uniform(0, 7)) for _ in range(800)}
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == {
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(root(w) != form[w] for w in form)


def test_words_of_documents(spark):
    rows = [(1, "Straße STRASSE Ägypten-Reise", "clash"), (2, None, None), (None, "Reisen reisen", None), (3, "", None)]
    words = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert sorted(r.word for r in words.collect()) == ["reisen", "reisen", "strasse", "straße", "Ägypten"]
    assert [tuple(r) for r in spelling.count_words(words, least_count=2).collect()] == [("reisen", 2)]
    assert spelling.group_variants(spelling.count_words(words.limit(0))).count() == 0


def test_spelling_variants_of_a_folder(spark, data_dir):
    got = spelling.spelling_variants(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert got and all(len(r.word) >= 6 and r.n >= 5 for r in got)
