"""Versions of posts and their blocks against plain Python versions of the same rules."""

import datetime
import os
import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from qadump.analytics import blocks, history, versions
from qadump.functions.html import split_blocks
from qadump.operators.ordering import number_in_groups
from qadump.tables import typed_table

HISTORY = "Id long, PostHistoryTypeId long, PostId long, CreationDate timestamp_ntz, Text string"


def day(n):
    return datetime.datetime(2020, 1, 1) + datetime.timedelta(days=n)


@pytest.mark.parametrize("partitions", [1, 7])
def test_groups_that_cross_partitions_are_numbered_throughout(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randrange(50)) for i in range(2000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = number_in_groups(spark.createDataFrame(rows, "k long, id long, at long"), ["k"], ["at", "id"], "n",
                               previous={"p": "id"}, following={"f": "id"}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    expected = []
    for _, group in groupby(sorted(rows, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        group = list(group)
        ids = [None, *[r[1] for r in group], None]
        expected += [(*r, i + 1, ids[i], ids[i + 2]) for i, r in enumerate(group)]
    assert sorted(map(tuple, got), key=lambda r: r[:4]) == sorted(expected, key=lambda r: r[:4])


def plain_versions(rows):
    out = []
    parts = {1: "title", 2: "body", 0: "tags"}
    seen = {(r.PostId, parts[r.PostHistoryTypeId % 3], r.CreationDate, r.Id, r.PostHistoryTypeId) for r in rows
            if r.PostHistoryTypeId in range(1, 10) and r.CreationDate}
    for (post, part), group in groupby(sorted(seen), key=lambda v: v[:2]):
        group = list(group)
        ids = [None, *[v[3] for v in group], None]
        out += [(post, part, i + 1, v[3], v[4], v[2], ids[i], ids[i + 2]) for i, v in enumerate(group)]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_version_history(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = typed_table(spark, folder, "PostHistory").collect()
    got = versions.post_version_history(spark, folder).collect()
    assert sorted(map(tuple, got), key=lambda v: v[:3]) == plain_versions(rows)
    latest = {r.PostId: r.Id for r in got if r.part == "body" and r.next_id is None}
    assert latest == {r.PostId: r.Id for r in history.latest_body_revision(spark, folder).collect()}


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_subsequence_of_random_rows():
    rng = np.random.default_rng(3)
    for _ in range(400):
        a, b = (rng.integers(0, rng.integers(1, 9), rng.integers(0, 30)) for _ in range(2))
        assert versions.common_subsequence(a, b) == longest_common(a.tolist(), b.tolist())
    long = np.arange(200_000)
    assert versions.common_subsequence(long, np.concatenate([long[:100], long[90:], long[:5]])) == 200_000


def plain_bodies(rows):
    """``post: [(Id, CreationDate, Text)]`` in the order of versions."""
    seen = {(r.PostId, r.CreationDate, r.Id, r.Text is not None, r.Text or "") for r in rows
            if r.PostHistoryTypeId in (2, 5, 8) and r.CreationDate}
    return {post: [(v[2], v[1], v[4] if v[3] else None) for v in group]
            for post, group in groupby(sorted(seen), key=lambda v: v[0])}


def check_diff(frame):
    expected = []
    for post, bodies in plain_bodies(frame.collect()).items():
        old = []
        for i, (row_id, at, text) in enumerate(bodies):
            new = [] if text is None else text.split("\n")
            kept = longest_common(old, new)
            expected.append((post, i + 1, row_id, at, len(new), len(new) - kept, len(old) - kept))
            old = new
    assert sorted(map(tuple, versions.version_diff(frame).collect())) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_version_diff(spark, data_dir, scale):
    check_diff(typed_table(spark, os.path.join(data_dir, scale), "PostHistory"))


def test_version_diff_of_odd_rows(spark):
    rows = [(1, 2, 7, day(0), "a\nb\n\nc"), (1, 2, 7, day(0), "a\nb\n\nc"), (2, 5, 7, day(1), "b\na\n\nC\nc "), (2, 5, 7, day(1), None),
            (2, 5, 7, day(1), ""), (2, 5, 7, day(1), "é"), (2, 5, 7, day(1), "z"), (3, 8, 7, None, "x"), (4, 4, 7, day(2), "title"),
            (5, 8, 8, day(2), None), (6, 5, 8, day(1), "one")]
    check_diff(spark.createDataFrame(rows, HISTORY))
    assert versions.version_diff(spark.createDataFrame([], HISTORY)).count() == 0


def plain_blocks(body):
    out, at, text = [], 0, 0
    while True:
        start = re.compile(r"<pre(?: [^>]*)?><code>").search(body, at)
        end = body.find("</code></pre>", start.end()) if start else -1
        if end < 0:
            break
        out += [("text", body[text:start.start()]), ("code", body[start.end():end])]
        at = text = end + len("</code></pre>")
    out.append(("text", body[text:]))
    return [b for b in out if b[0] == "code" or b[1].strip(" \t\r\n")]


BODIES = ["", " ", "plain", "<pre><code></code></pre>", "a<pre><code>x</code></pre>\n<pre class='k'><code> y\n</code></pre>b",
          "<pre><code>never closed", "a<pre><code>x</code></pre>b<pre><code>open", "<PRE><code>x</code></pre>", "<pre> <code>x</code></pre>",
          "<pre><code>a<pre><code>b</code></pre>c</code></pre>d", "</code></pre>x<pre a><code>&lt;$1\\</code></pre>", " <pre><code> </code></pre>",
          "<pre <pre><code>z</code></pre>", "<prefix><code>x</code></pre>", "<pre><code>" * 20_000 + "x"]


def test_blocks_of_bodies(spark):
    rows = [(i, b) for i, b in enumerate(BODIES)] + [(4, BODIES[4]), (100, None), (2, "another body")]
    got = blocks.body_blocks(spark.createDataFrame(rows, "Id long, Body string")).collect()
    expected = [(i, p + 1, *block) for i, b in {r for r in rows if r[1] is not None} for p, block in enumerate(plain_blocks(b))]
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_post_body_blocks(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    posts = {(r.Id, r.Body) for r in typed_table(spark, folder, "Posts").select("Id", "Body").collect() if r.Body}
    expected = [(i, p + 1, *block) for i, b in posts for p, block in enumerate(plain_blocks(b))]
    assert sorted(map(tuple, blocks.post_body_blocks(spark, folder).collect())) == sorted(expected)


def code(text):
    return f"<pre><code>{text}</code></pre>"


def lineage(spark, *bodies):
    rows = [(i + 1, 2 if i == 0 else 5, 7, day(i), b) for i, b in enumerate(bodies)]
    got = blocks.block_lineage(spark.createDataFrame(rows, HISTORY)).where("version > 1").collect()
    return sorted(((r.version, r.position, r.kind, r.change, r.from_position) for r in got), key=lambda r: (r[0], r[1] or 99, r[4]))


def test_lineage_of_moved_edited_split_and_deleted_blocks(spark):
    one, two, three = "the first block of code", "another piece with other words", "def f(x): return x + 1"
    assert lineage(spark, code(one) + code(two), code(two) + code(three) + code(one)) == [
        (2, 1, "code", "moved", 2), (2, 2, "code", "new", None), (2, 3, "code", "moved", 1)]
    # A block before them changes the place of the others, not their order.
    assert lineage(spark, code(one) + code(two), code(three) + code(one) + code(two)) == [
        (2, 1, "code", "new", None), (2, 2, "code", "same", 1), (2, 3, "code", "same", 2)]
    assert lineage(spark, "Some text here." + code(one), "Some text here, more." + code(one + " is longer")) == [
        (2, 1, "text", "edited", 1), (2, 2, "code", "edited", 2)]
    assert lineage(spark, code(one + "\n" + two), code(one) + code(two)) == [
        (2, 1, "code", "edited", 1), (2, 2, "code", "split", 1)]
    assert lineage(spark, code(one) + code(two), code(two), None, code(two)) == [
        (2, 1, "code", "same", 2), (2, None, "code", "deleted", 1), (3, None, "code", "deleted", 1), (4, 1, "code", "new", None)]
    # The same words as text and as code are no edit, and equal blocks are linked in order.
    assert lineage(spark, code(one), one) == [(2, 1, "text", "new", None), (2, None, "code", "deleted", 1)]
    assert lineage(spark, code(one) * 2, code(one) * 3) == [
        (2, 1, "code", "same", 1), (2, 2, "code", "same", 2), (2, 3, "code", "new", None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lineage_covers_every_block_once(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = blocks.post_block_lineage(spark, folder).collect()
    bodies = plain_bodies(typed_table(spark, folder, "PostHistory").collect())
    expected = {(post, i + 1, p + 1, b[0]) for post, v in bodies.items() for i, (_, _, text) in enumerate(v)
                for p, b in enumerate(plain_blocks(text or ""))}
    placed = [r for r in got if r.position is not None]
    assert len(placed) == len(expected) and {(r.PostId, r.version, r.position, r.kind) for r in placed} == expected
    # Every earlier block of a version with a successor goes on, or is deleted.
    gone = {(r.PostId, r.version - 1, r.from_position) for r in got if r.from_position}
    assert gone == {e[:3] for e in expected if e[1] < len(bodies[e[0]])}
    assert all(r.change == "first" for r in placed if r.version == 1)


def test_unclosed_starts_take_linear_time(spark):
    body = "<pre><code>" * 300_000
    assert spark.range(1).select(F.size(split_blocks(F.lit(body)))).first()[0] == 1
