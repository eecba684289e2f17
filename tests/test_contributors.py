"""Best answerers, expertise, retention, code origins and comments before edits, against plain Python versions."""

import collections
import datetime
import os
import re

import numpy as np
import pytest

from qadump.analytics import blocks, contributors, timelines
from qadump.analytics.posts import split_tags
from qadump.operators.ordering import running_max
from qadump.tables import typed_table

SCALES = ["sf0.001", "odd"]
POSTS = ("Id long, PostTypeId long, ParentId long, OwnerUserId long, Score long, Tags string, "
         "CreationDate timestamp_ntz, Body string")


def day(n):
    return datetime.datetime(2020, 1, 1) + datetime.timedelta(days=n)


def tuples(frame):
    return [tuple(r) for r in frame.collect()]


def plain_answerers(posts, pairs, n=10):
    questions = {p.Id for p in posts if p.PostTypeId == 1}
    tags = collections.defaultdict(set)
    for post, tag in pairs:
        tags[post].add(tag)
    scores = {}
    for p in posts:
        if p.PostTypeId == 2 and p.OwnerUserId is not None and p.ParentId in questions:
            scores.setdefault((p.Id, p.ParentId, p.OwnerUserId), []).append(p.Score)
    earned = collections.defaultdict(list)
    for (_, question, user), found in scores.items():
        for tag in tags[question]:
            earned[tag, user].append(max((s for s in found if s is not None), default=0))
    out = set()
    for tag in {t for t, _ in earned}:
        best = sorted((-sum(s), user, len(s)) for (t, user), s in earned.items() if t == tag)
        out |= {(tag, i, user, -score, answers) for i, (score, user, answers) in enumerate(best[:n], 1)}
    return out


def check_answerers(posts):
    got = tuples(contributors.rank_answerers(posts))
    assert set(got) == plain_answerers(posts.collect(), tuples(split_tags(posts).select("PostId", "tag"))) and len(got) == len(set(got))
    return got


def plain_ranks(posts):
    askers = collections.defaultdict(set)
    for p in posts:
        if p.PostTypeId == 1 and p.OwnerUserId is not None:
            askers[p.Id].add(p.OwnerUserId)
    links = {(v, p.OwnerUserId, p.Id) for p in posts if p.PostTypeId == 2 and p.OwnerUserId is not None
             for v in askers[p.ParentId] if v != p.OwnerUserId}
    users = sorted({u for link in links for u in link[:2]})
    place = {u: i for i, u in enumerate(users)}
    n = len(users)
    weight = np.zeros((n, n))
    for v, u, _ in links:
        weight[place[u], place[v]] += 1
    given = weight.sum(axis=0)
    moves = np.where(given > 0, weight / np.where(given > 0, given, 1), 1 / max(n, 1))
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / max(n, 1)))))


def check_ranks(posts):
    got = dict(tuples(contributors.rank_experts(contributors.answer_links(posts))))
    expected = plain_ranks(posts.collect())
    assert got.keys() == expected.keys()
    assert all(abs(got[u] - r) <= 0.001 * r for u, r in expected.items())
    assert not got or abs(sum(got.values()) - 1) < 1e-9
    return got


def plain_cohorts(posts, comments):
    months = collections.defaultdict(set)
    for user, at in [(p.OwnerUserId, p.CreationDate) for p in posts] + [(c.UserId, c.CreationDate) for c in comments]:
        if user is not None and at is not None:
            months[user].add(at.date().replace(day=1))
    size = collections.Counter(min(m) for m in months.values())
    active = collections.Counter((min(ms), m) for ms in months.values() for m in ms)
    return {(cohort, month, n, size[cohort]) for (cohort, month), n in active.items()}


def plain_origins(posts):
    dates, holders = {}, collections.defaultdict(set)
    for p in posts:
        dates.setdefault(p.Id, []).append(p.CreationDate)
        for code in re.findall(r"<pre(?: [^>]*)?><code>(.*?)</code></pre>", p.Body or "", re.S):
            holders[re.sub(r"[ \t\r\n]", "", code)].add(p.Id)
    holders.pop("", None)
    at = {i: min((d for d in found if d), default=datetime.datetime.max) for i, found in dates.items()}
    return {(code, i, min(ids, key=lambda x: (at[x], x)), len(ids)) for code, ids in holders.items() for i in ids}


def plain_edits(history, comments):
    out = set()
    for h in history:
        if h.PostHistoryTypeId == 5 and h.CreationDate:
            at, found = max(((c.CreationDate, c.Id) for c in comments if c.PostId == h.PostId and c.CreationDate
                             and c.CreationDate < h.CreationDate), default=(None, None))
            out.add((h.PostId, h.Id, h.CreationDate, found, at, at and (h.CreationDate - at).total_seconds()))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_reports_of_a_dump(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    posts, comments, history = (typed_table(spark, folder, t).collect() for t in ("Posts", "Comments", "PostHistory"))
    pairs = tuples(split_tags(typed_table(spark, folder, "Posts")).select("PostId", "tag"))
    assert set(tuples(contributors.top_answerers_per_tag(spark, folder))) == plain_answerers(posts, pairs)
    expected = plain_ranks(posts)
    got = dict(tuples(contributors.expertise_rank(spark, folder)))
    assert got.keys() == expected.keys() and all(abs(got[u] - r) <= 0.001 * r for u, r in expected.items())
    for result, plain in [
        (contributors.contributor_retention(spark, folder), plain_cohorts(posts, comments)),
        (blocks.code_block_origins(spark, folder), plain_origins(posts)),
        (timelines.edits_after_comments(spark, folder), plain_edits(history, comments)),
    ]:
        rows = tuples(result)
        assert set(rows) == plain and len(rows) == len(plain)


def test_answerers_and_ranks_of_odd_posts(spark):
    rows = [(1, 1, None, 7, None, "<a><b><a>"), (2, 2, 1, 8, None, None), (2, 2, 1, 8, -3, None), (2, 2, 1, 8, -3, None),
            (3, 2, 1, -1, -3, None), (4, 2, 1, None, 9, None), (5, 2, 99, 8, 9, None), (6, 1, None, 8, 1, ""), (7, 2, 6, 8, 5, None),
            (8, 2, 6, 9, 5, None), (9, 1, None, 9, 5, "<b>"), (10, 2, 9, 7, None, None), (1, 1, None, 5, None, "<c>")]
    rows += [(100 + i, 2, 9, 50 + i, i // 2, None) for i in range(30)]
    posts = spark.createDataFrame([(*r, None, None) for r in rows], POSTS)
    got = check_answerers(posts)
    assert ("a", 1, -1, -3, 1) in got and sum(r[0] == "b" for r in got) == 10
    check_ranks(posts)
    assert check_answerers(posts.limit(0)) == [] and check_ranks(posts.limit(0)) == {}


def test_ranks_in_separate_networks(spark):
    """A chain, a circle and a user whom everyone answers, which nothing connects."""
    pairs = [(i, i + 1) for i in range(20)] + [(100 + i, 100 + (i + 1) % 5) for i in range(5)] + [(200, 201 + i) for i in range(40)]
    rows = [r for i, (asker, answerer) in enumerate(pairs) for r in (
        (2 * i, 1, None, asker, 0, None, None, None), (2 * i + 1, 2, 2 * i, answerer, 0, None, None, None))]
    assert len(check_ranks(spark.createDataFrame(rows, POSTS))) == 21 + 5 + 41


def test_cohorts_count_each_user_once(spark):
    posts = spark.createDataFrame([(1, day(0)), (1, day(0)), (1, day(40)), (2, day(45)), (None, day(1)), (3, None), (-1, day(3))],
                                  "OwnerUserId long, CreationDate timestamp_ntz")
    comments = spark.createDataFrame([(2, day(5)), (2, day(45)), (4, day(45))], "UserId long, CreationDate timestamp_ntz")
    got = tuples(contributors.follow_cohorts(posts, comments))
    assert set(got) == plain_cohorts(posts.collect(), comments.collect()) and len(got) == 3
    assert tuples(contributors.follow_cohorts(posts.limit(0), comments.limit(0))) == []


def test_origins_ignore_white_space(spark):
    def code(text):
        return f"<p>x</p><pre class=\"c\"><code>{text}</code></pre>"
    bodies = [(3, day(2), code("a = 1\n")), (2, day(2), code("\ta=1") + code("a =1")), (1, None, code("a=1")), (4, day(1), code("A=1")),
              (5, day(1), code(" \r\n") + code("")), (6, day(1), None), (7, day(1), "<pre><code>a=1"), (3, day(0), ""), (8, None, code("b"))]
    posts = spark.createDataFrame(bodies, "Id long, CreationDate timestamp_ntz, Body string")
    got = tuples(blocks.find_code_origins(posts))
    assert set(got) == plain_origins(posts.collect()) and ("a=1", 1, 3, 3) in got and len(got) == 5


def test_comment_at_the_time_of_an_edit_is_not_before_it(spark):
    history = spark.createDataFrame([(1, 5, 1, day(2)), (1, 5, 1, day(2)), (2, 5, 1, day(3)), (3, 5, 2, day(3)), (4, 2, 1, day(3)), (5, 5, 1, None)],
                                    "Id long, PostHistoryTypeId long, PostId long, CreationDate timestamp_ntz")
    comments = spark.createDataFrame([(9, 1, day(2)), (8, 1, day(2)), (7, 1, day(1)), (6, 1, None), (5, 2, day(4))],
                                     "Id long, PostId long, CreationDate timestamp_ntz")
    got = tuples(timelines.comments_before_edits(history, comments))
    assert set(got) == plain_edits(history.collect(), comments.collect()) and len(got) == 3


def test_running_max_of_a_group_in_many_pieces(spark):
    rows = [(k, i, (i * 7919) % 1000 if i % 3 else None) for k, n in ((1, 3000), (2, 1), (3, 40)) for i in range(n)]
    got = {(r.k, r.i): r.top for r in running_max(spark.createDataFrame(rows, "k long, i long, v long"), ["k"], ["i"], "v", "top").collect()}
    top = {}
    for k, i, v in rows:
        top[k] = max((x for x in (top.get(k), v) if x is not None), default=None)
        assert got[k, i] == top[k]
