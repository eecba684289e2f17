"""Reports against brute-force Python computations over the same typed rows."""

import collections
import re

import pytest

from conftest import lines_frame
from qadump.analytics import history, links, posts, profile, releases, users, votes
from qadump.operators.validate import check_lines, typed_rows
from qadump.schemas import POST_LINKS, VOTE_TYPES
from qadump.tables import typed_table


@pytest.fixture(scope="module")
def rows(spark, tiny):
    names = ["Votes", "Posts", "Comments", "Badges", "Users", "PostHistory", "PostLinks", "Tags"]
    return {t: [r.asDict() for r in typed_table(spark, tiny, t).collect()] for t in names}


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_votes_by_type(spark, tiny, rows):
    labels = dict(VOTE_TYPES)
    counts = collections.Counter(r["VoteTypeId"] for r in rows["Votes"])
    expected = sorted((k, labels.get(k), n) for k, n in counts.items())
    got = sorted(votes.votes_by_type(spark, tiny).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == sorted(expected, key=lambda r: (r[0] is None, r[0] or 0))
    assert sum(n for _, _, n in expected) == len(rows["Votes"])


def test_votes_per_post_and_bounties(spark, tiny, rows):
    per = collections.defaultdict(lambda: [0, 0, 0])
    bounty = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows["Votes"]:
        if r["PostId"] is not None:
            per[r["PostId"]][0] += r["VoteTypeId"] == 2
            per[r["PostId"]][1] += r["VoteTypeId"] == 3
            per[r["PostId"]][2] += 1
        if r["VoteTypeId"] in (8, 9) and r["BountyAmount"] is not None:
            b = bounty[r["PostId"]]
            b[0 if r["VoteTypeId"] == 8 else 1] += r["BountyAmount"]
            b[2] += r["VoteTypeId"] == 8
    assert as_set(votes.votes_per_post_by_type(spark, tiny)) == sorted((k, *v) for k, v in per.items())
    assert as_set(votes.bounty_totals_per_post(spark, tiny)) == sorted((k, *v) for k, v in bounty.items())


def test_monthly_and_dedup(spark, tiny, rows):
    months = collections.Counter(
        ((r["CreationDate"].date().replace(day=1) if r["CreationDate"] else None), r["VoteTypeId"])
        for r in rows["Votes"])
    got = {(r.month, r.VoteTypeId): r.votes for r in votes.monthly_vote_counts(spark, tiny).collect()}
    assert got == dict(months)
    distinct = {tuple(r.values()) for r in rows["Votes"]}
    assert len(votes.deduplicate_votes(spark, tiny).collect()) == len(distinct)


def test_heavy_hitters(spark, tiny, rows):
    counts = collections.Counter(r["PostId"] for r in rows["Votes"])
    n = len(rows["Votes"])
    got = {r.PostId: r.votes for r in votes.approx_top_voted_posts(spark, tiny).collect()}
    for post, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[post] - c) <= 0.01 * c
        if c < 0.005 * n:
            assert post not in got


def test_post_consistency_checks(spark, tiny, rows):
    p = rows["Posts"]
    answers = collections.defaultdict(set)
    for r in p:
        if r["PostTypeId"] == 2 and r["ParentId"] is not None:
            answers[r["ParentId"]].add(r["Id"])
    expected = {(r["Id"], r["AnswerCount"], len(answers[r["Id"]])) for r in p
                if r["PostTypeId"] == 1 and (r["AnswerCount"] or 0) != len(answers[r["Id"]])}
    assert set(map(tuple, posts.answer_count_mismatch(spark, tiny).collect())) == expected
    comments = collections.defaultdict(set)
    for r in rows["Comments"]:
        comments[r["PostId"]].add(r["Id"])
    expected = {(r["Id"], r["CommentCount"], len(comments[r["Id"]])) for r in p
                if (r["CommentCount"] or 0) != len(comments[r["Id"]])}
    assert set(map(tuple, posts.comment_count_mismatch(spark, tiny).collect())) == expected


def test_accepted_answer_integrity(spark, tiny, rows):
    p = rows["Posts"]
    by_id = collections.defaultdict(list)
    for r in p:
        by_id[r["Id"]].append(r)
    expected = set()
    for q in {(r["Id"], r["AcceptedAnswerId"]) for r in p if r["PostTypeId"] == 1 and r["AcceptedAnswerId"] is not None}:
        targets = by_id.get(q[1], [])
        if not targets:
            expected.add((*q, "missing"))
        elif not any(t["PostTypeId"] == 2 for t in targets):
            expected.add((*q, "not_answer"))
        elif not any(t["PostTypeId"] == 2 and t["ParentId"] == q[0] for t in targets):
            expected.add((*q, "other_question"))
    assert set(map(tuple, posts.accepted_answer_integrity(spark, tiny).collect())) == expected


def test_tags(spark, tiny, rows):
    usage = collections.defaultdict(dict)
    for r in rows["Posts"]:
        for tag in re.findall(r"<([^>]*)>", r["Tags"] or ""):
            if tag:
                first = usage[tag].get(r["Id"], "unset")
                dates = [d for d in (first, r["CreationDate"]) if d not in ("unset", None)]
                usage[tag][r["Id"]] = min(dates) if dates else None
    expected = {}
    for tag, per_post in usage.items():
        dates = [d for d in per_post.values() if d is not None]
        expected[tag] = (len(per_post), min(dates) if dates else None)
    got = {r.tag: (r.posts, r.first_used) for r in posts.tag_usage_counts(spark, tiny).collect()}
    assert got == expected
    pairs = {(pid, tag) for tag, per_post in usage.items() for pid in per_post}
    assert set(map(tuple, posts.post_tag_pairs(spark, tiny).collect())) == pairs
    stored = {(r["Id"], r["TagName"], r["Count"]) for r in rows["Tags"]}
    mism = {(i, n, c, len(usage.get(n, {}))) for i, n, c in stored if (c or 0) != len(usage.get(n, {}))}
    assert set(map(tuple, posts.tag_count_mismatch(spark, tiny).collect())) == mism


def test_time_to_first_answer(spark, tiny, rows):
    asked, first = {}, {}
    for r in rows["Posts"]:
        if r["CreationDate"] is None:
            continue
        if r["PostTypeId"] == 1:
            asked[r["Id"]] = min(asked.get(r["Id"], r["CreationDate"]), r["CreationDate"])
        if r["PostTypeId"] == 2 and r["ParentId"] is not None:
            first[r["ParentId"]] = min(first.get(r["ParentId"], r["CreationDate"]), r["CreationDate"])
    got = {r.Id: r.seconds for r in posts.time_to_first_answer(spark, tiny).collect()}
    expected = {q: (first[q] - asked[q]).total_seconds() for q in asked if q in first}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_latest_body_and_revisions(spark, tiny, rows):
    best = {}
    for r in rows["PostHistory"]:
        if r["PostHistoryTypeId"] in (2, 5, 8) and r["CreationDate"] is not None:
            key = (r["CreationDate"], r["Id"], (r["Text"] is not None, r["Text"] or ""))
            if r["PostId"] not in best or key > best[r["PostId"]][0]:
                best[r["PostId"]] = (key, (r["PostId"], r["Id"], r["CreationDate"], r["Text"]))
    assert set(map(tuple, history.latest_body_revision(spark, tiny).collect())) == {v for _, v in best.values()}
    events = collections.Counter(r["PostId"] for r in rows["PostHistory"])
    got = {r.PostId: r.events for r in history.post_revision_counts(spark, tiny).collect()}
    assert got == dict(events)


def test_user_reports(spark, tiny, rows):
    ids = {r["Id"] for r in rows["Users"]}
    got = {r.UserId: tuple(r)[1:] for r in users.user_activity_summary(spark, tiny).collect()}
    assert set(got) == ids
    for uid in list(ids)[:50]:
        assert got[uid] == (
            sum(r["OwnerUserId"] == uid for r in rows["Posts"]),
            sum(r["UserId"] == uid for r in rows["Comments"]),
            sum(r["UserId"] == uid for r in rows["Badges"]),
            sum(r["UserId"] == uid for r in rows["Votes"]))
    pairs = {}
    for r in rows["Users"]:
        k = (r["Id"], r["Reputation"])
        if r["DisplayName"] is not None:
            pairs[k] = max(pairs.get(k) or r["DisplayName"], r["DisplayName"])
        else:
            pairs.setdefault(k, None)
    order = sorted(pairs, key=lambda k: (-k[1], k[0]))[:100]
    top = users.top_users_by_reputation(spark, tiny).orderBy("rank").collect()
    assert [(r.rank, r.Id, r.Reputation, r.DisplayName) for r in top] == [
        (i + 1, k[0], k[1], pairs[k]) for i, k in enumerate(order)]


def test_most_linked(spark, tiny, rows):
    inbound = collections.Counter(r["RelatedPostId"] for r in rows["PostLinks"] if r["RelatedPostId"] is not None)
    order = sorted(inbound, key=lambda k: (-inbound[k], k))[:100]
    got = links.most_linked_posts(spark, tiny).orderBy("rank").collect()
    assert [(r.rank, r.PostId, r.inbound) for r in got] == [(i + 1, k, inbound[k]) for i, k in enumerate(order)]


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in vertices}
    size = collections.Counter(comp.values())
    return {v: (c, size[c]) for v, c in comp.items()}


def test_components_match_union_find(spark, tiny, rows):
    vertices = {r[c] for r in rows["PostLinks"] for c in ("PostId", "RelatedPostId") if r[c] is not None}
    edges = [(r["PostId"], r["RelatedPostId"]) for r in rows["PostLinks"]
             if r["PostId"] is not None and r["RelatedPostId"] is not None]
    expected = _union_find(edges, vertices)
    got = {r.PostId: (r.component, r.size) for r in links.post_link_components(spark, tiny).collect()}
    assert got == expected


def test_components_long_chain_and_star(spark):
    # A made-up link graph: a 60-vertex chain in shuffled order, a star, and a self link.
    import random
    chain = list(range(100, 160))
    random.Random(7).shuffle(chain)
    lines = [f'<row Id="{i}" PostId="{a}" RelatedPostId="{b}" />'
             for i, (a, b) in enumerate(zip(chain, chain[1:]))]
    lines += [f'<row Id="{1000 + k}" PostId="5" RelatedPostId="{500 + k}" />' for k in range(30)]
    lines.append('<row Id="2000" PostId="900" RelatedPostId="900" />')
    link_rows = typed_rows(check_lines(lines_frame(spark, lines), POST_LINKS), POST_LINKS)
    got = {r.PostId: (r.component, r.size) for r in links.link_clusters(link_rows).collect()}
    assert got[900] == (900, 1)
    assert all(got[v] == (100, 60) for v in range(100, 160))
    assert all(got[500 + k] == (5, 31) for k in range(30))


def test_approx_bounds(spark, tiny, rows):
    est = {(r.table, r.column): r.approx_distinct for r in profile.approx_distinct_profile(spark, tiny).collect()}
    for table in ("Votes", "Posts", "Users"):
        for col in rows[table][0]:
            exact = len({r[col] for r in rows[table] if r[col] is not None})
            assert abs(est[(table, col)] - exact) <= 0.05 * exact
    q = {(r.table, r.q): r.score for r in posts.approx_score_quantiles(spark, tiny).collect()}
    for table in ("Posts", "Comments"):
        scores = sorted(r["Score"] for r in rows[table] if r["Score"] is not None)
        n = len(scores)
        for quantile in (0.5, 0.9, 0.99):
            ranks = [i + 1 for i, s in enumerate(scores) if s == q[(table, quantile)]]
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_profiles(spark, tiny, rows):
    dup = {(r.table, r.Id): (r.copies, r.versions) for r in profile.duplicate_id_report(spark, tiny).collect()}
    for table in ("Votes", "Badges"):
        ids = collections.Counter(r["Id"] for r in rows[table])
        for i, c in ids.items():
            if c > 1:
                versions = len({tuple(r.values()) for r in rows[table] if r["Id"] == i})
                assert dup[(table, i)] == (c, versions)
            else:
                assert (table, i) not in dup
    dangling = {r.column: tuple(r)[1:] for r in profile.dangling_reference_report(spark, tiny).collect()}
    post_ids = {r["Id"] for r in rows["Posts"]}
    refs = [r["PostId"] for r in rows["Votes"] if r["PostId"] is not None]
    missing = [v for v in refs if v not in post_ids]
    assert dangling["Votes.PostId"] == (len(refs), len(missing), len(set(missing)))
    assert len(dangling) == 18
    lic = {(r.table, r.ContentLicense): r.rows for r in profile.license_counts(spark, tiny).collect()}
    assert lic == {("Comments", k): v for k, v in collections.Counter(r["ContentLicense"] for r in rows["Comments"]).items()} | \
        {(t, k): v for t in ("PostHistory", "Posts") for k, v in collections.Counter(r["ContentLicense"] for r in rows[t]).items()}


def test_diff_releases_logic(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c"), (5, None)], "Id bigint, Text string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (3, "c"), (5, None), (5, "x")], "Id bigint, Text string")
    got = dict(map(tuple, releases.diff_releases(old, new).collect()))
    assert got == {2: "changed", 4: "added", 5: "changed"}
    assert dict(map(tuple, releases.diff_releases(new, old).collect()))[4] == "removed"
