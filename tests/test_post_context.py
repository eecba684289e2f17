"""Timelines, links, voters, status periods and line layouts against plain Python versions."""

import collections
import datetime
import json
import os
import re

import pytest

from conftest import lines_frame
from qadump.analytics import citations, layout, moderation, timelines
from qadump.schemas import DUMP_TABLES, POST_HISTORY_TYPES, VOTES, lookup_table
from qadump.tables import typed_table

SCALES = ["sf0.001", "odd"]
HISTORY = "Id long, PostHistoryTypeId long, PostId long, CreationDate timestamp_ntz, Text string"


def day(n):
    return datetime.datetime(2020, 1, 1) + datetime.timedelta(days=n)


def plain_timelines(posts, comments):
    questions = {p.Id for p in posts if p.PostTypeId == 1}
    items = {(p.Id, 0, p.Id, p.CreationDate) for p in posts if p.PostTypeId == 1}
    items |= {(p.ParentId, 1, p.Id, p.CreationDate) for p in posts if p.PostTypeId == 2 and p.ParentId in questions}
    owners = collections.defaultdict(set)
    for question, _, post, _ in items:
        owners[post].add(question)
    items |= {(q, 2, c.Id, c.CreationDate) for c in comments for q in owners[c.PostId]}
    out, last, position = [], None, 0
    for q, kind, row_id, at in sorted(items, key=lambda i: (i[0], i[3] is None, i[3] or day(0), i[1], i[2])):
        last, position = q, position + 1 if q == last else 1
        out.append((q, position, timelines.KINDS[kind], row_id, at))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_question_timelines(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    posts, comments = (typed_table(spark, folder, t).collect() for t in ("Posts", "Comments"))
    got = timelines.question_timelines(spark, folder).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == plain_timelines(posts, comments)


def test_timeline_of_odd_rows(spark):
    posts = spark.createDataFrame([(1, 1, None, day(3)), (1, 1, None, day(3)), (2, 2, 1, day(1)), (3, 2, 9, day(1)), (4, 2, 1, None),
                                   (5, 1, None, None), (2, 2, 5, day(1)), (6, None, 1, day(1)), (7, 2, None, day(1))],
                                  "Id long, PostTypeId long, ParentId long, CreationDate timestamp_ntz")
    comments = spark.createDataFrame([(10, 1, day(3)), (11, 2, day(3)), (12, 3, day(3)), (12, 99, day(3)), (10, 1, day(3))],
                                     "Id long, PostId long, CreationDate timestamp_ntz")
    got = sorted(map(tuple, timelines.build_timelines(posts, comments).collect()), key=lambda r: r[:2])
    assert got == plain_timelines(posts.collect(), comments.collect()) and len(got) == 8
    assert timelines.build_timelines(posts.limit(0), comments).count() == 0


def plain_links(text):
    for m in re.finditer(r"https?://[^ \t\r\n\"'<>)\]]*", text or "", re.I | re.A):
        url = m[0].rstrip(".,;:!?")
        rest = url.split("//", 1)[1] if "//" in url else ""
        if rest:
            host = re.match(r"[^/:?#]*", rest)[0]
            yield url, re.sub("[A-Z]", lambda c: c[0].lower(), host)


@pytest.mark.parametrize("scale", SCALES)
def test_links_of_a_dump(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = {(f"{t}.{f}", r.Id, *link) for t, fields in citations.LINK_FIELDS.items() for r in typed_table(spark, folder, t).collect()
                for f in fields for link in plain_links(r[f])}
    got = citations.cited_links(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and got


def test_ends_and_hosts_of_links(spark):
    texts = ["see http://A.example/Path?q=1#x). Then HTTPS://B.example:80!?", "http:// https://... http://http://c.example", None, "",
             "<a href=\"http://É.Example/a'b\">http://d.example</a>", "xhttp://e.example,http://e.example", "http:///path https://?q"]
    rows = spark.createDataFrame(list(enumerate(texts)), "Id long, Text string")
    got = citations.extract_links(rows, "Comments", ["Text"]).collect()
    assert sorted(map(tuple, got)) == sorted(("Comments.Text", i, *link) for i, t in enumerate(texts) for link in plain_links(t))


def plain_voters(rows):
    labels, out = dict(POST_HISTORY_TYPES), set()
    for r in rows:
        if r.PostHistoryTypeId in range(1, 10):
            continue
        try:
            document = json.loads(r.Text or "")
        except ValueError:
            continue
        for v in document.get("Voters") or () if isinstance(document, dict) and isinstance(document.get("Voters"), list) else ():
            if isinstance(v, dict) and type(v.get("Id")) is int:
                out.add((r.PostId, r.Id, r.PostHistoryTypeId, labels.get(r.PostHistoryTypeId), r.CreationDate, v["Id"]))
    return out


def check_voters(spark, history):
    got = moderation.event_voters(history, lookup_table(spark, "PostHistoryType")).collect()
    assert {tuple(r) for r in got} == plain_voters(history.collect()) and len(got) == len({tuple(r) for r in got})
    return got


@pytest.mark.parametrize("scale", SCALES)
def test_voters_of_a_dump(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = check_voters(spark, typed_table(spark, folder, "PostHistory"))
    assert {tuple(r) for r in moderation.moderation_voters(spark, folder).collect()} == {tuple(r) for r in got}


def test_voters_in_odd_documents(spark):
    # Made-up documents; only the first three and the last hold voters.
    texts = ['{"Voters": [{"Id": 12, "DisplayName": "a"}, {"Id": "13"}, {"Id": 1.5}, 5, null, {"Id": -1}, {"Id": 12}, {"id": 3}]}',
             ' {"Other": {"Voters": 1}, "Voters": [{"Id": 7}]}\n', '{"Voters": [{"Id": 8}]}', '{"Voters": [{"Id": 9}]} x',
             '{"Voters": [{"Id": 9}]}, {"Voters": [{"Id": 9}]}', '[{"Voters": [{"Id": 9}]}]', '{"voters": [{"Id": 9}]}',
             '{"Voters": {"Id": 9}}', "{'Voters': [{'Id': 9}]}", '{"Voters": [{"Id": 9}', "", None, '{"Voters": []}', '"Voters"']
    rows = [(i, 10, 1, day(0), t) for i, t in enumerate(texts)] + [(50, 2, 1, day(0), texts[0]), (51, 66, 1, None, texts[0]), (0, 10, 1, day(0), texts[0])]
    assert len(check_voters(spark, spark.createDataFrame(rows, HISTORY))) == 6


def plain_periods(rows):
    state, out = {}, []
    codes = {c: (s, c == pair[0]) for s, pair in moderation.STATUS_EVENTS.items() for c in pair}
    events = [r for r in rows if r.PostHistoryTypeId in codes and r.CreationDate]
    for r in sorted(events, key=lambda r: (r.CreationDate, r.Id, r.PostHistoryTypeId)):
        status, begins = codes[r.PostHistoryTypeId]
        periods = state.setdefault((r.PostId, status), [])
        is_open = bool(periods) and periods[-1][1] is None
        if begins and not is_open:
            periods.append([r.CreationDate, None])
        elif not begins and is_open:
            periods[-1][1] = r.CreationDate
    for key, periods in state.items():
        out += [(*key, i + 1, *p) for i, p in enumerate(periods)]
    return sorted(out, key=lambda p: p[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_status_periods_of_a_dump(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = moderation.post_status_periods(spark, folder).collect()
    assert sorted(map(tuple, got), key=lambda p: p[:3]) == plain_periods(typed_table(spark, folder, "PostHistory").collect())


def test_status_periods_of_many_events(spark):
    rows = [(i, (10, 11, 11, 10, 10, 14, 15, 12)[i * 7 % 8], i % 3, day(i * 13 % 40), "") for i in range(200)]
    frame = spark.createDataFrame(rows + rows[:9] + [(999, 10, 1, None, "")], HISTORY)
    got = moderation.status_periods(frame).collect()
    assert sorted(map(tuple, got), key=lambda p: p[:3]) == plain_periods(frame.collect())


LAYOUTS = [  # line, single quotes, another order, extra space
    ('  <row Id="1" PostId="2" />', 0, 0, 0), ('<row Id="1" PostId="2"/>', 0, 0, 0), (' <row Id="1  =  2" PostId="it\'s" />', 0, 0, 0),
    ("  <row Id='1' PostId=\"2\" />", 1, 0, 0), ('  <row PostId="2" Id="1" />', 0, 1, 0), ('  <row Other="x" Id="1" More="y" PostId="2" />', 0, 0, 0),
    ('\t<row Id="1" />', 0, 0, 1), ('   <row Id="1" />', 0, 0, 1), ('  <row Id="1" />\r', 0, 0, 1), ('  <row  Id="1" />', 0, 0, 1),
    ('  <row Id ="1" />', 0, 0, 1), ('  <row Id= "1" />', 0, 0, 1), ('  <row Id="1"  />', 0, 0, 1), ("<row PostId='a \"b\" c'  Id=\"1\" />", 1, 1, 1),
    ('<row Id="1"></row>', 0, 0, 0), ('<row Id="1"> </row>', 0, 0, 1), ("<row />", 0, 0, 0), ("<row/>", 0, 0, 0),
    ("<row Id='1'", None, None, None), ("<votes>", None, None, None),
]


@pytest.mark.parametrize("line,single,order,space", LAYOUTS)
def test_layout_of_a_line(spark, line, single, order, space):
    got = layout.profile_layout(lines_frame(spark, [line, line]), VOTES).first()
    n = 0 if single is None else 2
    assert tuple(got) == ("Votes", n, 2 * (single or 0), 2 * (order or 0), 2 * (space or 0))


def test_layout_of_a_dump(spark, data_dir):
    got = layout.attribute_layout_profile(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert sorted(r.table for r in got) == sorted(t.name for t in DUMP_TABLES) and all(r.rows for r in got)
    assert sum(r.single_quoted for r in got) and sum(r.extra_space for r in got)
