"""Data-quality profiles against brute-force Python over the same lines and typed rows."""

import collections
import os
import xml.etree.ElementTree as ET

from conftest import lines_frame
from qadump.analytics import profile, releases, users
from qadump.operators.parse import parse_rows
from qadump.schemas import COMMENTS, DATETIME, DUMP_TABLES, LOOKUPS, table_schema
from qadump.sources.dump import read_line_table
from qadump.sources.jsonl import check_jsonl_lines, jsonl_typed_rows
from qadump.tables import typed_table


def _attribute_maps(spark, folder, table):
    """Attributes of each well-formed row line, by Python's XML parser."""
    out = []
    for r in read_line_table(spark, os.path.join(folder, f"{table_schema(table).line_table}.parquet")).collect():
        text = r.line.lstrip()
        if not text.startswith("<row"):
            continue
        try:
            out.append(ET.fromstring(text).attrib)
        except ET.ParseError:
            continue
    return out


def test_attribute_presence(spark, tiny):
    got = {(r.table, r.column): (r.present, r.empty, r.absent)
           for r in profile.attribute_presence_profile(spark, tiny).collect()}
    for t in DUMP_TABLES:
        maps = _attribute_maps(spark, tiny, t.name)
        for c in t.names:
            present = sum(c in m for m in maps)
            empty = sum(m.get(c) == "" for m in maps)
            assert got[(t.name, c)] == (present, empty, len(maps) - present)


def test_unknown_attribute_inventory_on_made_up_lines(spark):
    # Made-up Badges lines carrying undeclared names, one of them differently cased.
    lines = [
        '<row Id="1" UserId="2" Extra="x" />',
        '<row Id="2" UserId="2" name="y" Extra="" />',
        '<row Id="3" UserId="2" />',
        '<row Id="4" UserId="2" Extra="z" Extra="w" />',
    ]
    inv = profile.unknown_attributes(parse_rows(lines_frame(spark, lines, start=10)), "Badges").collect()
    assert sorted((r.name, r.rows, r.first_line_no, r.last_line_no) for r in inv) == [
        ("Extra", 2, 10, 11), ("name", 1, 11, 11)]


def test_badges_lookups_and_datetimes(spark, tiny):
    badges = [r.asDict() for r in typed_table(spark, tiny, "Badges").collect()]
    per_user = collections.defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    for b in badges:
        u = per_user[b["UserId"]]
        if b["Class"] in (1, 2, 3):
            u[b["Class"] - 1] += 1
        u[3] += 1
        u[4] += b["TagBased"] is True
        if b["Name"] is not None:
            u[5].add(b["Name"])
    got = {r.UserId: tuple(r)[1:] for r in users.user_badge_summary(spark, tiny).collect()}
    assert got == {k: (*v[:5], len(v[5])) for k, v in per_user.items()}

    coverage = {(r.column, r.code): (r.label, r.rows) for r in profile.lookup_coverage_report(spark, tiny).collect()}
    votes = collections.Counter(r.VoteTypeId for r in typed_table(spark, tiny, "Votes").collect())
    labels = dict(LOOKUPS["VoteType"])
    assert {k[1]: v for k, v in coverage.items() if k[0] == "Votes.VoteTypeId"} == {
        code: (labels.get(code), n) for code, n in votes.items()}

    ranges = {r.column: (r.earliest, r.latest, r.nulls) for r in profile.datetime_range_profile(spark, tiny).collect()}
    assert len(ranges) == 13
    for t in DUMP_TABLES:
        rows = [r.asDict() for r in typed_table(spark, tiny, t.name).collect()]
        for c in [c.name for c in t.columns if c.type == DATETIME]:
            vals = [r[c] for r in rows if r[c] is not None]
            assert ranges[f"{t.name}.{c}"] == (min(vals, default=None), max(vals, default=None),
                                                len(rows) - len(vals))


def test_comment_release_diff_by_brute_force(spark, tiny):
    old_rows = jsonl_typed_rows(check_jsonl_lines(
        read_line_table(spark, os.path.join(tiny, "comments_jsonl.parquet")), COMMENTS), COMMENTS).collect()
    new_rows = typed_table(spark, tiny, "Comments").collect()
    old, new = collections.defaultdict(set), collections.defaultdict(set)
    for r in old_rows:
        old[r.Id].add(tuple(r))
    for r in new_rows:
        new[r.Id].add(tuple(r))
    expected = {}
    for i in set(old) | set(new):
        if i not in old:
            expected[i] = "added"
        elif i not in new:
            expected[i] = "removed"
        elif old[i] != new[i]:
            expected[i] = "changed"
    got = dict(map(tuple, releases.comment_release_diff(spark, tiny).collect()))
    assert got == expected
