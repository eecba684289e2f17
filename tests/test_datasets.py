"""Derived datasets: tables about posts, the part of one topic, and merged comment releases."""

import collections
import json
import os

import pytest

from qadump.analytics import releases
from qadump.analytics.posts import tag_usage_counts
from qadump.plans import datasets
from qadump.plans.ingest import DumpLoadError, Target
from qadump.plans.runs import new_dataset
from qadump.schemas import DUMP_TABLES
from qadump.tables import checked_lines

SCALES = ["sf0.001", "odd"]


def export_file(target, name):
    return f"{target.export_dir()}/{name}.jsonl".removeprefix("file:")


def export_records(target, name):
    with open(export_file(target, name), encoding="utf-8", newline="\n") as file:
        return collections.Counter(tuple(sorted(json.loads(line).items())) for line in file)


def as_strings(frame):
    rows = frame.selectExpr(*[f"cast({c} as string) as {c}" for c in frame.columns]).collect()
    return collections.Counter(tuple(sorted((k, v) for k, v in r.asDict().items() if v is not None)) for r in rows)


def test_post_tables_and_their_exports(spark, tiny):
    target = Target(*new_dataset(spark, "test-posts"))
    written = {r.table: r.rows for r in datasets.publish_post_tables(spark, tiny, target).collect()}
    assert list(written) == ["PostVersion", "PostVersionDiff", "PostBlock", "WebLink"]
    for name, build in datasets.POST_TABLES.items():
        table = spark.table(target.table_name(name))
        assert table.count() == written[name] > 0
        assert as_strings(table) == export_records(target, name) == as_strings(build(spark, tiny))
    with pytest.raises(DumpLoadError, match="PostVersion"):
        datasets.publish_post_tables(spark, tiny, target)
    assert spark.table(target.table_name("PostVersion")).count() == written["PostVersion"]


def test_filled_table_stops_the_run(spark, tiny):
    target = Target(*new_dataset(spark, "test-stop"))
    spark.range(3).write.saveAsTable(target.table_name("PostVersionDiff"))
    with pytest.raises(DumpLoadError, match="PostVersionDiff"):
        datasets.publish_post_tables(spark, tiny, target)
    assert spark.table(target.table_name("PostVersion")).count() > 0
    assert not spark.catalog.tableExists(target.table_name("PostBlock"))
    assert not os.path.exists(export_file(target, "PostVersionDiff"))


def plain_topic(tables, tag):
    def tags(row):
        return {t for t in (part.split("<", 1)[-1] for part in (row.Tags or "").split(">")[:-1]) if t}
    questions = {p.Id for p in tables["Posts"] if p.PostTypeId == 1 and tag in tags(p)}
    kept = {"Posts": [p for p in tables["Posts"] if p.PostTypeId == 1 and tag in tags(p) or p.PostTypeId == 2 and p.ParentId in questions]}
    ids = {p.Id for p in kept["Posts"]}
    for t in ("Comments", "PostHistory", "Votes"):
        kept[t] = [r for r in tables[t] if r.PostId in ids]
    kept["PostLinks"] = [r for r in tables["PostLinks"] if r.PostId in ids and r.RelatedPostId in ids]
    people = {p.OwnerUserId for p in kept["Posts"]} | {p.LastEditorUserId for p in kept["Posts"]} | {
        r.UserId for t in ("Comments", "PostHistory", "Votes") for r in kept[t]}
    kept["Users"] = [u for u in tables["Users"] if u.Id in people]
    users = {u.Id for u in kept["Users"]}
    kept["Badges"] = [b for b in tables["Badges"] if b.UserId in users]
    named = {t for p in kept["Posts"] if p.PostTypeId == 1 for t in tags(p)}
    kept["Tags"] = [t for t in tables["Tags"] if t.TagName in named]
    return kept


@pytest.mark.parametrize("scale", SCALES)
def test_topic_of_the_most_used_tag(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    tables = {t.name: checked_lines(spark, folder, t.name).where("size(faults) = 0").select("line_no", "typed.*").collect()
              for t in DUMP_TABLES}
    tag = min(tag_usage_counts(spark, folder).collect(), key=lambda r: (-r.posts, r.tag)).tag
    expected = {(t, r.line_no) for t, rows in plain_topic(tables, tag).items() for r in rows}
    got = datasets.extract_tag_dataset(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_topic_is_written_as_a_dataset(spark, tiny):
    tag = min(tag_usage_counts(spark, tiny).collect(), key=lambda r: (r.posts, r.tag)).tag
    target = Target(*new_dataset(spark, "test-topic"))
    kept = collections.Counter(r.table for r in datasets.publish_topic(spark, tiny, tag, target).collect())
    assert kept["Posts"] and kept["Tags"]
    for t in DUMP_TABLES:
        table = spark.table(target.table_name(t.name))
        assert table.columns == t.names and table.count() == kept[t.name] == export_records(target, t.name).total()
    assert datasets.publish_topic(spark, tiny, None, Target(*new_dataset(spark, "test-none"))).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_comment_versions_of_two_releases(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    earlier, current = ({tuple(r) for r in frame.collect()} for frame in releases.comment_releases(spark, folder))
    got = [tuple(r) for r in datasets.merge_comment_releases(spark, folder).collect()]
    assert set(got) == {(*row, row in earlier, row in current) for row in earlier | current} and len(got) == len(set(got))
    removed = {r.Id for r in releases.comment_release_diff(spark, folder).collect() if r.status == "removed"}
    assert {r[0] for r in got} - {r[0] for r in got if r[-1]} == removed
