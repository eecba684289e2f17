"""Ingest jobs over the smallest captured dump and over small dumps built here."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from qadump.operators import files
from qadump.plans import checks, ingest
from qadump.schemas import DUMP_TABLES


def _new(scratch, spark, tag):
    out = os.path.join(scratch, f"{tag}-{uuid.uuid4().hex[:8]}")
    db = f"db_{tag}_{uuid.uuid4().hex[:8]}"
    return out, db


def _write_lines(spark, folder, table, lines):
    """A captured line table built from literal lines (made up for the test)."""
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string") \
        .coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))


@pytest.fixture(scope="module")
def small_dump(spark, scratch):
    """A dump folder with clean Votes and Tags and a faulty Badges file."""
    folder = os.path.join(scratch, "small-dump")
    _write_lines(spark, folder, "votes_xml", [
        '<?xml version="1.0" encoding="utf-8"?>', "<votes>",
        '  <row Id="1" PostId="7" VoteTypeId="2" CreationDate="2010-01-01T00:00:00.000" />',
        '  <row Id="1" PostId="7" VoteTypeId="2" CreationDate="2010-01-01T00:00:00.000" />',
        "\t<row Id='2' PostId='8' VoteTypeId='13' />", "</votes>"])
    _write_lines(spark, folder, "tags_xml", [
        "<tags>", '  <row Id="1" TagName="c#" Count="2" />', '  <row Id="2" TagName=".net" />', "</tags>"])
    _write_lines(spark, folder, "badges_xml", [
        "<badges>", '  <row Id="1" UserId="3" Name="A &amp; B" />', '  <row Id="2" />',
        '  <row Id="3" UserId="3" Nmae="x" />', '  <row Id="4" UserId="x" />', "  <row", "</badges>"])
    return folder


def test_ingest_table_loads_once_and_refuses_second_time(spark, scratch, small_dump):
    out, db = _new(scratch, spark, "ingest")
    first = ingest.ingest_table(spark, small_dump, "Votes", out, db).first().asDict()
    assert first == {"table": "Votes", "lines": 6, "row_lines": 3, "faults": 0, "status": "loaded",
                     "written": 3, "exported": 3}
    exported = [json.loads(x) for x in open(os.path.join(out, "Votes.jsonl")) if x.strip()]
    assert {"Id": "2", "PostId": "8", "VoteTypeId": "13"} in exported and len(exported) == 3
    assert spark.table(f"{db}.Votes").count() == 3
    second = ingest.ingest_table(spark, small_dump, "Votes", out, db).first()
    assert (second.status, second.written, second.exported) == ("not_empty", 0, 0)
    assert spark.table(f"{db}.Votes").count() == 3


def test_faulty_file_writes_nothing(spark, scratch, small_dump):
    out, db = _new(scratch, spark, "faulty")
    row = ingest.ingest_table(spark, small_dump, "Badges", out, db).first()
    assert row.status == "faulty" and row.faults == 4 and row.written == 0
    assert not os.path.exists(os.path.join(out, "Badges.jsonl"))
    assert not spark.catalog.tableExists(f"{db}.Badges")


def test_quarantine_splits_rows(spark, scratch, small_dump):
    out, db = _new(scratch, spark, "quarantine")
    q = {r.line_no: r.reasons for r in ingest.ingest_with_quarantine(spark, small_dump, "Badges", out, db).collect()}
    assert q == {3: ["missing_required"], 4: ["unknown_field"], 5: ["invalid_value"], 6: ["malformed"]}
    loaded = spark.table(f"{db}.Badges").collect()
    assert [(r.Id, r.Name) for r in loaded] == [(1, "A & B")]


def test_validate_dump_agrees_with_error_report(spark, tiny):
    summary = {r.table: r for r in ingest.validate_dump(spark, tiny).collect()}
    report = checks.load_error_report(spark, tiny).groupBy("table", "reason").count().collect()
    for r in report:
        assert getattr(summary[r.table], r.reason) == r["count"]
    assert set(summary) == {t.name for t in DUMP_TABLES}
    for t in ("Votes", "Tags", "Badges", "Comments", "PostHistory", "PostLinks"):
        assert summary[t].loadable


def test_resume_keeps_loaded_tables_and_replaces_stale_exports(spark, scratch, small_dump):
    out, db = _new(scratch, spark, "resume")
    # Votes is already loaded; Tags left only a stale partial export behind.
    ingest.ingest_table(spark, small_dump, "Votes", out, db)
    files.mkdirs(spark, out)
    with open(os.path.join(out, "Tags.jsonl"), "w") as fh:
        fh.write('{"Id": "99"}\n')
    # Only Tags and Votes exist in this dump; drive the resume over them and the lookups.
    target = ingest.Target(out, db)
    load = ingest.load_table(spark, ingest.Dump(spark, small_dump), "Tags", target)
    assert load.status == "loaded"
    tags = [json.loads(x) for x in open(os.path.join(out, "Tags.jsonl")) if x.strip()]
    assert len(tags) == 2 and {"Id": "99"} not in tags
    again = ingest.load_table(spark, ingest.Dump(spark, small_dump), "Votes", target)
    assert again.status == "not_empty"


def test_resume_ingest_dump_statuses(spark, scratch, tiny):
    out, db = _new(scratch, spark, "resumefull")
    first = {r.table: (r.status, r.rows) for r in ingest.resume_ingest_dump(spark, tiny, out, db).collect()}
    order = [t.name for t in DUMP_TABLES] + ["PostType", "PostHistoryType", "VoteType"]
    assert list(first) == order
    faulty = [t for t in order if first[t][0] == "faulty"]
    if faulty:
        after = order[order.index(faulty[0]) + 1:]
        assert all(first[t] == ("pending", None) for t in after)
    else:
        assert all(s == "loaded" for s, _ in first.values())
        second = {r.table: r.status for r in ingest.resume_ingest_dump(spark, tiny, out, db).collect()}
        assert set(second.values()) == {"kept"}


def test_lookups_published_and_reloaded(spark, scratch):
    out, db = _new(scratch, spark, "lookups")
    target = ingest._target(spark, out, db)
    status, rows = ingest.publish_lookup(spark, "VoteType", target)
    assert (status, rows) == ("loaded", 14)
    lines = [json.loads(x) for x in open(os.path.join(out, "VoteType.jsonl")) if x.strip()]
    assert {"Id": "15", "Type": "ModeratorReview"} in lines
    typed = {r.Id: r.Type for r in spark.table(f"{db}.VoteType").collect()}
    assert typed[16] == "ApproveEditSuggestion" and 13 not in typed
    assert ingest.publish_lookup(spark, "VoteType", target) == ("kept", 14)


def test_ingest_dump_stops_at_first_faulty_table(spark, scratch, small_dump):
    out, db = _new(scratch, spark, "dump")
    with pytest.raises(ingest.DumpLoadError, match="Badges"):
        ingest.run_ingest_dump(spark, small_dump, out, db, tables=["Votes", "Badges", "Tags"])
    assert spark.table(f"{db}.Votes").count() == 3
    assert not spark.catalog.tableExists(f"{db}.Tags")


def test_ingest_dump_clean_tables(spark, scratch, small_dump):
    out, db = _new(scratch, spark, "dumpok")
    done = ingest.ingest_dump(spark, small_dump, out, db, tables=["Votes", "Tags"]).collect()
    assert [tuple(r) for r in done] == [("Votes", 3), ("Tags", 2), ("PostType", 8), ("PostHistoryType", 31), ("VoteType", 14)]
    assert spark.table(f"{db}.Tags").where(F.col("TagName") == "c#").count() == 1
    again = ingest.resume_ingest_dump(spark, small_dump, out, db, tables=["Votes", "Tags"]).collect()
    assert [(r.table, r.status) for r in again] == [(r.table, "kept") for r in done]


def test_publish_lookups_all_three(spark, scratch):
    out, db = _new(scratch, spark, "lookups3")
    got = {r.table: (r.status, r.rows) for r in ingest.publish_lookups(spark, out, db).collect()}
    assert got == {"PostType": ("loaded", 8), "PostHistoryType": ("loaded", 31), "VoteType": ("loaded", 14)}
    again = {r.table: r.status for r in ingest.publish_lookups(spark, out, db).collect()}
    assert set(again.values()) == {"kept"}
