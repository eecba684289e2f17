"""What loads and reports do with faults, empty columns, reruns and unfinished output."""

import json
import os
import xml.etree.ElementTree as ET

import pytest
from conftest import lines_frame

from qadump.analytics.profile import dangling_reference_report
from qadump.operators.components import connected_components
from qadump.plans import ingest
from qadump.plans.checks import malformed_lines
from qadump.schemas import DUMP_TABLES
from qadump.sources.dump import scan_dump_lines

ROWS = {
    "Badges": '<row Id="1" UserId="1" Name="Guru" Class="1" TagBased="False" />',
    "Comments": '<row Id="1" PostId="1" Score="0" Text="a &amp; b" />',
    "PostHistory": '<row Id="1" PostHistoryTypeId="2" PostId="1" />',
    "PostLinks": '<row Id="1" PostId="1" RelatedPostId="2" LinkTypeId="1" />',
    "Posts": '<row Id="1" PostTypeId="1" Title="café" />',
    "Tags": '<row Id="1" TagName="sql" Count="1" />',
    "Users": '<row Id="1" Reputation="5" />',
    "Votes": '<row Id="1" PostId="1" VoteTypeId="2" />',
}


@pytest.fixture(scope="module")
def xml_dump(tmp_path_factory):
    """A clean dump of eight published-style files."""
    folder = tmp_path_factory.mktemp("xml-dump")
    for name, row in ROWS.items():
        root = name.lower()
        (folder / f"{name}.xml").write_text(f'<?xml version="1.0"?>\n<{root}>\n  {row}\n</{root}>\n', encoding="utf-8")
    return str(folder)


def test_whole_dump_of_xml_files_loads(spark, xml_dump, tmp_path):
    out = ingest.ingest_dump(spark, xml_dump, str(tmp_path), "xml_dump").collect()
    assert len(out) == 11
    for table in DUMP_TABLES:
        expected = ET.fromstring(ROWS[table.name]).attrib
        loaded = spark.table(f"xml_dump.{table.name}").collect()
        assert [{k for k, v in r.asDict().items() if v is not None} for r in loaded] == [set(expected)]


def test_reference_report_has_all_columns(spark, xml_dump):
    rows = {r.column: r for r in dangling_reference_report(spark, xml_dump).collect()}
    assert len(rows) == 18
    assert (rows["Posts.ParentId"].refs, rows["PostLinks.RelatedPostId"].dangling) == (0, 1)


def test_scan_refuses_invalid_utf8(spark, tmp_path):
    (tmp_path / "Votes.xml").write_bytes(b"<votes>\n\xff\xfe\n</votes>\n")
    with pytest.raises(Exception, match="(?i)utf-?8"):
        scan_dump_lines(spark, str(tmp_path / "Votes.xml")).collect()


def test_line_separator_after_a_row_is_malformed(spark, tmp_path):
    rows = [ROWS["Votes"], ROWS["Votes"] + " ", ROWS["Votes"] + "\u0085"]
    lines_frame(spark, rows).write.parquet(str(tmp_path / "votes_xml.parquet"))
    for t in DUMP_TABLES:
        if t.name != "Votes":
            lines_frame(spark, ["<x>"]).write.parquet(str(tmp_path / f"{t.line_table}.parquet"))
    assert {r.line_no for r in malformed_lines(spark, str(tmp_path)).collect()} == {2, 3}


def test_refused_json_load_lists_its_faults(spark, tmp_path):
    good = json.dumps({"Id": "1", "PostId": "2", "Score": "3"})
    lines = lines_frame(spark, [good, '{"Id": "1"', "null", json.dumps({"PostId": "2", "Score": "x", "Extra": "1"})])
    ingest.ensure_database(spark, "json_load")
    with pytest.raises(ingest.DumpLoadError):
        ingest.load_jsonl(spark, lines, "Comments", "json_load.Comments", str(tmp_path / "Comments"))
    assert {r.line_no for r in spark.table("json_load.Comments_faults").collect()} == {2, 3, 4}
    assert not spark.catalog.tableExists("json_load.Comments")


def test_quarantine_refuses_a_second_run(spark, xml_dump, tmp_path):
    ingest.ingest_with_quarantine(spark, xml_dump, "Votes", str(tmp_path), "quarantine_twice")
    with pytest.raises(ingest.DumpLoadError):
        ingest.ingest_with_quarantine(spark, xml_dump, "Votes", str(tmp_path), "quarantine_twice")


def test_components_of_a_long_chain_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}
    assert len(got) == 42
