"""Table sink states and the JSON export layouts."""

import bz2
import json
import os

import pytest

from conftest import lines_frame
from qadump.operators import files
from qadump.operators.export import count_exported_records, export_json_array, export_jsonl, json_records
from qadump.operators.table import ensure_database, write_table_if_empty
from qadump.operators.validate import check_lines, typed_rows
from qadump.schemas import VOTES

VOTE_LINES = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<votes>",
    '  <row Id="1" PostId="7" VoteTypeId="2" CreationDate="2010-01-01T00:00:00.000" />',
    '  <row Id="2" PostId="7" VoteTypeId="8" BountyAmount="50" CreationDate="2010-01-02T00:00:00.000" />',
    "  <row Id='3' PostId='9' VoteTypeId='007' />",
    '  <row Id="1" PostId="7" VoteTypeId="2" CreationDate="2010-01-01T00:00:00.000" />',
    "  <row Id=\"4\" PostId=\"5\" UserId=\"é\" />",
    "</votes>",
]


@pytest.fixture(scope="module")
def checked(spark):
    return check_lines(lines_frame(spark, VOTE_LINES), VOTES)


def test_write_table_if_empty_states(spark, scratch, checked):
    ensure_database(spark, "sinkdb", os.path.join(scratch, "sinkdb"))
    rows = typed_rows(checked.where("line_no <> 7"), VOTES)
    path = os.path.join(scratch, "sinkdb", "Votes")
    first = write_table_if_empty(rows, "sinkdb.Votes", path, VOTES.struct_type())
    assert (first.outcome, first.rows_written, first.rows_after) == ("created", 4, 4)
    again = write_table_if_empty(rows, "sinkdb.Votes", path, VOTES.struct_type())
    assert (again.outcome, again.rows_written, again.rows_after) == ("refused", 0, 4)
    # An unregistered location that already holds rows counts as a table with rows.
    spark.sql("DROP TABLE sinkdb.Votes")
    third = write_table_if_empty(rows, "sinkdb.Votes", path, VOTES.struct_type())
    assert (third.outcome, third.rows_after) == ("refused", 4)
    # A registered but empty table is written.
    empty_path = os.path.join(scratch, "sinkdb", "Empty")
    spark.catalog.createTable("sinkdb.Empty", path=empty_path, source="parquet", schema=VOTES.struct_type())
    fourth = write_table_if_empty(rows, "sinkdb.Empty", empty_path, VOTES.struct_type())
    assert (fourth.outcome, fourth.rows_written, fourth.rows_after) == ("written", 4, 4)


def _records(checked):
    return json_records(checked)


def test_export_jsonl_round_trip(spark, scratch, checked):
    out = os.path.join(scratch, "export-jsonl")
    paths = export_jsonl(_records(checked), out, "Votes", num_shards=1)
    assert [os.path.basename(p) for p in paths] == ["Votes.jsonl"]
    with open(os.path.join(out, "Votes.jsonl"), encoding="utf-8") as fh:
        objects = [json.loads(line) for line in fh if line.strip()]
    clean = checked.where("size(faults) = 0").collect()
    expected = [dict(zip(r.names, r["values"])) for r in clean]
    key = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(objects, key=key) == sorted(expected, key=key)
    assert {"Id": "3", "PostId": "9", "VoteTypeId": "007"} in objects
    assert len(objects) == 4
    assert not [n for n in os.listdir(out) if n.startswith("_tmp")]


def test_export_sharded_names(spark, scratch, checked):
    out = os.path.join(scratch, "export-sharded")
    paths = export_jsonl(_records(checked), out, "Votes", num_shards=3)
    assert sorted(os.path.basename(p) for p in paths) == [f"Votes-0000{i}-of-00003.jsonl" for i in range(3)]
    counts = count_exported_records(spark, paths).collect()
    assert sum(r.records for r in counts) == 4


def test_export_bzip2_readable(spark, scratch, checked):
    out = os.path.join(scratch, "export-bz2")
    export_jsonl(_records(checked), out, "Votes", num_shards=1, compression="bzip2")
    with bz2.open(os.path.join(out, "Votes.jsonl.bz2"), "rt", encoding="utf-8") as fh:
        objects = [json.loads(line) for line in fh if line.strip()]
    assert len(objects) == 4


def test_export_json_array_layout(spark, scratch, checked):
    out = os.path.join(scratch, "export-array")
    paths = export_json_array(_records(checked), out, "Votes", num_shards=2)
    total = 0
    for p in paths:
        text = open(p, encoding="utf-8").read()
        arr = json.loads(text)
        total += len(arr)
        if arr:
            assert text.startswith("[\n") and text.endswith("\n]\n")
            assert ",\n" in text or len(arr) == 1
    assert total == 4
    empty = export_json_array(_records(checked).where("false"), os.path.join(scratch, "export-empty"), "Votes")
    assert [json.loads(open(p).read()) for p in empty] == [[]]


def test_replace_moves_over_existing_file(spark, scratch):
    a = os.path.join(scratch, "replace-a.txt")
    b = os.path.join(scratch, "replace-b.txt")
    open(a, "w").write("new")
    open(b, "w").write("stale")
    files.replace(spark, a, b)
    assert open(b).read() == "new" and not os.path.exists(a)


def test_export_engine_chosen_shards(spark, scratch, checked):
    out = os.path.join(scratch, "export-auto")
    paths = export_jsonl(_records(checked), out, "Votes", num_shards=0)
    total = len(paths)
    assert sorted(os.path.basename(p) for p in paths) == [
        f"Votes-{i:05d}-of-{total:05d}.jsonl" for i in range(total)]
    assert sum(r.records for r in count_exported_records(spark, paths).collect()) == 4
