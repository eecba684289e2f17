"""The one-call runs over the smallest dump and over files built here."""

import hashlib
import json
import os
import uuid

import pytest

from conftest import lines_frame
from qadump.operators import files
from qadump.operators.export import export_jsonl, json_records, write_text_export
from qadump.operators.validate import check_lines
from qadump.plans import checks, ingest, runs
from qadump.schemas import DUMP_TABLES, LOOKUPS, VOTES, schema_from_descriptor, table_schema
from qadump.sources.dump import scan_dump_lines
from qadump.tables import checked_lines


def new_folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dump(request, data_dir):
    return os.path.join(data_dir, request.param)


def faults_of(spark, folder):
    out = {t.name: {} for t in DUMP_TABLES}
    for r in checks.load_error_report(spark, folder).collect():
        out[r.table].setdefault(r.line_no, []).append(r.reason)
    return out


def test_each_table_is_loaded_on_its_own(spark, dump):
    faults = faults_of(spark, dump)
    got = {r.table: r for r in runs.ingest_each_table(spark, dump).collect()}
    assert set(got) == set(faults)
    for table, r in got.items():
        n = sum(map(len, faults[table].values()))
        assert r.faults == n and r.status == ("faulty" if n else "loaded")
        assert r.written == r.exported == (0 if n else r.row_lines) and r.lines > r.row_lines > 0


def test_faulty_lines_of_all_tables_are_set_aside(spark, dump):
    expected = {(t, n, tuple(sorted(set(reasons)))) for t, lines in faults_of(spark, dump).items() for n, reasons in lines.items()}
    got = runs.quarantine_ingest(spark, dump).collect()
    assert {(r.table, r.line_no, tuple(r.reasons)) for r in got} == expected and len(got) == len(expected)


def test_names_are_checked_like_whole_rows(spark, dump):
    report = checks.load_error_report(spark, dump).collect()
    for query, reason in ((checks.missing_required, "missing_required"), (checks.unknown_fields, "unknown_field")):
        assert sorted((r.table, r.line_no, r.field) for r in query(spark, dump).collect()) == sorted(
            (r.table, r.line_no, r.field) for r in report if r.reason == reason)


def test_votes_as_one_file_and_as_four(spark, tiny):
    got = {r.file: r.records for r in runs.export_votes_sharded(spark, tiny).collect()}
    assert set(got) == {"Votes.jsonl", *[f"Votes-0000{i}-of-00004.jsonl" for i in range(4)]}
    assert got.pop("Votes.jsonl") == sum(got.values()) == checked_lines(spark, tiny, "Votes").count()


def test_manifest_describes_the_published_files(spark, scratch, tiny, monkeypatch):
    folder = new_folder(scratch, "published")
    monkeypatch.setattr(runs, "scratch_dir", lambda spark, purpose: folder)
    got = {r.file: r for r in runs.export_manifest(spark, tiny).collect()}
    clean = [t for t, lines in faults_of(spark, tiny).items() if not lines]
    assert set(got) == {f"{t}.jsonl.bz2" for t in [*clean, *LOOKUPS]}
    for name, r in got.items():
        data = open(os.path.join(folder, name), "rb").read()
        assert (r.bytes, r.md5) == (len(data), hashlib.md5(data).hexdigest())
    assert got["Votes.jsonl.bz2"].records == checked_lines(spark, tiny, "Votes").count()


@pytest.mark.parametrize("compression", [None, "bzip2"])
def test_one_file_is_encoded_by_many_tasks(spark, scratch, compression):
    """Parts are joined byte by byte, also where they replace an earlier export."""
    folder = new_folder(scratch, "parallel")
    for n in (500, 300):
        lines = lines_frame(spark, [f'<row Id="{i}" PostId="7" />' for i in range(n)]).repartition(7)
        paths = export_jsonl(json_records(check_lines(lines, VOTES)), folder, "Votes", num_shards=1, compression=compression)
        assert [p.rsplit("/", 1)[1] for p in paths] == ["Votes.jsonl" + (".bz2" if compression else "")]
        ids = {json.loads(r.value)["Id"] for r in spark.read.text(paths).collect()}
        assert ids == {str(i) for i in range(n)} and spark.read.text(paths).count() == n
    assert [f for f in os.listdir(folder) if not f.startswith(".")] == [paths[0].rsplit("/", 1)[1]]


def test_load_under_a_descriptor(spark, dump, scratch):
    declared = table_schema("Users")
    descriptor = [{"name": c.name, "type": c.type, "mode": "REQUIRED" if c.required else "NULLABLE"} for c in declared.columns]
    path = new_folder(scratch, "descriptor") + ".json"
    with open(path, "w", encoding="utf-8") as file:
        json.dump(descriptor, file)
    same = runs.load_released_users(spark, dump, path)
    assert same.columns == declared.names
    assert same.exceptAll(runs.load_users(spark, dump)).count() == 0 and same.count() == runs.load_users(spark, dump).count()
    more = runs.load_released_users(spark, dump)
    assert more.columns == [*declared.names, "ContentLicense"]
    only_unknown = {n for n, reasons in faults_of(spark, dump)["Users"].items() if set(reasons) == {"unknown_field"}}
    assert more.count() == same.count() + len(only_unknown)


def test_a_new_column_loads_without_a_change_of_code(spark, scratch):
    schema = schema_from_descriptor("Votes", [
        {"name": "Weight", "type": "INTEGER"}, {"name": "Id", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "At", "type": "DATETIME"}])
    out, database = runs.new_dataset(spark, "descriptor")
    lines = lines_frame(spark, ['<row Id="1" Weight="5" />', '<row Id="2" At="2020-01-01" />'])
    load = ingest.load_lines(spark, lines, schema, ingest.Target(out, database))
    assert (load.status, load.written) == ("loaded", 2)
    table = spark.table(f"{database}.Votes")
    assert table.columns == ["Weight", "Id", "At"] and {r.Weight for r in table.collect()} == {5, None}
    for bad in ([{"name": "Id", "type": "FLOAT"}], [{"name": "Id", "type": "STRING", "mode": "x"}], [], [{"name": "A", "type": "STRING"}] * 2):
        with pytest.raises(ValueError):
            schema_from_descriptor("Votes", bad)


def test_byte_order_marks_stay_in_place(spark, scratch):
    folder = new_folder(scratch, "marks")
    os.makedirs(folder)
    texts = {"a b.xml": "﻿<x>\n<row />\n﻿<x>", "b.xml": "<x>\r\nlone\rCR\n\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    got = scan_dump_lines(spark, [os.path.join(folder, name) for name in texts]).orderBy("file", "line_no").collect()
    lines = {}
    for r in got:
        lines.setdefault(r.file.rsplit("/", 1)[1], []).append(r.line)
    assert lines["a%20b.xml"] == texts["a b.xml"].split("\n") and lines["b.xml"] == ["<x>\r", "lone\rCR", ""]


def test_marks_of_files_read_in_pieces(spark, scratch):
    folder = new_folder(scratch, "pieces")
    lines = lines_frame(spark, ["﻿<votes>"] + [f"line {i}" for i in range(3000)])
    paths = write_text_export(lines.coalesce(1), folder, "Votes", ".xml")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        scanned = scan_dump_lines(spark, paths)
        assert scanned.rdd.getNumPartitions() > 5
        got = [r.line for r in scanned.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(["﻿<votes>"] + [f"line {i}" for i in range(3000)])


def test_measured_files(spark, scratch):
    folder = new_folder(scratch, "measured")
    os.makedirs(folder)
    data = {"a b%20.bin": b"", "c.bz2": os.urandom(3_000_000)}
    for name, content in data.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)
    got = files.measure_files(spark, [os.path.join(folder, name) for name in data]).collect()
    assert {tuple(r) for r in got} == {(n, len(c), hashlib.md5(c).hexdigest()) for n, c in data.items()}
