"""Line-level parsing and validation rules, one literal line per case (Badges schema).

Each line ends in CR, as in a CRLF file split at LF.
"""

import datetime

import pytest

from conftest import lines_frame
from qadump.operators.parse import filter_row_lines, parse_rows
from qadump.operators.validate import apply_schema, check_lines, fault_rows
from qadump.schemas import BADGES

B = 'Id="1" UserId="2"'
NBSP = " "

CASES = [
    (1, f"<row {B} />", "valid"),
    (2, f"\t<row {B} />", "valid"),
    (3, '<?xml version="1.0" encoding="utf-8"?>', "dropped"),
    (4, "</badges>", "dropped"),
    (5, "", "dropped"),
    (6, f"<Row {B} />", "dropped"),
    (7, f"<badges><row {B} /></badges>", "dropped"),
    (8, f'<row {B} Name="" />', "valid"),
    (9, f'<row {B} Name=" a " />', "valid"),
    (10, f'<row {B} Name="&lt;b&gt;&#xA;&amp;lt;&#x1F600;" />', "valid"),
    (11, f'<row {B} Name="a\tb" />', "valid"),
    (12, f"<row {B} Name='a\"b' />", "valid"),
    (13, f'<row {B} Name="a/>b" />', "valid"),
    (14, f'<row {B} Name="007" />', "valid"),
    (15, f'<row {B}><c x="1">y</c></row>', "valid"),
    (16, f"<rowset {B} />", "valid"),
    (17, "<rows>", "malformed"),
    (18, f'<row {B} Name="a', "malformed"),
    (19, f'<row {B} Name="&nbsp;" />', "malformed"),
    (20, f'<row {B} Name="&#x1;" />', "malformed"),
    (21, f'<row {B} Id="3" />', "malformed"),
    (22, f"<row {B} /><row {B} />", "malformed"),
    (23, f"<row {B} /></badges>", "malformed"),
    (24, f"{NBSP}<row {B} />", "malformed"),
    (25, "<row />", {("missing_required", "Id"), ("missing_required", "UserId")}),
    (26, '<row Id="1" />', {("missing_required", "UserId")}),
    (27, f'<row {B} Extra="x" />', {("unknown_field", "Extra")}),
    (28, f'<row {B} Class="1.0" />', {("invalid_value", "Class")}),
    (29, f'<row {B} Class="" />', {("invalid_value", "Class")}),
    (30, '<row Id="9223372036854775808" UserId="-1" />', {("invalid_value", "Id")}),
    (31, f'<row {B} TagBased="True" Date="2021-03-14T02:30:00.667" />', "valid"),
    (32, f'<row {B} TagBased="maybe" />', {("invalid_value", "TagBased")}),
    (33, f'<row {B} Date="2008" />', {("invalid_value", "Date")}),
    (34, f'<row {B} Date="2008-07-31T21:42:52+02:00" />', {("invalid_value", "Date")}),
    (35, f'<row {B} Date="2008-02-30T00:00:00" />', {("invalid_value", "Date")}),
    (36, f'<row {B} name="x" />', {("unknown_field", "name")}),
]


@pytest.fixture(scope="module")
def checked(spark):
    lines = lines_frame(spark, [line + "\r" for _, line, _ in CASES])
    return check_lines(lines, BADGES).cache()


@pytest.fixture(scope="module")
def faults(checked):
    out = {}
    for r in fault_rows(checked, "Badges").collect():
        out.setdefault(r.line_no, set()).add((r.reason, r.field))
    return out


def test_row_prefix_filter(spark):
    lines = lines_frame(spark, [line + "\r" for _, line, _ in CASES])
    kept = {r.line_no for r in filter_row_lines(lines).collect()}
    dropped = {case for case, _, want in CASES if want == "dropped"}
    assert kept == {case for case, _, _ in CASES} - dropped


@pytest.mark.parametrize("case,line,want", CASES, ids=[str(c[0]) for c in CASES])
def test_case(checked, faults, case, line, want):
    present = {r.line_no for r in checked.select("line_no").collect()}
    if want == "dropped":
        assert case not in present
    elif want == "valid":
        assert case in present and case not in faults
    elif want == "malformed":
        assert faults.get(case) == {("malformed", None)}
    else:
        assert faults.get(case) == want


def test_decoded_values(checked):
    typed = {r.line_no: r for r in apply_schema(checked, BADGES).collect()}
    assert typed[1].Name is None and typed[1].Date is None and typed[1].TagBased is None
    assert typed[8].Name == ""
    assert typed[9].Name == " a "
    assert typed[10].Name == "<b>\n&lt;\U0001F600"
    assert typed[11].Name == "a b"
    assert typed[12].Name == 'a"b'
    assert typed[13].Name == "a/>b"
    assert typed[14].Name == "007"
    assert typed[31].TagBased is True
    assert typed[31].Date == datetime.datetime(2021, 3, 14, 2, 30, 0, 667000)
    assert typed[36].Name is None


def test_unknown_attribute_kept_in_raw_record(checked):
    row = checked.where("line_no = 27").first()
    assert dict(zip(row.names, row["values"])) == {"Id": "1", "UserId": "2", "Extra": "x"}
    empty = checked.where("line_no = 25").first()
    assert empty.names == [] and empty["values"] == []


def test_datetime_in_daylight_saving_gap_is_wall_clock(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = lines_frame(spark, [f'<row {B} Date="2021-03-14T02:30:00.667" />'])
        row = apply_schema(parse_rows(lines), BADGES).first()
        assert row.Date == datetime.datetime(2021, 3, 14, 2, 30, 0, 667000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_more_malformed_shapes(spark):
    # Made-up lines that break XML rules in ways the table of cases does not cover.
    bad = [
        '<row Id="1" UserId="2"Name="x" />',       # no space between attributes
        '<row Id="1" UserId="2" a<b="x" />',        # illegal attribute name
        '<row Id="1" UserId="2" Name="a&b" />',     # bare ampersand
        '<row Id="1" UserId="2" Name="a<b" />',     # '<' in a value
        '<row Id="1" UserId="2" Name="\x01" />',    # forbidden character
        '<row Id="1" UserId="2">x</rowx>',          # mismatched end tag
        '<row Id="1" UserId="2"><c>&nbsp;</c></row>',
        '<row Id="1" UserId="2">t</row><b/></row>',
    ]
    good = [
        "<row Id='1' UserId='2' Name='x' />",
        '<row Id = "1"  UserId="2"\tName="&#9;" />',
        '<row Id="1" UserId="2" Name="a\rb" />',
    ]
    parsed = {r.line_no: r for r in parse_rows(lines_frame(spark, bad + good)).collect()}
    for i in range(1, len(bad) + 1):
        assert parsed[i].well_formed is False, bad[i - 1]
    values = [dict(zip(parsed[i].names, parsed[i]["values"])) for i in range(len(bad) + 1, len(bad) + len(good) + 1)]
    assert values[0]["Name"] == "x"
    assert values[1]["Name"] == "\t"
    assert values[2]["Name"] == "a b"
