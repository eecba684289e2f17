"""The parser agrees with Python's XML parser on generated row elements."""

import xml.etree.ElementTree as ET
from xml.sax.saxutils import quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import lines_frame
from qadump.operators.parse import parse_rows

NAME = st.from_regex(r"\A[A-Za-z_][A-Za-z0-9_.\-]{0,11}\Z")
# XML 1.0 characters, including the ones that need escaping or normalisation.
CHAR = st.characters(
    blacklist_categories=("Cs",),
    blacklist_characters="\x00\x01\x02\x03\x04\x05\x06\x07\x08\x0b\x0c\x0e\x0f\x10\x11\x12"
                         "\x13\x14\x15\x16\x17\x18\x19\x1a\x1b\x1c\x1d\x1e\x1f￾￿",
)
VALUE = st.text(alphabet=CHAR, max_size=30)
ATTRS = st.dictionaries(NAME, VALUE, max_size=6)


def render(attrs: dict, indent: str) -> str:
    body = "".join(f" {k}={quoteattr(v)}" for k, v in attrs.items())
    return f"{indent}<row{body} />"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(ATTRS, st.sampled_from(["", "  ", "\t"])), min_size=40, max_size=40))
def test_attributes_match_python_xml_parser(spark, rows):
    lines = [render(a, ind) for a, ind in rows]
    # Raw newlines inside values are not possible in a line-based dump.
    lines = [ln.replace("\n", "&#10;") for ln in lines]
    parsed = {r.line_no: r for r in parse_rows(lines_frame(spark, lines)).collect()}
    for i, line in enumerate(lines, start=1):
        expected = ET.fromstring(line.strip()).attrib
        got = parsed[i]
        assert got.well_formed, line
        assert list(zip(got.names, got["values"])) == list(expected.items()), line
