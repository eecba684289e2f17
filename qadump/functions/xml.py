"""Column expressions that recognise and decode one-element-per-line XML dump rows.

Everything here is a built-in Spark expression (Java regular expressions, byte-level string
functions, ``from_xml``), so it runs inside the JVM and never calls back into Python.  Each
regular expression costs a conversion of the row to a Java string plus a scan, so a row is
matched against few of them, each kept to simple character classes: one for the element's
shape, one for the attribute names and one single-class search that tells whether any value
needs the XML parser.

The rules:

* A *row line* is a line whose text, after any leading white space, starts with ``<row``
  (case-sensitive).  Declarations, root tags and blank lines are not row lines.
* A row line is *well formed* when, apart from XML white space around it, it is exactly one
  XML 1.0 element whose name starts with ``row``: attributes with XML names, separated by
  white space, quoted with either quote style, no attribute repeated, only the five
  predefined entities and character references, no forbidden character, no second element.
* Attribute values are decoded exactly once, as an XML parser does: references are resolved,
  a raw tab, CR or LF becomes a space, ``&#xA;`` stays a newline, nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After optional leading white space (Unicode white space and the separators U+001C-U+001F,
# which a string strip also removes), the line starts with "<row".
ROW_PREFIX = r"(?U)^[\s\x1c-\x1f]*<row"

_WS = r"[ \t\r\n]"

# XML 1.0 (fifth edition) Name production.
_NAME_START = (
    r":A-Z_a-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}"
    r"\x{200C}-\x{200D}\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}"
    r"\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
)
_NAME_CHAR = _NAME_START + r"\-.0-9\x{B7}\x{300}-\x{36F}\x{203F}-\x{2040}"

# One whole row element.  Group 1 is the start tag without its closing "/>" or ">"; after it
# comes "/>" for an empty element, else the content and an end tag.  The content may not
# hold another "<row" element nor a second end tag of one.  Names are only delimited here
# (simple classes keep this scan fast); :func:`names_are_valid` checks them.
ROW_SHAPE = (
    r"(?s)^" + _WS + r"*+"
    r"(<row[^ \t\r\n/>]*+(?:" + _WS + r"++[^ \t\r\n=/>]++"
    + _WS + r"*+=" + _WS + r"""*+(?:"[^"]*+"|'[^']*+'))*+)"""
    + _WS + r"*+"
    r"(?:/>|>(?!.*<row)(?:(?!</row).)*+</row[^ \t\r\n>]*+" + _WS + r"*+>)"
    + _WS + r"*+\z"
)

# One attribute inside a well-shaped start tag: group 1 is the name, group 2 the quoted value.
ATTRIBUTE = _WS + r"""([^ \t\r\n=/>]++)""" + _WS + r"""*+=""" + _WS + r"""*+("[^"]*+"|'[^']*+')"""

# Found in a start tag after its opening '<', this means some value needs the XML parser:
# a reference, '<' (illegal in a value), a single quote (either quote style may delimit), a
# control character (forbidden, or tab, CR and LF, which XML turns into spaces), U+FFFE or
# U+FFFF.  A start tag without any has values that are exactly the text between its double
# quotes.  A single character class keeps this one fast scan.
NEEDS_PARSER = r"[&<'\x00-\x1F\x{FFFE}\x{FFFF}]"

# A raw value needs the XML parser if it holds a reference, '<' or one of those characters;
# other values are their own text.
NEEDS_DECODING = r"[&<\x00-\x1F\x{FFFE}\x{FFFF}]"

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
_VALUE_SCHEMA = "_v STRING, _corrupt_record STRING"
_CHECK_SCHEMA = "_corrupt_record STRING"

_ASCII_SPACE = " \t\r\n\x0b\x0c"

# The element name and attribute names of a start tag joined by single spaces, all XML names.
# The ASCII form is tried first; the full one only when a name has other characters.
_ASCII_NAMES = r"\A[A-Za-z_:][A-Za-z0-9_:.\-]*+(?: [A-Za-z_:][A-Za-z0-9_:.\-]*+)*+\z"
_XML_NAMES = (r"\A[" + _NAME_START + r"][" + _NAME_CHAR + r"]*+(?: [" + _NAME_START + r"]["
              + _NAME_CHAR + r"]*+)*+\z")


def is_row_line(line: Column) -> Column:
    """True for a line holding (the start of) a dump row.

    Leading ASCII white space is stripped with a byte-level trim; only a line that then
    starts with something other than '<' (such as Unicode white space) needs the regex.
    """
    stripped = F.ltrim(line, F.lit(_ASCII_SPACE))
    return stripped.startswith("<row") | (~stripped.startswith("<") & line.rlike(ROW_PREFIX))


def start_tag(line: Column) -> Column:
    """The start tag of a well-shaped row line without its closer, or '' if the shape fails."""
    return F.regexp_extract(line, ROW_SHAPE, 1)


def is_self_closing(line: Column) -> Column:
    return F.rtrim(line, F.lit(" \t\r\n")).endswith("/>")


def names_are_valid(tag: Column, names: Column) -> Column:
    """The element name (``row...``) and every attribute name are XML names."""
    element = F.regexp_extract(tag, r"\A<([^ \t\r\n]*)", 1)
    joined = F.array_join(F.concat(F.array(element), names), " ")
    return joined.rlike(_ASCII_NAMES) | joined.rlike(_XML_NAMES)


def attribute_names(tag: Column) -> Column:
    """Attribute names in document order, exactly as written."""
    return F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 1)


def raw_attribute_values(tag: Column) -> Column:
    """Quoted raw attribute values in document order, quotes included."""
    return F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 2)


def is_plain_tag(tag: Column) -> Column:
    """True when no value of a well-shaped start tag needs decoding (see ``NEEDS_PARSER``)."""
    return ~tag.substr(F.lit(2), F.length(tag)).rlike(NEEDS_PARSER)


def plain_attribute_values(tag: Column) -> Column:
    """Values of a plain start tag, in document order, without their quotes.

    In a plain tag every '"' delimits a value, so splitting at '"' leaves the values at the
    odd positions.
    """
    return F.filter(F.split(tag, '"'), lambda _, i: i % 2 == 1)


def decode_value(raw: Column) -> Column:
    """Decode one quoted raw value into ``struct<_v, _corrupt_record>``.

    ``_corrupt_record`` is non-NULL when the value is not legal XML (an undefined entity, a
    forbidden character or character reference, or a raw '<').
    """
    plain = F.struct(
        F.substring(raw, F.lit(2), F.length(raw) - 2).alias("_v"),
        F.lit(None).cast("string").alias("_corrupt_record"),
    )
    parsed = F.from_xml(F.concat(F.lit("<a v="), raw, F.lit("/>")), _VALUE_SCHEMA, XML_OPTIONS)
    return F.when(raw.rlike(NEEDS_DECODING), parsed).otherwise(plain)


def content_is_valid(line: Column) -> Column:
    """Full XML check of a row element with content (children or text)."""
    return F.from_xml(line, _CHECK_SCHEMA, XML_OPTIONS)["_corrupt_record"].isNull()
