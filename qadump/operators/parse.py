"""Parsing of dump lines into attribute lists.

Input is any DataFrame of lines with columns ``line_no`` (a unique position) and ``line``.
The parse keeps the attributes as two parallel arrays in document order, ``names`` and
``values``, so that undeclared and repeated names survive for validation, and exports keep
the attributes as written.  Typed columns are derived from the arrays afterwards.

The parse runs once per line inside a generator node, which stops Catalyst from copying the
parse into filters pushed below it (a filter on parsed fields would otherwise re-run the
XML decoding for every predicate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump.functions import xml as X
from qadump.schemas import TableSchema

def filter_row_lines(lines: DataFrame) -> DataFrame:
    """Keep only lines that hold a dump row; drop declarations, root tags and blank lines.

    A kept line is returned unchanged.  The test is a regular expression evaluated next to the
    scan, so it costs one pass over the text and nothing is parsed for dropped lines.
    """
    return lines.where(X.is_row_line(F.col("line")))


def materialize(df: DataFrame, keep: list[str], computed: dict) -> DataFrame:
    """Evaluate ``computed`` columns exactly once per row, behind a generator node.

    Catalyst pushes filters below projections by substituting the projected expressions, and
    merges projections when it deems it cheap; for the XML decoding and the fault checks that
    would repeat expensive work once per reference.  A single-element ``inline`` is opaque to
    those rules, so downstream predicates stay above it.
    """
    payload = F.struct(*[col.alias(name) for name, col in computed.items()])
    return df.select(*keep, F.inline(F.array(payload)))


def parse_rows(lines: DataFrame) -> DataFrame:
    """Parse row lines into ``names`` and decoded ``values`` with a well-formedness decision.

    Lines that are not row lines are dropped first.  The output has the input columns plus
    ``well_formed`` (boolean), ``malformed_reason`` (NULL when well formed), ``names`` and
    ``values`` (both NULL when malformed).

    Most rows need no decoding: when the start tag has no reference, '<', single quote or
    control character, the values are the double-quoted texts.  Only other rows decode value
    by value with the XML parser.  The steps are plain projections (Catalyst keeps a costly
    expression that is used twice in its own projection), and one generator node at the end
    keeps later filters from being pushed into them.
    """
    rows = filter_row_lines(lines)
    line = F.col("line")
    keep = [c for c in rows.columns if c != "line"]
    shaped = rows.select(*keep, "line", F.is_valid_utf8(line).alias("_utf8"),
                         X.start_tag(line).alias("_tag"))
    tag = F.col("_tag")
    plain = X.is_plain_tag(tag)
    split = shaped.select(
        *keep, "line", "_utf8", "_tag",
        X.attribute_names(tag).alias("_names"),
        F.when((tag != "") & plain, X.plain_attribute_values(tag)).alias("_fast"),
        F.when((tag != "") & ~plain, F.transform(X.raw_attribute_values(tag), X.decode_value)).alias("_slow"),
    )
    names = F.col("_names")
    bad_value = F.coalesce(F.exists(F.col("_slow"), lambda d: d["_corrupt_record"].isNotNull()), F.lit(False))
    reason = (
        F.when(~F.col("_utf8"), F.lit("line is not valid UTF-8"))
        .when(tag == "", F.lit("not exactly one <row> element"))
        .when(~X.names_are_valid(tag, names), F.lit("invalid element or attribute name"))
        .when(F.size(F.array_distinct(names)) < F.size(names), F.lit("repeated attribute"))
        .when(bad_value, F.lit("undefined entity, forbidden character or '<' in a value"))
        .when(~X.is_self_closing(line) & ~X.content_is_valid(line),
              F.lit("element content is not well-formed XML"))
    )
    values = F.coalesce(F.col("_fast"), F.transform(F.col("_slow"), lambda d: d["_v"]))
    classified = split.select(*keep, "line", "_names", reason.alias("_reason"), values.alias("_values"))
    ok = F.col("_reason").isNull()
    return materialize(classified, keep + ["line"], {
        "well_formed": ok,
        "malformed_reason": F.col("_reason"),
        "names": F.when(ok, F.col("_names")),
        "values": F.when(ok, F.col("_values")),
    })


def attribute_value(name: str):
    """Decoded value of the attribute called exactly ``name`` (NULL when absent)."""
    return F.get(F.col("values"), F.array_position(F.col("names"), F.lit(name)) - 1)


def declared_strings(parsed: DataFrame, schema: TableSchema) -> DataFrame:
    """Add a struct column ``raw`` with each declared attribute's decoded text (NULL if absent).

    Names match exactly and case-sensitively; undeclared attributes are not included.
    """
    raw = F.struct(*[attribute_value(c).alias(c) for c in schema.names])
    return materialize(parsed, list(parsed.columns), {"raw": raw})


def attribute_rows(parsed: DataFrame) -> DataFrame:
    """One row per attribute of each well-formed line: ``position`` (1-based), ``name``, ``value``."""
    keep = [c for c in parsed.columns if c not in ("line", "names", "values", "well_formed",
                                                   "malformed_reason", "raw", "faults")]
    return (
        parsed.where("well_formed")
        .select(*keep, F.posexplode(F.arrays_zip(F.col("names").alias("name"),
                                                 F.col("values").alias("value"))))
        .select(*keep, (F.col("pos") + 1).cast("bigint").alias("position"),
                F.col("col.name").alias("name"), F.col("col.value").alias("value"))
    )
