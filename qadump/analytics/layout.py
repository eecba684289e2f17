"""How the lines of dump files are written, apart from what they say."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.functions.xml import start_tag
from qadump.operators.parse import materialize, parse_rows
from qadump.schemas import DUMP_TABLES, TableSchema
from qadump.sources.dump import Dump

#: An attribute value in either kind of quotes, group 1 being the opening one.
_VALUE = r"""(["'])(?:(?<=")[^"]*+"|(?<=')[^']*+')"""
#: A start tag with only the opening quotes left of its values, and one space before each name.
_PLAIN_TAG = r"""\A<[^\s=]++(?: [^\s=]++=["'])*+\z"""


def without_values(tag: Column) -> Column:
    """A start tag in which each value is only its opening quote, so that names, signs and spaces are left."""
    return F.regexp_replace(tag, _VALUE, "$1")


def profile_layout(lines: DataFrame, schema: TableSchema) -> DataFrame:
    """One row ``table, rows, single_quoted, reordered, extra_space`` for the well-formed row lines of a file.

    ``single_quoted`` counts lines with a value in single quotes, ``reordered`` those whose declared
    attributes are in another order than the columns, and ``extra_space`` those with white space
    beyond two leading spaces, one before each attribute and one before the end of the tag.
    """
    parsed = parse_rows(lines).where("well_formed")
    line = F.col("line")
    tagged = materialize(parsed, ["names", "line"], {"tag": start_tag(line)})
    at = F.instr(line, F.col("tag"))
    parts = tagged.select(
        "names", without_values(F.col("tag")).alias("tag"), F.substring(line, F.lit(1), at - 1).alias("lead"),
        F.substring(line, at + F.length("tag"), F.length(line)).alias("rest"))
    declared = F.array(*map(F.lit, schema.names))
    plain = F.col("lead").isin("", " ", "  ") & F.col("tag").rlike(_PLAIN_TAG) & F.col("rest").rlike(r"\A ?\S*\z")
    return parts.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.contains("tag", F.lit("'"))).alias("single_quoted"),
        F.count_if(F.array_intersect("names", declared) != F.array_intersect(declared, "names")).alias("reordered"),
        F.count_if(~plain).alias("extra_space")).select(F.lit(schema.name).alias("table"), "*")


def attribute_layout_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The layout of all eight files of a dump, one row for each."""
    dump = Dump(spark, dump_dir)
    return reduce(DataFrame.unionByName, [profile_layout(dump.lines(t.name), t) for t in DUMP_TABLES])
