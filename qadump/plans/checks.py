"""Read-only checks over a whole dump folder: what a load would accept, and why not.

Every function takes ``(spark, dump_dir)``, reads the eight dump files (XML files or captured
line tables, see :class:`qadump.sources.dump.Dump`) and returns a DataFrame; nothing is
written.  All eight tables are processed by one plan: each file is parsed once and the
per-table results are stacked with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.analytics.oracle_sql import ROW_LINE, TYPED_VOTES
from qadump.operators.parse import attribute_rows, declared_strings, filter_row_lines, parse_rows
from qadump.operators.validate import INVALID_VALUE, apply_schema, check_lines, fault_rows
from qadump.schemas import BADGES, COMMENTS, DUMP_TABLES, VOTES, TableSchema
from qadump.sources.dump import Dump
from qadump.sources.jsonl import check_jsonl_lines, jsonl_fault_rows


def _per_table(spark: SparkSession, dump_dir: str, build) -> DataFrame:
    dump = Dump(spark, dump_dir)
    frames = [build(dump.lines(t.name), t) for t in DUMP_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_lines(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, line_no, line`` of every line that holds a dump row, unchanged."""
    return _per_table(spark, dump_dir, lambda lines, t: filter_row_lines(lines).select(
        F.lit(t.name).alias("table"), "line_no", "line"))


def row_attributes(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, line_no, position, name, value``: decoded attributes of well-formed lines."""
    return _per_table(spark, dump_dir, lambda lines, t: attribute_rows(parse_rows(lines)).select(
        F.lit(t.name).alias("table"), "line_no", "position", "name", "value"))


def declared_vote_attributes(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``line_no`` and the declared Votes attributes as decoded, unconverted strings."""
    parsed = parse_rows(Dump(spark, dump_dir).lines(VOTES.name))
    raw = declared_strings(parsed.where("well_formed"), VOTES)
    return raw.select("line_no", *[F.col("raw")[c].alias(c) for c in VOTES.names])


def typed_badges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Every well-formed Badges line projected onto the declared, converted columns."""
    return apply_schema(parse_rows(Dump(spark, dump_dir).lines(BADGES.name)), BADGES)


def _faults(spark: SparkSession, dump_dir: str) -> DataFrame:
    return _per_table(spark, dump_dir, lambda lines, t: fault_rows(check_lines(lines, t), t.name))


def load_error_report(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, line_no, reason, field, message``: every fault in the eight dump files."""
    return _faults(spark, dump_dir).select("table", "line_no", "reason", "field", "message")


def _missing(lines: DataFrame, schema: TableSchema) -> DataFrame:
    required = F.array(*map(F.lit, schema.required))
    return parse_rows(lines).where("well_formed").select(
        F.lit(schema.name).alias("table"), "line_no", F.explode(F.array_except(required, "names")).alias("field"))


def missing_required(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, line_no, field`` for each absent required attribute of a well-formed line.

    Only names are compared; no value is converted.
    """
    return _per_table(spark, dump_dir, _missing)


def _undeclared(lines: DataFrame, schema: TableSchema) -> DataFrame:
    declared = F.array(*map(F.lit, schema.names))
    rows = parse_rows(lines).where("well_formed").select(
        "line_no", "names", "values", F.explode(F.array_except("names", declared)).alias("field"))
    return rows.select(F.lit(schema.name).alias("table"), "line_no", "field",
                       F.get("values", F.array_position("names", F.col("field")) - 1).alias("value"))


def unknown_fields(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, line_no, field, value`` for each undeclared attribute of a well-formed line."""
    return _per_table(spark, dump_dir, _undeclared)


def invalid_values(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, line_no, field, value`` for each declared value that does not convert."""
    return _faults(spark, dump_dir).where(F.col("reason") == INVALID_VALUE).select(
        "table", "line_no", "field", "value")


def malformed_lines(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, line_no, line`` of row lines that are not exactly one well-formed element."""
    return _per_table(spark, dump_dir, lambda lines, t: parse_rows(lines).where(~F.col("well_formed"))
                      .select(F.lit(t.name).alias("table"), "line_no", "line"))


def jsonl_error_report(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``line_no, reason, field`` of every fault in the Comments JSON Lines export."""
    checked = check_jsonl_lines(Dump(spark, dump_dir).jsonl_lines(), COMMENTS)
    return jsonl_fault_rows(checked).select("line_no", "reason", "field")


# Reference statements over the captured line tables.
ROW_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS \"table\", line_no, line FROM {t.line_table} "
    f"WHERE regexp_matches(line, '{ROW_LINE}')" for t in DUMP_TABLES)

DECLARED_VOTE_ATTRIBUTES_SQL = TYPED_VOTES.replace("TRY_CAST(", "(").replace(" AS BIGINT)", ")").replace(
    " AS TIMESTAMP)", ")")
