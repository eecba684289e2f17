"""Schema validation of parsed dump rows.

Each row line gets an array ``faults`` of ``struct<reason, field, message, value>``:

* ``malformed`` (field NULL): the line is not exactly one well-formed XML element;
* ``missing_required``: a REQUIRED attribute is absent (present-but-empty counts as present);
* ``invalid_value``: a declared attribute's decoded text does not convert to its type;
* ``unknown_field``: an attribute name the schema does not declare (exact, case-sensitive).

A line with an empty ``faults`` array is *fault-free*; only such lines become typed rows.
The outcome depends on the line alone, so validation, typed conversion and export all come
from the same single pass and never need a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qadump.functions.convert import convert
from qadump.operators.parse import attribute_value, declared_strings, materialize, parse_rows
from qadump.schemas import STRING, TableSchema

MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"
INVALID_VALUE = "invalid_value"
UNKNOWN_FIELD = "unknown_field"
REASONS = (MALFORMED, MISSING_REQUIRED, INVALID_VALUE, UNKNOWN_FIELD)

def _null_str() -> Column:
    return F.lit(None).cast("string")


def _fault(reason: str, field: Column, message: Column, value: Column) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"),
        field.alias("field"),
        message.alias("message"),
        value.alias("value"),
    )


def fault_array(schema: TableSchema) -> Column:
    """The ``faults`` expression over a parsed frame with ``raw`` and ``typed`` structs."""
    names = F.col("names")
    declared = F.array(*[F.lit(n) for n in schema.names])
    missing = [
        F.when(~F.array_contains(names, F.lit(c)),
               _fault(MISSING_REQUIRED, F.lit(c), F.lit(f"required attribute {c} is absent"), _null_str()))
        for c in schema.required
    ]
    invalid = [
        F.when(F.col("raw")[c.name].isNotNull() & F.col("typed")[c.name].isNull(),
               _fault(INVALID_VALUE, F.lit(c.name),
                      F.lit(f"value of {c.name} is not a valid {c.type}"), F.col("raw")[c.name]))
        for c in schema.columns if c.type != STRING
    ]
    # Names of a well-formed line are distinct, so the set difference keeps every one of them.
    undeclared = F.array_except(names, declared)
    unknown = F.when(F.size(undeclared) > 0, F.transform(
        undeclared,
        lambda n: _fault(UNKNOWN_FIELD, n, F.concat(F.lit("undeclared attribute "), n),
                         F.get(F.col("values"), F.array_position(names, n) - 1)),
    )).otherwise(F.array().cast("array<struct<reason:string,field:string,message:string,value:string>>"))
    per_value = F.array_compact(F.array(*(missing + invalid))) if (missing or invalid) else F.array()
    well_formed = F.concat(per_value, unknown)
    malformed = F.array(_fault(MALFORMED, _null_str(), F.col("malformed_reason"), _null_str()))
    return F.when(F.col("well_formed"), well_formed).otherwise(malformed)


def raw_struct(schema: TableSchema) -> Column:
    """Each declared attribute's decoded text (NULL if absent), matched by exact name."""
    return F.struct(*[attribute_value(c).alias(c) for c in schema.names])


def typed_struct(schema: TableSchema) -> Column:
    """Declared columns converted from ``raw``; invalid or absent values give NULL."""
    return F.struct(*[convert(F.col("raw")[c.name], c.type).alias(c.name) for c in schema.columns])


def check_lines(lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Parse and validate lines of one dump table.

    Output: the line columns plus ``well_formed``, ``malformed_reason``, ``names``, ``values``,
    ``raw`` (declared strings), ``typed`` (converted values) and ``faults``.  Each value is
    converted once; a present value whose conversion is NULL is an ``invalid_value``.
    """
    parsed = parse_rows(lines)
    cols = list(parsed.columns)
    with_raw = parsed.select(*cols, raw_struct(schema).alias("raw"))
    with_typed = with_raw.select(*cols, "raw", typed_struct(schema).alias("typed"))
    classified = with_typed.select(*cols, "raw", "typed", fault_array(schema).alias("_faults"))
    return materialize(classified, cols + ["raw", "typed"], {"faults": F.col("_faults")})


def typed_columns(schema: TableSchema) -> list[Column]:
    """Declared columns converted from ``raw``; invalid or absent values give NULL."""
    return [convert(F.col("raw")[c.name], c.type).alias(c.name) for c in schema.columns]


def typed_rows(checked: DataFrame, schema: TableSchema) -> DataFrame:
    """Typed rows of the fault-free lines, in declared column order."""
    return checked.where(F.size("faults") == 0).select(*[F.col("typed")[c].alias(c) for c in schema.names])


def apply_schema(parsed: DataFrame, schema: TableSchema) -> DataFrame:
    """Project every well-formed line onto the declared columns with converted types.

    Unlike :func:`typed_rows` no line is removed for a missing, invalid or undeclared value:
    a value that does not convert, and an absent attribute, give NULL.
    """
    if "raw" not in parsed.columns:
        parsed = declared_strings(parsed, schema)
    return parsed.where("well_formed").select("line_no", *typed_columns(schema))


def fault_rows(checked: DataFrame, table: str) -> DataFrame:
    """One row per fault: ``table, line_no, reason, field, message, value``."""
    return checked.select(
        F.lit(table).alias("table"), "line_no", F.explode("faults").alias("f")
    ).select("table", "line_no", "f.reason", "f.field", "f.message", "f.value")
