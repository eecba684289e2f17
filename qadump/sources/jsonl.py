"""Reading JSON Lines exports back under a declared schema.

Exports hold one JSON object per line with the attribute names as keys and every value as a
JSON string (``"Id": "12"``); a key is left out for NULL.  Loading converts the strings by the
same rules as the XML load (:mod:`qadump.functions.convert`); a JSON number is also accepted
for an INTEGER column, and a JSON ``null`` counts as absent.

Each line is parsed once with Spark's variant type.  The line is wrapped in ``[`` and ``]``
before parsing, so that two objects on one line, a cut-off line or trailing text fail, and
the result must be an array of exactly one object.  Empty (white-space only) lines are
skipped.  Faults are ``malformed`` (field NULL), ``unknown_field``, ``missing_required`` and
``invalid_value``, as for the XML load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qadump.functions.convert import convert
from qadump.operators.parse import materialize
from qadump.operators.validate import INVALID_VALUE, MALFORMED, MISSING_REQUIRED, UNKNOWN_FIELD
from qadump.schemas import INTEGER, STRING, TableSchema

_EMPTY_LINE = r"^[ \t\r]*$"
def _null_str() -> Column:
    return F.lit(None).cast("string")


def _fault(reason: str, field: Column, message: str) -> Column:
    return F.struct(F.lit(reason).alias("reason"), field.alias("field"), F.lit(message).alias("message"))


def check_jsonl_lines(lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Parse and validate JSON Lines (``line_no, line``) under ``schema``.

    Output: ``line_no``, ``raw`` (struct of each declared value as text, NULL when absent or
    JSON null), ``typed`` (the same values converted) and ``faults`` (array of
    ``struct<reason, field, message>``), one row per non-empty line.
    """
    body = lines.where(~F.col("line").rlike(_EMPTY_LINE))
    parsed = materialize(body, ["line_no"], {
        "__doc": F.expr("try_parse_json(concat('[', line, ']'))"),
    })
    # Only an object becomes a map.
    staged = materialize(parsed, ["line_no"], {
        "__obj": F.when(F.expr("try_variant_get(__doc, '$[1]') IS NULL"),
                        F.expr("try_variant_get(__doc, '$[0]', 'map<string,variant>')")),
    })
    found = materialize(staged, ["line_no"], {
        "__keys": F.map_keys("__obj"),
        "__v": F.struct(*[F.col("__obj")[c].alias(c) for c in schema.names]),
    })
    # Each step is a row of its own, so that no value is looked up, named or converted twice.
    kinds = materialize(found, ["line_no", "__keys", "__v"], {
        "__kind": F.struct(*[F.schema_of_variant(F.col("__v")[c]).alias(c) for c in schema.names]),
    })
    texts = materialize(kinds, ["line_no", "__keys", "__kind"], {
        "raw": F.struct(*[F.try_variant_get(F.col("__v")[c], "$", "string").alias(c) for c in schema.names]),
    })
    typed_members = materialize(texts, ["line_no", "__keys", "__kind", "raw"], {
        "typed": F.struct(*[convert(F.col("raw")[c.name], c.type).alias(c.name) for c in schema.columns]),
    })

    def is_null(name: str) -> Column:
        return F.coalesce(F.col("__kind")[name], F.lit("VOID")) == "VOID"

    def bad_value(c) -> Column:
        kind = F.col("__kind")[c.name]
        wrong_kind = kind != "STRING"
        if c.type == INTEGER:
            wrong_kind = wrong_kind & (kind != "BIGINT") & ~kind.startswith("DECIMAL")
        return ~is_null(c.name) & (wrong_kind | F.col("typed")[c.name].isNull())

    declared = F.array(*[F.lit(n) for n in schema.names])
    missing = [F.when(is_null(c), _fault(MISSING_REQUIRED, F.lit(c), f"required key {c} is absent or null"))
               for c in schema.required]
    invalid = [F.when(bad_value(c), _fault(INVALID_VALUE, F.lit(c.name), f"value of {c.name} is not a valid {c.type}"))
               for c in schema.columns]
    unknown = F.transform(F.filter("__keys", lambda k: ~F.array_contains(declared, k)),
                          lambda k: _fault(UNKNOWN_FIELD, k, "undeclared key"))
    good = F.concat(F.array_compact(F.array(*(missing + invalid))), unknown)
    faults = F.when(F.col("__keys").isNotNull(), good).otherwise(
        F.array(_fault(MALFORMED, _null_str(), "line is not exactly one JSON object")))
    return materialize(typed_members, ["line_no", "raw", "typed"], {"faults": faults})


def jsonl_fault_rows(checked: DataFrame) -> DataFrame:
    """``line_no, reason, field, message``: one row per fault."""
    return checked.select("line_no", F.explode("faults").alias("f")).select(
        "line_no", "f.reason", "f.field", "f.message")


def jsonl_typed_rows(checked: DataFrame, schema: TableSchema) -> DataFrame:
    """Typed rows of the fault-free lines, in declared column order."""
    return checked.where(F.size("faults") == 0).select(
        *[F.col("typed")[c].alias(c) for c in schema.names])
