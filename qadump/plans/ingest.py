"""Ingest jobs: dump files in, typed catalog tables and JSON Lines exports out.

``ingest_table`` is the unit of work.  It parses one dump file once, stages the parsed rows
in the session's checkpoint folder (so both outputs read the same parse and a lost executor
does not force a re-parse), validates every line, and only then writes:

1. the export ``<Table>.jsonl`` (written to a scratch folder and renamed into place), then
2. the typed table, only if it is absent or empty.

The export goes first so that an interrupted load leaves, at worst, an export without a
loaded table, which :func:`resume_ingest_dump` replaces; a loaded table always has its export.
A file with any fault, or a target that already holds rows, writes nothing at all.

``ingest_dump`` runs the eight tables in order and then the three lookups, stopping at the
first refused table.  ``resume_ingest_dump`` keeps tables already loaded and loads the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qadump.functions.xml import is_row_line
from qadump.operators import files
from qadump.operators.export import export_jsonl, record_json
from qadump.operators.table import ensure_database, is_empty, row_count, write_table_if_empty
from qadump.operators.parse import declared_strings
from qadump.operators.staging import staged
from qadump.operators.validate import check_lines, typed_columns
from qadump.schemas import DUMP_TABLES, LOOKUP_SCHEMA, LOOKUPS, TableSchema, lookup_table, table_schema
from qadump.session import scratch_dir
from qadump.sources.dump import Dump
from qadump.sources.jsonl import check_jsonl_lines, jsonl_fault_rows, jsonl_typed_rows

LOADED, FAULTY, NOT_EMPTY, KEPT, PENDING = "loaded", "faulty", "not_empty", "kept", "pending"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("row_lines", T.LongType()), T.StructField("faults", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("written", T.LongType()),
    T.StructField("exported", T.LongType()),
])


class DumpLoadError(RuntimeError):
    """A table of a whole-dump load was refused (faulty file or non-empty target)."""


@dataclass
class Target:
    """Where one dataset is published: export folder, table folder and catalog database."""

    output_dir: str
    database: str

    def table_name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def table_path(self, table: str) -> str:
        return f"{self.output_dir.rstrip('/')}/tables/{table}"

    def export_dir(self) -> str:
        return self.output_dir.rstrip("/")


def _target(spark: SparkSession, output_dir: str, database: str) -> Target:
    ensure_database(spark, database, f"{output_dir.rstrip('/')}/tables")
    return Target(output_dir, database)


@dataclass(frozen=True)
class TableLoad:
    table: str
    lines: int
    row_lines: int
    faults: int
    status: str
    written: int
    exported: int


def stage_checked(lines: DataFrame, schema: TableSchema, stage_path: str) -> tuple[DataFrame, Observation]:
    """Parse and validate once and write the result to ``stage_path``; also counts all lines.

    The stage is a Parquet table in the cluster's shared checkpoint folder: both outputs and
    the validation read it, so the file is parsed exactly once, and a lost executor costs a
    re-read of the stage rather than a re-parse.  Returns the staged frame (``line_no``,
    ``line`` of faulty lines only, ``names``, ``values``, ``faults``) and an
    observation holding ``lines`` and ``row_lines``.
    """
    obs = Observation(f"lines_{schema.name}")
    counted = lines.observe(obs, F.count(F.lit(1)).alias("lines"),
                            F.count(F.when(is_row_line(F.col("line")), 1)).alias("row_lines"))
    checked = check_lines(counted, schema)
    slim = checked.select(
        "line_no", F.when(F.size("faults") > 0, F.col("line")).alias("line"),
        "names", "values", "faults")
    slim.write.option("compression", "zstd").parquet(stage_path)
    return lines.sparkSession.read.parquet(stage_path), obs


def _load_staged(staged: DataFrame, schema: TableSchema, target: Target, lines: int, row_lines: int,
                 allow_faults: bool = False, num_shards: int = 1) -> TableLoad:
    """Validate the staged rows and write export and typed table if allowed.

    With ``allow_faults`` the fault-free rows are written even when other lines have faults.
    """
    spark, table = staged.sparkSession, schema.name
    faults = staged.agg(F.coalesce(F.sum(F.size("faults")), F.lit(0))).first()[0]
    clean = staged.where(F.size("faults") == 0)
    if faults > 0 and not allow_faults:
        return TableLoad(table, lines, row_lines, int(faults), FAULTY, 0, 0)
    name = target.table_name(table)
    path = target.table_path(table)
    if spark.catalog.tableExists(name) and not is_empty(spark, name):
        return TableLoad(table, lines, row_lines, int(faults), NOT_EMPTY, 0, 0)
    if not spark.catalog.tableExists(name) and files.has_data_files(spark, path):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema.struct_type())
        if not is_empty(spark, name):
            return TableLoad(table, lines, row_lines, int(faults), NOT_EMPTY, 0, 0)
    json_rows = clean.select("line_no", record_json(F.col("names"), F.col("values")).alias("json"))
    obs = Observation(f"export_{table}")
    export_jsonl(json_rows.observe(obs, F.count(F.lit(1)).alias("n")), target.export_dir(), table,
                 num_shards=num_shards)
    exported = int(obs.get.get("n", 0))
    typed = declared_strings(clean, schema).select(*typed_columns(schema))
    result = write_table_if_empty(typed, name, path, schema.struct_type())
    return TableLoad(table, lines, row_lines, int(faults), LOADED, result.rows_written, exported)


def load_table(spark: SparkSession, dump: Dump, table: str, target: Target,
               num_shards: int = 1) -> TableLoad:
    """Load one dump table (see module docs); returns its load summary."""
    return load_lines(spark, dump.lines(table), table_schema(table), target, num_shards)


def load_lines(spark: SparkSession, lines: DataFrame, schema: TableSchema, target: Target,
               num_shards: int = 1) -> TableLoad:
    """Load the lines of a dump file under any ``schema``, which names the table and its columns."""
    stage = scratch_dir(spark, f"stage-{schema.name}")
    try:
        staged, obs = stage_checked(lines, schema, stage)
        counts = obs.get
        return _load_staged(staged, schema, target, int(counts["lines"]), int(counts["row_lines"]),
                            num_shards=num_shards)
    finally:
        files.remove_own_folder(spark, stage)


def summary_frame(spark: SparkSession, loads: list[TableLoad]) -> DataFrame:
    return spark.createDataFrame(
        [(x.table, x.lines, x.row_lines, x.faults, x.status, x.written, x.exported) for x in loads],
        SUMMARY_SCHEMA)


def ingest_table(spark: SparkSession, dump_dir: str, table: str, output_dir: str,
                 database: str) -> DataFrame:
    """Load one dump table into ``<database>.<table>`` and ``<output_dir>/<table>.jsonl``.

    Output: one row ``table, lines, row_lines, faults, status, written, exported``.
    """
    target = _target(spark, output_dir, database)
    return summary_frame(spark, [load_table(spark, Dump(spark, dump_dir), table, target)])


def lookup_json(spark: SparkSession, name: str) -> DataFrame:
    """``json`` lines ``{"Id": "<id>", "Type": "<label>"}`` of one bundled lookup."""
    rows = lookup_table(spark, name)
    return rows.select(F.to_json(F.create_map(
        F.lit("Id"), F.col("Id").cast("string"), F.lit("Type"), F.col("Type"))).alias("json"))


def publish_lookup(spark: SparkSession, name: str, target: Target) -> tuple[str, int]:
    """Export one lookup as ``<name>.jsonl`` and load that file into the typed table ``<name>``.

    Returns ``(status, rows)``: ``loaded`` with the rows written, or ``kept`` with the rows
    already present when the table is not empty.
    """
    table = target.table_name(name)
    path = target.table_path(name)
    if spark.catalog.tableExists(table) and not is_empty(spark, table):
        return KEPT, row_count(spark, table)
    out = export_jsonl(lookup_json(spark, name), target.export_dir(), name, num_shards=1)
    lines = spark.read.option("lineSep", "\n").text(out).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    checked = check_jsonl_lines(lines, LOOKUP_SCHEMA)
    if not jsonl_fault_rows(checked).isEmpty():
        raise DumpLoadError(f"lookup export {name}.jsonl does not reload cleanly")
    typed = jsonl_typed_rows(checked, LOOKUP_SCHEMA)
    result = write_table_if_empty(typed, table, path, LOOKUP_SCHEMA.struct_type())
    if result.outcome == "refused":
        return KEPT, result.rows_after
    return LOADED, result.rows_written


def publish_lookups(spark: SparkSession, output_dir: str, database: str) -> DataFrame:
    """Export the three lookups as ``<name>.jsonl`` and load them as typed tables.

    Output: ``table, status, rows`` for PostType, PostHistoryType and VoteType; a lookup
    table that already has rows is ``kept`` unchanged.
    """
    target = _target(spark, output_dir, database)
    rows = [(name, *publish_lookup(spark, name, target)) for name in LOOKUPS]
    return spark.createDataFrame(rows, "table string, status string, rows bigint")


def run_ingest_dump(spark: SparkSession, dump_dir: str, output_dir: str, database: str,
                    tables: list[str] | None = None) -> list[tuple[str, int]]:
    """Load every table in order, then the lookups; raise at the first refused table."""
    target = _target(spark, output_dir, database)
    dump = Dump(spark, dump_dir)
    done = []
    for name in tables or [t.name for t in DUMP_TABLES]:
        load = load_table(spark, dump, name, target)
        if load.status == FAULTY:
            raise DumpLoadError(f"table {name}: file has {load.faults} faults; nothing written")
        if load.status == NOT_EMPTY:
            raise DumpLoadError(f"table {name}: target table already has rows; nothing written")
        done.append((name, load.written))
    for name in LOOKUPS:
        status, rows = publish_lookup(spark, name, target)
        if status != LOADED:
            raise DumpLoadError(f"lookup {name}: target table already has rows")
        done.append((name, rows))
    return done


def ingest_dump(spark: SparkSession, dump_dir: str, output_dir: str, database: str,
                tables: list[str] | None = None) -> DataFrame:
    """Whole-dump load: ``table, rows`` for the 8 tables and 3 lookups (raises on a refusal).

    ``tables`` names the dump tables to load, if not all; the lookups are always loaded.
    """
    done = run_ingest_dump(spark, dump_dir, output_dir, database, tables)
    return spark.createDataFrame(done, "table string, rows bigint")


def resume_ingest_dump(spark: SparkSession, dump_dir: str, output_dir: str,
                       database: str, tables: list[str] | None = None) -> DataFrame:
    """Restartable whole-dump load: ``table, status, rows`` for all 11 tables.

    ``tables`` names the dump tables to load, if not all; the lookups are always loaded.

    Tables that already hold rows are ``kept`` (with their export).  Absent or empty tables
    are loaded, replacing any export a stopped run left behind.  A faulty file stops the
    run; later tables are ``pending`` with NULL rows.  A second run after success reports
    every table ``kept`` and changes nothing.
    """
    target = _target(spark, output_dir, database)
    dump = Dump(spark, dump_dir)
    out: list[tuple[str, str, int | None]] = []
    stopped = False
    for name in (tables or [t.name for t in DUMP_TABLES]) + list(LOOKUPS):
        if stopped:
            out.append((name, PENDING, None))
            continue
        table = target.table_name(name)
        registered = spark.catalog.tableExists(table)
        if not registered and files.has_data_files(spark, target.table_path(name)):
            schema = LOOKUP_SCHEMA if name in LOOKUPS else table_schema(name)
            spark.catalog.createTable(table, path=target.table_path(name), source="parquet",
                                      schema=schema.struct_type())
            registered = True
        if registered and not is_empty(spark, table):
            out.append((name, KEPT, row_count(spark, table)))
            continue
        if name in LOOKUPS:
            status, rows = publish_lookup(spark, name, target)
            out.append((name, status, rows))
            continue
        load = load_table(spark, dump, name, target)
        if load.status == FAULTY:
            out.append((name, FAULTY, 0))
            stopped = True
        else:
            out.append((name, load.status, load.written))
    return spark.createDataFrame(out, "table string, status string, rows bigint")


def ingest_with_quarantine(spark: SparkSession, dump_dir: str, table: str, output_dir: str,
                           database: str) -> DataFrame:
    """Load the fault-free rows of one file and quarantine every faulty line.

    Fault-free rows go to the typed table (if absent or empty) and the export; each faulty
    line goes once, unchanged, to the table ``<database>.<table>_quarantine``.  Output: the
    quarantine rows ``table, line_no, line, reasons`` (sorted distinct fault reasons).  If
    either table already has rows, :class:`DumpLoadError` says so and nothing is written.
    """
    target = _target(spark, output_dir, database)
    for name in (table, f"{table}_quarantine"):
        full = target.table_name(name)
        if spark.catalog.tableExists(full) and not is_empty(spark, full):
            raise DumpLoadError(f"{full} already has rows; nothing written")
    stage = scratch_dir(spark, f"stage-{table}")
    try:
        staged, obs = stage_checked(Dump(spark, dump_dir).lines(table), table_schema(table), stage)
        counts = obs.get
        quarantine = staged.where(F.size("faults") > 0).select(
            F.lit(table).alias("table"), "line_no", "line",
            F.array_sort(F.array_distinct(F.transform("faults", lambda f: f["reason"]))).alias("reasons"))
        q_name = target.table_name(f"{table}_quarantine")
        write_table_if_empty(quarantine, q_name, target.table_path(f"{table}_quarantine"))
        _load_staged(staged, table_schema(table), target, int(counts["lines"]), int(counts["row_lines"]),
                     allow_faults=True)
    finally:
        files.remove_own_folder(spark, stage)
    return spark.table(q_name)


REASON_NAMES = ("malformed", "missing_required", "invalid_value", "unknown_field")


def _reason_count(reason: str):
    return F.size(F.filter("faults", lambda f: f["reason"] == F.lit(reason)))


def validate_table(lines: DataFrame, table: str) -> DataFrame:
    """One row of line and fault counts for one file (see :func:`validate_dump`)."""
    schema = table_schema(table)
    row = is_row_line(F.col("line"))
    zero = F.lit(0).cast("bigint")
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(row, 1)).alias("row_lines"),
        *[zero.alias(r) for r in REASON_NAMES], zero.alias("faulty_lines"))
    per_line = check_lines(lines, schema).select(
        F.size("faults").alias("n"), *[_reason_count(r).alias(r) for r in REASON_NAMES])
    fault_counts = per_line.agg(
        zero.alias("lines"), zero.alias("row_lines"),
        *[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in REASON_NAMES],
        F.count(F.when(F.col("n") > 0, 1)).alias("faulty_lines"))
    cols = ["lines", "row_lines", *REASON_NAMES, "faulty_lines"]
    both = line_counts.unionByName(fault_counts).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    return both.select(F.lit(table).alias("table"), *cols, (F.col("faulty_lines") == 0).alias("loadable"))


def validate_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Per-table line and fault counts for all eight files; writes nothing.

    Output: ``table, lines, row_lines, malformed, missing_required, invalid_value,
    unknown_field, faulty_lines, loadable``.
    """
    dump = Dump(spark, dump_dir)
    out = None
    for t in DUMP_TABLES:
        frame = validate_table(dump.lines(t.name), t.name)
        out = frame if out is None else out.unionByName(frame)
    return out


def load_jsonl(spark: SparkSession, lines: DataFrame, table: str, target_table: str | None = None,
               path: str | None = None) -> DataFrame:
    """Load JSON Lines under the declared schema of ``table``.

    Returns the typed rows of the fault-free lines.  When ``target_table`` and ``path`` are
    given, they are written only if no line has a fault and the table is absent or empty.
    Otherwise :class:`DumpLoadError` is raised, and the faults are in ``<target_table>_faults``
    as ``line_no, reason, field, message``.
    """
    schema = table_schema(table) if table not in LOOKUPS else LOOKUP_SCHEMA
    checked = check_jsonl_lines(lines, schema)
    if target_table is not None:
        checked = staged(checked.drop("raw"), "jsonl")
    typed = jsonl_typed_rows(checked, schema)
    if target_table is not None:
        faults = jsonl_fault_rows(checked)
        if not faults.isEmpty():
            listed = write_table_if_empty(faults, f"{target_table}_faults", f"{path}_faults")
            raise DumpLoadError(f"{table}: {listed.rows_after} faults in the JSON Lines input; nothing written")
        result = write_table_if_empty(typed, target_table, path, schema.struct_type())
        if result.outcome == "refused":
            raise DumpLoadError(f"{target_table} already has rows; nothing written")
    return typed
