"""One-call runs of the writing jobs over a dump folder.

Each function takes ``(spark, dump_dir)``, publishes into a new dataset (a fresh output
folder under the session's checkpoint folder and a fresh catalog database), and returns the
job's result as a DataFrame.  They are the ready-made way to run a load, an export or a round
trip end to end; the underlying jobs in :mod:`qadump.plans.ingest` and
:mod:`qadump.operators.export` take explicit output locations for production use.
"""

from __future__ import annotations

import json
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.analytics.oracle_sql import TYPED_POST_LINKS, TYPED_VOTES
from qadump.operators import files
from qadump.operators.export import (
    count_exported_records, export_json_array, export_jsonl, json_records,
)
from qadump.operators.staging import staged
from qadump.operators.table import ensure_database, write_table_if_empty
from qadump.operators.validate import check_lines, typed_rows
from qadump.plans import ingest
from qadump.schemas import COMMENTS, DUMP_TABLES, LOOKUPS, VOTES, TableSchema, schema_from_descriptor, table_schema
from qadump.session import scratch_dir
from qadump.sources.dump import Dump
from qadump.sources.jsonl import check_jsonl_lines, jsonl_typed_rows

log = logging.getLogger(__name__)

#: Descriptors of releases that differ from the declared schemas.
DESCRIPTORS = Path(__file__).parent.parent / "descriptors"

# Reference statements of the typed loads of the two files without faults or encodings.
LOADED_VOTES_SQL = f"SELECT Id, PostId, VoteTypeId, UserId, CreationDate, BountyAmount FROM ({TYPED_VOTES})"
LOADED_POST_LINKS_SQL = (
    f"SELECT Id, CreationDate, PostId, RelatedPostId, LinkTypeId FROM ({TYPED_POST_LINKS})")


def new_dataset(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh ``(output_dir, database)`` pair for one run."""
    out = scratch_dir(spark, purpose)
    database = f"qadump_{purpose.replace('-', '_')}_{uuid.uuid4().hex[:10]}"
    ensure_database(spark, database, f"{out}/tables")
    return out, database


def load_dump_table(spark: SparkSession, dump_dir: str, table: str, schema: TableSchema | None = None) -> DataFrame:
    """Load one dump table, under its own ``schema`` or another, into a new dataset; return its typed rows.

    When the file is fault-free, the returned rows are read back from the written table.
    When it has faults, nothing is written, the failure is logged, and the typed rows of the
    fault-free lines are returned as the load would have written them.
    """
    out, database = new_dataset(spark, f"load-{table.lower()}")
    target = ingest.Target(out, database)
    schema = schema or table_schema(table)
    lines = Dump(spark, dump_dir).lines(table)
    result = ingest.load_lines(spark, lines, schema, target)
    if result.status == ingest.LOADED:
        return spark.table(target.table_name(table))
    log.warning("load of %s refused (%s, %d faults); nothing written", table, result.status, result.faults)
    return typed_rows(check_lines(lines, schema), schema)


def load_released_users(spark: SparkSession, dump_dir: str, descriptor_file: str | None = None) -> DataFrame:
    """Typed Users table under the columns that a descriptor file gives.

    The file is a JSON list of ``{"name", "type", "mode"}``.  Without one, the descriptor of the
    latest release is taken (``qadump/descriptors/Users.json``), which has a column more than the
    declared schema.
    """
    with open(descriptor_file or DESCRIPTORS / "Users.json", encoding="utf-8") as file:
        schema = schema_from_descriptor("Users", json.load(file))
    return load_dump_table(spark, dump_dir, "Users", schema)


def load_badges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed Badges table and Badges.jsonl."""
    return load_dump_table(spark, dump_dir, "Badges")


def load_comments(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed Comments table and Comments.jsonl."""
    return load_dump_table(spark, dump_dir, "Comments")


def load_post_history(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed PostHistory table and PostHistory.jsonl."""
    return load_dump_table(spark, dump_dir, "PostHistory")


def load_post_links(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed PostLinks table and PostLinks.jsonl."""
    return load_dump_table(spark, dump_dir, "PostLinks")


def load_posts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed Posts table and Posts.jsonl."""
    return load_dump_table(spark, dump_dir, "Posts")


def load_tags(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed Tags table and Tags.jsonl."""
    return load_dump_table(spark, dump_dir, "Tags")


def load_users(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed Users table and Users.jsonl."""
    return load_dump_table(spark, dump_dir, "Users")


def load_votes(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed Votes table and Votes.jsonl."""
    return load_dump_table(spark, dump_dir, "Votes")


def ingest_each_table(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Load summaries of the eight tables, each loaded on its own into a new dataset.

    A refused table doesn't stop the others, so the loads are submitted together.
    """
    out, database = new_dataset(spark, "ingest-table")
    dump, target = Dump(spark, dump_dir), ingest.Target(out, database)
    with ThreadPoolExecutor(max_workers=4) as pool:
        loads = list(pool.map(lambda t: ingest.load_table(spark, dump, t.name, target), DUMP_TABLES))
    return ingest.summary_frame(spark, loads)


def ingest_whole_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, rows`` of a whole-dump load into a new dataset (raises at a refused table)."""
    out, database = new_dataset(spark, "ingest-dump")
    return ingest.ingest_dump(spark, dump_dir, out, database)


def resume_whole_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``table, status, rows`` of a restartable whole-dump load into a new dataset."""
    out, database = new_dataset(spark, "resume-dump")
    return ingest.resume_ingest_dump(spark, dump_dir, out, database)


def quarantine_ingest(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Quarantined lines of all eight tables, whose fault-free rows are loaded into a new dataset."""
    out, database = new_dataset(spark, "quarantine")
    with ThreadPoolExecutor(max_workers=4) as pool:
        frames = list(pool.map(
            lambda t: ingest.ingest_with_quarantine(spark, dump_dir, t.name, out, database), DUMP_TABLES))
    return reduce(DataFrame.unionByName, frames)


def load_comments_jsonl(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed Comments rows of the earlier release's JSON Lines export.

    The rows are written to a new table only if no line has a fault; otherwise the failure
    is logged and the typed rows of the fault-free lines are returned.
    """
    out, database = new_dataset(spark, "load-jsonl")
    lines = Dump(spark, dump_dir).jsonl_lines()
    try:
        ingest.load_jsonl(spark, lines, "Comments", f"{database}.Comments", f"{out}/tables/Comments")
        return spark.table(f"{database}.Comments")
    except ingest.DumpLoadError as err:
        log.warning("JSON Lines load refused: %s", err)
        return jsonl_typed_rows(check_jsonl_lines(lines, COMMENTS), COMMENTS)


def _export_bzip2_table(spark: SparkSession, dump: Dump, t, out: str) -> tuple[list[str], tuple | None]:
    checked = check_lines(dump.lines(t.name), t)
    stage = f"{out}/_stage-{t.name}"
    try:
        checked.select("line_no", "names", "values", "faults").write.parquet(stage)
        rows = spark.read.parquet(stage)
        if not rows.where(F.size("faults") > 0).isEmpty():
            return [], (f"{t.name}.jsonl.bz2", None)
        return export_jsonl(json_records(rows), out, t.name, num_shards=1, compression="bzip2"), None
    finally:
        files.remove_own_folder(spark, stage)


def publish_bzip2(spark: SparkSession, dump_dir: str, out: str) -> tuple[list[str], list[tuple]]:
    """Write one ``<Table>.jsonl.bz2`` per clean table and lookup to the folder ``out``.

    Returns the files' paths, and ``(name, None)`` for each table that has faults and therefore no
    file.  The tables are independent jobs, submitted together so that all tasks have work.
    """
    dump = Dump(spark, dump_dir)
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(lambda t: _export_bzip2_table(spark, dump, t, out), DUMP_TABLES))
    written = [p for paths, _ in results for p in paths]
    rows = [skip for _, skip in results if skip is not None]
    for name in LOOKUPS:
        written += export_jsonl(ingest.lookup_json(spark, name), out, name, num_shards=1,
                                compression="bzip2")
    return written, rows


def export_dump_bzip2(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``file, records``: the compressed exports of all tables and lookups, in a new folder.

    A table whose file has any fault is not exported and gets NULL records.
    """
    written, refused = publish_bzip2(spark, dump_dir, scratch_dir(spark, "export-bz2"))
    skipped = spark.createDataFrame(refused, "file string, records bigint")
    return count_exported_records(spark, written, "jsonl").unionByName(skipped)


def export_manifest(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``file, records, bytes, md5`` of each compressed export, published in a new folder.

    Everything is read back from the finished files, so that a copy of them can be verified.
    """
    written, _ = publish_bzip2(spark, dump_dir, scratch_dir(spark, "published"))
    return count_exported_records(spark, written, "jsonl").join(files.measure_files(spark, written), "file")


def write_votes_if_empty(spark: SparkSession, dump_dir: str) -> DataFrame:
    """``outcome, rows_written, rows_after`` of writing typed Votes into a new table."""
    out, database = new_dataset(spark, "write-if-empty")
    votes = typed_rows(check_lines(Dump(spark, dump_dir).lines("Votes"), VOTES), VOTES)
    result = write_table_if_empty(votes, f"{database}.Votes", f"{out}/tables/Votes", VOTES.struct_type())
    return spark.createDataFrame([(result.outcome, result.rows_written, result.rows_after)],
                                 "outcome string, rows_written bigint, rows_after bigint")


def _vote_json(spark: SparkSession, dump_dir: str) -> DataFrame:
    return json_records(check_lines(Dump(spark, dump_dir).lines("Votes"), VOTES))


def export_votes_jsonl(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Write Votes.jsonl and return its lines read back: ``json``."""
    out = scratch_dir(spark, "export-jsonl")
    paths = export_jsonl(_vote_json(spark, dump_dir), out, "Votes", num_shards=1)
    return spark.read.option("lineSep", "\n").text(paths).select(F.col("value").alias("json"))


def export_votes_json_array(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Write Votes as JSON array files and return ``file, records`` read back from them."""
    out = scratch_dir(spark, "export-json")
    paths = export_json_array(_vote_json(spark, dump_dir), out, "Votes", num_shards=0)
    return count_exported_records(spark, paths, "json")


def export_votes_sharded(spark: SparkSession, dump_dir: str, shard_counts: tuple[int, ...] = (1, 4)) -> DataFrame:
    """Write Votes once for each number of JSON Lines files and return ``file, records`` of all files."""
    out = scratch_dir(spark, "export-sharded")
    records = staged(_vote_json(spark, dump_dir), "votes")
    paths = [path for shards in shard_counts for path in export_jsonl(records, out, "Votes", num_shards=shards)]
    return count_exported_records(spark, paths, "jsonl")


ROUNDTRIP_TABLES = ("Votes", "Comments", "Badges", "PostHistory", "PostLinks", "Tags")


def roundtrip_table(spark: SparkSession, dump: Dump, table: str, target: ingest.Target) -> DataFrame:
    """``table, typed_rows, export_rows, mismatched`` for one loaded table and its export.

    The typed table and the reloaded export are compared as multisets of whole rows: each
    side is counted per distinct row, the counts meet in one aggregation, and ``mismatched``
    adds up the rows without a partner.
    """
    schema = table_schema(table)
    load = ingest.load_table(spark, dump, table, target)
    if load.status != ingest.LOADED:
        raise ingest.DumpLoadError(f"{table} did not load ({load.status}); nothing to compare")
    typed = spark.table(target.table_name(table))
    export_path = f"{target.export_dir()}/{table}.jsonl"
    lines = spark.read.option("lineSep", "\n").text(export_path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    reloaded = jsonl_typed_rows(check_jsonl_lines(lines, schema), schema)
    cols = schema.names
    both = typed.select(*cols, F.lit(1).alias("t"), F.lit(0).alias("e")).unionByName(
        reloaded.select(*cols, F.lit(0).alias("t"), F.lit(1).alias("e")))
    per_row = both.groupBy(*cols).agg(F.sum("t").alias("t"), F.sum("e").alias("e"))
    return per_row.agg(
        F.sum("t").cast("bigint").alias("typed_rows"), F.sum("e").cast("bigint").alias("export_rows"),
        F.sum(F.abs(F.col("t") - F.col("e"))).cast("bigint").alias("mismatched"),
    ).select(F.lit(table).alias("table"), "typed_rows", "export_rows", "mismatched")


def export_roundtrip_check(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Typed table versus reloaded export for the six tables that carry no faults.

    The six loads are independent jobs and are submitted together.
    """
    out, database = new_dataset(spark, "roundtrip")
    target = ingest.Target(out, database)
    dump = Dump(spark, dump_dir)
    with ThreadPoolExecutor(max_workers=4) as pool:
        frames = list(pool.map(lambda t: roundtrip_table(spark, dump, t, target), ROUNDTRIP_TABLES))
    return reduce(lambda a, b: a.unionByName(b), frames)
