"""Data-quality profiles across all eight dump tables.

Each profile computes one small aggregate per table (a single pass with partial aggregation)
and stacks the per-table results, so its cost is one scan of each table and a shuffle of a
few rows per task.  Reports that need a join first reduce the referring side to distinct
values with counts, which also absorbs skew from very popular posts or users.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qadump.operators.parse import parse_rows
from qadump.schemas import DATETIME, DUMP_TABLES, lookup_table, table_schema
from qadump.sources.dump import Dump
from qadump.tables import typed_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stack(df: DataFrame, entries: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry: ``(label, values...)`` -> columns ``names``."""
    arr = F.array(*[
        F.struct(F.lit(label).alias(names[0]), *[F.col(c).alias(n) for c, n in zip(cols, names[1:])])
        for label, cols in entries
    ])
    return df.select(F.inline(arr))


def datetime_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """``column, earliest, latest, nulls`` for every DATETIME column of the given typed tables."""
    frames = []
    for name, df in tables.items():
        cols = [c.name for c in table_schema(name).columns if c.type == DATETIME]
        if not cols:
            continue
        aggs = []
        for c in cols:
            aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                     F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls")]
        wide = df.agg(*aggs)
        frames.append(_stack(wide, [(f"{name}.{c}", [f"{c}__min", f"{c}__max", f"{c}__nulls"])
                                    for c in cols], ["column", "earliest", "latest", "nulls"]))
    return _union(frames)


def datetime_range_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Earliest and latest value and NULL count of every datetime column in the dump."""
    return datetime_ranges({t.name: typed_table(spark, dump_dir, t.name) for t in DUMP_TABLES})


LICENSED = ("Comments", "PostHistory", "Posts")


def count_licenses(tables: dict[str, DataFrame]) -> DataFrame:
    """``table, ContentLicense, rows``; NULL licence is its own group."""
    return _union([
        df.groupBy("ContentLicense").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "ContentLicense", "rows")
        for name, df in tables.items()
    ])


def license_counts(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Rows per content licence in each table that carries one."""
    return count_licenses({t: typed_table(spark, dump_dir, t) for t in LICENSED})


def find_duplicate_ids(df: DataFrame, table: str) -> DataFrame:
    """``table, Id, copies, versions`` for Ids on two or more rows of one typed table.

    One pass: rows are first counted per distinct whole row (NULLs equal), which partial
    aggregation does inside each task, then per Id.  The table is read and parsed once.
    """
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("Id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("copies") > 1).select(
        F.lit(table).alias("table"), "Id", "copies", "versions")


def duplicate_id_report(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Ids on more than one row of a loaded table: exact repeats versus conflicting versions."""
    return _union([find_duplicate_ids(typed_table(spark, dump_dir, t.name), t.name)
                   for t in DUMP_TABLES])


# Reference columns by target: Posts.Id, Users.Id and the three lookups.
POST_REFERENCES = (
    ("Posts", "ParentId"), ("Posts", "AcceptedAnswerId"), ("Comments", "PostId"),
    ("PostHistory", "PostId"), ("PostLinks", "PostId"), ("PostLinks", "RelatedPostId"),
    ("Tags", "ExcerptPostId"), ("Tags", "WikiPostId"), ("Votes", "PostId"),
)
USER_REFERENCES = (
    ("Badges", "UserId"), ("Comments", "UserId"), ("PostHistory", "UserId"),
    ("Posts", "OwnerUserId"), ("Posts", "LastEditorUserId"), ("Votes", "UserId"),
)
LOOKUP_REFERENCES = (
    ("Posts", "PostTypeId", "PostType"), ("PostHistory", "PostHistoryTypeId", "PostHistoryType"),
    ("Votes", "VoteTypeId", "VoteType"),
)


def _reference_values(name: str, df: DataFrame) -> DataFrame:
    """``column, target, value``: every reference of one table, plus its own ids as targets.

    One projection emits all of a table's references and (for Posts and Users) the ids they
    may point at, so each table is scanned once however many roles its columns play.
    """
    entries = []
    for table, col in POST_REFERENCES:
        if table == name:
            entries.append((f"{table}.{col}", "Posts", col))
    for table, col in USER_REFERENCES:
        if table == name:
            entries.append((f"{table}.{col}", "Users", col))
    for table, col, lookup in LOOKUP_REFERENCES:
        if table == name:
            entries.append((f"{table}.{col}", lookup, col))
    if name in ("Posts", "Users"):
        entries.append(("", name, "Id"))
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(t).alias("target"),
                             F.col(col).alias("value")) for c, t, col in entries])
    return df.select(F.inline(arr)).where(F.col("value").isNotNull())


def find_dangling_references(tables: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> DataFrame:
    """``column, refs, dangling, dangling_values`` for each of the 18 reference columns.

    Every table is scanned once: one projection emits its references and, for Posts and
    Users, the ids they may point at (lookup ids join as fixed rows).  The union is reduced
    to one row per (column, target, value) by partial aggregation, so a hot post becomes one
    row per task.  Whether a value has a target is then a window over (target, value), whose
    partitions hold at most one row per referring column; no join or second scan is needed.
    """
    values = None
    for name, df in tables.items():
        part = _reference_values(name, df)
        values = part if values is None else values.unionByName(part)
    for lookup, df in lookups.items():
        values = values.unionByName(df.select(
            F.lit("").alias("column"), F.lit(lookup).alias("target"), F.col("Id").alias("value")))
    counted = values.groupBy("column", "target", "value").agg(F.count(F.lit(1)).alias("n"))
    same_value = Window.partitionBy("target", "value")
    flagged = counted.withColumn("hit", F.max((F.col("column") == "").cast("int")).over(same_value))
    refs = flagged.where(F.col("column") != "")
    miss = F.col("hit") == 0
    found = refs.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("refs"),
        F.coalesce(F.sum(F.when(miss, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling"),
        F.count(F.when(miss, F.lit(1))).alias("dangling_values"),
    )
    names = [(f"{r[0]}.{r[1]}",) for r in (*POST_REFERENCES, *USER_REFERENCES, *LOOKUP_REFERENCES)]
    every = refs.sparkSession.createDataFrame(names, "column string")
    return F.broadcast(every).join(found, "column", "left").na.fill(0)


def dangling_reference_report(spark: SparkSession, dump_dir: str) -> DataFrame:
    """References to posts, users or lookups that match no row, per referring column."""
    tables = {t.name: typed_table(spark, dump_dir, t.name) for t in DUMP_TABLES}
    lookups = {name: lookup_table(spark, name) for _, _, name in LOOKUP_REFERENCES}
    return find_dangling_references(tables, lookups)


def lookup_coverage(tables: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> DataFrame:
    """``column, code, label, rows`` per code of each lookup-coded column; NULL code kept."""
    frames = []
    for t, c, lookup in LOOKUP_REFERENCES:
        counts = tables[t].groupBy(F.col(c).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        labels = F.broadcast(lookups[lookup].select(F.col("Id").alias("code"), F.col("Type").alias("label")))
        frames.append(counts.join(labels, "code", "left").select(
            F.lit(f"{t}.{c}").alias("column"), "code", "label", "rows"))
    return _union(frames)


def lookup_coverage_report(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Rows per code of each lookup-coded column, with its label."""
    tables = {t: typed_table(spark, dump_dir, t) for t, _, _ in LOOKUP_REFERENCES}
    lookups = {name: lookup_table(spark, name) for _, _, name in LOOKUP_REFERENCES}
    return lookup_coverage(tables, lookups)


def approx_distinct_columns(df: DataFrame, table: str, lg_k: int = 14) -> DataFrame:
    """``table, column, approx_distinct`` for every column, by HLL sketches.

    Each task keeps one compact DataSketches HLL sketch per column (``2**lg_k`` buckets,
    about 0.8% standard error at ``lg_k=14``); sketches merge on the reduce side, so memory
    does not grow with the data.  Columns of other types are hashed through their exact
    string form, so distinct values stay distinct.  Strings get a one-character prefix, as
    the sketch would otherwise skip the empty string, which is a value here.
    """
    def sketch_input(field):
        name = field.name
        if field.dataType.typeName() in ("long", "integer"):
            return F.col(name)
        return F.concat(F.lit("s"), F.col(name).cast("string"))

    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(f), lg_k)).alias(f.name)
                    for f in df.schema.fields])
    return _stack(wide, [(c, [c]) for c in df.columns], ["column", "approx_distinct"]).select(
        F.lit(table).alias("table"), "column", F.col("approx_distinct").cast("double"))


def approx_distinct_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every declared column of the eight tables."""
    return _union([approx_distinct_columns(typed_table(spark, dump_dir, t.name), t.name)
                   for t in DUMP_TABLES])


def presence_profile(parsed: DataFrame, table: str) -> DataFrame:
    """``table, column, present, empty, absent`` over the well-formed lines of one table."""
    schema = table_schema(table)
    ok = parsed.where("well_formed")
    aggs = [F.count(F.lit(1)).alias("__lines")]
    for c in schema.names:
        pos = F.array_position("names", F.lit(c))
        aggs.append(F.count(F.when(pos > 0, 1)).alias(f"{c}__present"))
        aggs.append(F.count(F.when(F.get("values", pos - 1) == "", 1)).alias(f"{c}__empty"))
    wide = ok.agg(*aggs)
    stacked = _stack(wide, [(c, [f"{c}__present", f"{c}__empty", "__lines"]) for c in schema.names],
                     ["column", "present", "empty", "lines"])
    return stacked.select(F.lit(table).alias("table"), "column", "present", "empty",
                          (F.col("lines") - F.col("present")).alias("absent"))


def attribute_presence_profile(spark: SparkSession, dump_dir: str) -> DataFrame:
    """How often each declared attribute is present, empty or absent, per table."""
    dump = Dump(spark, dump_dir)
    return _union([presence_profile(parse_rows(dump.lines(t.name)), t.name) for t in DUMP_TABLES])


def unknown_attributes(parsed: DataFrame, table: str) -> DataFrame:
    """``table, name, rows, first_line_no, last_line_no`` of undeclared attribute names."""
    declared = F.array(*[F.lit(n) for n in table_schema(table).names])
    names = parsed.where("well_formed").select(
        "line_no", F.explode(F.filter("names", lambda n: ~F.array_contains(declared, n))).alias("name"))
    return names.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    ).select(F.lit(table).alias("table"), "name", "rows", "first_line_no", "last_line_no")


def unknown_attribute_inventory(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Undeclared attribute names across the dump, to spot schema changes between releases."""
    dump = Dump(spark, dump_dir)
    return _union([unknown_attributes(parse_rows(dump.lines(t.name)), t.name) for t in DUMP_TABLES])
