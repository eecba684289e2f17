"""Sources of dump lines.

A dump is a folder holding one file per table.  Two layouts are read:

* **XML files** ``<Table>.xml`` (optionally ``.xml.gz`` or ``.xml.bz2``), as published.  They
  are read with Spark's text source, split at LF only, so a large file is read by many tasks
  in parallel (bzip2 is splittable; gzip is not).
* **Captured line tables** ``<table>_xml.parquet`` with columns ``line_no`` and ``line``:
  the lines of a dump file as a Parquet table, e.g. after staging or sampling a release.
  The JSON Lines export of an earlier release may be captured the same way.

Both give the same DataFrame shape, ``line_no BIGINT, line STRING`` (plus ``file`` for XML
files), so every job below works on either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.schemas import TableSchema, table_schema

BYTE_ORDER_MARK = "\ufeff"
XML_SUFFIXES = (".xml", ".xml.bz2", ".xml.gz")


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def scan_dump_lines(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """Read dump files as lines: ``file, line_no, line``.

    Lines end only at LF; a CR before it stays at the end of its line and a lone CR does not
    split.  ``.gz`` and ``.bz2`` files are decompressed while read.  ``line_no`` is a unique,
    increasing position id within a read (not a dense counter).

    A ``strict`` scan gives every character: a byte-order mark at the start of an uncompressed file
    stays in its first line, and a line of invalid UTF-8 is an error.  Otherwise such a mark is
    dropped, as compressed files lose it in any case, and invalid lines are kept as they are.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    if not strict:
        return df.drop("start")
    marked = {_place(uri) for uri in df.inputFiles() if _begins_with_mark(spark, uri)}
    if marked:
        df = df.mapInArrow(partial(_restore_marks, marked=marked), df.schema)
    return df.select("file", "line_no", F.validate_utf8("line").alias("line"))


def _place(uri: str) -> tuple[str, str, str]:
    """Scheme, host and path of a file; local addresses are written with one slash or with three."""
    return urlsplit(uri)[:3]


def _begins_with_mark(spark: SparkSession, uri: str) -> bool:
    """Whether a plain file starts with a UTF-8 byte-order mark."""
    if uri.endswith((".gz", ".bz2")):
        return False
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(uri))
    stream = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(jpath)
    try:
        return [stream.read() for _ in range(3)] == list(BYTE_ORDER_MARK.encode())
    finally:
        stream.close()


def _restore_marks(batches: Iterator[pa.RecordBatch], marked: set[tuple[str, str, str]]) -> Iterator[pa.RecordBatch]:
    """Put the byte-order mark, which the reader drops, back before the first line of the ``marked`` files.

    A task reads pieces of files one after the other, so the first line of a file is where its
    first piece begins.
    """
    import pyarrow.compute as pc

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts = batch.column(0), batch.column(1)
        new = pa.concat_arrays([
            pa.array([(files[0].as_py(), starts[0].as_py()) != last]),
            pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1]))])
        last = files[-1].as_py(), starts[-1].as_py()
        with_mark = pa.array([f for f in files.unique().to_pylist() if _place(f) in marked], pa.string())
        first = pc.and_(pc.and_(new, pc.equal(starts, 0)), pc.is_in(files, with_mark))
        line = pc.if_else(first, pc.binary_join_element_wise(BYTE_ORDER_MARK, batch.column(3), ""), batch.column(3))
        yield pa.RecordBatch.from_arrays([files, starts, batch.column(2), line], batch.schema.names)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a captured line table (``line_no, line``) from Parquet."""
    return spark.read.parquet(path).select("line_no", "line")


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one text file; those of a gzip file, which no two tasks can share, are dealt out."""
    lines = scan_dump_lines(spark, path, strict=False).select("line_no", "line")
    return lines.repartition("line_no") if path.endswith(".gz") else lines


class Dump:
    """A dump folder: locates each table's file and serves its lines.

    ``Dump(spark, folder).lines("Votes")`` returns ``line_no, line`` of the Votes file,
    whichever layout the folder uses.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _xml_path(self, schema: TableSchema) -> str | None:
        for suffix in XML_SUFFIXES:
            path = f"{self.folder}/{schema.name}{suffix}"
            if path_exists(self.spark, path):
                return path
        return None

    def source_path(self, table: str) -> str:
        schema = table_schema(table)
        xml = self._xml_path(schema)
        if xml is not None:
            return xml
        captured = f"{self.folder}/{schema.line_table}.parquet"
        if path_exists(self.spark, captured):
            return captured
        raise FileNotFoundError(
            f"no {schema.name}.xml(.gz|.bz2) or {schema.line_table}.parquet in {self.folder}")

    def lines(self, table: str) -> DataFrame:
        """All lines of one table's file as ``line_no, line``.

        Invalid UTF-8 is left to the parser, which reports the line as malformed.
        """
        path = self.source_path(table)
        if path.endswith(".parquet"):
            return read_line_table(self.spark, path)
        return _text_lines(self.spark, path)

    def jsonl_lines(self, name: str = "comments_jsonl") -> DataFrame:
        """Lines of a JSON Lines export, from ``<name>.parquet`` or a ``.jsonl`` text file."""
        captured = f"{self.folder}/{name}.parquet"
        if path_exists(self.spark, captured):
            return read_line_table(self.spark, captured)
        for suffix in (".jsonl", ".jsonl.bz2", ".jsonl.gz"):
            path = f"{self.folder}/{name}{suffix}"
            if path_exists(self.spark, path):
                return _text_lines(self.spark, path)
        raise FileNotFoundError(f"no JSON Lines export {name} in {self.folder}")
