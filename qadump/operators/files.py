"""File-system steps around Spark writes: listing, renaming and replacing output files.

Spark writes a folder of ``part-NNNNN-...`` files; published exports need stable names
(``Votes.jsonl``, ``Votes-00000-of-00004.jsonl``).  These helpers use the Hadoop FileSystem
of the target path, so they work on any store Spark can write to.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

_PART = re.compile(r"^part-(\d+)")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the plain files directly inside ``folder`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isFile())


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a file that is not hidden (``_`` or ``.`` prefix)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return False
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def part_files(spark: SparkSession, folder: str) -> dict[int, str]:
    """Spark's output part files in ``folder`` by partition number."""
    out = {}
    for path in list_files(spark, folder):
        m = _PART.match(path.rsplit("/", 1)[-1])
        if m:
            out[int(m.group(1))] = path
    return out


def mkdirs(spark: SparkSession, folder: str) -> None:
    fs, jpath = _fs(spark, folder)
    fs.mkdirs(jpath)


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, atomically replacing a file already at ``dst``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(jvm.org.apache.hadoop.fs.Path(src), dst_path, opts)


def create_empty(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short, fixed text (such as an empty JSON array) as one file."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, jpath = _fs(spark, folder)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def can_concat(spark: SparkSession, folder: str) -> bool:
    """True when the file system of ``folder`` can join files without copying (e.g. HDFS)."""
    fs, jpath = _fs(spark, folder)
    try:
        return bool(fs.hasPathCapability(jpath, "fs.capability.paths.concat"))
    except Exception:  # file systems that predate path capabilities
        return False


def concat(spark: SparkSession, parts: list[str], target: str) -> None:
    """Join ``parts`` in order into ``target`` by moving their blocks (no data copy).

    The first part becomes the target; the others are appended to it and disappear.
    """
    jvm = spark.sparkContext._jvm
    # Stores refuse to join empty files; if all are empty, any one of them is the result.
    fs, _ = _fs(spark, parts[0])
    parts = [p for p in parts if fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(p)).getLen()] or parts[:1]
    fs, first = _fs(spark, parts[0])
    if len(parts) > 1:
        rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
        for i, p in enumerate(parts[1:]):
            rest[i] = jvm.org.apache.hadoop.fs.Path(p)
        fs.concat(first, rest)
    replace(spark, parts[0], target)


#: Bytes that are copied or hashed at once.
_CHUNK = 1 << 20
#: How checksum files on local disks begin, and how many bytes each of their checksums stands for.
_SUMS_HEADER, _SUMMED = b"crc\0\0\0\x02\0", 512


def _open_store(path: str):
    """``file system, path`` of a file, for a Python worker; ValueError if pyarrow doesn't know the store."""
    from pyarrow import fs

    if path.startswith("s3a://"):
        path = "s3" + path[3:]
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path, safe=":/%"))


def can_join(path: str) -> bool:
    """True when tasks can read and write the store of ``path`` byte by byte."""
    try:
        _open_store(path)
    except (ValueError, OSError, NotImplementedError):
        return False
    return True


def _sum(data: bytes) -> bytes:
    return zlib.crc32(data).to_bytes(4, "big")


def join(spark: SparkSession, parts: list[str], target: str) -> None:
    """Copy the bytes of ``parts``, in order, into one file that then takes the place of ``target``.

    One task copies finished bytes in small pieces; nothing is encoded, and nothing passes
    through the driver.  The parts stay.
    """
    folder = parts[0].rsplit("/", 1)[0]

    def copy(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for names in batch.column(0).to_pylist():
                # A repeated attempt writes a file of its own.
                joined = f"{folder}/joined-{TaskContext.get().taskAttemptId()}"
                store, path = _open_store(joined)
                # Spark reads local files only with the checksums beside them, where there are any.
                sums, rest = [_SUMS_HEADER], b""
                with store.open_output_stream(path, compression=None) as out:
                    for name in names:
                        with store.open_input_stream(_open_store(name)[1], compression=None) as part:
                            while data := part.read(_CHUNK):
                                out.write(data)
                                if store.type_name == "local":
                                    rest += data
                                    whole = len(rest) // _SUMMED * _SUMMED
                                    sums += [_sum(rest[i:i + _SUMMED]) for i in range(0, whole, _SUMMED)]
                                    rest = rest[whole:]
                if store.type_name == "local":
                    head, tail = path.rsplit("/", 1)
                    with store.open_output_stream(f"{head}/.{tail}.crc", compression=None) as out:
                        out.write(b"".join(sums + [_sum(rest)] * bool(rest)))
                yield pa.RecordBatch.from_arrays([pa.array([joined])], ["joined"])

    joined = spark.createDataFrame([(parts,)], "parts array<string>").coalesce(1).mapInArrow(copy, "joined string").first()
    replace(spark, joined.joined, target)


def measure_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file, bytes, md5`` of each file as it lies there: its name, size and MD5 checksum in hex.

    Each file is read by one task, a piece at a time.
    """
    def measure(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = _open_store(name)
                size, digest = 0, hashlib.md5(usedforsecurity=False)
                with store.open_input_stream(path, compression=None) as data:
                    while piece := data.read(_CHUNK):
                        size += len(piece)
                        digest.update(piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.rsplit("/", 1)[-1]]), pa.array([size], pa.int64()), pa.array([digest.hexdigest()])],
                    ["file", "bytes", "md5"])

    rows = spark.createDataFrame([(p,) for p in paths], "path string")
    return rows.repartition(max(1, len(paths)), "path").mapInArrow(measure, "file string, bytes bigint, md5 string")
