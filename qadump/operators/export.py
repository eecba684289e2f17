"""JSON exports of raw dump records.

A record is the map of the attributes present on one row line, names as written and values
as decoded strings: ``{"Id": "7", "Name": "Q & A"}``.  Absent attributes have no key, an empty
value stays ``""``, and a row without attributes is ``{}``.  Records are serialised with
Spark's ``to_json`` on the executors.

Two layouts:

* **JSON Lines** (``.jsonl``): one object per line.
* **JSON array** (``.json``): each file is ``[`` newline, the records joined by ``,`` and a
  newline, then newline ``]`` newline, so each file parses as one array.  The brackets and
  commas are added per partition as text rows; no file's content is ever gathered into a
  single value.

Sharding: ``num_shards=1`` gives one file with a stable name (``<name>.jsonl``); ``n > 1``
gives exactly ``n`` files ``<name>-SSSSS-of-NNNNN.jsonl``; ``0`` lets Spark choose.  Rows are
hash-partitioned on ``line_no`` so a retried task writes the same shard.  Output goes to a
scratch folder first and is renamed into place only after the write has committed, so a
failed export leaves no partial file under the final name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.operators import files


def record_json(names: Column, values: Column) -> Column:
    """JSON text of one record from parallel name and value arrays (document order)."""
    return F.to_json(F.map_from_arrays(names, values))


def json_records(checked: DataFrame) -> DataFrame:
    """``line_no, json`` of each fault-free line of a checked table."""
    return checked.where(F.size("faults") == 0).select(
        "line_no", record_json(F.col("names"), F.col("values")).alias("json"))


def _shard(df: DataFrame, num_shards: int) -> DataFrame:
    if num_shards <= 0:
        return df
    if "line_no" in df.columns:
        return df.repartition(num_shards, "line_no")
    return df.repartition(num_shards)


def _shard_name(name: str, index: int, total: int, suffix: str) -> str:
    return f"{name}-{index:05d}-of-{total:05d}{suffix}"


def _publish(spark: SparkSession, tmp: str, out_dir: str, name: str, suffix: str,
             num_shards: int) -> list[str]:
    parts = files.part_files(spark, tmp)
    if num_shards == 1:
        target = f"{out_dir}/{name}{suffix}"
        if not parts:
            files.create_empty(spark, target)
        elif len(parts) == 1:
            files.replace(spark, parts[min(parts)], target)
        elif files.can_concat(spark, out_dir):
            files.concat(spark, [parts[k] for k in sorted(parts)], target)
        else:
            files.join(spark, [parts[k] for k in sorted(parts)], target)
        return [target]
    total = num_shards if num_shards > 1 else max(len(parts), 1)
    order = sorted(parts) if num_shards <= 0 else list(range(total))
    written = []
    for i, key in enumerate(order):
        target = f"{out_dir}/{_shard_name(name, i, total, suffix)}"
        if key in parts:
            files.replace(spark, parts[key], target)
        else:
            files.create_empty(spark, target)
        written.append(target)
    if not written:
        target = f"{out_dir}/{_shard_name(name, 0, 1, suffix)}"
        files.create_empty(spark, target)
        written.append(target)
    return written


def write_text_export(df: DataFrame, out_dir: str, name: str, suffix: str,
                      num_shards: int = 1, compression: str | None = None,
                      reshard: bool = True) -> list[str]:
    """Write the single string column of ``df`` (plus optional ``line_no``) as text files.

    Returns the final file paths.  ``compression`` is any codec of Spark's text writer, such
    as ``bzip2`` (compressed on the executors, one stream per file).  With ``reshard=False``
    the frame is written in its existing partitions (one file each), which must already
    number ``num_shards`` when that is positive.
    """
    spark = df.sparkSession
    out_dir = out_dir.rstrip("/")
    tmp = f"{out_dir}/_tmp-{name}-{uuid.uuid4().hex[:12]}"
    text_col = [c for c in df.columns if c != "line_no"]
    if len(text_col) != 1:
        raise ValueError(f"expected one text column besides line_no, got {df.columns}")
    files.mkdirs(spark, out_dir)
    # One file from many writers: all tasks encode and compress their own rows, and the finished
    # parts are put together (text lines and bzip2 streams both stay valid when joined).
    parallel_single = num_shards == 1 and reshard and (files.can_concat(spark, out_dir) or files.can_join(out_dir))
    if parallel_single:
        data = df.select(F.col(text_col[0]).alias("value"))
    else:
        data = (_shard(df, num_shards) if reshard else df).select(F.col(text_col[0]).alias("value"))
    writer = data.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    try:
        writer.text(tmp)
        return _publish(spark, tmp, out_dir, name, suffix, num_shards)
    finally:
        files.remove_own_folder(spark, tmp)


def export_jsonl(json_rows: DataFrame, out_dir: str, name: str, num_shards: int = 1,
                 compression: str | None = None) -> list[str]:
    """Write ``json`` rows as JSON Lines: ``<name>.jsonl`` (or shards, or ``.jsonl.bz2``)."""
    suffix = ".jsonl" + (".bz2" if compression == "bzip2" else ".gz" if compression == "gzip" else "")
    return write_text_export(json_rows, out_dir, name, suffix, num_shards, compression)


def _bracket_partition(batches):
    """Arrow batches of JSON texts -> the lines of one JSON array file."""
    import pyarrow as pa
    import pyarrow.compute as pc

    schema = pa.schema([("value", pa.string())])
    pending = None
    for batch in batches:
        texts = batch.column(0)
        n = len(texts)
        if n == 0:
            continue
        head = []
        if pending is None:
            head.append("[")
        else:
            head.append(pending + ",")
        body = pc.binary_join_element_wise(texts.slice(0, n - 1), pa.scalar(","), pa.scalar(""))
        pending = texts[n - 1].as_py()
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(head, pa.string()), body.cast(pa.string())])], schema=schema)
    if pending is not None:
        yield pa.RecordBatch.from_arrays([pa.array([pending, "]"], pa.string())], schema=schema)


def export_json_array(json_rows: DataFrame, out_dir: str, name: str,
                      num_shards: int = 0) -> list[str]:
    """Write ``json`` rows as JSON array files ``<name>...json``; an empty input gives ``[]``."""
    spark = json_rows.sparkSession
    text = [c for c in json_rows.columns if c != "line_no"][0]
    sharded = _shard(json_rows, num_shards).select(F.col(text).alias("value"))
    lines = sharded.mapInArrow(_bracket_partition, "value string")
    out = write_text_export(lines, out_dir, name, ".json", num_shards=num_shards or -1, reshard=False)
    # A partition with no record writes nothing; give every empty shard the empty array.
    for path in out:
        fs_len = _file_length(spark, path)
        if fs_len == 0:
            files.write_small_text(spark, path, "[]")
    return out


def _file_length(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(jpath).getLen())


def count_exported_records(spark: SparkSession, paths: list[str], layout: str = "jsonl") -> DataFrame:
    """``file, records`` read back from written export files (name without folder).

    JSON Lines files count one record per non-empty line; JSON array files count the lines
    between the brackets.  Files with no records are listed with 0.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_name").alias("file"), F.col("value"))
    if layout == "jsonl":
        is_record = F.col("value") != ""
    else:
        is_record = ~F.col("value").isin("[", "]", "[]", "")
    counted = lines.groupBy("file").agg(F.count(F.when(is_record, 1)).alias("records"))
    names = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in paths], "file string")
    return names.join(counted, "file", "left").select(
        "file", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
