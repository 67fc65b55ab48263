"""Line files: write a table of lines as text files and read them back with positions.

Writing: one file per value of a file key, lines in order. Rows are hash-partitioned on the
key (so each file is written by one task, as a file must be) and sorted within partitions; the
key becomes the directory ``key=<value>``, as in any partitioned dataset of Spark.

Zones hold a file for every run, so their number grows with the data. The tasks themselves list,
write and read such files (see :mod:`lakeflowkit.sources.small_files`), which leaves nothing per file to
the driver. That needs storage that the executors' filesystem library can open; on any other,
Spark's text source does the same work.

Reading with the text source: it has no row index, and a large file is read as several splits,
possibly by several tasks. Each row is tagged with its file, its split's start offset and a
``monotonically_increasing_id``, which is consecutive within a split. One small table with a
row per split gives each split's line offset within its file (the running count of earlier
splits), so ``line_no = split offset + (id - first id of the split) + 1``. That table is small,
so Spark normally broadcasts it and the lines stay where they were read; the text is scanned
twice instead.

Exact bytes: the scan splits on ``\\n`` only, so a trailing CR stays in the value, but it drops
a UTF-8 byte-order mark at the start of a file. For uncompressed files the reader compares
the file size with the bytes it returned: ``d = size - sum(octet_length(value))`` is the
number of newline bytes, plus 3 when a BOM was dropped (then ``d > lines``). The BOM is put
back on line 1, and whether the last line ended with a newline is recovered the same way.
"""

from __future__ import annotations

import sys
from collections.abc import Collection

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from lakeflowkit.sources import small_files, storage

# Functions below run inside executor tasks; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "\ufeff"  # U+FEFF, the byte-order mark
_BOM_BYTES = 3


def write_line_files(lines: DataFrame, root: str, key: str | list[str],
                     order: str | list[str], value: str = "value",
                     compression: str | None = None, partitions: int | None = None,
                     replace: str = "partitions", task: Column | None = None) -> None:
    """Write one text file per key value below ``root``, lines sorted by ``order``.

    ``task`` numbers the task that writes a row, from 0. With it a key that holds a large
    share of the rows can be spread over several tasks, which write part files into its folder; their
    names sort in line order if the numbers do (read them with ``position_within='dir'``).

    ``replace='partitions'`` replaces only what the key directories being written hold, so a
    rerun rewrites its own files and leaves the others alone. ``replace='all'``
    replaces everything below ``root``; ``replace='none'`` appends.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = lines if task is None else lines.repartitionById(n, task)
    rows = rows.select(*keys, *orders, value)
    rows = rows if task is not None else rows.repartition(n, *keys)
    staged = (rows.sortWithinPartitions(*keys, *orders)
              .select(*keys, F.col(value).alias("value")))
    if replace == "partitions" and storage.arrow_can_open(storage.arrow_uri(root)):
        small_files.write_files(staged, root, keys, ".txt.gz" if compression == "gzip" else ".txt", task is not None)
        return
    w = staged.write.partitionBy(*keys)
    if compression:
        w = w.option("compression", compression)
    if replace == "partitions" and not storage.path_exists(lines.sparkSession, root):
        w = w.mode("append")
    elif replace == "partitions":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif replace == "all":
        w = w.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        w = w.mode("append")
    w.option("lineSep", "\n").text(root)


def read_line_files(spark: SparkSession, root: str, partition_schema: StructType | str,
                    exact_bytes: bool = True,
                    position_within: str = "file", only: Column | None = None,
                    about: DataFrame | None = None, on: Collection[str] = ()) -> DataFrame:
    """Read every text file below ``root`` with its position: partition columns, ``file``,
    ``line_no`` (1-based within the file), ``value`` and ``terminated``.

    ``partition_schema`` names the ``key=value`` directory levels with their types, so that
    e.g. an hour ``2024010100`` is read as text. A byte-order mark the scan dropped is put
    back. With ``exact_bytes`` (uncompressed files) ``terminated`` tells whether the line ended
    with a newline; otherwise it is null. With ``position_within='dir'`` lines are
    numbered through all files of a folder, in file-name order. ``only`` is a condition on the
    partition columns that picks the folders to read.

    ``about`` tells more about the files: only those with an equal row in it, by the partition columns
    ``on``, are read, and its other columns are added to their lines (in place of partition columns of that name).
    """
    if isinstance(partition_schema, str):
        partition_schema = StructType.fromDDL(partition_schema)
    if partition_schema.fields and storage.arrow_can_open(storage.arrow_uri(root)):
        lines = small_files.read_files(spark, root, partition_schema, position_within == "dir", only, about, on)
        return lines if exact_bytes else lines.withColumn("terminated", F.lit(None).cast("boolean"))
    if about is not None:
        lines = read_line_files(spark, root, partition_schema, exact_bytes, position_within, only)
        return lines.drop(*(c for c in about.columns if c not in on)).join(about, list(on))
    names = storage.list_names(spark, root) if partition_schema.fields else []
    if partition_schema.fields and not any("=" in n for n in names):  # nothing was ever written
        return spark.createDataFrame([], StructType([
            *partition_schema.fields, StructField("file", StringType()), StructField("line_no", IntegerType()),
            StructField("value", StringType()), StructField("terminated", BooleanType())]))
    schema = StructType([StructField("value", StringType()), *partition_schema.fields])
    raw = (spark.read.schema(schema).option("lineSep", "\n")
           .option("basePath", root).text(root)
           .where(F.lit(True) if only is None else only)
           .select(*partition_schema.fieldNames(), "value",
                   F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.col("_metadata.file_size").alias("size"),
                   F.monotonically_increasing_id().alias("rid"))
           .withColumn("fkey", _file_key("file")))
    splits = raw.groupBy("fkey", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("rid").alias("rid0"),
        F.sum(F.octet_length("value")).alias("bytes"), F.first("size").alias("size"),
        F.first("file").alias("path"))
    by_file = Window.partitionBy("fkey")
    if position_within == "dir":
        folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
        splits = splits.withColumn("dkey", _file_key(folder)).withColumn(
            "fname", F.regexp_extract("path", r"([^/]*)$", 1))
        before = (Window.partitionBy("dkey").orderBy("fname", "block")
                  .rowsBetween(Window.unboundedPreceding, -1))
    else:
        before = by_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "fkey", "block", "rid0", "path",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.coalesce(F.sum("n").over(by_file.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("file_offset"),
        F.sum("n").over(by_file).alias("file_lines"),
        (F.first("size").over(by_file) - F.sum("bytes").over(by_file)).alias("d"))
    if exact_bytes:
        bom = F.col("d") > F.col("file_lines")
        splits = splits.select(
            "fkey", "block", "rid0", "offset", "file_offset", "file_lines", bom.alias("bom"),
            (F.col("d") - F.when(bom, _BOM_BYTES).otherwise(0) == F.col("file_lines"))
            .alias("last_terminated"))
    else:
        # Compressed files are never split: one row per file, whose first bytes are read.
        marks = splits.select("path").mapInPandas(_starts_with_bom, "path string, bom boolean")
        splits = splits.join(marks, "path", "left").select(
            "fkey", "block", "rid0", "offset", "file_offset", "file_lines", "bom",
            F.lit(None).cast("boolean").alias("last_terminated"))
    out = (raw.join(splits, ["fkey", "block"])
           .withColumn("in_split", F.col("rid") - F.col("rid0"))
           .withColumn("line_no", (F.col("offset") + F.col("in_split") + 1).cast("int"))
           .withColumn("file_line", F.col("file_offset") + F.col("in_split") + 1))
    terminated = (F.col("file_line") < F.col("file_lines")) | F.col("last_terminated")
    return out.select(
        *partition_schema.fieldNames(), "file", "line_no",
        F.when(F.col("bom") & (F.col("file_line") == 1), F.concat(F.lit(BOM), "value"))
        .otherwise(F.col("value")).alias("value"),
        F.when(F.lit(exact_bytes), terminated).alias("terminated"))


def read_values(spark: SparkSession, root: str) -> DataFrame:
    """Only the text of every line below ``root``, in one plain scan.

    A byte-order mark at the start of a file is missing; :func:`marked_words` tells where.
    """
    return spark.read.schema("value string").option("lineSep", "\n").text(root).select("value")


def marked_words(values: DataFrame) -> DataFrame | None:
    """``word``: the first word (up to a blank) after each byte-order mark that :func:`read_values` left out.

    Of every file only the first bytes are read, by the executors. None if they cannot open such files.
    """
    import pyarrow as pa

    files = list(values.inputFiles())
    if files and not storage.arrow_can_open(files[0]):
        return None
    listed = values.sparkSession.createDataFrame(pa.table({"file": pa.array(files, pa.string())}))
    return listed.mapInArrow(_first_words, "word string")


def _first_words(batches):
    import pyarrow as pa
    import pyarrow.fs as pafs

    mark = BOM.encode("utf-8")
    for batch in batches:
        words = []
        for uri in batch.column(0).to_pylist():
            fs, path = pafs.FileSystem.from_uri(uri)
            with fs.open_input_stream(path, compression="detect", buffer_size=4096) as f:
                if f.read(len(mark)) == mark:
                    word = b""
                    while (more := f.read(4096)) and not (b" " in more or b"\n" in more):
                        word += more
                    words.append((word + more).replace(b"\n", b" ").split(b" ")[0].decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], ["word"])


def _file_key(col: str):
    """A fixed-width key for a file path: two independent 64-bit hashes."""
    return F.struct(F.xxhash64(col).alias("h1"), F.hash(col).alias("h2"))


def _starts_with_bom(batches):
    """For compressed files, whose sizes say nothing about the text: open each file (one row
    per file, on an executor) and look at its first three decompressed bytes."""
    import pandas as pd
    import pyarrow.fs as pafs

    bom = BOM.encode("utf-8")
    for pdf in batches:
        flags = []
        for uri in pdf["path"]:
            fs, path = pafs.FileSystem.from_uri(uri)
            with fs.open_input_stream(path, compression="detect") as f:
                flags.append(f.read(len(bom)) == bom)
        yield pd.DataFrame({"path": pdf["path"], "bom": flags})
