"""Folders of very many text files, one for every run or feed-hour: listed, written and read by the tasks.

Files lie in folders ``key=<value>`` as in any partitioned dataset, so Spark's own sources can read
them, too. A file is written under a hidden name and then moved to its place in one step: a task that
is repeated or stopped never leaves half a file, and readers pass over hidden names.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from lakeflowkit.sources import storage

# Functions below run inside executor tasks; ship them by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
BLOCK = 1 << 23
"""Bytes of text that a task holds at once."""
AT_ONCE = 16
"""Small files or folders that a task has in work at the same time."""
SMALL = 1 << 18
"""Bytes of a file that is read whole, beside others."""
_LINE = StructType([StructField("file", StringType()), StructField("line_no", IntegerType()),
                    StructField("value", StringType()), StructField("terminated", BooleanType())])


def _opened(root: str):
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(root)
    return fs, base.rstrip("/")


def _folder(keys: list[str], values: tuple) -> str:
    """The folder of some key values, with the characters escaped that Spark escapes."""
    def escaped(value: str | None) -> str:
        return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value or NO_VALUE)
    return "/".join(f"{k}={escaped(v)}" for k, v in zip(keys, values))


def _texts(keys: list[str]) -> list[Column]:
    return [F.col(k).cast("string").alias(k) for k in keys]


def _ddl(keys: list[str]) -> str:
    return ", ".join(f"`{k}` string" for k in keys)


# ---- writing ------------------------------------------------------------------------------

def write_files(lines: DataFrame, root: str, keys: list[str], suffix: str, parts: bool) -> None:
    """Write ``value`` of sorted ``lines`` to a file for each value of ``keys``, in place of what its folder held.

    With ``parts`` several tasks may write to one folder; their files sort by the task's number.
    """
    spark = lines.sparkSession
    there = storage.path_exists(spark, root)
    storage.mkdirs(spark, root)  # fails here, and not in every task, if there can be no such folder
    written = lines.select(*_texts(keys), "value").mapInArrow(
        _write(storage.arrow_uri(root), keys, suffix, parts), f"{_ddl(keys)}, name string")
    if there:
        written = written.groupBy(*keys).agg(F.collect_set("name").alias("names")).mapInArrow(
            _empty_others(storage.arrow_uri(root), keys), "files long")
    written.count()


def _write(root: str, keys: list[str], suffix: str, parts: bool):
    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        fs, base = _opened(root)
        task = TaskContext.get()
        name = f"part-{task.partitionId() if parts else 0:05d}{suffix}"
        held, out, done, kind = None, None, [], pa.large_binary()

        def begin(values):
            folder = f"{base}/{_folder(keys, values)}"
            fs.create_dir(folder, recursive=True)
            return fs.open_output_stream(
                f"{folder}/.{name}-{task.taskAttemptId()}", compression="gzip" if suffix.endswith(".gz") else None)

        def finish(values, file):
            file.close()
            folder = f"{base}/{_folder(keys, values)}"
            fs.move(f"{folder}/.{name}-{task.taskAttemptId()}", f"{folder}/{name}")
            return values

        def whole(values, text):
            file = begin(values)
            file.write(text)
            return finish(values, file)

        with ThreadPoolExecutor(AT_ONCE) as pool:
            for batch in batches:
                if not batch.num_rows:
                    continue
                columns = [pc.fill_null(batch.column(k), "") for k in range(len(keys))]
                new = np.zeros(batch.num_rows, bool)
                new[0] = True
                for c in columns:
                    new[1:] |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
                text = pc.binary_join_element_wise(
                    pc.fill_null(batch.column(len(keys)), "").cast(kind), pa.scalar(b"\n", kind), pa.scalar(b"", kind))
                ends = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1, 8 * text.offset)
                data = memoryview(text.buffers()[2])
                starts = np.flatnonzero(new)
                texts = [data[ends[a]:ends[b]] for a, b in zip(starts, [*starts[1:], len(text)])]
                files = list(zip(*(c.take(pa.array(starts)).to_pylist() for c in columns)))
                if files[0] == held:
                    out.write(texts.pop(0))
                    files.pop(0)
                if files:  # the last one may go on in the next batch
                    if out:
                        done.append(finish(held, out))
                    done += pool.map(whole, files[:-1], texts[:-1])
                    held = files[-1]
                    out = begin(held)
                    out.write(texts[-1])
        if out:
            done.append(finish(held, out))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([v[k] for v in done], pa.string()) for k in range(len(keys))),
             pa.array([name] * len(done), pa.string())], [*keys, "name"])
    return run


def empty_folders(partitions: DataFrame, root: str) -> None:
    """Leave nothing in the files of the folders that ``partitions`` names by its columns."""
    keys = partitions.columns
    partitions.select(*_texts(keys), F.array().cast("array<string>").alias("names")).mapInArrow(
        _empty_others(storage.arrow_uri(root), keys), "files long").count()


def _empty_others(root: str, keys: list[str]):
    """Leave nothing in the files of some folders but those in ``names``."""
    def run(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, base = _opened(root)

        def empty(values, kept):
            emptied = 0
            folder = pafs.FileSelector(f"{base}/{_folder(keys, values)}", allow_not_found=True)
            for file in fs.get_file_info(folder):
                if file.size and file.base_name not in kept and file.base_name[0] not in "._":
                    fs.open_output_stream(file.path, compression=None).close()
                    emptied += 1
            return emptied

        with ThreadPoolExecutor(AT_ONCE) as pool:
            for batch in batches:
                *columns, names = (c.to_pylist() for c in batch.columns)
                emptied = sum(pool.map(empty, zip(*columns), names))
                yield pa.RecordBatch.from_arrays([pa.array([emptied], pa.int64())], ["files"])
    return run


# ---- reading ------------------------------------------------------------------------------

def list_files(spark: SparkSession, root: str, partition_schema: StructType) -> DataFrame:
    """The partition columns, ``file`` and ``size`` of every file below ``root`` that is not empty."""
    keys, uri = partition_schema.fieldNames(), storage.arrow_uri(root)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tops = spark.range(0, 1, 1, 1).mapInArrow(_top_folders(uri), "folder string").repartition(tasks)
    found = tops.mapInArrow(_files(uri, keys), f"{_ddl(keys)}, file string, size long")
    return found.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in partition_schema), "file", "size")


def _top_folders(root: str):
    def run(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, base = _opened(root)
        for _ in batches:
            found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
            names = [f.base_name for f in found if f.type == pafs.FileType.Directory and "=" in f.base_name]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["folder"])
    return run


def _files(root: str, keys: list[str]):
    def run(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, base = _opened(root)

        def below(top):
            rows = []
            for file in fs.get_file_info(pafs.FileSelector(f"{base}/{top}", recursive=True)):
                *folders, name = file.path[len(base) + 1:].split("/")
                if file.size and file.type == pafs.FileType.File and name[0] not in "._":
                    values = {k: unquote(v) for k, _, v in (f.partition("=") for f in folders)}
                    rows.append((*(None if values[k] == NO_VALUE else values[k] for k in keys),
                                 "/".join([*folders, name]), file.size))
            return rows

        with ThreadPoolExecutor(AT_ONCE) as pool:
            for batch in batches:
                tops = batch.column(0).to_pylist()
                for k in range(0, len(tops), AT_ONCE):
                    rows = [row for found in pool.map(below, tops[k:k + AT_ONCE]) for row in found]
                    columns = list(zip(*rows)) or [[]] * (len(keys) + 2)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c, pa.string()) for c in columns[:-1]), pa.array(columns[-1], pa.int64())],
                        [*keys, "file", "size"])
    return run


def read_files(spark: SparkSession, root: str, partition_schema: StructType, through_folder: bool,
               only: Column | None, about: DataFrame | None = None, on: Collection[str] = ()) -> DataFrame:
    """Partition columns, ``file``, ``line_no``, ``value`` and ``terminated`` of every line below ``root``.

    Lines are numbered through their file or, with ``through_folder``, through all files of its folder. A
    large uncompressed file is read in ranges by several tasks. Only where a file or folder
    has several ranges are their lines counted first, to know where each begins.

    ``about`` is joined to the files by the partition columns ``on`` before any text is read, so the lines
    need no join of their own. Spark would take them for as few bytes as the list of their files.
    """
    keys, uri = partition_schema.fieldNames(), storage.arrow_uri(root)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    files = list_files(spark, root, partition_schema).where(F.lit(True) if only is None else only)
    last = F.when(F.col("file").endswith(".gz"), 0).otherwise(F.floor((F.col("size") - 1) / most))
    whole = F.regexp_extract("file", "^(.*)/[^/]*$", 1) if through_folder else F.col("file")
    ranges = files.withColumn("whole", whole).withColumn("start", F.explode(F.sequence(F.lit(0), last))).withColumn(
        "start", F.col("start") * most)
    ranges = storage.written_once(ranges.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("whole"))), "file-ranges")
    place = ["file", "start", "size"]
    counts = ranges.where("n > 1").select(*place).repartition(tasks).mapInArrow(
        _count(uri, most), "file string, start long, lines long")
    before = Window.partitionBy("whole").orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    several = ranges.where("n > 1").join(counts, ["file", "start"]).select(
        *keys, *place, F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    placed = ranges.where("n = 1").select(*keys, *place, F.lit(0).cast("long").alias("before")).union(several)
    known, told = [], []
    if about is not None:
        told = [c for c in about.columns if c not in on]
        keys = [k for k in keys if k not in told]
        about = about.select(*on, F.struct(F.lit(True).alias("found"), *told).alias("about"))
        placed = placed.select(*keys, *place, "before").join(about.hint("merge"), list(on))
        known = [StructField("about", about.schema["about"].dataType)]
    schema = StructType([*(StructField(k, StringType()) for k in keys), *known, *_LINE])
    lines = placed.select(*_texts(keys), *(f.name for f in known), *place, "before").repartition(tasks).mapInArrow(
        _read(uri, [*keys, *(f.name for f in known)], most), schema)
    return lines.select(*(F.col(k).cast(partition_schema[k].dataType).alias(k) for k in keys),
                        *(F.col("about")[c].alias(c) for c in told), *_LINE.names)


def _line_start(f, at: int, size: int) -> int:
    """Where the first line begins that does not begin before ``at``."""
    if at == 0 or at >= size:
        return min(at, size)
    f.seek(at - 1)
    at -= 1
    while more := f.read(1 << 16):
        found = more.find(b"\n")
        if found >= 0:
            return at + found + 1
        at += len(more)
    return size


def _blocks(fs, path: str, start: int, size: int, most: int) -> Iterator[bytes]:
    """The lines that begin within ``most`` bytes from ``start``, in blocks of whole lines."""
    if path.endswith(".gz"):
        f, left = fs.open_input_stream(path, compression="gzip"), sys.maxsize
    elif size <= most:
        f, left = fs.open_input_stream(path, compression=None), size
    else:
        f = fs.open_input_file(path)
        first = _line_start(f, start, size)
        left = _line_start(f, start + most, size) - first
        f.seek(first)
    with f:
        rest = []
        while left and (more := f.read(min(left, BLOCK))):
            left -= len(more)
            cut = more.rfind(b"\n") + 1
            if cut:
                yield b"".join([*rest, more[:cut]])
                rest = []
            if cut < len(more):
                rest.append(more[cut:])
        if rest:
            yield b"".join(rest)


def _texts_of(fs, base: str, places: list[tuple], most: int) -> Iterator[tuple[int, int, bytes]]:
    """The blocks of some ``places`` (``file, start, size, before``) in their order, each with the number of its place
    and the lines before it. Small files are read side by side."""
    def whole(place):
        file, start, size, _ = place
        return list(_blocks(fs, f"{base}/{file}", start, size, most))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        k = 0
        while k < len(places):
            end = k
            while end < min(len(places), k + AT_ONCE) and places[end][2] <= SMALL:
                end += 1
            file, start, size, _ = places[k]
            found = pool.map(whole, places[k:end]) if end > k else [_blocks(fs, f"{base}/{file}", start, size, most)]
            for k, blocks in enumerate(found, k):
                before = places[k][3]
                for text in blocks:
                    yield k, before, text
                    before += text.count(b"\n")
            k += 1


def _count(root: str, most: int):
    def run(batches):
        import pyarrow as pa

        fs, base = _opened(root)
        for batch in batches:
            files, starts, sizes = (c.to_pylist() for c in batch.columns)
            lines = [sum(b.count(b"\n") + (b[-1:] != b"\n") for b in _blocks(fs, f"{base}/{f}", at, size, most))
                     for f, at, size in zip(files, starts, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lines, pa.int64())], ["file", "start", "lines"])
    return run


def _read(root: str, keys: list[str], most: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        fs, base = _opened(root)

        def rows(batch, blocks):
            """The lines of some blocks, each given with the row of its file and the lines before it."""
            of, before, texts = zip(*blocks)
            counts = np.array([t.count(b"\n") + (t[-1:] != b"\n") for t in texts])
            open_end = np.array([t[-1:] != b"\n" for t in texts])
            data = np.frombuffer(b"".join(t if t[-1:] == b"\n" else t + b"\n" for t in texts), np.uint8)
            ends = np.flatnonzero(data == 10)
            n = len(ends)
            offsets = np.zeros(n + 1, np.int32)
            offsets[1:] = ends - np.arange(n)  # the newlines are left out
            value = pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data[data != 10]))
            last = np.cumsum(counts)
            number = np.arange(1, n + 1) + np.repeat(np.array(before) - (last - counts), counts)
            terminated = np.ones(n, bool)
            terminated[last[open_end] - 1] = False
            row = pa.array(np.repeat(np.array(of), counts))
            return pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(row) for k in range(len(keys) + 1)), pa.array(number, pa.int32()), value,
                 pa.array(terminated)], [*keys, "file", "line_no", "value", "terminated"])

        for batch in batches:
            blocks, held = [], 0
            places = list(zip(*(c.to_pylist() for c in batch.columns[len(keys):])))
            for block in _texts_of(fs, base, places, most):
                blocks.append(block)
                held += len(block[2])
                if held >= BLOCK:
                    yield rows(batch, blocks)
                    blocks, held = [], 0
            if blocks:
                yield rows(batch, blocks)
    return run
