"""Line files keep bytes and order: BOM, CRLF, blank lines, unterminated last lines, splits."""

import gzip
import os

from pyspark.sql import functions as F

from lakeflowkit.sources.line_files import read_line_files, write_line_files


def _write(path, data: bytes, gz: bool = False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if gz else open)(path, "wb") as f:
        f.write(data)


def test_exact_bytes(spark, scratch):
    # Made-up files: a byte-order mark, CRLF endings, a blank line, no final newline.
    _write(f"{scratch}/run_id=1/a.txt", "\ufeffh,x\r\n1,2\r\n\nTRL|4".encode())
    _write(f"{scratch}/run_id=2/b.txt", b"only\n")
    rows = read_line_files(spark, scratch, "run_id bigint").orderBy("run_id", "line_no")
    got = [(r.run_id, r.line_no, r.value, r.terminated) for r in rows.collect()]
    assert got == [(1, 1, "\ufeffh,x\r", True), (1, 2, "1,2\r", True), (1, 3, "", True),
                   (1, 4, "TRL|4", False), (2, 1, "only", True)]


def test_gzip_restores_bom(spark, scratch):
    # A made-up compressed file that starts with a byte-order mark.
    _write(f"{scratch}/k=a/x.txt.gz", "\ufeffone\ntwo\n".encode(), gz=True)
    got = [r.value for r in read_line_files(spark, scratch, "k string",
                                            exact_bytes=False).orderBy("line_no").collect()]
    assert got == ["\ufeffone", "two"]


def test_order_survives_many_splits(spark, scratch):
    # A made-up file large enough to be read as many 64 KB splits.
    lines = [f"line {i} " + "x" * (i % 37) for i in range(1, 30001)]
    _write(f"{scratch}/f=big/data.txt", ("\n".join(lines) + "\n").encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_line_files(spark, scratch, "f string")
        assert df.select("file").distinct().count() == 1
        got = [(r.line_no, r.value) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines, start=1))


def test_write_then_read_round_trip(spark, scratch):
    # Made-up lines with tabs, CR, blanks and non-Latin text.
    rows = [("p/a.txt", i, v) for i, v in enumerate(["x\ty", "  ", "", "é\r", "查询"], 1)]
    rows += [("p/b.txt", 1, "solo")]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string")
    write_line_files(df, scratch, key="path", order="line_no", replace="all")
    back = read_line_files(spark, scratch, "path string").select("path", "line_no", "value")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_a_folder_without_any_file_has_no_lines(spark, scratch):
    df = read_line_files(spark, f"{scratch}/nothing", "k string")
    assert df.columns == ["k", "file", "line_no", "value", "terminated"] and df.count() == 0


def test_large_key_split_over_part_files(spark, scratch):
    # One made-up key holds almost all rows; it must land in several files, in order.
    rows = [("hot", i, f"h{i}") for i in range(1, 3001)] + [("cold", 1, "c1")]
    df = spark.createDataFrame(rows, "k string, line_no bigint, value string")
    write_line_files(df, scratch, key="k", order="line_no", partitions=6,
                     task=F.floor(F.col("line_no") / 1000).cast("int"), replace="all")
    hot = [n for n in os.listdir(f"{scratch}/k=hot") if n.startswith("part-")]
    assert len(hot) > 1
    back = read_line_files(spark, scratch, "k string", position_within="dir")
    got = sorted((r.k, r.line_no, r.value) for r in back.collect())
    assert got == sorted((k, i, v) for k, i, v in rows)


def test_many_files_are_listed_written_and_read_without_a_task_for_each(spark, scratch):
    # Made-up keys with characters that folder names escape, an empty one and a null.
    keys = [f"k{i}" for i in range(300)] + ["a/b=c%d", "é x", None]
    rows = [(k, i, f"{k} {i}") for k in keys for i in (1, 2)]
    df = spark.createDataFrame(rows, "k string, line_no int, value string")
    before = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)
    for compression in (None, "gzip"):
        root = f"{scratch}/{compression}"
        for lines in (df, df.where("line_no = 1 or k is null")):
            write_line_files(lines, root, key="k", order="line_no", compression=compression)
            back = read_line_files(spark, root, "k string").select("k", "line_no", "value").collect()
            assert sorted(map(str, back)) == sorted(map(str, lines.collect()))
        assert spark.read.text(root).count() == len(keys) + 1
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(None) if j > before
              for s in tracker.getJobInfo(j).stageIds]
    read = [s.numTasks for s in stages if s and "text at" not in s.name]
    assert read and max(read) < 100


def test_a_rerun_with_fewer_part_files_leaves_no_old_lines(spark, scratch):
    df = spark.range(1, 101).select(F.lit("a").alias("k"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("value"))
    for parts in (5, 2):
        write_line_files(df, f"{scratch}/z", key="k", order="line_no", partitions=6,
                         task=F.floor((F.col("line_no") - 1) * parts / 100).cast("int"))
        back = read_line_files(spark, f"{scratch}/z", "k string", position_within="dir").orderBy("line_no").collect()
        assert [(r.line_no, r.value) for r in back] == [(i, str(i)) for i in range(1, 101)]


def test_what_is_known_of_files_is_joined_before_their_lines_are_read(spark, scratch):
    # Made-up folders: one is described twice, one not at all, and one has two part files.
    for name, data in (("k=a/p-0", b"1\n2\n"), ("k=a/p-1", b"3\n"), ("k=b/p-0", b"x\n"), ("k=c/p-0", b"y\n")):
        _write(f"{scratch}/{name}.txt", data)
    about = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), ("d", 4), (None, 5)], "k string, before int")
    df = read_line_files(spark, scratch, "k string", position_within="dir", about=about, on=["k"])
    assert sorted((r.k, r.before, r.line_no, r.value) for r in df.collect()) == [
        ("a", 1, 1, "1"), ("a", 1, 2, "2"), ("a", 1, 3, "3"), ("b", 2, 1, "x"), ("b", 3, 1, "x")]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Join")
