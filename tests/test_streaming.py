"""Streams resume from their checkpoint: chunks arrive between stops, totals equal batch."""


import os
from datetime import datetime

from pyspark.sql import functions as F

from lakeflowkit.operators import words
from lakeflowkit.streaming import feeds as fs
from lakeflowkit.streaming import words as ws


def test_word_count_stream_with_restarts(spark, scratch):
    # Made-up lines arriving in three chunks.
    chunks = [["a b", "b  c"], ["", "a"], ["c c", "select x"]]
    src, res, ckpt = f"{scratch}/src", f"{scratch}/res", f"{scratch}/ckpt"
    for i, chunk in enumerate(chunks):
        df = spark.createDataFrame([("p", j, v) for j, v in enumerate(chunk)],
                                   "path string, line_no bigint, value string")
        df.write.parquet(f"{src}/c{i}")
        ws.start_word_counts(spark, f"{src}/*", res, ckpt).awaitTermination()
        ws.start_term_count(spark, f"{src}/*", f"{res}_t", f"{ckpt}_t", "select").awaitTermination()
    # A restart with nothing new changes nothing.
    ws.start_word_counts(spark, f"{src}/*", res, ckpt).awaitTermination()
    all_lines = spark.createDataFrame([(v,) for c in chunks for v in c], "value string")
    expected = {r.word: r.n for r in words.word_counts(all_lines).collect()}
    got = {r.word: r.n for r in ws.read_word_counts(spark, res).collect()}
    assert got == expected
    t = ws.read_term_count(spark, f"{res}_t", "select").first()
    assert (t.matching_lines, t.found) == (1, True)


def test_term_count_before_any_data(spark, scratch):
    t = ws.read_term_count(spark, f"{scratch}/nothing", "select").first()
    assert (t.term, t.matching_lines, t.found) == ("select", 0, False)
    assert ws.read_word_counts(spark, f"{scratch}/nothing").count() == 0



def test_compaction_keeps_latest_values(spark, scratch):
    # Made-up lines, one chunk per restart, compacting every second batch.
    src, res, ckpt = f"{scratch}/src", f"{scratch}/res", f"{scratch}/ckpt"
    chunks = [["a"], ["a b"], ["b b"], ["c"], ["a"]]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame([("p", j, v) for j, v in enumerate(chunk)],
                              "path string, line_no bigint, value string"
                              ).write.parquet(f"{src}/c{i}")
        ws.start_word_counts(spark, f"{src}/*", res, ckpt, compact_every=2).awaitTermination()
    assert ws._snapshot_ids(spark, res)
    got = {r.word: r.n for r in ws.read_word_counts(spark, res).collect()}
    assert got == {"a": 3, "b": 3, "c": 1}


def test_landed_runs_share_folders(spark, scratch):
    lines = spark.range(3000).select(F.lit(1).alias("line_no"), F.lit("x").alias("value"), F.lit(True).alias("terminated"),
                                     F.col("id").alias("run_id"))
    lines.write.parquet(f"{scratch}/lines/a")
    fs.start_line_landing(spark, f"{scratch}/lines/*", f"{scratch}/landed", f"{scratch}/a").awaitTermination()
    assert len([n for n in os.listdir(f"{scratch}/landed") if "=" in n]) == 3
    assert {r.run_id for r in fs.landed_lines(spark, f"{scratch}/landed", [5, 2999]).collect()} == {5, 2999}
