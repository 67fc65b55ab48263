"""Feed ingestion as a restartable stream.

Two queries:

1. Landing: feed lines arriving as Parquet files are appended, exactly once, to a landed
   lines table with one folder per range of run ids (Spark's file sink).
2. Ingestion: wakes up for manifest rows and for landed lines, whichever come first. Its
   state holds one row per run: the manifest row, the counts of the lines that came so far
   and the last of them. That is all a verdict needs, so a run that lands in parts is judged
   again after each part without reading the earlier ones, and its last audit row counts. Only the folders of
   runs with news are read, to move their lines to their zone; the rest of the landed lines is not touched.

A run that lands days late never replaces a later run's feed-hour, and one that is accepted
after all leaves the quarantine. Every write of a micro-batch is keyed by its batch id or by run and
feed-hour partitions, so a batch replayed after a crash rewrites the same files: nothing is
lost or doubled. The state grows by a short row per run; for many runs keep it in the RocksDB state store.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflowkit.functions.feeds import declared_count
from lakeflowkit.operators import feeds as fo
from lakeflowkit.plans.feeds import settle
from lakeflowkit.sources import storage
from lakeflowkit.sources.zones import Zones

RUN_SCHEMA = ("run_id bigint, feed string, source_url string, batch_ts timestamp, "
              "fetch_status int, landed_at timestamp")
LANDED_SCHEMA = "line_no int, value string, terminated boolean, run_id bigint"
LINES_PER_TASK = 1_000_000
RUNS_PER_FOLDER = 1024
"""Runs whose landed lines share a folder. A folder for each run would mean a file or more for each."""


def _trigger(w, available_now: bool, processing_time: str | None):
    if available_now:
        return w.trigger(availableNow=True)
    if processing_time:
        return w.trigger(processingTime=processing_time)
    return w


def start_line_landing(spark: SparkSession, source: str, landed: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    lines = spark.readStream.schema(LANDED_SCHEMA).parquet(source).withColumn(
        "run_id_range", F.floor(F.col("run_id") / RUNS_PER_FOLDER).cast("bigint")).repartition(
        F.col("run_id_range"), F.pmod("run_id", F.lit(8)), F.floor(F.col("line_no") / LINES_PER_TASK))
    w = (lines.writeStream.format("parquet").outputMode("append").partitionBy("run_id_range")
         .option("path", landed).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, processing_time).start()


def run_states(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """A row per run of what the two streams told about it: manifest columns and line statistics."""
    manifest = F.struct("feed", "source_url", "batch_ts", "fetch_status")
    told = lines.select("run_id", "line_no", "value", "terminated").unionByName(
        runs.select("run_id", manifest.alias("manifest")), allowMissingColumns=True)
    return told.groupBy("run_id").agg(
        F.max("manifest").alias("manifest"), F.count("line_no").alias("lines"),
        F.count_if("terminated").alias("line_count"), F.max("line_no").alias("last_line_no"),
        F.max_by("value", "line_no").alias("trailer"))


def landed_lines(spark: SparkSession, landed: str, run_ids: list[int]) -> DataFrame:
    """The landed lines of some runs; only the folders that hold these runs are read."""
    wanted = spark.createDataFrame(pa.table({"run_id": pa.array(run_ids, pa.int64())}))
    ranges = sorted({i // RUNS_PER_FOLDER for i in run_ids})
    lines = spark.read.schema(f"{LANDED_SCHEMA}, run_id_range bigint").parquet(landed).where(
        F.col("run_id_range").isin(ranges))
    return lines.drop("run_id_range").join(wanted, "run_id", "left_semi")


def start_feed_ingest(spark: SparkSession, runs_source: str, landed: str, zone: Zones,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    storage.mkdirs(spark, landed)
    states = run_states(spark.readStream.schema(RUN_SCHEMA).parquet(runs_source),
                        spark.readStream.schema(LANDED_SCHEMA).parquet(landed))

    def process(batch: DataFrame, batch_id: int) -> None:
        listed = batch.where("manifest is not null").select("*", "manifest.*")
        v = storage.written_once(
            fo.judged(listed.withColumn("declared_count", declared_count("trailer"))), "feed-verdicts")
        counted = [r.run_id for r in v.where(F.col("status").isin(*fo.COUNTED)).select("run_id").collect()]
        settle(spark, v, landed_lines(spark, landed, counted), zone, batch_id=batch_id)

    w = states.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def read_stream_audit(spark: SparkSession, zone: Zones) -> DataFrame:
    """The last audit row of every run."""
    rows = spark.read.parquet(zone.audit)
    last = rows.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["run_id", "batch_id"], "left_semi").drop("audited_at", "batch_id")
