"""Running word counts and term counts over text lines arriving as files.

Both are Structured Streaming aggregations with their state in the checkpoint. In update
mode each micro-batch emits only the rows whose totals changed; the sink writes them to
``result/batch_id=<id>`` (replacing that folder if the batch is replayed after a crash), and
readers take each key's value from its latest batch. Every ``compact_every`` batches the
sink also writes a snapshot (``result/_snapshots/upto=<id>``: the previous snapshot merged
with the batches since), so readers never scan more than one snapshot and the batches after
it. A stop and restart resumes from the checkpoint: no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflowkit.functions.text import contains_literal
from lakeflowkit.operators import words
from lakeflowkit.sources import storage

LINE_SCHEMA = "path string, line_no bigint, value string"


def read_line_stream(spark: SparkSession, source: str, schema: str = LINE_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of lines as they appear below ``source`` (a folder or a glob)."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


COMPACT_EVERY = 50
SNAPSHOTS = "_snapshots"


def _snapshot_ids(spark: SparkSession, result: str) -> list[int]:
    names = storage.list_names(spark, f"{result}/{SNAPSHOTS}")
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("upto="))


def _committed_snapshot(spark: SparkSession, result: str, upto: int | None) -> int | None:
    """The newest snapshot at or before ``upto`` whose write completed (has ``_SUCCESS``)."""
    for i in reversed(_snapshot_ids(spark, result)):
        if (upto is None or i <= upto) and storage.path_exists(
                spark, f"{result}/{SNAPSHOTS}/upto={i}/_SUCCESS"):
            return i
    return None


def latest_values(spark: SparkSession, result: str, keys: list[str], values: list[str],
                  upto: int | None = None) -> DataFrame | None:
    """Each key's values from its latest batch up to ``upto`` (all batches if None): the
    newest snapshot at or before it, plus the batches written after that snapshot."""
    snap = _committed_snapshot(spark, result, upto)
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(f"{result}/{SNAPSHOTS}/upto={snap}")
                     .withColumn("batch_id", F.lit(snap).cast("long")))
    if any(n.startswith("batch_id=") for n in storage.list_names(spark, result)):
        log = spark.read.parquet(result)
        if snap is not None:
            log = log.where(F.col("batch_id") > snap)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        parts.append(log.select(*keys, *values, F.col("batch_id").cast("long")))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    latest = [F.max_by(v, "batch_id").alias(v) for v in values]
    return rows.groupBy(*keys).agg(*latest) if keys else rows.agg(*latest)


def _batch_log_sink(result: str, keys: list[str], values: list[str], compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result}/batch_id={batch_id}")
        if compact_every and batch_id and batch_id % compact_every == 0:
            snap = latest_values(batch.sparkSession, result, keys, values, upto=batch_id)
            snap.write.mode("overwrite").parquet(f"{result}/{SNAPSHOTS}/upto={batch_id}")
    return write


def _run(df: DataFrame, result: str, checkpoint: str, available_now: bool,
         processing_time: str | None, keys: list[str], values: list[str],
         compact_every: int) -> StreamingQuery:
    w = (df.writeStream.outputMode("update")
         .foreachBatch(_batch_log_sink(result, keys, values, compact_every))
         .option("checkpointLocation", checkpoint))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_word_counts(spark: SparkSession, source: str, result: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the running word count; with ``available_now`` it drains what has landed."""
    lines = read_line_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return _run(words.word_counts(lines), result, checkpoint, available_now, processing_time,
                ["word"], ["n"], compact_every)


def read_word_counts(spark: SparkSession, result: str) -> DataFrame:
    """``word, n``: the current totals, each word's value from its latest batch."""
    latest = latest_values(spark, result, ["word"], ["n"])
    if latest is None:  # nothing written yet
        return spark.createDataFrame([], "word string, n bigint")
    return latest


def start_term_count(spark: SparkSession, source: str, result: str, checkpoint: str,
                     term: str, available_now: bool = True,
                     processing_time: str | None = None,
                     max_files_per_trigger: int | None = None,
                     compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the running count of lines that contain ``term``."""
    lines = read_line_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    agg = lines.agg(F.sum(F.when(contains_literal("value", term), 1).otherwise(0))
                    .cast("bigint").alias("matching_lines"))
    return _run(agg, result, checkpoint, available_now, processing_time,
                [], ["matching_lines"], compact_every)


def read_term_count(spark: SparkSession, result: str, term: str) -> DataFrame:
    """One row ``term, matching_lines, found`` from the latest batch (0 and false if none)."""
    latest = latest_values(spark, result, [], ["matching_lines"])
    if latest is None:
        latest = spark.range(1).select(F.lit(None).cast("bigint").alias("m"))
    else:
        latest = latest.select(F.col("matching_lines").alias("m"))
    return latest.select(F.lit(term).alias("term"),
                         F.coalesce("m", F.lit(0)).cast("bigint").alias("matching_lines"),
                         (F.coalesce("m", F.lit(0)) > 0).alias("found"))
