"""What the runs of a feed tell over time: outages, and files that were delivered before.

Both work on tables with one row per run. The lines are read once, for the aggregate per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflowkit.functions import feeds as ff

FAILURES = (ff.FETCH_FAILED, ff.NO_DATA, ff.BAD_TRAILER, ff.COUNT_MISMATCH)


def outages(verdicts: DataFrame) -> DataFrame:
    """One row per unbroken series of a feed's runs that were not accepted.

    ``recovered_at`` is the batch time of the accepted run that ended it, null while it lasts. The
    number of accepted runs up to a run tells which series it belongs to. A feed has a run or a
    few an hour, so the runs of one feed are sorted in one task.
    """
    in_turn = Window.partitionBy("feed").orderBy("batch_ts", "run_id")
    accepted = F.col("status") == ff.ACCEPTED
    turn = F.struct("batch_ts", "run_id")
    runs = verdicts.select("feed", "run_id", "batch_ts", "status", F.count_if(accepted).over(in_turn).alias("series"),
                           F.lead("batch_ts").over(in_turn).alias("next_ts"))
    return runs.where(~accepted).groupBy("feed", "series").agg(
        F.min(turn).alias("first"), F.max(turn).alias("last"), F.max_by("next_ts", turn).alias("recovered_at"),
        F.count(F.lit(1)).alias("runs"), *(F.count_if(F.col("status") == s).alias(s.lower()) for s in FAILURES)).select(
        "feed", F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"),
        F.col("first.batch_ts").alias("started_at"), "recovered_at", "runs", *(s.lower() for s in FAILURES))


def file_fingerprint() -> Column:
    """An aggregate over the lines of a run: 128 bits that depend on every byte of its file.

    Each line is hashed with its position and its newline, and the hashes are combined in any
    order, so a large file is read by many tasks and never sorted.
    """
    adds_bytes = F.col("terminated") | (F.col("value") != "")
    halves = (F.bit_xor(F.when(adds_bytes, F.xxhash64(F.lit(n), "line_no", "value", "terminated"))) for n in (1, 2))
    return F.struct(*(F.coalesce(h, F.lit(0)) for h in halves))


def deliveries(files: DataFrame) -> DataFrame:
    """Number the deliveries of each content: ``run_id, feed, first_run_id, delivery``.

    ``files`` has ``run_id, feed, batch_ts, content``. Runs are numbered within each day, and days are
    put in line by their counts, so a content that arrives all the time is no task of its own.
    """
    day = files.withColumn("day", F.floor(F.unix_micros("batch_ts") / 86_400_000_000))
    in_day = Window.partitionBy("content", "day").orderBy("batch_ts", "run_id")
    days = day.groupBy("content", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("run_id", F.struct("batch_ts", "run_id")).alias("first"))
    earlier = Window.partitionBy("content").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("content").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    begun = days.select("content", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                        F.first("first").over(up_to).alias("first_run_id"))
    numbered = day.withColumn("place", F.row_number().over(in_day))
    return numbered.join(begun, ["content", "day"]).select(
        "run_id", "feed", "first_run_id", (F.col("before") + F.col("place")).alias("delivery"))
