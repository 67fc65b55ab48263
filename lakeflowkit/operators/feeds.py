"""Feed validation: per-run trailer and newline counts, verdicts, and what to publish.

Inputs are a manifest of runs (``run_id, feed, source_url, batch_ts, fetch_status``) and the
landed lines (``run_id, line_no, value, terminated``), where a run's file is its lines in
``line_no`` order and ``terminated`` says whether a newline byte follows the line.

Everything per run comes from one aggregate over the lines (line count, newline count, last
line), which combines map-side, so a run spanning many splits or tasks costs one partial
row per task. The per-run tables that follow have one row per run, orders of magnitude
smaller than the lines; joins of lines against them are left to the planner (broadcast
when they are small, shuffle otherwise, with AQE splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflowkit.functions import feeds as ff

REJECTED = (ff.COUNT_MISMATCH, ff.BAD_TRAILER)
COUNTED = (ff.ACCEPTED, *REJECTED)


def run_stats(lines: DataFrame, *more: Column) -> DataFrame:
    """``run_id, lines, line_count, last_line_no, trailer, declared_count`` per run with lines,
    and what the aggregates ``more`` find.

    ``line_count`` is the number of newline bytes (lines with ``terminated``), as a line
    counter reports it; ``trailer`` is the line with the greatest ``line_no``.
    """
    agg = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("terminated").cast("int")).cast("bigint").alias("line_count"),
        F.max("line_no").alias("last_line_no"),
        F.max_by("value", "line_no").alias("trailer"), *more)
    return agg.withColumn("declared_count", ff.declared_count("trailer"))


def verdicts(runs: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per manifest run with its outcome and the audit fields."""
    return judged(runs.select("run_id", "feed", "source_url", "batch_ts", "fetch_status").join(
        stats, "run_id", "left"))


def judged(runs: DataFrame) -> DataFrame:
    """The verdict on every run, from its manifest row and its line statistics.

    ``status``, in order of precedence: FETCH_FAILED (no source or no 2xx answer, whatever
    landed), NO_DATA (no lines), BAD_TRAILER (no declared count), COUNT_MISMATCH, ACCEPTED.
    """
    counted = F.col("status").isin(*COUNTED)
    return runs.withColumn("datadt", ff.batch_hour("batch_ts")).withColumn(
        "status", F.when(F.col("source_url").isNull() | ~ff.fetch_ok("fetch_status"), F.lit(ff.FETCH_FAILED))
        .when(F.coalesce("lines", F.lit(0)) == 0, F.lit(ff.NO_DATA))
        .when(F.col("declared_count").isNull(), F.lit(ff.BAD_TRAILER))
        .when(F.col("declared_count") != F.col("line_count"), F.lit(ff.COUNT_MISMATCH))
        .otherwise(F.lit(ff.ACCEPTED))).select(
        "run_id", "feed", "batch_ts", "datadt", "status", ff.status_code("status").alias("code"),
        F.when(counted, F.col("declared_count")).alias("declared_count"),
        F.when(counted, F.col("line_count")).alias("line_count"),
        F.when(F.col("status") == ff.ACCEPTED, F.col("lines") - 1)
        .otherwise(F.lit(0)).cast("bigint").alias("rows_published"),
        "last_line_no")


def reconcile(v: DataFrame) -> DataFrame:
    """``run_id, declared_count, line_count, status`` for the runs whose counts were compared."""
    return v.where(F.col("status").isin(*COUNTED)).select("run_id", "declared_count", "line_count", "status")


def audit_rows(v: DataFrame) -> DataFrame:
    return v.select("run_id", "feed", "datadt", "status", "code", "declared_count",
                    "line_count", "rows_published")


def missing_runs(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest runs with no landed line, whatever their pull status."""
    seen = lines.select("run_id").distinct()
    return runs.join(seen, "run_id", "left_anti").select("run_id", "feed")


def runs_with(v: DataFrame, *statuses: str) -> DataFrame:
    return v.where(F.col("status").isin(*statuses)).select(
        "run_id", "feed", "datadt", "batch_ts", "last_line_no")


def lines_of(lines: DataFrame, chosen: DataFrame, drop_last: bool) -> DataFrame:
    """The lines of the chosen runs, with their feed and hour; optionally without each run's
    last line (the trailer), keeping the header and every other line, duplicates included."""
    out = lines.join(chosen, "run_id")
    if drop_last:
        out = out.where(F.col("line_no") < F.col("last_line_no"))
    return out.select("run_id", "feed", "datadt", "line_no", "value", "last_line_no")


def publish_choice(v: DataFrame) -> DataFrame:
    """Per feed and hour, the ACCEPTED run with the latest ``batch_ts``, then greatest id."""
    acc = v.where(F.col("status") == ff.ACCEPTED)
    return (acc.groupBy("feed", "datadt")
            .agg(F.max_by(F.struct("run_id", "batch_ts", "last_line_no", "rows_published"),
                          F.struct("batch_ts", "run_id")).alias("w"))
            .select("feed", "datadt", "w.run_id", "w.batch_ts", "w.last_line_no",
                    "w.rows_published"))


def not_older_than(choice: DataFrame, published: DataFrame) -> DataFrame:
    """Keep the chosen feed-hours whose run is the one already published there or a later one
    (by ``batch_ts``, then ``run_id``); feed-hours not yet published are kept."""
    cur = (published.groupBy("feed", "datadt")
           .agg(F.max(F.struct("batch_ts", "run_id")).alias("cur")))
    j = choice.join(cur, ["feed", "datadt"], "left")
    return j.where(F.col("cur").isNull() |
                   (F.struct("batch_ts", "run_id") >= F.col("cur"))).drop("cur")
