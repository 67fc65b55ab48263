"""Compaction: the lake's many small files by hour and feed as a few large files per day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeflowkit.functions.feeds import batch_day
from lakeflowkit.plans import feeds
from lakeflowkit.sources import day_tables, storage, zones
from lakeflowkit.sources.zones import Zones

COMPACTED = "feed string, datadt string, run_id bigint, line_no int, value string, day date"
TEXT_PER_FILE = 1 << 30
"""Bytes of feed text for one file. Compressed, they take about 256 MB."""


def _placed(spark: SparkSession, zone: Zones, hours: list[str], text_per_file: int) -> DataFrame:
    """One row per feed-hour: where its text lies in its day, and the number of its day's first file.

    The sizes come from the file listing; no text is read.
    """
    held = zones.feed_hours_held(zones.read_registry(spark, zone.registry)).where(F.col("datadt").isin(hours))
    sizes = zones.lake_files(spark, zone.lake).where(F.col("datadt").isin(hours)).groupBy("datadt", "feed").agg(
        F.sum("size").alias("bytes"))
    runs = held.join(sizes, ["datadt", "feed"], "left").select(
        "datadt", "feed", "run_id", F.col("rows_published").alias("lines"), F.coalesce("bytes", F.lit(0)).alias("bytes"),
        batch_day("datadt").alias("day"))
    of_day = Window.partitionBy("day").orderBy("datadt", "feed").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("day").agg(F.greatest(F.ceil(F.sum("bytes") / text_per_file), F.lit(1)).alias("files"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = days.withColumn("first_file", F.coalesce(F.sum("files").over(earlier), F.lit(0)))
    return runs.withColumn("before", F.coalesce(F.sum("bytes").over(of_day), F.lit(0))).join(F.broadcast(days), "day")


def compact_lake(spark: SparkSession, zone: Zones, path: str, days: Collection[date] | None = None,
                 text_per_file: int = TEXT_PER_FILE) -> DataFrame:
    """Write the lake's lines to the compacted dataset at ``path`` and return all that it holds.

    Only hours with a ready marker are read, and only those of ``days`` if given: compact a day again
    after one of its feed-hours was published again. Every day is replaced as a whole, so a compaction
    that stopped is simply run again. The lake itself does not change.

    All files of a day but its last hold ``text_per_file`` bytes of text, as each line's place in its day decides
    which file it goes to. A file is written by one task.
    """
    wanted = None if days is None else {f"{d:%Y%m%d}" for d in days}
    hours = [h for h in zones.ready_hours(spark, zone.lake) if wanted is None or h[:8] in wanted]
    if hours:
        placed = storage.written_once(_placed(spark, zone, hours, text_per_file), "feed-hour-places")
        files = placed.agg(F.max(F.col("first_file") + F.col("files")).alias("n")).first().n
        lines = zones.read_lake(spark, zone.lake, hours, placed)
        start = F.col("before") + F.col("bytes") * (F.col("line_no") - 1) / F.col("lines")
        file = F.col("first_file") + F.least(F.floor(start / text_per_file), F.col("files") - 1)
        rows = lines.repartitionById(int(files), file.cast("int")).sortWithinPartitions("datadt", "feed", "line_no").select(
            "feed", "datadt", "run_id", "line_no", "value", "day")
        emptied = placed.groupBy("day").agg(F.sum("lines").alias("lines")).where("lines = 0")
        day_tables.write_days(rows, emptied, path)
    return day_tables.read_days(spark, path, COMPACTED, "line_no").select(
        "day", "feed", "datadt", "run_id", "line_no", "value")


def feed_lake_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all feeds to a lake of hourly files, compact it and return the compacted lines."""
    work = storage.new_work_dir(spark, "lake-compaction")
    zone = Zones.under(f"{work}/zones")
    feeds.ingest_feeds(spark, feeds.feed_runs(spark, tables_dir), feeds.feed_lines(spark, tables_dir), zone,
                       stages=("publish",))
    return compact_lake(spark, zone, f"{work}/by-day")


# Reference SQL (DuckDB) over the feed tables.
LAKE_BY_DAY_SQL = f"""
SELECT CAST(strptime(datadt[1:8], '%Y%m%d') AS DATE) AS day, feed, datadt, run_id, line_no, value
FROM ({feeds.FEED_INGEST_RERUN_SQL})
"""
