"""How premiums develop per region, from one small summary per region and day.

A summary holds the number of premiums and a quantile sketch of at most some kilobytes, however
many policies it stands for. Any period is answered by merging the summaries of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeflowkit.functions.feeds import batch_day
from lakeflowkit.plans import policies
from lakeflowkit.sources import day_tables, storage, zones

SUMMARIES = "region string, premiums bigint, sketch binary, day date"
SKETCH_SIZE = 1000
"""Keeps the rank of a quantile within about 0.3 % of the right one."""


def store_premium_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Summarise the premiums of ``rows`` (``datadt, region, premium``) per region and day.

    ``days`` (``day``) lists the days that were published. Their summaries are replaced, also if no
    premium is left on them; those of other days stay.
    """
    found = rows.where("premium is not null").select(
        "region", batch_day("datadt").alias("day"), F.col("premium").cast("double").alias("premium")).join(
        days, "day", "left_semi").groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("premiums"), F.kll_sketch_agg_double("premium", F.lit(SKETCH_SIZE)).alias("sketch"))
    found = storage.written_once(found, "premium-days")
    day_tables.write_days(found.repartition("day"), days.join(found, "day", "left_anti"), path)


def premium_trend(spark: SparkSession, path: str, days: int = 30) -> DataFrame:
    """Per region and day with premiums: count, median and 90 % quantile of the last ``days`` days."""
    stored = day_tables.read_days(spark, path, SUMMARIES, "premiums")
    period = Window.partitionBy("region").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    merged = stored.select("region", "day", F.sum("premiums").over(period).alias("premiums"),
                           F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(period).alias("sketch"))
    return merged.select("region", "day", "premiums", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
        for name, q in (("median_premium", 0.5), ("p90_premium", 0.9))))


def premium_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the policy table, summarise each day and report the trend from the summaries."""
    zone, tables = policies.publish_policies(spark, tables_dir)
    published = zones.read_registry(spark, zone.registry).select(batch_day("datadt").alias("day")).distinct()
    path = storage.new_work_dir(spark, "premium-days")
    store_premium_days(spark.table(tables.policies), published, path)
    return premium_trend(spark, path)
