"""The policy table: published feed lines as typed rows, and the policy book per region."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflowkit.functions.policies import POLICY_COLUMNS, csv_fields, policy
from lakeflowkit.operators.order_stats import exact_median_by_ranked
from lakeflowkit.plans import feeds
from lakeflowkit.sources import catalog, storage, zones
from lakeflowkit.sources.zones import Zones

ORIGIN = ("feed", "datadt", "run_id", "line_no")


@dataclass
class PolicyTables:
    policies: str    # one row per readable line
    rejected: str    # every other line as published, headers left out


def load_policies(spark: SparkSession, zone: Zones, database: str, location: str) -> PolicyTables:
    """Fill ``policies`` and ``policies_rejected`` from the lines that the lake holds.

    Only batch hours with a ready marker are read. Each load writes both tables anew below
    ``location`` and then switches the catalog to them, so readers never see half a load and a
    stopped load is simply run again.
    """
    held = zones.feed_hours_held(zones.read_registry(spark, zone.registry))
    lines = feeds.lake_lines(spark, zone.lake, held, zones.ready_hours(spark, zone.lake))
    split = lines.where("line_no > 1").withColumn("fields", csv_fields(F.col("value"), len(POLICY_COLUMNS)))
    read = split.withColumn("policy", policy(F.col("fields")))
    rows = storage.written_once(read.select(
        *ORIGIN, "policy", F.when(F.col("policy").isNull(), F.col("value")).alias("value")), "policy-lines")
    catalog.ensure_database(spark, database, location)
    tables = PolicyTables(f"{database}.policies", f"{database}.policies_rejected")
    catalog.replace_rows(spark, tables.policies, rows.where("policy is not null").select(*ORIGIN, "policy.*"),
                         f"{location}/policies")
    catalog.replace_rows(spark, tables.rejected, rows.where("policy is null").select(*ORIGIN, "value"),
                         f"{location}/policies_rejected")
    return tables


def current_policies(policies: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per policy: the last line of the latest run that lists it."""
    dated = policies.join(runs.select("run_id", "batch_ts"), "run_id")
    state = F.struct("region", "sum_insured", "premium")
    return dated.groupBy("policy_id").agg(
        F.max_by(state, F.struct("batch_ts", "run_id", "line_no")).alias("state")).select("policy_id", "state.*")


def book_by_region(current: DataFrame) -> DataFrame:
    """Policies, sums and the exact median premium per region; a null region is one of its own."""
    current = storage.written_once(current, "current-policies")
    totals = current.groupBy("region").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("sum_insured").alias("total_insured"),
        F.sum("premium").alias("total_premium"))
    medians = exact_median_by_ranked(current, "premium", "region").withColumnRenamed("region", "of")
    return totals.join(medians, F.col("region").eqNullSafe(F.col("of")), "left").select(
        *totals.columns, F.col("median").alias("median_premium"))


def publish_policies(spark: SparkSession, tables_dir: str) -> tuple[Zones, PolicyTables]:
    """Publish the feeds to a new lake and load new policy tables from it."""
    zone = Zones.under(storage.new_work_dir(spark, "policy-feeds"))
    feeds.ingest_feeds(spark, feeds.feed_runs(spark, tables_dir), feeds.feed_lines(spark, tables_dir),
                       zone, stages=("publish",))
    database = f"policies_{uuid.uuid4().hex[:10]}"
    return zone, load_policies(spark, zone, database, storage.new_work_dir(spark, database))


def policy_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the feeds, load the policy table from the lake and return its rows."""
    return spark.table(publish_policies(spark, tables_dir)[1].policies)


def policy_book_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current policy book per region, from a new load of the policy table."""
    return book_by_region(current_policies(policy_load_job(spark, tables_dir), feeds.feed_runs(spark, tables_dir)))


# Reference SQL (DuckDB) over the feed tables.
_SQL_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_SQL_FIELDS = f"""
SELECT feed, datadt, run_id, line_no, list_transform(
         regexp_extract_all(record, ',({_SQL_FIELD})', 1),
         lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
FROM (SELECT *, ',' || regexp_replace(value, '\\r$', '') AS record FROM ({feeds.FEED_INGEST_RERUN_SQL}))
WHERE line_no > 1 AND regexp_full_match(record, '(?:,{_SQL_FIELD}){{9}}')
"""
_SQL_TYPED = f"""
SELECT *,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS policy_id,
       CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS sum_insured,
       CASE WHEN regexp_full_match(f[6], '-?[0-9]+([.][0-9]{{1,2}})?')
            THEN TRY_CAST(f[6] AS DECIMAL(18,2)) END AS premium,
       CASE WHEN regexp_full_match(f[7], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f[7] AS DATE)
            WHEN regexp_full_match(f[7], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN TRY_CAST(f[7][7:10] || '-' || f[7][4:5] || '-' || f[7][1:2] AS DATE) END AS policy_start
FROM ({_SQL_FIELDS})
"""
POLICY_LOAD_SQL = f"""
SELECT feed, datadt, run_id, line_no, policy_id, f[2] AS holder_name, f[3] AS region, f[4] AS county,
       sum_insured, premium, policy_start, f[8] AS channel, f[9] AS notes
FROM ({_SQL_TYPED})
WHERE policy_id IS NOT NULL AND (f[5] IS NULL OR sum_insured IS NOT NULL)
  AND (f[6] IS NULL OR premium IS NOT NULL) AND (f[7] IS NULL OR policy_start IS NOT NULL)
"""
POLICY_BOOK_SQL = f"""
SELECT region, count(*) AS policies, CAST(sum(sum_insured) AS BIGINT) AS total_insured,
       CAST(sum(premium) AS DECIMAL(28,2)) AS total_premium, median(CAST(premium AS DOUBLE)) AS median_premium
FROM (SELECT p.*, row_number() OVER (PARTITION BY policy_id
                                     ORDER BY batch_ts DESC, run_id DESC, line_no DESC) AS age
      FROM ({POLICY_LOAD_SQL}) p JOIN feed_runs USING (run_id))
WHERE age = 1 GROUP BY region
"""
