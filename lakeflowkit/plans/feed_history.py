"""Reports over all runs of the feeds: outages and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeflowkit.operators import feed_history, feeds as fo
from lakeflowkit.plans import feeds
from lakeflowkit.sources import storage


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of every feed, with its start, its recovery and its causes."""
    return feed_history.outages(feeds.compute_verdicts(
        feeds.feed_runs(spark, tables_dir), feeds.feed_lines(spark, tables_dir), checkpoint=False))


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every judged file, the first run that delivered the same bytes, and which delivery it is."""
    stats = storage.written_once(fo.run_stats(
        feeds.feed_lines(spark, tables_dir), feed_history.file_fingerprint().alias("content")), "run-stats")
    judged = fo.verdicts(feeds.feed_runs(spark, tables_dir), stats)
    files = fo.runs_with(judged, *fo.COUNTED).join(stats.select("run_id", "content"), "run_id")
    return feed_history.deliveries(storage.written_once(
        files.select("run_id", "feed", "batch_ts", "content"), "file-contents"))


# Reference SQL (DuckDB). It compares each run with all others, and whole files as text.
FEED_OUTAGES_SQL = f"""
WITH r AS (SELECT i.run_id, i.feed, m.batch_ts AT TIME ZONE 'UTC' AS batch_ts, i.status, row(m.batch_ts, i.run_id) AS turn
           FROM ({feeds.FEED_INGEST_SQL}) i JOIN feed_runs m USING (run_id)),
     f AS (SELECT *, (SELECT min(a.turn) FROM r a WHERE a.feed = r.feed AND a.status = 'ACCEPTED'
                      AND a.turn > r.turn) AS recovery
           FROM r WHERE status <> 'ACCEPTED')
SELECT feed, arg_min(run_id, turn) AS first_run_id, arg_max(run_id, turn) AS last_run_id,
       min(batch_ts) AS started_at, recovery[1] AT TIME ZONE 'UTC' AS recovered_at, count(*) AS runs,
       count(*) FILTER (status = 'FETCH_FAILED') AS fetch_failed, count(*) FILTER (status = 'NO_DATA') AS no_data,
       count(*) FILTER (status = 'BAD_TRAILER') AS bad_trailer,
       count(*) FILTER (status = 'COUNT_MISMATCH') AS count_mismatch
FROM f GROUP BY feed, recovery
"""
FEED_REDELIVERIES_SQL = f"""
WITH c AS (SELECT run_id, string_agg(value || CASE WHEN terminated THEN chr(10) ELSE '' END, '' ORDER BY line_no)
                  AS content FROM feed_lines GROUP BY run_id)
SELECT run_id, feed, first_value(run_id) OVER w AS first_run_id, row_number() OVER w AS delivery
FROM ({feeds.FEED_RECONCILE_SQL}) JOIN feed_runs USING (run_id) JOIN c USING (run_id)
WINDOW w AS (PARTITION BY content ORDER BY batch_ts, run_id)
"""
