"""Validated feed ingestion.

A scheduled run pulls one feed file. The job checks the file's last line (``TAG|count``)
against the file's newline count; a failed file is quarantined whole, an accepted one has
its trailer stripped, is archived (gzip) and is published to the lake under its batch hour
and feed, with a ready marker per hour. One audit row per run records the outcome.

The whole manifest is processed at once: one aggregate over all landed lines yields the
per-run verdicts, which are checkpointed (one row per run) and drive the writes. Stages are
idempotent, so a stopped job is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeflowkit.functions import feeds as ff
from lakeflowkit.operators import feeds as fo
from lakeflowkit.operators.fetch import pull_feeds, urllib_open
from lakeflowkit.sources import storage, zones
from lakeflowkit.sources.line_files import read_line_files
from lakeflowkit.sources.tables import read_table
from lakeflowkit.sources.zones import Zones

STAGES = ("quarantine", "archive", "publish", "audit")


class PublishFailed(RuntimeError):
    """The lake could not be written; data was archived and the audit records it."""


@dataclass
class IngestResult:
    verdicts: DataFrame     # one row per run, checkpointed
    published: DataFrame    # one row per feed-hour written to the lake
    audit: DataFrame        # the audit rows of this run
    hours: list[str]        # hours that received a ready marker


def feed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_runs",
                      ["run_id", "feed", "source_url", "batch_ts", "fetch_status"])


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines",
                      ["run_id", "line_no", "value", "terminated"])


def compute_verdicts(runs: DataFrame, lines: DataFrame, checkpoint: bool = True) -> DataFrame:
    v = fo.verdicts(runs, fo.run_stats(lines))
    if checkpoint:
        storage.ensure_checkpoint_dir(v.sparkSession)
        v = v.checkpoint(eager=True)
    return v


def publish_feed_hours(spark: SparkSession, lines: DataFrame, choice: DataFrame, zone: Zones) -> list[str]:
    """Write the chosen feed-hours to the lake, each in place of what it held; return the hours marked ready.

    A run that had only its trailer leaves its feed-hour without a line.
    """
    zones.clear(spark, zone.lake, choice.where("rows_published = 0").select("datadt", "feed"))
    zones.write_lake(lines, zone.lake)
    return zones.mark_ready(spark, zone.lake, choice)


def ingest_feeds(spark: SparkSession, runs: DataFrame, lines: DataFrame, zone: Zones, stages=STAGES,
                 raise_on_publish_failure: bool = True) -> IngestResult:
    """Validate, quarantine, archive, publish and audit every run of the manifest.

    ``stages`` runs a subset of the stages (e.g. to redo only the archive). See :func:`settle`.
    """
    return settle(spark, compute_verdicts(runs, lines), lines, zone, stages, raise_on_publish_failure)


def settle(spark: SparkSession, v: DataFrame, lines: DataFrame, zone: Zones, stages=STAGES,
           raise_on_publish_failure: bool = True, batch_id: int | None = None) -> IngestResult:
    """Do what the verdicts ``v`` say: move the runs' lines to their zones and record the outcome.

    A lake that refuses writes does not stop the archive: the accepted runs are audited
    PUBLISH_FAILED (code 3), the audit is written, and then :class:`PublishFailed` is raised.

    Every call records the feed-hours it published in the zones' registry. A feed-hour is
    rewritten only by the run it holds or a later one, so an older run never replaces a newer
    one, whichever call brings it. An accepted run that an earlier call rejected leaves the
    quarantine. With ``batch_id`` the audit rows and the published feed-hours of the call are
    written to ``batch_id=<id>`` partitions, replaced if the same batch is run again.
    """
    choice = fo.publish_choice(v)
    before = zones.read_registry(spark, zone.registry)
    if batch_id is not None:
        before = before.where(F.col("batch_id") < batch_id)
    choice = storage.written_once(fo.not_older_than(choice, before), "feed-hours")

    def quarantine():
        zones.clear(spark, zone.quarantine, fo.runs_with(v, ff.ACCEPTED).select("run_id"))
        rejected = fo.runs_with(v, *fo.REJECTED)
        zones.write_quarantine(fo.lines_of(lines, rejected, drop_last=False), zone.quarantine)

    def archive():
        accepted = fo.runs_with(v, ff.ACCEPTED)
        zones.write_archive(fo.lines_of(lines, accepted, drop_last=True), zone.archive)

    def publish():
        return publish_feed_hours(spark, fo.lines_of(lines, choice, drop_last=True), choice, zone)

    # The zone writes depend only on the checkpointed verdicts, so they run as concurrent
    # Spark jobs; each one's failure is kept apart (a refused lake must not stop the archive).
    steps = {name: fn for name, fn in (("quarantine", quarantine), ("archive", archive),
                                       ("publish", publish)) if name in stages}
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
    for name in ("quarantine", "archive"):
        if name in futures:
            futures[name].result()
    hours: list[str] = []
    failure: Exception | None = None
    if "publish" in futures:
        failure = futures["publish"].exception()
        if failure is None:
            hours = futures["publish"].result()
            zones.write_batch(choice.select("feed", "datadt", "batch_ts", "run_id", "rows_published"),
                              zone.registry, zones.new_batch_id() if batch_id is None else batch_id)
    audit = fo.audit_rows(v)
    if failure is not None:
        accepted_now = F.col("status") == ff.ACCEPTED
        audit = audit.select(
            "run_id", "feed", "datadt",
            F.when(accepted_now, F.lit(ff.PUBLISH_FAILED)).otherwise(F.col("status"))
            .alias("status"),
            F.when(accepted_now, F.lit(ff.STATUS_CODES[ff.PUBLISH_FAILED]))
            .otherwise(F.col("code")).cast("int").alias("code"),
            "declared_count", "line_count",
            F.when(accepted_now, F.lit(0)).otherwise(F.col("rows_published"))
            .cast("bigint").alias("rows_published"))
    if "audit" in stages:
        if batch_id is None:
            zones.append_audit(audit, zone.audit)
        else:
            zones.write_batch(audit, zone.audit, batch_id)
    if failure is not None and raise_on_publish_failure:
        raise PublishFailed(f"lake {zone.lake} could not be written") from failure
    return IngestResult(v, choice, audit, hours)


def restore_lake(spark: SparkSession, runs: DataFrame, zone: Zones) -> DataFrame:
    """Publish what the archive holds, for a lake that missed or lost accepted files.

    The audit says which runs were accepted, also those that had only a trailer and hence left
    no archived lines. Nothing is pulled or validated again and the archive stays as it is. As in
    an ingestion, the latest run of a feed-hour wins and an older one never replaces a newer, so
    a restore can be repeated or run again after a stop. Returns the feed-hours that it wrote.
    """
    accepted = zones.read_audit(spark, zone.audit).where(
        F.col("status").isin(ff.ACCEPTED, ff.PUBLISH_FAILED)).select("run_id", "feed", "datadt").distinct()
    sizes = zones.read_archive(spark, zone.archive).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    size = F.coalesce("n", F.lit(0))
    archived = accepted.join(runs.select("run_id", "batch_ts"), "run_id").join(sizes.hint("merge"), "run_id", "left").select(
        "run_id", "feed", "datadt", "batch_ts", F.lit(ff.ACCEPTED).alias("status"),
        size.alias("rows_published"), size.alias("last_line_no"))
    choice = storage.written_once(fo.not_older_than(
        fo.publish_choice(archived), zones.read_registry(spark, zone.registry)), "feed-hours")
    lines = zones.read_archive(spark, zone.archive, choice.select("run_id", "feed", "datadt", "last_line_no"))
    publish_feed_hours(spark, lines, choice, zone)
    zones.write_batch(choice.select("feed", "datadt", "batch_ts", "run_id", "rows_published"),
                      zone.registry, zones.new_batch_id())
    return choice


def stage_feeds(spark: SparkSession, landing: str, runs: DataFrame) -> DataFrame:
    """Read every landed file below ``landing`` (``run_id=<id>/`` folders) with its feed, run,
    batch hour, line position and value, bytes intact; files may span several splits."""
    meta = runs.select("run_id", "feed", ff.batch_hour("batch_ts").alias("datadt"))
    return read_line_files(spark, landing, "run_id bigint", about=meta, on=["run_id"]).select(
        "run_id", "feed", "datadt", "line_no", "value", "terminated")


def pull_and_ingest(spark: SparkSession, runs: DataFrame, landing: str, zone: Zones,
                    timeout: float = 60.0, opener: Callable = urllib_open) -> DataFrame:
    """Pull the file of every run into ``landing``, a new folder, and ingest what landed.

    Each run is judged by the outcome of its own pull; a transfer that broke off counts as no
    answer. Returns the audit rows with ``bytes_landed``, null for a failed pull.
    """
    pulls = storage.written_once(pull_feeds(runs, storage.arrow_uri(landing), timeout, opener=opener), "pulls")
    outcome = pulls.select("run_id", F.col("n_bytes").alias("bytes_landed"),
                           F.when(F.col("landed_path").isNotNull() | ~ff.fetch_ok("fetch_status"),
                                  F.col("fetch_status")).alias("fetch_status"))
    pulled = runs.select("run_id", "feed", "source_url", "batch_ts").join(outcome, "run_id")
    # The ingestion reads the lines several times. In one table they need not be gathered from all files
    # again, and joins know how large they are.
    lines = storage.written_once(read_line_files(spark, landing, "run_id bigint").select(
        "run_id", "line_no", "value", "terminated"), "landed-lines")
    ingest_feeds(spark, pulled, lines, zone)
    return zones.read_audit(spark, zone.audit).join(outcome.select("run_id", "bytes_landed"), "run_id")


# ---- queries over the feed_runs / feed_lines tables -------------------------------------

def _work(spark: SparkSession, label: str) -> Zones:
    return Zones.under(storage.new_work_dir(spark, label))


def feed_pull(spark: SparkSession, tables_dir: str, timeout: float = 30.0) -> DataFrame:
    """Copy every manifest run's object to a landing zone; return one outcome row per run."""
    work = storage.new_work_dir(spark, "feed-pull")
    landing = storage.arrow_uri(f"{work}/landing")
    pull_feeds(feed_runs(spark, tables_dir), landing, timeout).write.parquet(f"{work}/pulls")
    return spark.read.parquet(f"{work}/pulls")


def feed_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.missing_runs(feed_runs(spark, tables_dir),
                           read_table(spark, tables_dir, "feed_lines", ["run_id"]))


def feed_trailer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.run_stats(feed_lines(spark, tables_dir)).select(
        "run_id", "trailer", "declared_count")


def feed_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.run_stats(feed_lines(spark, tables_dir)).select("run_id", "lines", "line_count")


def feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = compute_verdicts(feed_runs(spark, tables_dir), feed_lines(spark, tables_dir), False)
    return fo.reconcile(v)


def feed_strip_trailer(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = feed_lines(spark, tables_dir)
    v = compute_verdicts(feed_runs(spark, tables_dir), lines)
    ok = fo.runs_with(v, ff.ACCEPTED)
    return fo.lines_of(lines, ok, drop_last=True).select("run_id", "line_no", "value")


def feed_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the runs the reconciliation rejects and read the quarantine back."""
    lines = feed_lines(spark, tables_dir)
    runs = feed_runs(spark, tables_dir)
    v = compute_verdicts(runs, lines)
    zone = _work(spark, "feed-reject")
    bad = fo.runs_with(v, *fo.REJECTED)
    zones.write_quarantine(fo.lines_of(lines, bad, drop_last=False), zone.quarantine)
    return zones.read_quarantine(spark, zone.quarantine, runs.select("run_id", "feed")).select(
        "run_id", "feed", "line_no", "value")


def feed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every run the reconciliation accepts and read the archive back."""
    lines = feed_lines(spark, tables_dir)
    v = compute_verdicts(feed_runs(spark, tables_dir), lines)
    zone = _work(spark, "feed-archive")
    ok = fo.runs_with(v, ff.ACCEPTED)
    zones.write_archive(fo.lines_of(lines, ok, drop_last=True), zone.archive)
    return zones.read_archive(spark, zone.archive)


def published_feed_hours(spark: SparkSession, lake: str, published: DataFrame) -> DataFrame:
    """``feed, datadt, run_id, lines_published`` for the feed-hours a job published, with
    the line counts as read back from the lake."""
    back = (zones.read_lake(spark, lake).groupBy("feed", "datadt")
            .agg(F.count(F.lit(1)).alias("n")))
    return published.join(back.hint("merge"), ["feed", "datadt"], "left").select(
        "feed", "datadt", "run_id", F.coalesce("n", F.lit(0)).alias("lines_published"))


def lake_lines(spark: SparkSession, lake: str, published: DataFrame,
               hours: list[str] | None = None) -> DataFrame:
    """``feed, datadt, run_id, line_no, value`` for every line in the lake (of some hours)."""
    return zones.read_lake(spark, lake, hours, published.select("feed", "datadt", "run_id")).select(
        "feed", "datadt", "run_id", F.col("line_no").cast("int"), "value")


def feed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = _work(spark, "feed-publish")
    res = ingest_feeds(spark, feed_runs(spark, tables_dir), feed_lines(spark, tables_dir),
                       zone, stages=("publish",))
    return published_feed_hours(spark, zone.lake, res.published)


def feed_lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: published feed-hours and lines, superseded runs not counted."""
    v = compute_verdicts(feed_runs(spark, tables_dir), feed_lines(spark, tables_dir), False)
    return fo.publish_choice(v).groupBy("datadt").agg(
        F.count(F.lit(1)).alias("feeds"),
        F.sum("rows_published").cast("bigint").alias("lines"))


def feed_status_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = compute_verdicts(feed_runs(spark, tables_dir), feed_lines(spark, tables_dir), False)

    def n(status: str):
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint")

    return v.groupBy("feed").agg(
        F.count(F.lit(1)).alias("runs"), n(ff.ACCEPTED).alias("accepted"),
        n(ff.COUNT_MISMATCH).alias("count_mismatch"), n(ff.BAD_TRAILER).alias("bad_trailer"),
        n(ff.FETCH_FAILED).alias("fetch_failed"), n(ff.NO_DATA).alias("no_data"))


def feed_rerun_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted run of each feed-hour in batch order, with the one the lake holds."""
    v = compute_verdicts(feed_runs(spark, tables_dir), feed_lines(spark, tables_dir), False)
    hour = Window.partitionBy("feed", "datadt")
    return v.where(F.col("status") == ff.ACCEPTED).select(
        "feed", "datadt", "run_id", "batch_ts",
        F.row_number().over(hour.orderBy("batch_ts", "run_id")).alias("position"),
        (F.row_number().over(hour.orderBy(F.desc("batch_ts"), F.desc("run_id"))) == 1)
        .alias("in_lake"))


def feed_hour_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch hour: runs, feeds scheduled, feeds with an accepted run, and whether every
    scheduled feed made it to the lake (the hour's partition is complete)."""
    v = compute_verdicts(feed_runs(spark, tables_dir), feed_lines(spark, tables_dir), False)
    accepted = F.when(F.col("status") == ff.ACCEPTED, F.col("feed"))
    return (v.groupBy("datadt")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.countDistinct("feed").alias("feeds_scheduled"),
                 F.countDistinct(accepted).alias("feeds_published"))
            .withColumn("complete", F.col("feeds_published") == F.col("feeds_scheduled")))


def feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole ingestion into fresh zones and return the audit table's rows."""
    zone = _work(spark, "feed-ingest")
    ingest_feeds(spark, feed_runs(spark, tables_dir), feed_lines(spark, tables_dir), zone)
    return zones.read_audit(spark, zone.audit)


def feed_ingest_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the ingestion after its zone writes (before the audit), run it again to the end,
    and return what the lake holds: the second run replaces the feed-hours it rewrites."""
    zone = _work(spark, "feed-rerun")
    runs, lines = feed_runs(spark, tables_dir), feed_lines(spark, tables_dir)
    ingest_feeds(spark, runs, lines, zone, stages=("quarantine", "archive", "publish"))
    res = ingest_feeds(spark, runs, lines, zone)
    return lake_lines(spark, zone.lake, res.published)


# Reference SQL (DuckDB) for the table-only feed queries.
_RUN_STATS_SQL = """
SELECT run_id, count(*) AS lines,
       CAST(sum(CASE WHEN terminated THEN 1 ELSE 0 END) AS BIGINT) AS line_count,
       max(line_no) AS last_line_no, arg_max(value, line_no) AS trailer,
       CASE WHEN regexp_matches(regexp_replace(split_part(arg_max(value, line_no), '|', 2),
                                               '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'),
                                '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(split_part(arg_max(value, line_no), '|', 2),
                                         '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS BIGINT)
       END AS declared_count
FROM feed_lines GROUP BY run_id
"""
FEED_TRAILER_SQL = f"SELECT run_id, trailer, declared_count FROM ({_RUN_STATS_SQL})"
FEED_LINE_COUNT_SQL = (
    f"SELECT run_id, CAST(lines AS BIGINT) AS lines, line_count FROM ({_RUN_STATS_SQL})")
FEED_MISSING_SQL = """
SELECT run_id, feed FROM feed_runs r
WHERE NOT EXISTS (SELECT 1 FROM feed_lines l WHERE l.run_id = r.run_id)
"""
_VERDICTS_SQL = f"""
WITH s AS ({_RUN_STATS_SQL}),
j AS (
  SELECT r.run_id, r.feed, r.batch_ts,
         strftime(r.batch_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS datadt,
         r.source_url, r.fetch_status, s.lines, s.line_count, s.declared_count, s.last_line_no,
         coalesce(r.fetch_status BETWEEN 200 AND 299, false) AS fetched,
         coalesce(s.lines, 0) > 0 AS has_lines,
         CASE WHEN s.declared_count IS NULL THEN 'BAD_TRAILER'
              WHEN s.declared_count <> s.line_count THEN 'COUNT_MISMATCH'
              ELSE 'ACCEPTED' END AS count_verdict
  FROM feed_runs r LEFT JOIN s USING (run_id))
SELECT *,
  CASE WHEN source_url IS NULL OR NOT fetched THEN 'FETCH_FAILED'
       WHEN NOT has_lines THEN 'NO_DATA' ELSE count_verdict END AS status
FROM j
"""
FEED_RECONCILE_SQL = f"""
SELECT run_id, declared_count, line_count, status
FROM ({_VERDICTS_SQL}) WHERE status IN ('ACCEPTED', 'COUNT_MISMATCH', 'BAD_TRAILER')
"""
FEED_STRIP_TRAILER_SQL = f"""
SELECT l.run_id, l.line_no, l.value FROM feed_lines l
JOIN ({_VERDICTS_SQL}) v ON l.run_id = v.run_id
WHERE v.status = 'ACCEPTED' AND l.line_no < v.last_line_no
"""
FEED_REJECT_SQL = f"""
SELECT l.run_id, v.feed, l.line_no, l.value FROM feed_lines l
JOIN ({_VERDICTS_SQL}) v ON l.run_id = v.run_id
WHERE v.status IN ('COUNT_MISMATCH', 'BAD_TRAILER')
"""
FEED_ARCHIVE_SQL = f"""
SELECT l.run_id, v.datadt, l.line_no, l.value FROM feed_lines l
JOIN ({_VERDICTS_SQL}) v ON l.run_id = v.run_id
WHERE v.status = 'ACCEPTED' AND l.line_no < v.last_line_no
"""
FEED_INGEST_SQL = f"""
SELECT run_id, feed, datadt, status,
       CAST(CASE status WHEN 'ACCEPTED' THEN 0 WHEN 'FETCH_FAILED' THEN 1
                        WHEN 'NO_DATA' THEN 4 ELSE 2 END AS INTEGER) AS code,
       CASE WHEN status IN ('FETCH_FAILED', 'NO_DATA') THEN NULL ELSE declared_count END
         AS declared_count,
       CASE WHEN status IN ('FETCH_FAILED', 'NO_DATA') THEN NULL ELSE line_count END
         AS line_count,
       CAST(CASE WHEN status = 'ACCEPTED' THEN lines - 1 ELSE 0 END AS BIGINT)
         AS rows_published
FROM ({_VERDICTS_SQL})
"""
_PUBLISHED_SQL = f"""
SELECT feed, datadt, arg_max(run_id, (batch_ts, run_id)) AS run_id,
       arg_max(last_line_no, (batch_ts, run_id)) AS last_line_no,
       arg_max(lines, (batch_ts, run_id)) AS lines
FROM ({_VERDICTS_SQL}) WHERE status = 'ACCEPTED' GROUP BY feed, datadt
"""
FEED_PUBLISH_SQL = f"""
SELECT feed, datadt, run_id, CAST(lines - 1 AS BIGINT) AS lines_published
FROM ({_PUBLISHED_SQL})
"""
FEED_LAKE_INVENTORY_SQL = f"""
SELECT datadt, count(*) AS feeds, CAST(sum(lines - 1) AS BIGINT) AS lines
FROM ({_PUBLISHED_SQL}) GROUP BY datadt
"""
FEED_STATUS_BY_FEED_SQL = f"""
SELECT feed, count(*) AS runs,
       CAST(count(*) FILTER (WHERE status = 'ACCEPTED') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE status = 'COUNT_MISMATCH') AS BIGINT) AS count_mismatch,
       CAST(count(*) FILTER (WHERE status = 'BAD_TRAILER') AS BIGINT) AS bad_trailer,
       CAST(count(*) FILTER (WHERE status = 'FETCH_FAILED') AS BIGINT) AS fetch_failed,
       CAST(count(*) FILTER (WHERE status = 'NO_DATA') AS BIGINT) AS no_data
FROM ({_VERDICTS_SQL}) GROUP BY feed
"""
FEED_INGEST_RERUN_SQL = f"""
SELECT p.feed, p.datadt, p.run_id, l.line_no, l.value
FROM ({_PUBLISHED_SQL}) p JOIN feed_lines l ON l.run_id = p.run_id
WHERE l.line_no < p.last_line_no
"""
FEED_HOUR_COMPLETENESS_SQL = f"""
SELECT datadt, count(*) AS runs, count(DISTINCT feed) AS feeds_scheduled,
       count(DISTINCT CASE WHEN status = 'ACCEPTED' THEN feed END) AS feeds_published,
       count(DISTINCT feed) = count(DISTINCT CASE WHEN status = 'ACCEPTED' THEN feed END)
         AS complete
FROM ({_VERDICTS_SQL}) GROUP BY datadt
"""
FEED_STAGE_SQL = """
SELECT l.run_id, r.feed, strftime(r.batch_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS datadt,
       l.line_no, l.value
FROM feed_lines l JOIN feed_runs r USING (run_id)
"""
