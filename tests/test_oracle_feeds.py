"""Table-based feed queries agree with DuckDB reference SQL."""

import pytest

from lakeflowkit.plans import feeds
from tests.oracle import assert_same

CASES = [
    (feeds.feed_missing, feeds.FEED_MISSING_SQL),
    (feeds.feed_trailer, feeds.FEED_TRAILER_SQL),
    (feeds.feed_line_count, feeds.FEED_LINE_COUNT_SQL),
    (feeds.feed_reconcile, feeds.FEED_RECONCILE_SQL),
    (feeds.feed_strip_trailer, feeds.FEED_STRIP_TRAILER_SQL),
    (feeds.feed_reject, feeds.FEED_REJECT_SQL),
    (feeds.feed_archive, feeds.FEED_ARCHIVE_SQL),
    (feeds.feed_publish, feeds.FEED_PUBLISH_SQL),
    (feeds.feed_lake_inventory, feeds.FEED_LAKE_INVENTORY_SQL),
    (feeds.feed_status_by_feed, feeds.FEED_STATUS_BY_FEED_SQL),
    (feeds.feed_ingest_job, feeds.FEED_INGEST_SQL),
    (feeds.feed_ingest_rerun, feeds.FEED_INGEST_RERUN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, fn, sql, sf):
    d = f"{data_dir}/{sf}"
    assert_same(fn(spark, d), d, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hour_completeness(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    assert_same(feeds.feed_hour_completeness(spark, d), d, feeds.FEED_HOUR_COMPLETENESS_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reconciled_runs_have_the_status_of_the_ingestion(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    audit = {r.run_id: r.status for r in feeds.feed_ingest_job(spark, d).collect()}
    judged = {r.run_id: r.status for r in feeds.feed_reconcile(spark, d).collect()}
    assert judged == {i: s for i, s in audit.items() if s not in ("FETCH_FAILED", "NO_DATA")}
    pulled = feeds.feed_runs(spark, d).where("source_url is not null")
    assert set(judged) <= {r.run_id for r in pulled.collect()}
