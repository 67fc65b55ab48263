"""Executor-side fetches with injected transports: statuses, failures, blank URLs, landing."""

import io
import os

import pandas as pd

from lakeflowkit.operators import fetch
from lakeflowkit.operators.fetch import fetch_urls, pull_feeds
from lakeflowkit.sources.storage import arrow_uri


def test_fetch_records_every_outcome(spark):
    def transport(url, timeout):
        # Made-up endpoints standing in for a server.
        if url.endswith("/ok"):
            return 200, b'{"results": []}', None
        if url.endswith("/missing"):
            return 404, b"Not Found", None
        if url.endswith("/down"):
            return 500, b"oops", None
        return None, None, "ConnectionRefusedError: refused"

    reqs = spark.createDataFrame(
        [(1, "http://h.invalid/ok"), (2, "http://h.invalid/missing"), (3, "http://h.invalid/down"),
         (4, "http://h.invalid/refused"), (5, None), (6, " \t")],
        "request_id bigint, url string")
    got = {r.request_id: (r.status, r.body, r.error)
           for r in fetch_urls(reqs, timeout=1.0, partitions=3, transport=transport).collect()}
    assert got == {1: (200, '{"results": []}', None), 2: (404, "Not Found", None),
                   3: (500, "oops", None), 4: (None, None, "ConnectionRefusedError: refused")}


def test_unreachable_host_becomes_a_row(spark):
    reqs = spark.createDataFrame([(1, "http://no-such-host.invalid/x")],
                                 "request_id bigint, url string")
    row = fetch_urls(reqs, timeout=2.0, partitions=1).first()
    assert row.status is None and row.error


def test_pull_lands_whole_objects(spark, scratch):
    def opener(url, timeout):
        if url.endswith("good.csv"):
            return 200, io.BytesIO(b"h\n1\nTRL|3\n"), None
        return 404, None, "HTTP 404"

    manifest = spark.createDataFrame(
        [(1, "a", "http://h.invalid/good.csv"), (2, "b", "http://h.invalid/gone.csv"),
         (3, "c", None)], "run_id bigint, feed string, source_url string")
    out = {r.run_id: r for r in pull_feeds(manifest, arrow_uri(scratch), 1.0, 2,
                                           opener=opener).collect()}
    assert out[1].n_bytes == 10 and out[1].fetch_status == 200
    assert open(os.path.join(scratch, "run_id=1", "feed"), "rb").read() == b"h\n1\nTRL|3\n"
    assert out[2].landed_path is None and out[2].fetch_status == 404
    assert out[3].error == "no source url"


def test_retry_keeps_the_attempt_number(spark):
    def transport(url, timeout):
        return 200, b"{}", None

    reqs = spark.createDataFrame([(7, "http://h.invalid/x", 3)],
                                 "request_id bigint, url string, attempt int")
    row = fetch_urls(reqs, timeout=1.0, partitions=1, transport=transport).first()
    assert (row.request_id, row.attempt, row.status) == (7, 3, 200)


def test_answers_are_handed_on_before_all_are_fetched():
    # Made-up answers of 4 MB each.
    asked = []

    def answer(url, timeout):
        asked.append(url)
        return 200, b"x" * (1 << 22), None

    requests = pd.DataFrame({"request_id": range(5), "url": [f"u{i}" for i in range(5)], "attempt": 1})
    parts = fetch._fetch_batches(1.0, answer)(iter([requests]))
    assert len(next(parts)) == 2 and len(asked) == 2
    assert [i for p in parts for i in p["request_id"]] == [2, 3, 4]
