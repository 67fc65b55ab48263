"""Outages and repeated deliveries, against SQL over whole tables and on made-up runs."""

from datetime import datetime, timedelta

import pytest

from lakeflowkit.operators import feed_history
from lakeflowkit.plans import feed_history as reports
from tests.oracle import assert_same

T = datetime(2024, 1, 1, 22)


@pytest.mark.parametrize("fn,sql", [(reports.feed_outages, reports.FEED_OUTAGES_SQL),
                                    (reports.feed_redeliveries, reports.FEED_REDELIVERIES_SQL)])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, fn, sql, sf):
    assert_same(fn(spark, f"{data_dir}/{sf}"), f"{data_dir}/{sf}", sql)


def test_outages_begin_and_end_between_accepted_runs(spark):
    # Made-up runs, one an hour; the last two of "a" share their batch time.
    a = ["NO_DATA", "FETCH_FAILED", "ACCEPTED", "ACCEPTED", "BAD_TRAILER", "ACCEPTED", "COUNT_MISMATCH", "NO_DATA"]
    rows = [("a", i, T + timedelta(hours=min(i, 6)), s) for i, s in enumerate(a)]
    rows += [("A", 20, T, "ACCEPTED"), ("b", 30, T, "NO_DATA")]
    v = spark.createDataFrame(rows, "feed string, run_id long, batch_ts timestamp, status string").repartition(4)
    got = sorted(tuple(r) for r in feed_history.outages(v).collect())
    assert got == [("a", 0, 1, T, T + timedelta(hours=2), 2, 1, 1, 0, 0),
                   ("a", 4, 4, T + timedelta(hours=4), T + timedelta(hours=5), 1, 0, 0, 1, 0),
                   ("a", 6, 7, T + timedelta(hours=6), None, 2, 0, 1, 0, 1),
                   ("b", 30, 30, T, None, 1, 0, 1, 0, 0)]


def test_content_is_compared_byte_for_byte(spark):
    # Made-up files that differ in a CR, a mark, the last newline, the order of lines, or not at all.
    files = {1: [("x", True), ("y", True)], 2: [("x\r", True), ("y", True)], 3: [("﻿x", True), ("y", True)],
             4: [("x", True), ("y", False)], 5: [("y", True), ("x", True)], 6: [("x", True), ("y", True)],
             7: [("x", True), ("y", True), ("", False)], 8: [("xy", True)], 9: [("", False)]}
    lines = spark.createDataFrame([(i, n, v, t) for i, f in files.items() for n, (v, t) in enumerate(f, 1)],
                                  "run_id long, line_no int, value string, terminated boolean").repartition(5)
    found = {r.run_id: r.c for r in lines.groupBy("run_id").agg(feed_history.file_fingerprint().alias("c")).collect()}
    assert found[1] == found[6] == found[7]
    assert len(set(found.values())) == len(files) - 2


def test_deliveries_are_counted_over_days(spark):
    rows = [(100 - i, "f", T + timedelta(hours=i // 2), "same") for i in range(60)] + [(7, "g", T, "other")]
    files = spark.createDataFrame(rows, "run_id long, feed string, batch_ts timestamp, content string").repartition(4)
    got = {r.run_id: (r.first_run_id, r.delivery) for r in feed_history.deliveries(files).collect()}
    in_turn = sorted((t, i) for i, _, t, c in rows if c == "same")
    assert got == {i: (in_turn[0][1], n) for n, (_, i) in enumerate(in_turn, 1)} | {7: (7, 1)}
