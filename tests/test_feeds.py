"""Feed ingestion: verdicts, quarantine, archive, lake, markers, reruns and a failing lake."""

import datetime as dt
import os

import pytest

from lakeflowkit.functions.feeds import batch_hour, declared_count

H0 = dt.datetime(2024, 1, 1, 0, 5, tzinfo=dt.timezone.utc)
H0_LATER = dt.datetime(2024, 1, 1, 0, 50, tzinfo=dt.timezone.utc)
H1 = dt.datetime(2024, 1, 1, 1, 10, tzinfo=dt.timezone.utc)
URL = "https://objects.invalid/feed.csv"


def _file(run_id, lines, last_terminated=True):
    out = []
    for i, v in enumerate(lines, 1):
        out.append((run_id, i, v, last_terminated or i < len(lines)))
    return out


def _fixture(spark):
    """Made-up manifest and landed files covering each outcome."""
    body = ["id,name", "1,a", "2,b"]
    runs = [
        (1, "f1", URL, H0, 200),        # accepted, then superseded in its hour by run 11
        (2, "f2", URL, H0, 200),        # declares one too many
        (3, "f3", URL, H0, 200),        # no trailer
        (4, "f4", URL, H0, 200),        # text count
        (5, "f5", URL, H1, 200),        # unterminated last line
        (6, "f6", URL, H1, 404),        # failed pull left a partial file
        (7, "f7", URL, H1, 200),        # empty file
        (8, "f8", None, H1, None),      # no source
        (9, "f9", URL, H1, 200),        # trailer only
        (10, "f10", URL, H1, 200),      # blank line after the trailer
        (11, "f1", URL, H0_LATER, 200),  # rerun of f1 in the same hour, with CRLF
        (12, "f12", URL, H1, 200),      # a data line that looks like the trailer
    ]
    lines = (_file(1, body + ["TRL|4"]) + _file(2, body + ["TRL|5"]) + _file(3, body)
             + _file(4, body + ["TRL|abc"]) + _file(5, body + ["TRL| 3 "], False)
             + _file(6, body[:2]) + _file(9, ["TRL|1"]) + _file(10, body + ["TRL|5", ""])
             + _file(11, [v + "\r" for v in body + ["1,a"]] + ["TRL|5\r"])
             + _file(12, body + ["TRL|6", "TRL|6"]))
    r = spark.createDataFrame(runs, "run_id bigint, feed string, source_url string, "
                                    "batch_ts timestamp, fetch_status int")
    ln = spark.createDataFrame(lines, "run_id bigint, line_no int, value string, "
                                      "terminated boolean")
    return r, ln


EXPECTED = {1: ("ACCEPTED", 0, 4, 4, 3), 2: ("COUNT_MISMATCH", 2, 5, 4, 0),
            3: ("BAD_TRAILER", 2, None, 3, 0), 4: ("BAD_TRAILER", 2, None, 4, 0),
            5: ("ACCEPTED", 0, 3, 3, 3), 6: ("FETCH_FAILED", 1, None, None, 0),
            7: ("NO_DATA", 4, None, None, 0), 8: ("FETCH_FAILED", 1, None, None, 0),
            9: ("ACCEPTED", 0, 1, 1, 0), 10: ("BAD_TRAILER", 2, None, 5, 0),
            11: ("ACCEPTED", 0, 5, 5, 4), 12: ("COUNT_MISMATCH", 2, 6, 5, 0)}


def test_declared_count_and_hour(spark):
    vals = ["TRL|12", "TRL| 12 ", "TRL|12\r", "X|12|9", "TRL|abc", "", "1,a,b", "T|+7"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(declared_count("v")).collect()] == \
        [12, 12, 12, 12, None, None, None, 7]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = spark.createDataFrame([(dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc),)],
                                   "t timestamp")
        assert ts.select(batch_hour("t")).first()[0] == "2024110305"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _runs(spark, *rows):
    return spark.createDataFrame([(i, f, URL, at, 200) for i, f, at in rows],
                                 "run_id bigint, feed string, source_url string, batch_ts timestamp, fetch_status int")


def _lines(spark, *files):
    return spark.createDataFrame([x for f in files for x in f],
                                 "run_id bigint, line_no int, value string, terminated boolean")
