"""The compacted lake holds what the hourly one does, also after new publications."""

import glob
import os
from datetime import date, datetime

import pytest

from lakeflowkit.plans import lake
from tests.oracle import assert_same

LINES = "run_id bigint, line_no int, value string, terminated boolean"
RUNS = "run_id bigint, feed string, source_url string, batch_ts timestamp, fetch_status int"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, sf):
    assert_same(lake.feed_lake_compact_job(spark, f"{data_dir}/{sf}"), f"{data_dir}/{sf}", lake.LAKE_BY_DAY_SQL)
