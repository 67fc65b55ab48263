"""The policy table: reading feed lines, loading from the lake, and the book per region."""

import datetime as dt
import statistics
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeflowkit.functions.policies import csv_fields, policy
from lakeflowkit.operators.order_stats import exact_median_by_ranked
from lakeflowkit.plans import policies
from tests.oracle import assert_same
from tests.test_feeds import H0, H0_LATER, _runs

# Lines made up for the test, with the values they hold; None for an unreadable line.
GOOD = "7,Ann,R1,C1,100,2.5,2024-02-29,web,"
LINES = {
    GOOD: (7, "Ann", "R1", "C1", 100, Decimal("2.50"), dt.date(2024, 2, 29), "web", None),
    GOOD + "\r": (7, "Ann", "R1", "C1", 100, Decimal("2.50"), dt.date(2024, 2, 29), "web", None),
    '-7,"Lee, ""Al""", r1 ,,,,31/12/2023,"",a b': (-7, 'Lee, "Al"', " r1 ", None, None, None, dt.date(2023, 12, 31), None, "a b"),
    "7,,,,,,,,": (7, *[None] * 8),
    "7,,,,,,,," + "é" * 5000: (7, *[None] * 7, "é" * 5000),
    '7,,,,,,,,"' + '""' * 5000 + '"': (7, *[None] * 7, '"' * 5000),
    ",Ann,,,,,,,": None, "TRL|12": None, "": None, "7,,,,,,,": None, "7,,,,,,,,,": None,
    '7,A"n,,,,,,,': None, '7,"A"n,,,,,,,': None, '7,"A,,,,,,,': None, ' 7,,,,,,,,': None,
    "7,,,,1.0,,,,": None, "7,,,,,1.234,,,": None, "7,,,,,1.,,,": None, "7,,,,,,2023-02-29,,": None,
    "7,,,,,,1/2/2023,,": None, "9223372036854775808,,,,,,,,": None, "7,,,,,99999999999999999,,,": None,
}


def test_lines_are_read_by_type(spark):
    rows = spark.createDataFrame([(k,) for k in LINES], "line string")
    got = rows.select("line", policy(csv_fields(F.col("line"), 9)).alias("p")).collect()
    assert {r.line: r.p and tuple(r.p) for r in got} == LINES


def test_lines_without_quotes_are_read_faster(spark):
    # Both lines are made up and hold the same fields.
    def seconds(line):
        fields = csv_fields(F.concat(F.col("id").cast("string"), F.lit(line)), 9)
        begin = time.perf_counter()
        assert spark.range(0, 300_000, 1, 4).where(F.get(fields, 8) == "a b").count() == 300_000
        return time.perf_counter() - begin

    plain, quoted = (min(seconds(line) for _ in range(4)) for line in (
        ",Ann Lee,R1,C1,100,2.5,2024-02-29,web,a b", ',"Ann Lee",R1,C1,100,2.5,2024-02-29,web,a b'))
    assert plain < 0.7 * quoted


def test_current_state_and_book(spark):
    runs = _runs(spark, (1, "a", H0), (2, "a", H0_LATER))
    rows = spark.createDataFrame(
        [(1, 9, 1, "x", 5, Decimal("1.00")), (2, 2, 1, None, 7, Decimal("3.00")), (2, 3, 1, None, 8, Decimal("4.00")),
         (1, 2, 2, None, None, Decimal("1.00")), (1, 3, 3, "y", None, None)],
        "run_id bigint, line_no int, policy_id bigint, region string, sum_insured bigint, premium decimal(18,2)")
    book = policies.book_by_region(policies.current_policies(rows, runs)).collect()
    assert {tuple(r) for r in book} == {(None, 2, 8, Decimal("5.00"), 2.5), ("y", 1, None, None, None)}


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_median_by_group(spark, buckets):
    values = {"a": [5] * 30 + [1, 9, 9], "b": [2, 8], None: list(range(41)), "c": [4], "d": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v int")
    got = {r.k: r.median for r in exact_median_by_ranked(rows, "v", "k", buckets).collect()}
    assert got == {k: statistics.median(vs) for k, vs in values.items() if vs != [None]}


@pytest.mark.parametrize("fn,sql", [(policies.policy_load_job, policies.POLICY_LOAD_SQL),
                                    (policies.policy_book_by_region, policies.POLICY_BOOK_SQL)])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, fn, sql, sf):
    assert_same(fn(spark, f"{data_dir}/{sf}"), f"{data_dir}/{sf}", sql)
