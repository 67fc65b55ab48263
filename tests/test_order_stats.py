"""Exact medians, global row indexes, rounding and triangle labels."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeflowkit.functions.numeric import ceil_value, floor_value, triangle_type
from lakeflowkit.operators import order_stats


def _ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x int")


@pytest.mark.parametrize("values,median", [
    ([3, 13, 2, 34, 11, 26, 47], 13.0),
    ([3, 13, 2, 34, 11, 17, 27, 47], 15.0),
    ([None, 1, 2, 3, 10], 2.5),
    ([5, 5, 5, 9], 5.0),
    ([], None),
    ([None], None),
])
def test_medians(spark, values, median):
    df = _ints(spark, values)
    assert order_stats.exact_median(df, "x").first().median == median
    assert order_stats.exact_median_ranked(df, "x", buckets=3).first().median == median


def test_middle_rows_of_ties(spark):
    rows = order_stats.middle_rows(_ints(spark, [5, 5, 5, 9]), "x").orderBy("row_index")
    assert [tuple(r) for r in rows.collect()] == [(1, 5), (2, 5)]
    assert order_stats.middle_rows(_ints(spark, []), "x").count() == 0


def test_row_index_with_a_hot_value(spark):
    # One value holds most rows; a small chunk forces its index run to be split.
    values = [7] * 500 + list(range(100)) + [None] * 3
    idx = order_stats.row_index(_ints(spark, values), "x", buckets=4, chunk=37)
    got = sorted(tuple(r) for r in idx.collect())
    expected = list(enumerate(sorted(v for v in values if v is not None)))
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50) | st.none(), max_size=40),
       st.integers(min_value=1, max_value=6))
def test_row_index_and_medians_agree(spark, values, buckets):
    df = _ints(spark, values)
    clean = sorted(v for v in values if v is not None)
    got = sorted(tuple(r) for r in order_stats.row_index(df, "x", buckets=buckets).collect())
    assert got == list(enumerate(clean))
    a = order_stats.exact_median(df, "x").first().median
    b = order_stats.exact_median_ranked(df, "x", buckets=buckets).first().median
    assert a == b


def test_approx_median_rank_error(spark):
    vals = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    m = order_stats.approx_median(df, "x").first().median
    n = len(vals)
    lo, hi = sum(v < m for v in vals), sum(v <= m for v in vals)
    assert m in vals and lo <= n / 2 + 0.001 * n and hi >= n / 2 - 0.001 * n


def test_floor_and_ceiling(spark):
    df = spark.createDataFrame([(4.7,), (-4.7,), (4.2,), (-4.2,), (3.0,), (None,)], "x double")
    got = [tuple(r) for r in df.select(floor_value("x"), ceil_value("x")).collect()]
    assert got == [(4, 5), (-5, -4), (4, 5), (-5, -4), (3, 3), (None, None)]


@pytest.mark.parametrize("sides,label", [
    ((20, 20, 23), "Isosceles"), ((20, 20, 20), "Equilateral"), ((20, 21, 22), "Scalene"),
    ((13, 14, 30), "Not A Triangle"), ((1, 1, 2), "Not A Triangle"),
    ((0, 0, 0), "Not A Triangle"), ((-1, 5, 5), "Not A Triangle"),
    ((2147483647,) * 3, "Equilateral"), ((3, 4, None), None), ((5, 5, None), "Isosceles"),
])
def test_triangles(spark, sides, label):
    df = spark.createDataFrame([sides], "a int, b int, c int")
    assert df.select(triangle_type("a", "b", "c")).first()[0] == label


@settings(max_examples=10, deadline=None)
@given(st.tuples(*[st.integers(min_value=-3, max_value=6) | st.none()] * 3))
def test_triangle_label_ignores_side_order(spark, sides):
    a, b, c = sides
    perms = [(a, b, c), (b, c, a), (c, a, b), (b, a, c), (a, c, b), (c, b, a)]
    df = spark.createDataFrame(perms, "a int, b int, c int")
    assert len({r[0] for r in df.select(triangle_type("a", "b", "c")).collect()}) == 1
