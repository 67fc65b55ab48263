"""Tokenizing, counting and searching lines, including blank lines, tabs and double spaces."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeflowkit.operators import words
from lakeflowkit.plans import text

# Made-up lines: repeated term, double space, empty line, tab inside a token.
LINES = ["select a select", "SELECT  b ", "", "preselected\tc"]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_tokens_and_totals(spark):
    df = _lines(spark, LINES)
    counts = {r.word: r.n for r in words.word_counts(df).collect()}
    assert counts == {"select": 2, "a": 1, "SELECT": 1, "": 3, "b": 1, "preselected\tc": 1}
    assert words.total_words(df).first().total_words == 9 == sum(counts.values())
    toks = words.tokenize(df.withColumn("k", F.lit(1)), keep=["value"], pos_col="pos")
    assert toks.where(F.col("value") == "SELECT  b ").count() == 4


def test_search(spark):
    df = _lines(spark, LINES)
    s = words.search_summary(df, "select").first()
    assert (s.term, s.matching_lines, s.found) == ("select", 2, True)
    multi = {r.term: r.matching_lines for r in
             words.search_terms_summary(df, ["select", "SELECT", "zzz", "select"]).collect()}
    assert multi == {"select": 2, "SELECT": 1, "zzz": 0}
    assert words.search_lines(df, ".").count() == 0  # no pattern characters


def test_empty_input(spark):
    df = _lines(spark, [])
    assert words.total_words(df).first().total_words == 0
    s = words.search_summary(df, "select").first()
    assert (s.matching_lines, s.found) == (0, False)
    assert words.approx_distinct_words(df).first().approx_distinct == 0
    assert words.word_counts(df).count() == 0


def test_top_k_ties_by_code_point(spark):
    df = _lines(spark, ["b a B a b c", "é z"])
    got = [(r.rank, r.word, r.n) for r in words.top_k_words(words.word_counts(df), 4).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "B", 1), (4, "c", 1)]


def test_heavy_hitters_against_exact_counts(spark):
    # Skewed made-up vocabulary: a few frequent words and a long tail.
    vals = [" ".join(["hot"] * 50 + ["warm"] * 5 + [f"w{i}_{j}" for j in range(20)])
            for i in range(400)]
    df = _lines(spark, vals).repartition(4)
    exact = {r.word: r.n for r in words.word_counts(df).collect()}
    total = sum(exact.values())
    phi, eps = 0.01, 0.001
    got = {r.word: r.n_est for r in words.heavy_hitters(df, phi, eps).collect()}
    for w, n in exact.items():
        if n >= phi * total:
            assert w in got
        if w in got:
            assert n >= (phi - eps) * total
            assert n <= got[w] <= n + eps * total


def test_distinct_estimate_within_five_percent(spark, sf001):

    est = text.distinct_words_approx(spark, sf001).first().approx_distinct
    exact = text.text_word_counts(spark, sf001).count()
    assert abs(est - exact) <= 0.05 * exact


def test_file_summary_counts_blank_lines(spark):
    df = spark.createDataFrame([("f", ""), ("f", "  "), ("f", "a a"), ("g", "x")],
                               "path string, value string")
    got = {r.path: tuple(r)[1:] for r in words.file_summary(df).collect()}
    assert got == {"f": (3, 1, 6, 2), "g": (1, 0, 1, 1)}


def test_word_count_job_reports_total(spark, scratch):

    with open(f"{scratch}/a.txt", "w") as f:
        f.write("a b\n\nb  c\n")  # made-up file: a blank line and a double space
    res = text.word_count_files(spark, scratch)
    assert res.report() == 2 + 1 + 3
    assert {r.word: r.n for r in res.counts.collect()} == {"a": 1, "b": 2, "": 2, "c": 1}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=" ab\tC\r.é", max_size=12), max_size=12))
def test_counts_sum_to_total(spark, values):
    df = _lines(spark, values)
    counts = {r.word: r.n for r in words.word_counts(df).collect()}
    total = words.total_words(df).first().total_words
    assert sum(counts.values()) == total == sum(v.count(" ") + 1 for v in values)
    expected = {}
    for v in values:
        for t in v.split(" "):
            expected[t] = expected.get(t, 0) + 1
    assert counts == expected


def test_few_distinct_words_are_counted_with_the_empty_one(spark):
    for values, expected in (([""], 1), ([" a"], 2), ([], 0)):
        df = spark.createDataFrame([(v,) for v in values], "value string")
        assert words.approx_distinct_words(df).first()[0] == expected


def test_word_count_keeps_a_byte_order_mark(spark, scratch):
    with open(f"{scratch}/a.txt", "wb") as f:  # a made-up file
        f.write(b"\xef\xbb\xbfone two\ntwo\n")
    counts = {r.word: r.n for r in text.word_count_files(spark, scratch).counts.collect()}
    assert counts == {"﻿one": 1, "two": 2}
