"""The physical plans keep the shapes the jobs rely on at scale."""

from lakeflowkit.plans import api, feeds, stats, text


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxPlanStringLength", str(10 ** 8))
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_word_counts_combine_map_side_and_prune(spark, sf001):
    p = _plan(text.text_word_counts(spark, sf001))
    assert "partial_count" in p and "Python" not in p and "MapInPandas" not in p
    assert "ReadSchema: struct<value:string>" in p


def test_total_words_needs_no_shuffle_of_tokens(spark, sf001):
    p = _plan(text.text_total_words(spark, sf001))
    assert "Generate" not in p and "hashpartitioning" not in p


def test_search_terms_is_one_scan(spark, sf001):
    p = _plan(text.word_search_terms(spark, sf001))
    assert p.count("FileScan") == 1


def test_each_body_is_parsed_once(spark, sf001):
    for df in (api.api_flatten(spark, sf001), api.api_parse(spark, sf001),
               api.table_conform(spark, sf001)):
        assert _optimized(df).count("from_json(") == 1


def test_row_index_scans_the_column_once(spark, sf001):
    # The distinct-value counts were written once; the final plan reads only checkpoints.
    p = _plan(stats.salary_row_index(spark, sf001))
    assert "FileScan" not in p


def test_trailer_strip_does_not_shuffle_lines(spark, sf001):
    p = _plan(feeds.feed_strip_trailer(spark, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
