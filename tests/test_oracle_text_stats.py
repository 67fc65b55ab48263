"""Table-based text and statistics queries agree with DuckDB reference SQL."""

import pytest

from lakeflowkit.plans import stats, text
from tests.oracle import assert_same

CASES = [
    (text.text_tokenize, text.TOKENS_SQL),
    (text.text_word_counts, text.WORD_COUNTS_SQL),
    (text.text_total_words, text.TOTAL_WORDS_SQL),
    (text.text_search_lines, text.SEARCH_LINES_SQL),
    (text.text_search_summary, text.SEARCH_SUMMARY_SQL),
    (text.word_counts_per_file, text.WORD_COUNTS_PER_FILE_SQL),
    (text.word_top_k, text.TOP_K_SQL),
    (text.word_search_terms, text.SEARCH_TERMS_SQL),
    (text.word_search_per_file, text.SEARCH_PER_FILE_SQL),
    (text.text_file_summary, text.FILE_SUMMARY_SQL),
    (stats.age_median_job, stats.AGE_MEDIAN_SQL),
    (stats.sorted_row_index, stats.AGE_ROW_INDEX_SQL),
    (stats.median_middle_rows, stats.AGE_MIDDLE_ROWS_SQL),
    (stats.exact_median, stats.SALARY_MEDIAN_SQL),
    (stats.salary_row_index, stats.SALARY_ROW_INDEX_SQL),
    (stats.median_by_dept, stats.MEDIAN_BY_DEPT_SQL),
    (stats.floor_ceil, stats.FLOOR_CEIL_SQL),
    (stats.floor_ceil_totals, stats.FLOOR_CEIL_TOTALS_SQL),
    (stats.triangle_type_job, stats.TRIANGLE_TYPE_SQL),
    (stats.triangle_label_counts, stats.TRIANGLE_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, fn, sql, sf):
    d = f"{data_dir}/{sf}"
    assert_same(fn(spark, d), d, sql)
