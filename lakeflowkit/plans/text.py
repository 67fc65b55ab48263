"""Word count and word search jobs over line tables and text files.

Two entry styles:

* ``*(spark, tables_dir)`` read the ``text_lines`` table (``path, line_no, value``), one row
  per stored line, and are what analysts run against the lake.
* ``*_files(spark, root)`` scan raw text files below ``root`` line by line, blank lines kept,
  as a collection lands from its source.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflowkit.operators import words
from lakeflowkit.sources.line_files import BOM, marked_words, read_line_files, read_values
from lakeflowkit.sources.tables import read_table

DEFAULT_TERM = "select"
DEFAULT_TERMS = ("select", "SELECT", "from", "the", "查询")


def text_lines(spark: SparkSession, tables_dir: str, columns=("path", "line_no", "value")):
    return read_table(spark, tables_dir, "text_lines", list(columns))


def scan_text_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, line_no, value`` for every line of the files below ``root``.

    Files are laid out as ``root/path=<file name>/part-*``, one file per path, as written
    by :func:`lakeflowkit.sources.line_files.write_line_files`.
    """
    df = read_line_files(spark, root, "path string")
    return df.select("path", F.col("line_no").cast("bigint"), "value")


log = logging.getLogger(__name__)


@dataclass
class WordCountResult:
    counts: DataFrame   # word, n
    total: DataFrame    # total_words

    def report(self) -> int:
        """Compute the grand total (one small aggregate), log it and return it."""
        n = self.total.first().total_words
        log.info("total word count: %d", n)
        return n


def word_count_files(spark: SparkSession, root: str) -> WordCountResult:
    """The word-count job: scan text files line by line, count tokens, report the total (0 for no lines).

    The text is scanned once. The scan leaves out byte-order marks, which belong to the first word of
    their file, so the counts of these words are put right by a row or two per such file.
    """
    lines = read_values(spark, root)
    marked = marked_words(lines)
    if marked is None:
        lines = read_line_files(spark, root, StructType()).select("value")
        return WordCountResult(words.word_counts(lines), words.total_words(lines))
    corrections = F.create_map("word", F.lit(-1), F.concat(F.lit(BOM), "word"), F.lit(1))
    right = marked.select(F.explode(corrections).alias("word", "n"))
    counts = words.tokenize(lines).select("word", F.lit(1).alias("n")).union(right)
    return WordCountResult(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), words.total_words(lines))


def word_search_files(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """The word-search job: lines of the text files that contain ``term``, and whether any do."""
    lines = read_line_files(spark, root, StructType()) if BOM in term else read_values(spark, root)
    return words.search_summary(lines, term)


def text_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.tokenize(text_lines(spark, tables_dir), keep=["path", "line_no"],
                          pos_col="pos")


def text_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_counts(text_lines(spark, tables_dir, ["value"]))


def text_total_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.total_words(text_lines(spark, tables_dir, ["value"]))


def text_search_lines(spark: SparkSession, tables_dir: str,
                      term: str = DEFAULT_TERM) -> DataFrame:
    return words.search_lines(text_lines(spark, tables_dir), term)


def text_search_summary(spark: SparkSession, tables_dir: str,
                        term: str = DEFAULT_TERM) -> DataFrame:
    return words.search_summary(text_lines(spark, tables_dir, ["value"]), term)


def word_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_counts_by(text_lines(spark, tables_dir, ["path", "value"]), "path")


def word_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return words.top_k_words(text_word_counts(spark, tables_dir), k)


def word_search_terms(spark: SparkSession, tables_dir: str,
                      terms=DEFAULT_TERMS) -> DataFrame:
    return words.search_terms_summary(text_lines(spark, tables_dir, ["value"]), terms)


def word_search_per_file(spark: SparkSession, tables_dir: str,
                         term: str = DEFAULT_TERM) -> DataFrame:
    return words.search_by(text_lines(spark, tables_dir, ["path", "value"]), "path", term)


def text_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.file_summary(text_lines(spark, tables_dir, ["path", "value"]), "path")


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.approx_distinct_words(text_lines(spark, tables_dir, ["value"]))


def word_heavy_hitters_approx(spark: SparkSession, tables_dir: str,
                              phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    return words.heavy_hitters(text_lines(spark, tables_dir, ["value"]), phi, eps)


# Reference SQL (DuckDB) stating what the table-based text queries return; the test suite
# runs each against the same tables registered as views and compares results.
TOKENS_SQL = """
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS pos, string_split(value, ' ')[i] AS word
FROM text_lines, LATERAL range(1, len(string_split(value, ' ')) + 1) AS t(i)
"""
WORD_COUNTS_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word
"""
TOTAL_WORDS_SQL = """
SELECT CAST(coalesce(sum(len(string_split(value, ' '))), 0) AS BIGINT) AS total_words
FROM text_lines
"""
SEARCH_LINES_SQL = """
SELECT path, line_no, value FROM text_lines WHERE contains(value, 'select')
"""
SEARCH_SUMMARY_SQL = """
SELECT 'select' AS term, m AS matching_lines, m > 0 AS found
FROM (SELECT CAST(count(*) FILTER (WHERE contains(value, 'select')) AS BIGINT) AS m
      FROM text_lines)
"""
WORD_COUNTS_PER_FILE_SQL = """
SELECT path, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT path, unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY path, word
"""
TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM (SELECT word, CAST(count(*) AS BIGINT) AS n
      FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word)
QUALIFY rank <= 100
"""
SEARCH_TERMS_SQL = """
SELECT term, m AS matching_lines, m > 0 AS found
FROM (SELECT t.term, CAST(count(l.value) AS BIGINT) AS m
      FROM (VALUES ('select'), ('SELECT'), ('from'), ('the'), ('查询')) AS t(term)
      LEFT JOIN text_lines AS l ON contains(l.value, t.term)
      GROUP BY t.term)
"""
SEARCH_PER_FILE_SQL = """
SELECT path, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE contains(value, 'select')) AS BIGINT) AS matching_lines
FROM text_lines GROUP BY path
"""
FILE_SUMMARY_SQL = """
WITH t AS (SELECT path, unnest(string_split(value, ' ')) AS word FROM text_lines),
     d AS (SELECT path, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
           FROM t GROUP BY path),
     l AS (SELECT path, CAST(count(*) AS BIGINT) AS lines,
                  CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empty_lines,
                  CAST(sum(len(string_split(value, ' '))) AS BIGINT) AS tokens
           FROM text_lines GROUP BY path)
SELECT l.path, lines, empty_lines, tokens, distinct_words FROM l JOIN d USING (path)
"""
SCAN_LINES_SQL = "SELECT path, line_no, value FROM text_lines"
