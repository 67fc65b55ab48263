"""Word counting and substring search over a DataFrame of text lines.

All operators take a DataFrame with a string line column (``value`` by default) and stay in
built-in expressions, so scans are pruned to that column and aggregates combine map-side
before the one shuffle on their key. A hot word or a hot file therefore costs one partial
aggregate per task, not one overloaded reducer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeflowkit.functions.text import contains_literal, is_empty_line, token_count, tokens



def tokenize(lines: DataFrame, col: str = "value", keep: Iterable[str] = (),
             pos_col: str | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, an optional 0-based position, and ``word``."""
    keep = list(keep)
    if pos_col:
        gen = F.posexplode(tokens(col)).alias(pos_col, "word")
        return lines.select(*keep, gen).withColumn(pos_col, F.col(pos_col).cast("int"))
    return lines.select(*keep, F.explode(tokens(col)).alias("word"))


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, n``: occurrences of each distinct (byte-equal) token."""
    return (tokenize(lines, col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def word_counts_by(lines: DataFrame, key: str, col: str = "value") -> DataFrame:
    """``key, word, n``: token counts per value of ``key`` (e.g. per file)."""
    return (tokenize(lines, col, keep=[key]).groupBy(key, "word")
            .agg(F.count(F.lit(1)).alias("n")))


def total_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row ``total_words``: all tokens, 0 for no input. Counts spaces, builds no arrays."""
    return lines.agg(F.coalesce(F.sum(token_count(col)), F.lit(0)).cast("bigint")
                     .alias("total_words"))


def top_k_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, n`` for the ``k`` most frequent words, ties by word in code-point order.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition, so nothing but the winners moves.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def search_lines(lines: DataFrame, term: str, col: str = "value") -> DataFrame:
    """Lines whose text contains ``term`` literally (case-sensitive, no word boundaries)."""
    return lines.where(contains_literal(col, term))


def search_summary(lines: DataFrame, term: str, col: str = "value") -> DataFrame:
    """One row ``term, matching_lines, found``; 0 and false for no input."""
    m = F.coalesce(F.sum(F.when(contains_literal(col, term), 1).otherwise(0)), F.lit(0))
    return lines.agg(m.cast("bigint").alias("matching_lines")).select(
        F.lit(term).alias("term"), "matching_lines",
        (F.col("matching_lines") > 0).alias("found"))


def search_terms_summary(lines: DataFrame, terms: Iterable[str],
                         col: str = "value") -> DataFrame:
    """``term, matching_lines, found`` for many terms in one scan and one global aggregate."""
    distinct_terms = list(dict.fromkeys(terms))
    if not distinct_terms:
        raise ValueError("terms must not be empty")
    if any(t == "" for t in distinct_terms):
        raise ValueError("search terms must be non-empty")
    aggs = [F.coalesce(F.sum(F.when(contains_literal(col, t), 1).otherwise(0)), F.lit(0))
            .cast("bigint").alias(f"m{i}") for i, t in enumerate(distinct_terms)]
    wide = lines.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"m{i}").alias("matching_lines"))
                      for i, t in enumerate(distinct_terms)])
    return (wide.select(F.inline(pairs))
            .withColumn("found", F.col("matching_lines") > 0))


def search_by(lines: DataFrame, key: str, term: str, col: str = "value") -> DataFrame:
    """``key, lines, matching_lines`` for every value of ``key``, including zero matches."""
    return lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(contains_literal(col, term), 1).otherwise(0)).cast("bigint")
        .alias("matching_lines"))


def file_summary(lines: DataFrame, key: str = "path", col: str = "value") -> DataFrame:
    """Per file: ``lines, empty_lines, tokens, distinct_words``.

    Line statistics aggregate the lines directly; distinct words are counted from the
    (file, word) pairs, which shuffle on both columns so a large file spreads over many
    tasks. The two small per-file results are joined on the file key.
    """
    per_line = lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(is_empty_line(col), 1).otherwise(0)).cast("bigint").alias("empty_lines"),
        F.sum(token_count(col)).cast("bigint").alias("tokens"))
    distinct = (tokenize(lines, col, keep=[key]).distinct()
                .groupBy(key).agg(F.count(F.lit(1)).alias("distinct_words")))
    return per_line.join(distinct, key, "left").select(
        key, "lines", "empty_lines", "tokens",
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"))


def approx_distinct_words(lines: DataFrame, col: str = "value",
                          lg_config_k: int = 14) -> DataFrame:
    """One row ``approx_distinct``: an HLL sketch estimate of the distinct tokens.

    ``lg_config_k=14`` gives 2^14 buckets, a relative standard error near 0.8%, so the
    estimate stays well inside 5% of the exact count. Sketches are one binary buffer per
    task, merged map-side; they can also be kept and unioned later (``hll_union_agg``). A sketch
    passes over empty text, so every token gets a character in front.
    """
    sketch = tokenize(lines, col).agg(F.hll_sketch_agg(F.concat(F.lit("="), "word"), lg_config_k).alias("s"))
    return sketch.select(F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("bigint")
                         .alias("approx_distinct"))


def heavy_hitters(lines: DataFrame, phi: float = 0.001, eps: float = 0.0001,
                  col: str = "value") -> DataFrame:
    """``word, n_est`` for every word with ``n >= phi * N``; ``N`` is the total token count.

    Pass 1 keeps a frequent-items sketch that is off by less than ``eps * N``, so every word
    with ``n >= phi * N`` is among its ``1 / (phi - eps)`` greatest, a number independent of
    the data; these candidates are broadcast. Pass 2 counts them exactly; ``n_est`` is that
    exact count.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    tracked = 1 << math.ceil(math.log2(3.5 / eps))
    if tracked > 1_000_000:
        raise ValueError("eps is too small for a frequent-items sketch")
    words = tokenize(lines, col)
    total = lines.agg(F.coalesce(F.sum(token_count(col)), F.lit(0)).alias("N"))
    top = math.ceil(1 / (phi - eps))
    candidates = words.agg(F.expr(f"approx_top_k(word, {top}, {tracked})").alias("top")).select(
        F.explode("top.item").alias("word"))
    exact = (words.join(F.broadcast(candidates), "word", "left_semi")
             .groupBy("word").agg(F.count(F.lit(1)).alias("n_est")))
    return (exact.crossJoin(F.broadcast(total))
            .where(F.col("n_est") >= F.lit(phi) * F.col("N"))
            .select("word", F.col("n_est").cast("bigint")))
