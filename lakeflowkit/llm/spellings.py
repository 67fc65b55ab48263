"""Groups of words that are spelling variants of one another.

Two words are near if one inserted, deleted or replaced character makes one of the other. They are
found through an index of grams. A gram is what a word shows around a gap: its first and last
characters, as in ``ele___nt`` (either part may be empty). One edit leaves exactly those grams of a word
as they were whose gap holds the edit. The gaps of a word's grams lie side by side and cover it, so
an edit affects all of its grams but one, and near words share at least that one gram.

Grams vary in length with the vocabulary. The dictionary starts with gaps of a quarter of a word.
A gram that more than ``MOST_WORDS`` words hold is pruned and gives way to two longer ones, with half the
gap each, until the gap is a single character; so few words hold a gram, however many share a
beginning or an ending. The lists of words that hold the same gram are then merged, and each
pair is verified by its edit distance.

A word takes after its most frequent near word, if that is clearly more frequent. Letters are compared
exactly, but for the case of A to Z. Null and empty texts have no words; repeated rows count each
time; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflowkit.llm.words import Words, slices

MOST_WORDS = 48
"""A gram that more words hold is replaced by longer ones."""

_LATIN = 0xC3  # leads the two bytes of each of the letters U+00C0 to U+00FF
_SLICE = 1 << 23


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The runs of the letters A-Z, a-z and U+00C0 to U+00FF in a slice of texts, A-Z in lower case."""
    lower = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = (lower >= 97) & (lower <= 122) | (data == _LATIN)
    inside[1:] |= data[:-1] == _LATIN
    return Words(np.where(inside, lower, np.uint8(32)), offsets)


def word_counts(docs: DataFrame, shortest: int, text: str = "text") -> DataFrame:
    """``word, n`` for the words of all texts that have at least ``shortest`` characters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in slices(batch.column(0), _SLICE):
                words = letter_runs(data, offsets)
                long = words.chars >= shortest
                start, end = words.start[long], words.end[long]
                edge = np.zeros(len(data) + 1, np.int8)
                edge[start] += 1
                edge[end] -= 1
                letters = words.data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)]
                places = np.concatenate([[0], np.cumsum(end - start)])
                column = pa.Array.from_buffers(pa.large_string(), len(start), [
                    None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(letters)])
                found = pc.value_counts(column)
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    return docs.select(docs[text]).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _grams(gaps: DataFrame) -> DataFrame:
    """Add the hash of the gram around the gap from ``low`` to ``high``.

    Places are counted in a word of ``base`` characters; a word with one more has it in the gap.
    """
    ending = F.col("base") - F.col("high")
    return gaps.withColumn("gram", F.xxhash64(
        "base", "low", "high", F.substring("word", F.lit(1), F.col("low")),
        F.substring("word", F.length("word") - ending + 1, ending)))


def gram_index(words: DataFrame, work_dir: str, most_words: int = MOST_WORDS) -> DataFrame:
    """Each word with its grams: ``word, n, base, low, high, gram``.

    A word is decomposed twice, as it is and as one that has a character more than a near word.
    """
    size = F.length("word")
    step = F.ceil(F.col("base") / 4).cast("int")
    low = F.sequence(F.lit(0), F.col("base") - 1, step)
    gaps = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("base")).where("base > 0").select(
        "*", F.explode(low).alias("low"), step.alias("step")).select(
        "word", "n", "base", "low", F.least(F.col("low") + F.col("step"), "base").alias("high"))
    index, turn = None, 0
    while True:
        here = _saved(_grams(gaps), f"{work_dir}/grams{turn}")
        common = here.where("high - low > 1").groupBy("gram").agg(F.count("*").alias("held")).where(
            F.col("held") > most_words).select("gram")
        common = _saved(common, f"{work_dir}/common{turn}")
        kept = here.join(common, "gram", "left_anti").select(here.columns)
        index = kept if index is None else index.union(kept)
        if common.isEmpty():
            return index
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        gaps = here.join(common, "gram", "left_semi").select("word", "n", "base", F.inline(halves))
        turn += 1


def near_words(words: DataFrame, work_dir: str, most_words: int = MOST_WORDS) -> DataFrame:
    """``word, n, other, other_n`` for each two words that are one edit apart, in both directions."""
    index = gram_index(words, work_dir, most_words)
    other = index.select("gram", F.col("word").alias("other"), F.col("n").alias("other_n"))
    longer = F.length("other") - F.length("word")
    # An inserted character may fit several gaps; the pair counts where the words begin to differ.
    here = (F.col("high") == F.col("base")) | (
        F.substring("word", F.lit(1), F.col("high")) != F.substring("other", F.lit(1), F.col("high")))
    pairs = index.where(F.length("word") == F.col("base")).join(other, "gram").where(
        ((longer == 1) | ((longer == 0) & (F.col("word") < F.col("other"))))
        & here & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")
    pairs = _saved(pairs, f"{work_dir}/pairs")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(forms: DataFrame, work_dir: str) -> DataFrame:
    """``word, root``: where the way from each word over its form, its form's form and so on ends."""
    roots, turn = _saved(forms.select("word", F.col("form").alias("root")), f"{work_dir}/roots0"), 0
    while True:
        turn += 1
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = _saved(roots.join(above, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{work_dir}/roots{turn}")
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def variants(words: DataFrame, ratio: float, work_dir: str, most_words: int = MOST_WORDS) -> DataFrame:
    """Add to each ``word`` of ``words`` (``word, n``, each word once) what it is a variant of.

    ``form`` is the near word with the greatest count ``form_n`` (of equal ones the first in
    code-point order), if that is at least ``ratio`` times the word's own; ``root`` the last word that
    is reached from form to form, or the word itself; ``n_near`` the number of near words.
    """
    words = _saved(words.select("word", "n").where("word is not null"), f"{work_dir}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words, work_dir, most_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    clear = -F.col("best.less") >= ratio * F.col("n")
    found = _saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(clear, F.col("best.other")).alias("form"),
                                F.when(clear, -F.col("best.less")).alias("form_n")), f"{work_dir}/forms")
    roots = _roots(found.where("form is not null"), work_dir)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
