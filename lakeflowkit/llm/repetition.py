"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Rolling hashes of several run lengths are computed with numpy for many texts at once. For
each length the share of a text's word characters inside runs that already occurred earlier
in the same text is measured, and likewise for whole lines. A text fails when one share is
above its limit, when it has fewer than ``min_words`` words, or when over half of its words
lie in three-word windows found twice or more.

Null and empty texts have no words, so every measure is 0 and they are rejected for being
short. Measures never depend on other rows: equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lakeflowkit.llm.words import Words, covered, mix, slices

MIN_WORDS = 50
MAX_LINE_SHARE = 0.3
MAX_RUN_SHARE = {5: 0.25, 8: 0.2, 12: 0.15}
"""Largest share of word characters in earlier-seen runs, by run length in words."""

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("line_share", *(f"run{n}_share" for n in MAX_RUN_SHARE))
_TYPE = pa.struct([*((c, pa.int64()) for c in COUNTS), *((c, pa.float64()) for c in SHARES)])
_RESULT = StructType([*(StructField(c, LongType()) for c in COUNTS),
                      *(StructField(c, DoubleType()) for c in SHARES)])


def _seen_before(keys: np.ndarray) -> np.ndarray:
    return pd.Series(keys).duplicated(keep="first").to_numpy()


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts and shares of each text of a slice, in the order of the result's fields."""
    words = Words(data, offsets)
    texts = len(offsets) - 1
    salt = mix(np.arange(texts, dtype=np.uint64) + np.uint64(1))
    chars = words.per_text(words.chars)

    breaks = np.flatnonzero(data == 10)
    line_start = np.union1d(offsets[:-1], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.minimum(np.searchsorted(breaks, line_start), max(len(breaks) - 1, 0))
    owner = np.searchsorted(offsets, line_start, "right") - 1
    stop = offsets[owner + 1]
    if len(breaks):
        at = breaks[line_end]
        stop = np.where((at >= line_start) & (at < stop), at, stop)
    filled = Words.count(words.inside, line_start, stop) > 0
    line_start, stop, owner = line_start[filled], stop[filled], owner[filled]
    again = _seen_before(words.spans(line_start, stop) ^ salt[owner])
    dup_lines = np.bincount(owner[again], minlength=texts)
    line_chars = Words.count(words.inside & ((data & 0xC0) != 0x80), line_start, stop)
    dup_chars = np.bincount(owner[again], line_chars[again], minlength=texts)

    keys, first = words.grams(3)
    twice = pd.Series(keys ^ salt[words.text[first]]).duplicated(keep=False).to_numpy()
    repeated = words.per_text(covered(len(words), first[twice], 3))

    whole = np.maximum(chars, 1)
    shares = [dup_chars / whole]
    for n in MAX_RUN_SHARE:
        keys, first = words.grams(n)
        again = _seen_before(keys ^ salt[words.text[first]])
        inside = covered(len(words), first[again], n)
        shares.append(words.per_text(np.where(inside, words.chars, 0)) / whole)
    symbols = Words.count(_SYMBOL[data], offsets[:-1], offsets[1:])
    return [np.diff(words.first), chars, symbols, dup_lines, repeated, *shares]


@F.arrow_udf(_RESULT)
def _measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        parts = [measure(*piece) for piece in slices(column)]
        arrays = [pa.array(np.concatenate(x), f.type) for x, f in zip(zip(*parts), _TYPE)] \
            if parts else [pa.array([], f.type) for f in _TYPE]
        yield pa.StructArray.from_arrays(arrays, fields=list(_TYPE))


_measures = _measures.asNondeterministic()


def repetition(text: str | Column = "text") -> Column:
    """A struct of all counts and shares of a text column."""
    return _measures(F.col(text) if isinstance(text, str) else text)


def base_failed(m: Column) -> Column:
    return ((m.getField("n_words") < MIN_WORDS)
            | (100 * m.getField("n_repeat_words") > 50 * m.getField("n_words")))


def passes(m: Column) -> Column:
    """The verdict on the struct of :func:`repetition`."""
    good = ~base_failed(m) & (m.getField("line_share") <= MAX_LINE_SHARE)
    for n, most in MAX_RUN_SHARE.items():
        good = good & (m.getField(f"run{n}_share") <= most)
    return good


def keep_varied(docs: DataFrame, text: str = "text") -> DataFrame:
    """Drop the documents that fail the quality rules; all columns stay as they are."""
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    judged = docs.select(row, repetition(docs[text]).alias("m"))
    return judged.where(passes(F.col("m"))).select("row.*")
