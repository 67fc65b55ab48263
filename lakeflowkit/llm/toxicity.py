"""Toxicity scores from a factorization machine over hashed terms.

A term is a lower-cased word or the beginning of one, as a 64-bit hash, so inflected and
unseen forms of a known stem still count. The machine adds a weight per term present in the
text and, for every pair of terms, the product of their factors: an insult can weigh more next
to the mention of a group than either does alone.

It is fitted on a bounded sample of labelled texts (``MAX_ROWS``), balanced between the two
labels as far as they go; only terms whose presence depends on the label there get parameters,
at most ``MAX_TERMS``. Of the ``PAIR_TERMS`` most common terms those count, too, that tell the label only among
the texts that hold another term, or only among those that lack it. Scoring reads whole texts. A null or empty text has no terms and gets
the score of the intercept; equal texts get equal scores. Without labels of both kinds every
score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from lakeflowkit.llm.words import MARKS, Words, slices

MAX_ROWS = 6_000
MAX_TERMS = 2048
PAIR_TERMS = 1024
FACTORS = 8
STEM_BYTES = (4, 5, 6)

_LEAST_DEPENDENCE = 15.0  # chi-squared with one degree of freedom: one in ten thousand by chance
_LEAST_WITHIN = 45.0  # the same for the best of a million pairs
_STEPS, _RATE, _DECAY = 250, 0.05, 2e-4


def _terms(column: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms of each text, as ``(text, term)`` sorted by text; only known ones if given."""
    base = 0
    for data, offsets in slices(pc.utf8_lower(column)):
        words = Words(data, offsets, MARKS)
        texts, terms = [words.text], [words.hash]
        for n in STEM_BYTES:
            longer = np.flatnonzero(words.end - words.start > n)
            texts.append(words.text[longer])
            terms.append(words.spans(words.start[longer], words.start[longer] + n))
        text, term = np.concatenate(texts) + base, np.concatenate(terms)
        if known is not None:
            at = np.minimum(np.searchsorted(known, term), len(known) - 1)
            here = known[at] == term
            text, term = text[here], at[here]
        order = np.lexsort((term, text))
        text, term = text[order], term[order]
        first = np.ones(len(text), bool)
        first[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
        yield text[first], term[first]
        base += len(offsets) - 1


@dataclass
class ToxicityModel:
    """Terms (sorted hashes) with a weight and factors each, and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        total = np.full(len(column), self.intercept)
        if len(self.terms):
            for text, term in _terms(column, self.terms):
                total += np.bincount(text, self.weights[term], len(column))
                for f in self.factors.T:
                    both = np.bincount(text, f[term], len(column)) ** 2
                    total += (both - np.bincount(text, f[term] ** 2, len(column))) / 2
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(present: np.ndarray, label: np.ndarray, terms: np.ndarray) -> ToxicityModel:
    """Fit the machine to a texts-by-terms matrix of zeros and ones, by Adam on all rows."""
    x = present.astype(np.float32)
    y = label.astype(np.float32)
    rng = np.random.default_rng(3)
    theta = np.zeros((x.shape[1] + 1, 1 + FACTORS), np.float32)
    theta[:-1, 1:] = rng.normal(0, 0.02, (x.shape[1], FACTORS))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, _STEPS + 1):
        w, f = theta[:-1, 0], theta[:-1, 1:]
        sums = x @ f
        logit = theta[-1, 0] + x @ w + (np.square(sums).sum(1) - x @ np.square(f).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(logit, -60, 60))) - y) / len(y)
        back = x.T @ np.column_stack([error, error[:, None] * sums])
        slope = np.zeros_like(theta)
        slope[:-1, 0] = back[:, 0]
        slope[:-1, 1:] = back[:, 1:] - f * back[:, :1]
        slope[-1, 0] = error.sum()
        slope[:-1] += _DECAY * theta[:-1]
        m = 0.9 * m + 0.1 * slope
        v = 0.999 * v + 0.001 * slope * slope
        theta -= _RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(terms, theta[:-1, 0].astype(float), theta[:-1, 1:].astype(float), float(theta[-1, 0]))


@F.arrow_udf(ArrayType(LongType()))
def _term_lists(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        text, term = (np.concatenate(x) for x in zip(*_terms(column))) if len(column) else ([], np.zeros(0, np.uint64))
        offsets = np.searchsorted(text, np.arange(len(column) + 1))
        yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(term.view(np.int64)))


def _dependence(toxic_with, count, toxic, n):
    """Chi-squared of a term that ``count`` of ``n`` texts hold, ``toxic_with`` of these being toxic; 0 if too rare."""
    count, toxic, n = np.broadcast_arrays(*(np.asarray(x, float) for x in (count, toxic, n)))
    free = count * (n - count) * toxic * (n - toxic)
    return np.divide((toxic_with * n - count * toxic) ** 2 * n, free, out=np.zeros(free.shape), where=free > 0)


def _telling_in_pairs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which columns of a texts-by-terms matrix tell the label among the texts with, or without, another term."""
    both, toxic = x.T @ x, x.T @ (x * y[:, None])
    n, count, with_label = len(y), np.diag(both), np.diag(toxic)
    found = np.zeros(x.shape[1], bool)
    for c, t, size, sick in ((both, toxic, count, with_label),
                             (count - both, with_label - toxic, n - count, y.sum() - with_label)):
        size, sick = size[:, None], sick[:, None]
        usual = np.minimum(c, size - c) * np.minimum(sick, size - sick) >= 5 * size  # else chance misleads
        found |= ((_dependence(t, c, sick, size) >= _LEAST_WITHIN) & usual).any(axis=0)
    return found


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` rows whose label is 0 or 1."""
    rows = labelled.select(labelled[text].alias("text"), labelled[label].cast("int").alias("label"))
    parts = [rows.where(F.col("label") == k).orderBy(F.xxhash64("text")).limit(max_rows // 2) for k in (0, 1)]
    sample = parts[0].union(parts[1]).select("label", _term_lists("text").alias("terms")).toArrow()
    label_of = sample["label"].to_numpy()
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, FACTORS)), -100.0)
    if len(set(label_of.tolist())) < 2:
        return nothing
    terms = sample["terms"].combine_chunks()
    size = pc.list_value_length(terms).to_numpy()
    flat = terms.flatten().to_numpy().view(np.uint64)
    known, inverse, count = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(size)), size)
    n, toxic = len(size), int(label_of.sum())
    with_label = np.bincount(inverse, label_of[row], len(known))
    dependence = _dependence(with_label, count, toxic, n)
    dependence[count < 2] = 0

    def matrix(chosen: np.ndarray) -> np.ndarray:
        place = np.full(len(known), -1)
        place[chosen] = np.arange(len(chosen))
        used = place[inverse] >= 0
        present = np.zeros((n, len(chosen)), np.float32)
        present[row[used], place[inverse[used]]] = 1
        return present

    common = np.argsort(-np.minimum(count, n - count), kind="stable")[:PAIR_TERMS]
    in_pairs = common[_telling_in_pairs(matrix(common), label_of.astype(np.float32))]
    dependence[in_pairs] = np.maximum(dependence[in_pairs], _LEAST_WITHIN)
    best = np.sort(np.argsort(-dependence, kind="stable")[:MAX_TERMS])
    best = best[dependence[best] >= _LEAST_DEPENDENCE]
    present = matrix(best)
    return fit(present, label_of, known[best]) if len(best) else nothing


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, from 0 to 1."""
    @F.arrow_udf(DoubleType())
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(model.score(column))
    return score.asNondeterministic()(text)
