"""The language of a text, from hyperdimensional profiles of its letters.

Every letter has a random vector of ``SIZE`` signs, made from its code point. Three letters in a row
are bound into one vector: the first shifted by two places, the second by one, all multiplied.
So the same letters in another order give a vector that has nothing in common with it. A text is the sum
of the vectors of its letter triples, a language the sum over its known texts, and a text
is taken for the language whose sum has the greatest cosine with its own. Runs of other
characters count as one blank, which is a letter here; upper and lower case are the same.

Sums of all texts are whole numbers, so a profile does not depend on how rows are spread. A text
that is null or has no letter belongs to no language (``UNKNOWN``, score 0). Of equally near
languages the first by name is taken. Without known texts every text is ``UNKNOWN``; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from lakeflowkit.llm.words import mix, slices

SIZE = 1024
UNKNOWN = "und"
_BLANK = 32
_DENSE = 1 << 22
_TRIPLES = 4096


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of ``SIZE`` signs for each code point."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(SIZE) + np.arange(SIZE // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds + np.uint64(1))).view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def _triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the number of each letter triple, and the three code points of each number."""
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(begins[offsets]))
    letter = _is_letter()[points]
    keep = letter.copy()
    keep[:-1] |= letter[1:] | (text[1:] != text[:-1])
    keep[-1:] = True
    points, text = np.where(letter, points, _BLANK)[keep], text[keep]
    known, place = np.unique(points, return_inverse=True) if len(points) else (points, points.astype(np.int64))
    size = len(known)
    code = (place[:-2] * size + place[1:-1]) * size + place[2:]
    inside = text[:-2] == text[2:]
    text, code = text[:-2][inside], code[inside]
    if size ** 3 <= _DENSE:
        distinct = np.flatnonzero(np.bincount(code, minlength=1))
        number = np.zeros(size ** 3 + 1, np.int64)
        number[distinct] = np.arange(len(distinct))
        code = number[code]
    else:
        distinct, code = np.unique(code, return_inverse=True)
    if not len(code):
        distinct = distinct[:0]
    parts = distinct // size ** 2 if size else distinct, distinct // max(size, 1) % max(size, 1), distinct % max(size, 1)
    return text, code, known[np.stack(parts)] if size else np.zeros((3, 0), np.uint32)


def _spaced(column: pa.Array) -> pa.Array:
    """Lower-case texts with a blank at both ends, so that one letter makes a triple."""
    return pc.binary_join_element_wise(" ", pc.utf8_lower(column), " ", "")


def _bundles(row: np.ndarray, rows: int, code: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """For each row, the sum of the vectors of its triples."""
    out = np.zeros((rows, SIZE))
    known, place = np.unique(letters, return_inverse=True)
    vectors = letter_vectors(known)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    place = place.reshape(letters.shape)
    for at in range(0, letters.shape[1], _TRIPLES):
        a, b, c = place[:, at:at + _TRIPLES]
        here = (code >= at) & (code < at + _TRIPLES)
        counts = np.bincount(row[here] * len(a) + code[here] - at, minlength=rows * len(a))
        out += counts.reshape(rows, len(a)).astype(np.float32) @ (first[a] * second[b] * vectors[c])
    return out


@dataclass
class Profiles:
    """Languages by name, with one vector of length 1 each."""

    names: list[str]
    vectors: np.ndarray

    def nearest(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest language of each text (-1: none) and the cosine."""
        names, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for data, offsets in slices(_spaced(column)):
            text, code, letters = _triples(data, offsets)
            rows = len(offsets) - 1
            sums = _bundles(text, rows, code, letters)
            length = np.sqrt(np.square(sums).sum(axis=1))
            cosines = sums @ self.vectors.T / np.maximum(length, 1e-300)[:, None]
            best = cosines.argmax(axis=1)
            names.append(np.where(length > 0, best, -1))
            scores.append(np.where(length > 0, cosines[np.arange(rows), best].clip(0, 1), 0))
        return np.concatenate(names), np.concatenate(scores)


def learn(known: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """Profiles of the languages named in ``lang``, from all rows that have a text and a language."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            coded = batch.column("lang").dictionary_encode()
            names, which, at = coded.dictionary.to_pylist(), coded.indices.to_numpy(), 0
            for data, offsets in slices(_spaced(batch.column("text"))):
                row, code, letters = _triples(data, offsets)
                sums = _bundles(which[at:][row], len(names), code, letters)
                at += len(offsets) - 1
                for name, vector in zip(names, sums):
                    total[name] = total.get(name, 0) + vector.astype(np.int64)
        for name, vector in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * SIZE, pa.string()), pa.array(range(SIZE), pa.int32()),
                                              pa.array(vector)], ["lang", "place", "value"])

    rows = known.select(known[text].alias("text"), known[lang].alias("lang")).where("text is not null and lang is not null")
    sums = rows.mapInArrow(add_up, "lang string, place int, value long").groupBy("lang", "place").agg(
        F.sum("value").alias("value")).groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("v")).collect()
    sums = sorted((r.lang, np.array(r.v, float)) for r in sums if any(r.v))
    vectors = [v / np.sqrt(np.square(v).sum()) for _, v in sums]
    return Profiles([name for name, _ in sums], np.array(vectors).reshape(-1, SIZE))


def language(text: Column, profiles: Profiles) -> Column:
    """A struct of the language ``lang`` of a text column and the ``score``, from 0 to 1."""
    kind = StructType().add("lang", StringType()).add("score", DoubleType())

    @F.arrow_udf(kind)
    def nearest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            if profiles.names:
                number, score = profiles.nearest(column)
            else:
                number, score = np.full(len(column), -1), np.zeros(len(column))
            names = pa.array([*profiles.names, UNKNOWN], pa.string())
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(number % len(names))), pa.array(score)], ["lang", "score"])
    return nearest.asNondeterministic()(text)
