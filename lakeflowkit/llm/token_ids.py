"""Token ids of many texts, encoding each distinct word once.

Both kinds of vocabulary handled here never let a token reach across the gap before a word,
so a text's ids are the ids of its words in order. A worker therefore keeps the ids of the
words it has met and asks the tokenizer only for new ones; the ids equal those of encoding
the whole text. The store is emptied when it grows past a fixed size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

STORE_WORDS, STORE_CHARS = 1_200_000, 30_000_000
"""A worker's store is emptied beyond so many distinct words or characters in them."""

_LINE, _TEXT = "\n", "\r"
"""Marks before a word that begins a line or a text; other words follow a space."""
_LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")
_OTHER_GAP = ("^[ \n]|[ \n]$|[ \n][ \n]|[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
              "|^$")
"""Any gap between words but one blank or newline."""

RUN_BYTES = 2_000_000


def _texts(column: pa.Array) -> list[str]:
    """The texts of a column without nulls; many times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordStore:
    """The ids of texts under one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        #: With a byte-level vocabulary the gap before a word belongs to the word's ids.
        self.keeps_gaps = self._raw([" a"]) != self._raw(["a"])
        self.dot = self._raw(["."])[0][0]
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.start = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.known = self.used = self.chars = 0

    def _raw(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spelled(self, word: str) -> str:
        if not self.keeps_gaps:
            return word
        return word[1:] if word[0] == _TEXT else word if word[0] == _LINE else " " + word

    def _store(self, numbers: np.ndarray, length: np.ndarray, flat: np.ndarray) -> None:
        size = max(len(self.numbers), int(numbers.max(initial=0)) + 1)
        while size > len(self.start):
            self.start, self.length = (np.concatenate([x, np.zeros_like(x)])
                                       for x in (self.start, self.length))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.start[numbers] = self.used + np.cumsum(length) - length
        self.length[numbers] = length
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters only, many in one string with a full stop after each."""
        spelled = [self._spelled(w) if self.keeps_gaps else " " + w for w in words]
        joined = [".".join(spelled[i:i + 200]) + "." for i in range(0, len(words), 200)]
        flat = np.fromiter(chain.from_iterable(self._raw(joined)), np.uint32)
        stops = np.flatnonzero(flat == self.dot)
        if len(stops) != len(words):  # a letter that the tokenizer's pattern does not know
            return self._learn_any(words)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self._store(numbers, np.diff(stops, prepend=-1) - 1, flat[flat != self.dot])

    def _learn_any(self, words: list[str]) -> None:
        ids = self._raw([self._spelled(w) for w in words])
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        self._store(numbers, length, np.fromiter(chain.from_iterable(ids), np.uint32))

    def _learn(self, new: pa.Array) -> None:
        """Encode words that were numbered since the last call, in that order."""
        self.chars += pc.sum(pc.utf8_length(new)).as_py()
        core = pc.utf8_rtrim(new, characters=".,")
        plain = pc.and_(pc.utf8_is_alpha(pc.utf8_ltrim(core, characters=_LINE + _TEXT)),
                        pc.invert(pc.match_substring(core, "İ")))
        whole = pc.equal(core, new)
        letters = _texts(new.filter(pc.and_(plain, whole)))
        other = _texts(new.filter(pc.invert(plain)))
        ended = pc.and_not(plain, whole)
        marked, cores = _texts(new.filter(ended)), _texts(core.filter(ended))
        before, numbers = len(self.numbers), self.numbers
        core_number = np.fromiter(map(numbers.__getitem__, cores), np.int64, len(cores))
        letters += self._newest(len(numbers) - before)
        if letters:
            self._learn_letters(letters)
        if other:
            self._learn_any(other)
        if marked:
            tail = [w[len(c):] for w, c in zip(marked, cores)]
            known = list(set(tail))
            known = dict(zip(known, self._raw(known)))
            ids, ends = self._gather(core_number)
            more = np.fromiter((len(known[t]) for t in tail), np.int64, len(tail))
            flat = np.insert(ids, np.repeat(ends, more), np.fromiter(
                chain.from_iterable(map(known.__getitem__, tail)), np.uint32))
            own = np.fromiter(map(numbers.__getitem__, marked), np.int64, len(marked))
            self._store(own, self.length[core_number] + more, flat)
        self.known = len(numbers)

    def _newest(self, count: int) -> list[str]:
        newest = reversed(self.numbers)
        return [next(newest) for _ in range(count)][::-1]

    def _gather(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words in a row, and where each word's ids end."""
        length = self.length[words]
        ends = np.cumsum(length)
        at = np.repeat(self.start[words] - (ends - length), length)
        at += np.arange(len(at))
        return self.ids[at], ends

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """The words of all texts in a row, and how many each text has."""
        if not self.keeps_gaps:
            words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            return pc.list_value_length(words).to_numpy(), words.flatten()
        odd = pc.match_substring_regex(texts, _OTHER_GAP)
        spaced = pc.binary_join_element_wise(_TEXT, pc.replace_substring(texts, "\n", " \n"), "")
        words = pc.split_pattern(spaced, " ")
        if pc.any(odd).as_py():
            at = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
            split = [_LONE_BLANK.split(_TEXT + t) if t else [] for t in _texts(texts.take(pa.array(at)))]
            both = pa.concat_arrays([words, pa.array(split, words.type)])
            place = np.arange(len(texts))
            place[at] = len(texts) + np.arange(len(at))
            words = both.take(pa.array(place))
        return pc.list_value_length(words).to_numpy(), words.flatten()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offset of each text in it. A null is an empty text."""
        if len(self.numbers) > STORE_WORDS or self.chars > STORE_CHARS:
            self._clear()
        count, words = self._split(pc.fill_null(texts.cast(pa.string()), ""))
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        number = np.fromiter(map(self.numbers.__getitem__, _texts(distinct)), np.int64, len(distinct))
        if len(self.numbers) > self.known:
            self._learn(distinct.filter(pa.array(number >= self.known)))
        ids, ends = self._gather(number[coded.indices.to_numpy()])
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(count)])]


@lru_cache(maxsize=2)
def word_store(path: str) -> WordStore:
    return WordStore(path)


def text_runs(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``RUN_BYTES`` of text each, so that long texts do not fill the memory."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(size) // RUN_BYTES, prepend=0))
    for a, b in zip([0, *edges], [*edges, batch.num_rows]):
        if a < b:
            yield batch.slice(a, b - a)


def encode_ended(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text followed by ``end_id``; a null text is an empty one."""
    ids, offsets = word_store(path).encode(texts)
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)
