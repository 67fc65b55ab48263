"""Find benchmark items inside documents, also where some words were replaced.

Words are compared in lower case without punctuation. A spaced seed is a fixed mask over seven
to ten words that looks at six of them and ignores the rest. The masks are chosen so that
wherever the replaced words are, a stretch in which 80 % of the words agree leaves at least one
seed whole: that holds for every pattern of 8 to 19 words, and longer stretches always have ten
words in a row with at most two replaced. The seed hashes of the benchmark are joined with those of every
document position. Around each hit the item is laid over the document at that alignment, and
the best stretch in which at least 80 % of the words agree is measured. A document holds an
item if that stretch has 13 equal words, or 80 % of an item shorter than that.

The benchmark is the broadcast side of the join. It is cut into blocks of bounded size, and
documents are read once per block, so no block outgrows a task. Items of fewer than 8 words
cannot be told from ordinary prose and match nothing, like null and empty texts. Rows with the
same document id count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lakeflowkit.llm.words import MARKS, Words, mix, slices

SEEDS = ("1111011", "110010111", "11011101", "10101111", "1111000011")
"""Masks over a run of words: 1 compares the word, 0 ignores it."""
AGREE = 0.8
RUN_WORDS = 13
LEAST_WORDS = 8

BLOCK_WORDS = 250_000
"""Benchmark words handled at once; their seeds take about 30 MB in every worker."""
PASSAGE_WORDS, PASSAGE_OVERLAP = 2000, 50

_FILTER_BITS = 23
_HIT = ArrayType(StructType([StructField("item_id", LongType()), StructField("equal_words", IntegerType()),
                             StructField("item_words", IntegerType())]))


def _words(column: pa.Array) -> Iterator[Words]:
    for data, offsets in slices(pc.utf8_lower(column)):
        yield Words(data, offsets, MARKS)


def _seed_hashes(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of one mask at every position that has room for it, and these positions."""
    size = len(words) - len(mask) + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(size, int("1" + mask, 2), np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words.hash[k:k + size]
    whole = np.flatnonzero(words.text[:size] == words.text[len(mask) - 1:])
    return mix(total[whole]), whole


class Block:
    """The seeds of some benchmark passages, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = list(_words(pa.array(texts, pa.string())))
        self.ids, self.items, seeds = ids, [], []
        for part in words:
            self.items += np.split(part.hash, part.first[1:-1])
        base = 0
        for part in words:
            size = np.diff(part.first)
            for mask in SEEDS:
                hashes, at = _seed_hashes(part, mask)
                long = size[part.text[at]] >= LEAST_WORDS
                hashes, at = hashes[long], at[long]
                item = part.text[at]
                seeds.append((hashes, item + base, at - part.first[item]))
            base += len(size)
        self.hash, self.item, self.at = (np.concatenate(x) for x in zip(*seeds)) if seeds else \
            (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
        order = np.argsort(self.hash, kind="stable")
        self.hash, self.item, self.at = self.hash[order], self.item[order], self.at[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hash >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, words: Words) -> list[list[tuple[int, int, int]]]:
        """For each text: item, equal words in the best stretch, words of the item."""
        found: list[dict] = [{} for _ in range(len(words.first) - 1)]
        lines = set()
        for mask in SEEDS:
            hashes, at = _seed_hashes(words, mask)
            hit = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
            hashes, at = hashes[hit], at[hit]
            first = np.searchsorted(self.hash, hashes)
            count = np.searchsorted(self.hash, hashes, "right") - first
            seed = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            start = np.repeat(at, count) - self.at[seed]
            lines.update(zip(np.repeat(words.text[at], count).tolist(), self.item[seed].tolist(), start.tolist()))
        for text, item, start in lines:
            own = self.items[item]
            a, b = max(start, words.first[text]), min(start + len(own), words.first[text + 1])
            same = words.hash[a:b] == own[a - start:b - start]
            score = np.concatenate([[0], np.cumsum(np.where(same, 1 - AGREE, -AGREE))])
            low = np.minimum.accumulate(score)
            begin = np.searchsorted(-low, -score - 1e-9)  # of the longest such stretch up to each word
            count = np.concatenate([[0], np.cumsum(same)])
            equal = int((count - count[begin]).max())
            if equal >= min(RUN_WORDS, AGREE * len(own)):
                key = self.ids[item]
                found[text][key] = max(found[text].get(key, (0, 0)), (equal, len(own)))
        return [[(k, *v) for k, v in sorted(x.items())] for x in found]


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Block]:
    """Collect the benchmark block by block; long items come as overlapping passages."""
    words = F.split(F.trim(benchmark[text]), r"\s+")
    starts = F.sequence(F.lit(1), F.size(words), F.lit(PASSAGE_WORDS - PASSAGE_OVERLAP))
    passages = benchmark.where(benchmark[text].isNotNull() & benchmark[item_id].isNotNull()).select(
        benchmark[item_id].cast("long").alias("id"),
        F.explode(F.transform(starts, lambda i: F.array_join(F.slice(words, i, PASSAGE_WORDS), " "))).alias("text"))
    total = passages.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS)
    for k in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).distinct().collect()
        if rows:
            yield Block([r.id for r in rows], [r.text for r in rows])


def held_items(text: Column, block: Block) -> Column:
    """The items of one benchmark block that each text holds."""
    @F.arrow_udf(_HIT)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("equal_words", pa.int32()), ("item_words", pa.int32())]))
        for column in columns:
            rows = [r for words in _words(column) for r in block.find(words)]
            yield pa.array([[dict(zip(("item_id", "equal_words", "item_words"), x)) for x in r] for r in rows], kind)
    return find.asNondeterministic()(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds."""
    parts = [docs.select(docs[doc_id].alias("doc_id"), F.inline(held_items(docs[text], block)))
             for block in benchmark_blocks(benchmark, item_id, item_text)]
    if not parts:
        return docs.select(docs[doc_id].alias("doc_id"), F.inline(F.lit(None).cast(_HIT)))
    every = reduce(DataFrame.union, parts)
    return every.groupBy("doc_id", "item_id").agg(
        F.max("equal_words").alias("equal_words"), F.max("item_words").alias("item_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns."""
    for block in benchmark_blocks(benchmark, item_id, item_text):
        docs = docs.where(F.size(held_items(docs[text], block)) == 0)
    return docs
