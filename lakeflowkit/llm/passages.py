"""Remove passages that already occurred earlier in the corpus, word for word.

A window is a run of ``window`` consecutive words of one document. Every word that lies in a
window which also starts earlier (in a document with a smaller id, or before in the same one)
is removed. Windows are judged on the input, so the result does not depend on any order of work.

1. *Candidates.* Hashes of all windows are compared, to learn which documents share a window
   with which earlier one. Windows travel packed, many in one row, and a window that occurs
   often in one task travels once.
2. *Matching.* The earlier documents form reference shards of bounded size; long documents are cut
   into overlapping segments for it. Each shard becomes
   a suffix automaton, and the documents that share a window with it are streamed through it
   word by word. The automaton keeps the longest run that also occurs in the shard and where
   that run first occurs; so only true repeats are removed, whatever the hashes said. A shard with
   very many documents to check is sent to several tasks.

One could be missed only if the 64-bit hash of its windows equalled that of another, earlier passage.

Documents never visit shards they share nothing with: passing every document through every
shard would cost the square of the corpus.

Null and blank texts have no words. Documents without an id are left out, as nothing orders
them. Of rows with the same id and text each loses only what occurs before within one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeflowkit.llm.words import Words, slices

SHARD_BYTES = 1 << 20
"""Reference text in one automaton, on average; longer documents are cut into segments of this size."""
TASK_DOCUMENTS = 3000
"""Documents streamed through one copy of an automaton."""

_HELD_WINDOWS = 1_500_000
_PACKED = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary())])
_PAIR = pa.schema([("doc", pa.int64()), ("earlier", pa.int64())])


def _key_bytes(buckets: int) -> int:
    """Bytes that hold what is left of a 64-bit hash when its bucket is known."""
    return -(-(65 - buckets.bit_length()) // 8)


def _planes(values: np.ndarray, size: int) -> bytes:
    """Little-endian bytes of integers, all first bytes first: equal high bytes compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _from_planes(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view("<u8").ravel()


def _first_of_each(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and document; say which entries are the first of their key, and their first."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return order, first, docs[np.flatnonzero(first)][np.cumsum(first) - 1]


def _packed(rows: list[tuple[int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 2000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 2000]), _PACKED)], schema=_PACKED)


def _pack_pairs(docs: np.ndarray, earlier: np.ndarray, buckets: int) -> list[tuple[int, bytes, bytes]]:
    """Distinct pairs of a document and an earlier one, by document, in buckets below 0."""
    pairs = pd.DataFrame({"d": docs, "e": earlier}).drop_duplicates()
    pairs["bucket"] = -1 - pairs["d"] % buckets
    return [(int(k), _planes(x["e"].to_numpy(), 8), _planes(x["d"].to_numpy(), 8)) for k, x in pairs.groupby("bucket")]


def _pack_windows(window: int, buckets: int) -> Callable:
    """Documents to rows of window hashes by bucket, and pairs found on the way."""
    width = _key_bytes(buckets)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            hashes, docs = (np.concatenate(x) for x in zip(*held))
            again = pd.Series(hashes).duplicated(keep=False).to_numpy()
            seen, who = hashes[again], docs[again]
            order, first, earlier = _first_of_each(seen, who)
            rest = ~first
            pairs = _pack_pairs(who[order][rest], earlier[rest], buckets)
            keep = np.concatenate([np.flatnonzero(~again), np.flatnonzero(again)[order[first]]])
            hashes, docs = hashes[keep], docs[keep]
            hashes, bucket = np.divmod(hashes, np.uint64(buckets))
            bucket = bucket.astype(np.int32)
            order = np.lexsort((docs, bucket))
            bucket, hashes, docs = bucket[order], hashes[order], docs[order]
            edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else [0]
            rows = [(int(bucket[a]), _planes(hashes[a:b], width), _planes(np.diff(docs[a:b], prepend=0), 8))
                    for a, b in zip(edges, edges[1:])]
            yield from _packed(rows + pairs)

        for batch in batches:
            ids, base = batch.column(0).to_numpy(zero_copy_only=False), 0
            for data, offsets in slices(batch.column(1)):
                words = Words(data, offsets)
                hashes, at = words.grams(window)
                held.append((hashes, ids[base + words.text[at]]))
                base += len(offsets) - 1
                size += len(hashes)
                if size >= _HELD_WINDOWS:
                    yield from flush()
                    held, size = [], 0
        if size:
            yield from flush()
    return pack


def _compare(buckets: int) -> Callable:
    """Rows sorted by bucket to packed pairs of documents with the same window."""
    width = _key_bytes(buckets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket, found = [], None, []

        def search() -> None:
            keys = np.concatenate([_from_planes(k, width) for k, _ in held])
            docs = np.concatenate([np.cumsum(_from_planes(d, 8).view(np.int64)) for _, d in held])
            again = pd.Series(keys).duplicated(keep=False).to_numpy()
            keys, docs = keys[again], docs[again]
            order, first, earlier = _first_of_each(keys, docs)
            found.append(np.column_stack([docs[order][~first], earlier[~first]]))

        for batch in batches:
            for b, keys, docs in zip(*(c.to_pylist() for c in batch.columns)):
                if b < 0:
                    found.append(np.column_stack([_from_planes(docs, 8), _from_planes(keys, 8)]).view(np.int64))
                    continue
                if b != bucket and held:
                    search()
                    held = []
                bucket = b
                held.append((keys, docs))
        if held:
            search()
        if found:
            yield from _packed(_pack_pairs(*np.concatenate(found).T, buckets))
    return compare


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed pairs, all of a document in one task, to one row per pair."""
    found = [np.column_stack([_from_planes(docs, 8), _from_planes(keys, 8)]).view(np.int64)
             for batch in batches for keys, docs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
    if found:
        pairs = pd.DataFrame(np.concatenate(found), columns=["doc", "earlier"]).drop_duplicates()
        yield pa.RecordBatch.from_pandas(pairs, _PAIR, preserve_index=False)


class SuffixAutomaton:
    """All runs of words of some documents, with the place where each first occurs."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.end = [-1], [0], [-1]
        self.last = 0
        self.place: list[tuple[int, int]] = []  # document and word number of every word

    def add(self, doc: int, words: list[bytes], first: int = 0) -> None:
        """Append a document, or its words from number ``first`` on; they must come in ascending order."""
        nexts, link, length, end = self.next, self.link, self.length, self.end
        self.last = 0
        for number, word in enumerate(words, first):
            at = len(self.place)
            self.place.append((doc, number))
            p = self.last
            known = nexts[p].get(word)
            if known is not None and length[known] == length[p] + 1:
                self.last = known
                continue
            if known is None:
                new = len(nexts)
                nexts.append({})
                length.append(length[p] + 1)
                end.append(at)
                link.append(0)
                while p != -1 and word not in nexts[p]:
                    nexts[p][word] = new
                    p = link[p]
            else:
                new = -1
            if p != -1:
                q = nexts[p][word]
                if length[q] == length[p] + 1:
                    target = q
                else:
                    target = len(nexts)
                    nexts.append(dict(nexts[q]))
                    length.append(length[p] + 1)
                    end.append(end[q])
                    link.append(link[q])
                    link[q] = target
                    while p != -1 and nexts[p].get(word) == q:
                        nexts[p][word] = target
                        p = link[p]
                if new == -1:
                    new = target
                else:
                    link[new] = target
            self.last = new

    def repeated(self, doc: int, words: list[bytes], window: int) -> list[int]:
        """Where windows of a document begin that occur earlier in the automaton's documents."""
        nexts, link, length, end, place = self.next, self.link, self.length, self.end, self.place
        state = size = 0
        found = []
        for number, word in enumerate(words):
            while state and word not in nexts[state]:
                state = link[state]
                size = length[state]
            if word not in nexts[state]:
                continue
            state = nexts[state][word]
            size += 1
            if size >= window:
                while length[link[state]] >= window:
                    state = link[state]
                size = min(size, length[state])
                if place[end[state]] < (doc, number):
                    found.append(number - window + 1)
        return found


def _match(window: int) -> Callable:
    """Rows sorted by shard, references first, to the removed spans of each document."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton = None, SuffixAutomaton()
        for batch in batches:
            docs, spans = [], []
            for shard, part, checked, doc, segment, segments, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (shard, part) != current:
                    current, automaton = (shard, part), SuffixAutomaton()
                words = text.encode().split()
                if not checked:
                    size = -(-len(words) // segments)
                    automaton.add(doc, words[segment * size:(segment + 1) * size + window - 1], segment * size)
                elif starts := automaton.repeated(doc, words, window):
                    starts = np.array(starts)
                    new = np.flatnonzero(np.diff(starts, prepend=-window - 1) > window)
                    last = np.append(new[1:], len(starts)) - 1
                    docs.append(doc)
                    spans.append([{"start": int(a), "end": int(b)} for a, b in zip(starts[new], starts[last] + window)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(spans, kind)], ["doc", "spans"])
    return match


def repeated_spans(docs: DataFrame, window: int, work_dir: str) -> DataFrame:
    """Word spans to remove, for each document with any: ``doc`` and an array ``spans``.

    ``docs`` has an integer ``doc_id`` and a ``text``. Spans of a document may overlap.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = "bucket int, keys binary, docs binary"
    packed = docs.mapInArrow(_pack_windows(window, buckets), kind)
    shared = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare(buckets), kind)
    shared.repartition("bucket").mapInArrow(_distinct, "doc long, earlier long").write.parquet(f"{work_dir}/pairs")
    pairs = spark.read.parquet(f"{work_dir}/pairs")

    sizes = docs.groupBy(F.col("doc_id").alias("earlier")).agg(F.max(F.octet_length("text")).alias("size"))
    pairs.select("earlier").distinct().join(sizes, "earlier").write.parquet(f"{work_dir}/earlier")
    earlier = spark.read.parquet(f"{work_dir}/earlier")
    shards = max(1, (earlier.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES)
    segments = earlier.select("earlier", F.ceil(F.greatest("size", F.lit(1)) / SHARD_BYTES).cast("int").alias("segments"))
    segments = segments.select("*", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("segment")).withColumn(
        "shard", F.pmod(F.xxhash64("earlier", "segment"), F.lit(shards)))
    checks = pairs.join(segments, "earlier").select("doc", "shard").distinct()
    copies = checks.groupBy("shard").agg(F.ceil(F.count("*") / TASK_DOCUMENTS).cast("int").alias("copies"))
    references = segments.join(copies, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("part"), F.lit(False).alias("checked"),
        F.col("earlier").alias("doc"), "segment", "segments")
    checks = checks.join(copies, "shard").select(
        "shard", F.pmod(F.xxhash64("doc"), F.col("copies")).cast("int").alias("part"), F.lit(True).alias("checked"),
        "doc", F.lit(0).alias("segment"), F.lit(1).alias("segments"))
    visits = references.union(checks).join(docs, F.col("doc") == F.col("doc_id")).select(*references.columns, "text")
    order = ["shard", "part", "checked", "doc", "segment"]
    found = visits.repartition("shard", "part").sortWithinPartitions(*order).mapInArrow(
        _match(window), "doc long, spans array<struct<start:int,end:int>>")
    return found.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_repeats(docs: DataFrame, window: int, work_dir: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the kept words in ``kept``."""
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text")) \
        .where("doc_id is not null")
    spans = repeated_spans(rows, window, work_dir)

    @F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                             StructField("kept", StringType())]))
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed in columns:
            total, gone, kept = [], [], []
            for t, spans in zip(texts.to_pylist(), removed.to_pylist()):
                words = t.encode().split()
                drop = np.zeros(len(words), bool)
                for s in spans or ():
                    drop[s["start"]:s["end"]] = True
                total.append(len(words))
                gone.append(int(drop.sum()))
                kept.append(b" ".join(w for w, d in zip(words, drop.tolist()) if not d).decode() if gone[-1]
                            else b" ".join(words).decode())
            yield pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])
    joined = rows.join(spans, F.col("doc_id") == F.col("doc"), "left")
    return joined.select("doc_id", cut.asNondeterministic()("text", "spans").alias("cut")).select("doc_id", "cut.*")
