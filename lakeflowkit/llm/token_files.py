"""Token ids on disk, bit-packed at a fixed width.

Every id takes the fewest bits that the vocabulary needs. Documents are written in ascending
id order as a Parquet dataset whose rows are blocks of whole documents:

======== ================================================================
shard    number of the file part; parts follow the document order
start    ids of the shard before this block
doc_ids  the block's documents
ends     where each document ends, counted in ids from the block's start
payload  the block's ids, ``width`` bits each, lowest bit first
======== ================================================================

As the width is fixed, the id at any position lies at a known bit: :func:`unpack` reads any
range without touching what is before it. A null text is written like an empty one (only the
end id); documents without an id come first; repeated rows are written once each.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeflowkit.llm.token_ids import encode_ended, text_runs, vocabulary_size

BLOCK_IDS = 1 << 17


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids at ``width`` bits (1 to 32). 64 ids fill exactly ``width`` 64-bit words."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), width), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        out[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return out.astype("<u8").tobytes()[:-(-len(ids) * width // 8)]


def unpack(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Read ``count`` ids from position ``start`` on."""
    first, last = start // 64, -(-(start + count) // 64)
    piece = payload[first * width * 8:last * width * 8]
    words = np.zeros((last - first) * width, "<u8")
    words.view(np.uint8)[:len(piece)] = np.frombuffer(piece, np.uint8)
    words = words.reshape(last - first, width).astype(np.uint64)
    rows = np.empty((last - first, 64), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        rows[:, k] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            rows[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    ids = rows.reshape(-1)[start - first * 64:start - first * 64 + count]
    return (ids & np.uint64((1 << width) - 1)).astype(np.uint32)


def _blocks(tokenizer: str, end_id: int, width: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, held, docs = TaskContext.get().partitionId(), 0, [], []

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held])
            columns = [[shard], [start], [docs], [ends], [pack(np.concatenate(held), width)]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                ["shard", "start", "doc_ids", "ends", "payload"])

        size = 0
        for batch in batches:
            for part in text_runs(batch):
                ids, offsets = encode_ended(tokenizer, part.column(1), end_id)
                for k, doc in enumerate(part.column(0).to_pylist()):
                    held.append(ids[offsets[k]:offsets[k + 1]])
                    docs.append(doc)
                    size += len(held[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        start, size, held, docs = start + size, 0, [], []
        if held:
            yield block()
    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> int:
    """Encode all texts into a new folder; returns the width in bits."""
    width = max(1, (max(vocabulary_size(tokenizer), end_id + 1) - 1).bit_length())
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(tokenizer, end_id, width),
                 "shard int, start long, doc_ids array<long>, ends array<long>, payload binary")
     .write.parquet(path))
    return width


def read_token_files(spark: SparkSession, path: str, width: int,
                     digest: Callable[[np.ndarray], object] | None = None,
                     value: str = "ids array<long>") -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and its ids, or what ``digest`` makes of them, in the column ``value``."""
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"], width, 0, row["ends"][-1])
                start = [0, *row["ends"][:-1]]
                own = [ids[a:b] for a, b in zip(start, row["ends"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(np.array(start) + row["first"], pa.int64()),
                     pa.array(list(map(len, own)), pa.int64()),
                     pa.array([digest(x) if digest else x for x in own],
                              pa.int64() if digest else pa.list_(pa.int64()))],
                    ["doc_id", "start", "n_tokens", value.split()[0]])

    placed = blocks.join(shards, "shard").select(
        (F.col("start") + F.col("before")).alias("first"), "doc_ids", "ends", "payload")
    return placed.mapInArrow(read, f"doc_id long, start long, n_tokens long, {value}")


def crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
