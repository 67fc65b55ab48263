"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes of the text's
word shingles. Two fingerprints are linked when they differ in at most ``max_bits`` bits.

Links are found without comparing all pairs. A fingerprint is cut into segments, enough of
them that linked fingerprints differ in at most one bit of some segment. Each fingerprint
looks up the segment itself and the segment with each of its set bits cleared: of two
segments one bit apart, exactly one has that bit set, so one side finds the other. The whole
distance is checked inside that join.

Documents are grouped by fingerprint before any of this, so copies of a text cost one row.
Null and blank texts have the fingerprint 0, which is linked like any other. Repeated rows
share a fingerprint and hence a group; a document without an id is grouped but never names
the group. An empty table gives no rows.

Fingerprints, links and groups grow with the documents, so none of them is sent to all
executors: that would pass them through the memory of the driver. All joins are merge joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeflowkit.sources.storage import new_work_dir

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes | None, length: int) -> np.ndarray:
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    count = max(1, len(words) - length + 1)
    spans = zip(starts, ends[min(length, len(words)) - 1:])
    return np.fromiter((hashed(joined[a:b], SEED) for a, b in spans), np.uint64, count)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the bits set in over half of them."""
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    out = np.zeros(len(hashes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    flat = np.concatenate(hashes)
    ends = np.cumsum(sizes[filled])
    starts = ends - sizes[filled]
    # Eight counters fit in one 64-bit word as long as no more than 255 hashes are summed.
    runs = np.unique(np.concatenate([np.arange(a, b, 255) for a, b in zip(starts, ends)]))
    first = np.searchsorted(runs, starts)
    for k in range(8):
        lanes = np.add.reduceat((flat >> np.uint64(k)) & _LANES, runs)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        most = (2 * counts > sizes[filled, None]).astype(np.uint64)
        for byte in range(8):
            out[filled] |= most[:, byte] << np.uint64(8 * byte + k)
    return out


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column, as a signed 64-bit integer."""
    @F.arrow_udf(LongType())
    def simhash(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [np.zeros(0, np.uint64)]
            for at in range(0, len(column), 200):
                texts = column.slice(at, 200).cast(pa.large_binary()).to_pylist()
                parts.append(majority_bits([_shingle_hashes(t, shingle_words) for t in texts]))
            yield pa.array(np.concatenate(parts).view(np.int64))
    return simhash.asNondeterministic()(text)


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints within ``max_bits`` bits, found at least once each."""
    segments = max(2, max_bits // 2 + 1)
    edges = [64 * k // segments for k in range(segments + 1)]
    parts = F.array(*(F.struct(F.lit(k).alias("segment"),
                               F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
                      for k, (a, b) in enumerate(zip(edges, edges[1:]))))
    table = prints.select("print", F.inline(parts))
    bits = F.array(*(F.lit(0), *(F.lit(1 << k) for k in range(-(-64 // segments)))))
    probes = table.select(F.col("print").alias("other"), "segment", "value", F.explode(bits).alias("bit"))
    probes = probes.where(F.col("value").bitwiseAND(F.col("bit")) == F.col("bit")).select(
        "other", "segment", F.col("value").bitwiseXOR(F.col("bit")).alias("value"), (F.col("bit") == 0).alias("same"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits
    found = (probes.segment == table.segment) & (probes.value == table.value) & near & (
        F.when(probes.same, F.col("other") < F.col("print")).otherwise(F.col("other") != F.col("print")))
    return probes.join(table.hint("merge"), found).select(F.col("other").alias("a"), F.col("print").alias("b"))


def connect(links: DataFrame, work_dir: str) -> DataFrame:
    """Group the ends ``a`` and ``b`` of links: ``node`` and ``root``, the group's least node.

    In each round a node takes the least root among its neighbours and then its root's own
    root, so the distance covered doubles. Rounds are written to ``work_dir``.
    """
    spark = links.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = saved(both, "links")
    roots = saved(edges.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("root")), "round0")
    turn = 0
    while True:
        turn += 1
        around = edges.join(roots.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(around.hint("merge"), F.col("node") == F.col("a")).select(
            "node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        stepped = saved(lower.join(above.hint("merge"), "next").select(
            "node", F.least("next", "top").alias("root"),
            (F.least("next", "top") != F.col("root")).alias("changed")), f"round{turn}")
        roots = stepped.select("node", "root")
        if stepped.where("changed").isEmpty():
            return roots


def _with_roots(prints: DataFrame, max_bits: int, work_dir: str) -> DataFrame:
    """Add ``root``, which names the group, to rows with one distinct fingerprint each."""
    roots = connect(_links(prints.select("print"), max_bits), work_dir)
    return prints.join(roots.hint("merge"), F.col("print") == F.col("node"), "left").select(
        *prints.columns, F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, max_bits: int, shingle_words: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``print`` and ``component_id``, the least id that can
    be reached over links."""
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "simhash")
    docs.select(docs[doc_id].alias("doc_id"), fingerprint(docs[text], shingle_words).alias("print")) \
        .write.parquet(f"{work_dir}/prints")
    rows = spark.read.parquet(f"{work_dir}/prints")
    placed = _with_roots(rows.groupBy("print").agg(F.min("doc_id").alias("least")), max_bits, f"{work_dir}/groups")
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(groups.hint("merge"), "root").select("print", "component_id")
    return rows.join(named.hint("merge"), "print").select(
        "doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, max_bits: int, shingle_words: int,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group, with all columns: that with the least id.

    Of repeated rows one stays. A row without an id stays only where its group has no id at all.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "simhash")
    # The rows are written with their numbers, which would not outlast a lost task otherwise.
    docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[doc_id].alias("id"),
                fingerprint(docs[text], shingle_words).alias("print"),
                F.monotonically_increasing_id().alias("number")).write.parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")
    placed = _with_roots(rows.groupBy("print").agg(F.min(order).alias("least")), max_bits, f"{work_dir}/groups")
    first = placed.groupBy("root").agg(F.min("least").alias("least")).select(F.col("least.number").alias("kept"))
    return rows.join(first.hint("merge"), F.col("number") == F.col("kept"), "left_semi").select("row.*")
