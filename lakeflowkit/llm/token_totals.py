"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes names documents that were added, revised or deleted, with their new token
counts. For each one the entry that counts so far is cancelled by a signed row and the new
count is added, so totals change by the difference and no other document is read again. An
insert of a known document therefore acts as a revision, and deleting an unknown one does
nothing.

The store is a folder of Parquet datasets, one pair per batch: ``entries`` (signed rows per
document) and ``totals`` (their sums). An attempt at a batch writes its own pair and then moves it to
the batch's place, in one step. The first attempt to do so counts, also if several programs apply the
same batch at once; applying it again does nothing, and an attempt that stopped half-way is never read.
Different batches are to be applied one after another. After ``MOST_BATCHES`` batches their entries are
summed up into a snapshot, so what is read does not grow with the number of batches. Of several changes to a
document in one batch the one with the greatest ``change_no`` counts, then the greatest count.
Null sources and languages form groups of their own; a change without a document id, tokenizer
version or count is ignored (a deletion needs no count).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeflowkit.llm.token_ids import text_runs, word_store
from lakeflowkit.sources.storage import list_names, move_new, written_once

KEYS = ("source", "lang", "tokenizer")
MOST_BATCHES = 20
ENTRY = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column under a tokenizer file; a null text has none."""
    @F.arrow_udf(LongType())
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sizes = [np.zeros(0, np.int64)]
            for part in text_runs(pa.RecordBatch.from_arrays([column], ["text"]), 0):
                sizes.append(np.diff(word_store(tokenizer).encode(part.column(0))[1]))
            yield pa.array(np.concatenate(sizes))
    return count.asNondeterministic()(text)


class TokenTotals:
    """A store of token totals in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _snapshot(self) -> tuple[str | None, set[str]]:
        """The latest snapshot, and the batches that it sums up."""
        numbers = list_names(self.spark, f"{self.path}/snapshots")
        if not numbers:
            return None, set()
        covered = self.spark.read.schema("batch string").parquet(f"{self.path}/snapshots/{numbers[-1]}/covered")
        return numbers[-1], {r.batch for r in covered.collect()}

    def _read(self, part: str, schema: str) -> DataFrame:
        snapshot, covered = self._snapshot()
        paths = [f"{self.path}/batches/{n}/{part}" for n in list_names(self.spark, f"{self.path}/batches") if n not in covered]
        paths += [f"{self.path}/snapshots/{snapshot}/{part}"] if snapshot else []
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _commit(self, entries: DataFrame, attempt: str, place: str) -> None:
        """Write entries and their totals, and move them to their place unless it is taken."""
        entries.write.parquet(f"{attempt}/entries")
        self.spark.read.schema(ENTRY).parquet(f"{attempt}/entries").groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(f"{attempt}/totals")
        move_new(self.spark, attempt, place)

    def _sum_up(self) -> None:
        """Make a snapshot of what counts, once there are many batches behind the last one."""
        names = list_names(self.spark, f"{self.path}/batches")
        snapshot, covered = self._snapshot()
        if len(names) - len(covered) < MOST_BATCHES:
            return
        attempt = f"{self.path}/attempts/{uuid.uuid4().hex}"
        self.spark.createDataFrame([(n,) for n in names], "batch string").write.parquet(f"{attempt}/covered")
        live = self._read("entries", ENTRY).groupBy("doc_id", *KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
        self._commit(live, attempt, f"{self.path}/snapshots/{int(snapshot or 0) + 1:08}")

    def apply(self, batch: str, changes: DataFrame) -> None:
        """Apply ``changes``: doc_id, source, lang, tokenizer, n_tokens, deleted, change_no."""
        if batch in list_names(self.spark, f"{self.path}/batches"):
            return
        self._sum_up()
        usable = changes.where(F.col("doc_id").isNotNull() & F.col("tokenizer").isNotNull()
                               & (F.coalesce("deleted", F.lit(False)) | F.col("n_tokens").isNotNull()))
        last = usable.groupBy("doc_id", "tokenizer").agg(F.max(F.struct(
            "change_no", "n_tokens", "source", "lang", F.coalesce("deleted", F.lit(False)).alias("deleted"))).alias("new"))
        last = written_once(last, "token-changes")  # counting tokens is the costly part
        added = last.where(~F.col("new.deleted")).select(
            "doc_id", "new.source", "new.lang", "tokenizer", F.lit(1).cast("long").alias("documents"),
            F.col("new.n_tokens").cast("long").alias("tokens"))
        known = self._read("entries", ENTRY)
        live = known.join(last.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi").groupBy(
            "doc_id", *KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        cancelled = live.where("documents != 0 or tokens != 0").select(
            "doc_id", *KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))
        self._commit(added.unionByName(cancelled), f"{self.path}/attempts/{uuid.uuid4().hex}", f"{self.path}/batches/{batch}")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version."""
        sums = self._read("totals", ENTRY.split(", ", 1)[1]).groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")
