"""The operators applied to the ``documents`` table, with the parameters used in production."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflowkit.llm import (decontaminate, language, licenses, packing, passages, personal_data, repetition, simhash,
                             token_files, token_totals, toxicity, whitening)
from lakeflowkit.sources.storage import new_work_dir
from lakeflowkit.sources.tables import read_table

SEQUENCE_IDS = 1024
NEAR_BITS, SHINGLE_WORDS = 2, 3
PASSAGE_WORDS = 20
COMPONENTS = 8
COPY_PARTS = 16


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and shares of every document, with the verdict of the quality rules."""
    docs = read_table(spark, tables_dir, "documents")
    m = F.col("m")
    return docs.select("doc_id", repetition.repetition("text").alias("m")).select(
        "doc_id", *(m.getField(c).alias(c) for c in repetition.COUNTS),
        repetition.base_failed(m).alias("base_failed"), repetition.passes(m).alias("kept"),
        *(m.getField(c).alias(c) for c in repetition.SHARES))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to bit-packed files and list what they hold."""
    path = new_work_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    width = token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path, width, token_files.crc32, "ids_crc32 long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.pieces(docs, tokenizer_path("byte_bpe_50k.json"), 2, SEQUENCE_IDS)
    return packing.pack_pieces(pieces, SEQUENCE_IDS, new_work_dir(spark, "pieces"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = simhash.near_duplicates(docs, NEAR_BITS, SHINGLE_WORDS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs = read_table(spark, tables_dir, "documents")
    return decontaminate.contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])
    learnt = labels.where(~held_out & F.col("toxic").isin(0, 1))
    sample = reduce(DataFrame.union, (
        learnt.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(toxicity.MAX_ROWS // 2) for k in (0, 1)))
    model = toxicity.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs["text"], model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the certain ones."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = personal_data.personal_spans(docs, personal_data.fit_selector(docs))

    def listed(spans: str) -> Column:
        names = F.array(*map(F.lit, personal_data.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(number: int, kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")
    counts = [count(n, k) for n, k in enumerate(personal_data.KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(listed("certain"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or contains."""
    return licenses.scan(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def token_totals_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the corpus after three batches of changes.

    All documents are loaded; then repeated lines are dropped from the texts that have them,
    which revises their counts; then exact copies of an earlier text are deleted.
    """
    name = "byte_bpe_50k.json"
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source", "lang"])
    store = token_totals.TokenTotals(spark, new_work_dir(spark, "token-totals"))

    def changes(rows: DataFrame, text: Column, deleted: bool = False) -> DataFrame:
        count = F.lit(None).cast("long") if deleted else token_totals.token_count(text, tokenizer_path(name))
        return rows.select("doc_id", "source", "lang", F.lit(name.split(".")[0]).alias("tokenizer"),
                           count.alias("n_tokens"), F.lit(deleted).alias("deleted"), F.lit(1).alias("change_no"))
    store.apply("1-load", changes(docs, F.col("text")))
    lines = F.array_join(F.array_distinct(F.split("text", "\n")), "\n")
    store.apply("2-lines", changes(docs.where(F.length(lines) < F.length("text")), lines))
    digests = docs.select("doc_id", "source", "lang", F.sha2("text", 256).alias("digest")).where("digest is not null")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # A text with very many copies is compared in several tasks.
    first = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part"))
    parted = digests.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int"))
    copies = parted.join(first, ["digest", "part"]).where("doc_id > first")
    store.apply("3-copies", changes(copies, F.col("digest"), deleted=True))
    return store.totals()


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen earlier."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    kept = passages.without_repeats(docs, PASSAGE_WORDS, new_work_dir(spark, "passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the components of greatest variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]), COMPONENTS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.language(docs["text"], language.learn(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
