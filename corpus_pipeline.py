"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last returns the placement of every piece of text in a sequence. What a stage
returns is written before the next one reads it, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflowkit.llm import decontaminate, packing, personal_data, repetition, simhash
from lakeflowkit.llm.queries import NEAR_BITS, SEQUENCE_IDS, SHINGLE_WORDS, tokenizer_path
from lakeflowkit.sources.storage import new_work_dir
from lakeflowkit.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents."""
    return repetition.keep_varied(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, NEAR_BITS, SHINGLE_WORDS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = personal_data.redact(docs, personal_data.fit_selector(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    pieces = packing.pieces(docs, tokenizer_path("byte_bpe_50k.json"), 2, SEQUENCE_IDS)
    return packing.pack_pieces(pieces, SEQUENCE_IDS, new_work_dir(spark, "pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", redaction),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work_dir}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
