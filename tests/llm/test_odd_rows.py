"""Every operator on odd tables: no rows, repeated rows, nulls in any column, very long texts,
and further columns whose names are those that the operators use themselves."""

import pytest
from pyspark.sql import functions as F

from lakeflowkit.llm import (decontaminate, language, licenses, packing, passages, personal_data, repetition, simhash,
                             spellings, token_files, token_totals, toxicity)

TEXT = " ".join(f"word{i}" for i in range(70))
ROWS = [(1, TEXT), (1, TEXT), (2, None), (3, ""), (4, TEXT + " x" * 200_000), (None, "no id " + TEXT), (None, None), (5, "é")]
CLASHING = ("row", "m", "doc", "print", "root", "number", "label", "start", "spans", "certain", "item_id", "length",
            "piece", "size", "shard", "kept", "score", "n_tokens", "licenses", "bucket", "id", "least", "clean", "by_start")


def token_rows(spark, df, path, tokenizers_dir):
    width = token_files.write_token_files(df, path, f"{tokenizers_dir}/word_bpe_49k.json", 1)
    return token_files.read_token_files(spark, path, width)


def totals(spark, df, path, tokenizers_dir):
    store = token_totals.TokenTotals(spark, path)
    count = token_totals.token_count(df.text, f"{tokenizers_dir}/byte_bpe_50k.json")
    store.apply("1", df.select("doc_id", df.doc_id.cast("string").alias("source"), F.lit(None).cast("string").alias("lang"),
                               F.lit("t").alias("tokenizer"), count.alias("n_tokens"), F.lit(False).alias("deleted"),
                               F.lit(1).alias("change_no")))
    return store.totals()


def scores(spark, df, path, tokenizers_dir):
    model = toxicity.train(df.withColumn("toxic", F.col("doc_id") % 2))
    return df.select("doc_id", toxicity.toxicity(df.text, model).alias("value"))


def leaks(spark, df, path, tokenizers_dir):
    bench = spark.createDataFrame([(7, TEXT), (7, TEXT), (None, TEXT), (8, None)], "item_id long, text string")
    return decontaminate.contaminated(df, bench)


def languages(spark, df, path, tokenizers_dir):
    found = language.language(df.text, language.learn(df.withColumn("lang", F.lit("xx"))))
    return df.select("doc_id", found.alias("found"))


# Each operator, and the rows that it returns for ROWS.
OPERATORS = {
    "toxicity": (scores, 8),
    "repetition": (lambda spark, df, *_: repetition.keep_varied(df), 3),
    "token files": (token_rows, 8),
    "packing": (lambda spark, df, path, at: packing.pack_pieces(
        packing.pieces(df, f"{at}/byte_bpe_50k.json", 2, 1 << 20), 1 << 20, path), 8),
    "personal data": (lambda spark, df, *_: personal_data.redact(df, personal_data.fit_selector(df)), 8),
    "passages": (lambda spark, df, path, at: passages.without_repeats(df, 20, path), 6),
    "contamination": (leaks, 3),
    "near duplicates": (lambda spark, df, *_: simhash.near_duplicates(df, 2, 3), 8),
    "token totals": (totals, 5),
    "licences": (lambda spark, df, *_: licenses.scan(df), 8),
    "language": (languages, 8),
    "spellings": (lambda spark, df, path, at: spellings.variants(spellings.word_counts(df, 1), 2, path), 5),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_takes_odd_tables(spark, scratch, tokenizers_dir, name):
    apply, expected = OPERATORS[name]
    df = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    df = df.withColumns({c: F.lit(None).cast("string") for c in CLASHING})
    assert len(apply(spark, df, f"{scratch}/odd", tokenizers_dir).collect()) == expected
    assert apply(spark, df.limit(0), f"{scratch}/empty", tokenizers_dir).collect() == []
