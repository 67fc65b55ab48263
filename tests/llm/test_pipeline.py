"""The corpus pipeline and each of its stages, on made-up rows and on whole small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
VARIED = " ".join(f"word{i} of{i % 7}" for i in range(60))
ITEM = " ".join(f"question{i}" for i in range(20))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: nulls in every column, repeated rows, empty and very long texts."""
    texts = [VARIED, VARIED, VARIED + " end", None, "", "short", "spam " * 400,
             " ".join(f"other{i}" for i in range(80)) + f" {ITEM} " + " ".join(f"more{i}" for i in range(80)),
             " ".join(f"mail{i}" for i in range(90)) + " write to ann.lee@mail.example now",
             " ".join(f"long{i}" for i in range(60_000))]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[8], (None, " ".join(f"nameless{i}" for i in range(70)), None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(name):
        out = stages[name](spark, docs, tables)
        assert out.columns == docs.columns
        return sorted(out.collect(), key=str)
    assert {r.doc_id for r in ids("quality rules")} == {0, 1, 2, 7, 8, 9, None}
    assert sorted(r.doc_id for r in ids("near duplicates") if r.doc_id is not None and r.doc_id > 5) == [6, 7, 8, 9]
    assert {r.doc_id for r in ids("decontamination")} == {0, 1, 2, 3, 4, 5, 6, 8, 9, None}
    clean = ids("personal data")
    assert len(clean) == docs.count() and all(r.n_chars == len(r.text) for r in clean if r.text is not None)
    assert {r.text[-22:] for r in clean if r.doc_id == 8} == {"9 write to [email] now"}


def test_run_packs_what_the_stages_keep(spark, tables):
    placed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in placed.select("doc_id").distinct().collect()} in ({0, 8, 9, None}, {0, 2, 8, 9, None})
    fill = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("n != end or n > 1024").isEmpty()


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, tables, name):
    docs = spark.createDataFrame([], COLUMNS)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, tables).count() == 0


def test_run_on_tables_with_odd_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0
