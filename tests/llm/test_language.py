"""Languages of held-out texts, made up from the letters of each language."""

import random

from pyspark.sql import functions as F

from lakeflowkit.llm import language

SYLLABLES = {"aa": ["the", "ing", "tion", "and", "er"], "bb": ["ung", "sch", "ein", "ä", "ich"], "cc": ["的", "我們", "是", "不"]}


def text(r, lang, words):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))).capitalize() + r.choice(["", ",", ". 7"])
                    for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    r = random.Random(8)
    rows = [(i, text(r, lang, r.choice([5, 40, 900])), lang) for i, lang in enumerate(r.choices(list(SYLLABLES), k=400))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    profiles = language.learn(df.where("doc_id % 4 > 0"))
    assert profiles.names == ["aa", "bb", "cc"]
    found = df.where("doc_id % 4 = 0").select("lang", language.language(F.col("text"), profiles).alias("f")).collect()
    assert sum(x.lang == x.f.lang for x in found) / len(found) > 0.97
    assert all(0 <= x.f.score <= 1 for x in found)
    again = language.learn(df.where("doc_id % 4 > 0").repartition(7))
    assert (again.vectors == profiles.vectors).all()


def test_texts_without_letters_and_short_ones(spark):
    df = spark.createDataFrame([(1, "the thing", "aa"), (2, None, "aa"), (3, " 12 !", None), (4, "", "bb"), (5, "t", None),
                                (6, "THE THING", None), (7, "ß", None)], "doc_id long, text string, lang string")
    got = {x.doc_id: x.f for x in df.select("doc_id", language.language(df.text, language.learn(df)).alias("f")).collect()}
    assert [got[i].lang for i in range(1, 8)] == ["aa", "und", "und", "und", "aa", "aa", "aa"]
    assert got[2].score == 0 and got[1].score == got[6].score > 0.99
    nothing = language.learn(df.where("lang is null"))
    assert {x.f.lang for x in df.select(language.language(df.text, nothing).alias("f")).collect()} == {"und"}


def test_the_order_of_letters_counts():
    a, b = (language._triples(*next(language.slices(language._spaced(language.pa.array([t]))))) for t in ("abc", "cba"))
    one, two = (language._bundles(t, 1, code, letters)[0] for t, code, letters in (a, b))
    assert abs(one @ two) < 0.25 * (one @ one)
