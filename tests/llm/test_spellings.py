"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from lakeflowkit.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def plain(counts, ratio):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(((-counts[b], b) for b in others), default=None)
        if best and -best[0] >= ratio * counts[a]:
            form[a] = best[1]
    out = {}
    for a in counts:
        root = a
        while root in form:
            root = form[root]
        out[a] = (form.get(a), root, counts[a], len(near[a]), counts.get(form.get(a)))
    return out


@pytest.mark.parametrize("most_words", [2, 48])
def test_variants_equal_a_comparison_of_all_pairs(spark, scratch, most_words):
    r = random.Random(3)
    words = {"".join(r.choices("abé", k=r.choice([1, 2, 3, 5, 6]))) for _ in range(400)}
    words |= {"".join(r.choices("ab", k=r.choice([12, 13]))) for _ in range(150)} | {"a" * n for n in range(1, 30)}
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499}
    counts = {w: r.choice([1, 1, 2, 5, 10, 400]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = spellings.variants(df, 2, f"{scratch}/v", most_words).collect()
    assert {x.word: tuple(x)[1:] for x in got} == plain(counts, 2)
    assert len(got) == len(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Élan élan ELAN x×y", None, "", "don't", "naïve" * 3 + " Ωmega", "end", "end"]
    df = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").coalesce(1)
    expected = Counter()
    for t in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", t or "")
        expected.update("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    assert {x.word: x.n for x in spellings.word_counts(df, 1).collect()} == expected
    assert {x.word for x in spellings.word_counts(df, 4).collect()} == {w for w in expected if len(w) >= 4}
