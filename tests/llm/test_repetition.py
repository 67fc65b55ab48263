"""Repetition measures against a plain word-by-word count."""

import random
import re
from collections import Counter

from lakeflowkit.llm import repetition as rep

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i:i + 3])] > 1:
            inside.update((i, i + 1, i + 2))
    counts = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
              len(lines) - len(set(lines)), len(inside)]
    chars = max(1, counts[1])
    seen, dup = set(), 0
    for x in lines:
        dup += sum(map(len, WORD.findall(x))) if x in seen else 0
        seen.add(x)
    shares = [dup / chars]
    for n in rep.MAX_RUN_SHARE:
        seen, inside = set(), set()
        for i in range(len(words) - n + 1):
            run = tuple(words[i:i + n])
            if run in seen:
                inside.update(range(i, i + n))
            seen.add(run)
        shares.append(sum(len(words[i]) for i in inside) / chars)
    return counts, shares


def odd_texts():
    r = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b", "\n\n", "é é é é", "x\x0by\x0cz\rw", "a b a b",
             "same line here\nsame line here\n\nsame line here", "\na b c\na b c ", "a" * 50_000,
             " ".join("ab"[r.random() < .5] for _ in range(3000))]
    for _ in range(200):
        vocabulary = [r.choice(["the", "ö", "日本", "a|b", "$x", "word,", "\n", "\t"]) for _ in range(r.randint(1, 9))]
        texts.append(" ".join(r.choice(vocabulary) for _ in range(r.randint(0, 90))))
    return texts


def test_measures_equal_a_plain_count(spark):
    texts = odd_texts() * 2
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r.id: r.m for r in df.select("id", rep.repetition("text").alias("m")).collect()}
    for i, text in enumerate(texts):
        counts, shares = plain(text)
        assert [got[i][c] for c in rep.COUNTS] == counts, repr(text)
        assert all(abs(got[i][c] - s) < 1e-9 for c, s in zip(rep.SHARES, shares)), repr(text)


def test_filter_keeps_every_column_and_handles_empty_tables(spark):
    varied = " ".join(f"word{i}" for i in range(80))
    rows = [(1, varied, "a"), (2, "spam spam spam " * 40, "b"), (3, None, None), (1, varied, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    kept = rep.keep_varied(df)
    assert kept.columns == df.columns
    assert [tuple(r) for r in kept.collect()] == [rows[0], rows[3]]
    assert rep.keep_varied(df.limit(0)).count() == 0
