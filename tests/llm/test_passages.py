"""Repeated passages against a plain search over all windows."""

import random

from lakeflowkit.llm import passages


def plain(rows, window):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        drop = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                drop[i:i + window] = [True] * window
            seen.add(run)
        out[doc] = (len(words), sum(drop), b" ".join(w for w, d in zip(words, drop) if not d).decode())
    return out


def test_removed_words_equal_a_plain_search(spark, scratch, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 150)
    monkeypatch.setattr(passages, "TASK_DOCUMENTS", 20)
    r = random.Random(3)
    pool = [" ".join(r.choice("abcdefgh") for _ in range(r.randint(3, 40))) for _ in range(30)]
    rows = [(i * 3 + 1, "\t".join(r.choice(pool) for _ in range(r.randint(0, 6)))) for i in range(150)]
    rows += [(0, None), (2, ""), (1000, "é ö\x0bü " * 30), (1001, "é ö ü " * 30), (1002, "a " * 400)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in passages.without_repeats(df, 8, scratch + "/w").collect()}
    assert got == plain(rows, 8)


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert passages.without_repeats(df, 20, scratch + "/w").count() == 0
