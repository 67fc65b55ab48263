"""Fingerprints and groups against a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from lakeflowkit.llm import simhash


def plain(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_search_over_all_pairs(spark):
    r = random.Random(4)
    base = [[r.choice(["Alpha", "beta", "É", "x", "y1", "zz"]) + str(r.randint(0, 40)) for _ in range(r.choice([2, 90, 700]))]
            for _ in range(40)]
    texts = [None, "", " \n", "one", "ONE", "a b"]
    for words in base:
        for _ in range(r.randint(1, 5)):
            near = list(words)
            near[r.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, print string").repartition(4)
    got = {x.doc_id: (x.print % (1 << 64), x.component_id) for x in simhash.near_duplicates(df, 2, 3).collect()}
    prints = {i: plain(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] < group[b]:
                    group[b] = group[a]
                    changed = True
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_one_of_each(df, 2, 3)
    assert kept.columns == df.columns and {x.doc_id for x in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(df.limit(0), 2, 3).count() == 0


def test_one_row_of_each_group_stays_without_ids_and_with_repeated_rows(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "green", "blue"))
    rows = [(None, a), (None, a), (4, b), (4, b), (None, b), (3, c), (5, c), (None, None), (9, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.keep_one_of_each(df, 2, 3).collect()
    assert sorted(kept, key=str) == sorted([(None, a), (4, b), (3, c), (9, "")], key=str)
    assert simhash.keep_one_of_each(df.limit(0), 2, 3).count() == 0


def test_links_are_complete_for_other_distances(spark):
    r = random.Random(6)
    seeds = [r.getrandbits(64) for _ in range(20)]
    prints = list({s ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 4))) for s in seeds for _ in range(12)})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "print long")
    for most in (0, 1, 2, 3, 4, 5):
        found = {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in simhash._links(df, most).collect()}
        assert found == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= most}


def test_a_long_chain_is_one_group(spark, scratch):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = simhash.connect(links, scratch + "/c").collect()
    assert len(roots) == 301 and {x.root for x in roots} == {0}


def test_no_table_is_sent_to_all_executors(spark, capsys):
    rows = [(i, " ".join(f"w{i * j}" for j in range(60))) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for found in (simhash.near_duplicates(df, 2, 3), simhash.keep_one_of_each(df, 2, 3),
                  simhash._links(spark.range(9).withColumnRenamed("id", "print"), 2)):
        found.collect()
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
