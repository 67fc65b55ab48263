"""Toxicity, contamination, personal data and licences on small made-up texts."""

import itertools
import random
import re
import textwrap

import pytest

from lakeflowkit.llm import decontaminate, licenses, personal_data, toxicity


def prose(r, n):
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    # Made-up insults; one stem appears in forms that the training rows do not have.
    r = random.Random(8)
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        insult = r.choice(["blockhead", "nitwit", "grumbl" + r.choice("abcdefgh") * 2]) if toxic else "kind"
        rows.append((i, f"{prose(r, 60)} {insult.upper()}, {prose(r, 30)}", int(toxic), "x"))
    rows += [(1000, None, 0, "x"), (1001, "", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.train(df.where("doc_id < 600"))
    got = {x.doc_id: x.s for x in df.select("doc_id", toxicity.toxicity(df.text, model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    held = [i for i in got if i >= 600]
    right = sum((got[i] >= 0.5) == (i < 900 and i % 5 == 0) for i in held)
    assert right >= 0.98 * len(held)
    none = toxicity.train(df.where("toxic = 0"))
    assert df.select(toxicity.toxicity(df.text, none).alias("s")).where("s >= 0.5").count() == 0


@pytest.mark.parametrize("toxic", [lambda a, b: a != b, lambda a, b: a and b], ids=["one of two", "both"])
def test_labels_that_only_a_pair_of_words_decides(spark, toxic):
    # Made-up words, each of them in half of all texts.
    r = random.Random(12)
    rows = []
    for i in range(2400):
        a, b = r.random() < 0.5, r.random() < 0.5
        words = prose(r, 40).split() + ["outsider"] * a + ["vermin"] * b
        r.shuffle(words)
        rows.append((i, " ".join(words), int(toxic(a, b))))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where("doc_id < 1800"))
    held = df.where("doc_id >= 1800").select("toxic", toxicity.toxicity(df.text, model).alias("s")).collect()
    assert sum((x.s >= 0.5) == x.toxic for x in held) >= 0.95 * len(held)


def test_benchmark_items_are_found_despite_replaced_words(spark):
    r = random.Random(9)
    items = [(i, prose(r, n)) for i, n in enumerate([9, 12, 15, 40, 60, 5000])] + [(50, None), (51, ""), (52, "too short")]
    docs, expected = [(0, None), (1, ""), (2, "too short")], set()
    for i, text in items[:6]:
        words = text.split()[:60]
        for share in (0, 0.1):
            near = [w if k % 10 != 5 or not share else "other" for k, w in enumerate(words)]
            if len(words) < 12 and share:
                continue
            doc = len(docs)
            docs.append((doc, f"{prose(r, 30)} {', '.join(near).upper()}. {prose(r, 200)}"))
            expected.add((doc, i))
    clean = len(docs)
    docs += [(clean + k, prose(r, 300)) for k in range(40)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in decontaminate.contaminated(df, bench).collect()} == expected
    kept = decontaminate.drop_contaminated(df, bench)
    assert {x.doc_id for x in kept.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert decontaminate.contaminated(df, bench.limit(0)).count() == 0
    assert decontaminate.contaminated(df.limit(0), bench).count() == 0


def test_short_benchmark_items_are_found_wherever_words_were_replaced(spark):
    r = random.Random(13)
    items, docs = [], []
    for n in (8, 9, 10, 12, 13, 16):
        words = prose(r, n).split()
        items.append((n, " ".join(words)))
        for places in itertools.combinations(range(n), n // 5):
            near = ["other" if k in places else w for k, w in enumerate(words)]
            docs.append((len(docs), n, f"{prose(r, 9)} {' '.join(near)} {prose(r, 9)}"))
    df = spark.createDataFrame(docs, "doc_id long, n long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in decontaminate.contaminated(df, bench).collect()}
    assert found == {(d, n) for d, n, _ in docs}


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def certain(text):
    out = []
    for n, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) if i % 2 == 0 else 2 * int(c) - 9 * (int(c) > 4) for i, c in enumerate(d[::-1])) % 10 == 0
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                    "card": 13 <= len(d) <= 19 and luhn, "phone": 9 <= len(d) <= 15}[kind]:
                out.append((n, m.start(), m.end()))
    return out


def test_certain_spans_equal_plain_patterns(spark):
    # Made-up fragments that resemble personal data.
    r = random.Random(10)
    parts = ["a.b@c.de", "@", ".", "x_y@z", "10.0.0.1", "999.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111",
             "+1 (456) 555-2186", "+", " ", " ", "-", "é", "日", "\U0001F600", "0", "7", "12345678901234567890123", "\n"]
    texts = [None, "", "9" * 9000, "a" * 9000, "a@b.c_d@e.f", "1 " * 3000] + [
        "".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(700)]
    texts.append(" ".join(["10.0.0.1"] * 700))
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, certain string")
    rows = personal_data.personal_spans(df, personal_data.Selector()).select("row.doc_id", "certain").collect()
    for row in rows:
        assert [tuple(s) for s in row.certain] == certain(texts[row.doc_id]), repr(texts[row.doc_id][:80])


def test_redaction_replaces_spans_only(spark):
    # Made-up addresses.
    rows = [(1, "é mail a.b@c.de now, or 10.0.0.1", 5), (2, None, 5), (3, "nothing here", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    clean = personal_data.redact(df, personal_data.Selector())
    assert clean.columns == df.columns
    assert sorted(map(tuple, clean.collect())) == [(1, "é mail [email] now, or [ip]", 5), *rows[1:]]


def test_proposals_add_spans_where_the_format_is_sure(spark):
    r = random.Random(11)  # made-up contacts and order numbers
    rows = [(i, f"{prose(r, 20)} mail {prose(r, 1)}@{prose(r, 1)}.example or order 98{r.randrange(10**12):012d} {prose(r, 9)}")
            for i in range(900)]
    rows.append((5000, "mail someone@localhost please"))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    selector = personal_data.fit_selector(df)
    assert 0 in selector.thresholds and 2 not in selector.thresholds
    found = personal_data.personal_spans(df, selector).select("row.doc_id", "certain", "spans").collect()
    assert all(set(map(tuple, x.certain)) <= set(map(tuple, x.spans)) for x in found)


def test_other_ways_to_write_contacts_are_found_on_held_out_rows(spark):
    r = random.Random(12)  # made-up contacts

    def phone():
        return f"({r.randrange(200, 999)}) {r.randrange(200, 999)}-{r.randrange(10**4):04d}"
    rows = [(i, f"{prose(r, 20)} {prose(r, 1)}.{i}@{prose(r, 1)}.example.org {prose(r, 5)} +1 {phone()} {prose(r, 9)}")
            for i in range(400)]
    selector = personal_data.fit_selector(spark.createDataFrame(rows, "doc_id long, text string"))
    plain = phone()
    found = [(0, "jo.doe (at) mail (dot) example (dot) org"), (0, "jo [at] example [dot] org"), (0, "jo(at)example.org"),
             (3, plain), (3, plain[1:].replace(") ", "-"))]
    other = ["2024-05-17", "17.05.2024", "2019-2021", "12:30:15.22", "4565552186", "12 345 678", "meet (at) noon", "jo@localhost",
             "0641917ea4e9feb", "999.10.10.10", "2024-05-17 12:30", "12 34 56 78 90 12", "0.25 0.50 1.75"]
    held = [f"{prose(r, 8)} {x} {prose(r, 8)}" for x in [f for _, f in found] + other]
    df = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    got = {x.doc_id: [(s.kind, held[x.doc_id][s.start:s.end]) for s in x.spans]
           for x in personal_data.personal_spans(df, selector).select("row.doc_id", "spans").collect()}
    assert [got[i] for i in range(len(held))] == [[f] for f in found] + [[]] * len(other)


def test_thresholds_cover_all_rows_in_any_order(spark):
    r = random.Random(14)  # made-up contacts; the addresses come last
    rows = [(i, f"{prose(r, 9)} +1 ({r.randrange(200, 999)}) 555-{r.randrange(10**4):04d} {prose(r, 9)}" if i < 600 else
             f"{prose(r, 9)} {prose(r, 1)}@{prose(r, 1)}.example.org {prose(r, 9)}") for i in range(700)]
    one, other = (personal_data.fit_selector(spark.createDataFrame(x, "doc_id long, text string").coalesce(1), max_proposals=400)
                  for x in (rows, rows[::-1]))
    assert set(one.thresholds) == {0, 3}
    assert one.thresholds == other.thresholds


@pytest.mark.parametrize("text, names", [
    (None, []), ("", []), ("software", []), ("Ends. Released under the MIT License.\nMore", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
    ("Released under the MIT licence\nThen prose goes on", ["MIT"]),
    ("a license of another kind.", []),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
     "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
     "list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above "
     "copyright notice,\nthis list of conditions and the following disclaimer in the documentation\nand/or other "
     "materials provided with the distribution.", ["BSD-2-Clause"])])
def test_licences_from_sentences(spark, text, names):
    df = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, licenses string")
    assert licenses.scan(df).first().licenses == names


GNU = ("This {what} is free software{a} you can redistribute it and/or modify it under the terms of the GNU {name} Public "
       "License as published by the Free Software Foundation{b} either version {v} of the License, or (at your option) any "
       "later version.")
ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public "
        "License version {v} as published by the Free Software Foundation.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
       "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
       "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
       "distribution.")
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")
NOTICES = {
    "GPL-2.0-or-later": GNU.format(what="program", name="General", a=";", b=";", v=2),
    "GPL-3.0-or-later": GNU.format(what="program", name="General", a=":", b=",", v=3),
    "LGPL-2.0-or-later": GNU.format(what="library", name="Library General", a=";", b=";", v=2),
    "LGPL-2.1-or-later": GNU.format(what="library", name="Lesser General", a=";", b=";", v=2.1),
    "LGPL-3.0-or-later": GNU.format(what="program", name="Lesser General", a=":", b=",", v=3),
    "AGPL-3.0-or-later": GNU.format(what="program", name="Affero General", a=":", b=",", v=3),
    "GPL-2.0-only": ONLY.format(name="General", v=2), "GPL-3.0-only": ONLY.format(name="General", v=3),
    "LGPL-2.0-only": ONLY.format(name="Library General", v=2), "LGPL-2.1-only": ONLY.format(name="Lesser General", v=2.1),
    "LGPL-3.0-only": ONLY.format(name="Lesser General", v=3), "AGPL-3.0-only": ONLY.format(name="Affero General", v=3),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + " 3. Neither the name of the Example Organization nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written permission.",
    "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
           'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
           'rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit '
           'persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and '
           'this permission notice shall be included in all copies or substantial portions of the Software.',
    "ISC": ISC + ", provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD": ISC + ".",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. Permission is granted to anyone to use "
            "this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
            "subject to the following restrictions:",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)",
    "Unlicense": "This is free and unencumbered software released into the public domain. See <https://unlicense.org>",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                  'with the License.',
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
               "which is available at https://www.eclipse.org/legal/epl-2.0/",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.", "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
}


def test_every_licence_is_found_from_its_standard_notice(spark):
    assert set(NOTICES) == set(licenses.RULES)
    rows = []
    for name, notice in NOTICES.items():
        comment = "\n".join(f" * {line}" for line in textwrap.wrap(notice, 70))
        rows += [(notice, [name]), (f"/*\n * Copyright (C) 2020 Jane Doe\n{comment}\n */\nint x;", [name]),
                 (f"// SPDX-License-Identifier: {name}\nint x;", [name])]
    rows += [("# SPDX-License-Identifier: (GPL-2.0+ OR MIT) AND Zlib\n", ["GPL-2.0-or-later", "MIT", "Zlib"]),
             ("/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */", ["GPL-2.0-only"]),
             ("SPDX-License-Identifier: <identifier>", [])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    got = {x.doc_id: x.licenses for x in licenses.scan(df).collect()}
    assert {rows[i][0]: got[i] for i in got} == dict(rows)
