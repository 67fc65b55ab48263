"""Licences in text, recognised from their sentences.

Copyright lines are dropped and a text is cut into sentences. Each is normalised (lower case,
letters and digits only, a placeholder for the holder's name) and looked up among the sentences
known from licence texts and notices. What is left of a text is a short sequence of sentence
identifiers. A licence is found if the identifiers of one of its rules occur there in order;
other known sentences may lie between. Lines with an SPDX identifier name their licences.

Sentences are cut twice, once letting them run over line ends, as in wrapped licence texts,
and once ending them at a line that is followed by a capitalised one, as in notices without a
full stop. Only column expressions are used, and nothing is shuffled. Null and empty texts
have no sentences and no licences; repeated rows get equal results.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised sentences of licence texts and notices, with their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "0bsd-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter "
    "it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license the software to use reproduce display distribute execute and "
    "transmit the software and to prepare derivative works of the software and to permit third parties to whom the "
    "software is furnished to do so all subject to the following": "boost-grant",
    "distributed under the boost software license version 1 0": "boost-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "licensed under the apache license version 2 0": "apache-notice",
    "licensed under the apache license version 2 0 the license": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-title",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission": "bsd-names",
    "the name of holder may not be used to endorse or promote products derived from this software without specific "
    "prior written permission": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-notice",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 "
    "which is available at https www eclipse org legal epl 2 0": "epl2-notice",
    "this program and the accompanying materials are made available under the terms of the eclipse public license v 2 0 "
    "which is available at http www eclipse org legal epl 2 0": "epl2-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-notice",
    "licensed under cc by 4 0": "cc-by-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-notice",
}

#: The GNU licences share their notices: name in identifiers and in full, and version.
_GNU = (("GPL", "general", "2.0"), ("GPL", "general", "3.0"), ("LGPL", "library general", "2.0"), ("LGPL", "lesser general", "2.1"),
        ("LGPL", "lesser general", "3.0"), ("AGPL", "affero general", "3.0"))
_OLD_NAMES = {}
for _name, _full, _version in _GNU:
    _number = _version.removesuffix(".0").replace(".", " ")
    _id = f"{_name}{_number}".lower().replace(" ", "")
    _public = f"gnu {_full} public license"
    for _start in ("licensed under the", "this work is licensed under the"):
        SENTENCES[f"{_start} {_public} version {_number}"] = f"{_id}-notice"
    for _what in ("program", "library", "software", "file"):
        _free = f"this {_what} is free software you can redistribute it and or modify it under the terms of the {_public}"
        _by = "as published by the free software foundation"
        SENTENCES |= {f"{_free} {_by} either version {_number} of the license or at your option any later version": f"{_id}-later",
                      f"{_free} {_by} version {_number} of the license": f"{_id}-notice",
                      f"{_free} version {_number} {_by}": f"{_id}-notice"}
    _OLD_NAMES |= {f"{_name}-{_version}": f"{_name}-{_version}-only", f"{_name}-{_version}+": f"{_name}-{_version}-or-later"}

#: For each licence, the ordered sequences of sentences that establish it.
RULES = {
    "MIT": (("mit-notice",), ("mit-grant", "mit-condition")),
    "ISC": (("isc-grant",),),
    "0BSD": (("0bsd-grant",),),
    "Zlib": (("zlib-grant",),),
    "BSL-1.0": (("boost-notice",), ("boost-grant",)),
    "Unlicense": (("unlicense-grant",),),
    "Apache-2.0": (("apache-notice",), ("apache-title",)),
    "EPL-2.0": (("epl2-notice",),),
    "BSD-2-Clause": (("bsd-grant", "bsd-source", "bsd-binary"),),
    "BSD-3-Clause": (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"),),
    "MPL-2.0": (("mpl2-notice",),),
    "CC-BY-NC-4.0": (("cc-by-nc-notice",),),
    "CC-BY-4.0": (("cc-by-notice",),),
    "CC-BY-SA-4.0": (("cc-by-sa-notice",),),
}
for _name, _, _version in _GNU:
    _id = f"{_name}{_version.removesuffix('.0')}".lower().replace(".", "")
    RULES |= {f"{_name}-{_version}-only": ((f"{_id}-notice",),), f"{_name}-{_version}-or-later": ((f"{_id}-later",),)}
#: Licences whose rules extend another one's, which then does not count.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}

_MAY_HOLD = "(?i)licen[sc]e|permission|redistribut"
#: Places inside a notice that look like the end of a sentence: "free software; you can", "Foundation; either", "v. 2.0".
_STOP = r"(?<=[.!?:;])(?<!(?i:software)[:;])(?<!(?i:foundation);)(?<!\b[vV]\.)\s+"
_ENDS = (_STOP + r"|\n\W*\n", _STOP + r"|\n(?=\s*(?:\n|\W*[A-Z][a-z]))")
_COPYRIGHT = r"(?im)^\W*copyright\W+(?:\(c\)|©|[0-9]{4})(?:(?!licen[sc]e|permission|redistribut)[^\n])*$"
_HOLDER = r"^(neither )?the name of .+? (nor the names of (?:its|their) contributors may|may not) be used"
_SPDX_NAME = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
_SPDX = rf"SPDX-License-Identifier:[ \t]*([ (]*{_SPDX_NAME}(?:[ )]+(?:AND|OR|WITH)[ (]+{_SPDX_NAME})*)"


def _normalised(sentence: Column) -> Column:
    plain = F.regexp_replace(F.lower(sentence), "licence", "license")
    plain = F.trim(F.regexp_replace(F.regexp_replace(plain, r"^\W*(?:[0-9]+\.|\([a-z0-9]\))\s", ""), "[^a-z0-9]+", " "))
    return F.regexp_replace(plain, _HOLDER, "$1the name of holder $2 be used")


def spdx_names(text: Column) -> Column:
    """The licences that SPDX lines name, under their present identifiers."""
    present = {n.lower(): n for n in RULES} | {old.lower(): new for old, new in _OLD_NAMES.items()}
    known = F.create_map(*map(F.lit, chain.from_iterable(present.items())))
    lines = F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1))
    names = F.flatten(F.transform(lines, lambda x: F.split(F.regexp_replace(x, f" WITH[ (]+{_SPDX_NAME}", ""), r"[ ()]+(?:(?:AND|OR)[ ()]+)?")))
    names = F.transform(names, lambda n: F.regexp_replace(n, r"[.-]+$", ""))
    names = F.filter(names, lambda n: ~n.isin("", "NONE", "NOASSERTION"))
    return F.transform(names, lambda n: F.coalesce(F.try_element_at(known, F.lower(n)), n))


def sentence_ids(text: Column, ends: str) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    known = F.create_map(*map(F.lit, chain.from_iterable(SENTENCES.items())))
    sentences = F.filter(F.split(text, ends), lambda s: s.rlike(_MAY_HOLD + "|software"))
    return F.filter(F.transform(sentences, lambda s: F.try_element_at(known, _normalised(s))), lambda i: i.isNotNull())


def _follows(ids: Column, rule: tuple[str, ...]) -> Column:
    return F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" ")).rlike(" " + " (?:.* )?".join(rule) + " ")


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` (sorted names) and ``sentences``."""
    body = F.regexp_replace("text", _COPYRIGHT, "\n")
    cuts = [F.when(F.col("text").rlike(_MAY_HOLD), sentence_ids(body, e)) for e in _ENDS]
    named = F.when(F.col("text").contains("SPDX-License-Identifier:"), spdx_names(F.col("text")))
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).select(
        "doc_id", *(F.coalesce(c, F.array().cast("array<string>")).alias(n) for n, c in zip(("cut0", "cut1", "named"), (*cuts, named))))
    found = {name: F.lit(False) for name in RULES}
    for name, rules in RULES.items():
        for rule in rules:
            found[name] = found[name] | _follows(F.col("cut0"), rule) | _follows(F.col("cut1"), rule)
    for name, part in EXTENDS.items():
        found[part] = found[part] & ~found[name]
    names = F.array(*(F.when(found[n], F.lit(n)) for n in sorted(RULES)))
    any_known = F.size("cut0") + F.size("cut1") > 0
    from_text = F.when(any_known, F.array_compact(names)).otherwise(F.array().cast("array<string>"))
    return rows.select("doc_id", F.array_sort(F.array_union(from_text, "named")).alias("licenses"),
                       F.when(F.size("cut0") >= F.size("cut1"), F.col("cut0")).otherwise(F.col("cut1")).alias("sentences"))
