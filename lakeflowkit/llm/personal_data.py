"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with their checks (address parts, Luhn sum, digit counts) find the certain
spans, which always count. Wider generators then propose further, overlapping spans such as
spelled-out addresses or numbers without a country code. Boosted trees score each proposal by
its format and the words before it, and it is added if its score reaches the threshold of its
kind. Trees and thresholds are fitted on examples that do not have the strict format: certain
addresses and phone numbers, written in the other ways that people use, are the positive cases;
look-alikes such as dates, identifiers and hosts without a domain are the negative ones. The
thresholds are the lowest at which nearly all held-out examples above are right; a kind that
never gets there adds nothing. Cards and IP addresses are only found by their strict patterns.

Everything is a column expression: the fitted trees become nested conditions, so texts are
scanned once, without a shuffle. Positions count code points, ends are exclusive. A null text
counts as empty and has no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: A run of the first class starts where none ends, or right after the last match, so that long
#: runs without a match are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][0-9 -][0-9]", "phone": "[+][0-9]"}

PROPOSALS = {
    "address": r"(?<![\w.%+-])[\w.%+-]++[\x20]?(?:@|[(\[](?i:at)[)\]])[\x20]?[\w-]++"
               r"(?:(?:\.|[\x20]?[(\[](?i:dot)[)\]][\x20]?)[\w-]++)*+",
    "number": r"(?<![\w.+(])[+(]?[0-9](?:[\x20().:-]{0,2}[0-9]){6,40}+(?!\w)",
}
_MAY_PROPOSE = {"address": r"@|[(\[](?i:at)[)\]]", "number": "[0-9][0-9 ().:-]{5}"}
_CUES = r"(?i)mail|contact|write|reach|phone|call|tel|mobile|fax|card|visa|payment|account|\bip\b|host|address"

MAX_PROPOSALS = 20_000
"""Different proposals that the trees are fitted on, at most."""
PRECISION = 0.99
SCORE_DIGITS = 3
"""Scores are compared with thresholds after rounding to so many digits."""
_FEATURES = ("kind", "size", "digits", "dots", "dashes", "blanks", "brackets", "letters", "tail", "cue")
#: Numbers that are no phone numbers: plain and decimal ones, times, dates, ranges of years, thousands.
_OTHER_NUMBER = (r"^[0-9]+(?:\.[0-9]+)?$|:|^[0-9]{4}([ .-])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|^[0-9]{1,2}([ .-])[0-9]{1,2}\2[0-9]{4}(?![0-9])"
                 r"|^[0-9]{4} ?- ?[0-9]{4}$|^[0-9]{1,2}(?:[ .][0-9]{3})+$")
_SPAN = "array<struct<kind:int,start:int,end:int>>"


def _before(sizes: Column) -> Column:
    """For each number of an array, the sum of those before it. Works in blocks of 256."""
    def scan(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(values, start, lambda a, x: F.struct(
            (a["sum"] + x).alias("sum"), F.concat(a["out"], F.array(a["sum"])).alias("out")), lambda a: a["out"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / 256).cast("int")),
                         lambda i: F.slice(sizes, i * 256 + 1, 256))
    sums = scan(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x)))
    return F.flatten(F.zip_with(blocks, sums, lambda b, s: F.transform(scan(b), lambda x: x + s)))


def _matches(text: Column, pattern: str, needed: str) -> Column:
    """All matches as an array of ``match``, ``before`` (the text since the last one) and ``start``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    parts = F.zip_with(found, F.slice(gaps, 1, F.greatest(F.size(found), F.lit(1))), lambda m, g: F.struct(
        m.alias("match"), F.right(g, F.lit(24)).alias("before"), F.length(g).alias("gap"),
        (F.length(g) + F.length(m)).alias("size")))
    parts = F.filter(parts, lambda p: p["match"].isNotNull())
    return F.when(text.rlike(needed), parts)


def _placed(parts: Column) -> Column:
    starts = _before(F.transform(parts, lambda p: p["size"]))
    return F.when(F.size(parts) > 0, F.zip_with(parts, starts, lambda p, s: F.struct(
        p["match"].alias("match"), p["before"].alias("before"), (s + p["gap"]).alias("start"),
        (s + p["size"]).alias("end"))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    turned = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.ascii(F.substring(turned, i, F.lit(1))) - 48
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _certain(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    count = F.length(_digits(match))
    return count.between(13, 19) & luhn(F.left(_digits(match), F.lit(20))) if kind == "card" else count.between(9, 15)


def _with_certain(docs: DataFrame) -> DataFrame:
    """Add ``certain``, the spans of the strict patterns by kind and start."""
    text = F.col("text")
    docs = docs.withColumns({f"{k}_parts": _matches(text, PATTERNS[k], _NEEDS[k]) for k in KINDS})
    docs = docs.withColumns({f"{k}_found": _placed(F.col(f"{k}_parts")) for k in KINDS})

    def spans(number: int, kind: str) -> Column:
        right = F.filter(F.col(f"{kind}_found"), lambda m: _certain(kind, m["match"]))
        return F.coalesce(F.transform(right, lambda m: F.struct(
            F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))), F.array().cast(_SPAN))
    every = [spans(n, k) for n, k in enumerate(KINDS)]
    return docs.withColumn("certain", F.concat(*every)).drop(*(f"{k}_{x}" for k in KINDS for x in ("parts", "found")))


def _features(generator: str) -> Callable[[Column], Column]:
    def features(m: Column) -> Column:
        text = m["match"]

        def count(chars: str) -> Column:
            return F.length(F.regexp_replace(text, f"[^{chars}]", ""))
        kind = F.lit(0) if generator == "address" else (
            F.when(text.rlike(r"^[0-9]{1,3}([.:][0-9]{1,3}){3}$"), 1).when(count("0-9") >= 13, 2).otherwise(3))
        # Dots of the host, or digits of the last group.
        tail = F.size(F.split(F.regexp_replace(text, r"^.*?(?:@|[(\[](?i:at)[)\]])", ""), r"\.|[(\[](?i:dot)[)\]]")) - 1 \
            if generator == "address" else F.length(F.regexp_extract(text, "[0-9]+$", 0))
        values = (kind, F.length(text), count("0-9"), count("."), count("-"), count(" "), count("()\\[\\]"),
                  count("A-Za-z"), tail, m["before"].rlike(_CUES).cast("int"))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        *(v.alias(n) for v, n in zip(values, _FEATURES)))
    return features


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _with_proposals(docs: DataFrame) -> DataFrame:
    """Add ``proposed``: the spans of the generators with their features."""
    docs = docs.withColumns({f"{g}_parts": _matches(F.col("text"), p, _MAY_PROPOSE[g]) for g, p in PROPOSALS.items()})
    docs = docs.withColumns({f"{g}_found": _placed(F.col(f"{g}_parts")) for g in PROPOSALS})
    every = [F.transform(F.col(f"{g}_found"), _features(g)) for g in PROPOSALS]
    fields = ",".join(f"{n}:int" for n in ("start", "end", *_FEATURES))
    none = F.array().cast(f"array<struct<{fields}>>")
    return docs.withColumn("proposed", F.concat(*(F.coalesce(e, none) for e in every))).drop(
        *(f"{g}_{x}" for g in PROPOSALS for x in ("parts", "found")))


@dataclass
class Selector:
    """Boosted trees as nested tuples, their weights, and a threshold per kind."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def score(self, features: Column) -> Column:
        def value(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            name, most, left, right = node
            return F.when(features[name] <= most, value(left)).otherwise(value(right))
        total = reduce(Column.__add__, (w * value(t) for t, w in zip(self.trees, self.weights)))
        return 1 / (1 + F.exp(-2 * total))

    def selects(self, features: Column) -> Column:
        if not self.thresholds:
            return F.lit(False)
        score = F.round(self.score(features), SCORE_DIGITS)
        return reduce(Column.__or__, ((features["kind"] == k) & (score >= t) for k, t in self.thresholds.items()))


def _tree(node) -> tuple | float:
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return _FEATURES[split.featureIndex()], float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _rewritten(kind: Column, match: Column) -> Column:
    """A certain address or phone number in other forms (label 1), and look-alikes made of it (label 0)."""
    name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
    first, domain = F.substring_index(host, ".", 1), F.substring_index(host, ".", -2)
    local = F.regexp_replace(match, r"^\+[0-9]{1,3}(?:[ .-]+|(?=\())", "")
    digits = _digits(local)

    def grouped(by: str) -> Column:
        return F.regexp_replace(F.regexp_replace(local, r"^\(", ""), r"[ ().-]+", by)

    def cut(pattern: str, form: str) -> Column:
        return F.regexp_replace(F.regexp_extract(F.concat(digits, digits), pattern, 0), pattern, form)

    def forms(right: tuple[Column, ...], wrong: tuple[Column, ...]) -> Column:
        return F.array(*(F.struct(w.alias("written"), F.lit(y).alias("label")) for y, x in ((1.0, right), (0.0, wrong)) for w in x))
    address = forms((F.concat(name, F.lit(" (at) "), F.regexp_replace(host, r"\.", " (dot) ")),
                     F.concat(name, F.lit("[at]"), F.regexp_replace(host, r"\.", "[dot]")),
                     F.concat(name, F.lit(" (at) "), host), F.concat(name, F.lit("(at)"), domain),
                     F.concat(name, F.lit(" [at] "), F.regexp_replace(domain, r"\.", " [dot] "))),
                    (F.concat(name, F.lit("@"), first), F.concat(name, F.lit(" (at) "), first)))
    date = "^(....)(..)(..)"
    phone = forms((local, grouped("-"), grouped(" "), grouped(".")),
                  (digits, cut(date, "$1-$2-$3"), cut(date, "$3.$2.$1"), cut(date, "$1$2-$3"), cut(date, "$1-$2$3"),
                   cut("^(..)(..)(..)(..)", "$1:$2:$3.$4"), cut("^(..)(...)(...)", "$1 $2 $3"),
                   cut("^(..)(..)(..)(..)", "$1 $2 $3 $4"), cut("^(..)(..)(..)(..)(..)(..)", "$1 $2 $3 $4 $5 $6"),
                   cut("^(....)(..)(..)(..)(..)", "$1-$2-$3 $4:$5"), cut("^(.)(..)(.)(..)(.)(..)", "$1.$2 $3.$4 $5.$6"),
                   cut("^(....)(....)(....)", "$1 $2 $3")))
    return F.when(kind == 0, address).when((kind == 3) & (local != match), phone).otherwise(F.array().cast(
        "array<struct<written:string,label:double>>"))


def _examples(docs: DataFrame) -> DataFrame:
    """Labelled proposals: rewritten certain spans, and the look-alikes that the texts hold."""
    text = F.col("text")

    def match(s: Column) -> Column:
        return F.substring(text, s["start"] + 1, s["end"] - s["start"])

    def placed(s: Column, written: Column, label: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
        return F.struct(before.alias("before"), written.alias("written"), label.alias("label"))
    made = F.flatten(F.transform("certain", lambda c: F.transform(
        _rewritten(c["kind"], match(c)), lambda w: placed(c, w["written"], w["label"]))))
    other = F.filter("proposed", lambda p: ~F.exists("certain", lambda c: _overlap(c, p)) & (
        ((p["kind"] == 0) & (p["tail"] == 0)) | ((p["kind"] == 3) & match(p).rlike(_OTHER_NUMBER))))
    found = F.transform(other, lambda p: placed(p, match(p), F.lit(0.0)))
    rows = _with_proposals(_with_certain(docs)).select(F.explode(F.concat(made, found)).alias("e")).select(
        "e.*", F.concat("e.before", "e.written").alias("text"))
    whole = F.filter("proposed", lambda p: (p["start"] == F.length("before")) & (p["end"] == F.length("text")))
    return _with_proposals(rows).select("label", F.hash("text").alias("place"), F.explode(whole).alias("p")).select(
        "label", "place", *(F.col("p")[n].alias(n) for n in _FEATURES))


def fit_selector(docs: DataFrame, text: str = "text", max_proposals: int = MAX_PROPOSALS) -> Selector:
    """Fit the trees on a bounded sample of one half of the examples and the thresholds on all of the other.

    Examples with equal features are counted together. The sample is drawn by a hash of them within
    each kind, so it does not depend on the order or the partitions of the documents.
    """
    examples = _examples(docs.select(F.coalesce(docs[text], F.lit("")).alias("text")))
    counts = examples.groupBy(F.pmod("place", F.lit(2)).alias("half"), "label", *_FEATURES).agg(
        F.count("*").cast("double").alias("n")).cache()
    try:
        fitted = reduce(DataFrame.union, (
            counts.where((F.col("half") == 0) & (F.col("kind") == k)).orderBy(F.xxhash64(*_FEATURES), *_FEATURES, "label")
            .limit(max_proposals // len(KINDS)) for k in range(len(KINDS))))
        if fitted.select("label").distinct().count() < 2:
            return Selector()
        fitted = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(fitted)
        model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, maxBins=32, weightCol="n").fit(fitted)
        selector = Selector([_tree(t._call_java("rootNode")) for t in model.trees], list(model.treeWeights))
        score = F.round(selector.score(F.struct(*_FEATURES)), SCORE_DIGITS)
        steps = counts.where("half = 1").groupBy("kind", score.alias("score")).agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).collect()
    finally:
        counts.unpersist()
    for kind in {s.kind for s in steps}:
        n = right = 0
        for s in sorted((s for s in steps if s.kind == kind), key=lambda s: -s.score):
            n, right = n + s.n, right + s.right
            if right >= PRECISION * n and n >= 20:
                selector.thresholds[kind] = s.score
    return selector


def personal_spans(docs: DataFrame, selector: Selector, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the arrays ``certain`` and ``spans``."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                       F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = _with_certain(rows)
    if not selector.thresholds:
        return rows.withColumn("spans", F.col("certain"))
    rows = _with_proposals(rows)
    added = F.filter("proposed", lambda p: selector.selects(p) & ~F.exists("certain", lambda c: _overlap(c, p)))
    added = F.transform(added, lambda p: F.struct(
        p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return rows.withColumn("spans", F.array_sort(F.concat("certain", added))).drop("proposed")


def redact(docs: DataFrame, selector: Selector, text: str = "text") -> DataFrame:
    """Replace every span of the text column by its kind in brackets; other columns stay.

    Overlapping spans are replaced together, under the kind of the first. Null texts stay null.
    """
    rows = personal_spans(docs, selector, text)
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def replace(a: Column, s: Column) -> Column:
        fresh = F.concat(a["out"], F.array(F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"]), names[s["kind"]]))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] >= a["at"], fresh).otherwise(a["out"]).alias("out"))
    clean = F.aggregate("by_start", start, replace, lambda a: F.concat(
        F.array_join(a["out"], ""), F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    rows = rows.withColumn("by_start", by_start).select(
        "row", F.when(F.size("by_start") > 0, clean).otherwise(F.col("row")[text]).alias("clean"))
    return rows.select(*(F.col("clean").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
