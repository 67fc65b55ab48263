"""API load: blank URLs, parsing, flattening, table conformance, errors, appends, upserts."""

import json

import pytest
from pyspark.sql import functions as F

from lakeflowkit.functions.api import is_blank
from lakeflowkit.functions.api_schema import NESTED_PRESET
from lakeflowkit.operators import api as ops
from lakeflowkit.plans import api as plans
from lakeflowkit.sources import catalog
from tests import api_reference as ref

RESP = "request_id bigint, attempt int, fetched_at timestamp, status int, body string, error string"


def _person(**over):
    # A made-up person in the declared layout.
    p = {"gender": "female", "name": {"title": "Ms", "first": "Ann", "last": "Lee"},
         "location": {"street": {"number": 12, "name": "Main St"}},
         "city": "Town", "state": "St", "country": "Land", "postcode": 1234,
         "coordinates": {"latitude": "1.5", "longitude": "2.5",
                         "timezone": {"offset": "+1:00", "description": "Somewhere"}},
         "email": "ann@example.invalid",
         "login": {"uuid": "u-1", "username": "ann", "password": "pw", "salt": "s",
                   "md5": "m", "sha1": "s1", "sha256": "s256"},
         "dob": {"date": "1990-01-01", "age": 34}, "registered": {"date": "2010-01-01", "age": 14},
         "phone": "1", "cell": "2", "id": {"name": "ID", "value": "v"},
         "picture": {"large": "l", "medium": "m", "thumbnail": "t"}, "nat": "XX"}
    p.update(over)
    return p


def _body(results, page=2, total=50, **extra):
    d = {"results": results, "info": {"seed": "abc", "results": total, "page": page,
                                      "version": "1.4"}}
    d.update(extra)
    return json.dumps(d)


def _responses(spark, rows):
    return spark.createDataFrame(
        [(rid, att, None, status, body, err) for rid, att, status, body, err in rows],
        RESP).withColumn("fetched_at", F.lit("2024-01-01 00:00:00").cast("timestamp"))


def test_blank_urls(spark):
    # Made-up URLs: null, empty, blanks, tab, newline, ideographic space, U+001F, real.
    urls = [None, "", "   ", "\t", " \n ", "　", "\x1f", "http://x.invalid/", "x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(is_blank("url")).collect()]
    assert got == [True] * 7 + [False, False]


def test_parse_cases(spark):
    nested_person = _person()
    for k in ("city", "state", "country", "postcode", "coordinates"):
        nested_person.pop(k)
    nested_person["location"] = {"street": {"number": 1, "name": "A"}, "city": "C",
                                 "state": "S", "country": "K", "postcode": "AB1 2CD",
                                 "coordinates": {"latitude": "1", "longitude": "2"},
                                 "timezone": {"offset": "0", "description": "UTC"}}
    rows = [
        (1, 1, 200, _body([_person(), _person(nat="YY")]), None),     # two persons
        (2, 1, 200, _body([]), None),                                  # empty results
        (3, 1, 200, json.dumps({"info": {"seed": "s", "results": 1, "page": 1,
                                         "version": "1"}}), None),     # results missing
        (4, 1, 200, _body([_person(login=None)]), None),               # no login object
        (5, 1, 200, _body([_person(extra_key=1)], unknown={"a": 1}), None),
        (6, 1, 200, _body([_person(postcode="AB1")]), None),           # text postcode
        (7, 1, 200, "<html>busy</html>", None),                        # not JSON
        (8, 1, 200, _body([nested_person]), None),                     # nested layout
        (9, 1, 404, "Not Found", None),
        (10, 1, None, None, "timed out"),
        (11, 1, 200, "[1, 2]", None),                                  # JSON but no object
        (11, 1, 200, "[1, 2]", None),                                  # landed twice
    ]
    resp = _responses(spark, rows)
    checked = plans.checked_responses(resp, checkpoint=False)
    summary = {(r.request_id): r for r in ops.parse_summary(checked).collect()}
    assert summary[1].result_count == 2 and not summary[1].corrupt
    assert summary[2].result_count == 0
    assert summary[3].result_count is None and not summary[3].corrupt
    assert summary[6].corrupt and summary[7].corrupt and summary[11].corrupt
    assert summary[6].seed is None
    assert 9 not in summary and 10 not in summary
    flat = {(r.request_id, r.pos): r for r in ops.flatten(ops.explode_persons(checked)).collect()}
    assert set(flat) == {(1, 0), (1, 1), (4, 0), (5, 0), (8, 0)}
    assert flat[(1, 1)].nationality == "YY" and flat[(1, 0)].page == 2
    assert flat[(4, 0)].uuid is None and flat[(4, 0)].login_sha256 is None
    assert flat[(8, 0)].city is None and flat[(8, 0)].postcode is None
    conf = {(r.request_id, r.pos): r for r in ops.conform(
        ops.flatten(ops.explode_persons(checked))).collect()}
    assert conf[(1, 0)].txtpage == "2" and conf[(1, 0)].txtresults == "50"
    assert conf[(1, 0)].intpostalcode == 1234 and conf[(1, 0)].txtregage == "14"
    nested = plans.checked_responses(resp, NESTED_PRESET, checkpoint=False)
    nrows = {(r.request_id, r.pos): r for r in ops.conform(
        ops.flatten(ops.explode_persons(nested), nested=True), postcode_text=True).collect()}
    assert nrows[(8, 0)].txtcity == "C" and nrows[(8, 0)].intpostalcode is None
    assert nrows[(8, 0)].txttimezonedescription == "UTC"
    assert nrows[(6, 0)].txtcity is None  # flat layout read with the preset


def test_errors_and_appends(spark, scratch):
    reqs = spark.createDataFrame([(1, "http://a.invalid/"), (2, " "), (3, "http://b.invalid/"),
                                  (4, "http://c.invalid/")], "request_id bigint, url string")
    resp = _responses(spark, [(1, 1, 200, _body([_person()]), None),
                              (3, 1, 500, "{\"error\": 1}", None),
                              (3, 2, 200, "nope", None),
                              (4, 1, 200, _body([_person(dob={"age": "old"})]), None)])
    res = plans.load_api(spark, reqs, resp, "t_api_load", location=f"{scratch}/db")
    kinds = {(r.request_id, r.attempt): r.kind for r in spark.table(res.errors_table).collect()}
    assert kinds == {(2, None): "BLANK_URL", (3, 1): "HTTP", (3, 2): "INVALID_JSON",
                     (4, 1): "SCHEMA_MISMATCH"}
    assert spark.table(res.table).count() == 1
    plans.load_api(spark, reqs, resp, "t_api_load", location=f"{scratch}/db")
    assert spark.table(res.table).count() == 2
    assert spark.table(res.errors_table).count() == 8
    assert catalog.preview(spark, res.table).count() == 2


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_flatten_matches_python_reference(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    raw = plans.api_responses(spark, d).dropDuplicates(["request_id", "attempt"])
    distinct = [(r.request_id, r.attempt, r.status, r.body) for r in raw.collect()]
    for nested in (False, True):
        expected = sorted(ref.flat_rows(distinct, nested), key=lambda r: (r[0], r[1], r[2]))
        if nested:
            got_df = ops.flatten(ops.explode_persons(
                plans.checked_responses(plans.api_responses(spark, d), NESTED_PRESET,
                                        checkpoint=False)), nested=True)
        else:
            got_df = plans.api_flatten(spark, d)
        got = sorted([tuple(r) for r in got_df.collect()], key=lambda r: (r[0], r[1], r[2]))
        assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_error_kinds_match_python_reference(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    raw = plans.api_responses(spark, d).dropDuplicates(["request_id", "attempt"])
    distinct = [(r.request_id, r.attempt, r.status, r.body) for r in raw.collect()]
    reqs = [(r.request_id, r.url) for r in plans.api_requests(spark, d).collect()]
    expected = ref.error_kinds(reqs, distinct)
    got = {(r.request_id, r.attempt): r.kind for r in plans.api_load_errors(spark, d).collect()}
    assert got == expected


def test_profile_upsert_keeps_latest(spark, scratch):
    resp = _responses(spark, [(1, 1, 200, _body([_person(nat="A")]), None),
                              (2, 1, 200, _body([_person(nat="B"),
                                                 _person(login={"uuid": "u-2"})]), None)])
    checked = plans.checked_responses(resp, checkpoint=False)
    catalog.ensure_database(spark, "t_profiles", f"{scratch}/p")
    t = plans.merge_profiles(spark, checked, "t_profiles.user_profile", f"{scratch}/p/tbl")
    first = sorted(map(tuple, t.select(*catalog.USER_COLUMNS).collect()))
    rows = {r.txtloginuuid: r.txtnationality for r in t.collect()}
    assert rows == {"u-1": "B", "u-2": "XX"}
    again = plans.merge_profiles(spark, checked, "t_profiles.user_profile", f"{scratch}/p/tbl")
    assert sorted(map(tuple, again.select(*catalog.USER_COLUMNS).collect())) == first


def test_upsert_rewrites_touched_buckets_and_survives_a_stop(spark, scratch, monkeypatch):
    catalog.ensure_database(spark, "t_upserts", f"{scratch}/db")

    def merge(*rows):
        new = spark.createDataFrame(rows, "k string, at int, v string")
        t = catalog.upsert_latest(spark, "t_upserts.t", new, "k", ["at"], f"{scratch}/t", buckets=8)
        files = {(r.key_bucket, r.f) for r in spark.table("t_upserts.t").select(
            "key_bucket", F.col("_metadata.file_path").alias("f")).collect()}
        return {tuple(r) for r in t.collect()}, files
    old = {(f"k{i}", 1, "old") for i in range(40)}
    rows, before = merge(*old, (None, 9, "no key"))
    assert rows == old and len({b for b, _ in before}) == 8
    rows, after = merge(("k3", 2, "new"), ("k3", 0, "late"))
    assert rows == old - {("k3", 1, "old")} | {("k3", 2, "new")}
    assert len({b for b, _ in before - after}) == 1

    sql, calls = spark.sql, []

    def stop_midway(text):
        calls.append(text)
        if sum("SET LOCATION" in c for c in calls) > 3:
            raise InterruptedError
        return sql(text)
    newest = {(f"k{i}", 3, "newest") for i in range(40)}
    monkeypatch.setattr(spark, "sql", stop_midway)
    with pytest.raises(InterruptedError):
        merge(*newest)
    monkeypatch.undo()
    assert {k for k, *_ in merge(("k3", 0, "late"))[0]} == {k for k, *_ in old}
    assert merge(*newest)[0] == newest


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_retry_outcome_matches_python_reference(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    raw = plans.api_responses(spark, d).dropDuplicates(["request_id", "attempt"])
    by_req = {}
    for r in raw.collect():
        kind = ("TRANSPORT" if r.status is None else "HTTP" if not 200 <= r.status <= 299
                else ref.classify(r.status, r.body)[0])
        persons = 0
        if kind is None:
            persons = len(json.loads(r.body).get("results") or [])
        by_req.setdefault(r.request_id, []).append((r.attempt, kind or "LOADED", persons))
    expected = {}
    for r in plans.api_requests(spark, d).collect():
        tries = sorted(by_req.get(r.request_id, []))
        if r.url is None or r.url.strip() == "":
            outcome = "BLANK_URL"
        elif not tries:
            outcome = "NOT_FETCHED"
        else:
            outcome = tries[-1][1]
        expected[r.request_id] = (len(tries), tries[-1][0] if tries else None, outcome,
                                  sum(p for _, _, p in tries))
    got = {r.request_id: tuple(r)[1:] for r in plans.api_retry_outcome(spark, d).collect()}
    assert got == expected


def _reference_rows(spark, d, nested=False, with_keys=False):
    raw = plans.api_responses(spark, d).dropDuplicates(["request_id", "attempt"])
    rows = raw.collect()
    distinct = [(r.request_id, r.attempt, r.status, r.body) for r in rows]
    fetched = {(r.request_id, r.attempt): r.fetched_at for r in rows}
    flat = ref.flat_rows(distinct, nested)
    users = ref.user_rows(flat, nested)
    if with_keys:
        return [(fetched[(f[0], f[1])], f[0], f[1], f[2], u) for f, u in zip(flat, users)]
    return users


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_loaded_rows_match_python_reference(spark, data_dir, sf):
    from collections import Counter

    d = f"{data_dir}/{sf}"
    expected = _reference_rows(spark, d)
    got = [tuple(r) for r in plans.api_load_job(spark, d).collect()]
    assert Counter(got) == Counter(expected)
    twice = [tuple(r) for r in plans.api_load_rerun(spark, d).collect()]
    assert Counter(twice) == Counter(expected + expected)
    nested = [tuple(r) for r in plans.api_load_nested_job(spark, d).collect()]
    assert Counter(nested) == Counter(_reference_rows(spark, d, nested=True))
    preview = [tuple(r) for r in plans.table_preview(spark, d).collect()]
    assert len(preview) == min(5, len(expected))
    assert not Counter(preview) - Counter(expected)
    nat = Counter(r[33] for r in expected)
    assert {r.txtnationality: r.n for r in
            plans.user_counts_by_nationality(spark, d).collect()} == dict(nat)
    ages = {}
    for r in expected:
        ages.setdefault(r[33], []).append(r[23])
    got_med = {r.txtnationality: (r.n_ages, r.median)
               for r in plans.user_age_median_by_nationality(spark, d).collect()}
    assert got_med == {k: (sum(a is not None for a in v), ref.median(v))
                       for k, v in ages.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profile_upsert_matches_python_reference(spark, data_dir, sf):
    from collections import Counter

    d = f"{data_dir}/{sf}"
    best = {}
    for fetched, rid, att, pos, user in _reference_rows(spark, d, with_keys=True):
        uuid = user[15]
        if uuid is None:
            continue
        key = (fetched, rid, att, pos)
        if uuid not in best or key > best[uuid][0]:
            best[uuid] = (key, user)
    got = Counter(tuple(r) for r in plans.user_profile_upsert(spark, d).collect())
    assert got == Counter(u for _, u in best.values())


def test_stream_load_errors_once_per_failed_response(spark, scratch):
    from lakeflowkit.streaming import api as api_stream

    reqs = spark.createDataFrame([(1, "http://a.invalid/"), (2, ""), (3, "http://b.invalid/")],
                                 "request_id bigint, url string")
    rows = [(1, 1, None, None, 200, _body([_person()]), None),
            (3, 1, None, None, 503, "busy", None),
            (3, 1, None, None, 503, "busy", None)]  # the same failed response landed twice
    df = spark.createDataFrame(rows, api_stream.RESPONSE_SCHEMA)
    df.write.parquet(f"{scratch}/src/c0")
    load = api_stream.start_api_load(spark, reqs, f"{scratch}/src/*", "t_stream_errors",
                                     f"{scratch}/tables", f"{scratch}/ckpt")
    load.await_all()
    df.write.parquet(f"{scratch}/src/c1")  # a replay of the whole batch lands later
    load = api_stream.start_api_load(spark, reqs, f"{scratch}/src/*", "t_stream_errors",
                                     f"{scratch}/tables", f"{scratch}/ckpt")
    load.await_all()
    kinds = sorted((r.request_id, r.kind) for r in
                   api_stream.read_stream_errors(spark, load).collect())
    assert kinds == [(2, "BLANK_URL"), (3, "HTTP")]
    assert spark.table(load.table).count() == 1


def test_only_one_whole_json_object_is_a_body(spark):
    # Made-up bodies, most of them broken on purpose.
    good = '{"results": []}'
    bodies = [good, "{'results': []}", good + " trailing", good + "} text", good + "] text", good + ", 1",
              good + ',"seal":"x"} text', good + good, " " + good + "\n", "[" + good + "]", ""]
    df = spark.createDataFrame([(i, 1, None, 200, b) for i, b in enumerate(bodies)],
                               "request_id long, attempt int, fetched_at timestamp, status int, body string")
    kinds = {r.request_id: r.kind for r in ops.check_bodies(df).collect()}
    assert {i for i, k in kinds.items() if k is None} == {0, 8}
    assert {k for i, k in kinds.items() if i not in (0, 8)} == {"INVALID_JSON"}


def test_blank_matches_python_whitespace_for_every_bmp_character(spark):
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "url string")
    got = {r.url for r in df.where(is_blank("url")).collect()}
    assert got == {c for c in chars if c.isspace()}
