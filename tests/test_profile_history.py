"""Profile histories: the same however the observations are loaded, and equal to a plain walk over them."""

import random
from datetime import datetime, timedelta

from lakeflowkit.plans import api
from lakeflowkit.sources import catalog

SCHEMA = "id string, name string, age int, at timestamp, n int"
T = datetime(2024, 1, 1)


def plain(rows):
    """Versions by walking over the observations of each id in time order."""
    last = {}
    for r in sorted(set(rows), key=lambda r: (str(r[0]), r[3], r[4])):
        last[r[0], r[3]] = r
    out = []
    for (i, at), r in last.items():
        if i is None:
            continue
        if out and out[-1][0] == i and out[-1][1:3] == r[1:3]:
            continue
        if out and out[-1][0] == i:
            out[-1] = (*out[-1][:4], at)
        out.append((i, r[1], r[2], at, None))
    return sorted(out, key=str)


def test_history_does_not_depend_on_the_loads(spark, scratch):
    # Made-up observations with nulls, returns to old values and several for one time.
    r = random.Random(4)
    rows = [(r.choice(["a", "b", "c", None]), r.choice(["x", "x ", None]), r.choice([1, None]),
             T + timedelta(hours=r.randint(0, 40)), n) for n in range(150)]
    for number, loads in enumerate(([rows], [rows[100:], rows[:60], rows[40:], rows[:60]])):
        name = f"history_{number}_{scratch.rsplit('-', 1)[-1]}".lower()
        catalog.ensure_database(spark, name, f"{scratch}/{number}")
        for load in loads:
            history = catalog.keep_history(
                spark, f"{name}.seen", spark.createDataFrame(load, SCHEMA).repartition(3), "id", ["name", "age"], "at",
                ["n"], f"{scratch}/{number}/seen", buckets=2)
        assert sorted((tuple(x) for x in history.collect()), key=str) == plain(rows)


def test_latest_versions_are_the_current_profiles(spark, sf001):
    history = api.user_profile_history_job(spark, sf001)
    assert history.columns == [*api.PROFILE_COLUMNS, "valid_from", "valid_to"] and len(history.columns) == 36
    latest = history.where("valid_to is null").select(api.PROFILE_COLUMNS)
    current = api.user_profile_upsert(spark, sf001).select(api.PROFILE_COLUMNS)
    assert latest.exceptAll(current).isEmpty() and current.exceptAll(latest).isEmpty()
    observed = api.user_rows(api.checked_responses(api.api_responses(spark, sf001)), keep=("fetched_at",))
    rows = {(x.txtloginuuid, *(x[c] for c in api.PROFILE_COLUMNS if c != "txtloginuuid")) for x in observed.collect()
            if x.txtloginuuid is not None}
    assert {(x.txtloginuuid, *(x[c] for c in api.PROFILE_COLUMNS if c != "txtloginuuid"))
            for x in history.collect()} <= rows
