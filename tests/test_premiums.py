"""Premium quantiles from daily summaries lie within the stated rank error of the exact ones."""

from datetime import date

import pytest

from lakeflowkit.plans import policies, premiums
from tests.oracle import duck

EXACT_SQL = f"""
WITH p AS (SELECT region, CAST(strptime(datadt[1:8], '%Y%m%d') AS DATE) AS day, CAST(premium AS DOUBLE) AS premium
           FROM ({policies.POLICY_LOAD_SQL}) WHERE premium IS NOT NULL)
SELECT d.region, d.day, list(p.premium) FROM (SELECT DISTINCT region, day FROM p) d
JOIN p ON p.region IS NOT DISTINCT FROM d.region AND p.day BETWEEN d.day - 29 AND d.day GROUP BY ALL
"""


def near_quantile(value, values, q, error=0.01):
    n = len(values)
    return value in values and sum(v < value for v in values) <= (q + error) * n and \
        sum(v <= value for v in values) >= (q - error) * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_are_near_the_exact_ones(spark, data_dir, sf):
    exact = {(region, day): values for region, day, values in duck(f"{data_dir}/{sf}", EXACT_SQL)[1]}
    got = premiums.premium_trend_job(spark, f"{data_dir}/{sf}").collect()
    assert {(r.region, r.day) for r in got} == set(exact) and len(got) == len(exact)
    for r in got:
        values = exact[r.region, r.day]
        assert r.premiums == len(values)
        assert near_quantile(r.median_premium, values, 0.5) and near_quantile(r.p90_premium, values, 0.9)


def test_summaries_of_a_day_are_replaced(spark, scratch):
    # Made-up premiums: enough on the first day for the sketch to drop some.
    def store(rows, *days):
        premiums.store_premium_days(spark.createDataFrame(rows, "datadt string, region string, premium int"),
                                    spark.createDataFrame([(d,) for d in days], "day date"), f"{scratch}/days")

    def trend():
        return {(r.region, r.day): r for r in premiums.premium_trend(spark, f"{scratch}/days").collect()}

    one, two, late = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 31)
    many = [("2024010105", "r", i) for i in range(50_000)]
    store([*many, ("2024010100", None, 5), ("2024010200", "r", 7), ("2024013123", "r", 9), ("2024010100", "s", None)],
          one, two, late)
    found = trend()
    assert {k: v.premiums for k, v in found.items()} == {("r", one): 50_000, ("r", two): 50_001, ("r", late): 2, (None, one): 1}
    assert near_quantile(found["r", two].median_premium, [*map(float, range(50_000)), 7.0], 0.5, 0.005)
    store([("2024010203", "r", 1), ("2024010203", "r", 2)], one, two)
    assert {k: v.premiums for k, v in trend().items()} == {("r", two): 2, ("r", late): 3}
