"""Property tests of the comparison core on generated rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthkit.functions.growth import growth_pct
from growthkit.operators.measures import cumulative_distinct, daily_distinct
from growthkit.plans import reports as R
from tests import golden as G

AS_OF = dt.date(2024, 1, 30)
DAY0 = 1706572800  # 2024-01-30 00:00:00 UTC
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _expected_pct(prev, cur):
    if prev == 0:
        return None
    return (Decimal(100 * (cur - prev)) / Decimal(prev)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_growth_pct_rounds_half_away_from_zero(spark):
    pairs = [(a, b) for a in range(0, 130, 3) for b in range(0, 400, 7)] + \
        [(160, 183), (8, 9), (3, 1), (7, 0), (10**12 + 7, 10**12 + 3), (-5, 5)]
    df = spark.createDataFrame(pairs, "p bigint, c bigint").select("p", "c", growth_pct("p", "c").alias("g"))
    for r in df.collect():
        assert r["g"] == _expected_pct(r["p"], r["c"]), (r["p"], r["c"])


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]),
                          st.one_of(st.none(), st.integers(DAY0 - 4 * 86400, DAY0 + 2 * 86400)),
                          st.sampled_from(["BBNL", "BSNL", "bsnl", None])), min_size=0, max_size=25)


def _users(spark, data):
    return spark.createDataFrame([(u, t, p, 0, None, None) for u, t, p in data], G.USERS_SCHEMA)


@SETTINGS
@given(rows)
def test_provider_reports_match_brute_force(spark, data):
    users = _users(spark, data)
    prev_lo, cur_lo, hi = DAY0 - 86400, DAY0, DAY0 + 86400
    want_daily, want_cum = {}, {}
    for p in ("BBNL", "BSNL"):
        mine = [(u, t) for u, t, q in data if q == p]
        if not mine:
            continue
        want_daily[p] = (len({u for u, t in mine if u and t is not None and prev_lo <= t < cur_lo}),
                         len({u for u, t in mine if u and t is not None and cur_lo <= t < hi}))
        want_cum[p] = (len({u for u, t in mine if u and t is not None and t < cur_lo}),
                       len({u for u, t in mine if u and t is not None and t < hi}))
    for report, want in ((R.daily_registrations(users, AS_OF), want_daily),
                         (R.provisioned_users(users, AS_OF), want_cum)):
        got = {r["label"]: r for r in report.collect()}
        total = got.pop("Total")
        assert {k: (r["previous_value"], r["current_value"]) for k, r in got.items()} == want
        if want:
            assert total["previous_value"] == sum(v[0] for v in want.values())
            assert total["current_value"] == sum(v[1] for v in want.values())
            assert total["growth_pct"] == _expected_pct(total["previous_value"], total["current_value"])
        else:
            assert tuple(total)[1:] == (None, None, None, None)


@SETTINGS
@given(rows)
def test_repeats_and_partitioning_change_nothing(spark, data):
    users = _users(spark, data)
    noisy = users.union(users).repartition(3)
    for f in (R.daily_registrations, R.provisioned_users):
        assert sorted(map(tuple, f(users, AS_OF).collect()), key=repr) == \
            sorted(map(tuple, f(noisy, AS_OF).collect()), key=repr)


@SETTINGS
@given(rows)
def test_first_seen_form_equals_conditional_distinct(spark, data):
    users = _users(spark, data).where(F.col("reg_platform").isNotNull())
    got = {r["label"]: (r["previous_value"], r["current_value"])
           for r in cumulative_distinct(users, "reg_platform", "uuid", "created_at", AS_OF).collect()}
    brute = users.groupBy("reg_platform").agg(
        F.count_distinct(F.when(F.col("created_at") < DAY0, F.col("uuid"))).alias("p"),
        F.count_distinct(F.when(F.col("created_at") < DAY0 + 86400, F.col("uuid"))).alias("c"))
    assert got == {r["reg_platform"]: (r["p"], r["c"]) for r in brute.collect()}
    got_daily = {r["label"]: (r["previous_value"], r["current_value"])
                 for r in daily_distinct(users, "reg_platform", "uuid", "created_at", AS_OF).collect()}
    brute_daily = users.groupBy("reg_platform").agg(
        F.count_distinct(F.when(F.col("created_at").between(DAY0 - 86400, DAY0 - 1), F.col("uuid"))).alias("p"),
        F.count_distinct(F.when(F.col("created_at").between(DAY0, DAY0 + 86399), F.col("uuid"))).alias("c"))
    assert got_daily == {r["reg_platform"]: (r["p"], r["c"]) for r in brute_daily.collect()}
