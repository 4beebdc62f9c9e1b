"""History jobs must equal the single-day reports, day by day."""

import datetime as dt
import os

import pytest

from growthkit.plans import history as H
from growthkit.plans import reports as R
from growthkit.sources import tables as T
from tests import golden as G

DAYS = [dt.date(2024, 1, 28), dt.date(2024, 1, 29), dt.date(2024, 1, 30), dt.date(2024, 1, 31)]


@pytest.fixture(scope="module")
def golden_inputs(spark):
    return G.frames(spark)


@pytest.fixture(scope="module")
def sf_inputs(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    return T.users(spark, d), T.user_devices(spark, d), T.meta_snapshots(spark, d)


def _by_day(history_df):
    out = {}
    for r in history_df.collect():
        out.setdefault(r["day"], {})[r["label"]] = (r["previous_value"], r["current_value"], r["growth"],
                                                   r["growth_pct"])
    return out


def _report(df):
    return {r[0]: tuple(r[1:]) for r in df.collect() if r[0] != "Total"}


@pytest.mark.parametrize("which", ["golden", "sf"])
def test_histories_equal_daily_reports(which, golden_inputs, sf_inputs):
    users, devices, snaps = golden_inputs if which == "golden" else sf_inputs
    start, end = DAYS[0], DAYS[-1]
    checks = [
        (H.registration_growth_history(users, start, end), lambda d: R.daily_registrations(users, d)),
        (H.provisioned_growth_history(users, start, end), lambda d: R.provisioned_users(users, d)),
        (H.platform_users_history(users, devices, start, end),
         lambda d: R.platform_users_bounded(users, devices, d)),
        (H.download_growth_history(snaps, start, end), lambda d: R.download_growth_lenient(snaps, d)),
    ]
    for hist, daily in checks:
        by_day = _by_day(hist)
        for day in DAYS:
            assert by_day.get(day, {}) == _report(daily(day)), (day, hist.columns)


def test_provisioned_history_never_decreases(sf_inputs):
    users, _, _ = sf_inputs
    rows = H.provisioned_growth_history(users, dt.date(2023, 2, 1), dt.date(2024, 1, 31)).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r["label"], r["day"])):
        assert r["current_value"] >= last.get(r["label"], 0)
        last[r["label"]] = r["current_value"]
    assert len(rows) == 2 * 365


def test_monthly_growth_brute_force(golden_inputs, spark):
    users = spark.createDataFrame(
        G.USERS + [("m1", 1704067200, "BSNL", 0, None, None),  # 2024-01-01
                   ("m2", 1703980800, "BSNL", 0, None, None),  # 2023-12-31
                   ("m2", 1704067200, "BSNL", 0, None, None),
                   (None, 1703980800, "BBNL", 0, None, None)], G.USERS_SCHEMA)
    out = {(r["label"], r["month"]): tuple(r)[2:] for r in
           H.monthly_registration_growth(users, dt.date(2023, 12, 1), dt.date(2024, 2, 1)).collect()}
    import collections
    seen = collections.defaultdict(set)
    for u, t, p, *_ in G.USERS + [("m1", 1704067200, "BSNL"), ("m2", 1703980800, "BSNL"),
                                  ("m2", 1704067200, "BSNL")]:
        if u and t is not None and p in ("BBNL", "BSNL"):
            d = dt.datetime.fromtimestamp(t, dt.timezone.utc).date()
            seen[(p, dt.date(d.year, d.month, 1))].add(u)
    for p in ("BBNL", "BSNL"):
        months = [dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
        for prev, cur in zip(months, months[1:]):
            a, b = len(seen[(p, prev)]), len(seen[(p, cur)])
            assert out[(p, cur)][:3] == (a, b, b - a)


def test_approx_registration_history_close(sf_inputs):
    users, _, _ = sf_inputs
    s, e = dt.date(2023, 2, 1), dt.date(2024, 1, 31)
    exact = {(r["label"], r["day"]): r["current_value"]
             for r in H.registration_growth_history(users, s, e).collect()}
    approx = {(r["label"], r["day"]): r["registrations"]
              for r in H.registration_history_approx(users, s, e).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v == 0:
            assert approx[k] == 0
        else:
            assert abs(approx[k] - v) <= 0.05 * v


@pytest.mark.parametrize("which", ["golden", "sf"])
def test_device_link_history_brute_force(which, golden_inputs, sf_inputs):
    users, devices, _ = golden_inputs if which == "golden" else sf_inputs
    labels = {1: "Android", 2: "iOS", 3: "Website", 4: "Android TV", 5: "Fire TV Stick", 7: "Apple TV",
              8: "LG", 9: "Samsung", 10: "Jio TV"}
    accounts = {}
    for u in users.collect():
        if u["status"] == 0 and u["uuid"] is not None:
            accounts.setdefault(u["uuid"], []).append(f"{u['mobile'] or ''}_{u['email'] or ''}")
    first = {}
    present = set()
    for d in devices.collect():
        if d["device_type"] not in labels or d["user_id"] not in accounts:
            continue
        for person in accounts[d["user_id"]]:
            key = (labels[d["device_type"]], person)
            present.add(key[0])
            t = d["created_at"]
            if t is not None and (key not in first or first[key] is None or t < first[key]):
                first[key] = t
            first.setdefault(key, None)
    got = {(r["label"], r["day"]): (r["previous_value"], r["current_value"])
           for r in H.device_link_history(users, devices, DAYS[0], DAYS[-1]).collect()}
    for day in DAYS:
        end_prev = (day - dt.date(1970, 1, 1)).days * 86400
        for label in present:
            times = [t for (lab, _), t in first.items() if lab == label and t is not None]
            want = (sum(t < end_prev for t in times), sum(t < end_prev + 86400 for t in times))
            assert got[(label, day)] == want
