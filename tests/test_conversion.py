"""Activation, download conversion and the forecast backtest, against plain versions."""

import datetime as dt
import math
import os
import random

import pytest

from growthkit.plans.conversion import download_conversion, provider_activation
from growthkit.plans.forecast import registration_forecast, registration_forecast_backtest
from growthkit.sources import tables as T

ACCOUNT = "uuid string, created_at bigint, reg_platform string, status int, mobile string, email string"
LINK = "user_id string, device_type int, device_id string, created_at bigint"
END = int(dt.datetime(2024, 1, 21, tzinfo=dt.timezone.utc).timestamp())


def test_activation_equals_a_count_per_wait(spark):
    r = random.Random(6)
    # Invented accounts and links; some have no time, repeat, or lie after the report day.
    users = [(r.choice([None, f"u{i}", f"u{r.randrange(i + 1)}"]), r.choice([None, *[END - r.randrange(-86400, 30 * 86400) for _ in range(5)]]),
              r.choice(["BSNL", "BBNL", "WEB"]), 0, None, None) for i in range(400)]
    links = [(f"u{r.randrange(400)}", r.choice([1, None]), "d", r.choice([None, END - r.randrange(-86400, 30 * 86400)])) for _ in range(400)]
    want = set()
    for provider in ("BSNL", "BBNL"):
        waits = []
        for uuid in {u[0] for u in users if u[2] == provider} - {None}:
            start = min((u[1] for u in users if u[0] == uuid and u[2] == provider and u[1] is not None), default=END)
            first = min((x[3] for x in links if x[0] == uuid and x[3] is not None and x[3] < END), default=None)
            if start < END:
                waits.append((max(0, ((END if first is None else first) - start) // 86400), first is not None))
        stay = 1.0
        for days in sorted({w for w, active in waits if active}):
            waiting, activated = sum(w >= days for w, _ in waits), waits.count((days, True))
            stay *= 1 - activated / waiting
            want.add((provider, days, waiting, activated, round(1 - stay, 9)))
    df, linked = spark.createDataFrame(users + users[:9], ACCOUNT), spark.createDataFrame(links + links[:9], LINK)
    got = [(*tuple(r)[:4], round(r["share"], 9)) for r in provider_activation(df, linked, dt.date(2024, 1, 20)).collect()]
    assert len(got) == len(want) > 20 and set(got) == want
    everyone = [("a", END - 86400, "BSNL", 0, None, None)]
    done = provider_activation(spark.createDataFrame(everyone, ACCOUNT), spark.createDataFrame([("a", 1, "d", END - 86400)], LINK), dt.date(2024, 1, 20))
    assert [tuple(r) for r in done.collect()] == [("BSNL", 0, 1, 1, 1.0)]


def test_conversion_compares_month_ends(spark):
    def at(month, day):
        return dt.datetime(2023, month, day, 6, tzinfo=dt.timezone.utc)

    loads = [("APP_DOWNLOADS", text, when) for text, when in (
        ('{"Fire_TV": 100, "iOS": 10, "Website": 4}', at(1, 9)), ('{"Fire TV": 160, "iOS": 8}', at(2, 20)), ('{"Fire TV Stick": 150, "Other": 1}', at(3, 2)))]
    users = [("a", int(at(2, 1).timestamp()), "WEB", 0, "1", None), ("b", int(at(2, 3).timestamp()), "WEB", 0, "2", None),
             ("c", int(at(3, 3).timestamp()), "WEB", 0, "2", None), ("d", int(at(3, 3).timestamp()), "WEB", 0, "3", None)]
    links = [("a", 5, "x", 1), ("b", 5, "x", 1), ("c", 5, "x", 1), ("d", 8, "x", 1), ("d", 3, "x", 1)]
    got = download_conversion(spark.createDataFrame(users, ACCOUNT), spark.createDataFrame(links, LINK),
                              spark.createDataFrame(loads, "meta_name string, meta_value string, modified_at timestamp"), dt.date(2023, 2, 1), dt.date(2023, 3, 1))
    rows = {(r["label"], r["month"].month): (r["downloads"], r["people"], None if r["people_pct"] is None else float(r["people_pct"])) for r in got.collect()}
    assert rows == {("Fire TV Stick", 2): (60, 2, 3.33), ("Fire TV Stick", 3): (0, 0, None), ("iOS", 2): (0, 0, None), ("iOS", 3): (0, 0, None),
                    ("LG", 2): (0, 0, None), ("LG", 3): (0, 1, None)}


@pytest.mark.parametrize("made_on", [dt.date(2023, 3, 1), dt.date(2024, 1, 10)])
def test_backtest_repeats_the_forecast_of_its_day(spark, data_dir, made_on):
    users = T.users(spark, os.path.join(data_dir, "sf0.01"))
    rows = registration_forecast_backtest(users, made_on - dt.timedelta(days=2), made_on).where(f"made_on = DATE'{made_on}'").collect()
    counts = {}
    for r in users.where("uuid IS NOT NULL AND reg_platform IN ('BBNL', 'BSNL')").select("uuid", "reg_platform", "created_at").distinct().collect():
        key = r["reg_platform"], math.floor((r["created_at"] or -1e12) / 86400)
        counts.setdefault(key, set()).add(r["uuid"])

    def count(label, day):
        return len(counts.get((label, (day - dt.date(1970, 1, 1)).days), ()))

    want = {(r["label"], r["day"]): r["forecast"] for r in registration_forecast(users, made_on).collect()}
    assert {(r["label"], r["day"]): r["forecast"] for r in rows} == want and len(rows) == len(want) == 28
    for r in rows:
        like = r["day"] - dt.timedelta(days=7 if r["day"] <= made_on + dt.timedelta(days=7) else 14)
        assert (r["actual"], r["repeated"]) == (count(r["label"], r["day"]), count(r["label"], like))
