"""The account history, past reports and refreshed counts, against the tables they were made from."""

import datetime as dt
import random
from collections import Counter

import pytest

from growthkit.plans import reports as R
from growthkit.plans.past import refresh_counts, reports_as_they_were
from growthkit.sources.changes import append_changes, table_at

ACCOUNT = "uuid string, created_at bigint, reg_platform string, status int, mobile string, email string"
LINK = "user_id string, device_type int, device_id string, created_at bigint"
START = dt.datetime(2024, 1, 10, 18, tzinfo=dt.timezone.utc)


def _days(seed, days=5):
    """Invented loads: accounts are added, changed, repeated and deleted, and links arrive, from day to day."""
    r = random.Random(seed)

    def account(day):
        at = int((START + dt.timedelta(days=day, hours=r.randrange(-60, 40))).timestamp())
        return (r.choice([None, *(f"u{i}" for i in range(60))]), r.choice([None, at, at, at]), r.choice(["BSNL", "BSNL", "BBNL", "WEB", None]),
                r.choice([0, 0, 0, 1, None]), r.choice([None, "1", "2", "3", "4"]), r.choice([None, "a", "b"]))

    accounts, links, out = [account(-2) for _ in range(50)], [], []
    for day in range(days):
        accounts = [a if r.random() < 0.8 else account(day) for a in accounts if r.random() < 0.9] + [account(day) for _ in range(6)]
        accounts += r.sample(accounts, 3)
        at = START + dt.timedelta(days=day)
        if day == 3:
            accounts = [a for a in accounts if a[2] != "BBNL"]
        links += [(r.choice([None, *(f"u{i}" for i in range(60))]), r.choice([1, 2, 2, 3, 6, None]), "d",
                   r.choice([int(at.timestamp()) - r.randrange(1, 86400), None if day == 0 else int(at.timestamp()) - 5])) for _ in range(30)]
        out.append((at, list(accounts), list(links)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_history_gives_back_every_load_and_its_reports(spark, tmp_path, seed):
    path, state, days = str(tmp_path / "history"), str(tmp_path / "state"), _days(seed)
    before, members = Counter(), {}
    for at, accounts, links in days:
        load = spark.createDataFrame(accounts, ACCOUNT)
        changes = {tuple(r)[1:-1]: r["change"] for r in append_changes(load, path, at).collect()}
        now = Counter(accounts)
        assert changes == {row: now[row] - before[row] for row in now | before if now[row] != before[row]}
        before = now
        # The same load again adds nothing, at its own time or later.
        size = spark.read.parquet(path).count()
        append_changes(load, path, at)
        append_changes(load, path, at + dt.timedelta(minutes=1))
        assert spark.read.parquet(path).count() == size

    history, devices = spark.read.parquet(path), spark.createDataFrame(days[-1][2], LINK)
    got = {}
    for r in reports_as_they_were(history, devices, [at for at, _, _ in days]).collect():
        got.setdefault(r["as_of"], set()).add(tuple(r)[1:])
    for at, accounts, links in days:
        assert Counter(map(tuple, table_at(history, at).collect())) == Counter(accounts)
        users, known = spark.createDataFrame(accounts, ACCOUNT), spark.createDataFrame(links, LINK)
        want = {"platform_users": R.platform_users(users, known, at.date()), "daily_registrations": R.daily_registrations(users, at.date()),
                "provisioned_users": R.provisioned_users(users, at.date())}
        rows = {(name, *r) for name, report in want.items() for r in report.collect()}
        assert got[at.date()] == rows

        refreshed = {(r["report"], r["label"]): tuple(r)[2:] for r in refresh_counts(history, devices, state, at).collect()}
        count = {(name, label): current for name, label, _, current, *_ in rows if label != "Total" and name != "daily_registrations"}
        assert {k: (before, after) for k, (before, _, _, after) in refreshed.items()} == \
            {k: (members.get(k, 0), count.get(k, 0)) for k in members | count}
        assert all(before + joined - gone == after for before, joined, gone, after in refreshed.values())
        members = count
    assert {(r["report"], r["label"]): tuple(r)[2:] for r in refresh_counts(history, devices, state, days[-1][0]).collect()} == refreshed


def test_history_refuses_loads_out_of_order_and_takes_an_empty_one(spark, tmp_path):
    path, load = str(tmp_path / "history"), spark.createDataFrame([("a", 1, "WEB", 0, None, None)] * 2, ACCOUNT)
    append_changes(load, path, START)
    with pytest.raises(ValueError, match="already holds a load after"):
        append_changes(load, path, START - dt.timedelta(hours=1))
    assert [r["change"] for r in append_changes(load.limit(0), path, START + dt.timedelta(days=1)).collect()] == [-2]
    history = spark.read.parquet(path)
    assert table_at(history).count() == 0 and table_at(history, START).count() == 2
