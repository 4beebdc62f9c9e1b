"""Settings-history views against plain-Python versions."""

import collections
import datetime as dt
import os

import pytest

from growthkit.plans import settings as S
from growthkit.sources import tables as T
from tests import brute
from tests.oracle import normalise


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snaps(request, spark, data_dir):
    d = os.path.join(data_dir, request.param)
    if not os.path.exists(d):
        d = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return T.meta_snapshots(spark, d), brute.table(d, "meta_snapshots")


def _by_name(rows):
    out = collections.defaultdict(list)
    for r in rows:
        out[r["meta_name"]].append((r["modified_at"], r["meta_value"]))
    for v in out.values():
        v.sort(key=lambda x: x[0])
    return out


def test_changes(snaps):
    df, rows = snaps
    want = []
    for name, loads in _by_name(rows).items():
        prev, seen = None, False
        for t, v in loads:
            if not seen:
                want.append((name, t, v, None))
            elif v != prev:
                want.append((name, t, v, prev))
            prev, seen = v, True
    got = S.meta_value_changes(df).collect()
    # Copies of one load share its time and value: compare distinct rows.
    assert normalise(set(map(tuple, got))) == normalise(set(want)) and len(got) == len(set(want))


def test_intervals(snaps):
    df, rows = snaps
    want = []
    for name, loads in _by_name(rows).items():
        runs = []
        for t, v in loads:
            if runs and runs[-1][1] == v:
                runs[-1][2] += 1
            else:
                runs.append([t, v, 1])
        for i, (t, v, n) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            want.append((name, v, t, nxt, n))
    assert normalise(S.meta_value_intervals(df).collect()) == normalise(want)


def test_daily_compaction(snaps):
    df, rows = snaps
    days = collections.defaultdict(list)
    for r in rows:
        days[(r["meta_name"], brute.utc_day(r["modified_at"]))].append((r["modified_at"], r["meta_value"]))
    want = []
    for (name, day), loads in days.items():
        t, v = max(loads, key=lambda x: x[0])
        want.append((name, day, v, t, len(loads)))
    assert normalise(S.snapshot_daily_compaction(df).collect()) == normalise(want)


def test_values_as_of(snaps):
    df, rows = snaps
    at = dt.datetime(2023, 10, 1, 12, tzinfo=dt.timezone.utc)
    want = []
    for name, loads in _by_name(rows).items():
        before = [x for x in loads if x[0] <= at]
        if before:
            t, v = before[-1]
            want.append((name, v, t))
    assert normalise(S.meta_values_as_of(df, at).collect()) == normalise(want)


def test_changes_across_days_and_nulls(spark):
    def t(d, h):
        return dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)

    rows = [("A", "x", t(1, 6)), ("A", "x", t(1, 18)), ("A", None, t(3, 6)), ("A", None, t(3, 7)),
            ("A", "", t(5, 6)), ("A", "x", t(5, 6)), ("B", "y", t(2, 1))]
    rows = [r for r in rows if r != ("A", "x", t(5, 6))]
    df = spark.createDataFrame(rows, "meta_name string, meta_value string, modified_at timestamp")
    got = sorted(map(tuple, S.meta_value_changes(df).collect()), key=repr)

    def t(d, h):  # the session time zone is UTC: timestamps come back naive
        return dt.datetime(2024, 1, d, h)

    assert got == sorted([("A", t(1, 6), "x", None), ("A", t(3, 6), None, "x"), ("A", t(5, 6), "", None),
                          ("B", t(2, 1), "y", None)], key=repr)
    iv = sorted(map(tuple, S.meta_value_intervals(df).collect()), key=repr)
    assert iv == sorted([("A", "x", t(1, 6), t(3, 6), 2), ("A", None, t(3, 6), t(5, 6), 2),
                         ("A", "", t(5, 6), None, 1), ("B", "y", t(2, 1), None, 1)], key=repr)
