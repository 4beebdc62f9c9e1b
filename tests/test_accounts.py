"""Person profiles against plain Python over the clean accounts."""

import collections
import os

import pytest

from growthkit.functions.identity import PLATFORM_LABELS
from growthkit.plans import accounts as A
from growthkit.sources import tables as T
from tests.test_people import _groups


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_profiles_match_union_find(spark, data_dir, name, tmp_path):
    d = os.path.join(data_dir, name)
    if not os.path.exists(d):
        d = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    users, devices = T.users(spark, d), T.user_devices(spark, d)
    paths = [str(tmp_path / p) for p in ("profiles", "accounts", "people", "rejected")]
    got = {r["person_id"]: tuple(r)[1:] for r in A.write_profiles(users, devices, *paths).collect()}

    clean = {r["uuid"]: r for r in A.accounts_clean(users).collect()}
    types = collections.defaultdict(set)
    for r in devices.collect():
        if r["device_type"] in PLATFORM_LABELS:
            types[r["user_id"]].add(r["device_type"])
    people = collections.defaultdict(list)
    for uuid, (person, _) in _groups(clean.values()).items():
        people[person].append(clean[uuid])
    want = {p: (len(rows), sum(r["status"] == 0 for r in rows),
                len({r["reg_platform"] for r in rows} - {None}),
                min((r["created_at"] for r in rows if r["created_at"] is not None), default=None),
                len(set().union(*(types[r["uuid"]] for r in rows)))) for p, rows in people.items()}
    assert got == want
    assert spark.read.parquet(paths[2]).count() == len(clean)
    assert spark.read.parquet(paths[3]).count() == users.where("uuid IS NULL").count()


def test_cleaning_rules(spark):
    # Made-up account rows.
    rows = [("a", 1700000000123, " bsnl ", 1, "+919000000001", " A@X.com "), ("a", 0, "", 0, "09000000001", None),
            ("b", None, None, None, "0900000000", ""), (None, 5, "WEB", 0, None, None)]
    users = spark.createDataFrame(rows, "uuid string, created_at bigint, reg_platform string, status int, "
                                        "mobile string, email string")
    assert sorted(map(tuple, A.accounts_clean(users).collect())) == [
        ("a", 1700000000, "BSNL", 0, "9000000001", "a@x.com", 2), ("b", None, None, None, "0900000000", None, 1)]
