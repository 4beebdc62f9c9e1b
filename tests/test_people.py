"""Account groups by shared contacts, against a plain union-find."""

import os

import pytest

from growthkit.plans import people as P
from growthkit.sources import tables as T
from tests import brute


def _groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        if r["uuid"] is None:
            continue
        find(("u", r["uuid"]))
        for kind in ("mobile", "email"):
            if r[kind] is not None:
                union(("u", r["uuid"]), (kind, r[kind]))
    members = {}
    for node in list(parent):
        if node[0] == "u":
            members.setdefault(find(node), []).append(node[1])
    out = {}
    for ids in members.values():
        for u in ids:
            out[u] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_contact_groups_match_union_find(spark, data_dir, name):
    d = os.path.join(data_dir, name)
    if not os.path.exists(d):
        d = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    got = {r["uuid"]: (r["group_id"], r["group_size"]) for r in
           P.contact_identity_groups(T.users(spark, d)).collect()}
    assert got == _groups(brute.table(d, "users"))


def test_long_chain_converges(spark):
    # Made-up accounts chained through alternating shared phones and e-mails.
    rows = []
    for i in range(60):
        rows.append((f"a{i:03d}", 0, None, 0, f"m{i // 2}", f"e{(i + 1) // 2}"))
    users = spark.createDataFrame(rows, "uuid string, created_at bigint, reg_platform string, status int, "
                                        "mobile string, email string")
    got = {r["uuid"]: (r["group_id"], r["group_size"]) for r in P.contact_identity_groups(users).collect()}
    assert set(got.values()) == {("a000", 60)}


def test_contacts_are_dealt_by_account_once(spark, monkeypatch):
    plans, keep = {}, P.Stages.keep

    def watched(stages, df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return keep(stages, df, name)

    monkeypatch.setattr(P.Stages, "keep", watched)
    # Made-up accounts.
    users = spark.createDataFrame([("a", "1", "x"), ("b", "2", "x"), ("b", "1", None)], "uuid string, mobile string, email string")
    assert sorted(map(tuple, P.contact_identity_groups(users).collect())) == [("a", "a", 2), ("b", "a", 2)]
    assert plans["ties"].count("Exchange hashpartitioning") == 1


def test_people_law_matches_platform_total(spark, data_dir):
    from growthkit.plans import reports as R
    d = os.path.join(data_dir, "sf0.01")
    users, devices = T.users(spark, d), T.user_devices(spark, d)
    law = sum(r["platforms"] * r["people"] for r in P.people_across_platforms(users, devices).collect())
    total = [r for r in R.platform_users(users, devices, "2024-01-31").collect() if r["label"] == "Total"][0]
    assert law == total["current_value"]
