"""Hot keys: one account with a third of all links, one phone shared by a third of accounts."""

import collections
import random

from growthkit.operators import components as C
from growthkit.plans import people as P
from growthkit.plans import reports as R
from tests import golden as G

DAY0 = 1706572800  # 2024-01-30 00:00:00 UTC


def _data(seed=7):
    # Made-up accounts and links, skewed on purpose.
    rnd = random.Random(seed)
    users, links = [], []
    for i in range(600):
        mobile = "9000000000" if i % 3 == 0 else (None if i % 7 == 0 else f"98{i:08d}")
        email = None if i % 2 else f"p{i % 50}@example.com"
        users.append((f"u{i:04d}", DAY0 - rnd.randint(0, 5) * 86400, rnd.choice(["BBNL", "BSNL"]), 0, mobile, email))
    users.append(("demo", DAY0 - 86400 * 30, "WEB", 0, None, "demo@example.com"))
    for i in range(600):
        links.append((f"u{i:04d}", rnd.choice([1, 2, 3, 4, 0]), None, None))
    links += [("demo", rnd.choice([1, 2, 9]), None, None) for _ in range(600)]
    return users, links


def _brute(users, links):
    by_uuid = collections.defaultdict(list)
    for u in users:
        by_uuid[u[0]].append(u)
    prev, cur = collections.defaultdict(set), collections.defaultdict(set)
    for uid, t in links:
        if t not in G_LABELS:
            continue
        for u in by_uuid.get(uid, []):
            ident = f"{u[4] or ''}_{u[5] or ''}"
            cur[G_LABELS[t]].add(ident)
            if u[1] is not None and u[1] < DAY0:
                prev[G_LABELS[t]].add(ident)
    return {k: (len(prev[k]), len(cur[k])) for k in cur}


G_LABELS = {1: "Android", 2: "iOS", 3: "Website", 4: "Android TV", 9: "Samsung"}


def test_platform_report_with_hot_keys(spark):
    users, links = _data()
    u = spark.createDataFrame(users, G.USERS_SCHEMA).repartition(4)
    d = spark.createDataFrame(links, G.DEVICES_SCHEMA).repartition(4)
    got = {r["label"]: (r["previous_value"], r["current_value"])
           for r in R.platform_users(u, d, "2024-01-30").collect() if r["label"] != "Total"}
    assert got == _brute(users, [(x[0], x[1]) for x in links])
    plan = R.platform_links(u, d)._jdf.queryExecution().executedPlan().toString()
    # The link table is partially aggregated (bit mask per account) before its shuffle.
    head = plan.split("Exchange hashpartitioning(user_id")[1]
    assert "partial_bit_or" in head


def test_contact_groups_with_a_hub_phone(spark):
    users, _ = _data()
    out = {r["uuid"]: (r["group_id"], r["group_size"])
           for r in P.contact_identity_groups(spark.createDataFrame(users, G.USERS_SCHEMA)).collect()}
    hub = {u[0] for u in users if u[4] == "9000000000"}
    assert len({out[x] for x in hub}) == 1
    assert out["u0000"][1] >= len(hub)


def test_a_hub_is_split_over_tasks(spark, tmp_path):
    # One contact holds most edges of the graph.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        edges = spark.range(1, 60001, numPartitions=8).selectExpr("id AS src", "if(id % 10 < 7, 0, id - 1) AS dst")
        edges.write.parquet(str(tmp_path / "edges"))
        edges = spark.read.parquet(str(tmp_path / "edges"))
        C._large_minima(edges).write.parquet(str(tmp_path / "minima"))
        out = C._large_star(edges, spark.read.parquet(str(tmp_path / "minima")))
        assert len(out.collect()) > 0
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
