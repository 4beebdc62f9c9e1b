"""Growth drivers, platform overlaps and table slices, against plain versions on invented rows."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from growthkit.functions.identity import PLATFORM_LABELS
from growthkit.plans.drivers import growth_drivers
from growthkit.plans.overlap import platform_overlap_approx, platform_sketches
from growthkit.sources.slices import bounds, condition, slice_table

ACCOUNT = "uuid string, created_at bigint, reg_platform string, status int, mobile string, email string"
LINK = "user_id string, device_type int, device_id string, created_at bigint"
DAY = dt.date(2024, 1, 20)
END = int(dt.datetime(2024, 1, 21, tzinfo=dt.timezone.utc).timestamp())


def _tables(spark, seed, size=900):
    r = random.Random(seed)
    users = [(r.choice([None, f"u{r.randrange(size)}", f"u{i}"]), r.choice([None, END + 5, END - int(86400 * 12 * r.random() ** 1.5)]),
              r.choice(["BSNL", "BSNL", "WEB", None]), r.choice([0, 0, 0, 1, None]), r.choice([None, str(r.randrange(size // 3))]), r.choice([None, "a_b", "b"]))
             for i in range(size)]
    users += users[:20]
    links = [(r.choice([None, f"u{r.randrange(size)}"]), r.choice([1, 1, 2, 3, 6, None]), "d", 1) for _ in range(2 * size)]
    return users, links, spark.createDataFrame(users, ACCOUNT), spark.createDataFrame(links, LINK)


def _drivers(users, links, days, percent):
    on = {}
    for user, code, *_ in links:
        if user and code in PLATFORM_LABELS:
            on.setdefault(user, set()).add(PLATFORM_LABELS[code])
    counted = {((reg, label, status), at >= END - days * 86400, uuid) for uuid, at, reg, status, *_ in users
               if at and END - 2 * days * 86400 <= at < END for label in on.get(uuid, ())}
    cells = Counter()
    for cell, recent, _ in counted:
        cells[cell] += 1 if recent else -1
    least, found, left = percent * sum(map(abs, cells.values())), set(), dict(cells)
    for fixed in (3, 2, 1, 0):
        level = Counter()
        for places in combinations(range(3), fixed):
            for cell, growth in left.items():
                level[places, tuple(cell[i] if i in places else None for i in range(3))] += growth
        level = {k: g for k, g in level.items() if g and abs(g) * 100 >= least}
        found |= {(",".join(("reg_platform", "label", "status")[i] for i in places), *values, g) for (places, values), g in level.items()}
        left = {c: g for c, g in left.items() if not any(all(c[i] == values[i] for i in places) for places, values in level)}
    return found


@pytest.mark.parametrize("seed, percent", [(1, 5), (2, 12), (3, 30)])
def test_drivers_equal_a_search_of_all_groups(spark, seed, percent):
    users, links, u, d = _tables(spark, seed)
    got = [tuple(r) for r in growth_drivers(u, d, DAY, 5, percent).collect()]
    want = _drivers(users, links, 5, percent)
    assert len(got) == len(want) > 0 and set(got) == want
    assert growth_drivers(u.limit(0), d, DAY).collect() == []


@pytest.mark.parametrize("providers", [None, ["BSNL"]])
def test_overlaps_of_small_platforms_are_exact(spark, tmp_path, providers):
    users, links, u, d = _tables(spark, 4)
    platform_sketches(u, d).write.parquet(str(tmp_path / "sketches"))
    stored = spark.read.parquet(str(tmp_path / "sketches"))
    start, people = DAY - dt.timedelta(days=4), {}
    on = {}
    for user, code, *_ in links:
        on.setdefault(user, set()).add(PLATFORM_LABELS.get(code))
    for uuid, at, reg, status, mobile, email in users:
        if uuid and at and END - 5 * 86400 <= at < END and status == 0 and (providers is None or reg in providers):
            for label in on.get(uuid, set()) - {None}:
                people.setdefault(label, set()).add(f"{mobile or ''}_{email or ''}")
    want = {(a, b, len(people[a] & people[b]), len(people[a] - people[b]), len(people[b] - people[a]), len(people[a] | people[b]))
            for a, b in combinations(sorted(people), 2)}
    assert {tuple(r) for r in platform_overlap_approx(stored, start, DAY, providers).collect()} == want


def test_overlaps_of_large_platforms_are_close(spark):
    n = 600_000
    users = spark.range(n).selectExpr(f"CAST(id AS string) uuid", f"{END - 1} created_at", "'WEB' reg_platform", "0 status", "CAST(id AS string) mobile", "'' email")
    links = spark.range(n).selectExpr("CAST(id AS string) user_id", "1 device_type").where("user_id < '9'") \
        .unionByName(spark.range(n).selectExpr("CAST(id AS string) user_id", "2 device_type").where("user_id >= '85'"))
    a, b = (links.where(f"device_type = {t}") for t in (1, 2))
    both = a.join(b, "user_id").count()
    got = platform_overlap_approx(platform_sketches(users, links), DAY, DAY).collect()[0]
    assert abs(got["on_both"] - both) <= max(0.05 * both, 0.005 * n) and abs(got["on_either"] - n) <= 0.05 * n


def test_slices_hold_every_row_once_and_are_even(spark, tmp_path):
    r = random.Random(5)
    keys = [f"{r.random():.6f}" for _ in range(3000)] + ["0.5"] * 2500 + [None] * 400 + ["it's \\", "é", ""]
    spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "uuid string, n int").repartition(5).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    for slices in (1, 4, 16):
        rows = slice_table(lambda: spark.read.parquet(str(tmp_path / "t")), "uuid", slices).orderBy("slice").collect()
        assert [r["slice"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= slices
        points = [r["until_uuid"] for r in rows[:-1]]
        assert [(r["from_uuid"], r["until_uuid"]) for r in rows] == bounds(points) and points == sorted(set(points))
        for row, (low, high) in zip(rows, bounds(points)):
            mine = [k for k in keys if (k is None and low is None) or (k is not None and (low is None or k >= low) and (high is None or k < high))]
            assert row["rows"] == len(mine) == table.where(condition("uuid", low, high)).count()
            assert len(mine) - max(Counter(mine).values()) <= 2 * len(keys) / slices
    odd = "it's \\"
    assert table.where(condition("uuid", odd, None)).count() == sum(k is not None and k >= odd for k in keys)
    assert [tuple(r) for r in slice_table(lambda: table.limit(0), "uuid").collect()] == [(1, None, None, 0)]


def test_a_row_lost_between_reads_fails(spark):
    sizes = iter([100, 100, 100, 100, *[99] * 40])
    with pytest.raises(RuntimeError, match="other rows"):
        slice_table(lambda: spark.range(next(sizes)).selectExpr("CAST(id AS string) uuid"), "uuid", 2)
