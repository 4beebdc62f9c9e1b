"""The HTML document and the backfills."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from growthkit.plans import document as D
from growthkit.plans import reports as R
from growthkit.sources import tables as T
from tests import golden as G

TABLE = "<table border='1' style='border-collapse: collapse;'>"


def _table(first, rows):
    head = "".join(f"<th>{h}</th>" for h in (first, "29 Jan 2024", "30 Jan 2024", "Growth", "Growth %"))
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"{TABLE}<tr>{head}</tr>{body}</table><br>"


def _cells(rows):
    return [tuple("" if v is None else str(v) for v in r) for r in rows]


def test_daily_report_golden(spark):
    users, devices, snaps = G.frames(spark)
    out = D.daily_report(users, devices, snaps, G.AS_OF).collect()
    assert len(out) == 1
    row = out[0]
    assert row["as_of"] == G.AS_OF
    assert row["subject"] == "Daily Report - Platform Wise Stats | 30 Jan 2024"
    want = ("<h2>Registered Users - 30 Jan 2024</h2>" + _table("Platform", _cells(G.EXPECTED["platform_users"]))
            + "<h2>BBNL & BSNL Users - 30 Jan 2024</h2>"
            + _table("Provider", _cells(G.EXPECTED["daily_registrations"]))
            + "<h2>Platform-wise Downloads  - 30 Jan 2024</h2>"
            + _table("Platform", _cells(G.EXPECTED["download_growth"]))
            + "<h2>BBNL & BSNL provisioned  Users - 30 Jan 2024</h2>"
            + _table("Provider", _cells(G.EXPECTED["provisioned_users"])))
    assert row["html"] == want


def test_cells_are_escaped(spark):
    # A made-up counter key with markup characters.
    t = dt.datetime(2024, 1, 30, 6, tzinfo=dt.timezone.utc)
    snaps = spark.createDataFrame([("APP_DOWNLOADS", '{"<b>&Co":"5"}', t)], G.SNAPSHOTS_SCHEMA)
    users, devices, _ = G.frames(spark)
    html = D.daily_report(users, devices, snaps, G.AS_OF).first()["html"]
    assert "<td>&lt;b&gt;&amp;Co</td>" in html and "<b>" not in html


@pytest.fixture(scope="module")
def sf(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    return T.users(spark, d), T.user_devices(spark, d), T.meta_snapshots(spark, d)


def test_backfill_rows_equal_daily_reports(spark, sf, tmp_path):
    users, devices, snaps = sf
    days = [dt.date(2024, 1, 29), dt.date(2024, 1, 31)]
    out = D.report_backfill(users, devices, snaps, days[0], days[-1], str(tmp_path / "rb"))
    got = {}
    for r in out.collect():
        got.setdefault((r["as_of"], r["report"]), set()).add(tuple(r)[2:])
    for d in days:
        for name, fn in [("platform_users", lambda: R.platform_users(users, devices, d)),
                         ("daily_registrations", lambda: R.daily_registrations(users, d)),
                         ("provisioned_users", lambda: R.provisioned_users(users, d)),
                         ("download_growth", lambda: R.download_growth(snaps, d))]:
            assert got[(d, name)] == {tuple(r) for r in fn().collect()}, (d, name)


def test_document_backfill_equals_daily_and_replaces_only_its_days(spark, sf, tmp_path):
    users, devices, snaps = sf
    path = str(tmp_path / "docs")
    D.daily_report_backfill(users, devices, snaps, dt.date(2024, 1, 28), dt.date(2024, 1, 30), path)
    again = D.daily_report_backfill(users, devices, snaps, dt.date(2024, 1, 30), dt.date(2024, 1, 31), path)
    assert sorted(r["as_of"].day for r in again.collect()) == [30, 31]
    docs = {r["as_of"]: (r["subject"], r["html"]) for r in spark.read.parquet(path).collect()}
    assert sorted(docs) == [dt.date(2024, 1, d) for d in (28, 29, 30, 31)]
    for d in (dt.date(2024, 1, 28), dt.date(2024, 1, 31)):
        one = D.daily_report(users, devices, snaps, d).first()
        assert docs[d] == (one["subject"], one["html"])


def test_strict_backfill_fails_without_replacing(spark, tmp_path):
    users, devices, snaps = G.frames(spark)
    path = str(tmp_path / "rb")
    D.report_backfill(users, devices, snaps, G.AS_OF, G.AS_OF, path)
    before = sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)
    bad = snaps.unionByName(spark.createDataFrame(
        [("APP_DOWNLOADS", '{"Android":"1,000"}', dt.datetime(2024, 1, 30, 9, tzinfo=dt.timezone.utc))],
        G.SNAPSHOTS_SCHEMA))
    with pytest.raises(Exception):
        D.report_backfill(users, devices, bad, G.AS_OF, G.AS_OF, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) == before


def test_nightly_run_loads_then_reports(spark, tmp_path):
    users, devices, snaps = G.frames(spark)
    hist = str(tmp_path / "hist")
    snaps.write.parquet(hist)
    src = spark.createDataFrame([("APP_DOWNLOADS", '{"Android":"190"}', None)],
                                "meta_name string, meta_value string, updated_at timestamp")
    at = dt.datetime(2024, 1, 30, 23, tzinfo=dt.timezone.utc)
    first = D.nightly_run(src, hist, users, devices, G.AS_OF, at).first()
    assert "<td>Android</td><td>160</td><td>190</td>" in first["html"]
    second = D.nightly_run(src, hist, users, devices, G.AS_OF, at + dt.timedelta(minutes=5)).first()
    assert second["html"] == first["html"]
    assert spark.read.parquet(hist).count() == len(G.SNAPSHOTS) + 2


def test_report_headers(spark):
    from growthkit.functions.render import with_headers
    users, devices, _ = G.frames(spark)
    out = with_headers(R.platform_users(users, devices, G.AS_OF), "Platform", G.AS_OF)
    assert out.columns == ["Platform", "29 Jan 2024", "30 Jan 2024", "Growth", "Growth %"]
    assert [tuple(r) for r in out.collect()] == _cells(G.EXPECTED["platform_users"])


def test_nightly_run_stops_when_the_load_fails(spark, tmp_path):
    users, devices, snaps = G.frames(spark)
    hist = str(tmp_path / "hist")
    snaps.write.parquet(hist)
    # A made-up source that fails when it is read, like an unreachable database.
    broken = spark.range(3).select(F.raise_error(F.lit("source unreachable")).cast("string").alias("meta_name"),
                                   F.lit("x").alias("meta_value"))
    with pytest.raises(Exception):
        D.nightly_run(broken, hist, users, devices, G.AS_OF, dt.datetime(2024, 1, 30, 23, tzinfo=dt.timezone.utc))
    assert spark.read.parquet(hist).count() == len(G.SNAPSHOTS)


def test_daily_report_fails_with_the_download_report(spark):
    users, devices, snaps = G.frames(spark)
    # A made-up cut-off counter document on the report day.
    bad = snaps.unionByName(spark.createDataFrame(
        [("APP_DOWNLOADS", '{"Android":"1', dt.datetime(2024, 1, 30, 7, tzinfo=dt.timezone.utc))],
        G.SNAPSHOTS_SCHEMA))
    with pytest.raises(Exception):
        D.daily_report(users, devices, bad, G.AS_OF).collect()


def test_daily_report_reads_users_once_per_purpose(spark, sf):
    plan = D.daily_report(*sf, dt.date(2024, 1, 31))._jdf.queryExecution().optimizedPlan().toString()
    # Platforms and providers each need their own pass over the accounts; the settings history needs one.
    assert plan.count("reg_platform#") and plan.count("Relation [uuid#") == 2 and plan.count("Relation [meta_name#") == 1
