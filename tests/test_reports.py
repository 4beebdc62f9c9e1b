import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from growthkit.operators.compare import REPORT_COLUMNS, as_report, with_total
from growthkit.plans import reports as R
from growthkit.sources import tables as T
from tests import golden as G


@pytest.fixture(scope="module")
def inputs(spark):
    return G.frames(spark)


def test_platform_users_golden(inputs):
    users, devices, _ = inputs
    out = R.platform_users(users, devices, G.AS_OF)
    assert tuple(out.columns) == REPORT_COLUMNS
    assert G.rows(out) == G.EXPECTED["platform_users"]


def test_daily_registrations_golden(inputs):
    users, _, _ = inputs
    assert G.rows(R.daily_registrations(users, G.AS_OF)) == G.EXPECTED["daily_registrations"]


def test_provisioned_users_golden(inputs):
    users, _, _ = inputs
    assert G.rows(R.provisioned_users(users, G.AS_OF)) == G.EXPECTED["provisioned_users"]


def test_download_growth_golden(inputs):
    _, _, snaps = inputs
    assert G.rows(R.download_growth(snaps, G.AS_OF)) == G.EXPECTED["download_growth"]


def test_download_growth_reads_only_the_metric_from_parquet(spark, inputs, tmp_path):
    # The non-JSON settings row shares the load time with a counter row; a
    # parse that escaped the metric filter would fail the strict report.
    _, _, snaps = inputs
    snaps.write.parquet(str(tmp_path / "snaps"))
    back = spark.read.parquet(str(tmp_path / "snaps"))
    assert G.rows(R.download_growth(back, G.AS_OF)) == G.EXPECTED["download_growth"]


def test_report_schema_types(inputs):
    users, _, _ = inputs
    out = R.daily_registrations(users, G.AS_OF)
    assert [f.dataType.simpleString() for f in out.schema.fields] == \
        ["string", "bigint", "bigint", "bigint", "decimal(27,2)"]


def test_empty_input_gives_null_total(inputs):
    users, _, _ = inputs
    out = R.daily_registrations(users, G.AS_OF, providers=["NOBODY"])
    assert G.rows(out) == [("Total", None, None, None, None)]


def test_provider_with_only_old_users_gets_zero_row(spark):
    users = spark.createDataFrame([("a", 1600000000, "BSNL", 0, None, None)], G.USERS_SCHEMA)
    assert G.rows(R.daily_registrations(users, G.AS_OF)) == [
        ("BSNL", 0, 0, 0, None), ("Total", 0, 0, 0, None)]


def test_null_uuid_not_counted_but_keeps_provider(spark):
    users = spark.createDataFrame([(None, 1706572800, "BBNL", 0, None, None)], G.USERS_SCHEMA)
    assert G.rows(R.provisioned_users(users, G.AS_OF)) == [
        ("BBNL", 0, 0, 0, None), ("Total", 0, 0, 0, None)]


def test_identity_text_collision_counts_once(spark):
    users = spark.createDataFrame([("a", 1, None, 0, "x_y", "z"), ("b", 1, None, 0, "x", "y_z")], G.USERS_SCHEMA)
    devices = spark.createDataFrame([("a", 1, None, None), ("b", 1, None, None)], G.DEVICES_SCHEMA)
    out = R.platform_users(users, devices, G.AS_OF)
    assert G.rows(out)[0] == ("Android", 1, 1, 0, Decimal("0.00"))


def test_download_growth_strict_fails_on_bad_documents(spark):
    for bad in ['{"Android":"1,200"}', '{"Android":"12"', '{"Android":"1"} trailing', '{"A":"1","A":"2"}']:
        snaps = spark.createDataFrame(
            [("APP_DOWNLOADS", bad, dt.datetime(2024, 1, 30, 6, tzinfo=dt.timezone.utc))], G.SNAPSHOTS_SCHEMA)
        with pytest.raises(Exception):
            R.download_growth(snaps, G.AS_OF).collect()
        lenient = G.rows(R.download_growth_lenient(snaps, G.AS_OF))
        assert lenient[-1][0] == "Total"


def test_download_growth_blank_and_null_values(spark):
    t = dt.datetime(2024, 1, 30, 6, tzinfo=dt.timezone.utc)
    snaps = spark.createDataFrame([("APP_DOWNLOADS", v, t) for v in [None, "", "{}", '{"New":null}']],
                                  G.SNAPSHOTS_SCHEMA)
    assert G.rows(R.download_growth(snaps, G.AS_OF)) == [("New", 0, 0, 0, None), ("Total", 0, 0, 0, None)]


def test_bounded_platform_users_drops_future_and_null(inputs):
    users, devices, _ = inputs
    out = dict((r[0], r[1:]) for r in G.rows(R.platform_users_bounded(users, devices, G.AS_OF)))
    # u7 (future) and u8 (no date) leave iOS; u6 stays on Website.
    assert out["iOS"] == (2, 2, 0, Decimal("0.00"))
    assert out["Website"] == (0, 1, 1, None)


def test_repeated_rows_change_nothing(inputs):
    users, devices, snaps = inputs
    assert G.rows(R.platform_users(users.union(users), devices.union(devices), G.AS_OF)) == \
        G.EXPECTED["platform_users"]
    assert G.rows(R.download_growth(snaps.union(snaps), G.AS_OF)) == G.EXPECTED["download_growth"]


def test_provider_reports_share_one_pass(spark, inputs, data_dir):
    for users, day in [(inputs[0], G.AS_OF), (T.users(spark, os.path.join(data_dir, "sf0.01")), "2024-01-31")]:
        both = R.provider_measures(users, day)
        daily, cumulative = (with_total(as_report(both.where(F.col("report") == name)))
                             for name in ("daily_registrations", "provisioned_users"))
        assert sorted(G.rows(daily), key=repr) == sorted(G.rows(R.daily_registrations(users, day)), key=repr)
        assert sorted(G.rows(cumulative), key=repr) == sorted(G.rows(R.provisioned_users(users, day)), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_platform_users_approx_within_five_percent(spark, data_dir, scale):
    d = os.path.join(data_dir, scale)
    users, devices = T.users(spark, d), T.user_devices(spark, d)
    exact = {r["label"]: r for r in R.platform_users(users, devices, "2024-01-31").collect()}
    approx = {r["label"]: r for r in R.platform_users_approx(users, devices, "2024-01-31").collect()}
    assert exact.keys() == approx.keys()
    for label, a in approx.items():
        for col in ("previous_value", "current_value"):
            want = exact[label][col]
            assert a[col] == want if want == 0 else abs(a[col] - want) <= 0.05 * want
        assert a["growth"] == a["current_value"] - a["previous_value"]
