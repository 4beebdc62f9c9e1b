"""Physical plan shapes the reports rely on at scale."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from growthkit.plans import history as H
from growthkit.plans import reports as R
from growthkit.sources import tables as T
from growthkit.functions.days import ts_utc_day

DAY = dt.date(2024, 1, 31)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    d = os.path.join(data_dir, "sf0.01")
    return T.users(spark, d), T.user_devices(spark, d), T.meta_snapshots(spark, d)


def test_download_report_pushes_metric_and_days_into_scan(tables):
    _, _, snaps = tables
    text = plan(R.download_growth(snaps, DAY))
    assert "EqualTo(meta_name,APP_DOWNLOADS)" in text
    assert "GreaterThanOrEqual(modified_at,2024-01-30" in text and "LessThan(modified_at,2024-02-01" in text


def test_provider_filter_pushed_and_columns_pruned(tables):
    users, _, _ = tables
    text = plan(R.daily_registrations(users, DAY))
    assert "In(reg_platform, [BBNL,BSNL])" in text
    assert "ReadSchema: struct<uuid:string,created_at:bigint,reg_platform:string>" in text


def test_links_shuffled_once_before_join(tables):
    users, devices, _ = tables
    text = plan(R.platform_links(users, devices))
    # one exchange for the link table (by user_id) and one for the accounts (by uuid)
    assert text.count("Exchange hashpartitioning") <= 2


def test_partitioned_history_is_pruned(spark, tables, tmp_path):
    _, _, snaps = tables
    path = str(tmp_path / "hist")
    snaps.withColumn("snapshot_date", ts_utc_day("modified_at")).write.partitionBy("snapshot_date").parquet(path)
    df = R.download_growth(spark.read.parquet(path), DAY)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(snapshot_date" in text
    assert "snapshot_date >= 2024-01-30" in text.replace("(", "").replace(")", "") or \
        "2024-01-30" in text.split("PartitionFilters")[1][:300]
    assert df.collect() == R.download_growth(snaps, DAY).collect()


def test_total_branch_reuses_group_exchange(tables):
    users, _, _ = tables
    df = R.provisioned_users(users, DAY)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final or "Reused" in final


def _joins(df):
    text = df._jdf.queryExecution().optimizedPlan().toString()
    return sum(1 for line in text.splitlines() if "Join " in line)


def test_histories_read_the_link_join_once(tables):
    users, devices, _ = tables
    start = DAY - dt.timedelta(days=60)
    assert _joins(H.platform_identity_series(users, devices, start, DAY)) == 1
    assert _joins(R.platform_users(users, devices, DAY)) == 2  # the rows and the Total (reused exchange)


def test_bucketed_tables_join_without_shuffle(spark, tables, tmp_path):
    from growthkit.sources.sinks import write_bucketed
    users, devices, _ = tables
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bu = write_bucketed(users, "accounts_by_key", "uuid", 8, str(tmp_path / "accounts"))
        bd = write_bucketed(devices, "links_by_key", "user_id", 8, str(tmp_path / "links"))
        df = R.platform_links(bu, bd)
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange hashpartitioning" not in text
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, R.platform_links(users, devices).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
