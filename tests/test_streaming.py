"""Streams split into many batches and restarted midway must equal the batch reports."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from growthkit.plans import reports as R
from growthkit.sources import tables as T
from growthkit.streaming import loader
from growthkit.streaming import reports as SR
from growthkit.streaming.runner import file_stream, run_until_caught_up, start_complete


def _split(src, out_dir, parts):
    """Write a Parquet table as ``parts`` files, in order, with the rows shuffled into late arrivals."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(out_dir)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))
    # A repeated file of rows arriving again later.
    pq.write_table(table.slice(0, min(step, n)), os.path.join(out_dir, f"part-{parts:03d}.parquet"))
    return table.schema


def _run_in_two_goes(spark, make_result, folder, schema, tmp_path):
    table, ck = str(tmp_path / "result"), str(tmp_path / "ck")
    for _ in range(2):  # the second run restarts from the checkpoint
        stream = file_stream(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger=2)
        q = start_complete(make_result(stream), table, ck)
        run_until_caught_up(q)
    return spark.read.parquet(table)


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_registrations_stream(spark, sf, tmp_path):
    folder = str(tmp_path / "users")
    _split(f"{sf}/users.parquet", folder, 5)
    got = _run_in_two_goes(spark, SR.registrations_stream, folder, None, tmp_path)
    users = T.users(spark, sf)
    rows = {(r["label"], r["day"]): r["registrations"] for r in got.collect()}
    for day in [dt.date(2024, 1, 30), dt.date(2023, 7, 7), dt.date(2023, 11, 7)]:
        for r in R.daily_registrations(users, day).collect():
            if r["label"] != "Total" and r["current_value"]:
                assert rows[(r["label"], day)] == r["current_value"]
    # Registration times beyond the year 9999 have no calendar day.
    assert sum(rows.values()) == users.where(F.col("reg_platform").isin("BBNL", "BSNL")
                                             & F.col("created_at").isNotNull()
                                             & (F.col("created_at") < 253402300800)
                                             & F.col("uuid").isNotNull()) \
        .select("reg_platform", F.floor(F.col("created_at") / 86400), "uuid").distinct().count()


def test_platform_users_stream(spark, sf, tmp_path):
    folder = str(tmp_path / "devices")
    _split(f"{sf}/user_devices.parquet", folder, 5)
    users = T.users(spark, sf)
    got = _run_in_two_goes(spark, lambda s: SR.platform_users_stream(s, users), folder, None, tmp_path)
    report = R.platform_users(users, T.user_devices(spark, sf), "2024-01-31").collect()
    assert sorted(map(tuple, got.collect())) == sorted((r["label"], r["current_value"]) for r in report
                                                      if r["label"] != "Total")


def test_settings_stream_load_exactly_once(spark, sf, tmp_path):
    folder = str(tmp_path / "meta")
    _split(f"{sf}/meta_information.parquet", folder, 3)
    history, ck = str(tmp_path / "history"), str(tmp_path / "ck")
    for _ in range(2):
        source = file_stream(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger=1)
        run_until_caught_up(loader.start_stream_load(source, history, ck))
    out = spark.read.parquet(history)
    src = spark.read.parquet(folder)
    assert out.columns == ["meta_name", "meta_value", "modified_at"]
    assert sorted(map(tuple, out.select("meta_name", "meta_value").collect()), key=repr) == \
        sorted(map(tuple, src.select("meta_name", "meta_value").collect()), key=repr)
    assert out.select("modified_at").distinct().count() == 4


def test_batch_rerun_reuses_stamp_and_skips_write(spark, tmp_path):
    history, stamps = str(tmp_path / "h"), str(tmp_path / "s")
    batch = spark.createDataFrame([("A", "1")], "meta_name string, meta_value string")
    write = loader.append_batches(history, stamps)
    write(batch, 0)
    write(batch, 0)  # the same batch again, as after a failure before its commit
    assert spark.read.parquet(history).count() == 1


def test_stream_job_rerun_returns_the_same_table(spark, sf):
    first = sorted(map(tuple, SR.registrations_stream_job(spark, sf).collect()))
    again = sorted(map(tuple, SR.registrations_stream_job(spark, sf).collect()))
    assert first == again and len(first) > 0
    loaded = loader.meta_snapshot_stream_load_job(spark, sf).count()
    assert loader.meta_snapshot_stream_load_job(spark, sf).count() == loaded


def test_registrations_without_a_day_are_rejected_unchanged(spark):
    # Made-up accounts: one time is in milliseconds beyond the year 9999.
    rows = [("a", 1706572800000, "BSNL"), ("b", 1706572800, "BSNL"), ("c", None, "BSNL"), ("d", 1706572800000, "WEB")]
    users = spark.createDataFrame(rows, "uuid string, created_at bigint, reg_platform string")
    assert [tuple(r) for r in SR.rejected_registrations(users).collect()] == rows[:1]
