"""Snapshot loads: stamps, schema alignment, partitions, bookmarks, and feeding the download report."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from growthkit.plans import loads as L
from growthkit.plans import reports as R
from growthkit.sources import snapshots as S
from tests import golden as G

UTC = dt.timezone.utc


@pytest.fixture()
def source(spark):
    # Made-up live settings rows.
    return spark.createDataFrame(
        [("APP_DOWNLOADS", '{"Android":"200","Fire_TV":"50"}', dt.datetime(2024, 1, 30, 1, tzinfo=UTC)),
         ("OTHER", "not json", None),
         ("OTHER", "not json", None)],
        "meta_name string, meta_value string, updated_at timestamp")


def test_load_stamps_aligns_and_appends(spark, source, tmp_path):
    hist = str(tmp_path / "hist")
    G.frames(spark)[2].write.parquet(hist)
    at = dt.datetime(2024, 1, 30, 20, tzinfo=UTC)
    out = S.meta_snapshot_load(source, hist, at, table="hist_a")
    assert out.columns == ["meta_name", "meta_value", "modified_at"]
    rows = out.collect()
    assert len(rows) == 3 and {r["modified_at"] for r in rows} == {dt.datetime(2024, 1, 30, 20)}
    assert spark.table("hist_a").count() == len(G.SNAPSHOTS) + 3
    # The new load raises Android's highest value today; Fire TV merges with Fire_TV.
    got = {r[0]: r[1:3] for r in R.download_growth(spark.table("hist_a"), G.AS_OF).collect()}
    assert got["Android"] == (160, 200) and got["Fire TV"] == (40, 50)


def test_rerun_same_day_keeps_report(spark, source, tmp_path):
    hist = str(tmp_path / "hist")
    G.frames(spark)[2].write.parquet(hist)
    S.meta_snapshot_load(source, hist, dt.datetime(2024, 1, 30, 20, tzinfo=UTC))
    first = R.download_growth(spark.read.parquet(hist), G.AS_OF).collect()
    S.meta_snapshot_load(source, hist, dt.datetime(2024, 1, 30, 21, tzinfo=UTC))
    assert R.download_growth(spark.read.parquet(hist), G.AS_OF).collect() == first
    assert spark.read.parquet(hist).count() == len(G.SNAPSHOTS) + 6


def test_history_schema_wins_on_drift(spark, tmp_path):
    hist = str(tmp_path / "hist")
    spark.createDataFrame([], "meta_name string, meta_value string, modified_at timestamp, note string") \
        .write.parquet(hist)
    src = spark.createDataFrame([("A", "1", "extra")], "meta_name string, meta_value string, surplus string")
    out = S.meta_snapshot_load(src, hist, dt.datetime(2024, 1, 1, tzinfo=UTC))
    assert out.columns == ["meta_name", "meta_value", "modified_at", "note"]
    assert [tuple(r) for r in out.collect()] == [("A", "1", dt.datetime(2024, 1, 1), None)]


def test_partitioned_loads_never_replace(spark, source, tmp_path):
    hist = str(tmp_path / "hist")
    for h in (6, 18):
        out = S.meta_snapshot_load_partitioned(source, hist, dt.datetime(2024, 1, 30, h, tzinfo=UTC),
                                               table="hist_p")
        assert out.count() == 3
    assert spark.table("hist_p").where(F.col("snapshot_date") == "2024-01-30").count() == 6
    assert sorted(p.name for p in tmp_path.joinpath("hist").iterdir() if p.is_dir()) == \
        ["snapshot_date=2024-01-30"]


def test_users_snapshot(spark, tmp_path):
    users = G.frames(spark)[0]
    out = S.users_snapshot_load(users, str(tmp_path / "uh"), dt.datetime(2024, 1, 31, 5, tzinfo=UTC))
    assert out.count() == len(G.USERS)
    assert out.select("snapshot_date").distinct().collect()[0][0] == dt.date(2024, 1, 31)


def test_incremental_bookmark_and_resume(spark, tmp_path):
    hist, mark = str(tmp_path / "h"), str(tmp_path / "b")
    t = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3)]
    src = spark.createDataFrame([("A", "1", t[0]), ("B", "2", t[1]), ("C", "3", None)],
                                "meta_name string, meta_value string, updated_at timestamp")
    first = S.meta_incremental_load(src, hist, mark, at=t[2])
    assert first.count() == 3 and S.bookmark_value(spark, mark) == t[1]
    src2 = spark.createDataFrame([("A", "1", t[0]), ("B", "22", t[2]), ("C", "3", None)],
                                 "meta_name string, meta_value string, updated_at timestamp")
    at2 = dt.datetime(2024, 1, 4, tzinfo=UTC)
    second = S.meta_incremental_load(src2, hist, mark, at=at2)
    assert [tuple(r)[:2] for r in second.collect()] == [("B", "22")]
    # A rerun with the same stamp does not append the rows again.
    again = S.meta_incremental_load(src2, hist, mark, at=at2)
    assert again.count() == 1 and spark.read.parquet(hist).count() == 4


def test_folder_load_job_seeds_once_and_appends(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    history = L.settings_history_path(spark, folder)
    before = spark.read.parquet(history).count()
    for hour in (6, 7):
        out = L.meta_snapshot_load_job(spark, folder, at=dt.datetime(2024, 2, 1, hour, tzinfo=UTC))
        assert out.count() == spark.read.parquet(f"{folder}/meta_information.parquet").count()
    assert spark.read.parquet(history).count() == before + 2 * out.count()


def test_two_loads_with_one_stamp_each_return_their_own_rows(spark, source, tmp_path):
    hist, at = str(tmp_path / "h"), dt.datetime(2024, 1, 30, 20, tzinfo=UTC)
    assert [S.meta_snapshot_load(source, hist, at).count() for _ in range(2)] == [3, 3]
    assert spark.read.parquet(hist).count() == 6


def test_each_load_is_written_once(spark, source, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "stage_table", lambda *_: pytest.fail("the load was written a second time"))
    hist = tmp_path / "h"
    for day in (30, 31):
        out = S.meta_snapshot_load_partitioned(source.coalesce(1), str(hist), dt.datetime(2024, 1, day, tzinfo=UTC))
        assert len(list(hist.rglob("*.parquet"))) == day - 29
        assert set(map(os.path.dirname, out.inputFiles())) >= {f"file://{hist}/snapshot_date=2024-01-{day}"}
        assert out.count() == 3


def test_a_load_of_an_empty_table_returns_no_rows(spark, source, tmp_path):
    for load in (S.meta_snapshot_load, S.meta_snapshot_load_partitioned):
        out = load(source.limit(0), str(tmp_path / load.__name__), dt.datetime(2024, 1, 30, tzinfo=UTC))
        assert out.columns[:3] == S.SETTINGS_HISTORY_SCHEMA.fieldNames() and out.count() == 0


def test_incremental_load_finishes_a_stopped_run_once(spark, source, tmp_path, monkeypatch):
    hist, mark = str(tmp_path / "h"), str(tmp_path / "b")
    log, calls = S._log_run, []

    def stop_before_done(spark_, path, *values):
        if values[1] == "done" and not calls:
            calls.append(1)
            raise RuntimeError("stopped")
        log(spark_, path, *values)

    monkeypatch.setattr(S, "_log_run", stop_before_done)
    with pytest.raises(RuntimeError):
        S.meta_incremental_load(source, hist, mark)
    assert S.meta_incremental_load(source, hist, mark).count() == 3
    assert spark.read.parquet(hist).count() == 3


def test_a_load_into_a_history_changes_the_next_download_report(spark, source, tmp_path):
    base, hist = str(tmp_path / "tables"), str(tmp_path / "history")
    source.write.parquet(f"{base}/meta_information.parquet")
    G.frames(spark)[2].write.parquet(hist)
    before = {r[0]: r[2] for r in R.download_growth_job(spark, base, G.AS_OF, history=hist).collect()}
    L.meta_snapshot_load_job(spark, base, at="2024-01-30T20:00:00", history=hist)
    after = {r[0]: r[2] for r in R.download_growth_job(spark, base, G.AS_OF, history=hist).collect()}
    assert before["Android"] < after["Android"] == 200


def test_incremental_job_takes_a_bookmark(spark, source, tmp_path):
    base, hist = str(tmp_path / "tables"), str(tmp_path / "history")
    source.write.parquet(f"{base}/meta_information.parquet")
    G.frames(spark)[2].write.parquet(hist)
    for bookmark, rows in (("2024-01-29", 1), ("2024-01-31", 0), ("2024-01-29", 1)):
        assert L.meta_incremental_load_job(spark, base, bookmark=bookmark, history=hist).count() == rows
