"""Table sinks: overwrite modes, catalog registration and stage tables."""

import datetime as dt

from growthkit.sources import tables as T
from growthkit.sources.sinks import register_table, stage_table, write_table


def _days(df):
    return sorted(r[0] for r in df.select("day").distinct().collect())


def test_partition_overwrite_modes(spark, tmp_path):
    path = str(tmp_path / "t")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first = spark.createDataFrame([(d1, 1), (d2, 2)], "day date, v int")
    write_table(first, path, partition_by=["day"])
    # Replacing partitions keeps the days the new rows do not cover.
    out = write_table(spark.createDataFrame([(d2, 20), (d3, 30)], "day date, v int"), path,
                      partition_by=["day"], replace_partitions=True)
    assert _days(out) == [d1, d2, d3]
    assert sorted(r["v"] for r in out.collect()) == [1, 20, 30]
    # A full rewrite replaces every day, even when the session prefers dynamic overwrite.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out = write_table(spark.createDataFrame([(d3, 3)], "day date, v int"), path, partition_by=["day"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert [tuple(r) for r in out.select("day", "v").collect()] == [(d3, 3)]


def test_catalog_table_read_by_name(spark, tmp_path):
    path = str(tmp_path / "users")
    spark.createDataFrame([("u1", 1, "BSNL", 0, None, None)],
                          "uuid string, created_at bigint, reg_platform string, status int, mobile string, "
                          "email string").write.parquet(path)
    register_table(spark, "users_in_catalog", path)
    assert T.read_table(spark, None, "users_in_catalog").count() == 1


def test_stage_table_reads_back(spark):
    staged = stage_table(spark.range(5), "numbers")
    assert sorted(r[0] for r in staged.collect()) == [0, 1, 2, 3, 4]
