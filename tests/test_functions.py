"""Column expressions: UTC days, counters and the shared folder."""

import datetime as dt

import pytest

from growthkit.functions import counters as C
from growthkit.functions.days import epoch_utc_day, report_label_date, ts_in_days, ts_utc_day
from growthkit.session import shared_dir, work_path


def test_epoch_days_at_edges(spark):
    rows = [(1706572799,), (1706572800,), (None,), (0,), (1706572800123,), (-1,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t bigint").select(epoch_utc_day("t")).collect()]
    assert got == [dt.date(2024, 1, 29), dt.date(2024, 1, 30), None, dt.date(1970, 1, 1), None,
                   dt.date(1969, 12, 31)]


def test_timestamp_days_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        t = dt.datetime(2024, 1, 29, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(t,)], "t timestamp")
        row = df.select(ts_utc_day("t").alias("d"),
                        ts_in_days("t", dt.date(2024, 1, 29), dt.date(2024, 1, 29)).alias("in")).first()
        assert row["d"] == dt.date(2024, 1, 29) and row["in"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_report_label_date():
    assert report_label_date(dt.date(2024, 1, 3)) == "03 Jan 2024"


@pytest.mark.parametrize("doc,malformed", [
    ('{"a":"1"}', False), ("", False), (None, False), ("{}", False), ('{"a":null}', False),
    ('{"a":"1"} x', True), ('{"a":"1"}{"b":2}', True), ('{"a":1},{"b":2}', True), ('{"a":1}]', True),
    ("{'a':'1'}", True), ('{"a":01}', True), ('{"a":NaN}', True), ('{"a":"1"', True), ("null", True),
    ("[1]", True), ('[["a", 1]]', True), ('{"a":1,"a":2}', True), ("not json", True), ("  ", True),
])
def test_strict_documents(spark, doc, malformed):
    row = spark.createDataFrame([(doc,)], "d string").select(C.document_is_malformed("d").alias("m")).first()
    assert row["m"] == malformed


@pytest.mark.parametrize("value,count,bad", [
    ("12", 12, False), ("-3", -3, False), ("0", 0, False), (None, None, False), ("1,200", None, True),
    ("1.5", None, True), ("1000.0", None, True), ("true", None, True), (" 5", None, True),
    ("99999999999999999999", None, True), ('{"x":1}', None, True),
])
def test_counts(spark, value, count, bad):
    row = spark.createDataFrame([(value,)], "v string").select(
        C.count_value("v").alias("c"), C.is_bad_count("v").alias("b")).first()
    assert (row["c"], row["b"]) == (count, bad)


def test_counter_labels(spark):
    row = spark.createDataFrame([("Fire_TV__x",)], "k string").select(C.counter_label("k")).first()
    assert row[0] == "Fire TV  x"


def test_shared_dir_follows_checkpoint_setting(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    assert work_path(spark, "a", "b") == f"{base}/growthkit/a/b"
    assert spark.sparkContext.getCheckpointDir() is not None
