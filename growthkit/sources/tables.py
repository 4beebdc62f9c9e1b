"""Reading the report's input tables.

The four inputs are the account table ``users``, the device links
``user_devices``, the live settings table ``meta_information`` and its load
history ``meta_snapshots``.  Each job takes a folder holding one Parquet
dataset per table (``<folder>/<name>.parquet``) or, through
:func:`read_table`, a catalog table name.

Reads select only the columns a job uses, so the Parquet scan prunes the
rest; filters written on raw columns reach the scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.days import ts_utc_day

USERS = "users"
USER_DEVICES = "user_devices"
META_INFORMATION = "meta_information"
META_SNAPSHOTS = "meta_snapshots"


def table_path(base_dir: str, name: str) -> str:
    """Location of a table's Parquet dataset inside a folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str | None, name: str) -> DataFrame:
    """A table by name: ``<base_dir>/<name>.parquet``, or the catalog table ``name`` when no folder is given."""
    if base_dir is None:
        return spark.table(name)
    return spark.read.parquet(table_path(base_dir, name))


def users(spark: SparkSession, base_dir: str | None) -> DataFrame:
    return read_table(spark, base_dir, USERS)


def user_devices(spark: SparkSession, base_dir: str | None) -> DataFrame:
    return read_table(spark, base_dir, USER_DEVICES)


def meta_information(spark: SparkSession, base_dir: str | None) -> DataFrame:
    return read_table(spark, base_dir, META_INFORMATION)


def meta_snapshots(spark: SparkSession, base_dir: str | None) -> DataFrame:
    return read_table(spark, base_dir, META_SNAPSHOTS)


def load_span(snapshots: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last UTC day with a settings load; None for an empty history.

    The nightly job loads the day's settings before it reports, so the last
    load day is the report day of the latest run.  Only two scalars reach the
    driver.
    """
    row = snapshots.agg(F.min("modified_at").alias("lo"), F.max("modified_at").alias("hi")) \
        .select(ts_utc_day("lo").alias("lo"), ts_utc_day("hi").alias("hi")).first()
    if row is None or row["hi"] is None:
        return None
    return row["lo"], row["hi"]


def newest_load_day(snapshots: DataFrame) -> dt.date:
    """The day of the newest load in a settings history, or today (UTC) when there is none."""
    span = load_span(snapshots.select("modified_at"))
    return span[1] if span else dt.datetime.now(dt.timezone.utc).date()


def default_report_day(spark: SparkSession, base_dir: str | None) -> dt.date:
    """The day of the newest settings load of a folder, or today (UTC) when there is none."""
    return newest_load_day(meta_snapshots(spark, base_dir))


def default_report_span(spark: SparkSession, base_dir: str | None) -> tuple[dt.date, dt.date]:
    """The days the settings history covers: the default range of history jobs."""
    span = load_span(meta_snapshots(spark, base_dir).select("modified_at"))
    if span:
        return span
    today = dt.datetime.now(dt.timezone.utc).date()
    return today, today
