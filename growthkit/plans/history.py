"""Growth reports for every day (or month) of a range, in one job.

Each row equals the matching group row of the single-day report for that
day, so a dashboard can chart what the daily report showed, or would have
shown, on every day.  No Total rows are produced.

The input is reduced once to one value per group and day; the day before is
then an equi-join on the shifted day (see :mod:`growthkit.operators.series`).
Cumulative counts come from each key's first registration day, clipped to
the day before the range, and a running total per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions import counters as C
from growthkit.functions.days import (day_start_epoch, epoch_day_number, epoch_utc_day, to_date, ts_utc_day,
                                      unix_day)
from growthkit.functions.growth import growth, growth_pct
from growthkit.functions.identity import COUNTED_DEVICE_TYPES, contact_key, platform_label
from growthkit.operators.series import day_grid, month_grid, with_previous
from growthkit.plans.reports import (DEFAULT_PROVIDERS, approx_distinct, download_entries, platform_links,
                                     provider_rows)
from growthkit.sources import tables as T

def _finish(df: DataFrame, step: str = "day") -> DataFrame:
    return df.select(F.col("label").cast("string"), F.col(step),
                     F.col("previous_value").cast("bigint"), F.col("current_value").cast("bigint"),
                     growth("previous_value", "current_value").cast("bigint").alias("growth"),
                     growth_pct("previous_value", "current_value").alias("growth_pct"))


def _range(start, end) -> tuple[dt.date, dt.date]:
    s, e = to_date(start), to_date(end)
    if e < s:
        raise ValueError(f"empty range {s}..{e}")
    return s, e


def registration_growth_history(users: DataFrame, start: dt.date, end: dt.date,
                                providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """New accounts per provider on every day of ``start..end`` against the day before."""
    s, e = _range(start, end)
    rows = provider_rows(users, providers).select(F.col("reg_platform").alias("label"), "uuid", "created_at")
    window = rows.where((F.col("created_at") >= F.lit(day_start_epoch(s - dt.timedelta(days=1))))
                        & (F.col("created_at") < F.lit(day_start_epoch(e + dt.timedelta(days=1))))
                        & F.col("uuid").isNotNull())
    daily = (window.select("label", epoch_utc_day("created_at").alias("day"), "uuid").distinct()
                   .groupBy("label", "day").agg(F.count("*").alias("n")))
    return _finish(with_previous(day_grid(rows, s, e), daily, ["label"], "day", "n"))


def _cumulative_history(rows: DataFrame, key, start: dt.date, end: dt.date, with_all: bool = False) -> DataFrame:
    """Distinct non-NULL keys registered up to each day, per label: ``label, day, previous, current``.

    ``rows`` holds ``label``, the key columns and ``created_at``.  A key counts
    from its earliest registration; keys first seen before the range are all
    counted on the day before it, and later ones never.

    One aggregation chain reads the input once: per key (its first day),
    per label and day (new keys), then per label the list of its days with
    new keys, at most one entry per day of the range.  Each day's cumulative
    counts are sums over that short list, so an expensive input such as a
    join is never computed twice, and no window or join is needed.  With
    ``with_all`` the output also has ``all_keys``: every non-NULL key of the
    label, whatever its registration time.
    """
    base_day = unix_day(start - dt.timedelta(days=1))
    first = rows.select("label", key.alias("k"), "created_at") \
        .groupBy("label", "k").agg(F.min("created_at").alias("t"))
    counted = (F.col("k").isNotNull() & F.col("t").isNotNull()
               & (F.col("t") < F.lit(day_start_epoch(end + dt.timedelta(days=1)))))
    per_day = first.select("label", F.when(counted, F.greatest(epoch_day_number("t"), F.lit(base_day)))
                           .alias("dn"), F.col("k").isNotNull().alias("has_key")) \
        .groupBy("label", "dn").agg(F.count("*").alias("n"), F.count_if("has_key").alias("keys"))
    per_label = per_day.groupBy("label").agg(
        F.collect_list(F.when(F.col("dn").isNotNull(), F.struct("dn", "n"))).alias("news"),
        F.sum("keys").alias("all_keys"))
    extra = ["all_keys"] if with_all else []
    days = per_label.select("label", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                            .alias("day"), "news", *extra) \
        .withColumn("d", F.unix_date("day").cast("bigint"))

    def up_to(offset: int):
        return F.aggregate(F.filter("news", lambda e: e["dn"] <= F.col("d") - offset), F.lit(0).cast("bigint"),
                           lambda acc, e: acc + e["n"])

    return days.select("label", "day", up_to(1).alias("previous_value"), up_to(0).alias("current_value"), *extra)


def provisioned_growth_history(users: DataFrame, start: dt.date, end: dt.date,
                               providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Cumulative accounts per provider at the end of every day of ``start..end``."""
    s, e = _range(start, end)
    rows = provider_rows(users, providers).select(F.col("reg_platform").alias("label"), "uuid", "created_at")
    return _finish(_cumulative_history(rows, F.col("uuid"), s, e))


def platform_identity_series(users: DataFrame, devices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per platform label and day of ``start..end``: identities registered up to the day before and
    up to the day, and ``all_keys``, every identity of the label whatever its date."""
    s, e = _range(start, end)
    joined = platform_links(users, devices).select(F.col("device_type").alias("label"), "created_at",
                                                   "mobile", "email")
    per_type = _cumulative_history(joined, contact_key("mobile", "email"), s, e, with_all=True)
    return per_type.withColumn("label", platform_label("label"))


def platform_users_history(users: DataFrame, devices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Cumulative distinct people per device platform at the end of every day of ``start..end``.

    Registrations after the day, or without a time, never count (the
    backdated form of the platform report).
    """
    return _finish(platform_identity_series(users, devices, start, end))


def device_link_history(users: DataFrame, devices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct people per device platform by the day of their first sign-in there, for ``start..end``.

    Like :func:`platform_users_history` (active accounts, counted codes,
    identity text), but a person counts on a platform from the earliest
    link time (``user_devices.created_at``, UTC day) of any of their
    accounts on it, whatever the accounts' registration dates; links
    without a time never count.  It shows when people adopted a platform.
    Links are first reduced to the earliest time per account and code, so
    an account with very many links becomes one row per code and task.
    """
    s, e = _range(start, end)
    first_link = (devices.where(F.col("device_type").isin(list(COUNTED_DEVICE_TYPES))
                                & F.col("user_id").isNotNull())
                         .groupBy("user_id", "device_type").agg(F.min("created_at").alias("linked_at")))
    accounts = users.where(F.col("status") == 0).select("uuid", "mobile", "email")
    rows = first_link.join(accounts, first_link["user_id"] == accounts["uuid"], "inner") \
        .select(F.col("device_type").alias("label"), F.col("linked_at").alias("created_at"), "mobile", "email")
    per_type = _cumulative_history(rows, contact_key("mobile", "email"), s, e)
    return _finish(per_type.withColumn("label", platform_label("label")))


def download_growth_history(snapshots: DataFrame, start: dt.date, end: dt.date,
                            exclude: Sequence[str] = C.EXCLUDED_PLATFORMS,
                            metric: str = C.DOWNLOADS_METRIC, strict: bool = False) -> DataFrame:
    """Highest download count per platform on every day of ``start..end`` against the day before.

    Bad documents and counts are skipped unless ``strict``, which fails the
    job on any of them in the range.  A platform gets a row on a day when it
    has an entry that day or the day before.
    """
    s, e = _range(start, end)
    entries = download_entries(snapshots, s - dt.timedelta(days=1), e, strict=strict, metric=metric) \
        .where(~F.col("label").isin(list(exclude)))
    daily = entries.groupBy("label", ts_utc_day("modified_at").alias("day")) \
        .agg(F.max("downloads").alias("top"))
    candidates = (daily.select("label", F.explode(F.array(F.col("day"), F.date_add("day", 1))).alias("day"))
                       .where(F.col("day").between(F.lit(s).cast("date"), F.lit(e).cast("date")))
                       .distinct())
    return _finish(with_previous(candidates, daily, ["label"], "day", "top"))


def monthly_registration_growth(users: DataFrame, start: dt.date, end: dt.date,
                                providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """New accounts per provider per calendar month of ``start..end`` against the month before."""
    s, e = _range(start, end)
    first = dt.date(s.year, s.month, 1)
    before = dt.date(first.year - (first.month == 1), (first.month - 2) % 12 + 1, 1)
    after = dt.date(e.year + (e.month == 12), e.month % 12 + 1, 1)
    rows = provider_rows(users, providers).select(F.col("reg_platform").alias("label"), "uuid", "created_at")
    window = rows.where((F.col("created_at") >= F.lit(day_start_epoch(before)))
                        & (F.col("created_at") < F.lit(day_start_epoch(after)))
                        & F.col("uuid").isNotNull())
    monthly = (window.select("label", F.trunc(epoch_utc_day("created_at"), "month").alias("month"), "uuid")
                     .distinct().groupBy("label", "month").agg(F.count("*").alias("n")))
    out = with_previous(month_grid(rows, s, e), monthly, ["label"], "month", "n")
    return _finish(out, "month")


def registration_history_approx(users: DataFrame, start: dt.date, end: dt.date,
                                providers: Sequence[str] = DEFAULT_PROVIDERS, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct new accounts per provider and day of ``start..end``.

    Theta sketches merge map-side, so account keys are never shuffled.  Days
    with fewer than ``2**lg_nom_entries`` accounts are counted exactly (an
    empty day is 0); larger ones are estimated within about 1 %.
    """
    s, e = _range(start, end)
    rows = provider_rows(users, providers).select(F.col("reg_platform").alias("label"), "uuid", "created_at")
    window = rows.where((F.col("created_at") >= F.lit(day_start_epoch(s)))
                        & (F.col("created_at") < F.lit(day_start_epoch(e + dt.timedelta(days=1)))))
    daily = window.groupBy("label", epoch_utc_day("created_at").alias("day")) \
        .agg(approx_distinct("uuid", lg_nom_entries).alias("n"))
    out = day_grid(rows, s, e).join(daily, ["label", "day"], "left")
    return out.select(F.col("label").cast("string"), "day",
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("registrations"))


# --- jobs over a folder of tables ---------------------------------------------

def _span(spark: SparkSession, base_dir: str, start, end) -> tuple[dt.date, dt.date]:
    if start is not None and end is not None:
        return to_date(start), to_date(end)
    lo, hi = T.default_report_span(spark, base_dir)
    return (to_date(start) if start is not None else lo), (to_date(end) if end is not None else hi)


def registration_growth_history_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Daily registration growth over the days the settings history covers, unless given."""
    s, e = _span(spark, base_dir, start, end)
    return registration_growth_history(T.users(spark, base_dir), s, e)


def provisioned_growth_history_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Cumulative accounts per provider for every day the settings history covers, unless given."""
    s, e = _span(spark, base_dir, start, end)
    return provisioned_growth_history(T.users(spark, base_dir), s, e)


def platform_users_history_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Cumulative distinct people per platform for every day the settings history covers, unless given."""
    s, e = _span(spark, base_dir, start, end)
    return platform_users_history(T.users(spark, base_dir), T.user_devices(spark, base_dir), s, e)


def device_link_history_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """People per platform by first sign-in day, for every day the settings history covers, unless given."""
    s, e = _span(spark, base_dir, start, end)
    return device_link_history(T.users(spark, base_dir), T.user_devices(spark, base_dir), s, e)


def download_growth_history_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Daily highest download counts per platform against the day before, over the history's days."""
    s, e = _span(spark, base_dir, start, end)
    return download_growth_history(T.meta_snapshots(spark, base_dir), s, e)


def monthly_registration_growth_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """New accounts per provider per month against the month before, over the history's months."""
    s, e = _span(spark, base_dir, start, end)
    return monthly_registration_growth(T.users(spark, base_dir), s, e)


def registration_history_approx_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Estimated daily new accounts per provider over the days the settings history covers."""
    s, e = _span(spark, base_dir, start, end)
    return registration_history_approx(T.users(spark, base_dir), s, e)
