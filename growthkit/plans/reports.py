"""The four daily growth reports.

Each report compares a report day ``as_of`` with the day before and returns
``label, previous_value, current_value, growth, growth_pct`` with a Total
row:

* :func:`platform_users` — distinct people (contact identities) per device
  platform, registered up to yesterday against everyone.
* :func:`daily_registrations` — new accounts per provider yesterday and today.
* :func:`provisioned_users` — cumulative accounts per provider.
* :func:`download_growth` — download counters per platform from the settings
  history, the highest value of each day.

Every function takes input DataFrames, so the same code serves Parquet
folders, catalog tables and JDBC reads.  The ``*_job`` functions read a
folder of Parquet tables and fill in the defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions import counters as C
from growthkit.functions.days import day_start_epoch, to_date, ts_in_days
from growthkit.functions.identity import COUNTED_DEVICE_TYPES, contact_key, platform_label
from growthkit.operators.compare import TOTAL_LABEL, as_report, sort_small, with_total
from growthkit.operators.measures import (cumulative_distinct, daily_distinct, explode_counters,
                                          snapshot_pivot)
from growthkit.sources import tables as T

# Registration providers the provider reports cover by default.
DEFAULT_PROVIDERS: tuple[str, ...] = ("BBNL", "BSNL")


def report_order(name: str) -> list:
    """Row order of a report, as sort columns: Total last except in the daily registrations report."""
    total_last = (F.col("label") == F.lit(TOTAL_LABEL)).asc_nulls_first()
    by_label = F.col("label").asc_nulls_first()
    if name in ("platform_users", "platform_users_bounded", "platform_users_approx"):
        return [total_last, F.col("current_value").asc_nulls_first(), by_label]
    if name == "daily_registrations":
        return [F.col("previous_value").asc_nulls_first(), by_label]
    if name == "provisioned_users":
        return [total_last, F.col("previous_value").asc_nulls_first(), by_label]
    if name in ("download_growth", "download_growth_lenient"):
        return [total_last, F.col("growth").desc_nulls_last(), by_label]
    raise KeyError(name)


def report_sort_key(report: Column) -> list:
    """Plain columns whose ascending order (NULL first) is the row order of the named report.

    ``report`` holds the report name per row, so rows of several reports can
    be ordered by one key.
    """
    is_total = (F.col("label") == F.lit(TOTAL_LABEL)).cast("int")
    pinned = F.when(report == F.lit("daily_registrations"), F.lit(0)).otherwise(is_total)
    measure = (F.when(report.isin("platform_users", "platform_users_bounded", "platform_users_approx"),
                      F.col("current_value"))
                .when(report.isin("download_growth", "download_growth_lenient"), -F.col("growth"))
                .otherwise(F.col("previous_value")))
    return [pinned, measure, F.col("label")]


# --- populations -------------------------------------------------------------

def linked_accounts(accounts: DataFrame, devices: DataFrame,
                    device_types: Sequence[int] = COUNTED_DEVICE_TYPES) -> DataFrame:
    """Accounts joined to their counted device links: one row per account row and distinct ``device_type``.

    Before the join, each account's links are folded into one bit mask of its
    device codes (``bit_or``): map-side partial aggregation collapses an account
    with very many links (a shared demo account) to one row per task, and the
    only shuffle of the link table is the one keyed by the join key.  The mask
    is unfolded into one row per code after the join.
    """
    codes = sorted(int(t) for t in device_types)
    if not codes or codes[0] < 0 or codes[-1] > 62:
        raise ValueError("device codes must lie in 0..62")
    links = (devices.where(F.col("device_type").isin(codes) & F.col("user_id").isNotNull())
                    .groupBy("user_id")
                    .agg(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), device_type)")).alias("types")))
    present = F.expr(f"filter(array({', '.join(map(str, codes))}), t -> (shiftright(types, t) & 1) = 1)")
    return links.join(accounts, links["user_id"] == accounts["uuid"], "inner") \
        .select(*accounts.columns, F.explode(present).alias("device_type"))


def platform_links(users: DataFrame, devices: DataFrame,
                   device_types: Sequence[int] = COUNTED_DEVICE_TYPES) -> DataFrame:
    """Active accounts joined to their counted device links.

    Returns ``uuid, device_type, created_at, reg_platform, mobile, email`` with
    one row per account row and distinct device code.
    """
    accounts = users.where(F.col("status") == 0) \
        .select("uuid", "created_at", "reg_platform", "mobile", "email")
    return linked_accounts(accounts, devices, device_types) \
        .select("uuid", "device_type", "created_at", "reg_platform", "mobile", "email")


def provider_rows(users: DataFrame, providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Account rows whose provider equals one of ``providers`` exactly."""
    return users.where(F.col("reg_platform").isin(list(providers))) \
        .select("uuid", "created_at", "reg_platform")


def download_entries(snapshots: DataFrame, first: dt.date, last: dt.date, strict: bool = True,
                     metric: str = C.DOWNLOADS_METRIC) -> DataFrame:
    """Counter entries of the loads on UTC days ``first``..``last``.

    The metric and day filters are raw comparisons on the stored columns, so
    they reach the Parquet scan; no other settings row is ever parsed.  A
    history partitioned by ``snapshot_date`` (the load day) is also pruned to
    the folders of those days.
    """
    cond = (F.col("meta_name") == F.lit(metric)) & ts_in_days("modified_at", first, last)
    if "snapshot_date" in snapshots.columns:
        cond = cond & F.col("snapshot_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    rows = snapshots.where(cond).select("modified_at", "meta_value")
    return explode_counters(rows, "meta_value", strict=strict)


# --- reports -----------------------------------------------------------------

def platform_measures(users: DataFrame, devices: DataFrame, as_of: dt.date, bound_current: bool = False) -> DataFrame:
    """The rows of :func:`platform_users` without growth and Total."""
    per_type = cumulative_distinct(platform_links(users, devices), "device_type", contact_key("mobile", "email"),
                                   "created_at", to_date(as_of), bound_current=bound_current)
    return per_type.select(platform_label("label").alias("label"), "previous_value", "current_value")


def platform_users(users: DataFrame, devices: DataFrame, as_of: dt.date,
                   bound_current: bool = False) -> DataFrame:
    """Distinct people per device platform: registered up to ``as_of - 1`` against all.

    A person is the identity ``device_type _ mobile _ email`` (NULL parts
    empty).  The current side counts every identity whatever its registration
    date unless ``bound_current`` limits it to registrations up to ``as_of``
    (the backdated form).  The Total adds the rows, so a person on two
    platforms counts twice.  Sorted by current value, Total last.
    """
    measures = platform_measures(users, devices, as_of, bound_current)
    return sort_small(with_total(as_report(measures)), report_order("platform_users"))


def platform_users_bounded(users: DataFrame, devices: DataFrame, as_of: dt.date) -> DataFrame:
    """:func:`platform_users` for a backdated day: the current side stops at ``as_of``."""
    return platform_users(users, devices, as_of, bound_current=True)


def approx_distinct(col, lg_nom_entries: int = 14):
    """Estimated distinct non-NULL values of ``col`` from a Theta sketch.

    The sketch is exact while it holds fewer than ``2**lg_nom_entries``
    values and estimates beyond that with a relative standard error of about
    ``2**(-lg_nom_entries/2)`` (0.8 % at the default 14), so small groups are
    counted exactly and an empty group is exactly 0.  Sketches merge
    map-side: the values themselves are never shuffled.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nom_entries))


def platform_users_approx(users: DataFrame, devices: DataFrame, as_of: dt.date,
                          lg_nom_entries: int = 14) -> DataFrame:
    """:func:`platform_users` with sketch estimates of the two counts.

    Only one sketch per platform and task crosses the network, instead of
    every identity.  Estimates stay within a few tenths of a percent of the
    exact counts (far inside 5 %).  Growth, percentage and Total are
    computed from the estimates.
    """
    joined = platform_links(users, devices)
    key = contact_key("mobile", "email")
    before = F.col("created_at") < F.lit(day_start_epoch(to_date(as_of)))
    per_type = joined.groupBy("device_type").agg(
        approx_distinct(F.when(before, key), lg_nom_entries).alias("previous_value"),
        approx_distinct(key, lg_nom_entries).alias("current_value"))
    labelled = per_type.select(platform_label("device_type").alias("label"), "previous_value", "current_value")
    return sort_small(with_total(as_report(labelled)), report_order("platform_users"))


def daily_registrations(users: DataFrame, as_of: dt.date,
                        providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """New accounts per provider on ``as_of - 1`` and on ``as_of``.

    Every provider with any account gets a row (``0, 0`` when none fall on the
    two days).  Sorted by previous value, then label.
    """
    per_provider = daily_distinct(provider_rows(users, providers), "reg_platform", "uuid", "created_at",
                                  to_date(as_of))
    return sort_small(with_total(as_report(per_provider)), report_order("daily_registrations"))


def provisioned_users(users: DataFrame, as_of: dt.date,
                      providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Cumulative accounts per provider up to ``as_of - 1`` and up to ``as_of``.

    Accounts without a registration time, or registered later, count for
    neither side.  Sorted by previous value, Total last.
    """
    per_provider = cumulative_distinct(provider_rows(users, providers), "reg_platform", "uuid", "created_at",
                                       to_date(as_of), bound_current=True)
    return sort_small(with_total(as_report(per_provider)), report_order("provisioned_users"))


def provider_measures(users: DataFrame, as_of: dt.date, providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Rows of :func:`daily_registrations` and :func:`provisioned_users`, named by ``report``, from one scan.

    The cumulative report must group every account by provider anyway; the
    same per-account row also records whether the account registered on
    either day.  Growth and Totals are left to the caller.
    """
    cur_lo = day_start_epoch(to_date(as_of))
    prev_lo, hi = cur_lo - 86400, cur_lo + 86400
    t = F.col("created_at")
    per_key = provider_rows(users, providers).groupBy(F.col("reg_platform").alias("label"), F.col("uuid").alias("k")) \
        .agg(F.min("created_at").alias("first_t"),
             F.max(((t >= prev_lo) & (t < cur_lo)).cast("int")).alias("on_prev"),
             F.max(((t >= cur_lo) & (t < hi)).cast("int")).alias("on_cur"))
    counted = F.col("k").isNotNull()

    def measures(name: str, previous: Column, current: Column) -> Column:
        return F.struct(F.lit(name).alias("report"), F.count_if(counted & previous).alias("previous_value"),
                        F.count_if(counted & current).alias("current_value"))

    both = per_key.groupBy("label").agg(F.array(
        measures("daily_registrations", F.col("on_prev") == 1, F.col("on_cur") == 1),
        measures("provisioned_users", F.col("first_t") < cur_lo, F.col("first_t") < hi)).alias("reports"))
    return both.select("label", F.inline("reports"))


def download_measures(snapshots: DataFrame, as_of: dt.date, strict: bool = True,
                      exclude: Sequence[str] = C.EXCLUDED_PLATFORMS, metric: str = C.DOWNLOADS_METRIC) -> DataFrame:
    """The rows of :func:`download_growth` without growth and Total."""
    day = to_date(as_of)
    entries = download_entries(snapshots, day - dt.timedelta(days=1), day, strict, metric)
    return snapshot_pivot(entries, "label", "downloads", "modified_at", day).where(~F.col("label").isin(list(exclude)))


def download_growth(snapshots: DataFrame, as_of: dt.date, strict: bool = True,
                    exclude: Sequence[str] = C.EXCLUDED_PLATFORMS,
                    metric: str = C.DOWNLOADS_METRIC) -> DataFrame:
    """Download counters per platform: highest value on ``as_of - 1`` against ``as_of``.

    Keys are normalised (``_`` → space) before grouping, so ``Fire_TV`` and
    ``Fire TV`` merge.  A day without a value reads as 0.  When ``strict`` a
    malformed document or count in the two days fails the job; otherwise it
    is skipped.  Sorted by growth descending, Total last.
    """
    measures = download_measures(snapshots, as_of, strict, exclude, metric)
    return sort_small(with_total(as_report(measures)), report_order("download_growth"))


def download_growth_lenient(snapshots: DataFrame, as_of: dt.date,
                            exclude: Sequence[str] = C.EXCLUDED_PLATFORMS) -> DataFrame:
    """:func:`download_growth` that skips bad documents and counts instead of failing."""
    return download_growth(snapshots, as_of, strict=False, exclude=exclude)


# --- jobs over a folder of tables ---------------------------------------------

def _day(spark: SparkSession, base_dir: str, as_of) -> dt.date:
    return to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)


def platform_users_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Platform report over ``<base_dir>``; the day defaults to the newest settings load."""
    return platform_users(T.users(spark, base_dir), T.user_devices(spark, base_dir), _day(spark, base_dir, as_of))


def platform_users_bounded_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Backdated platform report over a folder; the day defaults to the newest settings load."""
    return platform_users_bounded(T.users(spark, base_dir), T.user_devices(spark, base_dir),
                                  _day(spark, base_dir, as_of))


def platform_users_approx_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Platform report with sketch estimates; the day defaults to the newest settings load."""
    return platform_users_approx(T.users(spark, base_dir), T.user_devices(spark, base_dir),
                                 _day(spark, base_dir, as_of))


def daily_registrations_job(spark: SparkSession, base_dir: str, as_of=None,
                            providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """New accounts per provider, yesterday against the report day (default: newest settings load)."""
    return daily_registrations(T.users(spark, base_dir), _day(spark, base_dir, as_of), providers)


def provisioned_users_job(spark: SparkSession, base_dir: str, as_of=None,
                          providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Cumulative accounts per provider up to yesterday and the report day (default: newest settings load)."""
    return provisioned_users(T.users(spark, base_dir), _day(spark, base_dir, as_of), providers)


def download_growth_job(spark: SparkSession, base_dir: str, as_of=None, history: str | None = None) -> DataFrame:
    """Strict download growth per platform for the report day (default: newest settings load).

    ``history`` names another settings history, such as one that the load jobs append to.
    """
    snapshots = spark.read.parquet(history) if history else T.meta_snapshots(spark, base_dir)
    return download_growth(snapshots, to_date(as_of) if as_of is not None else T.newest_load_day(snapshots))


def download_growth_lenient_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Download growth per platform that skips bad counter content."""
    return download_growth_lenient(T.meta_snapshots(spark, base_dir), _day(spark, base_dir, as_of))
