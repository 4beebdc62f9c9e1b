"""What accounts do after they register: activity, retention, platform changes, sharing, and unusual days.

Windows over time ("any of the last 30 days") are counted by their edges: a key
enters a count when its first active day does and leaves it a window after its
last one, so every active day gives two small rows however long the window is.
Running totals are then taken over days, never over all rows of one account.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.days import SECONDS_PER_DAY, day_start_epoch, epoch_day_number, epoch_utc_day, to_date, unix_day
from growthkit.functions.identity import COUNTED_DEVICE_TYPES, contact_key, platform_label
from growthkit.operators.sequence import neighbour_in_order
from growthkit.plans.forecast import daily_registration_counts
from growthkit.plans.reports import DEFAULT_PROVIDERS, provider_rows
from growthkit.sources import tables as T

#: Length in days of the windows of ``active_people``.
ACTIVITY_WINDOWS = {"daily": 1, "weekly": 7, "monthly": 30}


def active_people(users: DataFrame, devices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct people who signed in per platform on each day, in the 7 and in the 30 days up to it.

    People, platforms and labels are those of the platform report.  Every
    platform with any link has a row for each day of ``start..end``.
    """
    first, last = unix_day(start), unix_day(end)
    number = epoch_day_number("created_at")
    reach = first - max(ACTIVITY_WINDOWS.values()) + 1
    links = (devices.where(F.col("device_type").isin(list(COUNTED_DEVICE_TYPES)) & F.col("user_id").isNotNull())
                    .select("user_id", "device_type", F.when(number.between(reach, last), number).alias("d")).distinct())
    accounts = users.where(F.col("status") == 0).select(F.col("uuid").alias("user_id"), contact_key().alias("k"))
    # Links without a day in reach only say that the platform exists.
    active = (links.join(accounts, "user_id")
                   .select("device_type", F.when(F.col("d").isNotNull(), F.col("k")).alias("k"), "d").distinct())
    before = F.lag("d").over(Window.partitionBy("device_type", "k").orderBy("d"))
    windows = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(w).alias("days")) for n, w in ACTIVITY_WINDOWS.items()))
    spans = (active.withColumn("before", before).select("device_type", "d", "before", F.explode(windows).alias("w"))
                   .select("device_type", "w.name", F.greatest("d", F.col("before") + F.col("w.days")).alias("enters"),
                           (F.col("d") + F.col("w.days")).alias("leaves")))
    edges = spans.select("device_type", "name", F.explode(F.array(
        F.struct(F.greatest("enters", F.lit(first)).alias("d"), F.lit(1).alias("n")),
        F.struct(F.greatest("leaves", F.lit(first)).alias("d"), F.lit(-1).alias("n")))).alias("e"))
    # Without a day both edges fall on the first one and cancel out.
    steps = (edges.groupBy("device_type", F.col("e.d").alias("d"))
                  .agg(*(F.sum(F.when(F.col("name") == n, F.col("e.n")).otherwise(0)).alias(n) for n in ACTIVITY_WINDOWS)))
    lists = steps.groupBy("device_type").agg(F.collect_list(F.struct("d", *ACTIVITY_WINDOWS)).alias("steps"))
    days = lists.select("device_type", "steps", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("today"))

    def total(name: str):
        return F.aggregate(F.filter("steps", lambda s: s["d"] <= F.col("today")), F.lit(0).cast("bigint"),
                           lambda n, s: n + s[name]).alias(name)

    return days.select(platform_label("device_type").alias("label"), F.date_from_unix_date("today").alias("day"),
                       *map(total, ACTIVITY_WINDOWS))


def registration_retention(users: DataFrame, devices: DataFrame, start: dt.date, end: dt.date,
                           providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Of the accounts registered in a month, how many sign in during that month and each later one.

    An account belongs to the month of its earliest registration time; ``start`` and
    ``end`` are months.  Every month up to ``end`` has a row, also without sign-ins.
    """
    lo, hi = (F.trunc(F.lit(to_date(d)).cast("date"), "month") for d in (start, end))
    month = F.trunc(epoch_utc_day("created_at"), "month")
    cohorts = (provider_rows(users, providers).where(F.col("uuid").isNotNull())
               .groupBy(F.col("reg_platform").alias("label"), "uuid").agg(F.min("created_at").alias("created_at"))
               .select("label", "uuid", month.alias("cohort")).where(F.col("cohort").between(lo, hi)))
    signed_in = (devices.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("uuid"), month.alias("month"))
                        .where(F.col("month").between(lo, hi)).distinct())
    # One row per account for its registration (no month), and one per later active month.
    counts = (cohorts.join(signed_in.groupBy("uuid").agg(F.collect_set("month").alias("months")), "uuid", "left")
              .select("label", "cohort", F.explode(F.concat(
                  F.array(F.lit(None).cast("date")),
                  F.coalesce(F.filter("months", lambda m: m >= F.col("cohort")), F.array().cast("array<date>")))).alias("month"))
              .groupBy("label", "cohort", "month").agg(F.count("*").alias("n")))
    per_cohort = counts.groupBy("label", "cohort").agg(
        F.max(F.when(F.col("month").isNull(), F.col("n"))).alias("accounts"),
        F.map_from_entries(F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "n")))).alias("active"))
    rows = per_cohort.select("label", "cohort", F.explode(F.sequence("cohort", hi, F.expr("INTERVAL 1 MONTH"))).alias("month"),
                             "accounts", "active")
    active = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0).cast("bigint"))
    share = F.lit(100).cast("decimal(3,0)") * active.cast("decimal(20,0)") / F.col("accounts").cast("decimal(20,0)")
    return rows.select("label", "cohort", "month", "accounts", active.alias("active"),
                       F.round(share, 2).cast("decimal(27,2)").alias("retained_pct"))


def platform_paths(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Which platform accounts take up directly after which, how many do, and after how many days on average.

    ``from_label`` is NULL for an account's first platform.  Only active accounts
    and links with a time count; platforms begun in the same second follow their codes.
    """
    active = users.where((F.col("status") == 0) & F.col("uuid").isNotNull()).select(F.col("uuid").alias("user_id"))
    begun = (devices.where(F.col("device_type").isin(list(COUNTED_DEVICE_TYPES)) & F.col("created_at").isNotNull())
                    .groupBy("user_id", "device_type").agg(F.min("created_at").alias("t"))
                    .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("t", "device_type"))).alias("path"))
                    .join(active, "user_id", "left_semi"))
    steps = begun.select("path", F.posexplode("path").alias("i", "to")) \
        .withColumn("from", F.when(F.col("i") > 0, F.try_element_at("path", F.col("i"))))
    return (steps.groupBy(F.col("from.device_type").alias("a"), F.col("to.device_type").alias("b"))
                 .agg(F.count("*").alias("accounts"), F.avg(F.col("to.t") - F.col("from.t")).alias("seconds"))
                 .select(platform_label("a").alias("from_label"), platform_label("b").alias("to_label"), "accounts",
                         (F.col("seconds") / SECONDS_PER_DAY).alias("mean_days")))


def shared_account_devices(devices: DataFrame, days: int = 30) -> DataFrame:
    """The most distinct devices each account signed in on within any ``days`` days, and when that span begins.

    Spans begin at the account's sign-ins.  ``devices`` counts all its devices.
    Scans in time order run per account and day, so an account with very many
    sign-ins is spread over tasks.
    """
    span = days * SECONDS_PER_DAY
    rows = (devices.select("user_id", "device_id", F.col("created_at").alias("t")).dropna().distinct()
                   .withColumn("day", epoch_day_number("t")))
    seen = neighbour_in_order(rows, ["user_id", "device_id"], "t", "day", ["t"], "last_")
    # A device lies in the spans that begin less than ``span`` before one of its sign-ins.
    edges = seen.select("user_id", F.explode(F.array(
        F.struct(F.greatest(F.col("t") - span, F.col("last_t")).alias("t"), F.lit(1).alias("n"), F.lit(0).alias("new"),
                 F.lit(False).alias("starts")),
        F.struct(F.col("t"), F.lit(-1).alias("n"), (~F.col("last_exists")).cast("int").alias("new"),
                 F.lit(True).alias("starts")))).alias("e")).select("user_id", "e.*")
    steps = (edges.groupBy("user_id", "t").agg(F.sum("n").alias("n"), F.sum("new").alias("new"), F.max("starts").alias("starts"))
                  .withColumn("day", epoch_day_number("t")))
    earlier = steps.groupBy("user_id", "day").agg(F.sum("n").alias("n")).select(
        "user_id", "day", F.sum("n").over(Window.partitionBy("user_id").orderBy("day")
                                          .rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    # Edges count from the second after their time, so those at a span's own start are left out.
    inside = F.sum("n").over(Window.partitionBy("user_id", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, -1))
    counts = steps.withColumn("inside", inside).join(earlier, ["user_id", "day"]).withColumn(
        "found", F.coalesce("inside", F.lit(0)) + F.coalesce("carried", F.lit(0)))
    best = F.max(F.when(F.col("starts"), F.struct("found", (-F.col("t")).alias("t"))))
    return (counts.groupBy("user_id").agg(F.sum("new").alias("devices"), best.alias("best"))
                  .select("user_id", "devices", F.col("best.found").alias("peak_devices"), (-F.col("best.t")).alias("peak_from")))


def registration_alerts(users: DataFrame, start: dt.date, end: dt.date, providers: Sequence[str] = DEFAULT_PROVIDERS,
                        history: int = 28, limit: int = 3) -> DataFrame:
    """Days on which a provider's new accounts differ from the days before by over ``limit`` standard deviations.

    ``usual`` and ``deviation`` describe the ``history`` days before each day.  The
    comparison uses whole numbers, so a difference of exactly the limit is no alert.
    """
    s, e = to_date(start), to_date(end)
    daily = daily_registration_counts(users, s - dt.timedelta(days=history), e, providers)
    w = Window.partitionBy("label").orderBy("day").rowsBetween(-history, -1)
    n = F.col("v").cast("decimal(18,0)")
    x = (daily.withColumns({"total": F.sum(n).over(w), "squares": F.sum(n * n).over(w)})
              .where(F.col("day") >= F.lit(s).cast("date")))
    off = n * history - F.col("total")
    spread = F.col("squares") * history - F.col("total") * F.col("total")
    return x.where(off * off > spread * limit * limit).select(
        "label", "day", F.col("v").cast("bigint").alias("registrations"),
        (F.col("total").cast("double") / history).alias("usual"), (F.sqrt(spread.cast("double")) / history).alias("deviation"))


# --- jobs over a folder of tables ---------------------------------------------

def _span(spark: SparkSession, base_dir: str, start, end) -> tuple[dt.date, dt.date]:
    lo, hi = T.default_report_span(spark, base_dir) if start is None or end is None else (start, end)
    return to_date(start or lo), to_date(end or hi)


def active_people_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Daily, weekly and monthly active people per platform, for the days the settings history covers."""
    return active_people(T.users(spark, base_dir), T.user_devices(spark, base_dir), *_span(spark, base_dir, start, end))


def registration_retention_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Monthly retention of each provider's new accounts, for the months the settings history covers."""
    return registration_retention(T.users(spark, base_dir), T.user_devices(spark, base_dir),
                                  *_span(spark, base_dir, start, end))


def platform_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How accounts move from one device platform to the next."""
    return platform_paths(T.users(spark, base_dir), T.user_devices(spark, base_dir))


def shared_account_devices_job(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """The most devices of each account within any 30 days."""
    return shared_account_devices(T.user_devices(spark, base_dir), days)


def registration_alerts_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Unusual registration days per provider, among the days the settings history covers."""
    return registration_alerts(T.users(spark, base_dir), *_span(spark, base_dir, start, end))
