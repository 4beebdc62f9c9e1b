"""From one step to the next: registered accounts that start to watch, and downloads that bring people."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.days import SECONDS_PER_DAY, day_start_epoch, to_date, ts_utc_day
from growthkit.functions.growth import growth_pct
from growthkit.functions.identity import PLATFORM_LABELS
from growthkit.plans.counters import counters_exploded
from growthkit.plans.history import platform_users_history
from growthkit.plans.reports import DEFAULT_PROVIDERS, provider_rows
from growthkit.sources import tables as T

#: Platforms without an app to download, and counter labels that differ from the platform report's.
NO_APP, SAME_APP = ("Website",), {"Fire TV": "Fire TV Stick"}


def provider_activation(users: DataFrame, devices: DataFrame, as_of: dt.date,
                        providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Share of a provider's accounts that have signed in within so many days of registering.

    Recent accounts can't have waited long yet, so the share is the Kaplan-Meier
    estimate: each account counts as waiting for as long as it has been watched.  One row
    per provider and wait at which some account first signs in: ``days``, accounts that
    waited as long (``waiting``), those that signed in then (``activated``), ``share``.
    """
    end = day_start_epoch(to_date(as_of)) + SECONDS_PER_DAY
    accounts = (provider_rows(users, providers).where("uuid IS NOT NULL").groupBy(F.col("reg_platform").alias("label"), "uuid")
                .agg(F.min("created_at").alias("start")).where(F.col("start") < end))
    first = devices.where((F.col("created_at") < end) & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("created_at").alias("at"))
    waits = accounts.join(first, F.col("uuid") == F.col("user_id"), "left").select(
        "label", F.greatest(F.floor((F.coalesce("at", F.lit(end)) - F.col("start")) / SECONDS_PER_DAY), F.lit(0)).alias("days"),
        F.col("at").isNotNull().alias("active"))
    # From here on one row per provider and number of days.
    per_wait = waits.groupBy("label", "days").agg(F.count("*").alias("n"), F.count_if("active").alias("activated"))
    longest_first = Window.partitionBy("label").orderBy(F.desc("days"))
    up_to = Window.partitionBy("label").orderBy("days")
    left = per_wait.withColumn("waiting", F.sum("n").over(longest_first)).where("activated > 0")
    stay = F.product(1 - F.col("activated") / F.col("waiting")).over(up_to)
    return left.select("label", "days", "waiting", "activated", (1 - stay).alias("share"))


def download_conversion(users: DataFrame, devices: DataFrame, snapshots: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """People that each platform gains per month for the downloads it gains, for the months of ``start..end``.

    Both gains compare the end of the month with the end of the month before: the highest
    download count so far, and the distinct people of the platform report.
    """
    first, last = to_date(start).replace(day=1), to_date(end).replace(day=1)
    before = (first - dt.timedelta(days=1)).replace(day=1)
    after = (last + dt.timedelta(days=31)).replace(day=1)
    label = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in SAME_APP.items() for x in pair]), F.col("label")), F.col("label"))
    apps = [name for name in PLATFORM_LABELS.values() if name not in NO_APP]
    tops = (counters_exploded(snapshots).select(label.alias("label"), F.trunc(ts_utc_day("modified_at"), "month").alias("m"), "downloads")
            .where(F.col("label").isin(apps) & F.col("downloads").isNotNull()).groupBy("label", "m").agg(F.max("downloads").alias("top")))
    months = F.explode(F.sequence(F.lit(before), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    so_far = F.array_max(F.transform(F.filter("tops", lambda t: t["m"] <= F.col("month")), lambda t: t["top"]))
    downloads = (tops.groupBy("label").agg(F.collect_list(F.struct("m", "top")).alias("tops")).select("label", "tops", months)
                     .select("label", "month", so_far.alias("downloads"), F.lit(None).cast("bigint").alias("people")))
    # The last day of each month, from the one before the range on.
    people = platform_users_history(users, devices, first - dt.timedelta(days=1), after - dt.timedelta(days=1)) \
        .where((F.col("day") == F.last_day("day")) & F.col("label").isin(apps)) \
        .select("label", F.trunc("day", "month").alias("month"), F.lit(None).cast("bigint").alias("downloads"), F.col("current_value").alias("people"))
    ends = downloads.unionByName(people).groupBy("label", "month").agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("downloads", "people")))
    in_order = Window.partitionBy("label").orderBy("month")
    gains = ends.select("label", "month", *((F.col(c) - F.lag(c).over(in_order)).alias(c) for c in ("downloads", "people")))
    return gains.where(F.col("month") >= F.lit(first)).select(
        "label", "month", "downloads", "people", growth_pct("downloads", F.col("downloads") + F.col("people")).alias("people_pct"))


# --- jobs over a folder of tables ---------------------------------------------

def provider_activation_job(spark: SparkSession, base_dir: str, as_of=None, providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """How soon each provider's accounts first sign in, as known on the report day (default: newest settings load)."""
    day = to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)
    return provider_activation(T.users(spark, base_dir), T.user_devices(spark, base_dir), day, providers)


def download_conversion_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """People gained for downloads gained, for the months the settings history covers."""
    lo, hi = T.default_report_span(spark, base_dir)
    return download_conversion(T.users(spark, base_dir), T.user_devices(spark, base_dir), T.meta_snapshots(spark, base_dir), start or lo, end or hi)
