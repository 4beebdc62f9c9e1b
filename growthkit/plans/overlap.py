"""How many people platforms share, from stored summaries.

:func:`platform_sketches` reads the accounts once and keeps a Theta sketch of the people
for each registration day, platform and provider.  Sketches can be united, intersected
and subtracted, so :func:`platform_overlap_approx` answers for any range of days and any
providers from the stored table alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.days import epoch_utc_day, to_date
from growthkit.functions.identity import contact_key, platform_label
from growthkit.plans.reports import platform_links
from growthkit.session import fingerprint, work_path
from growthkit.sources import tables as T
from growthkit.sources.sinks import write_table

#: Sketches are exact up to 2**17 people.  Beyond that, the standard error of an overlap is at
#: most 0.14 % of the people on either platform.
LG_ENTRIES = 17


def platform_sketches(users: DataFrame, devices: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """``day, label, reg_platform, people``: a sketch of the people who registered that day and use the platform.

    A person is the text of both contacts; accounts and links are those of the platform
    report.  Accounts without a registration day belong to no range and are left out.
    """
    rows = platform_links(users, devices).select(epoch_utc_day("created_at").alias("day"), platform_label("device_type").alias("label"),
                                                 "reg_platform", contact_key().alias("person"))
    return rows.where("day IS NOT NULL").groupBy("day", "label", "reg_platform") \
        .agg(F.theta_sketch_agg("person", lg_entries).alias("people"))


def platform_overlap_approx(sketches: DataFrame, start: dt.date, end: dt.date, providers: Sequence[str] | None = None,
                            lg_entries: int = LG_ENTRIES) -> DataFrame:
    """People on both, on only one and on either of every two platforms, registered on the days ``start..end``.

    ``providers`` limits the accounts to exact provider names; by default all count,
    those without a provider too.
    """
    wanted = sketches.where(F.col("day").between(F.lit(to_date(start)), F.lit(to_date(end))))
    if providers is not None:
        wanted = wanted.where(F.col("reg_platform").isin(list(providers)))
    people = wanted.groupBy("label").agg(F.theta_union_agg("people", lg_entries).alias("people"))
    a = people.select(F.col("label").alias("label_a"), F.col("people").alias("a"))
    b = people.select(F.col("label").alias("label_b"), F.col("people").alias("b"))
    # One row per platform on each side.
    return a.join(b, F.col("label_a") < F.col("label_b")).select(
        "label_a", "label_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("on_both"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("only_a"),
        F.theta_sketch_estimate(F.theta_difference("b", "a")).alias("only_b"),
        F.theta_sketch_estimate(F.theta_union("a", "b", lg_entries)).alias("on_either"))


def platform_overlap_approx_job(spark: SparkSession, base_dir: str, start=None, end=None,
                                providers: Sequence[str] | None = None, refresh: bool = True) -> DataFrame:
    """Platform overlaps over the days of the settings history, unless given; ``refresh=False`` reuses the stored summaries."""
    path = work_path(spark, "platform_sketches", fingerprint(base_dir))
    if refresh:
        write_table(platform_sketches(T.users(spark, base_dir), T.user_devices(spark, base_dir)), path)
    lo, hi = T.default_report_span(spark, base_dir)
    return platform_overlap_approx(spark.read.parquet(path), start or lo, end or hi, providers)
