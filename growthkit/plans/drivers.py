"""What drove the growth: the few groups of accounts that explain a change in registrations.

Reports group by one column at a time.  :func:`growth_drivers` looks at every
combination of provider, platform and account status, reports the small groups that
account for much of the change, and takes them out of the larger groups that hold
them, so each change is explained once, as closely as possible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.days import SECONDS_PER_DAY, day_start_epoch, to_date
from growthkit.functions.identity import platform_label
from growthkit.plans.reports import linked_accounts
from growthkit.sources import tables as T
from growthkit.sources.sinks import Stages

DIMENSIONS = ("reg_platform", "label", "status")


def registration_changes(users: DataFrame, devices: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Per provider, platform and status: accounts registered in the last ``days`` days minus those in as many before."""
    end = day_start_epoch(to_date(as_of)) + SECONDS_PER_DAY
    middle, begin = end - days * SECONDS_PER_DAY, end - 2 * days * SECONDS_PER_DAY
    at = F.col("created_at")
    accounts = users.where((at >= begin) & (at < end) & F.col("uuid").isNotNull()) \
        .select("uuid", "reg_platform", "status", (at >= middle).alias("recent"))
    rows = linked_accounts(accounts, devices).withColumn("label", platform_label("device_type"))
    return rows.select(*DIMENSIONS, "recent", "uuid").distinct().groupBy(*DIMENSIONS) \
        .agg(F.sum(F.when(F.col("recent"), 1).otherwise(-1)).alias("growth"))


def drivers(cells: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, percent: float = 5) -> DataFrame:
    """Groups whose ``growth`` is at least ``percent`` % of all cells' growths without signs.

    A group fixes some of the dimensions; NULL is a value like others.  From the closest
    groups to the total, each adds up the cells that no closer reported group holds.
    Returns ``dimensions`` (the fixed ones), their values and ``growth``.
    """
    with Stages(cells.sparkSession, "drivers") as stages:
        left = stages.keep(cells.select(*dimensions, "growth"), "cells")
        enough = (left.agg(F.sum(F.abs("growth"))).first()[0] or 0) * percent
        found = []
        for fixed in range(len(dimensions), -1, -1):
            groups = []
            for names in combinations(dimensions, fixed):
                sums = left.groupBy(*names).agg(F.sum("growth").alias("growth"))
                values = (F.col(d) if d in names else F.lit(None).cast(cells.schema[d].dataType) for d in dimensions)
                groups.append(sums.select(F.lit(",".join(names)).alias("dimensions"),
                                          *(v.alias(d) for v, d in zip(values, dimensions)), F.col("growth").cast("bigint").alias("growth")))
            level = reduce(DataFrame.unionByName, groups).where((F.col("growth") != 0) & (F.abs("growth") * 100 >= enough))
            found.append(stages.keep(level, f"groups-{fixed}"))
            for names in combinations(dimensions, fixed) if fixed else ():
                group = found[-1].where(F.col("dimensions") == ",".join(names)).select(*(F.col(d).alias(f"its_{d}") for d in names))
                left = left.join(group, reduce(lambda a, b: a & b, (F.col(d).eqNullSafe(F.col(f"its_{d}")) for d in names)), "left_anti")
            left = stages.keep(left, f"left-{fixed}")
        return stages.result(reduce(DataFrame.unionByName, found))


def growth_drivers(users: DataFrame, devices: DataFrame, as_of: dt.date, days: int = 30, percent: float = 5) -> DataFrame:
    """Groups of provider, platform and status behind the change in registrations between two periods of ``days`` days."""
    return drivers(registration_changes(users, devices, as_of, days), percent=percent)


def growth_drivers_job(spark: SparkSession, base_dir: str, as_of=None, days: int = 30, percent: float = 5) -> DataFrame:
    """What drove the change in registrations up to the report day (default: the newest settings load)."""
    day = to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)
    return growth_drivers(T.users(spark, base_dir), T.user_devices(spark, base_dir), day, days, percent)
