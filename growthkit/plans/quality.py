"""Checks of the account extract against what the reports assume.

:func:`users_quality_audit` counts the rows breaking each assumption in one
pass: rows are grouped by account key once (partial aggregation keeps one
row per key and task), which yields both the per-key repeat count and the
per-check counts.  :func:`duplicate_user_rows` lists repeated keys and
whether their copies agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.days import day_start_epoch, to_date
from growthkit.sources import tables as T

# The checks, in report order.
CHECKS: tuple[str, ...] = ("null_uuid", "repeated_uuid", "null_created_at", "created_after_as_of",
                           "null_reg_platform", "untidy_reg_platform", "null_status", "no_contact")


def users_quality_audit(users: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per check (all eight, 0 when none): the number of account rows that match it."""
    after = F.col("created_at") >= F.lit(day_start_epoch(to_date(as_of) + dt.timedelta(days=1)))
    platform = F.col("reg_platform")
    flags = {
        "null_created_at": F.col("created_at").isNull(),
        "created_after_as_of": after,
        "null_reg_platform": platform.isNull(),
        "untidy_reg_platform": platform.isNotNull() & (platform != F.upper(F.trim(platform))),
        "null_status": F.col("status").isNull(),
        "no_contact": F.col("mobile").isNull() & F.col("email").isNull(),
    }
    per_key = users.groupBy("uuid").agg(F.count("*").alias("n"),
                                        *[F.count_if(c).alias(k) for k, c in flags.items()])
    totals = per_key.agg(
        F.sum(F.when(F.col("uuid").isNull(), F.col("n")).otherwise(0)).alias("null_uuid"),
        F.sum(F.when(F.col("uuid").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("repeated_uuid"),
        *[F.sum(k).alias(k) for k in flags])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("check"),
                                           F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("rows"))
                                  for k in CHECKS]))
    return totals.select(stacked.alias("c")).select("c.check", "c.rows")


def duplicate_user_rows(users: DataFrame) -> DataFrame:
    """Account keys with more than one row: row count and number of distinct versions (NULL equals NULL)."""
    version = F.struct("uuid", "created_at", "reg_platform", "status", "mobile", "email")
    return (users.where(F.col("uuid").isNotNull())
                 .groupBy("uuid").agg(F.count("*").alias("rows"), F.count_distinct(version).alias("versions"))
                 .where(F.col("rows") > 1))


# --- jobs over a folder of tables ---------------------------------------------

def users_quality_audit_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Rows of the account table breaking each report assumption."""
    day = to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)
    return users_quality_audit(T.users(spark, base_dir), day)


def duplicate_user_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account keys with several rows and whether the copies agree."""
    return duplicate_user_rows(T.users(spark, base_dir))
