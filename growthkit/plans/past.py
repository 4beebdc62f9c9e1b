"""Reports from the account history: past days as they stood, and counts kept up to date by changes.

The live account table says what accounts are like today.  With the history of its
changes (:mod:`growthkit.sources.changes`) a past day's report counts the accounts, and
their status, contacts and providers, as they were in that day's load.

:func:`refresh_counts` keeps the cumulative counts from load to load.  It looks only at
accounts that changed or were newly linked, and at the people these accounts stand for.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.functions.days import day_start_epoch, to_timestamp
from growthkit.functions.identity import COUNTED_DEVICE_TYPES, contact_key, platform_label
from growthkit.plans import reports as R
from growthkit.plans.document import with_totals
from growthkit.sources.changes import rows_at
from growthkit.sources.sinks import Stages, path_exists, write_table

PEOPLE, ACCOUNTS = "platform_users", "provisioned_users"
ACCOUNT_REPORTS = (PEOPLE, "daily_registrations", ACCOUNTS)


def _before(at: dt.datetime) -> Column:
    """Links that existed at a time; those without a time always did."""
    return F.col("created_at").isNull() | (F.col("created_at") < math.ceil(at.timestamp()))


def reports_as_they_were(history: DataFrame, devices: DataFrame, loads: Sequence,
                         providers: Sequence[str] = R.DEFAULT_PROVIDERS) -> DataFrame:
    """The account reports of the days of ``loads`` (load times), each from the accounts and links of its load.

    Returns ``as_of, report`` and the columns of a report, Totals included.  Of several
    loads on one day, the last one counts.  Later loads change no earlier day.
    """
    days = {at.date(): at for at in sorted(map(to_timestamp, loads))}
    with Stages(history.sparkSession, "past-reports") as stages:
        parts = []
        for day, at in days.items():
            accounts, links = stages.keep(rows_at(history, at), f"accounts-{day}"), devices.where(_before(at))
            rows = R.provider_measures(accounts, day, providers).unionByName(
                R.platform_measures(accounts, links, day).withColumn("report", F.lit(PEOPLE)))
            parts.append(with_totals(rows.withColumn("as_of", F.lit(day)), day, day, ACCOUNT_REPORTS))
        return stages.result(reduce(DataFrame.unionByName, parts))


# --- counts kept from load to load ------------------------------------------------

def _supports(accounts: DataFrame, links: DataFrame, since: dt.datetime | None, at: dt.datetime,
              providers: Sequence[str]) -> DataFrame:
    """How many more or fewer accounts stand for each member of a report than before: ``report, label, member, change``.

    ``accounts`` has the copies of each row ``then`` and ``now``, ``links`` the same as bit masks of device codes.
    """
    def end_of_day(t: dt.datetime) -> int:
        return day_start_epoch(t.date()) + 86400

    def change(now: Column, then: Column) -> Column:
        return (now.cast("int") - then.cast("int") if since else now.cast("int")).cast("bigint").alias("change")

    codes = F.explode(F.array(*map(F.lit, COUNTED_DEVICE_TYPES)))
    people = accounts.where("status = 0").join(links, F.col("uuid") == F.col("user_id")).select("*", codes.alias("code"))

    def linked(mask: str) -> Column:
        return F.getbit(mask, F.col("code")) == 1

    people = people.select(F.lit(PEOPLE).alias("report"), platform_label("code").alias("label"), contact_key().alias("member"),
                           change((F.col("now") > 0) & linked("links_now"), (F.col("then") > 0) & linked("links_then")))
    known = accounts.where(F.col("reg_platform").isin(list(providers)) & F.col("uuid").isNotNull() & F.col("created_at").isNotNull())
    registered = known.select(F.lit(ACCOUNTS).alias("report"), F.col("reg_platform").alias("label"), F.col("uuid").alias("member"),
                              change((F.col("now") > 0) & (F.col("created_at") < end_of_day(at)),
                                     (F.col("then") > 0) & (F.col("created_at") < end_of_day(since or at))))
    return people.unionByName(registered).where("change <> 0").groupBy("report", "label", "member") \
        .agg(F.sum("change").alias("change")).where("change <> 0")


def _touched(changes: DataFrame, history: DataFrame, devices: DataFrame, since: dt.datetime, at: dt.datetime) -> DataFrame:
    """Accounts that may count differently: changed, newly linked, or registered ahead of their load until now."""
    first, last = (day_start_epoch(t.date()) + 86400 for t in (since, at))
    linked = devices.where((F.col("created_at") >= math.ceil(since.timestamp())) & (F.col("created_at") < math.ceil(at.timestamp())))
    ahead = history.where((F.col("created_at") >= first) & (F.col("created_at") < last))
    return changes.select("uuid").unionByName(linked.select(F.col("user_id").alias("uuid"))).unionByName(ahead.select("uuid")) \
        .where("uuid IS NOT NULL").distinct()


def refresh_counts(history: DataFrame, devices: DataFrame, state_path: str, at,
                   providers: Sequence[str] = R.DEFAULT_PROVIDERS) -> DataFrame:
    """Bring the members of the cumulative reports up to the load of time ``at``; return what changed.

    One row per ``report`` and ``label``: ``members_before``, ``joined``, ``gone`` and
    ``members_after``, compared with the last refresh.  The state holds how many
    accounts stand for each member, as changes of each refresh, so a member goes only
    with its last account.  A refresh reads the account changes and links since the
    last one and looks up the rest of these accounts; nothing else is joined or
    counted.  Repeating a refresh replaces it.  Links count from their own time.
    """
    spark, at = history.sparkSession, to_timestamp(at)
    run = int(at.timestamp() * 1_000_000)
    members_path, counts_path = f"{state_path}/members", f"{state_path}/counts"
    earlier = spark.read.parquet(counts_path).where(F.col("run") < run) if path_exists(spark, counts_path) else None
    last = earlier.agg(F.max("run")).first()[0] if earlier is not None else None
    since = None if last is None else dt.datetime.fromtimestamp(last // 1_000_000, dt.timezone.utc) + dt.timedelta(microseconds=last % 1_000_000)
    known = history.where(F.col("modified_at") <= F.lit(at).cast("timestamp"))
    links = devices.where(F.col("device_type").isin(list(COUNTED_DEVICE_TYPES)) & F.col("user_id").isNotNull() & _before(at))
    changes = known if since is None else known.where(F.col("modified_at") > F.lit(since).cast("timestamp"))

    with Stages(spark, "refresh") as stages:
        old = F.lit(False) if since is None else F.col("modified_at") <= F.lit(since).cast("timestamp")
        if since is not None:
            touched = stages.keep(_touched(changes, known, links, since, at), "touched")
            known = known.join(touched, "uuid", "left_semi")
            links = links.join(touched, links["user_id"] == touched["uuid"], "left_semi")
        row = ["uuid", "created_at", "reg_platform", "status", "mobile", "email"]
        accounts = known.groupBy(*row).agg(F.sum(F.when(old, F.col("change")).otherwise(0)).alias("then"), F.sum("change").alias("now"))
        bit = F.expr("shiftleft(CAST(1 AS BIGINT), device_type)")
        linked = links.groupBy("user_id").agg(
            F.bit_or(F.when(F.lit(False) if since is None else _before(since), bit).otherwise(0)).alias("links_then"), F.bit_or(bit).alias("links_now"))
        moved = _supports(accounts, linked, since, at, providers).withColumn("run", F.lit(run))
        write_table(moved, members_path, partition_by=["run"], replace_partitions=True)

        members = spark.read.schema(moved.schema).parquet(members_path).where(F.col("run") <= run)
        keys = ["report", "label", "member"]
        asked = members.where(F.col("run") == run).select(*keys)
        held = members.join(asked, keys, "left_semi").groupBy(*keys).agg(
            F.sum(F.when(F.col("run") < run, F.col("change")).otherwise(0)).alias("then"), F.sum("change").alias("now"))
        zero = F.lit(0).cast("bigint")

        def count(df: DataFrame, **values: Column) -> DataFrame:
            return df.select("report", "label", *(values.get(c, zero).cast("bigint").alias(c) for c in ("before", "joined", "gone", "rows_before", "rows")))

        # A provider has a row as long as it has any account row, whether or not that counts.
        present = changes.where(F.col("reg_platform").isin(list(providers))) \
            .select(F.lit(ACCOUNTS).alias("report"), F.col("reg_platform").alias("label"), "change")
        parts = [count(held, joined=((F.col("then") == 0) & (F.col("now") > 0)).cast("int"), gone=((F.col("then") > 0) & (F.col("now") == 0)).cast("int")),
                 count(present, rows=F.col("change"))]
        if last is not None:
            parts.append(count(earlier.where(F.col("run") == last), before=F.col("members_after"), rows_before=F.col("account_rows"), rows=F.col("account_rows")))
        sums = reduce(DataFrame.unionByName, parts).groupBy("report", "label").agg(
            *(F.sum(c).alias(c) for c in ("before", "joined", "gone", "rows_before", "rows")))
        after = F.col("before") + F.col("joined") - F.col("gone")
        counts = sums.where((F.col("rows_before") > 0) | (F.col("rows") > 0) | (F.col("before") > 0) | (after > 0)).select(
            "report", "label", F.col("before").alias("members_before"), "joined", "gone", after.alias("members_after"),
            F.col("rows").alias("account_rows"), F.lit(run).alias("run"))
        write_table(counts.coalesce(1), counts_path, partition_by=["run"], replace_partitions=True)
    return spark.read.schema(counts.schema).parquet(counts_path).where(F.col("run") == run).drop("account_rows", "run")
