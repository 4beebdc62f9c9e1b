"""Two-day measures: the previous and current columns of a growth report.

All measures are one-pass conditional aggregations, never a self-join and
never ``lag``: ``lag`` would compare with the last day that has data rather
than with the day before.

Distinct counts avoid Spark's ``Expand`` rewrite of several
``count(DISTINCT ...)`` aggregates, which multiplies every input row before
the shuffle.  Instead the key is first de-duplicated together with a small
tag (which day it falls on, or its first registration time), and counted
per group afterwards.  Rows that count for neither side keep their group but
lose their key, so map-side partial aggregation collapses them to one row per
group and task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.functions import counters as C
from growthkit.functions.days import (SECONDS_PER_DAY, day_start_epoch, to_date, ts_on_day)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def daily_distinct(df: DataFrame, dim: Column | str, key: Column | str, epoch: Column | str,
                   as_of: dt.date) -> DataFrame:
    """Distinct non-NULL keys registered *on* ``as_of - 1`` and *on* ``as_of`` per group.

    Returns ``(label, previous_value, current_value)``; every group with any
    row gets a row, with 0 where no key falls on a day.
    """
    cur_lo = day_start_epoch(to_date(as_of))
    prev_lo, hi = cur_lo - SECONDS_PER_DAY, cur_lo + SECONDS_PER_DAY
    e = _c(epoch)
    slot = F.when((e >= prev_lo) & (e < cur_lo), F.lit(0)).when((e >= cur_lo) & (e < hi), F.lit(1))
    tagged = df.select(_c(dim).alias("label"), slot.alias("slot"),
                       F.when(slot.isNotNull(), _c(key)).alias("k")).distinct()
    counted = F.col("k").isNotNull()
    return tagged.groupBy("label").agg(
        F.count_if(counted & (F.col("slot") == 0)).alias("previous_value"),
        F.count_if(counted & (F.col("slot") == 1)).alias("current_value"))


def cumulative_distinct(df: DataFrame, dim: Column | str, key: Column | str, epoch: Column | str,
                        as_of: dt.date, bound_current: bool = True) -> DataFrame:
    """Distinct non-NULL keys registered *up to* ``as_of - 1`` and up to ``as_of`` per group.

    A key counts from its earliest registration time.  With
    ``bound_current=False`` the current side counts every key, whatever its
    date (NULL and future included).  Every group with any row gets a row.
    """
    prev_hi = day_start_epoch(to_date(as_of))
    cur_hi = prev_hi + SECONDS_PER_DAY
    e = _c(epoch)
    k = _c(key)
    if bound_current:
        # Keys outside the current bound count for neither side.
        k = F.when(e < F.lit(cur_hi), k)
    first = (df.select(_c(dim).alias("label"), k.alias("k"), e.alias("t"))
               .groupBy("label", "k").agg(F.min("t").alias("first_t")))
    counted = F.col("k").isNotNull()
    current = counted & (F.col("first_t") < F.lit(cur_hi)) if bound_current else counted
    return first.groupBy("label").agg(
        F.count_if(counted & (F.col("first_t") < F.lit(prev_hi))).alias("previous_value"),
        F.count_if(current).alias("current_value"))


def snapshot_pivot(entries: DataFrame, dim: str, value: str, ts: str, as_of: dt.date) -> DataFrame:
    """Highest value per group on ``as_of - 1`` and on ``as_of``; 0 for a day without one.

    Expects entries already limited to the two days.
    """
    day = to_date(as_of)
    prev = day - dt.timedelta(days=1)
    return entries.groupBy(F.col(dim).alias("label")).agg(
        F.coalesce(F.max(F.when(ts_on_day(ts, prev), F.col(value))), F.lit(0)).cast("bigint")
         .alias("previous_value"),
        F.coalesce(F.max(F.when(ts_on_day(ts, day), F.col(value))), F.lit(0)).cast("bigint")
         .alias("current_value"))


def explode_counters(df: DataFrame, doc: str = "meta_value", strict: bool = True,
                     keep: tuple[str, ...] = ("modified_at",)) -> DataFrame:
    """One row per entry of each counter document: ``keep`` columns, ``raw_key``, ``label``, ``downloads``.

    Blank documents and ``{}`` give no rows.  When ``strict``, a malformed
    document or a value that is neither JSON null nor a count fails the job;
    otherwise malformed documents give no rows and bad counts become NULL.
    A NULL count keeps its row, so the label still appears in reports.
    """
    d = F.col(doc)
    if strict:
        # Every value is checked before the rows exist, so a later filter on
        # labels cannot remove a bad one unseen.
        bad = F.exists(F.map_values(C.strict_object(d)), C.is_bad_count)
        d = C.fail_on(C.document_is_malformed(d), "malformed download counter document",
                      C.fail_on(bad, "unreadable download count", d))
    # The parse sits inside explode so that it only ever sees the rows that
    # survived the caller's filters.
    exploded = df.select(*keep, F.explode(C.strict_object(d)).alias("raw_key", "raw_value"))
    v = F.col("raw_value")
    return exploded.select(*keep, "raw_key", C.counter_label("raw_key").alias("label"),
                           C.count_value(v).alias("downloads"))
