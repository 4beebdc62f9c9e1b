"""Short-range forecasts of the report measures.

Both forecasts fit a least-squares line per series to its whole history, in
which a day's weight halves with every ``half_life`` days of age.  The series
hold one row per day, so the fit is small whatever the size of the tables.

* :func:`download_forecast` — each platform's cumulative download count
  (highest value per day) for the coming days, never below the last
  observed value, with a 95 % prediction interval.
* :func:`registration_forecast` — new accounts per provider per day for the
  coming days: a linear trend plus the average weekday deviation from it,
  never below 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions import counters as C
from growthkit.functions.days import day_start_epoch, epoch_utc_day, to_date, ts_utc_day
from growthkit.operators.series import day_grid
from growthkit.plans.reports import DEFAULT_PROVIDERS, download_entries, provider_rows
from growthkit.sources import tables as T

Z95 = 1.959964


def _fit(series: DataFrame, key: str, x: str, y: str, half_life: float) -> DataFrame:
    """Weighted line ``y = a + b·x`` per ``key``: ``days, n, a, b, se, x_mean, sxx``; ``x`` is 0 on the last day.

    ``n`` is the number of equally weighted days that would tell as much.
    """
    w, per_key = F.pow(F.lit(2.0), F.col(x) / half_life), Window.partitionBy(key)
    s = series.select(key, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"), w.alias("w"))
    for c in ("x", "y"):
        s = s.withColumn(f"{c}_mean", F.try_divide(F.sum(F.col("w") * F.col(c)).over(per_key), F.sum("w").over(per_key)))
    dx, dy = F.col("x") - F.col("x_mean"), F.col("y") - F.col("y_mean")
    s = s.groupBy(key).agg(
        F.count("*").alias("days"), F.try_divide(F.sum("w") * F.sum("w"), F.sum(F.col("w") * F.col("w"))).alias("n"),
        F.sum("w").alias("weight"), F.first("x_mean").alias("x_mean"), F.first("y_mean").alias("y_mean"),
        *(F.sum(F.col("w") * p).alias(n) for n, p in (("sxx", dx * dx), ("sxy", dx * dy), ("syy", dy * dy))))
    b = F.coalesce(F.try_divide("sxy", "sxx"), F.lit(0.0))
    scale = F.try_divide("n", "weight")
    s = s.withColumns({"b": b, "sxx": F.col("sxx") * scale,
                       "sse": F.greatest(F.col("syy") - b * F.col("sxy"), F.lit(0.0)) * scale})
    return s.select(key, "days", "n", (F.col("y_mean") - F.col("b") * F.col("x_mean")).alias("a"), "b",
                    F.when(F.col("n") > 2, F.sqrt(F.col("sse") / (F.col("n") - 2))).alias("se"), "x_mean", "sxx")


def _horizon(fit: DataFrame, horizon: int) -> DataFrame:
    """One row per series and day ahead; ``x`` counts days from the forecast origin."""
    return fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")) \
        .withColumn("x0", F.col("ahead").cast("double"))


def _interval(x0: Column) -> Column:
    spread = F.sqrt(F.lit(1.0) + F.lit(1.0) / F.col("n")
                    + F.when(F.col("sxx") > 0, (x0 - F.col("x_mean")) ** 2 / F.col("sxx")).otherwise(F.lit(0.0)))
    return F.lit(Z95) * F.col("se") * spread


def download_forecast(snapshots: DataFrame, as_of: dt.date, horizon: int = 7, half_life: float = 5,
                      exclude: Sequence[str] = C.EXCLUDED_PLATFORMS) -> DataFrame:
    """Forecast each platform's download count for the ``horizon`` days after ``as_of``.

    Fits the daily highest counts up to ``as_of`` (days without a value are skipped).  Returns ``label, day, forecast,
    lower, upper, last_value, fit_days_used``.
    """
    end = to_date(as_of)
    entries = download_entries(snapshots, dt.date(1970, 1, 1), end, strict=False).where(~F.col("label").isin(list(exclude)))
    daily = (entries.where(F.col("downloads").isNotNull())
                    .groupBy("label", ts_utc_day("modified_at").alias("day")).agg(F.max("downloads").alias("v"))
                    .withColumn("x", F.datediff("day", F.lit(end)).cast("double")))
    last = daily.groupBy("label").agg(F.max_by("v", "x").alias("last_value"))
    fit = _fit(daily, "label", "x", "v", half_life).join(last, "label")
    out = _horizon(fit, horizon)
    pred = F.col("a") + F.col("b") * F.col("x0")
    band = _interval(F.col("x0"))
    floor = F.col("last_value").cast("double")
    return out.select(
        "label", F.date_add(F.lit(end), F.col("ahead")).alias("day"),
        F.round(F.greatest(pred, floor)).cast("bigint").alias("forecast"),
        F.round(F.greatest(pred - band, floor)).cast("bigint").alias("lower"),
        F.round(F.greatest(pred + band, floor)).cast("bigint").alias("upper"),
        "last_value", F.col("days").alias("fit_days_used"))


def daily_registration_counts(users: DataFrame, start: dt.date, end: dt.date,
                              providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Distinct new accounts per provider for every day of ``start..end`` (0 on empty days)."""
    rows = provider_rows(users, providers).select(F.col("reg_platform").alias("label"), "uuid", "created_at")
    window = rows.where((F.col("created_at") >= F.lit(day_start_epoch(start)))
                        & (F.col("created_at") < F.lit(day_start_epoch(end + dt.timedelta(days=1))))
                        & F.col("uuid").isNotNull())
    counts = (window.select("label", epoch_utc_day("created_at").alias("day"), "uuid").distinct()
                    .groupBy("label", "day").agg(F.count("*").alias("v")))
    return day_grid(rows, start, end).join(counts, ["label", "day"], "left").fillna(0, subset=["v"])


def registration_series(users: DataFrame, end: dt.date, providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Distinct new accounts per provider for every day from its first registration to ``end``."""
    rows = provider_rows(users, providers).where((F.col("created_at") < F.lit(day_start_epoch(end + dt.timedelta(days=1))))
                                                 & F.col("uuid").isNotNull())
    counts = (rows.select(F.col("reg_platform").alias("label"), epoch_utc_day("created_at").alias("day"), "uuid")
                  .where(F.col("day").isNotNull()).distinct().groupBy("label", "day").agg(F.count("*").alias("v")))
    per_label = counts.groupBy("label").agg(F.min("day").alias("first"),
                                            F.map_from_entries(F.collect_list(F.struct("day", "v"))).alias("found"))
    days = per_label.select("label", "found", F.explode(F.sequence("first", F.lit(end).cast("date"))).alias("day"))
    return days.select("label", "day", F.coalesce(F.try_element_at("found", F.col("day")), F.lit(0)).alias("v"))


def _weekday_forecast(series: DataFrame, horizon: int, half_life: float) -> DataFrame:
    """Forecasts of daily counts, each from the days up to its ``made_on``: a line plus the weekday's mean residual.

    ``series`` has ``label, made_on, day, v``; returns ``label, made_on, day, forecast, lower, upper``.
    """
    series = series.select(F.struct("label", "made_on").alias("series"), F.datediff("day", "made_on").cast("double").alias("x"),
                           F.dayofweek("day").alias("dow"), "v")
    fit = _fit(series, "series", "x", "v", half_life)
    w = F.pow(F.lit(2.0), F.col("x") / half_life)
    resid = series.join(fit.select("series", "a", "b"), "series") \
        .groupBy("series", "dow").agg(F.try_divide(F.sum(w * (F.col("v") - F.col("a") - F.col("b") * F.col("x"))), F.sum(w)).alias("dow_effect"))
    out = _horizon(fit, horizon).withColumn("day", F.date_add("series.made_on", F.col("ahead"))) \
        .withColumn("dow", F.dayofweek("day")).join(resid, ["series", "dow"], "left")
    pred = F.col("a") + F.col("b") * F.col("x0") + F.coalesce(F.col("dow_effect"), F.lit(0.0))
    band = _interval(F.col("x0"))
    zero = F.lit(0.0)
    return out.select("series.label", "series.made_on", "day",
                      F.round(F.greatest(pred, zero), 2).alias("forecast"),
                      F.round(F.greatest(pred - band, zero), 2).alias("lower"),
                      F.round(F.greatest(pred + band, zero), 2).alias("upper"))


def registration_forecast(users: DataFrame, as_of: dt.date, horizon: int = 14, half_life: float = 28,
                          providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """Forecast new accounts per provider for the ``horizon`` days after ``as_of``.

    A line is fitted to the daily counts up to ``as_of``; each weekday's mean
    residual is added back.  Returns ``label, day, forecast, lower, upper``
    (counts, not below 0); a provider without registrations has no forecast.
    """
    end = to_date(as_of)
    series = registration_series(users, end, providers).withColumn("made_on", F.lit(end))
    return _weekday_forecast(series, horizon, half_life).drop("made_on")


def registration_forecast_backtest(users: DataFrame, start: dt.date, end: dt.date, horizon: int = 14, half_life: float = 28,
                                   providers: Sequence[str] = DEFAULT_PROVIDERS) -> DataFrame:
    """The registration forecasts of every day ``start..end`` beside what came, and beside the last known week.

    ``label, made_on, day, forecast, actual, repeated``: ``repeated`` is the count on the
    latest known day with the same weekday.  A forecast uses no day after ``made_on``.
    All forecasts are fitted at once, on one row per provider, day made and day known; days
    that weigh less than 2**-60 are left out, which changes no printed digit.
    """
    start, end = to_date(start), to_date(end)
    counts = registration_series(users, end + dt.timedelta(days=horizon), providers)
    until = F.least(F.lit(end), F.date_add("day", int(60 * half_life)))
    made = F.explode(F.sequence(F.greatest(F.lit(start), F.col("day")), until)).alias("made_on")
    known = counts.where(F.col("day").between(F.lit(start - dt.timedelta(days=int(60 * half_life))), F.lit(end))).select("label", made, "day", "v")
    out = _weekday_forecast(known, horizon, half_life).select("label", "made_on", "day", "forecast")
    weeks = F.ceil(F.datediff("day", "made_on") / F.lit(7)).cast("int")
    out = out.withColumn("like", F.date_sub("day", 7 * weeks))
    for column, day in (("actual", "day"), ("repeated", "like")):
        out = out.join(counts.select("label", F.col("day").alias(day), F.col("v").alias(column)), ["label", day], "left")
    return out.select("label", "made_on", "day", "forecast",
                      *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("actual", "repeated")))


# --- jobs over a folder of tables ---------------------------------------------

def download_forecast_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Forecast from the newest settings load day onwards."""
    day = to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)
    return download_forecast(T.meta_snapshots(spark, base_dir), day)


def registration_forecast_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Forecast daily new accounts per provider after the newest settings load day."""
    day = to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)
    return registration_forecast(T.users(spark, base_dir), day)


def registration_forecast_backtest_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Registration forecasts made on every day the settings history covers, unless given, against what came."""
    lo, hi = T.default_report_span(spark, base_dir)
    return registration_forecast_backtest(T.users(spark, base_dir), start or lo, end or hi)
