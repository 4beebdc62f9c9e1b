"""The daily report document and its backfills.

:func:`daily_report` assembles the four growth reports into one HTML
document with a subject line, as the daily mail shows them.
:func:`report_backfill` recomputes all four reports for every day of a range
in one job (through the per-day history operators) and
:func:`daily_report_backfill` renders a document per day from those rows.
Both backfills write tables partitioned by ``as_of``, replacing only the
days they cover; a strict parsing failure aborts the write before any day is
replaced.  :func:`nightly_run` is the daily entry point: load today's
settings snapshot, then report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.days import date_label, to_date, to_timestamp
from growthkit.functions.growth import growth, growth_pct
from growthkit.functions.render import html_tables, with_headers
from growthkit.operators.compare import TOTAL_LABEL
from growthkit.plans import history as H
from growthkit.plans import reports as R
from growthkit.plans.loads import settings_history_path
from growthkit.session import fingerprint, work_path
from growthkit.sources import snapshots as S
from growthkit.sources import tables as T
from growthkit.sources.sinks import write_table

# Sections of the daily document, in mail order: report, title (the report
# day is appended) and first header cell.  Titles keep their double spaces.
SECTIONS: tuple[tuple[str, str, str], ...] = (
    ("platform_users", "Registered Users - ", "Platform"),
    ("daily_registrations", "BBNL & BSNL Users - ", "Provider"),
    ("download_growth", "Platform-wise Downloads  - ", "Platform"),
    ("provisioned_users", "BBNL & BSNL provisioned  Users - ", "Provider"),
)
# Mail subject; the report day is appended.
SUBJECT_PREFIX = "Daily Report - Platform Wise Stats | "

REPORT_ROW_COLUMNS = ("as_of", "report", "label", "previous_value", "current_value", "growth", "growth_pct")


# --- rendering ----------------------------------------------------------------

def render_documents(report_rows: DataFrame) -> DataFrame:
    """``as_of, subject, html`` per day from rows ``as_of, report, label, ...`` of the four reports.

    Two aggregations: one table per day and report, then one document per day.
    """
    day, report = F.col("as_of"), F.col("report")

    def by_report(values: dict) -> Column:
        out = None
        for name, value in values.items():
            out = F.when(report == F.lit(name), F.lit(value)) if out is None \
                else out.when(report == F.lit(name), F.lit(value))
        return out

    section = by_report({name: i for i, (name, _, _) in enumerate(SECTIONS)})
    title = by_report({name: t for name, t, _ in SECTIONS})
    first_header = by_report({name: h for name, _, h in SECTIONS})
    rows = report_rows.where(report.isin([n for n, _, _ in SECTIONS]))
    headers = [first_header, date_label(F.date_sub(day, 1)), date_label(day), F.lit("Growth"), F.lit("Growth %")]
    cells = [F.col("label"), F.col("previous_value"), F.col("current_value"), F.col("growth"), F.col("growth_pct")]
    tables = html_tables(rows, headers, cells, R.report_sort_key(report), ["as_of", "report"])
    parts = tables.select("as_of", section.alias("section"),
                          F.concat(F.lit("<h2>"), title, date_label(day), F.lit("</h2>"), F.col("html")).alias("html"))
    doc = parts.groupBy("as_of").agg(F.array_sort(F.collect_list(F.struct("section", "html"))).alias("parts"))
    return doc.select("as_of", F.concat(F.lit(SUBJECT_PREFIX), date_label(F.col("as_of"))).alias("subject"),
                      F.array_join(F.transform("parts", lambda p: p["html"]), "").alias("html"))


def daily_report(users: DataFrame, devices: DataFrame, snapshots: DataFrame, as_of: dt.date,
                 providers: Sequence[str] = R.DEFAULT_PROVIDERS) -> DataFrame:
    """One row: the report day, the mail subject and the HTML document of the four reports.

    Fails when the strict download report fails.
    """
    d = to_date(as_of)
    rows = R.provider_measures(users, d, providers)
    for name, measures in (("platform_users", R.platform_measures(users, devices, d)),
                           ("download_growth", R.download_measures(snapshots, d))):
        rows = rows.unionByName(measures.withColumn("report", F.lit(name)))
    return render_documents(with_totals(rows.withColumn("as_of", F.lit(d).cast("date")), d, d))


# --- per-day report rows ---------------------------------------------------------

def _day_rows(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("day").alias("as_of"), F.lit(name).alias("report"), "label",
                     "previous_value", "current_value")


def report_rows(users: DataFrame, devices: DataFrame, snapshots: DataFrame, start: dt.date, end: dt.date,
                strict: bool = True, providers: Sequence[str] = R.DEFAULT_PROVIDERS) -> DataFrame:
    """Rows of the four daily reports, Totals included, for every report day of ``start..end``.

    Each day's rows equal the single-day reports for that day.  The platform
    report's current side counts every identity whatever its date, so it is
    computed once and shared by all days.
    """
    s, e = to_date(start), to_date(end)
    platform = H.platform_identity_series(users, devices, s, e) \
        .select("label", "day", "previous_value", F.col("all_keys").alias("current_value"))
    parts = [
        _day_rows(platform, "platform_users"),
        _day_rows(H.registration_growth_history(users, s, e, providers), "daily_registrations"),
        _day_rows(H.download_growth_history(snapshots, s, e, strict=strict), "download_growth"),
        _day_rows(H.provisioned_growth_history(users, s, e, providers), "provisioned_users"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return with_totals(rows, s, e)


def with_totals(rows: DataFrame, start: dt.date, end: dt.date,
                reports: Sequence[str] = tuple(name for name, _, _ in SECTIONS)) -> DataFrame:
    """Add growth, and the Total of each of ``reports`` and every day of ``start..end`` (all NULL without rows).

    Each row is added to its Total in the same pass, so the reports are computed once.
    """
    def entry(total: bool, label, previous, current) -> Column:
        return F.struct(F.lit(total).alias("total"), label.cast("string").alias("label"),
                        previous.cast("bigint").alias("previous_value"), current.cast("bigint").alias("current_value"))

    own, none, name = (F.col("previous_value"), F.col("current_value")), (F.lit(None), F.lit(None)), F.lit(TOTAL_LABEL)
    both = rows.select("as_of", "report", F.inline(F.array(entry(False, F.col("label"), *own), entry(True, name, *own))))
    grid = (rows.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("as_of"))
            .select("as_of", F.explode(F.array(*map(F.lit, reports))).alias("report"))
            .select("as_of", "report", F.inline(F.array(entry(True, name, *none)))))
    sums = both.unionByName(grid).groupBy("as_of", "report", "total", "label").agg(
        F.sum("previous_value").alias("previous_value"), F.sum("current_value").alias("current_value"))
    return _with_growth(sums)


def _with_growth(rows: DataFrame) -> DataFrame:
    return rows.select("as_of", "report", F.col("label").cast("string"),
                       F.col("previous_value").cast("bigint"), F.col("current_value").cast("bigint"),
                       growth("previous_value", "current_value").cast("bigint").alias("growth"),
                       growth_pct("previous_value", "current_value").alias("growth_pct"))


def _in_range(start: dt.date, end: dt.date) -> Column:
    return F.col("as_of").between(F.lit(to_date(start)), F.lit(to_date(end)))


def report_backfill(users: DataFrame, devices: DataFrame, snapshots: DataFrame, start: dt.date, end: dt.date,
                    out_path: str, strict: bool = True, table: str | None = None) -> DataFrame:
    """Recompute the four reports for ``start..end`` and write them partitioned by ``as_of``.

    Only the days of the range are replaced, and only they are returned; with ``strict``
    any bad counter content in the range fails the job before a single day is replaced.
    """
    rows = report_rows(users, devices, snapshots, start, end, strict).repartition("as_of")
    return write_table(rows, out_path, mode="overwrite", partition_by=["as_of"], table=table,
                       replace_partitions=True).where(_in_range(start, end)).select(*REPORT_ROW_COLUMNS)


def daily_report_backfill(users: DataFrame, devices: DataFrame, snapshots: DataFrame, start: dt.date,
                          end: dt.date, out_path: str, table: str | None = None) -> DataFrame:
    """Rebuild the daily document of every day of ``start..end``, written partitioned by ``as_of``, and return them.

    Fails, replacing nothing, when the strict download report fails for any day.
    """
    docs = render_documents(report_rows(users, devices, snapshots, start, end, strict=True)).repartition("as_of")
    return write_table(docs, out_path, mode="overwrite", partition_by=["as_of"], table=table,
                       replace_partitions=True).where(_in_range(start, end)).select("as_of", "subject", "html")


def nightly_run(source: DataFrame, history_path: str, users: DataFrame, devices: DataFrame,
                as_of: dt.date, at=None, table: str | None = None) -> DataFrame:
    """Append today's settings load to the history, then build the daily document from it.

    If the load fails, the exception stops the run before any report.  A rerun
    appends another copy of the load; the document does not change, because a
    day's download count is its highest value.
    """
    S.meta_snapshot_load(source, history_path, at, table)
    spark = source.sparkSession
    history = spark.table(table) if table else spark.read.parquet(history_path)
    return daily_report(users, devices, history, as_of)


# --- jobs over a folder of tables ---------------------------------------------

def _day(spark: SparkSession, base_dir: str, as_of) -> dt.date:
    return to_date(as_of) if as_of is not None else T.default_report_day(spark, base_dir)


def report_headers_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The platform report as the mail shows it: dated headers, every cell as text."""
    day = _day(spark, base_dir, as_of)
    report = R.platform_users(T.users(spark, base_dir), T.user_devices(spark, base_dir), day)
    return with_headers(report, "Platform", day)


def daily_report_job(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The daily document for a folder; the day defaults to the newest settings load."""
    return daily_report(T.users(spark, base_dir), T.user_devices(spark, base_dir),
                        T.meta_snapshots(spark, base_dir), _day(spark, base_dir, as_of))


def nightly_run_job(spark: SparkSession, base_dir: str, as_of=None, at=None, history: str | None = None) -> DataFrame:
    """Load ``meta_information`` into a settings history, then report.

    ``history`` names the history's folder; without it, a copy in the work folder is used.

    The day defaults to today (UTC); the load time defaults to now when the
    day is today, else to the last microsecond of the day (a late load of a
    backdated run).
    """
    now = dt.datetime.now(dt.timezone.utc)
    day = now.date() if as_of is None else to_date(as_of)
    if at is None:
        at = now if now.date() == day else to_timestamp(day + dt.timedelta(days=1)) - dt.timedelta(microseconds=1)
    path = history or settings_history_path(spark, base_dir, owner="nightly")
    return nightly_run(T.meta_information(spark, base_dir), path, T.users(spark, base_dir),
                       T.user_devices(spark, base_dir), day, at,
                       table=None if history else f"nightly_settings_history_{fingerprint(base_dir)}")


def report_backfill_job(spark: SparkSession, base_dir: str, start=None, end=None, strict: bool = True
                        ) -> DataFrame:
    """All four reports for every day of the range (default: the whole settings history), written to the work folder."""
    lo, hi = T.default_report_span(spark, base_dir)
    path = work_path(spark, "report_backfill", fingerprint(base_dir))
    return report_backfill(T.users(spark, base_dir), T.user_devices(spark, base_dir),
                           T.meta_snapshots(spark, base_dir), to_date(start or lo), to_date(end or hi), path,
                           strict=strict)


def daily_report_backfill_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Documents for every report day of the range (default: the whole settings history), written to the work folder."""
    lo, hi = T.default_report_span(spark, base_dir)
    path = work_path(spark, "daily_report_backfill", fingerprint(base_dir))
    return daily_report_backfill(T.users(spark, base_dir), T.user_devices(spark, base_dir),
                                 T.meta_snapshots(spark, base_dir), to_date(start or lo), to_date(end or hi), path)
